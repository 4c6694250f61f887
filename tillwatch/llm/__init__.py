"""Operators that turn a table of documents into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``, and share these conventions:

- Null text is treated as an empty string, and an empty input table produces an empty output table.
- Where order matters, documents are sorted by id ascending, with nulls last.
- Rows with the same id and text are the same document. Rows that share only an id are not.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
