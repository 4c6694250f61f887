"""Test deduplication of lines, paragraphs and passages."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_same_rows
from tillwatch.llm.queries import without_repeated_passages
from tillwatch.llm.substrings import (
    LINE_END,
    PARAGRAPH_END,
    TextSegmenter,
    dedup_substrings,
)
from tillwatch.sources.tables import table_path


def brute_force(rows, separator):
    first_seen, results = {}, {}
    for doc_id, text in sorted(dict.fromkeys(rows), key=by_id):
        deduped_text, removed_spans = "", []
        for segment in re.finditer(rf"(?s).*?(?:{separator}|\Z)", text or ""):
            words = tuple(re.findall(r"[^\W_]+", segment[0].lower()))
            if words in first_seen:
                removed_spans.append((*segment.span(), *first_seen[words]))
                continue
            deduped_text += segment[0]
            if words:
                first_seen[words] = doc_id, segment.start()
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            removed_spans,
            len(text or "") - len(deduped_text),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("separator", [LINE_END, PARAGRAPH_END])
def test_segment_dedup_matches_brute_force(spark, sample_dir, separator):
    variant_rows = [
        (5000, "Äb cd, ef!\ngh\n \n---\n\näB  CD ef\r\nGH\n\nrest"),
        (5001, "---\n\nREST."),
    ]
    rows = [*read_sample_texts(sample_dir), *variant_rows, *EDGE_CASE_ROWS]

    result = dedup_substrings(
        documents(spark, rows), TextSegmenter(separator, passage_words=None)
    )

    actual = [
        (*row[:2], list(map(tuple, row.removed)), row[3]) for row in result.collect()
    ]
    assert_same_rows(actual, brute_force(rows, separator))


def test_detects_every_duplicate_fifty_word_passage_within_a_line(spark):
    rng = random.Random(1)
    passages = [
        generate_text(rng, n_words)
        for n_words in [50] * 150 + [39] * 50 + [300, 40_000]
    ]
    parts = [
        (generate_text(rng, 9), passage, generate_text(rng, 7))
        for passage in passages * 2
    ]
    rows = list(enumerate(map(" ".join, parts)))

    result = dedup_substrings(documents(spark, rows)).collect()

    for row in result:
        prefix, passage, suffix = parts[row.doc_id]
        if row.doc_id < len(passages) or len(passage.split()) < 40:
            assert row.text == rows[row.doc_id][1]
        else:
            assert row.text.startswith(prefix) and row.text.endswith(suffix)
            assert len(row.text.split()) <= 16 + min(20, len(passage.split()) - 40)
            assert [span.first_doc_id for span in row.removed] == [
                row.doc_id - len(passages)
            ]


def test_short_duplicate_lines_are_removed_only_as_a_run_or_whole_document(
    spark, tmp_path
):
    def make_line(prefix, n_words, separator=" "):
        return separator.join(f"{prefix}{n}" for n in range(n_words)) + "\n"

    a = make_line("a", 9)
    b = make_line("b", 8)
    c = make_line("c", 8)
    short = make_line("d", 7)
    dash_line = make_line("e", 13, " - ")
    comma_line = make_line("f", 25, ",")
    short_doc = "See you\nsoon"
    cases = {
        a + b + c + short + dash_line + comma_line: None,
        short_doc: None,
        f"{short_doc}!": "",
        f"one\n{a}{b}{c}two": "one\ntwo",
        f"three\n{a}\n{b}---\n{c}four\n{short}": f"three\n\n---\nfour\n{short}",
        f"five\n{a}{b}{short}": None,
        f"{a}{b}six\n{c}": None,
        f"seven\n{dash_line}": "seven\n",
        f"{comma_line}eight": "eight",
    }
    table = pa.table({"doc_id": range(len(cases)), "text": list(cases)})
    pq.write_table(table, table_path(tmp_path, "documents"))

    result = without_repeated_passages(spark, str(tmp_path)).orderBy("doc_id").collect()

    expected = [text if deduped is None else deduped for text, deduped in cases.items()]
    assert [row.text for row in result] == expected


def test_top_ranked_document_retains_line_shared_by_all_documents(spark):
    docs = documents(
        spark, [(doc_id, f"Shared line\nown {doc_id}") for doc_id in range(3000)]
    )

    result = dedup_substrings(
        docs, rank=F.when(F.col("doc_id") < 2000, -F.col("doc_id"))
    )

    assert_same_rows(result.filter("removed_chars = 0").select("doc_id"), [(1999,)])


def test_deleting_reported_spans_reproduces_deduplicated_sample(spark, sample_dir):
    texts = dict(read_sample_texts(sample_dir))

    result = without_repeated_passages(spark, sample_dir).collect()

    for row in result:
        text = texts.pop(row.doc_id) or ""
        for start, end in reversed(re.findall(r"(\d+):(\d+)", row.removed)):
            text = text[: int(start)] + text[int(end) :]
        assert text == row.text
    assert (
        not texts and 0 < sum(row.removed_chars > 0 for row in result) < len(result) / 3
    )


def test_deduplicated_sample_has_no_repeated_fifty_word_passages(spark, sample_dir):
    def get_max_passage_frequency(texts):
        tokenized = (re.findall(r"[^\W_]+", (text or "").lower()) for text in texts)
        passages = (
            tuple(words[i : i + 50])
            for words in tokenized
            for i in range(len(words) - 49)
        )
        return max(Counter(map(hash, passages)).values())

    deduped = without_repeated_passages(spark, sample_dir).collect()

    assert (
        get_max_passage_frequency(text for _, text in read_sample_texts(sample_dir)) > 1
    )
    assert get_max_passage_frequency(row.text for row in deduped) == 1
