"""Hash-based deduplication of lines, paragraphs and passages across a corpus."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.batches import JoinedTexts, find_true_runs, slice_by_bytes
from tillwatch.llm.documents import (
    document_key,
    text_or_empty,
    unwrap_columns,
    join_annotations,
    wrap_columns,
)
from tillwatch.llm.repeats import with_first_occurrence
from tillwatch.storage import materialize

LINE_END = r"\n"
PARAGRAPH_END = r"\n(?:[^\S\n]*+\n)+"

_SPACE = ord(" ")
_SPAN_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("first_doc_id", pa.int64()),
        ("first_start", pa.int32()),
    ]
)
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE)), ("chars", pa.int64())]
)


@dataclass(frozen=True)
class TextSegmenter:
    """Splits texts into segments for comparison. Words are case-insensitive alphanumeric runs.

    Any ``separator``-terminated span with at least one word is a segment. To also catch passages
    quoted mid-line, selected windows of ``window_words`` words are segments too. Window selection
    depends only on content, so any two texts that share ``passage_words`` consecutive words share a
    segment (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). The
    segments cover such a passage except for at most ``passage_words - window_words`` words at
    either end. Set ``passage_words`` to ``None`` to disable windows.
    """

    separator: str = LINE_END
    passage_words: int | None = 50
    window_words: int = 40

    def of(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Return each segment's text index, start and end offsets in that text, and digest."""
        joined = JoinedTexts(texts)
        case_folded = joined.translated(_normalize_char)
        in_word = case_folded != _SPACE
        word_starts, word_ends = find_true_runs(in_word)
        in_word[word_ends] = True
        normalized = case_folded[in_word]
        word_offsets = np.append(0, np.cumsum(word_ends - word_starts + 1))

        ends = [match.end() for match in re.finditer(self.separator, joined.text)]
        bounds = np.union1d(joined.starts, np.array(ends, np.int64))
        first_words = np.searchsorted(word_starts, bounds)
        nonempty_segments = np.flatnonzero(np.diff(first_words))
        window_starts = self._windows(
            normalized, word_offsets, joined.owners(word_starts)
        )
        window_ends = window_starts + self.window_words

        starts = np.append(bounds[nonempty_segments], word_starts[window_starts])
        ends = np.append(bounds[nonempty_segments + 1], word_ends[window_ends - 1])
        normalized_starts = word_offsets[
            np.append(first_words[nonempty_segments], window_starts)
        ].tolist()
        normalized_ends = word_offsets[
            np.append(first_words[nonempty_segments + 1], window_ends)
        ].tolist()
        view = memoryview(normalized)
        digests = [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(normalized_starts, normalized_ends)
        ]
        text_indices = joined.owners(starts)
        return (
            text_indices,
            starts - joined.starts[text_indices],
            ends - joined.starts[text_indices],
            digests,
        )

    def _windows(
        self, normalized: np.ndarray, word_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the starting word index of each window that has the minimum hash in a passage."""
        if not self.passage_words or len(text_indices) < self.passage_words:
            return np.empty(0, np.int64)
        char_sums = np.add.reduceat(normalized, word_offsets[:-1]).astype(np.uint64)
        prefix_sums = np.cumsum(
            np.append(
                np.uint64(0), _mix_bits(char_sums << 21 | normalized[word_offsets[:-1]])
            )
        )
        hashes = _mix_bits(
            prefix_sums[self.window_words :] - prefix_sums[: -self.window_words]
        )
        windows_per_passage = self.passage_words - self.window_words + 1
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            hashes, windows_per_passage
        ).argmin(axis=1)
        passage_starts = np.flatnonzero(
            text_indices[: len(min_offsets)] == text_indices[self.passage_words - 1 :]
        )
        window_starts = passage_starts + min_offsets[passage_starts]
        return window_starts[np.diff(window_starts, prepend=-1) > 0]


def dedup_substrings(
    docs: DataFrame,
    units: TextSegmenter = TextSegmenter(),
    rank: Column | None = None,
    min_words: int = 1,
) -> DataFrame:
    """Remove segments of ``text``, as defined by ``units``, that occur earlier in the corpus.

    Occurrences are ordered by ``rank`` (an expression over the row, nulls last), then by id, then
    by offset. ``removed`` lists the removed spans with their ``start`` and ``end`` code point
    offsets into the original text; ``first_doc_id`` and ``first_start`` locate the first occurrence
    of each span's first segment. ``removed_chars`` is their total length. Only digests and offsets
    are aggregated, and the texts are shuffled once.

    Duplicate segments with no word between them form a run. A run is retained only if the text has
    other words and the run has fewer than ``min_words`` words, counted both by splitting on
    whitespace and by the segmenter's definition of a word.

    Every row is returned, even if all its text is removed, and null text becomes empty. Null ids
    sort last. Rows with the same rank, id and text are treated as one document and get the same
    result; other ties are broken by a hash of the text. There is no limit on text length. Empty
    input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    doc_key = document_key() if rank is None else document_key(rank)
    texts = docs.select(doc_key.alias("doc"), text_or_empty().alias("text"))
    duplicates = with_first_occurrence(materialize(_hash_segments(texts, units))).where(
        "place > first"
    )

    first_occurrence = F.col("first.doc_id").alias("first_doc_id"), F.col(
        "first.start"
    ).alias("at")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("place.start", "end", *first_occurrence))
    ).alias("cuts")
    spans_by_doc = duplicates.groupBy(
        F.col("place").dropFields("start").alias("doc")
    ).agg(sorted_spans)
    annotated = join_annotations(
        wrap_columns(docs, doc=doc_key), materialize(spans_by_doc), "doc"
    )

    def dedup_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), spans.as_py() or [])
            for text, spans in zip(texts, span_lists)
        )
        return pa.array(
            (
                _remove_spans(text, _filter_removable_spans(text, spans, min_words))
                for text, spans in pairs
            ),
            _REMOVAL_RESULT_TYPE,
        )

    result = F.arrow_udf(dedup_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        text_or_empty("row.text"), "cuts"
    )
    return unwrap_columns(
        annotated, text=result.text, removed=result.spans, removed_chars=result.chars
    )


def _hash_segments(texts: DataFrame, units: TextSegmenter) -> DataFrame:
    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_slice in slice_by_bytes(batch["text"]):
                text_indices, starts, ends, digests = units.of(text_slice.to_pylist())
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(text_indices + row_offset),
                        "start": starts.astype(np.int32),
                        "end": ends.astype(np.int32),
                        "digest": pa.array(digests, pa.binary()),
                    }
                )
                row_offset += len(text_slice)

    schema = texts.select("doc").schema.add("start", "integer").add("end", "integer")
    segments = texts.mapInArrow(segment_partition, schema.add("digest", "binary"))
    return segments.select(F.struct("doc.*", "start").alias("place"), "end", "digest")


def _filter_removable_spans(text: str, spans: list[dict], min_words: int) -> list[dict]:
    """Select the sorted ``spans`` whose run reaches ``min_words`` or covers every word in ``text``."""
    removable = []
    for start, end, run in _group_adjacent_spans(text, spans):
        passage = text[start:end]
        is_long = len(passage.split()) >= min_words or _has_min_words(
            text, start, end, min_words
        )
        if is_long or not (
            _has_min_words(text, end, len(text)) or _has_min_words(text, 0, start)
        ):
            removable += run
    return removable


def _group_adjacent_spans(text: str, spans: list[dict]) -> list[list]:
    """Group sorted ``spans`` with no word between them into ``[start, end, spans]`` runs."""
    runs, cursor = [], 0
    for span in spans:
        if not runs or _has_min_words(text, cursor, span["start"]):
            runs.append([span["start"], cursor, []])
        runs[-1][1] = cursor = max(cursor, min(span["end"], len(text)))
        runs[-1][2].append(span)
    return runs


def _has_min_words(text: str, start: int, end: int, min_words: int = 1) -> bool:
    """Check whether ``text[start:end]`` has at least ``min_words`` words, stopping early if so."""
    char_runs = groupby(
        range(start, end), lambda offset: _normalize_char(text[offset]) != " "
    )
    return any(
        islice((True for is_word, _ in char_runs if is_word), min_words - 1, None)
    )


def _remove_spans(text: str, spans: list[dict]) -> tuple[str, list[tuple], int]:
    """Remove sorted ``spans`` and return the remaining text, merged spans and removed length."""
    retained_parts, merged_spans, cursor = [], [], 0
    for span in spans:
        start = span["start"]
        end = min(span["end"], len(text))
        if start >= cursor:
            retained_parts.append(text[cursor:start])
            merged_spans.append([start, end, span["first_doc_id"], span["at"]])
        merged_spans[-1][1] = cursor = max(cursor, end)
    remaining_text = "".join([*retained_parts, text[cursor:]])
    return (
        remaining_text,
        list(map(tuple, merged_spans)),
        len(text) - len(remaining_text),
    )


def _normalize_char(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LNM" else " "


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> 32) * np.uint64(0x9E3779B97F4A7C15)
