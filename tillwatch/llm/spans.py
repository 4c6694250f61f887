"""Typed text spans reported by the secret and PII scanners."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.documents import let, text_or_empty

VIA_PATTERN = "pattern"

SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("via", pa.string()),
        ]
    )
)


class Span(NamedTuple):
    """A code point range ``[start, end)`` in a text; ``via`` records how it was detected."""

    kind: str
    start: int
    end: int
    via: str = VIA_PATTERN


def sort_and_deduplicate_spans(
    spans: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Sort spans by start, position in ``kinds`` and end, keeping the first of any duplicates."""
    spans_by_key = {}
    for span in spans:
        spans_by_key.setdefault((span.start, kinds.index(span.kind), span.end), span)
    return [spans_by_key[key] for key in sorted(spans_by_key)]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def redact_spans(spans: Column) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``[KIND]`` placeholders, merging overlaps."""

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def replace_span(acc: Column, span: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            extended_text = F.concat(
                acc.text, slice_text(acc.end, span.start), placeholder
            )
            text = F.when(span.start < acc.end, acc.text).otherwise(extended_text)
            return F.struct(
                text.alias("text"), F.greatest(acc.end, span.end).alias("end")
            )

        def append_remainder(acc: Column) -> Column:
            return F.concat(acc.text, slice_text(acc.end, F.size(characters)))

        initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
        return F.aggregate(spans, initial, replace_span, append_remainder)

    text = text_or_empty()
    return F.when(F.size(spans) > 0, let(F.split(text, ""), redact)).otherwise(text)
