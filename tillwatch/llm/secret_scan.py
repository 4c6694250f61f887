"""Detect secrets in text, including nested encoded or compressed content."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillwatch.llm.batches import map_text_batches
from tillwatch.llm.layers import code_point_offsets, decode_layers
from tillwatch.llm.spans import (
    VIA_PATTERN,
    SPANS_TYPE,
    Span,
    sort_and_deduplicate_spans,
)

UNSCANNED = "unscanned"

# Maps each secret kind to its regex and the minimum length of the regex's last capture group.
SECRET_RULES = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f][0-9a-f]{15,})", 16),
}


@dataclass(frozen=True)
class SecretScanner:
    """Applies ``rules`` to a text and to every layer that can be decoded from it.

    Supported layers, nested to any depth, are URL and form escapes; backslash escapes, entities,
    full-width forms, invisible characters and UTF-16; base64 and hex; and gzip, zlib, bzip2, xz and
    zstd. Corrupt archives are decoded as far as possible. Each layer is limited to ``max_growth``
    times the input size plus ``spare_bytes``, minus half of the bytes already decoded. A layer over
    the limit, such as a decompression bomb, is reported as an ``unscanned`` span rather than
    treated as clean, and scanning continues with the remaining layers.
    """

    rules: Mapping[str, tuple[bytes, int]] = field(default_factory=SECRET_RULES.copy)
    max_growth: int = 32
    spare_bytes: int = 2**25

    def scan(self, text: str) -> list[Span]:
        """Return the sorted spans of the secrets in ``text``.

        ``via`` lists the enclosing encodings, outermost first. The span of an escaped secret covers
        only its own characters, while a secret inside an encoded block spans the whole block.
        """
        data, byte_spans = text.encode(), []
        for layer in decode_layers(
            data, self.max_growth * len(data) + self.spare_bytes
        ):
            for kind, start, end in self._matches(layer.data):
                encodings = reversed(
                    [ancestor.encoding for ancestor in layer.lineage()]
                )
                byte_spans.append(
                    Span(
                        kind,
                        *layer.origin(start, end),
                        ">".join(encodings) or VIA_PATTERN,
                    )
                )
            if layer.oversized:
                byte_spans.append(
                    Span(UNSCANNED, *layer.origin(0, len(layer.data)), "allowance")
                )
        offsets = code_point_offsets(
            data, {offset for span in byte_spans for offset in span[1:3]}
        )
        spans = (
            span._replace(start=offsets[span.start], end=offsets[span.end])
            for span in byte_spans
        )
        return sort_and_deduplicate_spans(spans, [*self.rules, UNSCANNED])

    def _matches(self, data: bytes) -> list[tuple[str, int, int]]:
        return [
            (kind, *match.span())
            for kind, (pattern, min_length) in self.rules.items()
            for match in re.finditer(pattern, data)
            if len(match[match.lastindex or 0]) >= min_length
        ]


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``secrets`` column with the spans that ``scanner`` finds in the full ``text``.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets into the original text, and
    ``via``, which is "pattern" if no decoding was needed. Spans with the same start are sorted in
    rule order. Null or empty text produces no spans. Rows are scanned independently without a
    shuffle, so ids may be null or duplicated, and empty input gives empty output. Other columns are
    preserved, but an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        map_text_batches(lambda texts: [*map(scanner.scan, texts)], SPANS_TYPE),
    )
