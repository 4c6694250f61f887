"""Decode nested encodings in a text while tracking byte offsets into the original."""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, pairwise

import xxhash
import zstandard

_ESCAPE = re.compile(
    rb"%(?P<url>[0-9A-Fa-f]{2})"
    rb"|\\(?:x|u00|U000000)(?P<hex>[0-9A-Fa-f]{2})"
    rb"|\\(?P<itself>[\"'/\\])"
    rb"|\\(?P<blank>[nrt])"
    rb"|\+(?P<form>(?=%3[ADad])|(?<=%3[ADad]\+))"
    rb"|&(?P<named>amp|quot|apos|lt|gt|equals|colon|plus|sol|percnt);"
    rb"|&\#(?:[xX]0*(?P<entity>[0-9A-Fa-f]{2})|0*(?P<decimal>1?[0-9]{1,2}));"
    rb"|\xef(?P<fullwidth>\xbc[\x81-\xbf]|\xbd[\x80-\x9e])"
    rb"|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad"
)
_BASE64 = re.compile(
    rb"(?<![\w+/-])[\w+/-]{20,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+={0,2}"
)
_UTF16 = re.compile(rb"\x00(?:[\s!-~]\x00){7,}+[\s!-~]?")
_HEX = re.compile(rb"(?:[0-9A-Fa-f]{2})++")
_STREAM_HEADER = re.compile(
    rb"\x1f\x8b\x08|x[\x01\x9c\xda]|\Ax\^|BZh[1-9]1AY|\xfd7zXZ\x00|\(\xb5/\xfd"
)
_FROM_URL_ALPHABET = bytes.maketrans(b"-_", b"+/")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITESPACE_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t"}
# Zstandard accepts no output limit, but a chunk of this size expands to at most a few megabytes.
_DECOMPRESS_CHUNK_BYTES = 256


@dataclass(frozen=True)
class Layer:
    """Bytes decoded from part of the ``parent`` layer using ``encoding``.

    ``edits`` lists each decoded span, in order, as ``(start, end, parent_start, parent_end)``.
    Bytes outside those spans were copied unchanged. An ``oversized`` layer may be truncated and is
    not decoded further.
    """

    data: bytes
    encoding: str = ""
    parent: Layer | None = None
    edits: list[tuple[int, int, int, int]] = field(default_factory=list)
    oversized: bool = False

    def lineage(self) -> Iterator[Layer]:
        """Yield this layer and its ancestors, excluding the original text."""
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map the byte range from ``start`` to ``end`` back to its range in the original text."""
        for layer in self.lineage():
            start = layer._source(start)[0]
            end = layer._source(end - 1)[1]
        return start, end

    def _source(self, offset: int) -> tuple[int, int]:
        index = bisect_right(self.edits, offset, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = (
            self.edits[index] if index >= 0 else (0, 0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1

    def _part(self, data: bytes, encoding: str, start: int, end: int) -> Layer:
        return Layer(data, encoding, self, [(0, len(data), start, end)])


def decode_layers(data: bytes, byte_budget: int) -> Iterator[Layer]:
    """Yield ``data`` and every nested layer, breadth first, until nothing new can be decoded.

    Layers are deduplicated by content and source range, which breaks cycles such as archives that
    contain themselves. A layer larger than the remaining ``byte_budget`` is marked as oversized.
    Each layer reduces the budget by half its size, which bounds the work without letting a single
    decompression bomb starve later layers.
    """
    worklist, seen = deque([Layer(data)]), set()
    yield worklist[0]
    while worklist:
        parent = worklist.popleft()
        for layer in _decode_inner_layers(parent, lambda: byte_budget):
            if not layer.data:
                continue
            within_budget = len(layer.data) <= byte_budget
            byte_budget -= (min(len(layer.data), byte_budget) + 1) // 2
            dedup_key = xxhash.xxh3_128_digest(layer.data), layer.origin(
                0, len(layer.data)
            )
            if not within_budget:
                yield replace(layer, oversized=True)
            elif dedup_key not in seen:
                seen.add(dedup_key)
                worklist.append(layer)
                yield layer


def code_point_offsets(data: bytes, byte_offsets: set[int]) -> dict[int, int]:
    """Map each byte offset in UTF-8 ``data`` to the number of code points that start before it."""
    offsets, previous = {0: 0}, 0
    for byte_offset in sorted(byte_offsets):
        n_code_points = len(
            data[previous:byte_offset].translate(None, _CONTINUATION_BYTES)
        )
        offsets[byte_offset], previous = offsets[previous] + n_code_points, byte_offset
    return offsets


def _decode_inner_layers(
    parent: Layer, get_budget: Callable[[], int]
) -> Iterator[Layer]:
    yield from _unescape_layer(parent)
    yield from _decode_base64_or_hex(parent)
    for match in _UTF16.finditer(parent.data):
        start = max(match.start() - 1, 0)
        decoded = parent.data[start : match.end()].replace(b"\0", b"")
        yield parent._part(decoded, "unicode", start, match.end())
    for header in _STREAM_HEADER.finditer(parent.data):
        yield _decompress_layer(parent, header, get_budget() + 1)


def _unescape_layer(parent: Layer) -> Iterator[Layer]:
    """Decode one level of escapes, yielding the whole layer so that matches keep their context."""
    data = bytearray()
    edits = []
    cursor = 0
    encodings = set()
    for escape in _ESCAPE.finditer(parent.data):
        data += parent.data[cursor : escape.start()]
        decoded = _decode_escape(escape)
        cursor = escape.end()
        edits.append((len(data), len(data) + len(decoded), *escape.span()))
        data += decoded
        encodings.add("url" if escape.lastgroup in ("url", "form") else "unicode")
    if edits:
        yield Layer(
            bytes(data) + parent.data[cursor:],
            "+".join(sorted(encodings)),
            parent,
            edits,
        )


def _decode_escape(escape: re.Match) -> bytes:
    match escape.lastgroup:
        case "url" | "hex" | "entity":
            return bytes([int(escape[escape.lastgroup], 16)])
        case "decimal":
            return bytes([int(escape["decimal"])])
        case "itself":
            return escape["itself"]
        case "blank":
            return _WHITESPACE_ESCAPES[escape["blank"]]
        case "form":
            return b" "
        case "named":
            return html.unescape(escape[0].decode()).encode()
        case "fullwidth":
            return bytes([ord(escape[0].decode()) - 0xFEE0])
    return b""


def _decode_base64_or_hex(parent: Layer) -> Iterator[Layer]:
    for match in _BASE64.finditer(parent.data):
        encoded = match[0].translate(_FROM_URL_ALPHABET, b"=\r\n")
        # A path or name may directly precede the payload, so try all four alignments.
        for offset in range(4):
            end = len(encoded) - ((len(encoded) - offset) % 4 == 1)
            decoded = binascii.a2b_base64(encoded[offset:end] + b"==")
            yield parent._part(decoded, "base64", *match.span())
        if _HEX.fullmatch(encoded):
            yield parent._part(binascii.a2b_hex(encoded), "hex", *match.span())


def _decompress_layer(parent: Layer, header: re.Match, max_bytes: int) -> Layer:
    """Decompress the stream at ``header``, stopping at ``max_bytes`` of output or corrupt data."""
    start, size = header.start(), len(parent.data)
    boundaries = chain(range(start, size, _DECOMPRESS_CHUNK_BYTES), [size])
    codec, content, end, is_corrupt = _decompress_chunks(header, boundaries, max_bytes)
    if is_corrupt:
        # A failed call returns no partial output, so retry the failed chunk byte by byte.
        boundaries = chain(
            range(start, end, _DECOMPRESS_CHUNK_BYTES), range(end, size + 1)
        )
        codec, content, end, _ = _decompress_chunks(header, boundaries, max_bytes)
    return parent._part(bytes(content[:max_bytes]), codec, start, end)


def _decompress_chunks(
    header: re.Match, boundaries: Iterable[int], max_bytes: int
) -> tuple[str, bytearray, int, bool]:
    """Decompress chunk by chunk, returning the codec, content, input end offset and error flag."""
    (codec, decompressor), content = _create_decompressor(header[0]), bytearray()
    for start, end in pairwise(boundaries):
        limit_args = () if codec == "zstd" else (max_bytes - len(content),)
        try:
            content += decompressor.decompress(header.string[start:end], *limit_args)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            return codec, content, start, True
        if decompressor.eof or len(content) >= max_bytes:
            break
    return codec, content, end - len(decompressor.unused_data), False


def _create_decompressor(header: bytes) -> tuple[str, object]:
    if header.startswith(b"("):
        return "zstd", zstandard.ZstdDecompressor().decompressobj()
    if header.startswith(b"BZ"):
        return "bzip2", bz2.BZ2Decompressor()
    if header.startswith(b"\xfd"):
        return "xz", lzma.LZMADecompressor(memlimit=2**27)
    return "zlib" if header.startswith(b"x") else "gzip", zlib.decompressobj(
        zlib.MAX_WBITS | 32
    )
