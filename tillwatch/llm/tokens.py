"""Tokenize documents and split them into pieces that fit a model's context window."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillwatch.llm.batches import strings_from_offsets, slice_by_bytes
from tillwatch.llm.documents import text_or_empty

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_BYTES_PER_VOCABULARY = 2**25


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each document, append ``end_id`` and split it only if it exceeds ``capacity`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only the driver needs to read.
    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` offset in the document,
    its ``length`` and its token ``ids`` as little-endian unsigned 32-bit integers. Only the first
    piece of a document can be shorter than ``capacity``.

    Null or empty text encodes to just ``end_id``. Rows are encoded independently, so ``doc_id`` may
    be null and duplicate rows produce duplicate pieces. Empty input gives empty output. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ChunkEncoder(tokenizer_json.value)
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            rows = (
                row
                for doc_id, ids in encoded
                for row in _split_into_pieces(doc_id, ids + eos_bytes, capacity)
            )
            while batch_rows := list(islice(rows, 1024)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(batch_rows, pa.struct(_PIECES_SCHEMA))
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(encode_partition, from_arrow_schema(_PIECES_SCHEMA))


class ChunkEncoder:
    """A tokenizer wrapper that produces the same ids but encodes each distinct word only once.

    A plain byte-level tokenizer pre-tokenizes with a fixed regex and never merges across splits.
    Texts are chunked where that regex is guaranteed to split, and the chunks are deduplicated
    across a batch before encoding. For any other tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._splits_by_pattern = _is_plain_byte_level(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._merges_words = self._splits_by_pattern and not any(
            token.strip().isalpha() or token.isspace() for token in self._added
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, packed as four bytes per id."""
        for text_batch in slice_by_bytes(texts, _BYTES_PER_VOCABULARY):
            chunks, first_chunks_by_part = zip(
                *map(self._chunks, slice_by_bytes(text_batch))
            )
            dict_encoded = pa.chunked_array(chunks).dictionary_encode()
            distinct_chunks = (
                chunk
                for part in slice_by_bytes(dict_encoded.chunk(0).dictionary)
                for chunk in part.tolist()
            )
            ids_by_chunk = pa.array(
                map(self._ids_of, distinct_chunks), pa.large_binary()
            )
            for part, first_chunks in zip(dict_encoded.chunks, first_chunks_by_part):
                _, offsets, data = ids_by_chunk.take(part.indices).buffers()
                bounds = np.frombuffer(offsets, np.int64)[first_chunks].tolist()
                yield from (
                    data[start:stop].to_pybytes() for start, stop in pairwise(bounds)
                )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks plus a trailing empty one, and the index of each text's first chunk."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b"".join(raw_texts), np.uint8)
        starts = np.cumsum([0, *map(len, raw_texts)])
        is_split = _find_safe_splits(data)
        for text, (start, stop) in zip(raw_texts, pairwise(starts)):
            if not self._splits_by_pattern or any(
                token in text for token in self._added
            ):
                is_split[start:stop] = False
        is_split[starts] = True
        split_offsets = np.flatnonzero(is_split)
        return strings_from_offsets(
            data, np.append(split_offsets, len(data))
        ), np.searchsorted(split_offsets, starts)

    def _ids_of(self, chunk: str) -> bytes:
        if self._merges_words and chunk.isascii() and chunk.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split a plain ASCII word, so call the model directly.
            ids = [token.id for token in self._merge(chunk.replace(" ", "Ġ"))]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return expected_config.items() <= pre_tokenizer_config.items()


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the split points after a word's last letter and before its leading space."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace only uses the UTF-8 lead bytes C2 and E1 to E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    return is_split


def _split_into_pieces(
    doc_id: int | None, ids: bytes, capacity: int
) -> Iterator[tuple]:
    ends = reversed(range(len(ids) // ID_BYTES, 0, -capacity))
    for piece_index, (start, end) in enumerate(pairwise([0, *ends])):
        yield doc_id, piece_index, start, end - start, ids[
            start * ID_BYTES : end * ID_BYTES
        ]
