"""Tests for tokenization against the reference tokenizer, and for sequence packing invariants."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_texts
from tests.support import assert_same_rows, create_df
from tillwatch.llm.packing import (
    pack_minimum_slack_bins,
    pack_pieces,
    build_training_sequences,
)
from tillwatch.llm.queries import packed_sequences
from tillwatch.llm.tokens import ChunkEncoder, tokenize_documents

EDGE_CASE_STRINGS = [
    *"aZé9 .'!\n\t\r\x1c\x85\xa0 　漢\U0001f600",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for piece in range(math.ceil(len(ids) / capacity)):
            length = capacity if piece else (len(ids) - 1) % capacity + 1
            yield doc_id, piece, start, length, ids[start : start + length].tobytes()
            start += length


def get_sequence_lengths(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = ChunkEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_minimizes_slack_given_longest_item(lengths):
    remaining = sorted(lengths)
    for bin_items, bin_count in pack_minimum_slack_bins(Counter(lengths), 20):
        for _ in range(bin_count):
            sums = (
                sum(subset)
                for n in range(len(remaining))
                for subset in combinations(remaining[:-1], n)
            )
            assert sum(bin_items) == max(
                remaining[-1] + total for total in sums if remaining[-1] + total <= 20
            )
            for length in bin_items:
                remaining.remove(length)
    assert not remaining


def test_rejects_item_exceeding_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        list(pack_minimum_slack_bins({21: 1}, 20))


def test_sample_packing_is_near_optimal(spark, sample_dir):
    packed_rows = packed_sequences(spark, sample_dir).collect()

    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_token_pieces(read_sample_texts(sample_dir), 2048)
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    lengths = get_sequence_lengths(packed_rows, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_unpacking_sequences_recovers_all_pieces(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(300)]
    rows = [
        *enumerate([*texts, generate_text(rng, 20_000), " a" * 63, " a" * 64]),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize_documents(documents(spark, rows), get_tokenizer_path(), 64)

    packed_df = pack_pieces(pieces_df, 64, shard_pieces=500)

    expected = list(reference_token_pieces(rows, 64))
    assert_same_rows(packed_df.select(*pieces_df.columns), expected)
    get_sequence_lengths(packed_df.collect(), 64)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in build_training_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(unpacked, [(row[0], row[4]) for row in expected])


def test_duplicate_rows_are_distributed_across_shards(spark):
    pieces_df = create_df(spark, "length bigint", [(5,)] * 4000 + [(None,)])

    packed_rows = (
        pack_pieces(pieces_df, 10, shard_pieces=1001).filter("length > 0").collect()
    )

    assert len(get_sequence_lengths(packed_rows, 10)) <= 2002
    assert max(Counter(row.sequence_id % 4 for row in packed_rows).values()) < 1300
