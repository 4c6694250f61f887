"""Pack document pieces into training sequences with the minimum bin slack heuristic."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.documents import unwrap_columns, wrap_columns
from tillwatch.storage import materialize


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    ``pieces`` needs a ``length`` column, as produced by ``tokenize_documents``; a length above
    ``capacity`` raises an error. Pieces are hash-partitioned evenly into shards of about
    ``shard_pieces`` rows, regardless of length or id, and each shard is packed by
    ``pack_minimum_slack_bins``. Each shard follows the length distribution of the corpus, so the
    sharding overhead is less than one sequence in thousands.

    Offsets are contiguous and start at 0. Duplicate rows are packed separately, and pieces of equal
    length are interchangeable. Null or negative lengths are treated as zero. Empty input produces
    empty output. Other columns, including ids, are preserved unless an output column has the same
    name.
    """
    materialized = materialize(
        wrap_columns(pieces, size=F.greatest(F.col("length").cast("bigint"), F.lit(0)))
    )
    n_shards = max(math.ceil(materialized.count() / shard_pieces), 1)
    # The materialized row index distinguishes duplicate rows and is stable across task retries.
    row_hash = F.xxhash64(F.col("row").cast("string"), "_metadata.row_index")
    sharded = materialized.select(
        "row", "size", row_hash.alias("lot"), F.pmod(row_hash, n_shards).alias("shard")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("size", "ascending"), ("lot", "ascending")])
        local_ids, offsets = _place(shard["size"].to_numpy(), capacity)
        sequence_ids = local_ids * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        materialized.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return unwrap_columns(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, and list the ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(pieces.ids, F.lit(b""), lambda acc, x: F.concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        pieces.doc_id.alias("doc_ids"),
        pieces.offset.alias("offsets"),
    )


def pack_minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack items into bins, yielding each bin pattern (its item lengths) and its repeat count.

    ``counts`` maps each positive length to its number of items. A bin is seeded with the longest
    remaining item, which must be placed anyway, and filled with the combination of other items that
    minimizes slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). The
    pattern stays optimal until one of its lengths runs out, so it is repeated as often as the
    remaining counts allow.
    """
    available, lengths = dict(counts), sorted(counts)
    if lengths and lengths[-1] > capacity:
        raise ValueError(
            f"a piece of {lengths[-1]} tokens exceeds the capacity of {capacity}"
        )
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = [longest, *_solve_subset_sum(lengths, available, capacity - longest)]
        available[longest] += 1
        pattern_counts = Counter(pattern)
        n_repeats = min(
            available[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            available[length] -= count * n_repeats
            if not available[length]:
                lengths.remove(length)
        yield pattern, n_repeats


def _solve_subset_sum(
    lengths: list[int], available: Mapping[int, int], capacity: int
) -> list[int]:
    """Solve subset sum with a bitset in which bit n is set if the sum n is reachable.

    Long items are tried first and the search stops at the first exact fit, which saves the short
    items for the bins that need them.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(available[length]):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break

    selected = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def _place(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the sequence index and offset of each item. ``sizes`` must be sorted ascending."""
    placement = np.zeros((2, len(sizes)), np.int64)
    counts = Counter(sizes[sizes > 0].tolist())
    next_row = dict(zip(counts, np.searchsorted(sizes, list(counts)).tolist()))
    n_bins = 0
    for pattern, n_repeats in pack_minimum_slack_bins(counts, capacity):
        offset = 0
        for length in pattern:
            rows = slice(next_row[length], next_row[length] + n_repeats)
            placement[0, rows], placement[1, rows] = (
                np.arange(n_bins, n_bins + n_repeats),
                offset,
            )
            next_row[length] += n_repeats
            offset += length
        n_bins += n_repeats
    return placement
