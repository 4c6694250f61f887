"""Exact Jaccard similarity between item audiences."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.functions.words import bit_mask, word_index
from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.skew import salted_join
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage import materialize

_ITEMS_PER_BLOCK = 8192
_QUERY_BATCH_SIZE = 256


def find_similar_items(
    df: DataFrame, size: int, tile_size: int = 256, max_heavy: int = 512
) -> DataFrame:
    """Return the ``size`` most similar ``other`` items for each ``item``, with their ``rank``.

    ``df`` has the non-null integer columns ``member`` and ``item``; duplicates are ignored. A pair
    needs at least two ``shared`` members. Its ``similarity`` is the Jaccard index, and ties go to
    the smaller item ID. The result is exact, but avoids enumerating all pairs of a crawler's items:

    - Items with identical audiences, such as a long tail that only crawlers visit, are grouped by
      audience hash (``twins``). Only the first ``size`` + 1 of a group can be a nearest neighbour,
      so only those are compared.
    - The ``max_heavy`` most active members with more than ``tile_size`` items are heavy hitters,
      encoded in a bitmask per item. Pairs are generated only from the other (light) members, in
      tiles of about ``tile_size`` items per side, and the bitmasks complete their counts.
    - Those pairs give each item a similarity threshold. The item is compared with the other
      bitmasks only if heavy hitters alone could reach that threshold. The comparison runs block by
      block, and each block emits only its top matches.
    """
    df = materialize(df.select("member", "item").distinct())
    members = materialize(df.groupBy("member").agg(F.count("*").alias("reach")))
    heavy = (
        members.filter(F.col("reach") > tile_size)
        .orderBy(F.desc("reach"), "member")
        .limit(max_heavy)
    )
    heavy = np.array([row.member for row in heavy.collect()], np.int64)
    bit = F.when(
        F.col("reach") > tile_size, F.array_position(F.lit(heavy), F.col("member"))
    )
    members = members.withColumn("bit", F.nullif(bit, F.lit(0)) - 1)
    interactions = materialize(salted_join(df, members, ["member"]))

    items = materialize(_summarize_audiences(interactions, len(heavy) // 64 + 1))
    candidates = materialize(
        top_per_group(items, ["twins"], ["item"], size + 1, "place")
    )
    light_df = salted_join(
        interactions.filter(F.isnull("bit")), candidates.select("item"), ["item"]
    )
    light_matches = materialize(
        _best(_light_overlaps(light_df, candidates, tile_size), size)
    )
    all_matches = light_matches.drop("rank").union(
        _heavy_overlaps(candidates, light_matches, size)
    )
    measures = [F.max(name).alias(name) for name in ("shared", "similarity")]
    nearest = _best(all_matches.groupBy("item", "other").agg(*measures), size)

    representatives = candidates.filter(F.col("place") <= size).select(
        "twins", F.col("item").alias("other"), F.col("place").alias("rank")
    )
    exact_matches = items.join(candidates, "item", "left_anti").join(
        representatives, "twins"
    )
    return nearest.union(
        exact_matches.select("item", "other", "audience", F.lit(1.0), "rank")
    )


def _best(overlaps: DataFrame, size: int) -> DataFrame:
    return top_per_group(
        overlaps, ["item"], [F.desc("similarity"), "other"], size, "rank"
    )


def _summarize_audiences(interactions: DataFrame, words: int) -> DataFrame:
    """Return audience size, 128-bit hash and heavy hitters for items with two or more members."""
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(f"h{seed}")
        for seed in (1, 2)
    ]
    word_masks = (
        F.when(word_index("bit") == word, bit_mask("bit")) for word in range(words)
    )
    audiences = interactions.groupBy("item").agg(
        F.count("*").alias("audience"),
        F.struct(*digest).alias("twins"),
        F.count("bit").alias("heavy"),
        F.array(*[F.bit_or(mask.otherwise(0)) for mask in word_masks]).alias("mask"),
    )
    return audiences.filter(F.col("audience") > 1)


def _light_overlaps(light_df: DataFrame, items: DataFrame, tile_size: int) -> DataFrame:
    """Return item pairs sharing two or more members, at least one light, in both directions."""
    audiences = items.select("item", "audience", "mask")
    popcounts = F.zip_with(
        "mask", "other_mask", lambda left, right: F.bit_count(left.bitwiseAND(right))
    )
    overlaps = (
        _count_shared_members(light_df, tile_size)
        .join(audiences, "item")
        .join(audiences.toDF("other", "other_audience", "other_mask"), "other")
        .withColumn(
            "shared", F.aggregate(popcounts, F.col("shared"), lambda acc, x: acc + x)
        )
        .filter(F.col("shared") > 1)
    )
    union_size = F.col("audience") + F.col("other_audience") - F.col("shared")
    symmetric_pairs = F.array(
        F.struct("item", "other"),
        F.struct(F.col("other").alias("item"), F.col("item").alias("other")),
    )
    return overlaps.select(
        F.inline(symmetric_pairs),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )


def _count_shared_members(interactions: DataFrame, tile_size: int) -> DataFrame:
    """Count the shared members of each item pair, where ``item`` < ``other``."""
    num_buckets = F.ceil(F.col("reach") / tile_size).cast("int")
    # Tile (i, j) pairs a member's items in hash bucket i with those in bucket j, so each item is
    # replicated to all tiles in its bucket's row and column.
    replicated = interactions.select(
        "member",
        "item",
        F.pmod(F.hash("item"), num_buckets).alias("lane"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("facing"),
    ).withColumns({"i": F.least("lane", "facing"), "j": F.greatest("lane", "facing")})

    def collect_bucket_items(bucket_col: str) -> Column:
        return F.collect_list(F.when(F.col("lane") == F.col(bucket_col), F.col("item")))

    # Fix the partition count: tiles are small but expensive, and AQE would coalesce them.
    by_tile = replicated.repartition(
        get_shuffle_partitions(interactions.sparkSession), "member", "i", "j"
    )
    return (
        by_tile.groupBy("member", "i", "j")
        .agg(
            collect_bucket_items("i").alias("of_i"),
            collect_bucket_items("j").alias("of_j"),
        )
        .select("i", "j", F.explode("of_i").alias("a"), "of_j")
        .select("i", "j", "a", F.explode("of_j").alias("b"))
        .filter((F.col("i") != F.col("j")) | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("item"), F.greatest("a", "b").alias("other"))
        .agg(F.count("*").alias("shared"))
    )


def _heavy_overlaps(items: DataFrame, light_matches: DataFrame, size: int) -> DataFrame:
    """Return the top matches by heavy hitters alone, for items whose ranking they could change.

    A pair that also shares a light member is underestimated here, but ``light_matches`` has its
    exact score.
    """
    targets = items.filter(F.col("heavy") > 1).select(
        "item", "audience", "heavy", "mask"
    )
    thresholds = light_matches.filter(F.col("rank") == size).select(
        "item", F.col("similarity").alias("bar")
    )
    can_reach_threshold = F.col("heavy") / F.col("audience") >= F.coalesce(
        "bar", F.lit(0)
    )
    queries = materialize(
        targets.join(thresholds, "item", "left").filter(can_reach_threshold)
    )

    def compare_blocks(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        columns = zip(
            *_top_matches_by_bitmask(query_block, target_block.sort_by("item"), size)
        )
        return pa.table(
            [*map(np.concatenate, columns)], ["item", "other", "shared", "similarity"]
        )

    def group_by_tile(df: DataFrame, axis: str, other_axis: str) -> GroupedData:
        block = F.pmod(F.hash("item"), num_blocks[axis]).alias(axis)
        replicas = F.explode(
            F.sequence(F.lit(0), F.lit(num_blocks[other_axis] - 1))
        ).alias(other_axis)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return (
            df.select("*", block, replicas)
            .repartition(num_partitions, "i", "j")
            .groupBy("i", "j")
        )

    sides = {"i": queries, "j": targets}
    num_blocks = {
        axis: math.ceil(df.count() / _ITEMS_PER_BLOCK) or 1
        for axis, df in sides.items()
    }
    tiles = group_by_tile(queries, "i", "j").cogroup(group_by_tile(targets, "j", "i"))
    return tiles.applyInArrow(
        compare_blocks, "item bigint, other bigint, shared bigint, similarity double"
    )


def _top_matches_by_bitmask(
    queries: pa.Table, targets: pa.Table, size: int
) -> Iterator[tuple]:
    """Yield arrays of query items, top ``targets``, shared heavy-hitter counts and similarities."""

    def unpack_table(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = np.unpackbits(np.asarray(pc.list_flatten(table["mask"])).view(np.uint8))
        matrix = bits.reshape(len(table), -1).astype(np.float32)
        return table["item"].to_numpy(), table["audience"].to_numpy(), matrix

    yield *np.empty((3, 0), np.int64), np.empty(0)
    if not len(targets):
        return
    target_ids, target_audiences, target_bits = unpack_table(targets)
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        ids, audiences, bits = unpack_table(queries.slice(offset, _QUERY_BATCH_SIZE))
        shared = bits @ target_bits.T
        shared[(shared < 2) | (ids[:, None] == target_ids)] = 0
        similarity = shared / (audiences[:, None] + target_audiences - shared)
        for _ in range(size):
            # On ties, argmax returns the first index, which is the smallest item ID.
            cols = similarity.argmax(axis=1)
            rows = np.flatnonzero(similarity[np.arange(len(ids)), cols])
            best = rows, cols[rows]
            yield ids[rows], target_ids[cols[rows]], shared[best].astype(
                np.int64
            ), similarity[best]
            similarity[best] = 0
