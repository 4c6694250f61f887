"""Detect near-duplicate documents with SimHash, using pivot distances to prune candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import map_text_batches
from tillwatch.llm.documents import (
    document_key,
    unwrap_columns,
    join_annotations,
    wrap_columns,
)
from tillwatch.operators.components import connected_components, union_sets
from tillwatch.operators.skew import salted_join
from tillwatch.storage import materialize

_SEED = 42
# Shuffling one more replica of a fingerprint costs about as much as scanning a bucket of this size.
_MIN_BUCKET_SIZE_TO_REPLICATE = 128


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matching within ``max_distance`` bits.

    The remaining fields affect performance only, never the result. Fingerprints are compared only
    if they agree on ``key_blocks`` bit blocks; more blocks mean smaller buckets but more
    replication. By default the block count is derived from the number of fingerprints. Buckets are
    split into parts of about ``part_rows`` rows, and each task prunes candidate pairs using their
    distances to ``pivots`` fixed fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_blocks: int | None = None
    part_rows: int = 1024
    pivots: int = 16

    def fingerprint(self) -> Column:
        """Return the fingerprint of the ``text`` column as a signed 64-bit integer.

        A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased
        shingles. Text shorter than a shingle counts as one shingle; text with no words gives zero.
        """
        shingle_words = self.shingle_words

        def fingerprint_batch(texts: list[str]) -> np.ndarray:
            return np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts),
                np.int64,
            )

        return map_text_batches(fingerprint_batch, pa.int64())

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges that connect all ``fingerprints`` within ``max_distance`` of each other.

        The input must be materialized and distinct. Each task reduces its edges to a spanning
        forest, so the edge count for a dense cluster is linear in its size per tile, not quadratic.
        """
        pivots = np.random.default_rng(_SEED).integers(
            2**64, size=self.pivots, dtype=np.uint64
        )
        max_distance = self.max_distance

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile_ids, batch_fingerprints in _rebatch_by_tile(batches):
                yield _find_spanning_edges(
                    tile_ids, batch_fingerprints, pivots, max_distance
                )

        tiles = (
            self._tiles(fingerprints).repartition("tile").sortWithinPartitions("tile")
        )
        return tiles.mapInArrow(find_edges, "one bigint, other bigint")

    def cheapest_key_blocks(self, num_fingerprints: int) -> int:
        """Return the key block count that best balances replication against bucket collisions.

        With fixed-width keys, random collisions would make every bucket grow linearly with the
        corpus, and the search would be quadratic.
        """

        def estimate_cost(key_blocks: int) -> float:
            num_blocks = self.max_distance + key_blocks
            expected_collisions = num_fingerprints / 2 ** (64 * key_blocks / num_blocks)
            return math.comb(num_blocks, key_blocks) * (
                _MIN_BUCKET_SIZE_TO_REPLICATE + expected_collisions
            )

        return min(range(2, 9), key=estimate_cost)

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Assign fingerprints to bounded-size tiles so that every matching pair shares a tile.

        A matching pair differs in at most ``max_distance`` blocks, so it agrees under at least one
        mask. Large buckets are split into parts, and each pair of parts forms a tile.
        """
        key_blocks = self.key_blocks or self.cheapest_key_blocks(fingerprints.count())
        num_blocks = self.max_distance + key_blocks
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        key_masks = np.array(
            [sum(subset) for subset in combinations(block_masks, key_blocks)], np.uint64
        )
        bucket_keys = [
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in key_masks.view(np.int64).tolist()
        ]
        bucketed = fingerprints.select(
            "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
        )
        candidate_buckets = (
            bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
        )

        num_parts = F.ceil(F.col("count") / self.part_rows)
        part = F.pmod(F.xxhash64("fingerprint"), num_parts)
        other_part = F.col("other")
        tile_id = F.xxhash64(
            "bucket", F.least(part, other_part), F.greatest(part, other_part)
        )
        return (
            salted_join(bucketed, candidate_buckets, ["bucket"])
            .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
            .filter((part != other_part) | (num_parts == 1))
            .select(tile_id.alias("tile"), "fingerprint")
        )


def near_duplicate_groups(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and is
    null only if all of those ids are null. Null and blank texts have fingerprint zero and are
    matched like any other. Texts are never truncated. Duplicate rows are preserved, empty input
    gives empty output, and other columns are ignored. Fingerprints are deduplicated before the
    search.
    """
    fingerprints = _compute_fingerprints(docs, simhash)
    labelled = salted_join(
        fingerprints, _find_representatives(fingerprints, simhash), ["fingerprint"]
    )
    return labelled.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each ``near_duplicate_groups`` group.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are reduced to
    one. Empty input gives empty output.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, simhash), simhash
    )
    retained_keys = materialize(
        representatives.filter("first = leader").select(F.col("first").alias("doc"))
    )
    retained_docs = join_annotations(
        wrap_columns(docs, doc=document_key()), retained_keys, "doc", "inner"
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return unwrap_columns(
        retained_docs.withColumn("copy", row_number).filter(F.col("copy") == 1)
    )


def _compute_fingerprints(docs: DataFrame, simhash: SimHash) -> DataFrame:
    columns = document_key().alias("doc"), simhash.fingerprint().alias("fingerprint")
    return materialize(docs.select(*columns))


def _find_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each fingerprint's lowest document key (``first``) and its component's (``leader``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    )
    components = connected_components(simhash.links(distinct))
    members = materialize(
        distinct.join(components.toDF("fingerprint", "root"), "fingerprint")
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = salted_join(members, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.nvl("leader", "first")
    )


def _compute_simhash(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _find_spanning_edges(
    tile_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the matching fingerprints in each tile.

    Each tile is scanned in order of distance to the first pivot. Candidates are pruned using all
    pivots, then verified by exact Hamming distance. By the triangle inequality, the largest
    difference between two fingerprints' pivot distances is a lower bound on their distance.
    """
    pivot_dists = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ pivots
    ).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], tile_ids))
    tile_ids = tile_ids[order]
    fingerprints = fingerprints[order]
    pivot_dists = pivot_dists[order]
    unsigned = fingerprints.view(np.uint64)
    first_pivot_dists = pivot_dists[:, 0].copy()

    parent = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for step in count(1):
        active = active[active + step < len(fingerprints)]
        active = active[tile_ids[active + step] == tile_ids[active]]
        active = active[
            first_pivot_dists[active + step] - first_pivot_dists[active] <= max_distance
        ]
        if not len(active):
            break
        rows = active[parent[active] != parent[active + step]]
        rows = rows[
            np.abs(pivot_dists[rows] - pivot_dists[rows + step]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(unsigned[rows] ^ unsigned[rows + step])
        rows = rows[distances <= max_distance]
        parent = union_sets(parent, rows, rows + step)
    has_edge = fingerprints != fingerprints[parent]
    return pa.record_batch(
        {"one": fingerprints[has_edge], "other": fingerprints[parent][has_edge]}
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by tile so that no tile crosses a batch boundary."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending
