"""Product recommendations from implicit feedback."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillwatch.operators.ranking import top_per_group
from tillwatch.operators.skew import salted_join
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage import materialize

# Extra confidence weight of an observed interaction, and L2 regularization per interaction.
_CONFIDENCE, _PENALTY = 10.0, 1.0
_INTERACTIONS_PER_TILE = 2_000_000
_SCORES_IN_MEMORY = 2_000_000


class _BlockSpec(NamedTuple):
    """Hash partitioning of users or products into ``blocks`` blocks by the id column ``name``."""

    name: str
    blocks: int

    def own_block(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.name), self.blocks)
            .cast("int")
            .alias(f"{self.name}_block")
        )

    def every_block(self) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1))).alias(
            f"{self.name}_block"
        )


@dataclass(frozen=True)
class ImplicitALSModel:
    """User and product latent factors (``tastes``) whose dot product predicts user preference.

    Factors are fitted by alternating least squares for implicit feedback (Hu, Koren and Volinsky,
    2008) on deduplicated interactions (``contacts``), so a crawler's repeated views count once.
    Catalog products with no interactions get the zero vector.

    Computation is split into tiles, each pairing a block of about ``block_size`` users with a block
    of products. The block size affects the result only through floating-point rounding.
    """

    users: DataFrame
    products: DataFrame
    contacts: DataFrame

    @classmethod
    def train(
        cls,
        events: DataFrame,
        catalog: DataFrame,
        rank: int = 16,
        num_iterations: int = 6,
        seed: int = 0,
        block_size: int = 32_768,
    ) -> ImplicitALSModel:
        """Train on ``events`` with a non-null ``user_id`` and a ``product_id`` in the catalog.

        A product's normal equations are sums over its users, and vice versa. Each tile computes
        partial sums to avoid skew, so no single task has to process all the interactions of a
        best-seller or a crawler.
        """
        catalog = catalog.select("product_id")
        pairs = materialize(events.select("user_id", "product_id").distinct())
        interactions = materialize(salted_join(pairs, catalog, ["product_id"]))
        user_spec, product_spec = _plan_blocks(interactions, catalog, block_size)

        noise = [
            F.xxhash64(F.lit(seed), F.lit(dim), "product_id") / 2.0**63
            for dim in range(rank)
        ]
        products = catalog.withColumn(
            "tastes", F.array(*[value / rank**0.5 for value in noise])
        )
        for _ in range(num_iterations):
            users = materialize(
                _solve_factors(interactions, user_spec, product_spec, products, rank)
            )
            products = materialize(
                _solve_factors(interactions, product_spec, user_spec, users, rank)
            )
        factors = F.coalesce("tastes", F.lit([0.0] * rank))
        products = catalog.join(products, "product_id", "left").withColumn(
            "tastes", factors
        )
        return cls(users, materialize(products), interactions)

    def recommend(self, size: int = 10, block_size: int = 32_768) -> DataFrame:
        """Return the top ``size`` products per user, excluding those they have interacted with.

        Each tile multiplies its factor matrices and emits only its top candidates per user, so the
        full user-product score matrix is never materialized as rows.
        """

        def select_candidates(users: pa.Table, products: pa.Table) -> pa.Table:
            columns = zip(
                *_top_unseen_products(users, products.sort_by("product_id"), size)
            )
            return pa.table(
                [*map(np.concatenate, columns)], ["user_id", "product_id", "score"]
            )

        user_spec, product_spec = _plan_blocks(self.contacts, self.products, block_size)
        users = self.users.select(
            "*", user_spec.own_block(), product_spec.every_block()
        )
        products = self.products.select(
            "*", user_spec.every_block(), product_spec.own_block()
        )
        seen = self.contacts.select(
            "*", user_spec.own_block(), product_spec.own_block()
        )
        tiles = _group_by_tile(users.unionByName(seen, True)).cogroup(
            _group_by_tile(products)
        )
        scored = tiles.applyInArrow(
            select_candidates, "user_id bigint, product_id bigint, score double"
        )
        sort_order = [F.desc("score"), "product_id"]
        ranked = top_per_group(scored, ["user_id"], sort_order, size, "product_rank")
        return ranked.select("user_id", "product_rank", "product_id", "score")


def _plan_blocks(
    interactions: DataFrame, catalog: DataFrame, block_size: int
) -> tuple[_BlockSpec, _BlockSpec]:
    num_pairs, num_users = interactions.agg(
        F.count("*"), F.approx_count_distinct("user_id")
    ).first()
    product_blocks = max(math.ceil(catalog.count() / block_size), 1)
    min_tiles = max(
        num_pairs / _INTERACTIONS_PER_TILE,
        get_shuffle_partitions(interactions.sparkSession),
    )
    user_blocks = math.ceil(max(num_users / block_size, min_tiles / product_blocks))
    return _BlockSpec("user_id", user_blocks), _BlockSpec("product_id", product_blocks)


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.groupBy("user_id_block", "product_id_block")


def _solve_factors(
    interactions: DataFrame,
    target: _BlockSpec,
    fixed: _BlockSpec,
    fixed_factors: DataFrame,
    rank: int,
) -> DataFrame:
    """Run one ALS half-step: solve for the ``target`` side with ``fixed_factors`` held constant."""
    target_col = target.name
    fixed_col = fixed.name
    gram = _gram_matrix(fixed_factors, rank)
    # With a 1 appended to each vector, its outer product also holds the vector and a count.
    triu_idx = np.triu_indices(rank + 1)

    def compute_partial_sums(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by(fixed_col)
        augmented = np.vstack(
            [_to_numpy_matrix(vectors["tastes"], rank).T, np.ones(len(vectors))]
        )
        fixed_idx = np.searchsorted(
            vectors[fixed_col].to_numpy(), pairs[fixed_col].to_numpy()
        )
        gathered = augmented.take(fixed_idx, axis=1)
        ids, target_idx = np.unique(pairs[target_col].to_numpy(), return_inverse=True)
        sums = [
            np.bincount(target_idx, gathered[i] * gathered[j], len(ids))
            for i, j in zip(*triu_idx)
        ]
        return pa.table({target_col: ids, "sums": _to_list_array(np.transpose(sums))})

    def solve_normal_equations(partial_sums: pa.Table) -> pa.Table:
        partial_sums = partial_sums.sort_by(target_col)
        ids, offsets = np.unique(partial_sums[target_col].to_numpy(), return_index=True)
        sums = np.zeros((len(ids), rank + 1, rank + 1))
        totals = np.add.reduceat(
            _to_numpy_matrix(partial_sums["sums"], len(triu_idx[0])), offsets
        )
        sums[:, triu_idx[0], triu_idx[1]] = sums[:, triu_idx[1], triu_idx[0]] = totals
        outer_sum = sums[:, :-1, :-1]
        vector_sum = sums[:, :-1, -1:]
        count = sums[:, -1:, -1:]
        lhs = gram + _CONFIDENCE * outer_sum + _PENALTY * count * np.eye(rank)
        factors = np.linalg.solve(lhs, (1 + _CONFIDENCE) * vector_sum)[:, :, 0]
        return pa.table({target_col: ids, "tastes": _to_list_array(factors)})

    pairs = interactions.select("*", target.own_block(), fixed.own_block())
    vectors = fixed_factors.select("*", target.every_block(), fixed.own_block())
    tiles = _group_by_tile(pairs).cogroup(_group_by_tile(vectors))
    partial_sums = tiles.applyInArrow(
        compute_partial_sums, f"{target_col} bigint, sums array<double>"
    )
    shard = F.pmod(F.hash(target_col), target.blocks * fixed.blocks)
    return partial_sums.groupBy(shard).applyInArrow(
        solve_normal_equations, f"{target_col} bigint, tastes array<double>"
    )


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix as the sum of the outer products of all ``vectors``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_to_numpy_matrix(batch["tastes"], rank) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((rank, rank)))
        yield pa.record_batch({"cell": np.arange(rank**2), "value": gram.ravel()})

    partial_sums = vectors.select("tastes").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("value").collect())
    return np.reshape([value for _, value in cells] or np.zeros(rank**2), (rank, rank))


def _top_unseen_products(
    user_rows: pa.Table, products: pa.Table, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (user ids, product ids, scores) for each user's top ``size`` unseen products in a tile.

    ``user_rows`` is the union of the tile's user factors and interactions.
    """
    yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    if not len(products):
        return
    user_rows = user_rows.sort_by("user_id")
    users, seen = (
        user_rows.filter(pc.is_valid(user_rows[name]))
        for name in ("tastes", "product_id")
    )
    user_ids = users["user_id"].to_numpy()
    product_ids = products["product_id"].to_numpy()
    seen_user_idx = np.searchsorted(user_ids, seen["user_id"].to_numpy())
    seen_product_idx = np.searchsorted(product_ids, seen["product_id"].to_numpy())
    rank = len(products["tastes"][0])
    batch_size = max(_SCORES_IN_MEMORY // len(products), 1)
    user_factors = _to_numpy_matrix(users["tastes"], rank)
    product_factors = _to_numpy_matrix(products["tastes"], rank).T
    for start in range(0, len(users), batch_size):
        scores = user_factors[start : start + batch_size] @ product_factors
        seen_slice = slice(*np.searchsorted(seen_user_idx, [start, start + batch_size]))
        scores[seen_user_idx[seen_slice] - start, seen_product_idx[seen_slice]] = (
            -np.inf
        )
        for _ in range(size):
            # argmax returns the first maximum, so ties go to the smallest product id.
            top_idx = scores.argmax(axis=1)
            valid = np.flatnonzero(scores[np.arange(len(top_idx)), top_idx] > -np.inf)
            yield user_ids[start + valid], product_ids[top_idx[valid]], scores[
                valid, top_idx[valid]
            ]
            scores[valid, top_idx[valid]] = -np.inf


def _to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().astype(np.float64))
