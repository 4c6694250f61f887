"""Exact top-k maximum inner product search, implemented as a Voronoi-partitioned kNN join.

The join follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(2012). Its pruning bounds require a metric, so vectors are mapped onto a unit sphere with one extra
dimension, where a smaller distance means a larger inner product. Scores are always computed from
the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwatch.operators.ranking import top_per_group
from tillwatch.storage import materialize

_ROUNDING_TOLERANCE = 1e-6
_SAMPLE_PER_PIVOT = 8
_MAX_MATRIX_ELEMENTS = 2**22


@dataclass(frozen=True)
class VoronoiJoin:
    """A kNN join that finds the top ``k`` rows per query.

    Fields other than ``k`` affect performance only, never the result. The join uses about sqrt(n)
    pivots, capped at ``max_pivots`` and fitted on eight sampled vectors per pivot. Each task
    processes about ``task_queries`` queries and ``task_rows`` data rows, regardless of cell skew.
    """

    k: int = 10
    max_pivots: int = 1024
    task_queries: int = 1024
    task_rows: int = 8192

    def search(
        self, queries: DataFrame, data: DataFrame, skip_own_id: bool = True
    ) -> DataFrame:
        """Return the top k matches per ``query_id``: 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
        the smaller id, and a query matches all rows if there are fewer than ``k``. Scores of
        integer vectors are exact and are clamped to the 64-bit range.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Short
        and empty vectors are zero-padded. Rows are deduplicated by id, keeping the maximum vector.
        If either input is empty, the result is empty.
        """
        is_integral = all(map(_has_integer_embeddings, (queries, data)))
        element_type = "bigint" if is_integral else "double"
        queries, data = (
            materialize(_prepare_vectors(df, element_type)) for df in (queries, data)
        )
        partitioned_queries, partitioned_data = self.deal(queries, data)
        k = self.k

        def compute_local_top_k(
            query_table: pa.Table, data_table: pa.Table
        ) -> pa.Table:
            return _top_k_in_task(query_table, data_table, k, skip_own_id)

        task_keys = "group", "query_part", "data_part"
        cogrouped = partitioned_queries.groupBy(*task_keys).cogroup(
            partitioned_data.groupBy(*task_keys)
        )
        scored = cogrouped.applyInArrow(
            compute_local_top_k, f"query_id bigint, vec_id bigint, score {element_type}"
        )
        top_k = top_per_group(
            scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def deal(self, queries: DataFrame, data: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign each query to a group and replicate each data row to its candidate groups."""
        cells = _VoronoiCells.fit(queries, data, self.max_pivots)
        query_cells = materialize(
            queries.select("*", cells.nearest(is_query=True).alias("home"))
        )
        data_cells = materialize(
            data.select(cells.nearest(is_query=False).alias("home"))
        )
        plan = self._plan(
            cells,
            _summarize_cells(query_cells, 1),
            _summarize_cells(data_cells, self.k + 1),
        )

        group = F.col("group")
        query_parts = F.get(F.lit(plan.query_parts), group)
        data_parts = F.get(F.lit(plan.data_parts), group)
        assigned_queries = query_cells.withColumn(
            "group", F.get(F.lit(plan.groups), F.col("home.cell"))
        )
        replicated_data = data.withColumn(
            "group", F.explode(plan.groups_in_reach(cells))
        )
        return (
            _partition_and_replicate(
                assigned_queries, "query_part", query_parts, "data_part", data_parts
            ),
            _partition_and_replicate(
                replicated_data, "data_part", data_parts, "query_part", query_parts
            ),
        )

    def _plan(
        self, cells: _VoronoiCells, query_stats: dict, data_stats: dict
    ) -> _PartitionPlan:
        """Build the partition plan from a search radius around each query cell's pivot.

        The cell statistics give a distance d from the pivot that contains k + 1 data rows. For a
        cell of radius r, each query therefore has k other rows within d + r, and these lie within
        d + 2r of the pivot. Cells are grouped in order of this search radius, so that cells with a
        small radius do not inherit the candidates of cells with a large one.
        """
        pivot_distances = _distances(cells.pivots, cells.pivots)
        counts, radii = np.zeros((2, 2, len(pivot_distances)))
        for side, summaries in enumerate((query_stats, data_stats)):
            for cell, summary in summaries.items():
                counts[side, cell], radii[side, cell] = summary.rows, summary.radius
        nearest_cells = [
            cell for cell, summary in data_stats.items() for _ in summary.closest
        ]
        nearest_distances = [
            distance for summary in data_stats.values() for distance in summary.closest
        ]

        search_radii = np.full(len(pivot_distances), -np.inf)
        for cell in query_stats:
            bounds = np.append(
                pivot_distances[cell, nearest_cells] + nearest_distances,
                np.full(self.k + 1, np.inf),
            )
            knn_bound = np.partition(bounds, self.k)[self.k]
            search_radii[cell] = knn_bound + 2 * radii[0, cell] + _ROUNDING_TOLERANCE

        sorted_cells = sorted(query_stats, key=lambda cell: (search_radii[cell], cell))
        groups = np.zeros(len(pivot_distances), np.int32)
        group_sizes = [0]
        for cell in sorted_cells:
            if (
                group_sizes[-1]
                and group_sizes[-1] + counts[0, cell] > self.task_queries
            ):
                group_sizes.append(0)
            groups[cell] = len(group_sizes) - 1
            group_sizes[-1] += counts[0, cell]

        overlaps = np.zeros((len(group_sizes), len(pivot_distances)), bool)
        np.logical_or.at(
            overlaps, groups, pivot_distances - radii[1] <= search_radii[:, None]
        )
        query_parts = _count_partitions(np.array(group_sizes), self.task_queries)
        return _PartitionPlan(
            search_radii,
            groups,
            query_parts,
            _count_partitions(overlaps @ counts[1], self.task_rows),
        )


@dataclass(frozen=True)
class _VoronoiCells:
    """Pivots on the unit sphere, for vectors of dimension ``width`` and maximum norm ``norm``."""

    width: int
    norm: float
    pivots: np.ndarray

    @classmethod
    def fit(cls, queries: DataFrame, data: DataFrame, max_pivots: int) -> _VoronoiCells:
        """Initialize pivots from sampled queries and data rows, then run a few k-means steps."""
        combined = queries.withColumn("is_query", F.lit(True)).union(
            data.select("*", F.lit(False))
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        max_exprs = F.max(F.size("vector")), F.max(
            F.when(~F.col("is_query"), squared_norm)
        )
        n_rows, width, max_squared_norm = combined.agg(F.count("*"), *max_exprs).first()
        cells = cls(
            width or 0,
            math.sqrt(max_squared_norm or 1),
            np.zeros((1, (width or 0) + 1)),
        )

        n_pivots = min(math.isqrt(n_rows) + 1, max_pivots)
        sample_size = n_pivots * _SAMPLE_PER_PIVOT
        sample_key = F.pmod(F.xxhash64("id", "is_query"), max(n_rows, 1))
        sample_table = (
            combined.filter(sample_key < sample_size)
            .orderBy(sample_key, "id", "is_query")
            .limit(sample_size)
            .toArrow()
        )
        if not len(sample_table):
            return cells
        sample = cells.lifted(
            sample_table["vector"], sample_table["is_query"].to_numpy()[:, None]
        )
        pivots = np.unique(sample[:n_pivots], axis=0)
        for _ in range(4):
            assignments = _distances(sample, pivots).argmin(axis=1)
            pivots = np.array(
                [
                    sample[assignments == cell].mean(axis=0)
                    for cell in np.unique(assignments)
                ]
            )
        return cls(cells.width, cells.norm, pivots)

    def lifted(self, vectors: pa.Array, is_query: bool | np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere with one extra dimension.

        Queries are normalized. Data vectors are divided by ``norm``, and the extra component brings
        them to unit length.
        """
        points = _to_matrix(vectors, self.width).astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        scale = np.where(is_query, np.where(norms > 0, norms, 1), self.norm)
        extra_component = np.where(
            is_query, 0, np.sqrt(np.maximum(1 - (norms / self.norm) ** 2, 0))
        )
        return np.hstack([points / scale, extra_component])

    def by_distances(
        self, transform: Callable[[np.ndarray], pa.Array], kind: str, is_query: bool
    ) -> Column:
        """Apply ``transform`` to the vector-to-pivot distances to get a column of type ``kind``."""
        batch_size = max(_MAX_MATRIX_ELEMENTS // max(len(self.pivots), self.width), 1)

        def map_distances(vectors: pa.Array) -> pa.Array:
            batches = (
                vectors[start : start + batch_size]
                for start in range(0, len(vectors), batch_size)
            )
            matrices = (
                _distances(self.lifted(batch, is_query), self.pivots)
                for batch in batches
            )
            return pa.concat_arrays([transform(distances) for distances in matrices])

        return F.arrow_udf(map_distances, kind)("vector")

    def nearest(self, is_query: bool) -> Column:
        def find_nearest_pivot(distances: np.ndarray) -> pa.Array:
            columns = distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)
            return pa.StructArray.from_arrays(columns, ["cell", "distance"])

        return self.by_distances(
            find_nearest_pivot, "struct<cell: int, distance: double>", is_query
        )


@dataclass(frozen=True)
class _PartitionPlan:
    """Search radius (``reach``) and group per cell, and each side's partition count per group."""

    reach: np.ndarray
    groups: np.ndarray
    query_parts: np.ndarray
    data_parts: np.ndarray

    def groups_in_reach(self, cells: _VoronoiCells) -> Column:
        def find_candidate_groups(distances: np.ndarray) -> pa.Array:
            row_indices, cell_indices = np.nonzero(distances <= self.reach)
            is_candidate = np.zeros((len(distances), len(self.data_parts)), bool)
            is_candidate[row_indices, self.groups[cell_indices]] = True
            offsets = np.append(0, np.cumsum(is_candidate.sum(axis=1))).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.nonzero(is_candidate)[1].astype(np.int32)
            )

        return cells.by_distances(find_candidate_groups, "array<int>", is_query=False)


def _has_integer_embeddings(rows: DataFrame) -> bool:
    return isinstance(
        rows.select("embedding").schema[0].dataType.elementType, IntegralType
    )


def _prepare_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{element_type}>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite)
    by_id = valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.max(vector).alias("vector"))


def _summarize_cells(df: DataFrame, n_closest: int) -> dict:
    """Collect each cell's row count, radius and ``n_closest`` smallest distances to its pivot."""
    assignments = df.select("home.*")
    cell_stats = assignments.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("distance").alias("radius")
    )
    closest_by_cell = top_per_group(
        assignments, ["cell"], ["distance"], n_closest, "place"
    ).groupBy("cell")
    summaries = cell_stats.join(
        closest_by_cell.agg(F.collect_list("distance").alias("closest")), "cell"
    )
    return {summary.cell: summary for summary in summaries.collect()}


def _count_partitions(rows: np.ndarray, rows_per_partition: int) -> np.ndarray:
    return np.maximum(np.ceil(rows / rows_per_partition), 1).astype(np.int32)


def _partition_and_replicate(
    rows: DataFrame,
    partition_col: str,
    n_partitions: Column,
    replica_col: str,
    n_replicas: Column,
) -> DataFrame:
    """Hash-partition rows by id and replicate them to every partition of the other join side."""
    partition_id = F.pmod(F.hash("id"), n_partitions).alias(partition_col)
    replica_id = F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col)
    return rows.select("group", partition_id, replica_id, "id", "vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _score_blocks(
    queries: np.ndarray, data: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield inner products per block of queries, in float64 unless integers would lose precision."""
    width = min(queries.shape[1], data.shape[1])
    max_magnitudes = [
        np.abs(side.astype(np.float64)).max(initial=0) for side in (queries, data)
    ]
    use_float64 = data.dtype.kind == "f" or width * math.prod(max_magnitudes) < 2**53
    left, right = (
        side[:, :width].astype(np.float64 if use_float64 else object)
        for side in (queries, data)
    )
    block_size = max(_MAX_MATRIX_ELEMENTS // len(data), 1)
    for start in range(0, len(queries), block_size):
        scores = left[start : start + block_size] @ right.T
        yield start, (
            scores if use_float64 else scores.clip(-(2**63), 2**63 - 1)
        ).astype(data.dtype)


def _top_k_in_task(
    query_table: pa.Table, data_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top k + 1 rows within a task, dropping self-matches if ``skip_own_id``."""
    data_table = data_table.sort_by("id")
    query_ids = query_table["id"].to_numpy()
    data_ids = data_table["id"].to_numpy()
    queries = _to_matrix(query_table["vector"])
    data = _to_matrix(data_table["vector"])
    n_candidates = min(k + 1, len(data))
    matches = [(query_ids[:0], data_ids[:0], data.ravel()[:0])]
    for start, scores in _score_blocks(queries, data) if n_candidates else ():
        threshold = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates, None]
        above = scores > threshold
        tied = scores == threshold
        max_ties = n_candidates - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties)
        )
        matches.append(
            (query_ids[start + rows], data_ids[columns], scores[rows, columns])
        )
    top_k = pa.table(
        [*map(np.concatenate, zip(*matches))], ["query_id", "vec_id", "score"]
    )
    return (
        top_k.filter(pc.not_equal(top_k["query_id"], top_k["vec_id"]))
        if skip_own_id
        else top_k
    )
