"""Tests for the Voronoi join against brute-force pairwise scoring."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from tillwatch.llm.nearest import VoronoiJoin
from tillwatch.llm.queries import load_equivalent_sql, top_inner_products
from tillwatch.sources.tables import table_path

SMALL_TASK_JOIN = VoronoiJoin(k=5, task_queries=8, task_rows=100)


def create_embeddings_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, v))), n) for n, v in data if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_clustered_vectors(num_rows=1200):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(12, size=num_rows)] + rng.normal(size=(num_rows, 8)) * 5
    )
    return list(enumerate(points.astype(int).tolist()))


def run_reference_sql(data_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{table_path(data_dir, 'embeddings')}'"
        )
        return conn.sql(load_equivalent_sql("top_inner_products")).fetchall()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        top_inner_products(spark, sample_dir), run_reference_sql(sample_dir)
    )


def test_excludes_invalid_vectors(spark, tmp_path):
    values = [
        [0.5, -0.3],
        None,
        [math.nan, 1],
        [math.inf, 1],
        [None, 1],
        [0.25, 0.1],
        [0, 0],
    ]
    embedding = pa.array(values, pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(0, 700, 100), "embedding": embedding})
    pq.write_table(table, table_path(tmp_path, "embeddings"))

    result = top_inner_products(spark, str(tmp_path)).collect()

    assert (
        {row.query_id for row in result}
        == {row.vec_id for row in result}
        == {0, 500, 600}
    )
    assert_same_rows(result, run_reference_sql(tmp_path))


@pytest.mark.parametrize("shape", ["clusters", "ties and mixed lengths"])
def test_result_matches_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    grid_vectors = (
        rng.integers(-2, 3, (500, 3)) * rng.choice([1, 1, 40], (500, 1))
    ).tolist()
    edge_cases = [
        *grid_vectors,
        *[[80, 80, 80]] * 250,
        [],
        [7],
        [0, 0, 0],
        [1, 2, 3, 4, 5],
    ]
    data = (
        generate_clustered_vectors()
        if shape == "clusters"
        else list(enumerate(edge_cases))
    )
    queries = data[::9] + data[-2:]

    result = SMALL_TASK_JOIN.search(
        create_embeddings_df(spark, queries), create_embeddings_df(spark, data)
    )

    assert_same_rows(result, brute_force(queries, data, 5))


def test_data_is_replicated_only_to_relevant_groups(spark):
    data_df = create_embeddings_df(spark, generate_clustered_vectors()).toDF(
        "id", "vector"
    )

    queries_df, candidates_df = SMALL_TASK_JOIN.deal(
        data_df.filter("id % 9 = 0"), data_df
    )

    num_groups = queries_df.select("group").distinct().count()
    assert (
        candidates_df.select("id", "group").distinct().count() < 0.3 * num_groups * 1200
    )


def test_handles_duplicate_rows_null_ids_and_large_scores(spark):
    data = [(1, [2**31 + 1]), (2, [2**31 + 3]), (3, [1])]
    data_df = create_embeddings_df(spark, [*data, data[0], (3, [0]), (None, [5])])

    assert_same_rows(
        VoronoiJoin().search(data_df, data_df), brute_force(data, data, 10)
    )


def test_supports_float_vectors_and_separate_query_table(spark):
    data_df = create_embeddings_df(
        spark, [(1, [0.5, 0.0]), (2, [0.25, 1.0]), (3, [math.nan, 9.0])], "double"
    )
    queries_df = create_embeddings_df(spark, [(1, [1.0, 0.125])], "double")

    result = VoronoiJoin().search(queries_df, data_df, skip_own_id=False)

    assert_same_rows(result, [(1, 1, 1, 0.5), (1, 2, 2, 0.375)])
    assert VoronoiJoin().search(queries_df, data_df.limit(0)).isEmpty()
