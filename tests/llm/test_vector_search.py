import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import jobs, vector_search
from shelfrank.session import MAX_BLOCK_ROWS_KEY
from tests.support import read_table, collect_rows, session_settings

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "vector": "string"}
)


def brute_force_search(rows: list[dict], query_every: int) -> list[tuple]:
    def clamp_to_int64(value):
        return max(-(2**63), min(value, 2**63 - 1))

    vectors = {
        row["vec_id"]: [clamp_to_int64(math.floor(256 * x)) for x in row["embedding"]]
        for row in rows
        if None not in (row["vec_id"], row["embedding"])
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    matches = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_every == 0):
        candidates = (
            (vec_id, zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        top_k = sorted(
            (-clamp_to_int64(sum(a * b for a, b in pairs)), vec_id)
            for vec_id, pairs in candidates
        )[:5]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return matches


def assert_matches_brute_force(spark, folder, query_every):
    actual = collect_rows(
        jobs.nearest_embeddings(spark, folder, query_every=query_every)
    )
    expected = brute_force_search(
        collect_rows(read_table(folder, "embeddings")), query_every
    )
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_matches_brute_force_on_sample_embeddings(spark, shop):
    assert_matches_brute_force(spark, shop, 50)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_handles_ties_and_edge_case_vectors_across_block_sizes(
    spark, tmp_path, block_rows
):
    rng = np.random.default_rng(0)
    vectors = [
        *[[0.5, 0.5, -0.25]] * 20,
        *rng.normal(0, 0.01, (20, 3)).tolist(),
        *[
            [0, 0, 0],
            [],
            [1.0],
            [1, 2, 3, 4],
            None,
            [1, None, 2],
            [math.nan, 1, 1],
            [math.inf] * 3,
        ],
        *[[1e9, -1e9, 3], [3e38, 3e38, -3e38]],
    ]
    rows = [{"vec_id": i - 4, "embedding": vector} for i, vector in enumerate(vectors)]
    rows += [rows[0], {"vec_id": None, "embedding": [9, 9, 9]}]
    pq.write_table(
        pa.Table.from_pylist(rows, EMBEDDINGS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows}):
        assert_matches_brute_force(spark, tmp_path, 1)


@pytest.mark.parametrize("vectors", [[], [[1.0]], [[], []], [[1.0], [2.0], [-3.0]]])
def test_handles_fewer_than_k_candidates(spark, tmp_path, vectors):
    rows = [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    pq.write_table(
        pa.Table.from_pylist(rows, EMBEDDINGS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    assert_matches_brute_force(spark, tmp_path, 50)


def test_score_bounds_hold_and_prune_most_vector_reads():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(0, 32, (10_000, 64))).astype(np.int64)
    boundaries = np.quantile(vectors, np.linspace(0, 1, 65), axis=0, method="nearest").T
    queries = np.floor(rng.normal(0, 32, (20, 64))).astype(np.int64)
    cells = vector_search.assign_cells(vectors, boundaries)
    lower_bounds, upper_bounds = vector_search.CellBounds(cells, boundaries).of(queries)
    scores = queries @ vectors.T
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    for query, exact_scores, *bounds in zip(
        queries, scores, lower_bounds, upper_bounds
    ):
        top_k, read_count = vector_search.refine(query, bounds, vectors, 5)
        assert [row_idx for row_idx, _ in top_k] == np.argsort(
            -exact_scores, kind="stable"
        )[:5].tolist()
        assert read_count < len(vectors) / 50


def test_cell_bounds_alone_prune_most_pages(spark):
    vectors = np.floor(np.random.default_rng(0).normal(0, 32, (4000, 16))).astype(
        np.int64
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(4000), "vector": vectors.tolist()})
    )
    queries_df = vectors_df.filter("vec_id < 30").toDF("query_id", "vector")
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 20}):
        index = vector_search.ApproximationFile.build(vectors_df)
        page_reads = collect_rows(
            replace(index, rows=index.rows.limit(0)).pages_to_read(queries_df, 5)
        )
        actual = collect_rows(index.search(queries_df, 5))

    assert len(page_reads) < 0.1 * 30 * index.pages.count()
    scores = np.where(np.eye(30, 4000), -np.inf, vectors[:30] @ vectors.T)
    expected_ids = np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    assert [
        row["vec_id"] for row in sorted(actual, key=lambda row: tuple(row.values()))
    ] == expected_ids
