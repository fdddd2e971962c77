"""Tests for cell-based cosine search: exactness, pruning and independence from query batching."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators import search
from shelfrank.operators.tiles import TiledComparison
from shelfrank.session import MAX_BLOCK_ROWS_KEY
from shelfrank.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_rows, session_settings
from tests.test_matrices import compute_pairwise_scores


def make_search_dfs(spark, queries: np.ndarray, items: np.ndarray):
    requests = {"request_id": range(len(queries)), "query_embedding": queries.tolist()}
    index = {
        "parent_asin": [f"P{i:05d}" for i in range(len(items))],
        "embedding": items.tolist(),
    }
    return spark.createDataFrame(pa.table(requests)), spark.createDataFrame(
        pa.table(index)
    )


def test_exact_search_prunes_most_pairs_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(10, 16))
    items, queries = (centroids[rng.integers(10, size=n)] for n in (3000, 400))
    items, queries = (
        vectors + rng.normal(0, 0.15, vectors.shape) for vectors in (items, queries)
    )
    items[100:130], items[200:220], queries[:3], queries[10:60] = (
        items[99],
        0,
        0,
        items[99],
    )
    pair_counts = []
    original_within_cells = TiledComparison.within_cells

    def record_pair_counts(comparison, left, right, counts):
        pair_counts.extend(
            query_count * item_count for query_count, item_count in counts.values()
        )
        return original_within_cells(comparison, left, right, counts)

    monkeypatch.setattr(TiledComparison, "within_cells", record_pair_counts)
    monkeypatch.delattr(TiledComparison, "run")
    requests_df, index_df = make_search_dfs(spark, queries, items)
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 400}):
        actual = collect_rows(search.Retriever(index_df, 10, 16).nearest(requests_df))

    expected = [
        (query, rank, f"P{item:05d}", pytest.approx(scores[item], abs=1e-12))
        for query, scores in enumerate(
            compute_pairwise_scores(queries, items, cosine=True)
        )
        for rank, item in enumerate(np.argsort(-scores, kind="stable")[:10], 1)
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected
    assert sum(pair_counts) < 0.3 * len(queries) * len(items)


def test_approximate_results_are_independent_of_batching(spark, shop):
    workspace = Workspace(spark, shop)
    requests_df = workspace.read("search_requests")
    index_df = workspace.read("product_vectors")
    batch_df = search.Retriever(index_df, 100, recall=0.3).nearest(requests_df)
    predicate = "request_id % 10 = 3"
    subset_df = search.Retriever(index_df.repartition(5), 100, recall=0.3).nearest(
        requests_df.filter(predicate)
    )
    assert_same_rows(collect_rows(subset_df), collect_rows(batch_df.filter(predicate)))


@pytest.mark.parametrize(("count", "block_rows"), [(250, 1000), (251, 1000), (40, 10)])
def test_similarity_profile_includes_all_requests_for_empty_index(
    spark, count, block_rows
):
    requests_df, index_df = make_search_dfs(
        spark, np.arange(2.0 * count).reshape(-1, 2) % 7, np.ones((1, 3))
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows}):
        profiles = collect_rows(
            search.compute_similarity_profile(requests_df, index_df, size=2)
        )
    assert sorted(tuple(row.values()) for row in profiles) == [
        (request_id, 0, None, None, 0, 0) for request_id in range(count)
    ]


def test_logs_vector_dimension_mismatch(spark, caplog):
    requests_df, index_df = make_search_dfs(spark, np.ones((1, 384)), np.ones((1, 384)))
    assert search.Retriever(index_df, 1).nearest(requests_df).isEmpty()
    assert "64 finite elements; is size right?" in caplog.text
