"""Tests that compare approximate and iterative jobs with exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfrank.plans import (
    indexing,
    monitoring,
    ranking,
    ranking_sql,
    ratings,
    ratings_sql,
)
from shelfrank.plans import expressions_sql as sql
from shelfrank.settings import RankingSettings
from shelfrank.streaming.search import stream_personalized_search
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_parquet_rows,
    query_vectors_by_key,
    write_tables,
)


@pytest.fixture(params=["shop", "messy_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def normalize_vectors(vectors: dict) -> dict:
    return {key: v / (np.linalg.norm(v) or 1) for key, v in vectors.items()}


def validate_and_compute_recall(result, queries: dict, items: dict, k: int) -> float:
    """Assert that each top-k list is complete, correctly scored and sorted, then return recall@k."""
    neighbors = defaultdict(list)
    for query_id, *entry in sorted(tuple(row.values()) for row in collect_rows(result)):
        neighbors[query_id].append(entry)
    assert neighbors.keys() == queries.keys()
    item_matrix = np.array(list(normalize_vectors(items).values()))
    hits = []
    for query_id, vector in normalize_vectors(queries).items():
        exact_scores = {
            key: score
            for key, score in zip(items, item_matrix @ vector)
            if key != query_id
        }
        ranks, keys, scores = zip(*neighbors[query_id])
        assert ranks == tuple(range(1, min(k, len(exact_scores)) + 1)) and len(
            set(keys)
        ) == len(keys)
        np.testing.assert_allclose(
            scores, [exact_scores[key] for key in keys], atol=1e-9
        )
        assert neighbors[query_id] == sorted(
            neighbors[query_id], key=lambda entry: (-entry[2], entry[1])
        )
        hits += list(
            np.array(scores) >= sorted(exact_scores.values())[-len(keys)] - 1e-6
        )
    return float(np.mean(hits))


@pytest.mark.parametrize(
    "job", [ranking.personalized_search, stream_personalized_search]
)
def test_personalized_search_supports_approximate_retrieval(spark, shop, job):
    def collect_pairs(table) -> set[tuple]:
        return {(row["request_id"], row["parent_asin"]) for row in collect_rows(table)}

    exact = collect_pairs(run_sql(ranking_sql.PERSONALIZED_RESULTS, shop))
    approximate = collect_pairs(job(spark, shop, settings=RankingSettings(recall=0.9)))
    assert (
        len(approximate) == len(exact)
        and 0.9 < len(approximate & exact) / len(exact) < 1
    )


def test_clusters_are_compact_and_centroids_are_means(spark, folder, shop, tmp_path):
    raw_vectors = query_vectors_by_key(sql.PRODUCT_VECTORS, folder)
    unit_vectors = {
        key: vector
        for key, vector in normalize_vectors(raw_vectors).items()
        if vector.any()
    }
    result = index_by_key(
        indexing.cluster_index(spark, folder, str(tmp_path)), "parent_asin"
    )
    assert result.keys() == unit_vectors.keys()
    points = np.array(list(unit_vectors.values()))
    cluster_ids, labels = np.unique(
        [result[key]["cluster_id"] for key in unit_vectors], return_inverse=True
    )
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    actual_distances = np.array(
        [result[key]["squared_distance"] for key in unit_vectors]
    )

    assert 0 <= cluster_ids[0] and cluster_ids[-1] < 32
    assert len({(p.tobytes(), i) for p, i in zip(points, labels)}) == len(
        np.unique(points, axis=0)
    )
    np.testing.assert_allclose(
        actual_distances, distances[np.arange(len(points)), labels], atol=1e-12
    )
    assert np.mean(actual_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    centroid_rows = sorted(
        read_parquet_rows(tmp_path / "cluster_centres"),
        key=lambda row: row["cluster_id"],
    )
    np.testing.assert_allclose(
        [row["centre"] for row in centroid_rows], centroids, atol=1e-12
    )
    if folder == shop:
        assert (
            actual_distances.sum() <= np.square(points - points.mean(axis=0)).sum() / 2
        )


def test_monthly_activity_is_close_to_exact_counts(spark, folder):
    reviews_by_month = defaultdict(list)
    for row in collect_rows(
        run_sql(f"FROM {sql.VALID_REVIEWS} WHERE ts IS NOT NULL", folder)
    ):
        reviews_by_month[row["ts"].date().replace(day=1)].append(row)
    result = index_by_key(monitoring.monthly_activity(spark, folder), "month_start")
    assert result.keys() == reviews_by_month.keys()
    columns = {
        "user_id": ("active_users", "users_so_far"),
        "parent_asin": ("rated_products", "products_so_far"),
    }
    for key, (monthly_col, cumulative_col) in columns.items():
        seen = set()
        for month in sorted(reviews_by_month):
            active = {row[key] for row in reviews_by_month[month]}
            seen |= active
            assert result[month][monthly_col] == pytest.approx(
                len(active), rel=0.05, abs=2
            )
            assert result[month][cumulative_col] == pytest.approx(
                len(seen), rel=0.05, abs=2
            )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    archived_results = run_sql("SELECT DISTINCT * FROM archived_results", folder)
    result = collect_rows(monitoring.approx_score_quantiles(spark, folder))
    assert len({(row["signal"], row["pct"]) for row in result}) == len(result) == 15
    for row in result:
        values = archived_results[row["signal"]].to_numpy().astype(float)
        values = np.sort(values[np.isfinite(values)])
        ranks = np.flatnonzero(values == row["score"]) + 1
        assert row["value_count"] == len(values)
        assert (
            np.abs(ranks - len(values) * row["pct"] / 100).min()
            <= len(values) / 1000 + 1
        )


def filter_k_core(interactions: list[dict], min_ratings: int) -> list[dict]:
    user_counts, item_counts = (
        Counter(row[key] for row in interactions) for key in ("user_id", "parent_asin")
    )
    with_counts = [
        {
            **row,
            "user_ratings": user_counts[row["user_id"]],
            "item_ratings": item_counts[row["parent_asin"]],
        }
        for row in interactions
    ]
    filtered = [
        row
        for row in with_counts
        if min(row["user_ratings"], row["item_ratings"]) >= min_ratings
    ]
    return (
        filtered
        if len(filtered) == len(interactions)
        else filter_k_core(filtered, min_ratings)
    )


def test_k_core_matches_iterative_pruning(spark, folder):
    expected = filter_k_core(
        collect_rows(run_sql(ratings_sql.LATEST_RATINGS, folder).drop_columns("ts")), 5
    )
    assert expected
    assert_same_rows(collect_rows(ratings.k_core_interactions(spark, folder)), expected)


def test_k_core_fully_prunes_long_chain(spark, tmp_path):
    core_edges = [(user, item) for user in ("a", "b") for item in ("x", "P0")]
    chain_edges = [(f"U{i}", f"P{i + step}") for i in range(8) for step in (0, 1)]
    reviews = [
        {"user_id": u, "parent_asin": p, "rating": 4.0}
        for u, p in core_edges + chain_edges
    ]
    core_df = ratings.k_core_interactions(
        spark, write_tables(tmp_path, reviews=reviews), minimum=2
    )
    assert sorted(
        (row.user_id, row.parent_asin) for row in core_df.collect()
    ) == sorted(core_edges)
