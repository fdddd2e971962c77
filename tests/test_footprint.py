"""Shuffle, disk and memory usage tests for the expensive jobs. All data is synthetic."""

import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from shelfrank.functions import matrices
from shelfrank.operators import evaluation, ratings, search, skew, training
from shelfrank.operators.lookups import KINDS
from shelfrank.operators.neighbors import EXCLUDED, VECTOR, Search
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.recommending import recommend
from shelfrank.operators.tiles import TiledComparison
from shelfrank.plans import training as jobs
from shelfrank.session import MAX_BLOCK_ROWS_KEY
from shelfrank.settings import AlsSettings
from tests.support import (
    Interrupted,
    assert_same_rows,
    collect_rows,
    session_settings,
    write_tables,
)
from tests.test_matrices import compute_pairwise_scores


def list_shuffle_files(spark) -> set[Path]:
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
    return {
        file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*.data")
    }


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_rating_model(
    spark, user_factors: np.ndarray, item_factors: np.ndarray
) -> RatingModel:
    def make_factors_df(factors: np.ndarray, id_col: str, index_col: str):
        rows = [(f"{n:05d}", n, vector) for n, vector in enumerate(factors.tolist())]
        return spark.createDataFrame(
            rows, f"{id_col} string, {index_col} long, factors array<float>"
        )

    factor_dfs = make_factors_df(user_factors, "user_id", "user_idx"), make_factors_df(
        item_factors, "parent_asin", "item_idx"
    )
    return RatingModel(*factor_dfs, AlsSettings(rank=user_factors.shape[1]))


def test_fit_als_cleans_up_shuffle_files_from_earlier_iterations(spark):
    lookups = make_rating_model(spark, np.ones((7, 1)), np.ones((5, 1)))
    encoded_df = spark.range(35).selectExpr(
        "id % 7 AS user_idx", "id % 5 AS item_idx", "4D AS rating"
    )
    files_before = list_shuffle_files(spark)
    model = training.fit_als(encoded_df, lookups.users, lookups.items)
    shuffle_ids = {
        file.name.split("_")[1] for file in list_shuffle_files(spark) - files_before
    }
    assert len(shuffle_ids) < model.settings.iterations


def test_evaluates_multiple_models_in_a_single_scan(spark):
    rank1_model = make_rating_model(spark, np.array([[1.0], [2.0]]), np.array([[3.0]]))
    rank2_model = make_rating_model(
        spark, np.array([[1.0, 1.0], [np.nan, 1.0]]), np.array([[2.0, 2.0]])
    )
    split_expr = "if(id = 0, 'train', 'test') AS split"
    split_df = spark.range(2).selectExpr(
        "id user_idx", "id div 2 item_idx", "5D rating", split_expr
    )
    metrics_df = evaluation.evaluate_on_split(split_df, [rank1_model, rank2_model])
    assert (
        metrics_df._jdf.queryExecution().optimizedPlan().toString().count("Range (")
        == 1
    )
    assert [tuple(row.values()) for row in collect_rows(metrics_df)] == [
        (1, pytest.approx(2), pytest.approx(1)),
        (0, pytest.approx(1), None),
    ]


def test_als_block_count_grows_only_when_blocks_are_full():
    assert (
        len({training._choose_num_blocks(millions * 10**6) for millions in (1, 12, 72)})
        == 1
    )
    assert 10**10 / training._choose_num_blocks(10**10) <= 10**7


def test_drop_sparse_avoids_full_shuffle_with_many_sparse_ids(spark):
    ratings_df = spark.range(40_000).selectExpr(
        "if(id = 0, NULL, md5(string(if(id < 300, -id, id div 50)))) AS user_id",
        "md5(string(if(id BETWEEN 200 AND 500, -id, id % 50))) AS parent_asin",
        "sha2(string(id), 256) AS note",
    )
    expected = collect_rows(ratings_df.filter("id = 0 OR id > 500"))
    with session_settings(
        spark, {MAX_BLOCK_ROWS_KEY: 200, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        assert_same_rows(collect_rows(ratings.drop_sparse(ratings_df)), expected)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 32 * len(expected)


def make_vector_table(id_col: str, vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {id_col: np.arange(len(vectors)), VECTOR: matrices.to_vectors(vectors)}
    )


def profile_tile_search(spark, queries: pa.Table, items: pa.Table) -> tuple[int, int]:
    """Return the row count and peak memory of a top-10 search on one tile. Only NumPy memory is traced."""
    dfs = (spark.createDataFrame(table[:1]) for table in (queries, items))
    kernel = Search(10, 1, cosine=False).comparison(*dfs)._typed_kernel()
    tracemalloc.start()
    try:
        return sum(map(len, kernel(queries, items))), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_memory_does_not_grow_with_user_count(spark):
    users = make_vector_table("user", np.ones((200_000, 1)))
    row_count, peak_bytes = profile_tile_search(
        spark, users, make_vector_table("item", np.arange(50.0)[:, None])
    )
    assert peak_bytes < 30e6 and row_count == 2_000_000


def test_search_memory_does_not_grow_with_user_history_size(spark):
    seen_items = matrices.to_vectors(np.tile(np.arange(100, 300), (10_000, 1)))
    users = make_vector_table("user", np.ones((10_000, 1))).append_column(
        EXCLUDED, seen_items
    )
    row_count, peak_bytes = profile_tile_search(
        spark, users, make_vector_table("item", np.arange(300.0)[:, None])
    )
    assert peak_bytes < 30e6 and row_count == 100_000


def test_single_query_scans_index_in_batches(spark):
    items_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id", f"array(id + 0D) AS {VECTOR}"
    )
    query_df = spark.sql(f"SELECT 1 AS query, array(1D) AS {VECTOR}")
    top_k_search = Search(100, 1, cosine=False)
    top_per_batch = collect_rows(
        top_k_search.candidates(query_df, items_df).filter("rank = 1")
    )
    assert [row["id"] for row in top_per_batch] == list(range(9_999, 60_000, 10_000))
    assert {
        row["id"] for row in collect_rows(top_k_search.top(query_df, items_df))
    } == set(range(59_900, 60_000))


def make_index_df(spark, vectors: np.ndarray):
    table = make_vector_table("parent_asin", vectors).rename_columns(
        {VECTOR: "embedding"}
    )
    return spark.createDataFrame(table)


def test_query_is_shuffled_once_for_similar_cells(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.eye(32)[np.arange(4000) % 4] + rng.normal(0, 0.1, (4000, 32))
    query_counts = []
    within_cells = TiledComparison.within_cells

    def spy_within_cells(comparison, left, right, counts):
        query_counts.append(left.count())
        return within_cells(comparison, left, right, counts)

    monkeypatch.setattr(TiledComparison, "within_cells", spy_within_cells)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    neighbors = search.find_similar_products(
        make_index_df(spark, vectors), 10, 32, recall=0.97
    ).toArrow()

    unit_vectors = matrices.normalize_rows(vectors)
    tenth_best_scores = np.partition(unit_vectors @ unit_vectors.T, -11)[:, -11]
    is_true_neighbor = (
        neighbors["semantic_score"].to_numpy()
        >= tenth_best_scores[neighbors["parent_asin"]] - 1e-6
    )
    assert neighbors.num_rows == 10 * len(vectors) and is_true_neighbor.mean() > 0.9
    assert len(query_counts) == 2 and query_counts[1] < 2 * len(vectors)


def test_exact_neighbor_search_has_bounded_shuffle_size(spark):
    vectors = np.random.default_rng(0).normal(size=(1200, 64))
    vectors[:150], vectors[150:170] = vectors[0], 0
    bytes_before = get_shuffle_write_bytes(spark)
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 150}):
        neighbors = collect_rows(
            search.find_similar_products(make_index_df(spark, vectors), 3)
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * vectors.nbytes

    scores = compute_pairwise_scores(vectors, vectors, cosine=True)
    np.fill_diagonal(scores, -np.inf)
    assert sorted(tuple(row.values()) for row in neighbors) == [
        (product, rank, neighbor, pytest.approx(product_scores[neighbor], abs=1e-12))
        for product, product_scores in enumerate(scores)
        for rank, neighbor in enumerate(
            np.argsort(-product_scores, kind="stable")[:3], 1
        )
    ]


def capture_als_block_count(
    job, spark, data_dir: Path, monkeypatch: pytest.MonkeyPatch
) -> int:
    """Return the block count a job passes to MLlib, with 400 ratings simulating eight million."""
    rows = [
        {
            "user_id": f"U{u}",
            "user_idx": u,
            "parent_asin": f"P{p}",
            "item_idx": p,
            "rating": 4.0,
        }
        for u, p in np.ndindex(20, 20)
    ]
    lookups = {"user_lookup": rows[::20], "item_lookup": rows[:20]}

    def stub_als(**kwargs) -> None:
        raise Interrupted(max(kwargs["numUserBlocks"], kwargs["numItemBlocks"]))

    monkeypatch.setattr(training, "_RATINGS_PER_BLOCK_PAIR", 1)
    monkeypatch.setattr(training, "ALS", stub_als)
    with pytest.raises(Interrupted) as exc_info:
        job(
            spark, write_tables(data_dir, reviews=rows, encoded_ratings=rows, **lookups)
        )
    return exc_info.value.args[0]


def test_als_refit_limits_block_count_on_large_input(spark, tmp_path, monkeypatch):
    assert capture_als_block_count(jobs.als_refit, spark, tmp_path, monkeypatch) == 8


def test_train_als_limits_block_count_on_large_input(spark, tmp_path, monkeypatch):
    assert capture_als_block_count(jobs.train_als, spark, tmp_path, monkeypatch) == 8


def test_train_from_encoded_limits_block_count_on_large_input(
    spark, tmp_path, monkeypatch
):
    assert (
        capture_als_block_count(jobs.train_from_encoded, spark, tmp_path, monkeypatch)
        == 8
    )


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def measure_shuffle_bytes(spark, action) -> tuple[object, int]:
    bytes_before = get_shuffle_write_bytes(spark)
    return action(), get_shuffle_write_bytes(spark) - bytes_before


def make_long_tail_ratings(spark):
    """Build ratings where half of the rows belong to a user or product with only one rating."""
    return spark.range(8000).selectExpr(
        "if(id = 0, NULL, string(if(id < 2000, -id, id div 5))) AS user_id",
        "string(if(id BETWEEN 2000 AND 4000, -id, id % 500)) AS parent_asin",
        "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS note",
    )


@pytest.mark.parametrize("block_rows", [3, 200, 10_000])
def test_drop_sparse_is_exact_regardless_of_bitset_saturation(spark, block_rows):
    ratings_df = make_long_tail_ratings(spark)
    rows = collect_rows(ratings_df)
    counts = Counter((key, row[key]) for row in rows for key in ratings.PAIR_KEYS)
    sparse_ids = {
        (key, value) for (key, value), count in counts.items() if value and count < 5
    }
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows}):
        actual = collect_rows(ratings.drop_sparse(ratings_df))
    assert_same_rows(
        actual, [row for row in rows if sparse_ids.isdisjoint(row.items())]
    )


def test_drop_sparse_does_not_shuffle_payload_columns(spark):
    ratings_df = make_long_tail_ratings(spark)
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 200, **NO_BROADCAST_CONF}):
        _, full_row_bytes = measure_shuffle_bytes(
            spark, lambda: collect_rows(ratings.drop_sparse(ratings_df))
        )
        ids_df = ratings_df.drop("note")
        _, ids_only_bytes = measure_shuffle_bytes(
            spark, lambda: collect_rows(ratings.drop_sparse(ids_df))
        )
    assert full_row_bytes < 1.1 * ids_only_bytes


def test_join_lookup_adds_little_shuffle_overhead(spark):
    df = spark.range(50_000).selectExpr("left(md5(string(id)), 12) AS key")
    lookup_df = spark.range(10).selectExpr("left(md5(string(id)), 12) AS key", "id")
    with session_settings(spark, NO_BROADCAST_CONF):
        expected, baseline_bytes = measure_shuffle_bytes(
            spark, df.join(lookup_df, "key").collect
        )
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, skew.join_lookup(df, lookup_df, "key").collect
        )
    assert sorted(actual) == sorted(expected) and shuffle_bytes < 1.15 * baseline_bytes


def test_fit_als_partitions_ratings_into_blocks_once(spark):
    lookups = make_rating_model(spark, np.ones((7, 1)), np.ones((5, 1)))
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def rating_udf(_):
        udf_calls.add(1)
        return 4.0

    pairs_df = spark.range(35).selectExpr("id % 7 AS user_idx", "id % 5 AS item_idx")
    encoded_df = pairs_df.withColumn("rating", rating_udf("user_idx"))
    training.fit_als(
        encoded_df, lookups.users, lookups.items, AlsSettings(iterations=1)
    )
    assert udf_calls.value == 35


def test_recommend_for_user_subset_does_not_shuffle_all_user_factors(spark):
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        rng.random((count, 10), np.float32) for count in (20_000, 20)
    )
    model = make_rating_model(spark, user_factors, item_factors)
    target_users_df = model.users.filter("user_idx < 5")
    with session_settings(spark, NO_BROADCAST_CONF):
        actual, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collect_rows(recommend(model, 1, target_users_df))
        )
    expected = dict(enumerate((user_factors[:5] @ item_factors.T).argmax(axis=1)))
    assert {row["user_idx"]: row["item_idx"] for row in actual} == expected
    assert shuffle_bytes < user_factors.nbytes / 10


def capture_indexed_ratings(encoded_df, monkeypatch: pytest.MonkeyPatch) -> list[dict]:
    """Return the reindexed ratings that `fit_als_with_external_indexes` passes to `fit_als`."""

    def stub_fit_als(reindexed_df, *_) -> None:
        raise Interrupted(collect_rows(reindexed_df))

    monkeypatch.setattr(training, "fit_als", stub_fit_als)
    with pytest.raises(Interrupted) as exc_info:
        training.fit_als_with_external_indexes(encoded_df, None, None)
    return exc_info.value.args[0]


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_external_indexes_of_any_magnitude_are_remapped_in_order(
    spark, monkeypatch, block_rows
):
    external_indexes = [-(2**63), -65, -64, -1, *range(130), 191, 192, 2**40, 2**63 - 1]
    pairs = [
        (n, (n + step) % len(external_indexes))
        for n in range(len(external_indexes))
        for step in (0, 0, 7)
    ]
    rows = [
        (external_indexes[user], external_indexes[item], 4.0) for user, item in pairs
    ]
    encoded_df = spark.createDataFrame(
        [*rows, (None, 0, 4.0)], ["user_idx", "item_idx", "rating"]
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows, **NO_BROADCAST_CONF}):
        reindexed_rows = capture_indexed_ratings(encoded_df, monkeypatch)
    # The null user is assigned index 0, but its rating is excluded from training.
    expected = sorted((user + 1, item) for user, item in pairs)
    assert (
        sorted(tuple(row[kind.idx] for kind in KINDS) for row in reindexed_rows)
        == expected
    )


def test_external_indexes_are_remapped_without_shuffling_ratings(spark, monkeypatch):
    encoded_df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "7 * (id div 300) AS user_idx",
        "3 * (id % 300) AS item_idx",
        "1 + 4 * rand(0) AS rating",
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 100, **NO_BROADCAST_CONF}):
        rows, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: capture_indexed_ratings(encoded_df, monkeypatch)
        )
    assert len(rows) == 90_000 and shuffle_bytes < 2 * len(rows)
