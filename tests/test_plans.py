"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.operators import k_core
from shelfrank.operators.feedback import enrich
from shelfrank.operators.neighbors import VECTOR, Search
from shelfrank.operators.recommending import get_tile_candidates
from shelfrank.operators.skew import (
    Groups,
    join_lookup,
    with_global_row_number,
    top_k_per_group,
)
from shelfrank.plans import catalog, explanations, ranking, ratings, rewriting
from shelfrank.session import (
    MAX_BLOCK_ROWS_KEY,
    MAX_GROUP_ROWS_KEY,
    new_checkpoint_path,
    get_checkpoint_dir,
)
from shelfrank.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_rows, session_settings, write_tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0, most of them with tied scores."""
    return spark.range(0, 40_000, numPartitions=8).select(
        "id",
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 1001).alias("key"),
        when(col("id") % 5 == 0, F.hash("id") % 7).alias("score"),
    )


def test_skew_join_splits_hot_key_between_aggregate_and_window(spark, lopsided):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_lookup(lopsided, lopsided.groupBy("key").count(), "key")
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
        first_per_key_df = joined_df.withColumn("place", row_number).where("place = 1")
        assert len(first_per_key_df.collect()) == 1001
        assert "skew=true" in get_physical_plan(first_per_key_df)


def test_oversized_group_ranking_matches_default_ranking(spark, lopsided):
    def collect_ranked_rows(aggregator: Groups):
        with_totals_df = aggregator.with_totals(lopsided, best=F.max("score"))
        return collect_rows(
            aggregator.with_rank(with_totals_df, "rank", desc_nulls_last("score"), "id")
        )

    assert Groups.measure(lopsided, "key").oversized is None
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 1000}):
        skew_aggregator = Groups.measure(lopsided, "key")
    assert collect_rows(skew_aggregator.oversized) == [{"key": 0}]
    assert_same_rows(
        collect_ranked_rows(skew_aggregator), collect_ranked_rows(Groups("key"))
    )


def test_top_k_per_group_applies_partial_limit_for_large_k(spark, lopsided):
    top_k_df = top_k_per_group(lopsided, ["key"], ["id"], 1500)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert "_part" in get_physical_plan(top_k_df)
    assert top_k_df.exceptAll(lopsided.withColumn("rank", row_number)).isEmpty()
    assert top_k_df.where("key = 0").count() == 1500


def test_search_is_exact_when_one_tile_holds_all_top_items(spark):
    in_first_tile = pmod(xxhash64("id"), lit(20)) == 0
    slope = when(in_first_tile, 0).otherwise(1) + col("id") / 1000
    items_df = spark.range(1000).select("id", array(lit(1.0), slope).alias(VECTOR))
    query_rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    queries_df = spark.createDataFrame(
        query_rows, f"query long, {VECTOR} array<double>"
    )
    top_k_search = Search(100, 2)
    expected = collect_rows(top_k_search.top(queries_df, items_df))
    replicated_queries_df = queries_df.withColumn(
        "query", explode(sequence("query", lit(60), lit(2)))
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: 50}):
        actual_df = top_k_search.top(replicated_queries_df, items_df)
    assert "Union" in get_physical_plan(actual_df)
    assert_same_rows(collect_rows(actual_df.where("query <= 2")), expected)


def test_rows_are_numbered_across_partitions(spark, lopsided):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = with_global_row_number(lopsided, [desc("id")], "number")
        assert numbered_df.select(spark_partition_id()).distinct().count() == 8
        assert numbered_df.where("number = 39999 - id").count() == 40_000


def test_scaling_and_ranking_reuse_request_join_partitioning(spark, shop):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(ranking.hybrid_rank_cold_start(spark, shop))
    post_join_plan, _ = plan.split("SortMergeJoin [request_id")
    assert "row_number" in post_join_plan and "Exchange" not in post_join_plan


def test_reports_apply_shortlist_limit_before_single_shuffle(spark, shop, monkeypatch):
    monkeypatch.setattr(explanations, "spread", lambda scan, by: scan)
    shortlist_df = explanations.shortlist(spark, shop)
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(shortlist_df).split("Exchange ")[1],
    )
    assert (
        count_shuffles(explanations.overview_text(spark, shop))
        == count_shuffles(shortlist_df)
        == 1
    )


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_enrich_shuffles_catalog_once_and_prefilters_for_small_inputs(
    spark, shop, block_rows
):
    workspace = Workspace(spark, shop)
    hits_df = workspace.read("search_hits").limit(20)
    conf = {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BLOCK_ROWS_KEY: block_rows}
    with session_settings(spark, conf):
        plan = get_physical_plan(
            enrich(hits_df, workspace.read("reviews"), workspace.read("products"))
        )
    top_join = re.search(r"\n( *)\+- SortMergeJoin", plan)
    _, catalog_side = plan.split(f"\n{top_join[1]}   +- ")
    assert "FullOuter" not in plan and "product_text" in catalog_side
    assert len(re.findall(r"\bExchange ", catalog_side)) == 1
    assert ("LeftSemi" in catalog_side) == (block_rows > 20)


@pytest.mark.parametrize(("block_rows", "tiles"), [(1000, 1), (100, 5)])
def test_heavy_user_gets_at_most_k_candidates_per_tile(spark, block_rows, tiles):
    ids_df = spark.range(0, 500, numPartitions=1)
    items_df = ids_df.selectExpr(
        "string(id) AS parent_asin", f"array(id + 0D) AS {VECTOR}"
    )
    users_df = spark.sql(f"SELECT 'heavy' AS user_id, array(1D) AS {VECTOR}")
    seen_df = spark.range(200, 600).selectExpr(
        "'heavy' AS user_id", "string(id) AS parent_asin"
    )
    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows}):
        candidates = collect_rows(
            get_tile_candidates(
                Search(3, 1, "score", cosine=False), users_df, items_df, seen_df
            )
        )
    assert len(candidates) == 3 * tiles
    assert sorted(row["score"] for row in candidates)[-3:] == [197, 198, 199]


def test_later_k_core_rounds_scan_only_buckets_of_removed_nodes(
    spark, tmp_path, monkeypatch
):
    core_edges = [(f"{user}", f"P{-item}") for user in range(6) for item in range(6)]
    chain_edges = [(f"U{i}", f"P{i + step}") for i in range(3) for step in (0, 1)]
    reviews = [
        {"user_id": u, "parent_asin": p, "rating": 4.0}
        for u, p in core_edges + chain_edges
    ]
    edges_per_round = []
    original_leaving = k_core._Links.leaving

    def spy_leaving(bucketed_edges, nodes):
        edges_per_round.append(original_leaving(bucketed_edges, nodes))
        return edges_per_round[-1]

    monkeypatch.setattr(k_core._Links, "leaving", spy_leaving)

    core_df = ratings.k_core_interactions(
        spark, write_tables(tmp_path, reviews=reviews), minimum=2
    )

    assert sorted(
        (row.user_id, row.parent_asin) for row in core_df.collect()
    ) == sorted(core_edges)
    assert len(edges_per_round) == len(chain_edges) + 1
    for edges_df in edges_per_round[:-1]:
        assert re.search(
            r"PartitionFilters: \[[^\]]*bucket#\d+ = \d+", get_physical_plan(edges_df)
        )


@pytest.mark.parametrize(
    "job",
    [catalog.tag_features, explanations.overview_text, rewriting.rewrite_fact_check],
    ids=lambda job: job.__name__,
)
def test_text_and_json_jobs_use_no_python_udfs(spark, small_shop, job):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(job(spark, small_shop))
    )


def test_outputs_default_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert new_checkpoint_path(spark).startswith(f"{tmp_path}/")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
