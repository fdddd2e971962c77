"""Test end-to-end pipeline results and stage reuse after a restart."""

import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from shelfrank.plans import explanations_sql, feedback_sql, runs, search_sql
from shelfrank.rules import Rules
from shelfrank.settings import RankingSettings
from shelfrank.sources.schemas import SchemaError
from shelfrank.sources.workspace import Inputs
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_json_lines,
    read_table,
    collect_rows,
    run_sql,
    load_factors,
    read_parquet_rows,
    write_tables,
)


def read_stage_markers(output_dir: Path) -> dict[str, str]:
    return {
        marker.parent.name: marker.read_text() for marker in output_dir.glob("*/_STAGE")
    }


def get_recomputed_stages(markers_before: dict[str, str], output_dir: Path) -> set[str]:
    return {
        stage
        for stage, marker in read_stage_markers(output_dir).items()
        if marker != markers_before[stage]
    }


def simulate_partial_write(stage_dir: Path) -> None:
    (stage_dir / "_STAGE").unlink()
    next(stage_dir.glob("part-*")).unlink()


def compute_expected_ranking(data_dir: str, model_dir: Path) -> list[dict]:
    def min_max_scale(hits: list[dict], score_col: str) -> np.ndarray:
        values = np.array([hit[score_col] for hit in hits])
        return (values - values.min()) / (np.ptp(values) or 1)

    user_factors, item_factors = load_factors(model_dir)
    requests = index_by_key(read_table(data_dir, "search_requests"), "request_id")
    candidates = defaultdict(list)
    for hit in collect_rows(
        run_sql(search_sql.TEXT_MATCHES, data_dir).drop_columns(["title", "rank"])
    ):
        user_id = requests[hit["request_id"]]["user_id"]
        if user_id in user_factors and hit["parent_asin"] in item_factors:
            als_score = float(user_factors[user_id] @ item_factors[hit["parent_asin"]])
            candidates[hit["request_id"]].append(
                {**hit, "user_id": user_id, "als_score": als_score}
            )
    ranked = []
    for hits in candidates.values():
        final_scores = 0.7 * min_max_scale(
            hits, "semantic_score"
        ) + 0.3 * min_max_scale(hits, "als_score")
        scored = [
            {**hit, "final_score": float(score)}
            for hit, score in zip(hits, final_scores)
        ]
        scored.sort(key=lambda hit: (-hit["final_score"], hit["parent_asin"]))
        ranked += [{**hit, "rank": rank} for rank, hit in enumerate(scored[:10], 1)]
    return ranked


def test_full_run_ranks_with_trained_model_and_resumes_without_retraining(
    spark, shop, tmp_path
):
    output_dir = tmp_path / "out"
    result = collect_rows(runs.discovery_full_run(spark, shop, str(output_dir)))

    expected = compute_expected_ranking(shop, output_dir / "model")
    review_stats = index_by_key(run_sql(feedback_sql.REVIEW_STATS, shop), "parent_asin")
    write_tables(
        tmp_path,
        archived_results=[row | review_stats[row["parent_asin"]] for row in expected],
    )
    best_overall = index_by_key(
        run_sql(explanations_sql.BEST_OVERALL, tmp_path), "request_id"
    )
    for row in expected:
        row["is_best_overall"] = row["rank"] == best_overall[row["request_id"]]["rank"]
    assert_same_rows(result, expected)
    polished = read_json_lines(output_dir / "polished_reports")
    assert sorted(report["request_id"] for report in polished) == sorted(best_overall)
    assert all(
        r["overview_polished"] == r["overview"] and not r["polished"] for r in polished
    )

    markers_before = read_stage_markers(output_dir)
    simulate_partial_write(output_dir / "enriched_results")
    assert_same_rows(
        collect_rows(runs.discovery_full_run(spark, shop, str(output_dir))), result
    )
    assert get_recomputed_stages(markers_before, output_dir) == {
        "enriched_results",
        "reports",
        "polished_reports",
    }

    markers_before = read_stage_markers(output_dir)
    requests_path = tmp_path / "one_search.csv"
    requests_path.write_text(
        f"request_id,query,user_id\n1,quiet mouse,{result[0]['user_id']}\n"
    )
    updated_inputs = Inputs(shop, {"search_requests": str(requests_path)})
    assert runs.discovery_full_run(spark, updated_inputs, str(output_dir)).count() == 10
    assert get_recomputed_stages(markers_before, output_dir).isdisjoint(
        {"index", "interactions", "model", "model_metrics"}
    )


def test_full_run_validates_inputs_before_writing(spark, shop, tmp_path):
    invalid_inputs = Inputs(shop, {"search_requests": f"{shop}/products.parquet"})
    with pytest.raises(SchemaError, match="request_id is missing"):
        runs.discovery_full_run(spark, invalid_inputs, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_restart_recomputes_only_incomplete_or_stale_stages(
    spark, messy_shop, tmp_path
):
    data_dir = shutil.copytree(messy_shop, tmp_path / "data")
    output_dir = tmp_path / "out"
    baseline = index_by_key(
        runs.search_to_report(spark, data_dir, str(output_dir)), "request_id"
    )
    unanswered_rows = read_parquet_rows(output_dir / "unanswered_requests")
    unanswered = {row["request_id"]: row["reason"] for row in unanswered_rows}
    requests = index_by_key(read_table(data_dir, "search_requests"), "request_id")
    assert unanswered.keys() == requests.keys() - baseline.keys()
    assert {"unusable_vector", "no_user_factors"} <= set(unanswered.values())

    markers_before = read_stage_markers(output_dir)
    simulate_partial_write(output_dir / "hybrid_results")
    assert (
        index_by_key(
            runs.search_to_report(spark, data_dir, str(output_dir)), "request_id"
        )
        == baseline
    )
    assert get_recomputed_stages(
        markers_before, output_dir
    ) == markers_before.keys() - {"semantic_results"}

    markers_before = read_stage_markers(output_dir)
    runs.search_to_report(
        spark, data_dir, str(output_dir), rules=Rules(shortlist_size=3)
    )
    assert get_recomputed_stages(markers_before, output_dir) == {"reports"}

    markers_before = read_stage_markers(output_dir)
    runs.search_to_report(
        spark, data_dir, str(output_dir), settings=RankingSettings(recall=0.1)
    )
    assert get_recomputed_stages(markers_before, output_dir) == markers_before.keys()

    write_tables(data_dir, search_requests=[])
    assert runs.search_to_report(spark, data_dir, str(output_dir)).isEmpty()
