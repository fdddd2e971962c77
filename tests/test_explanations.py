"""Tests for report fields and generated text, using a worked example with known scores."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfrank.operators import ranking, reports
from shelfrank.operators.skew import Groups
from shelfrank.plans import explanations
from shelfrank.rules import KeywordRule, PickSlot, Rules
from shelfrank.settings import RankingSettings
from shelfrank.sources.schemas import SchemaError
from shelfrank.sources.workspace import Inputs
from tests.support import (
    index_by_key,
    make_input_table,
    read_json_lines,
    collect_rows,
    write_tables,
)

# Ten fictional headphones in rank order: title, score, rating sum, reviews, votes, verified reviews.
HEADPHONES = [
    (
        "Aro Wireless, Mic, Over Ear, 60H, School, Foldable",
        0.8783569702314104,
        294,
        74,
        28,
        68,
    ),
    (
        "Bel Comfortable Portable Wireless Hi-fi TV Over Ear",
        0.6301504225132573,
        71,
        20,
        6,
        19,
    ),
    (
        "Cor Wireless Headphones, Foldable Over Ear with MIC",
        0.6237104284362582,
        187,
        41,
        8,
        38,
    ),
    ("Dun Wireless for TV, Over Ear", 0.5972263355203191, 155, 39, 31, 38),
    ("Eld Wireless TV Headphones", 0.5510737937584422, 138, 51, 131, 26),
    ("Fen Wireless On-Ear, Foldable, School", 0.5358821971805796, 32, 7, 0, 0),
    (
        "Gal Bluetooth, Microphone, Foldable, School, Home",
        0.4991663998716399,
        100,
        26,
        6,
        25,
    ),
    (
        "Hob Earbuds No Microphone Noise Cancelling for Tv",
        0.4666521141480784,
        66,
        17,
        0,
        4,
    ),
    (
        "Ira Wireless Over Ear, Noise Canceling, Foldable, Mic",
        0.4553244909443702,
        226,
        56,
        114,
        55,
    ),
    (
        "Jun 100H Playtime Wireless Headphones Over Ear, Mic",
        0.4491010995318406,
        71,
        16,
        0,
        0,
    ),
]
RESULTS = [
    {
        "request_id": 1,
        "query": "cordless headphones",
        "parent_asin": title[:3],
        "title": title,
        "final_score": score,
        "avg_rating": rating_sum / review_count,
        "review_count": review_count,
        "total_helpful_votes": helpful_votes,
        "verified_purchase_ratio": verified_count / review_count,
    }
    for title, score, rating_sum, review_count, helpful_votes, verified_count in HEADPHONES
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("example")
    explanations.explain_results(
        spark, write_tables(folder, archived_results=RESULTS), str(folder)
    )
    (saved_report,) = read_json_lines(folder / "reports")
    return saved_report


def assert_fields_match(record: dict, **expected) -> None:
    for name, value in expected.items():
        assert record[name] == (
            pytest.approx(value, rel=1e-14) if type(value) is float else value
        )


def test_best_overall_and_best_value_have_expected_scores(report):
    assert_fields_match(
        report["best_overall"],
        parent_asin="Aro",
        explanation_rank=0.8275986464852817,
        rating_norm=0.6792062328962083,
        review_norm=0.9999999999850746,
        helpful_norm=0.2137404580136356,
        trust_label="reasonably rated",
    )
    assert_fields_match(
        report["best_value"],
        parent_asin="Cor",
        value_rank=0.545545339566602,
        rating_norm=0.9943968353272178,
        review_norm=0.6938775510062475,
        value_bonus=0.03,
        trust_label="highly trusted",
    )


def test_slot_is_omitted_when_only_candidate_is_already_picked(report):
    picks = [
        (slot, item["parent_asin"])
        for slot, item in report["specialized_picks"].items()
    ]
    assert picks == [
        ("best_for_school", "Fen"),
        ("best_for_home_use", "Bel"),
        ("best_for_long_sessions", "Jun"),
    ]


def test_report_summarizes_the_shortlist(report):
    expected_attributes = [
        "wireless",
        "microphone",
        "over-ear",
        "portable",
        "tv/home use",
    ]
    assert (report["product_family"], report["top_attributes"]) == (
        "audio",
        expected_attributes,
    )
    assert [item["title"] for item in report["top_results"]] == [
        row[0] for row in HEADPHONES
    ]
    assert report["top_results"][0]["price"] is None


def test_report_text_includes_expected_details(report):
    match_summary, _, best_overall_summary, quick_picks = report["overview"].split(
        "\n\n"
    )
    assert "'cordless headphones'" in match_summary
    assert match_summary.endswith("wireless, microphone, over-ear, portable.")
    assert all(
        fact in best_overall_summary for fact in ("reasonably rated", "4.0", "74")
    )
    assert quick_picks.splitlines() == [
        "Quick picks:",
        "- Best overall: Aro Wireless",
        "- Best value: Cor Wireless Headphones",
        "- Best For School: Fen Wireless On",
        "- Best For Home Use: Bel Comfortable Portable Wireless Hi",
        "- Best For Long Sessions: Jun 100H Playtime Wireless Headphones Over...",
    ]
    explanation = report["why_best_overall"]
    assert explanation.startswith("Aro Wireless ") and "price" not in explanation
    assert all(
        fact in explanation
        for fact in ("wireless, microphone, over-ear.", "4.0", "74", "verified")
    )


def test_blend_reproduces_known_scores(spark):
    scored_df = spark.createDataFrame(
        [
            (1, "lowest", 0.5980214186965475, 0.18910856545075028),
            (1, "Aro", 0.6515147860273848, 2.9104962),
            (1, "Bel", 0.6364622969513296, 2.128768),
            (1, "favourite", 0.609010805354988, 4.766537),
        ],
        "request_id long, parent_asin string, semantic_score double, als_score float",
    ).withColumn("als_score", col("als_score").cast("double"))
    rows_by_rank = index_by_key(
        ranking.blend_scores(scored_df, Groups("request_id"), RankingSettings()), "rank"
    )
    expected = [0.8783569702314104, 0.6301504225132573, 0.44380419563667595, 0.0]
    assert [
        rows_by_rank[rank]["final_score"] for rank in (1, 2, 3, 4)
    ] == pytest.approx(expected, abs=1e-12)


def test_accepts_csv_with_missing_optional_and_extra_columns(spark, tmp_path):
    csv_path = tmp_path / "results.csv"
    header = "seller.name,final_score,title,parent_asin,request_id"
    csv_path.write_text(header + '\nAcme,0.5,"27\\" Hub",P1,7\n')
    inputs = Inputs(paths={"archived_results": str(csv_path)})
    explanations.explain_results(spark, inputs, str(tmp_path))
    (report,) = read_json_lines(tmp_path / "reports")
    assert report["query"] == "" and report["best_value"] is None
    assert report["specialized_picks"] == {} and report["top_attributes"] == []
    assert_fields_match(
        report["best_overall"], title='27" Hub', review_count=0, price_bucket="unknown"
    )
    assert report["top_results"][0]["seller.name"] == "Acme"


def test_schema_error_names_missing_required_column(spark, tmp_path):
    unscored = pa.table({"request_id": [1], "parent_asin": ["P1"], "title": ["Hub"]})
    pq.write_table(unscored, tmp_path / "archived_results.parquet")
    with pytest.raises(SchemaError, match="final_score is missing"):
        explanations.explain_results(spark, tmp_path)


def test_custom_rules_override_defaults(spark):
    rules = Rules(
        shortlist_size=5,
        features=(KeywordRule("telly", words=("tv",)),),
        pick_slots=(PickSlot("best_for_the_sofa", "telly"),),
        overall_weights=(("helpful_norm", 1.0),),
    )
    results_df = spark.createDataFrame(make_input_table("archived_results", RESULTS))
    (summary,) = collect_rows(
        reports.summarize_reports(reports.build_reports(results_df, rules))
    )
    assert summary["top_results"] == ["Aro", "Bel", "Cor", "Dun", "Eld"]
    assert summary["best_overall"] == "Eld"
    assert summary["specialized_picks"] == [
        {"slot": "best_for_the_sofa", "parent_asin": "Bel"}
    ]
    assert "- Best For The Sofa: Bel" in summary["overview"]
