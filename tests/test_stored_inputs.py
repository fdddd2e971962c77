"""Test jobs that read a stored index, an externally trained model, or single-query exports."""

import csv
import json

import pytest

from shelfrank.models.encoders import HashingEncoder
from shelfrank.plans import (
    ranking,
    single_query,
)
from shelfrank.plans import expressions_sql as sql
from shelfrank.sources.workspace import Inputs
from shelfrank.streaming.search import stream_index_updates


def test_mllib_import_requires_lookup_tables_and_factors(spark, messy_shop, tmp_path):
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text("{}")
    with pytest.raises(FileNotFoundError, match="user_lookup"):
        ranking.imported_model_rank(spark, Inputs(messy_shop, model=str(tmp_path)))
    lookup_paths = {
        f"{kind}_lookup": f"{messy_shop}/{kind}_model.parquet"
        for kind in ("user", "item")
    }
    with pytest.raises(FileNotFoundError, match="lacks its userFactors"):
        ranking.imported_model_rank(
            spark, Inputs(messy_shop, lookup_paths, str(tmp_path))
        )


def test_previews_and_explains_csv_export_without_request_id(spark, tmp_path):
    header = "parent_asin,title,semantic_score,als_score,final_score"
    (tmp_path / "export.csv").write_text(
        f"{header}\nA,Soft mouse,0.1,3,0.2\nB,Hub,0.5,4,0.9\n"
    )
    inputs = Inputs(paths={"archived_results": str(tmp_path / "export.csv")})

    single_query.preview_export(spark, inputs, str(tmp_path))
    single_query.explain_export(spark, inputs, str(tmp_path), query="quiet mouse")

    (preview_path,) = tmp_path.glob("preview/part-*")
    assert [row["parent_asin"] for row in csv.DictReader(preview_path.open())] == [
        "B",
        "A",
    ]
    report_json = (tmp_path / "report.json").read_text()
    assert report_json.startswith('{\n  "query" : "quiet mouse"')
    assert json.loads(report_json)["best_overall"]["parent_asin"] == "B"
