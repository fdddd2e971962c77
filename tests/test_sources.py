"""Test file readers, writers and input validation."""

import csv
import gzip
import itertools
from math import inf

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.plans import catalog, indexing, monitoring, ranking, ratings
from shelfrank.sources import formats, results, shards
from shelfrank.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from shelfrank.sources.workspace import Inputs, Workspace
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_table,
    collect_rows,
    session_settings,
    read_parquet_rows,
    write_tables,
)

RESULTS_SCHEMA = SCHEMAS["archived_results"]

# Synthetic test data: all short strings of characters that are special in CSV or JSON.
SPECIAL_CHARS = ["a", " ", '"', "\\", "\n", "\r", ",", "#", "\ufeff", "🎧"]
TEXTS = [None, "null", "NaN"]
TEXTS += [
    "".join(chars)
    for n in range(4)
    for chars in itertools.product(SPECIAL_CHARS, repeat=n)
]


@pytest.mark.parametrize(
    "write", [formats.write_csv, formats.write_json, formats.write_parquet]
)
def test_round_trip_preserves_values(spark, tmp_path, write):
    numbers = itertools.cycle([None, 0.1, -inf, 1e-300])
    rows = [(text, i, next(numbers), text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(
        rows, "first string, id long, number double, last string"
    )
    path = str(tmp_path / "a [strange] {name}")
    write(df.limit(3), path)
    assert index_by_key(write(df, path), "id") == index_by_key(df, "id")


def test_only_previous_outputs_can_be_overwritten(spark, export):
    with pytest.raises(FileExistsError, match="other.txt"):
        formats.write_parquet(spark.range(1), str(export))
    workspace = Workspace(
        spark, Inputs(paths={"products": str(export)}), str(export.parent)
    )
    with pytest.raises(FileExistsError, match="is also an input"):
        workspace.store(spark.range(1), export.name)
    assert (export / "part-2").exists()


def test_reads_multiline_json(spark, tmp_path):
    (tmp_path / "report.json").write_text(
        '{\n  "query": "hub",\n  "best": {\n    "n": 2\n  }\n}'
    )
    schema = "query string, best struct<n: int>"
    report_df = formats.read_json(spark, str(tmp_path), schema, indented=True)
    assert collect_rows(report_df) == [{"query": "hub", "best": {"n": 2}}]


@pytest.fixture
def export(tmp_path):
    """Create a directory of Parquet and CSV shards with differing schemas, plus non-shard files."""
    columns = {
        "parent_asin": ["A"],
        "title": ["Hub"],
        "product_text": ["usb"],
        "price": [9.5],
    }
    pq.write_table(pa.table(columns), tmp_path / "part-0.parquet")
    pq.write_table(
        pa.table({"title": [""], "parent_asin": ["B"]}), tmp_path / "part-1.snappy"
    )
    (tmp_path / "part-2").write_text(
        '\ufeffprice,title,parent_asin\nNaN,"two\nlines",C\n3,,D\n'
    )
    compressed = gzip.compress(b"parent_asin,product_text\r\nE,fan\r\n")
    (tmp_path / "part-3.csv.gz").write_bytes(compressed)
    (tmp_path / "part-4.csv").write_text("")
    (tmp_path / "other.txt").write_text("parent_asin,title,product_text\nZ,Stray,\n")
    (tmp_path / "_SUCCESS").write_text("")
    return tmp_path


@pytest.mark.parametrize("entry", ["", "part-0.parquet", "part-2"])
def test_directory_or_shard_path_loads_full_catalog(spark, export, entry):
    catalog_df = shards.load_catalog(spark, str(export / entry))
    assert sorted(
        map(tuple, catalog_df.select(*SCHEMAS["products"].types).collect())
    ) == [
        ("A", "Hub", "usb", 9.5),
        ("B", "", "", None),
        ("C", "two\nlines", "", None),
        ("D", None, "", 3.0),
        ("E", None, "fan", None),
    ]


def test_non_shard_path_loads_single_file(spark, export, monkeypatch):
    monkeypatch.setenv("HOME", str(export))
    assert index_by_key(
        shards.load_catalog(spark, "~/other.txt"), "parent_asin"
    ).keys() == {"Z"}


def test_jobs_read_sharded_catalog(spark, export):
    index_df = indexing.build_index(spark, Inputs(paths={"products": str(export)}))
    assert index_by_key(index_df, "parent_asin").keys() == set("ABCDE")


def test_rejects_invalid_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("request_id\n1\n")
    for load in (shards.load_catalog, shards.find_table):
        with pytest.raises(FileNotFoundError, match="nowhere"):
            load(spark, str(tmp_path / "nowhere"))
        with pytest.raises(FileNotFoundError, match="holds no part-"):
            load(spark, str(tmp_path))
    with pytest.raises(ValueError, match="must end in"):
        shards.load_table(spark, str(tmp_path / "notes.txt"), RESULTS_SCHEMA)


def test_infers_directory_format_from_single_parquet_extension(spark, tmp_path):
    for i, name in enumerate(["part-0", "part-1.parq"]):
        pq.write_table(pa.table({"request_id": [i]}), tmp_path / name)
    assert index_by_key(
        shards.load_table(spark, str(tmp_path), RESULTS_SCHEMA), "request_id"
    ).keys() == {0, 1}


def test_unions_exports_with_different_formats_and_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "price,request_id,parent_asin,title,final_score\n60,1,A,,NaN\n"
    )
    columns = {"request_id": [2], "parent_asin": ["B"], "price_bucket": ["clearance"]}
    pq.write_table(pa.table(columns), tmp_path / "b.parquet")
    export_dfs = [
        results.load_results(spark, str(tmp_path / name))
        for name in ("a.csv", "b.parquet")
    ]
    selected_cols = [
        "source_format",
        "final_score",
        "product_text",
        "price",
        "price_bucket",
    ]
    assert sorted(
        map(tuple, results.union_results(export_dfs).select(selected_cols).collect())
    ) == [
        ("csv", None, "", 60.0, "mid-range"),
        ("parquet", None, "", None, "clearance"),
    ]


def test_malformed_csv_row_fails_job(spark, tmp_path):
    (tmp_path / "results.csv").write_text("request_id,final_score\n1,0.5\n2,high\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        shards.load_table(
            spark, str(tmp_path / "results.csv"), RESULTS_SCHEMA
        ).collect()


def test_schema_validation_reports_all_errors(spark):
    df = spark.createDataFrame([], "parent_asin long, title string, price string")
    with pytest.raises(SchemaError) as exc_info:
        conform_to_schema(df, "products")
    for message in (
        "parent_asin is bigint",
        "product_text is missing",
        "price is string",
    ):
        assert message in str(exc_info.value)


def test_schema_validation_widens_types_and_adds_optional_columns(spark):
    schema = "request_id int, query string, user_id string, query_embedding array<double>, note date"
    assert conform_to_schema(
        spark.createDataFrame([], schema), "search_requests"
    ).dtypes == [
        ("request_id", "bigint"),
        ("query", "string"),
        ("user_id", "string"),
        ("query_embedding", "array<double>"),
        ("note", "date"),
        ("requested_at", "timestamp_ntz"),
    ]
    with pytest.raises(SchemaError, match="requested_at is missing"):
        conform_to_schema(
            spark.createDataFrame([], schema), "search_requests", needs=["requested_at"]
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="product_vectors"):
        monitoring.validate_inputs(spark, write_tables(tmp_path, products=[]))
    with pytest.raises(FileNotFoundError, match="No path is given for table reviews"):
        Workspace(spark, Inputs()).read("reviews")


def test_invalid_rows_are_quarantined_with_reason(spark, messy_shop, tmp_path):
    def get_review_rejection_reason(row: dict) -> str | None:
        if not row["user_id"] or not row["parent_asin"]:
            return "missing_product" if row["user_id"] else "missing_user"
        return None if 1 <= (row["rating"] or 0) <= 5 else "bad_rating"

    def get_feed_rejection_reason(row: dict) -> str | None:
        if not row["parent_asin"]:
            return "missing_key"
        return None if row["changed_at"] else "missing_time"

    ratings.filter_interactions(spark, messy_shop, str(tmp_path))
    catalog.prepare_products(spark, messy_shop, str(tmp_path))
    for source_table, quarantine_table, get_reason in [
        ("reviews", "rejected_reviews", get_review_rejection_reason),
        ("product_feed", "rejected_feed", get_feed_rejection_reason),
    ]:
        rows = collect_rows(read_table(messy_shop, source_table))
        expected = [
            {**row, "reason": get_reason(row)} for row in rows if get_reason(row)
        ]
        assert_same_rows(read_parquet_rows(tmp_path / quarantine_table), expected)


def test_preview_keeps_each_request_in_one_file_sorted_by_rank(spark, shop, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranking.preview_csv(spark, shop, str(tmp_path))
    files = list((tmp_path / "preview").glob("part-*"))
    request_ids = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows = list(csv.DictReader(csv_file, escapechar="\\"))
        for request_id, group in itertools.groupby(
            rows, key=lambda row: row["request_id"]
        ):
            ranks = [int(row["rank"]) for row in group]
            assert ranks == list(range(1, len(ranks) + 1))
            request_ids.append(request_id)
    assert len(files) > 1 and len(request_ids) == len(set(request_ids))
