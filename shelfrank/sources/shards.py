"""Load exports stored as single files or as directories of ``part-*`` shards."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get_json_object, xxhash64

from shelfrank.operators.columns import null_non_finite
from shelfrank.sources.files import Location, literal_path
from shelfrank.sources.formats import read_csv
from shelfrank.sources.schemas import SCHEMAS, TableSchema, conform_to_schema

_SHARD_PREFIX = "part-"
_HEADER_READER_THREADS = 16


def union_shards(shards: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), shards)


def _list_shard_paths(directory: Location) -> list[str]:
    shard_names = [
        name for name in directory.children() if name.startswith(_SHARD_PREFIX)
    ]
    if not shard_names:
        raise FileNotFoundError(
            f"Folder {directory.path} holds no {_SHARD_PREFIX}* shard"
        )
    return [f"{directory.path}/{name}" for name in shard_names]


def _scan_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*map(literal_path, paths), mergeSchema=True)


def _scan_csv(spark: SparkSession, paths: list[str], schema: TableSchema) -> DataFrame:
    """Read CSV files grouped by header, because Spark resolves CSV columns by position."""
    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        headers = pool.map(lambda path: Location(spark, path).first_line(), paths)
    paths_by_header = defaultdict(list)
    for path, header in zip(paths, headers):
        columns = next(csv.reader([header.lstrip("\N{BOM}")], escapechar="\\"))
        paths_by_header[tuple(columns)].append(path)
    return union_shards(
        read_csv(spark, group, schema.struct(columns))
        for columns, group in paths_by_header.items()
    )


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load a catalog whose shards may be a mix of Parquet and CSV.

    If ``path`` is a directory or one of its shards, all of the directory's shards are loaded. Any
    other file is loaded on its own. Null ``product_text`` becomes an empty string, and non-finite
    prices become null.
    """
    source = Location(spark, path).require()
    if source.is_folder():
        paths = _list_shard_paths(source)
    else:
        paths = (
            _list_shard_paths(source.parent)
            if source.name.startswith(_SHARD_PREFIX)
            else [source.path]
        )
    parquet_paths = {
        path for path in paths if path.endswith(".parquet") or ".snappy" in path
    }
    csv_paths = [path for path in paths if path not in parquet_paths]
    dfs = [_scan_parquet(spark, sorted(parquet_paths))] if parquet_paths else []
    if csv_paths:
        dfs.append(_scan_csv(spark, csv_paths, SCHEMAS["products"]))
    products = conform_to_schema(union_shards(dfs), "products").fillna(
        {"product_text": ""}
    )
    return null_non_finite(products)


def find_table(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Infer an export's format (``"csv"`` or ``"parquet"``) from its paths and list its files."""
    source = Location(spark, path).require()
    if source.is_folder():
        paths = _list_shard_paths(source)
        is_parquet = any(".parq" in path or ".snappy" in path for path in paths)
        return "parquet" if is_parquet else "csv", paths
    if not source.name.endswith((".csv", ".parquet")):
        raise ValueError(f"A single file must end in .csv or .parquet: {source.path}")
    return source.name.rpartition(".")[2], [source.path]


def load_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    """Load a file or single-format shard directory, using ``schema`` for CSV column types."""
    file_format, paths = find_table(spark, path)
    if file_format == "parquet":
        return _scan_parquet(spark, paths)
    return _scan_csv(spark, paths, schema)


def load_drafts(spark: SparkSession, path: str) -> DataFrame:
    """Load reports to rewrite from a drafts table or directly from JSON files.

    ``part-*.json`` shards are read as JSON Lines. Other ``.json`` files each contain one document,
    which may span multiple lines. ``report_id`` is the ``request_id``, falling back to a hash of
    the file name and report content.
    """
    source = Location(spark, path).require()
    json_files = [
        n
        for n in (source.children() if source.is_folder() else [source.name])
        if ".json" in n
    ]
    if not json_files:
        return load_table(spark, path, SCHEMAS["report_drafts"])
    is_sharded = any(name.startswith(_SHARD_PREFIX) for name in json_files)
    documents = spark.read.text(
        literal_path(source.path), wholetext=not is_sharded, pathGlobFilter="*.json*"
    )
    request_id = get_json_object("value", "$.request_id").try_cast("long")
    report_id = coalesce(request_id, xxhash64("_metadata.file_name", "value"))
    return documents.select(
        report_id.alias("report_id"), col("value").alias("report_json")
    )
