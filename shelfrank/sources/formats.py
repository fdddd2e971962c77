"""Parquet, CSV and JSON readers and writers, configured for lossless round trips."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from shelfrank.sources.files import Location, literal_path

_log = logging.getLogger(__name__)

# Name prefixes of part files, markers, their checksums and staging directories.
_OUTPUT_FILE_PREFIXES = ("part-", "_", ".part-", "._", ".spark-staging")

_CSV_DIALECT = {"header": True, "quote": '"', "escape": "\\", "encoding": "UTF-8"}

# Null is written as an empty field and the empty string as "". Spark's reader distinguishes them
# only if nullValue is some other string; this sentinel starts with a Unicode noncharacter.
_CSV_NULL = "\uffffnull"


def _get_overwrite_writer(table: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything but job output."""
    for name in Location(table.sparkSession, path).children():
        if not name.startswith(_OUTPUT_FILE_PREFIXES):
            raise FileExistsError(f"Will not overwrite {path}: no job wrote its {name}")
    _log.info("Writing %s", path)
    return table.write.mode("overwrite")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(literal_path(path))


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    _get_overwrite_writer(table, path).parquet(path)
    return read_parquet(table.sparkSession, path, table.schema)


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV files whose headers match ``schema``. A malformed row fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_DIALECT,
        multiLine=True,
        nullValue=_CSV_NULL,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv([literal_path(path) for path in paths])


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with one CSV file per partition and read it back."""
    _get_overwrite_writer(table, path).options(
        **_CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
    ).csv(path)
    return read_csv(table.sparkSession, [path], table.schema)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, *, indented: bool = False
) -> DataFrame:
    """Read JSON Lines or, if ``indented``, one multiline JSON document per file."""
    return spark.read.schema(schema).json(literal_path(path), multiLine=indented)


def write_json(table: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with JSON Lines, preserving null fields, and read it back."""
    _get_overwrite_writer(table, path).json(path, ignoreNullFields=False)
    return read_json(table.sparkSession, path, table.schema)


def write_json_document(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a file with at most one row as pretty-printed JSON and read it back.

    An empty DataFrame is written as an empty JSON array.
    """
    options = {"pretty": "true", "ignoreNullFields": "false"}
    (document,) = df.select(to_json(struct("*"), options)).first() or ["[]"]
    Location(df.sparkSession, path).write_bytes(f"{document}\n".encode())
    return read_json(df.sparkSession, path, df.schema, indented=True)


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite a directory with the values of a single string column, one per line."""
    _get_overwrite_writer(lines, path).text(path)
