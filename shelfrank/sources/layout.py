"""Increase parallelism for tables stored in too few files."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from shelfrank.sources.files import Location

_MIN_BYTES_PER_TASK = 64 * 2**10
_FULL_SPLIT_BYTES = 128 * 2**20


def spread(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition a plain file scan before expensive per-row work if it would leave cores idle.

    Large tables are returned unchanged. A table small enough for a single task is partitioned on
    the downstream keys in ``by``, which avoids a later shuffle without risking skew.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) > parallelism:
        return df
    total_bytes = sum(Location(spark, unquote(file)).size() for file in files)
    num_partitions = min(parallelism, total_bytes // _MIN_BYTES_PER_TASK)
    if by:
        return (
            df.repartition(num_partitions, *by)
            if num_partitions > 1 and total_bytes <= _FULL_SPLIT_BYTES
            else df
        )
    return (
        df.repartition(num_partitions)
        if num_partitions > max(len(files), total_bytes // _FULL_SPLIT_BYTES)
        else df
    )
