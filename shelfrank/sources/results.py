"""Load ranking results exported by other systems as CSV or Parquet with varying schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.columns import null_non_finite
from shelfrank.operators.picks import fill_defaults
from shelfrank.rules import Rules
from shelfrank.sources import shards
from shelfrank.sources.schemas import SCHEMAS, conform_to_schema


def load_results(spark: SparkSession, path: str) -> DataFrame:
    """Load one export, add ``source_format`` and replace non-finite numbers with null."""
    file_format, _ = shards.find_table(spark, path)
    results_df = null_non_finite(
        shards.load_table(spark, path, SCHEMAS["archived_results"])
    )
    return results_df.select(lit(file_format).alias("source_format"), "*")


def union_results(exports: Iterable[DataFrame], rules: Rules = Rules()) -> DataFrame:
    """Union exports by column name and fill in defaults for values that explanations require."""
    combined_df = conform_to_schema(shards.union_shards(exports), "archived_results")
    return fill_defaults(null_non_finite(combined_df), rules)
