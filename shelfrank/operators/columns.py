"""DataFrame column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from shelfrank.functions.numeric import finite_or_null


def column_named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nesting."""
    return col("`" + name.replace("`", "``") + "`")


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]
    return rows.withColumns(
        {name: finite_or_null(column_named(name)) for name in float_columns}
    )


def compute_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines projected expressions into the filter unless one of them is
    nondeterministic. Wrapping each in an always-true nondeterministic condition prevents this.
    """
    always_true = spark_partition_id() >= 0
    return rows.withColumns(
        {name: when(always_true, expr) for name, expr in exprs.items()}
    )
