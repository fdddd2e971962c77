"""Row-level validation that separates valid rows from rows to quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfrank.functions.labels import first_matching_case


class RowValidator:
    """Validates rows against conditions, each keyed by the rejection reason used when it fails."""

    def __init__(self, **conditions: Callable[[], Column]) -> None:
        self._conditions = conditions

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows that meet every condition, using plain filters to allow predicate pushdown."""
        for condition in self._conditions.values():
            df = df.filter(condition())
        return df

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return invalid rows unchanged, adding the first failed condition's name as ``reason``."""
        failures = (
            (~check().eqNullSafe(True), name)
            for name, check in self._conditions.items()
        )
        with_reason = df.withColumn("reason", first_matching_case(failures))
        return with_reason.filter(col("reason").isNotNull())
