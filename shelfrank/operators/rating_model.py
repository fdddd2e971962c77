"""Rating model that predicts ratings from user and item factor tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfrank.functions import vectors
from shelfrank.operators.lookups import ITEM, USER, EntityKind
from shelfrank.operators.skew import join_lookup
from shelfrank.settings import AlsSettings


@dataclass(frozen=True)
class RatingModel:
    """IDs, indexes and ``factors`` of users and products, which are only valid together.

    An ID whose factors are not exactly ``settings.rank`` finite numbers is indexed but untrained.
    """

    users: DataFrame
    items: DataFrame
    settings: AlsSettings = AlsSettings()

    def table(self, kind: EntityKind) -> DataFrame:
        """Return the user or product factor table, including untrained rows."""
        return (self.users if kind == USER else self.items).select(
            kind.id, kind.idx, "factors"
        )

    def is_trained(self) -> Column:
        """Check whether a row's ``factors`` are valid."""
        return vectors.is_valid_vector(col("factors"), self.settings.rank)

    def trained(self, kind: EntityKind) -> DataFrame:
        return self.table(kind).filter(self.is_trained())

    def with_factors(
        self, df: DataFrame, kind: EntityKind, keep_cold: bool = False
    ) -> DataFrame:
        """Add ``user_factors`` or ``item_factors``.

        Cold-start rows are dropped, or get null factors if ``keep_cold`` is set.
        """
        factors = self.trained(kind).select(
            kind.id, col("factors").alias(f"{kind.name}_factors")
        )
        return join_lookup(df, factors, kind.id, "left" if keep_cold else "inner")

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Replace the user and item factor columns with their unclipped dot product."""
        prediction = vectors.fixed_size_dot(
            "user_factors", "item_factors", self.settings.rank
        )
        return df.withColumn(output_column, prediction).drop(
            "user_factors", "item_factors"
        )

    def predict(self, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
        """Add the ``prediction`` for each user-product pair."""
        pair_factors = self.with_factors(
            self.with_factors(pairs, USER, keep_cold), ITEM, keep_cold
        )
        return self.score(pair_factors, "prediction").select(
            *pairs.columns, "prediction"
        )
