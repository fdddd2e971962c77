"""Jobs that prepare reviews for training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators import lookups, ratings
from shelfrank.operators.k_core import k_core
from shelfrank.plans import steps
from shelfrank.session import materialize, run_concurrently
from shelfrank.settings import MIN_RATINGS, SPOT_CHECK_USERS
from shelfrank.sources.incremental import BatchTable
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Source, Workspace


def filter_interactions(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Keep the latest rating per user and product, where both have at least ``minimum`` ratings.

    Writes ``interactions``, and invalid reviews with their rejection reason to ``rejected_reviews``.
    """
    workspace = Workspace(spark, data, out)
    latest_ratings = steps.latest_ratings(workspace)
    rejected = ratings.REVIEW_VALIDATOR.rejected(workspace.read("reviews"))
    interactions, _ = run_concurrently(
        spark,
        lambda: workspace.store(
            ratings.drop_sparse(latest_ratings, minimum), "interactions"
        ),
        lambda: workspace.store(rejected, "rejected_reviews"),
    )
    return interactions


def k_core_interactions(
    spark: SparkSession, data: Source, *, minimum: int = MIN_RATINGS
) -> DataFrame:
    """Return the k-core, in which every user and product has at least ``minimum`` ratings."""
    latest_ratings = steps.latest_ratings(Workspace(spark, data))
    return k_core(latest_ratings.drop("ts"), minimum)


def encode_ratings(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Encode the filtered ratings with contiguous user and product indexes.

    Writes ``interactions``, ``user_lookup``, ``item_lookup`` and ``encoded_ratings``, and returns
    the encoded ratings with their original IDs.
    """
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    latest_ratings = steps.latest_ratings(workspace)
    indexed = materialize(
        lookups.with_indexes(
            *steps.write_ratings_and_lookups(stages, latest_ratings, minimum)
        )
    )
    workspace.store(indexed.drop(*ratings.PAIR_KEYS), "encoded_ratings")
    return indexed


def split_ratings(
    spark: SparkSession,
    data: Source,
    *,
    minimum: int = MIN_RATINGS,
    train_percent: int = 80,
    seed: int = 42,
) -> DataFrame:
    """Deterministically assign each filtered rating to the train or test split."""
    interactions = ratings.drop_sparse(
        steps.latest_ratings(Workspace(spark, data)).drop("ts"), minimum
    )
    return ratings.with_split(interactions, train_percent, seed)


def sample_users(
    spark: SparkSession,
    data: Source,
    *,
    count: int = SPOT_CHECK_USERS,
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Select the users whose recommendations are spot-checked after training."""
    interactions = ratings.drop_sparse(
        steps.latest_ratings(Workspace(spark, data)).drop("ts"), minimum
    )
    return ratings.get_first_users(interactions, count)


def extend_lookups(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Assign indexes to users and products missing from the model, preserving existing indexes.

    The first run copies the model's lookups to ``extended_user_lookup`` and
    ``extended_item_lookup``; each run appends any IDs not yet in those tables.
    """
    workspace = Workspace(spark, data, out)
    valid_reviews = ratings.REVIEW_VALIDATOR.passed(workspace.read("reviews"))
    model = workspace.model()

    def extend_lookup(kind: lookups.EntityKind, lookup_table: BatchTable) -> DataFrame:
        lookup_table.add(
            0,
            lambda: model.table(kind).drop("factors").withColumn("is_new", lit(False)),
        )
        new_entries = lookups.build_new_lookup_entries(
            valid_reviews, lookup_table.read(), kind
        )
        lookup_table.append(new_entries.withColumn("is_new", lit(True)))
        return lookup_table.read()

    tasks = [
        partial(
            extend_lookup,
            kind,
            BatchTable(workspace.place(f"extended_{kind.name}_lookup")),
        )
        for kind in lookups.KINDS
    ]
    return lookups.union_kinds(*run_concurrently(spark, *tasks))
