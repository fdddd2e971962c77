"""Jobs that fit, extend and publish the rating model."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shelfrank.operators import evaluation, lookups, ratings, training
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.recommending import recommend
from shelfrank.plans import steps
from shelfrank.session import materialize, run_concurrently
from shelfrank.settings import MIN_RATINGS, SPOT_CHECK_USERS, VECTOR_SIZE, AlsSettings
from shelfrank.sources.model_store import (
    get_latest_version,
    load_model,
    publish_model,
    save_model,
)
from shelfrank.sources.stages import StageTracker
from shelfrank.sources.workspace import Source, Workspace

_SPOT_CHECK_PRODUCTS = 10


def train_als(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Fit the model on the training split and predict ratings for the test split.

    Writes the outputs of ``encode_ratings``, then ``model``, ``test_predictions``,
    ``model_metrics`` and, for a sample of users, ``sample_recommendations``. All predictions come
    from the saved model.
    """
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    matrix = steps.write_rating_matrix(
        stages, steps.latest_ratings(workspace), minimum, hold_out=True
    )
    model = steps.fit_and_save_model(stages, matrix, als)
    sample_users = matrix.users.filter(col("user_idx") < SPOT_CHECK_USERS)
    predictions, _ = run_concurrently(
        spark,
        lambda: steps.evaluate_on_test_set(stages, matrix, model),
        lambda: workspace.store(
            recommend(model, _SPOT_CHECK_PRODUCTS, sample_users),
            "sample_recommendations",
        ),
    )
    return predictions


def train_from_encoded(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train like ``train_als``, using externally produced ``encoded_ratings`` and lookups.

    The indexes are preserved and determine the train/test split. Rows missing either index or a
    1 to 5 star rating are dropped. Writes ``model`` and the same later outputs as ``train_als``.
    """
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    index_columns = [kind.idx for kind in lookups.KINDS]
    users, items = (
        workspace.read(f"{kind.name}_lookup").select(kind.id, kind.idx)
        for kind in lookups.KINDS
    )
    valid_ratings = (
        workspace.read("encoded_ratings")
        .select(*index_columns, "rating")
        .filter(ratings.has_stars())
    )
    encoded_ratings = ratings.with_split(valid_ratings.dropna(), pair=index_columns)

    def fit_and_save(path: str) -> None:
        train_ratings = ratings.filter_split(encoded_ratings, "train")
        save_model(
            training.fit_als_with_external_indexes(train_ratings, users, items, als),
            path,
        )

    model = load_model(spark, stages.folder("model", fit_and_save))
    sample_users = materialize(
        model.trained(lookups.USER).orderBy("user_idx").limit(SPOT_CHECK_USERS)
    )
    workspace.store(
        recommend(model, _SPOT_CHECK_PRODUCTS, sample_users), "sample_recommendations"
    )
    matrix = steps.RatingMatrix(
        lookups.decode(encoded_ratings, users, items), users, items, encoded_ratings
    )
    predictions = steps.evaluate_on_test_set(stages, matrix, model)
    return predictions.select(*index_columns, *predictions.drop(*index_columns).columns)


def retrain_and_promote(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Train a candidate model and promote it to ``live_model`` only if its RMSE is lower.

    The first run publishes the input model as the live one. Both are evaluated on the test
    ratings that both can score, and a tie keeps the current model. The candidate stays in
    ``model``, and the comparison and its outcome are written to ``promotion_report``.
    """
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    live_path = workspace.path("live_model")
    if not get_latest_version(spark, live_path):
        save_model(workspace.model(), live_path)
    previous_version = get_latest_version(spark, live_path)
    matrix = steps.write_rating_matrix(
        stages, steps.latest_ratings(workspace), minimum, hold_out=True
    )
    candidate = steps.fit_and_save_model(stages, matrix, als)
    models = {"current": load_model(spark, live_path), "candidate": candidate}

    comparison = materialize(
        evaluation.compare_models(ratings.filter_split(matrix.ratings, "test"), models)
    )
    rmse_by_model = {row.model: row.rmse for row in comparison.collect()}
    if (
        rmse_by_model["candidate"] is not None
        and rmse_by_model["candidate"] < rmse_by_model["current"]
    ):
        save_model(candidate, live_path)
    live_model_name = (
        "current"
        if get_latest_version(spark, live_path) == previous_version
        else "candidate"
    )
    return workspace.store(
        comparison.withColumn("is_live", col("model") == live_model_name),
        "promotion_report",
    )


def als_refit(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    als: AlsSettings = AlsSettings(),
    minimum: int = MIN_RATINGS,
) -> DataFrame:
    """Fit the model on all filtered ratings, save it as ``model`` and return its factors."""
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    matrix = steps.write_rating_matrix(stages, steps.latest_ratings(workspace), minimum)
    model = steps.fit_and_save_model(stages, matrix, als)

    def get_factors_with_counts(kind: lookups.EntityKind) -> DataFrame:
        counts = ratings.count_ratings_by(matrix.coded, kind.idx)
        return (
            model.table(kind)
            .join(counts, kind.idx)
            .select(kind.id, "rating_count", "factors")
        )

    return lookups.union_kinds(*map(get_factors_with_counts, lookups.KINDS))


def als_tuning(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    ranks: Sequence[int] = (5, 10),
    regularizations: Sequence[float] = (0.03, 0.1, 0.3),
    als: AlsSettings = AlsSettings(),
    minimum: int = MIN_RATINGS,
    parallelism: int = 3,
) -> DataFrame:
    """Grid search over rank and regularization, saving the lowest test RMSE fit as ``model``.

    Ties go to the simpler model: the lower rank, then the stronger regularization.
    """
    workspace = Workspace(spark, data, out)
    stages = StageTracker(workspace, resume=False)
    matrix = steps.write_rating_matrix(
        stages, steps.latest_ratings(workspace), minimum, hold_out=True
    )

    def fit(rank: int, regularization: float) -> RatingModel:
        return matrix.fit(replace(als, rank=rank, regularization=regularization))

    def trial_sort_key(trial: tuple[RatingModel, Row]) -> tuple[float, int, float]:
        settings = trial[0].settings
        rmse = trial[1].test_rmse
        return (
            math.inf if rmse is None else rmse,
            settings.rank,
            -settings.regularization,
        )

    param_grid = list(itertools.product(ranks, regularizations))
    models = run_concurrently(
        spark, *(partial(fit, *params) for params in param_grid), at_once=parallelism
    )
    trials = list(
        zip(models, evaluation.evaluate_on_split(matrix.coded, models).collect())
    )
    best_model, _ = min(trials, key=trial_sort_key)
    save_model(best_model, workspace.path("model"))
    reg_decimals = {value: Decimal(str(value)) for value in regularizations}
    scale = max(2, *(-value.as_tuple().exponent for value in reg_decimals.values()))
    precision = scale + len(str(int(max(regularizations))))
    return spark.createDataFrame(
        [
            (rank, reg_decimals[regularization], *metrics, model is best_model)
            for (rank, regularization), (model, metrics) in zip(param_grid, trials)
        ],
        f"model_rank int, reg_param decimal({precision},{scale}), test_rows long, "
        "train_rmse double, test_rmse double, is_best boolean",
    )


def model_save_load(
    spark: SparkSession, data: Source, out: str | None = None
) -> DataFrame:
    """Publish the model tables to the ``model`` directory and return the reloaded entries."""
    workspace = Workspace(spark, data, out)
    restored = publish_model(workspace.model(), workspace.path("model"))
    settings = {
        "model_rank": restored.settings.rank,
        "cold_start": restored.settings.cold_start,
    }
    entries = lookups.union_kinds(*map(restored.table, lookups.KINDS))
    return entries.withColumns({name: lit(value) for name, value in settings.items()})


def fold_in_users(spark: SparkSession, data: Source) -> DataFrame:
    """Fit factors for users added after training, based on their ratings."""
    workspace = Workspace(spark, data)
    return training.fold_in_users(steps.latest_ratings(workspace), workspace.model())


def cold_item_factors(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    size: int = VECTOR_SIZE,
    ridge: float = 1.0,
) -> DataFrame:
    """Estimate factors for cold-start products from their embeddings.

    Writes the learned linear mapping to ``factor_mapping`` for reuse on future products.
    """
    workspace = Workspace(spark, data, out)
    index = workspace.read("product_vectors")
    model = workspace.model()
    mapping = workspace.store(
        training.fit_factor_mapping(index, model, size, ridge), "factor_mapping"
    )
    return training.predict_cold_item_factors(index, model, mapping, size)


def warm_start_model(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Publish a model extended to new products and users, without retraining.

    Cold-start products get factors from their embeddings; cold-start users are then folded in
    against all products. Writes ``warm_model`` and returns its entries with the ``origin`` of
    their factors.
    """
    workspace = Workspace(spark, data, out)
    index = workspace.read("product_vectors")
    model = workspace.model()
    mapping = training.fit_factor_mapping(index, model, size)
    new_item_factors = training.predict_cold_item_factors(index, model, mapping, size)
    warm_model = training.with_estimated_factors(model, lookups.ITEM, new_item_factors)
    new_user_factors = training.fold_in_users(
        steps.latest_ratings(workspace), warm_model
    )
    warm_model = training.with_estimated_factors(
        warm_model, lookups.USER, new_user_factors
    )
    warm_model = publish_model(warm_model, workspace.path("warm_model"))

    trained = lookups.union_kinds(*map(model.trained, lookups.KINDS))
    trained_origins = trained.select("kind", "id", lit("trained").alias("origin"))
    origin = coalesce("origin", when(warm_model.is_trained(), "estimated"), lit("none"))
    entries = lookups.union_kinds(*map(warm_model.table, lookups.KINDS))
    return entries.join(trained_origins, ["kind", "id"], "left").withColumn(
        "origin", origin
    )
