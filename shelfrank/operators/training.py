"""Train ALS latent factors and estimate factors for cold-start users and products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit

from shelfrank.functions import matrices, vectors
from shelfrank.operators.lookups import (
    ITEM,
    KINDS,
    USER,
    EntityKind,
    build_lookup,
    encode_integers,
    build_new_lookup_entries,
)
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.skew import join_lookup
from shelfrank.session import enable_checkpoints, materialize
from shelfrank.settings import VECTOR_SIZE, AlsSettings

_RATINGS_PER_BLOCK_PAIR = 20_000
_MAX_BLOCKS_FOR_SPEED = 8
_MAX_RATINGS_PER_BLOCK = 10_000_000


def _choose_num_blocks(num_ratings: int) -> int:
    """Choose the number of ALS blocks from the rating count.

    Each iteration copies an ID's factors to every block that holds one of its ratings, so more
    blocks mean more shuffle bytes per rating. Beyond a few, blocks are added only to cap block
    size. The block count affects random initialization, so it must not depend on cluster size.
    """
    blocks_for_speed = min(
        sqrt(num_ratings / _RATINGS_PER_BLOCK_PAIR), _MAX_BLOCKS_FOR_SPEED
    )
    return ceil(max(blocks_for_speed, num_ratings / _MAX_RATINGS_PER_BLOCK))


def fit_als(
    encoded_ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    settings: AlsSettings = AlsSettings(),
) -> RatingModel:
    """Fit non-negative explicit-feedback ALS to ``(user_idx, item_idx, rating)`` rows.

    Each ID is trained on all of its ratings in a single fit. User and item lookup entries without
    ratings remain in the model with null factors.
    """
    num_ratings = encoded_ratings.count()
    if not num_ratings:
        null_factors = lit(None).cast("array<float>")
        return RatingModel(
            *(df.withColumn("factors", null_factors) for df in (users, items)), settings
        )
    num_blocks = settings.blocks or _choose_num_blocks(num_ratings)
    enable_checkpoints(encoded_ratings.sparkSession)
    als = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        seed=settings.seed,
        nonnegative=True,
        userCol=USER.idx,
        itemCol=ITEM.idx,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        # MLlib frees the shuffle files of earlier iterations only when it takes a checkpoint.
        checkpointInterval=1,
    )
    # Row order affects floating-point rounding, so make it independent of the input partitioning.
    repartitioned = encoded_ratings.select(USER.idx, ITEM.idx, "rating").repartition(
        num_blocks, USER.idx, ITEM.idx
    )
    # Persist to avoid a second shuffle, since MLlib evaluates its input twice.
    sorted_ratings = repartitioned.sortWithinPartitions(
        *repartitioned.columns
    ).persist()
    try:
        als_model = als.fit(sorted_ratings)
    finally:
        sorted_ratings.unpersist()
    users = with_ids(als_model.userFactors, users, USER)
    return RatingModel(users, with_ids(als_model.itemFactors, items, ITEM), settings)


def fit_als_with_external_indexes(
    encoded_ratings: DataFrame,
    users: DataFrame,
    items: DataFrame,
    settings: AlsSettings = AlsSettings(),
) -> RatingModel:
    """Run ``fit_als`` with externally assigned indexes, which may exceed MLlib's 32-bit range.

    Indexes are remapped for training only; the returned model keeps the originals.
    """
    ratings_by_index = encoded_ratings.withColumnsRenamed(
        {kind.idx: kind.id for kind in KINDS}
    )
    index_lookups = [
        materialize(build_lookup(ratings_by_index, kind)) for kind in KINDS
    ]
    model = fit_als(
        materialize(encode_integers(ratings_by_index, *index_lookups)),
        *index_lookups,
        settings,
    )
    factor_tables = (
        with_ids(model.table(kind).drop(kind.idx), lookup, kind)
        for kind, lookup in zip(KINDS, (users, items))
    )
    return RatingModel(*factor_tables, settings)


def with_ids(factors: DataFrame, lookup: DataFrame, kind: EntityKind) -> DataFrame:
    """Join MLlib's factors to the lookup that they were trained with."""
    entries = lookup.select(kind.id, kind.idx)
    return entries.join(factors.toDF(kind.idx, "factors"), kind.idx, "left")


def fold_in_users(ratings: DataFrame, model: RatingModel) -> DataFrame:
    """Fit factors for the users that the model cannot score, holding product factors fixed.

    Spark aggregates each user's normal equations into one fixed-size row, regardless of rating
    count. The result exactly minimizes the per-user ``loss`` used in training.
    """
    rank = model.settings.rank
    regularization = model.settings.regularization
    if regularization <= 0:
        raise ValueError("Folding in needs a positive regularization")
    triu_idx = np.triu_indices(rank + 1)

    def solve_normal_equations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = np.zeros((batch.num_rows, rank + 1, rank + 1))
            packed = matrices.to_matrix(batch["moments"], len(triu_idx[0]))
            moments[:, triu_idx[0], triu_idx[1]] = moments[
                :, triu_idx[1], triu_idx[0]
            ] = packed
            penalty = regularization * batch["rating_count"].to_numpy()
            gram = moments[:, :rank, :rank] + penalty[:, None, None] * np.eye(rank)
            rhs = moments[:, :rank, rank]
            factors = matrices.solve_nonnegative(gram, rhs)
            loss = moments[:, rank, rank] - matrices.paired_dots(factors, rhs)
            yield (
                batch.drop_columns("moments")
                .append_column("factors", matrices.to_vectors(factors))
                .append_column("loss", pa.array(loss))
            )

    terms = [*(f"double(item_factors[{i}])" for i in range(rank)), "rating"]
    moments_sql = ", ".join(f"sum(x{i} * x{j})" for i, j in zip(*triu_idx))
    cold_user_ratings = join_lookup(ratings, model.trained(USER), USER.id, "anti")
    return (
        model.with_factors(cold_user_ratings, ITEM)
        .selectExpr("user_id", *(f"{term} AS x{i}" for i, term in enumerate(terms)))
        .groupBy("user_id")
        .agg(
            count("*").alias("rating_count"),
            expr(f"array({moments_sql})").alias("moments"),
        )
        .mapInArrow(
            solve_normal_equations,
            "user_id string, rating_count long, factors array<double>, loss double",
        )
    )


def _select_valid_embeddings(product_vectors: DataFrame, size: int) -> DataFrame:
    embedding = col("embedding")
    valid_vectors = product_vectors.filter(
        vectors.is_valid_vector(embedding, size) & ~vectors.is_zero(embedding)
    )
    return valid_vectors.select("parent_asin", "embedding")


def fit_factor_mapping(
    product_vectors: DataFrame,
    model: RatingModel,
    size: int = VECTOR_SIZE,
    ridge: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression from L2-normalized text embeddings to product factors.

    Returns one row of ``intercept`` and ``weights`` per factor, or no rows without training data.
    Each partition is reduced to one moment matrix; only their sum is collected to the driver.
    """
    rank = model.settings.rank
    shape = (1 + size, 1 + size + rank)

    def compute_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            unit_vectors = matrices.normalize_rows(
                matrices.to_matrix(batch["embedding"], size)
            )
            inputs = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            total += inputs.T @ np.hstack(
                [inputs, matrices.to_matrix(batch["factors"], rank)]
            )
        yield pa.record_batch({"place": np.arange(total.size), "moment": total.ravel()})

    moment_sums = (
        _select_valid_embeddings(product_vectors, size)
        .join(model.trained(ITEM), "parent_asin")
        .select("embedding", "factors")
        .mapInArrow(compute_partition_moments, "place long, moment double")
        .groupBy("place")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros(shape)
    moments.flat[moment_sums["place"].to_numpy()] = moment_sums["moment"].to_numpy()
    coefficients = np.zeros((0, 1 + size))
    if moments[0, 0]:
        gram = moments[:, : 1 + size] + np.diag([0.0] + [ridge] * size)
        coefficients = np.linalg.solve(gram, moments[:, 1 + size :]).T
    columns = {
        "factor": np.arange(len(coefficients), dtype=np.int32),
        "intercept": coefficients[:, 0],
        "weights": matrices.to_vectors(coefficients[:, 1:]),
    }
    return product_vectors.sparkSession.createDataFrame(pa.table(columns)).coalesce(1)


def predict_cold_item_factors(
    product_vectors: DataFrame,
    model: RatingModel,
    mapping: DataFrame,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Predict non-negative ``factors`` for the products that the model cannot score."""
    coefficients = mapping.toArrow().sort_by("factor")
    intercepts = coefficients["intercept"].to_numpy()
    weights = matrices.to_matrix(coefficients["weights"], size)

    @arrow_udf("array<double>")
    def predict(embedding: pa.Array) -> pa.Array:
        unit_vectors = matrices.normalize_rows(matrices.to_matrix(embedding, size))
        predicted = matrices.paired_dots(unit_vectors[:, None, :], weights) + intercepts
        return matrices.to_vectors(np.maximum(predicted, 0.0))

    cold_items = _select_valid_embeddings(product_vectors, size).join(
        model.trained(ITEM), "parent_asin", "anti"
    )
    predicted_factors = cold_items.select(
        "parent_asin", predict("embedding").alias("factors")
    )
    return predicted_factors.filter(lit(len(intercepts) > 0))


def with_estimated_factors(
    model: RatingModel, kind: EntityKind, estimates: DataFrame
) -> RatingModel:
    """Upsert ``factors`` from ``estimates`` into a copy of the model, indexing any new IDs."""
    updates = materialize(
        estimates.select(kind.id, col("factors").cast("array<float>").alias("estimate"))
    )
    existing = model.table(kind)
    indexed = existing.unionByName(
        build_new_lookup_entries(updates, existing, kind), allowMissingColumns=True
    )
    merged = indexed.join(updates, kind.id, "left").select(
        kind.id, kind.idx, coalesce("estimate", "factors").alias("factors")
    )
    return (
        replace(model, users=merged) if kind == USER else replace(model, items=merged)
    )
