"""Text embedding, token pooling and normalization for the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, when
from pyspark.sql.types import ArrayType, DoubleType

from shelfrank.functions import vectors
from shelfrank.functions.text import or_empty
from shelfrank.models.batching import apply_model
from shelfrank.models.encoders import Encoder
from shelfrank.session import materialize


def embed(text_column: str, encoder: Encoder) -> Column:
    """Embed a text column, treating null as an empty string."""
    return apply_model(encoder, or_empty(col(text_column)), ArrayType(DoubleType()))


def text_digest() -> Column:
    """Return the SHA-256 hash of the product text, stored in the index for change detection."""
    return sha2(or_empty(col("product_text")), 256).alias("text_digest")


def build_index(
    products: DataFrame, encoder: Encoder, *extra_columns: Column | str
) -> DataFrame:
    """Embed each product's text without a shuffle."""
    embedding = embed("product_text", encoder).alias("embedding")
    return products.select("parent_asin", "title", embedding, *extra_columns)


def embed_queries(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute each request's ``query_embedding``, checkpointed so the encoder runs only once."""
    embedding = embed("query", encoder).alias("query_embedding")
    return materialize(requests.select("request_id", embedding))


def embed_changes(
    changes: DataFrame, encoder: Encoder, index: DataFrame | None = None
) -> DataFrame:
    """Convert catalog changes into index changes.

    Encoding is skipped for deletions and for texts that already have an embedding in ``index``.
    """
    changes = changes.select("*", text_digest()).drop("price")
    if index is None:
        changes = changes.withColumn("embedding", lit(None).cast("array<double>"))
    else:
        existing = index.select("parent_asin", "text_digest", "embedding")
        changes = materialize(
            changes.join(existing, ["parent_asin", "text_digest"], "left")
        )
    needs_embedding = col("embedding").isNull() & ~col("is_deleted")
    embedded = changes.filter(needs_embedding).withColumn(
        "embedding", embed("product_text", encoder)
    )
    return changes.filter(~needs_embedding).unionByName(embedded).drop("product_text")


def flag_changed_text(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``reembedded``: true if the product is missing from ``snapshot`` or its text differs."""
    original = snapshot.select(
        "parent_asin", "text_digest", lit(False).alias("reembedded")
    )
    flagged = changes.join(original, ["parent_asin", "text_digest"], "left")
    return flagged.fillna({"reembedded": True})


def normalize(index: DataFrame, dim: int) -> DataFrame:
    """Compute each embedding's L2 ``norm`` and ``unit_vector``; both are null if it is invalid."""
    embedding = col("embedding")
    norm = when(vectors.is_valid_vector(embedding, dim), vectors.l2_norm(embedding))
    unit_vector = vectors.l2_normalize(embedding, col("norm")).alias("unit_vector")
    return index.withColumn("norm", norm).select("parent_asin", "norm", unit_vector)


def pool_tokens(hidden_states: DataFrame) -> DataFrame:
    """Mean-pool each product's unmasked tokens and L2-normalize; malformed rows yield nulls."""
    tokens = col("token_vectors")
    mask = col("attention_mask")
    mean = col("mean_vector")
    poolable = col("_poolable")
    return (
        hidden_states.withColumn("_poolable", vectors.is_poolable(tokens, mask))
        .select(
            "parent_asin",
            when(poolable, vectors.token_count(mask)).alias("token_count"),
            when(poolable, vectors.masked_mean(tokens, mask)).alias("mean_vector"),
        )
        .withColumn("_length", vectors.l2_norm(mean))
        .withColumn("embedding", vectors.l2_normalize(mean, col("_length")))
        .drop("_length")
    )
