"""K-means clustering of products by their L2-normalized vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from shelfrank.functions import vectors
from shelfrank.operators.neighbors import VECTOR
from shelfrank.session import materialize

SEED = 42


def to_unit_features(items: DataFrame) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest into an MLlib ``features`` column."""
    nonzero = items.filter(~vectors.is_zero(col(VECTOR)))
    dense = nonzero.withColumn(VECTOR, array_to_vector(col(VECTOR)))
    return (
        Normalizer(inputCol=VECTOR, outputCol="features").transform(dense).drop(VECTOR)
    )


def fit_k_means(features: DataFrame, num_clusters: int, **options) -> KMeansModel:
    """Fit up to ``num_clusters`` centroids to ``to_unit_features`` output, with a fixed seed."""
    # The block solver fails when all vectors are equal.
    k_means = KMeans(
        k=num_clusters, seed=SEED, solver="row", predictionCol="cluster_id", **options
    )
    return k_means.fit(features)


def assign_clusters(
    items: DataFrame, num_clusters: int, max_iter: int = 20
) -> DataFrame:
    """Return the non-zero items with a normalized ``embedding`` and a k-means ``cluster_id``."""
    features = materialize(to_unit_features(items))
    if features.isEmpty():
        assigned = features.withColumn("cluster_id", lit(0))
    else:
        assigned = fit_k_means(features, num_clusters, maxIter=max_iter).transform(
            features
        )
    return assigned.withColumn("embedding", vector_to_array(col("features"))).drop(
        "features"
    )


def cluster_centres(assigned: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster."""
    mean = Summarizer.mean(array_to_vector(col("embedding")))
    return assigned.groupBy("cluster_id").agg(
        count("*").alias("products"), vector_to_array(mean).alias("centre")
    )


def with_centre_distance(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each item's ``squared_distance`` to its cluster centroid."""
    centroid_lookup = centroids.select("cluster_id", "centre")
    distance = vectors.squared_distance(col("embedding"), col("centre"))
    return (
        assigned.join(broadcast(centroid_lookup), "cluster_id")
        .withColumn("squared_distance", distance)
        .drop("centre")
    )
