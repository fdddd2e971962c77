"""Jobs that build and maintain the vector search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.models.encoders import Encoder, HashingEncoder
from shelfrank.operators import catalog, clusters, embedding
from shelfrank.operators.search import select_valid_vectors
from shelfrank.settings import VECTOR_SIZE
from shelfrank.sources.incremental import FeedTable
from shelfrank.sources.indexes import ENCODER_METADATA_FILE, write_index
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace


def build_index(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Embed each product's text as a unit vector and write the result to ``index``."""
    workspace = Workspace(spark, data, out)
    index = embedding.build_index(spread(workspace.read("products")), encoder)
    return write_index(index, encoder, workspace.path("index"))


def embed_texts(
    spark: SparkSession, data: Source, out: str | None = None, *, encoder: Encoder
) -> DataFrame:
    """Embed all product texts and queries with the given encoder.

    Writes ``product_vectors`` and ``search_requests`` in the schema the vector jobs expect, and
    returns the union of both sets of embeddings, keyed by ``kind`` and ``id``.
    """
    workspace = Workspace(spark, data, out)
    requests = spread(workspace.read("search_requests"))
    products, queries = workspace.store_all(
        product_vectors=embedding.build_index(
            spread(workspace.read("products")), encoder
        ),
        search_requests=requests.withColumn(
            "query_embedding", embedding.embed("query", encoder)
        ),
    )
    return products.selectExpr(
        "'product' AS kind", "parent_asin AS id", "embedding"
    ).union(queries.selectExpr("'query'", "string(request_id)", "query_embedding"))


def index_refresh(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Merge a metadata feed batch into the stored index, embedding only new or changed text.

    The first run initializes ``live_index`` from ``products``. ``reembedded`` flags products that
    are new or whose text differs from that snapshot. The encoder must not change between runs.
    """
    workspace = Workspace(spark, data, out)
    products = spread(workspace.read("products"))
    feed = workspace.read("product_feed")
    workspace.pin(f"live_index/{ENCODER_METADATA_FILE}", encoder)
    index = FeedTable(workspace.place("live_index"))
    reembedded_default = lit(False).alias("reembedded")
    index.start_from(
        embedding.build_index(
            products, encoder, embedding.text_digest(), reembedded_default
        )
    )
    changes = index.unapplied(catalog.get_latest_changes(feed))
    embedded = embedding.embed_changes(changes, encoder, index.read())
    index.apply(embedding.flag_changed_text(embedded, index.snapshot()))
    index.fold()
    return index.read().select("parent_asin", "title", "embedding", "reembedded")


def pool_token_states(spark: SparkSession, data: Source) -> DataFrame:
    """Mean-pool token embeddings into one unit vector per product, ignoring padding."""
    return embedding.pool_tokens(spread(Workspace(spark, data).read("token_states")))


def l2_normalize(
    spark: SparkSession, data: Source, *, size: int = VECTOR_SIZE
) -> DataFrame:
    """Compute the L2 norm of each valid product vector and scale the vector to unit length."""
    return embedding.normalize(
        spread(Workspace(spark, data).read("product_vectors")), size
    )


def cluster_index(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    k: int = 32,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Group products into ``k`` clusters by cosine similarity, with squared centroid distances.

    Writes ``clustered_index`` and ``cluster_centres``.
    """
    workspace = Workspace(spark, data, out)
    index = spread(workspace.read("product_vectors"))
    vectors = select_valid_vectors(index, "embedding", size, "parent_asin")
    assignments = workspace.store(
        clusters.assign_clusters(vectors, k), "clustered_index"
    )
    centroids = workspace.store(
        clusters.cluster_centres(assignments), "cluster_centres"
    )
    distances = clusters.with_centre_distance(assignments, centroids)
    return distances.select("parent_asin", "cluster_id", "squared_distance")
