"""Semantic retrieval: query-to-product search and product-to-product similarity."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    lower,
    map_from_arrays,
    sort_array,
    struct,
)

from shelfrank.functions import labels, vectors
from shelfrank.functions.text import or_empty
from shelfrank.operators.cosine_index import CosineIndex
from shelfrank.operators.neighbors import (
    LABELS,
    REQUIRED_LABELS,
    VECTOR,
    Search,
    compute_cosine_profile,
)
from shelfrank.operators.skew import Groups, join_lookup
from shelfrank.operators.tagging import with_features
from shelfrank.rules import UNKNOWN_PRICE, Rules
from shelfrank.settings import VECTOR_SIZE

_log = logging.getLogger(__name__)

SIMILARITY_THRESHOLDS = {"close_products": 0.6, "very_close_products": 0.8}


def select_valid_vectors(
    df: DataFrame, vector_col: str, size: int, *cols: str | Column
) -> DataFrame:
    """Filter to rows with a valid vector and select ``cols`` plus the vector as ``VECTOR``."""
    valid = df.filter(vectors.is_valid_vector(col(vector_col), size))
    return valid.select(*cols, col(vector_col).alias(VECTOR))


def _select_query_vectors(
    requests: DataFrame, size: int, *cols: str | Column
) -> DataFrame:
    return select_valid_vectors(requests, "query_embedding", size, "request_id", *cols)


def _select_item_vectors(
    index: DataFrame, size: int, key_alias: str = "parent_asin"
) -> DataFrame:
    return select_valid_vectors(
        index, "embedding", size, col("parent_asin").alias(key_alias)
    )


@dataclass(frozen=True)
class Retriever:
    """Retrieves the ``k`` nearest products for each request by cosine similarity.

    The search is exact unless ``recall`` is below 1. Requests and products without a valid vector
    are skipped. Index state computed during a search is cached for later calls.
    """

    index: DataFrame
    k: int
    size: int = VECTOR_SIZE
    recall: float = 1.0

    def nearest(self, requests: DataFrame) -> DataFrame:
        """Return one row per request and ``rank``, with the product and its ``semantic_score``."""
        ranked = self._searchable.top(
            _select_query_vectors(requests, self.size), self.recall
        )
        return ranked.select("request_id", "rank", "parent_asin", "semantic_score")

    @cached_property
    def _searchable(self) -> CosineIndex:
        items = _select_item_vectors(self.index, self.size)
        if items.isEmpty():
            _log.warning(
                "No product vector has %d finite elements; is size right?", self.size
            )
        return CosineIndex(Search(self.k, self.size), items)


def find_similar_products(
    index: DataFrame, k: int, size: int = VECTOR_SIZE, recall: float = 1.0
) -> DataFrame:
    """Rank each product's ``k`` nearest neighbors, excluding itself. Exact unless ``recall`` < 1."""
    cosine_index = CosineIndex(
        Search(k + 1, size), _select_item_vectors(index, size, "similar_asin")
    )
    matches = cosine_index.top(_select_item_vectors(index, size), recall)
    non_self_matches = matches.filter(col("parent_asin") != col("similar_asin"))
    ranked = Search(k, size).rank(non_self_matches, "parent_asin", "similar_asin")
    return ranked.select("parent_asin", "rank", "similar_asin", "semantic_score")


def with_titles(results: DataFrame, products: DataFrame) -> DataFrame:
    """Insert the catalog title after ``parent_asin``. Titles are wide, so filter to top-k first."""
    joined = join_lookup(
        results, products.select("parent_asin", "title"), "parent_asin", "left"
    )
    title_pos = results.columns.index("parent_asin") + 1
    return joined.select(
        *results.columns[:title_pos], "title", *results.columns[title_pos:]
    )


def _to_bitset(values: Column, vocab: Sequence[str]) -> Column:
    """Encode an array of distinct labels as a bitset with one bit per label in ``vocab``."""
    if len(vocab) > 63:
        raise ValueError("A search can be filtered by at most 63 labels")
    masks = map_from_arrays(lit(list(vocab)), lit([1 << i for i in range(len(vocab))]))
    return aggregate(values, lit(0).cast("long"), lambda acc, label: acc + masks[label])


def find_nearest_with_features(
    requests: DataFrame,
    index: DataFrame,
    products: DataFrame,
    k: int,
    size: int = VECTOR_SIZE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Rank each request's nearest products among those with every feature found in its query."""
    feature_labels = [feature.label for feature in rules.features]
    query_features = labels.extract_features(col("_text"), rules.features)
    queries = (
        _select_query_vectors(
            requests, size, lower(or_empty(col("query"))).alias("_text")
        )
        .select("request_id", VECTOR, query_features.alias("required_features"))
        .withColumn(
            REQUIRED_LABELS, _to_bitset(col("required_features"), feature_labels)
        )
    )
    product_features = with_features(products, rules.features).select(
        "parent_asin", _to_bitset(col("key_features"), feature_labels).alias(LABELS)
    )
    items = _select_item_vectors(index, size).join(product_features, "parent_asin")
    ranked = CosineIndex(Search(k, size), items).top(queries)
    return ranked.select(
        "request_id", "rank", "parent_asin", "semantic_score", "required_features"
    )


def find_nearest_per_price_bucket(
    requests: DataFrame,
    index: DataFrame,
    products: DataFrame,
    k: int,
    size: int = VECTOR_SIZE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Rank each request's ``k`` nearest catalog products within each price bucket."""
    buckets = [*(segment.label for segment in rules.price_segments), UNKNOWN_PRICE]
    bucket = labels.price_bucket(col("price"), rules.price_segments)
    product_buckets = products.select(
        "parent_asin", _to_bitset(array(bucket), buckets).alias(LABELS)
    )
    queries = _select_query_vectors(
        requests, size, explode(lit(buckets)).alias("price_bucket")
    ).select(
        struct("request_id", "price_bucket").alias("search"),
        VECTOR,
        _to_bitset(array("price_bucket"), buckets).alias(REQUIRED_LABELS),
    )
    items = _select_item_vectors(index, size).join(product_buckets, "parent_asin")
    ranked = CosineIndex(Search(k, size), items).top(queries)
    return ranked.select("search.*", "rank", "parent_asin", "semantic_score")


def compute_similarity_profile(
    requests: DataFrame, index: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Summarize cosine similarity over the whole index for each request with a valid vector."""
    return compute_cosine_profile(
        _select_query_vectors(requests, size),
        _select_item_vectors(index, size),
        size,
        SIMILARITY_THRESHOLDS,
    )


def rescore(
    candidates: DataFrame,
    requests: DataFrame,
    index: DataFrame,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Rerank candidates by ``cosine``, which is null if either vector is missing or invalid."""

    def with_norm(df: DataFrame, alias: str) -> DataFrame:
        with_length = df.withColumn(f"{alias}_length", vectors.l2_norm(col(VECTOR)))
        return with_length.withColumnRenamed(VECTOR, alias)

    aggregator = Groups.measure(candidates, "request_id")
    pairs = candidates.select("request_id", "parent_asin").distinct()
    pairs = join_lookup(
        pairs,
        with_norm(_select_item_vectors(index, size), "item"),
        "parent_asin",
        "left",
    )
    pairs = aggregator.join(
        pairs, with_norm(_select_query_vectors(requests, size), "query"), "left"
    )
    cosine = vectors.cosine(*map(col, ("query", "item", "query_length", "item_length")))
    scored = pairs.select("request_id", "parent_asin", cosine.alias("cosine"))
    return aggregator.with_rank(
        scored, "rank", desc_nulls_last("cosine"), "parent_asin"
    )


def compute_top_k_agreement(
    first: DataFrame, second: DataFrame, k: int, head_k: int
) -> DataFrame:
    """Compute the overlap of two rankings per request at depths ``k``, ``head_k`` and 1."""

    def collect_top_k(results: DataFrame, alias: str) -> DataFrame:
        ranking = sort_array(collect_list(struct("rank", "parent_asin")))["parent_asin"]
        return (
            results.filter(col("rank") <= k)
            .groupBy("request_id")
            .agg(ranking.alias(alias))
        )

    def count_overlap(depth: int) -> Column:
        return F.size(
            array_intersect(F.slice("first", 1, depth), F.slice("second", 1, depth))
        )

    joined = collect_top_k(first, "first").join(
        collect_top_k(second, "second"), "request_id"
    )
    return joined.select(
        "request_id",
        count_overlap(k).alias(f"shared_{k}"),
        count_overlap(head_k).alias(f"shared_{head_k}"),
        (count_overlap(k) / F.size(array_union("first", "second"))).alias(
            f"jaccard_{k}"
        ),
        (count_overlap(1) == 1).alias("same_first"),
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> DataFrame:
    """Compute per-request recall: the share of approximate results reaching the lowest exact score."""
    cutoffs = exact.groupBy("request_id").agg(F.min("semantic_score").alias("cutoff"))
    meets_cutoff = col("semantic_score") >= col("cutoff")
    return (
        approximate.join(cutoffs, "request_id")
        .groupBy("request_id")
        .agg(count("*").alias("results"), count_if(meets_cutoff).alias("right_results"))
        .withColumn("recall", col("right_results") / col("results"))
    )
