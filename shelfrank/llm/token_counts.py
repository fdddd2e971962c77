"""Cached token counting, which avoids encoding the same content twice with the same tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    first,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from shelfrank.llm.frames import map_column, stored, text_or_empty
from shelfrank.llm.tokenization import TokenizerFile, shared_encoder
from shelfrank.operators.skew import join_lookup
from shelfrank.session import materialize
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet

_CACHE_SCHEMA = "digest binary, n_tokens long"

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


class CountCache:
    """An append-only Parquet table of token counts, keyed by tokenizer version and content digest.

    The table is partitioned by version. Concurrent or retried runs may append duplicate entries,
    which is harmless because a key always maps to the same count.
    """

    def __init__(self, spark: SparkSession, folder: str, version: str) -> None:
        self._spark = spark
        self._place = Location(spark, folder) / f"tokenizer={version}"

    def entries(self) -> DataFrame:
        if not self._place.exists():
            return self._spark.sql("SELECT X'' AS digest, 0L AS n_tokens LIMIT 0")
        return read_parquet(self._spark, self._place.path, _CACHE_SCHEMA)

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self._place.path)


def normalize_whitespace(text: Column, tokenizer: TokenizerFile) -> Column:
    """Collapse and trim whitespace if the tokenizer ignores it."""
    return (
        trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))
        if tokenizer.drops_white_space
        else text
    )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row of ``docs``.

    Normalized texts are looked up in the cache by SHA-256 digest. For each cache miss, one text is
    encoded and its count is appended; only those texts are sent to Python.

    A null text is treated as empty and has no tokens. Long texts are not truncated. Rows with a
    null or duplicate ``doc_id`` each get their own result. Other columns are ignored.
    """
    cache = CountCache(docs.sparkSession, cache_folder, tokenizer.version)
    texts = docs.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        normalize_whitespace(text_or_empty(), tokenizer).alias("content"),
    ).withColumn("digest", coalesce(unhex(sha2("content", 256)), lit(b"")))
    doc_digests = materialize(texts.drop("content"))
    cache_misses = stored(
        doc_digests.select("digest").distinct().join(cache.entries(), "digest", "anti")
    )

    if not cache_misses.isEmpty():
        get_encoder = shared_encoder(docs.sparkSession, tokenizer)
        n_tokens = map_column(
            lambda batch: pa.array(np.diff(get_encoder().encode(batch).offsets)),
            "content",
            "long",
        )
        # If the cache misses are small enough to broadcast, Spark filters before the shuffle.
        distinct_texts = texts.groupBy("digest").agg(first("content").alias("content"))
        uncached_texts = distinct_texts.join(cache_misses, "digest", "semi")
        cache.append(uncached_texts.select("digest", n_tokens.alias("n_tokens")))

    entries_and_misses = cache.entries().unionByName(
        cache_misses, allowMissingColumns=True
    )
    counts = entries_and_misses.groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"),
        every(col("n_tokens").isNotNull()).alias("was_cached"),
    )
    return join_lookup(doc_digests, counts, "digest").drop("digest")
