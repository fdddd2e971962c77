"""Corpus processing jobs over the ``documents``, ``embeddings`` and ``chat_log`` tables.

``tokenizer`` is the path to a JSON file; a bare filename is resolved in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfrank.llm import (
    boilerplate,
    bpe,
    near_duplicates,
    packing,
    quality,
    secrets,
    token_store,
    tool_calls,
    vector_search,
)
from shelfrank.llm.chosen_path import JoinSettings
from shelfrank.llm.frames import stored
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.tokenization import TokenizerFile
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Source, Workspace

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WINDOW = 1024
PACKING_END_ID = 0


def _read(spark: SparkSession, data: Source, table: str = "documents") -> DataFrame:
    table_path = Location(spark, Workspace(spark, data).inputs.path_of(table)).require()
    return spread(read_parquet(spark, table_path.path))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def quality_outliers(
    spark: SparkSession,
    data: Source,
    *,
    settings: quality.QualitySettings = quality.QualitySettings(),
) -> DataFrame:
    """Compute text statistics and flag low-quality documents within each language and source."""
    return quality.evaluate_quality(_read(spark, data), settings)


def token_counts(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens.

    Writes ``token_counts`` if ``out`` is set. Later runs with the same output directory reuse its
    ``count_cache``.
    """
    workspace = Workspace(spark, data, out)
    tokenizer_file = TokenizerFile.load(tokenizer)
    counts = count_tokens(
        _read(spark, data), tokenizer_file, workspace.path("count_cache")
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    result = counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")
    return workspace.store(result, "token_counts") if out else result


def packing_layout(
    spark: SparkSession,
    data: Source,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    window: int = WINDOW,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its checksum."""
    pieces = packing.split_into_pieces(
        _read(spark, data), TokenizerFile.load(tokenizer), window, end_id
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"), window
    )


def packed_sequences(
    spark: SparkSession,
    data: Source,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    window: int = WINDOW,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Build the training sequences described by ``packing_layout``, padded with ``end_id``."""
    pieces = packing.split_into_pieces(
        _read(spark, data), TokenizerFile.load(tokenizer), window, end_id
    )
    return packing.build_sequences(
        packing.assign_pieces(pieces, window), window, end_id
    )


def bpe_round_trip(
    spark: SparkSession, data: Source, *, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizers."""
    return bpe.round_trip(_read(spark, data), TokenizerFile.load(tokenizer)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data: Source,
    *,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the exact top ``k`` neighbors of each query by integer inner product.

    Queries are the embeddings whose ``vec_id`` is a multiple of ``query_every``.
    """
    vectors = stored(
        vector_search.quantize_embeddings(_read(spark, data, "embeddings"), scale)
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).toDF(
        "query_id", "vector"
    )
    return vector_search.ApproximationFile.build(vectors).search(queries, k)


def near_duplicate_groups(
    spark: SparkSession,
    data: Source,
    *,
    settings: JoinSettings = JoinSettings(threshold=0.85),
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.group_near_duplicates(_read(spark, data), settings)


def token_shards(
    spark: SparkSession,
    data: Source,
    out: str | None = None,
    *,
    tokenizer: str = WORD_TOKENIZER,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents to a ``token_store``, then fetch each via the index and checksum it."""
    store_path = Workspace(spark, data, out).path("token_store")
    tokenizer_file = TokenizerFile.load(tokenizer)
    token_store.write_store(
        _read(spark, data), tokenizer_file, store_path, end_id=end_id
    )
    store = token_store.TokenStore.open(spark, store_path)
    documents = store.fetch(store.keys(spark))
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def tool_transcripts(
    spark: SparkSession, data: Source, *, tools: tool_calls.Tools | None = None
) -> DataFrame:
    """Return ``chat_log`` conversations as canonical JSON, validating calls against ``tools``."""
    chat_log = _read(spark, data, "chat_log")
    return tool_calls.build_transcripts(
        tool_calls.link_tool_calls(chat_log, tools or {})
    )


def secret_findings(
    spark: SparkSession, data: Source, *, min_cost: float = secrets.MIN_LOG_GUESSES
) -> DataFrame:
    """Report credential counts and locations per document, without exposing their values."""
    docs = _read(spark, data)
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secrets.scan_secrets(docs, secrets.common_words(docs), min_cost).select(
        "doc_id",
        *map(count_spans, secrets.BASE_KINDS),
        sha2(_format_spans(filter_spans(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans).alias("spans"),
        count_spans("password"),
        array_max(spans["cost"]).alias("max_log_guesses"),
    )


def cross_site_lines(
    spark: SparkSession, data: Source, *, min_sites: int = 10
) -> DataFrame:
    """Remove boilerplate lines that appear in at least ``min_sites`` sources."""
    docs = _read(spark, data).select("doc_id", "source", "text")
    return boilerplate.remove_boilerplate(docs, min_sites=min_sites)
