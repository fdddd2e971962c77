"""Pipeline stages that apply the operators' results to a DataFrame of documents.

Each stage preserves its input columns and recomputes ``n_chars`` if it modifies the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    length,
    md5,
    some,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from shelfrank.llm import boilerplate, near_duplicates, quality, secrets
from shelfrank.llm.chosen_path import JoinSettings
from shelfrank.llm.frames import WORD, materialize_lookup
from shelfrank.operators.skew import join_lookup, top_k_per_group


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(
        ids.select("doc_id"), docs["doc_id"].eqNullSafe(ids["doc_id"]), how
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def drop_low_quality(
    docs: DataFrame, settings: quality.QualitySettings = quality.QualitySettings()
) -> DataFrame:
    """Drop documents rejected by ``evaluate_quality``, including null and empty texts.

    Each row gets its own result, even if its ``doc_id`` is null or duplicated.
    """
    key_json = to_json(struct("doc_id", "lang", "source", xxhash64("text")))
    row_key = unhex(md5(key_json)).alias("doc_id")
    keyed_docs = docs.select(
        row_key, "lang", "source", "text", struct("*").alias("row")
    )
    rejected = (
        quality.evaluate_quality(keyed_docs, settings)
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_lookup(
        keyed_docs, materialize_lookup(rejected.distinct()), "doc_id", "anti"
    ).select("row.*")


def strip_boilerplate(
    docs: DataFrame, min_sites: int = 10, article_words: int = 50
) -> DataFrame:
    """Remove lines shared by many sources, and drop short documents with only such lines.

    An all-boilerplate document of at least ``article_words`` words is treated as a widely copied
    article and left intact, so that ``drop_near_duplicates`` can keep one copy. Texts that were
    already null or blank pass through unchanged, and duplicate rows are preserved.
    """
    packed = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("rest")
    )
    cleaned = boilerplate.remove_boilerplate(
        packed, min_sites=min_sites, article_words=article_words
    )
    retained = cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(WORD))
    columns = (
        col(name) if name == "text" else col("rest")[name].alias(name)
        for name in docs.columns
    )
    return _with_char_count(retained.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group of near duplicates.

    If several rows share a retained id, the one whose text sorts first is kept. Documents with no
    words and rows with a null id never match as near duplicates, so they are kept.
    """
    groups = near_duplicates.group_near_duplicates(docs, settings).dropna(
        subset="doc_id"
    )
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), some("kept").alias("kept")
    )
    flagged_ids = materialize_lookup(id_stats.filter("rows > 1 OR NOT kept"))
    unique_docs = _join_on_doc_id(docs, flagged_ids, "anti")
    duplicate_ids = flagged_ids.filter("kept")
    if not duplicate_ids.count():
        return unique_docs
    duplicates = _join_on_doc_id(docs, duplicate_ids, "semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduplicated = top_k_per_group(duplicates, ["doc_id"], [asc_nulls_last("text")], 1)
    return unique_docs.union(deduplicated.select("row.*"))


def redact_credentials(docs: DataFrame) -> DataFrame:
    """Redact credentials, treating common corpus words as easy to guess. No rows are dropped."""
    return _with_char_count(secrets.redact_secrets(docs, secrets.common_words(docs)))
