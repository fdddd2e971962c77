"""Tag products by matching keywords and phrases in their title and text."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lower, sort_array
from pyspark.sql.types import StructType

from shelfrank.functions import labels
from shelfrank.functions.text import is_non_empty
from shelfrank.operators.skew import join_lookup
from shelfrank.operators.tiles import TiledComparison, TileLayout, has_at_most_rows
from shelfrank.rules import FEATURES, KeywordRule
from shelfrank.session import MAX_BLOCK_ROWS_KEY, get_size_limit

_TEXT_BATCH_SIZE = 50_000
_OCCURRENCES_SCHEMA = "parent_asin string, phrase string, stands_alone boolean"


def _with_text(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "_text", labels.listing_text(col("title"), col("product_text"))
    )


def with_features(
    products: DataFrame, features: Sequence[KeywordRule] = FEATURES
) -> DataFrame:
    """Add ``key_features``, the matching labels in rule order. Meant for short, fixed rule lists."""
    matched_features = labels.extract_features(col("_text"), features)
    return (
        _with_text(products).withColumn("key_features", matched_features).drop("_text")
    )


def _is_word_char(char: str) -> bool:
    return char.isalpha() or char.isdecimal() or char == "_"


def _find_phrases(phrases: pa.Table, products: pa.Table) -> dict[str, list]:
    """Match all phrases in a single pass over each product text using Aho-Corasick."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in phrases["phrase"].to_pylist():
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    matches = {"parent_asin": [], "phrase": [], "stands_alone": []}
    for asin, text in zip(
        products["parent_asin"].to_pylist(), products["_text"].to_pylist()
    ):
        whole_word_flags = {}
        for end, phrase in automaton.iter(text):
            if not whole_word_flags.get(phrase):
                start = end + 1 - len(phrase)
                prev_char = text[start - 1 : start]
                next_char = text[end + 1 : end + 2]
                whole_word_flags[phrase] = not (
                    _is_word_char(prev_char) or _is_word_char(next_char)
                )
        matches["parent_asin"] += [asin] * len(whole_word_flags)
        matches["phrase"] += whole_word_flags.keys()
        matches["stands_alone"] += whole_word_flags.values()
    return matches


def _find_occurrences(phrases: DataFrame, products: DataFrame) -> DataFrame:
    """Match phrases to products, broadcasting them if they fit in one block and tiling otherwise."""
    limit = get_size_limit(products.sparkSession, MAX_BLOCK_ROWS_KEY)
    schema = StructType.fromDDL(_OCCURRENCES_SCHEMA)
    matcher = TiledComparison(
        _find_phrases, schema, limit, min(limit, _TEXT_BATCH_SIZE)
    )
    texts = _with_text(products).select("parent_asin", "_text")
    return matcher.run(
        phrases, texts, TileLayout("left") if has_at_most_rows(phrases, limit) else None
    )


def tag_by_rules(products: DataFrame, tag_rules: DataFrame) -> DataFrame:
    """Apply case-insensitive literal phrase rules, returning one row per product and tag.

    A tag applies if at least one of its regular rules matches and none of its veto rules do. A
    whole-word rule requires an occurrence with no adjacent letter, digit or underscore.
    """
    valid_rules = (
        tag_rules.filter(is_non_empty(col("tag")) & is_non_empty(col("phrase")))
        .select("tag", lower("phrase").alias("phrase"), "whole_word", "is_veto")
        .fillna(False)
        .distinct()
    )
    matches = _find_occurrences(valid_rules.select("phrase").distinct(), products)
    return (
        join_lookup(matches, valid_rules, "phrase")
        .filter(col("stands_alone") | ~col("whole_word"))
        .groupBy("parent_asin", "tag")
        .agg(
            sort_array(collect_set("phrase")).alias("matched_phrases"),
            bool_or("is_veto").alias("vetoed"),
        )
        .filter(~col("vetoed"))
        .drop("vetoed")
    )
