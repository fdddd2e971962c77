"""Remove boilerplate lines shared across sites, such as cookie notices and licence footers.

Detection uses the distinct site count, so a line repeated a million times on one site is kept.
The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfrank.llm.frames import WHITE_SPACE, WORD, let, stored
from shelfrank.operators.columns import compute_once
from shelfrank.operators.skew import join_lookup

_ERROR_MARGIN_SIGMAS = 6


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")


def _row_key() -> Column:
    """Build the join key for line removals. Including the id avoids skew from duplicate texts."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text")).alias(
        "key"
    )


def line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the row ``key``, ``site`` hash, ``position`` and ``line_hash`` per non-blank line."""
    site_hash = when(col(site).isNotNull(), xxhash64(site)).alias("site")
    lines = docs.select(_row_key(), site_hash, "text").select(
        "key", "site", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    trimmed = compute_once(lines, line=btrim("line", lit(WHITE_SPACE))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line_hash", unhex(md5("line"))).drop("line")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for lines on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of each line's sites, using at most ``2 ** sketch_bits``
    registers, and the aggregation merges the sketches. An exact distinct count is computed only
    for lines whose estimate is within six standard errors of the threshold.
    """
    error_margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
    candidates = stored(
        approx_counts.filter(col("n_sites") >= min_sites - error_margin)
    )
    is_above_margin = col("n_sites") > min_sites + error_margin

    borderline = join_lookup(
        occurrences, candidates.filter(~is_above_margin), "line_hash", "semi"
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = 10,
    site: str = "source",
    sketch_bits: int = 12,
    article_words: int | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from ``text``.

    Returns every row, with ``n_removed_lines`` added or replaced and other columns unchanged.
    Lines are split on line feeds and trimmed for comparison; blank lines are kept. Null text stays
    null, and text with every line removed becomes empty. Null sites are not counted, but their
    documents are still cleaned. Duplicate rows do not affect counts and are cleaned identically.

    An article syndicated in full across many sites would be removed entirely. If ``article_words``
    is set, a text with at least that many words is left unchanged when no words would remain.
    """
    occurrences = stored(line_occurrences(docs, site))
    boilerplate = stored(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits).select("line_hash")
    )
    lines_to_remove = join_lookup(occurrences, boilerplate, "line_hash", "semi")
    removals = stored(
        lines_to_remove.groupBy("key").agg(collect_set("position").alias("positions"))
    )
    text = col("row.text")
    positions = col("positions")

    def remove_lines(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(retained_positions, lambda pos: get(lines, pos)), "\n"
        )

    def null_if_syndicated(cleaned_text: Column) -> Column:
        if article_words is None:
            return cleaned_text
        return when(
            cleaned_text.rlike(WORD) | (regexp_count(text, lit(WORD)) < article_words),
            cleaned_text,
        )

    keyed_docs = docs.drop("n_removed_lines").select(
        struct("*").alias("row"), _row_key()
    )
    cleaned_text = let(let(_split_lines(text), remove_lines), null_if_syndicated)
    cleaned_docs = compute_once(
        join_lookup(keyed_docs, removals, "key", "left"),
        rest=when(positions.isNotNull(), cleaned_text),
    )
    n_removed = when(col("rest").isNull(), 0).otherwise(size(positions)).cast("long")
    updated_row = col("row").withField("text", coalesce("rest", text))
    return cleaned_docs.select(
        updated_row.withField("n_removed_lines", n_removed).alias("row")
    ).select("row.*")
