"""Quality filtering for documents that are too short, too repetitive, or outliers in their source.

Uses only built-in DataFrame functions and never shuffles the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfrank.llm.frames import WORD, let, text_or_empty
from shelfrank.llm.robust import fit_mcd, squared_distance, with_estimates
from shelfrank.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 2**_WINDOW_DOUBLINGS

# Statistics transformed to be approximately normal. Each has a noise floor, so that small
# deviations are never penalized, however low the source's variance is.
_FEATURE_NOISE = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_distinct_words / n_words))": 0.05,
    "n_dup_lines / n_lines": 0.12,
    "n_repeat_words / n_words": 0.1,
}


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the two base rules and for outlier detection on the documents that pass them.

    ``support`` is the assumed inlier fraction of a cohort. ``min_cohort`` is the minimum number of
    distinct documents per estimate. ``max_distance`` is in robust standard deviations.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    min_cohort: int = 50
    max_distance: float = 7.0


def _count(values: Column) -> Column:
    return size(values).cast("long")


def _duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a duplicate ``key``, which must be their primary sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_duplicates)


def _fingerprints(words: Column) -> Column:
    """Compute a 32-bit fingerprint of each word window, doubling the window width on each pass."""

    def double_width(prints: Column, width: int) -> Column:
        next_prints = F.slice(prints, width + 1, size(prints))
        return zip_with(
            prints, next_prints, lambda a, b: shiftleft(a, width).bitwiseXOR(b)
        )

    prints = transform(words, lambda word: F.hash(word.cast("binary")))
    for step in range(_WINDOW_DOUBLINGS):
        prints = let(prints, partial(double_width, width=2**step))
    return F.slice(prints, 1, size(words) - _WINDOW_WORDS + 1)


def _candidate_window_starts(prints: Column) -> Column:
    """Return the start positions of windows with duplicate fingerprints. Most texts have none."""
    packed = transform(
        prints, lambda fingerprint, i: shiftleft(fingerprint.cast("long"), 32) + i + 1
    )
    duplicates = _duplicate_entries(packed, lambda entry: shiftright(entry, 32))
    starts = transform(duplicates, lambda entry: pmod(entry, 2**32).cast("int"))
    return when(size(array_distinct(prints)) < size(prints), starts).otherwise(array())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Fingerprints only select candidate windows; duplicates are confirmed by comparing their text.
    """

    def extract_window(start: Column) -> Column:
        text = array_join(F.slice(words, start, _WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(_WINDOW_WORDS), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    candidates = transform(
        let(_fingerprints(words), _candidate_window_starts), extract_window
    )
    repeat_starts = sort_array(
        _duplicate_entries(candidates, lambda window: window["text"])["start"]
    )
    return (
        when(size(words) > _WINDOW_WORDS, let(repeat_starts, count_covered_words))
        .otherwise(0)
        .cast("long")
    )


def text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and statistics over each full text. All counts are 0 for a null text."""
    text = text_or_empty()
    word_stats = let(
        regexp_extract_all(text, lit(WORD), 0),
        lambda words: struct(
            _count(words).alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            _count(array_distinct(words)).alias("n_distinct_words"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )
    line_stats = let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        lambda lines: struct(
            _count(lines).alias("n_lines"),
            (_count(lines) - _count(array_distinct(lines))).alias("n_dup_lines"),
        ),
    )
    n_symbols = regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols")
    doc_stats = docs.select(
        *keep_cols, word_stats.alias("words"), line_stats.alias("lines"), n_symbols
    )
    return doc_stats.select(*keep_cols, "words.*", "lines.*", "n_symbols")


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    ``base_failed`` flags texts with too few words, including null and empty texts, or with too many
    words in repeated 8-word windows. Any other text is kept unless its Mahalanobis ``distance``
    from the MCD estimate for its ``lang`` and ``source`` exceeds the limit. Feature vectors are
    deduplicated before fitting, so heavily duplicated documents cannot dominate an estimate. A
    mostly low-quality source does still define its own baseline.

    A source with too few documents falls back to the estimate for its language. If the language
    also has too few, ``distance`` is null and the document is kept. A null language or source is
    treated as a regular value. Each row is scored separately, regardless of its ``doc_id``. Other
    columns are ignored.
    """
    n_words = col("n_words")
    base_failed = (n_words < settings.min_words) | (
        100 * col("n_repeat_words") > settings.max_repeat_percent * n_words
    )
    cohorts = {
        "in_source": xxhash64(to_json(array("lang", "source").cast("array<string>"))),
        "in_language": xxhash64(to_json(array("lang").cast("array<string>"))),
    }
    features = when(~base_failed & (n_words > 0), array(*map(expr, _FEATURE_NOISE)))
    doc_stats = materialize(
        text_statistics(docs, "doc_id", "lang", "source")
    ).withColumns({"base_failed": base_failed, "point": features, **cohorts})

    points = doc_stats.select("point", explode(array(*cohorts)).alias("cohort"))
    estimates = fit_mcd(
        materialize(points.dropna().distinct()),
        list(_FEATURE_NOISE.values()),
        support=settings.support,
        min_points=settings.min_cohort,
    )

    n_estimates = estimates.count()
    distance = sqrt(F.abs(squared_distance(len(_FEATURE_NOISE))))
    for cohort_col in cohorts:
        members = doc_stats.withColumnRenamed(cohort_col, "cohort")
        scored = with_estimates(members, estimates, n_estimates, "left")
        doc_stats = scored.withColumn(cohort_col, distance).drop(*estimates.columns)
    distance = coalesce(*cohorts)
    is_kept = ~col("base_failed") & coalesce(
        distance <= settings.max_distance, lit(True)
    )
    return doc_stats.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        distance.alias("distance"),
    )
