"""Text cleaning, matching and formatting. Whitespace and letter matching is Unicode-aware."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

_SPACES = r"(?U)\s+"
_OUTER_SPACES = r"(?U)\A\s+|(?<!\s)\s++\z"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# The product name ends at the title's first comma, hyphen, pipe, parenthesis or square bracket.
_TITLE_NAME = r"\A[^,\-|()\[\]]*"


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(text: Column) -> Column:
    """Return false for null and empty strings."""
    return text.isNotNull() & (text != "")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim."""
    return trim(regexp_replace(text, _SPACES, " "))


def parse_price(text: Column) -> Column:
    """Parse prices such as ``12.99`` and ``$1,299.00``; return null for anything else."""
    amount = translate(collapse_spaces(text), "$,", "")
    return when(amount.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), amount.try_cast("double"))


def has_whole_word(text: Column, words: Sequence[str]) -> Column:
    """Return true if any of ``words`` occurs with no adjacent letter, digit or underscore."""
    alternation = "|".join(re.escape(word) for word in words)
    return text.rlike(f"(?<!{_WORD_CHARACTER})(?:{alternation})(?!{_WORD_CHARACTER})")


def extract_numbers(text: Column) -> Column:
    """Extract the numbers in ``text`` as strings without thousands separators."""
    matches = regexp_extract_all(text, lit(r"[0-9]++(?:[.,][0-9]++)*+"), 0)
    return transform(matches, lambda number: replace(number, lit(",")))


def short_title(title: Column, max_words: int) -> Column:
    """Extract a title's leading product name, truncated with ``...`` beyond ``max_words``."""
    name = regexp_replace(
        regexp_extract(or_empty(title), _TITLE_NAME, 0), _OUTER_SPACES, ""
    )
    words = split(name, _SPACES, max_words + 1)
    truncated = concat(join_first_n(words, max_words, " "), lit("..."))
    return when(size(words) > max_words, truncated).otherwise(name)


def join_first_n(values: Column, count: int, separator: str = ", ") -> Column:
    return array_join(F.slice(values, 1, count), separator)


def rating_text(rating: Column) -> Column:
    """Format a rating to one decimal place.

    Rounds the exact binary value half to even: 3.55 becomes ``3.5`` and 4.25 becomes ``4.2``.
    """
    return call_function("format_number", rating, lit("0.0"))


def count_text(count: Column) -> Column:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return format_number(count, 0)


def feature_text(features: Column) -> Column:
    """Join a product's first three features, or return a fallback phrase if it has none."""
    return when(size(features) > 0, join_first_n(features, 3)).otherwise(
        "strong relevance"
    )
