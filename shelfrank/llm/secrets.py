"""Detect and redact credentials in text.

Three kinds are always reported: a long value assigned to a credential name (``assign``), a cloud
access key (``access``) and a long hexadecimal string (``hex``). Any other value in a credential
context is reported as ``password`` if it is hard to guess, which distinguishes ``pwd=k9#Tq2!x``
from ``pwd=changeme`` and from ordinary prose.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, make_valid_utf8

from shelfrank.llm.arrays import batch_slices
from shelfrank.llm.frames import map_column, cache_per_worker, stored, text_or_empty
from shelfrank.llm.guesses import MAX_WORD, MIN_WORD, GuessModel

# Maps each kind to (regex, capture group of the value, minimum value length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
}
BASE_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*BASE_KINDS, "password")

# Credential contexts: assignments, command-line flags, prose, authorization headers and URLs.
_NAME_PATTERN = "(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""{_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"--{_NAME_PATTERN} +{_VALUE_PATTERN}",
    rf"(?i:pass(?:word|phrase|code) is) +{_VALUE_PATTERN}",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.~=-]+)",
    r"://[^\s/:@]*:([^\s/@]+)@",
)

# A variable, template or call that references a credential stored elsewhere, or a redacted value.
_PLACEHOLDER_PATTERN = (
    r"\$\{.*\}|\$[A-Z_]+|\{\{.*|<.*>|%\w+%|\[[A-Z_ ]+\]|[a-z_]+(?:\.[a-z_]+)+[(\[].*"
)

# Ignoring the minimum lengths only widens each pattern, so the prefilter has no false negatives.
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _, _ in _SECRET_PATTERNS.values()), *_CONTEXT_PATTERNS]
)

MIN_LOG_GUESSES = 7.0
REDACTED = "[SECRET]"

_SPAN_SCHEMA = "struct<kind string, start long, end long, value_start long, cost double, pattern string>"


class Span(NamedTuple):
    """A detected secret, with code point offsets. ``cost`` is log10 of its value's guess count."""

    kind: str
    start: int
    end: int
    value_start: int
    cost: float
    pattern: str


def find_spans(
    text: str, model: GuessModel, min_cost: float = MIN_LOG_GUESSES
) -> list[Span]:
    """Return all secret spans in ``text``, sorted by start offset and then by ``KINDS`` order."""
    spans, covered = [], np.zeros(len(text), bool)

    def add_span(
        kind: str, start: int, value_span: tuple[int, int], threshold: float
    ) -> None:
        cost, segments = model.segment(text[slice(*value_span)])
        if cost >= threshold:
            pattern = "+".join(dict.fromkeys(segment.pattern for segment in segments))
            spans.append(Span(kind, start, value_span[1], value_span[0], cost, pattern))
            covered[slice(*value_span)] = True

    for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                add_span(kind, match.start(), match.span(group), 0)
    for pattern in _CONTEXT_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if not covered[start:end].all() and not re.fullmatch(
                _PLACEHOLDER_PATTERN, text[start:end]
            ):
                add_span("password", start, (start, end), min_cost)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _find_spans_by_row(
    texts: pa.Array, model: GuessModel, min_cost: float
) -> dict[int, list[Span]]:
    """Map each row with secrets to its spans. Only the few prefilter matches reach Python."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    spans_by_row = {
        row: find_spans(texts[row].as_py(), model, min_cost) for row in candidate_rows
    }
    return {row: spans for row, spans in spans_by_row.items() if spans}


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def common_words(docs: DataFrame, limit: int = 30_000) -> list[str]:
    """Return the corpus's most frequent words in lowercase, which an attacker would try first.

    Only alphabetic words are counted, so an often-copied leaked key stays out of the dictionary.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                counts = (
                    pc.ascii_split_whitespace(batch["text"][rows])
                    .flatten()
                    .value_counts()
                )
                words = pc.utf8_lower(
                    pc.ascii_trim(counts.field("values"), string.punctuation)
                )
                lengths = pc.utf8_length(words).to_numpy()
                has_valid_length = (lengths >= MIN_WORD) & (lengths <= MAX_WORD)
                is_valid = pc.and_(pc.utf8_is_alpha(words), has_valid_length)
                yield pa.record_batch(
                    {"word": words, "n": counts.field("counts")}
                ).filter(is_valid)

    partial_counts = docs.select(_valid_utf8_text().alias("text")).mapInArrow(
        count_words, "word string, n long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    top_words = stored(word_counts.orderBy(desc("n"), "word").limit(limit)).toArrow()
    return top_words.sort_by([("n", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def scan_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_LOG_GUESSES
) -> DataFrame:
    """Add or replace the ``spans`` column with the ``Span`` list for each full ``text``.

    ``words`` is a ranked dictionary, such as the output of ``common_words``. Spans of different
    kinds may overlap. Null or empty texts have no spans. Rows are processed independently, so
    there is no shuffle, duplicates are kept, and other columns pass through.
    """
    get_model = cache_per_worker(docs.sparkSession, GuessModel, list(words))
    field_types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.string(),
    )
    spans_type = pa.list_(pa.struct(zip(Span._fields, field_types, strict=True)))

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, get_model(), min_cost)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], spans_type
        )

    return docs.withColumn(
        "spans", map_column(scan_batch, _valid_utf8_text(), f"array<{_SPAN_SCHEMA}>")
    )


def redact_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = MIN_LOG_GUESSES
) -> DataFrame:
    """Replace each value that ``scan_secrets`` detects in ``text`` with ``[SECRET]``.

    The credential name before a value is kept, and overlapping values merge into one marker. All
    rows are returned; texts without secrets (including nulls) and other columns are unchanged.
    """
    get_model = cache_per_worker(docs.sparkSession, GuessModel, list(words))

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in _find_spans_by_row(texts, get_model(), min_cost).items():
            redacted[row] = _redact_spans(texts[row].as_py(), spans)
        return pa.array(redacted, pa.string())

    redacted = map_column(redact_batch, _valid_utf8_text(), "string")
    return docs.withColumn("text", coalesce(redacted, col("text")))
