"""Estimate password strength as the guesses needed by an attacker who knows common patterns.

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans to minimize
the product of their guess counts (Wheeler, 2016). Costs are base-10 logarithms and therefore
additive, so the optimal segmentation is a shortest path, found in time linear in the value's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from math import inf, log10
from typing import NamedTuple

MIN_WORD, MAX_WORD = 3, 20

# Placeholders and well-known passwords, roughly from most to least common.
COMMON_WORDS = """
    password secret token key api admin test example changeme your here none null true false
    user pass root default demo sample dummy placeholder redacted string value insert enter change
    replace todo hidden required optional undefined empty login guest welcome letmein master hello
    access private dragon monkey iloveyou sunshine princess football baseball shadow summer winter
""".split()

# US keyboard rows, unshifted and shifted. Each row starts half a key further right.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map leetspeak characters back to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@3!10$57", "aaeiiosst")

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_OF_YEAR = f"(?:{_MONTH}[-/._]?{_DAY}|{_DAY}[-/._]?{_MONTH})"
_DATE_GUESSES = {
    _YEAR: 200,
    f"{_YEAR}[-/._]?{_DAY_OF_YEAR}": 200 * 366,
    f"{_DAY_OF_YEAR}[-/._]?{_YEAR}": 200 * 366,
    f"{_DAY_OF_YEAR}[-/._]?[0-9]{{2}}": 100 * 366,
}
_REPEAT_PATTERNS = (r"(?s)(.{1,20}?)\1+", r"(?s)(.{1,20})\1+")

_BRUTE_FORCE = "bruteforce"
_CHARACTER_COST = 1.0
SEGMENT_BOUNDARY_COST = log10(5)


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    cost: float


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        for match in re.finditer(f"(?=({pattern}))", value):
            yield Segment(*match.span(1), "date", log10(guesses))


def _key_offset(left: str, right: str) -> tuple[int, int] | None:
    if left not in _KEY_POSITIONS or right not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[left], _KEY_POSITIONS[right]
    return next_row - row, next_column - column


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers guessing the first key, length and each turn."""
    offsets = [_key_offset(left, right) for left, right in pairwise(value)]
    for start in range(len(offsets)):
        turns = 0
        for pos in range(start, min(start + MAX_WORD, len(offsets))):
            if offsets[pos] not in _ADJACENT_KEY_OFFSETS:
                break
            turns += pos == start or offsets[pos] != offsets[pos - 1]
            if (length := pos + 2 - start) >= MIN_WORD:
                guesses = (
                    len(_KEY_POSITIONS)
                    / 2
                    * length
                    * len(_ADJACENT_KEY_OFFSETS) ** turns
                )
                yield Segment(start, pos + 2, "walk", log10(guesses))


class GuessModel:
    """Estimate guess counts using ``COMMON_WORDS`` followed by ``words``, most frequent first."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked = dict.fromkeys(chain(COMMON_WORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(ranked, 1)}
        self._beginnings = {
            word[:end] for word in ranked for end in range(MIN_WORD, len(word) + 1)
        }

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches, scored as rank times the case and leetspeak variations."""
        lowercased = "".join(char.lower()[0] for char in value)
        normalized = lowercased.translate(_LEET_SUBSTITUTIONS)
        for start in range(len(value)):
            end = start + MIN_WORD
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    original = value[start:end]
                    case_bits = (
                        1 if original.isupper() else sum(map(str.isupper, original))
                    )
                    leet_bits = sum(
                        a != b for a, b in zip(word, lowercased[start:end], strict=True)
                    )
                    guesses = self._ranks[word] * 2 ** (case_bits + leet_bits)
                    yield Segment(start, end, "word", log10(guesses))
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in _REPEAT_PATTERNS:
            for match in re.finditer(pattern, value):
                unit = match[1]
                unit_cost = self.segment(unit)[0] if len(unit) > 1 else _CHARACTER_COST
                yield Segment(
                    *match.span(),
                    "repeat",
                    unit_cost + log10(len(match[0]) / len(unit)),
                )

    def candidates(self, value: str) -> Iterator[Segment]:
        """Return every segment of ``value`` that matches a pattern, with its cost."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def segment(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum log10 guess count for ``value`` and the segmentation that achieves it.

        Each segment boundary adds the cost of choosing among the five pattern types.
        """
        matches_by_end: dict[int, list[Segment]] = {}
        for match in self.candidates(value):
            matches_by_end.setdefault(match.end, []).append(match)

        costs = [-SEGMENT_BOUNDARY_COST]
        last_segments = [None]
        brute_start = 0
        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so only track its best start so far.
            if (
                costs[-1]
                < costs[brute_start] + (end - 1 - brute_start) * _CHARACTER_COST
            ):
                brute_start = end - 1
            brute_segment = Segment(
                brute_start, end, _BRUTE_FORCE, (end - brute_start) * _CHARACTER_COST
            )
            best_cost, best_segment = inf, brute_segment
            for candidate in (*matches_by_end.get(end, ()), brute_segment):
                if (
                    cost := costs[candidate.start]
                    + SEGMENT_BOUNDARY_COST
                    + candidate.cost
                ) < best_cost:
                    best_cost, best_segment = cost, candidate
            costs.append(best_cost)
            last_segments.append(best_segment)

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return max(costs[-1], 0.0), segments[::-1]
