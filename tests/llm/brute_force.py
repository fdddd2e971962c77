"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_TO_LOWER))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: dict[int, str], min_jaccard_pct: int
) -> dict[int, dict]:
    shingle_sets = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlap_counts.items()
        if 100 * overlap
        >= min_jaccard_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    }


def remove_boilerplate_lines(rows: list[dict], min_sites: int) -> list[str | None]:
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if split_words(line) and row["source"] is not None:
                sites_by_line[line.strip(string.whitespace)].add(row["source"])

    def should_keep(line: str) -> bool:
        return len(sites_by_line[line.strip(string.whitespace)]) < min_sites

    return [
        row["text"] and "\n".join(filter(should_keep, row["text"].split("\n")))
        for row in rows
    ]
