import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import jobs, pack_plan, packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_valid_plan(histogram: dict, sequence_length: int) -> float:
    """Assert that the plan packs every piece exactly once, and return its padding fraction."""
    plan = pack_plan.plan_sequences(histogram, sequence_length)
    packed_counts = Counter()
    for pieces, repeats in plan:
        assert 0 < sum(pieces.elements()) <= sequence_length
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == Counter(histogram)
    capacity = sequence_length * sum(pattern.repeats for pattern in plan)
    return 1 - sum(length * count for length, count in histogram.items()) / max(
        capacity, 1
    )


def test_exact_fills_cover_all_combinations_of_up_to_three_lengths():
    lengths = [1, 2, 5, 6, 7, 10, 13, 19]
    fills = pack_plan.enumerate_exact_fills(np.array(lengths), 20)
    candidates = combinations_with_replacement([*reversed(lengths), 0], 3)
    assert sorted(map(tuple, fills.T.tolist())) == sorted(
        c for c in candidates if sum(c) == 20
    )


def test_solve_repeats_reaches_least_squares_optimum():
    counts = np.random.default_rng(0).integers(1, 1000, 24).astype(float) * (
        np.arange(24) > 0
    )
    fills = pack_plan.enumerate_exact_fills(np.arange(1, 24), 24)
    matrix = np.stack([np.bincount(fill, minlength=24) for fill in fills.T], axis=1)[1:]
    reference, step_size = np.zeros(matrix.shape[1]), 1 / np.linalg.norm(matrix, 2) ** 2
    for _ in range(20_000):
        reference = np.maximum(
            reference + step_size * matrix.T @ (counts[1:] - matrix @ reference), 0
        )

    repeats = pack_plan.solve_repeats(fills, counts)

    residual_norms = [
        np.linalg.norm(matrix @ x - counts[1:]) for x in (repeats, reference)
    ]
    assert repeats.min() >= 0 and residual_norms[1] > 0
    assert residual_norms[0] == pytest.approx(residual_norms[1], rel=1e-3)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 10**12) | st.integers(1, 5)))
def test_plan_is_valid_for_any_histogram(histogram):
    assert_valid_plan(histogram, 16)


def test_least_squares_finds_fills_that_greedy_packing_misses():
    assert assert_valid_plan({40: 1000, 30: 2000}, 100) == 0


def test_large_corpus_has_negligible_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 2_000_000).astype(int) % 1024 + 1
    )
    histogram = {
        length: int(count) for length, count in enumerate(np.bincount(lengths)) if count
    }
    assert assert_valid_plan(histogram, 1024) < 0.001


def test_layout_covers_every_token_exactly_once(spark, corpus, corpus_texts, byte_file):
    encodings = byte_file.open().encode_batch(
        list(corpus_texts.values()), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(corpus_texts, encodings)
    }
    pieces = collect_rows(jobs.packing_layout(spark, corpus))

    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]

    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 1024
    )
    assert sum(seq_lengths.values()) > 0.99 * 1024 * len(seq_lengths)


def test_sequences_preserve_token_ids_regardless_of_partitioning(spark, byte_file):
    rows = make_document_rows(EDGE_CASE_TEXTS[:-1]) * 2 + [{"text": "no id"}]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "ids", "start", "length"
    )

    def pack(df):
        pieces_df = with_extra_columns(
            packing.split_into_pieces(df, byte_file, 16, 9), "key", "offset", "piece"
        )
        return collect_rows(
            packing.build_sequences(packing.assign_pieces(pieces_df, 16), 16, 70_000)
        )

    sequences = pack(docs_df.repartition(5))

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [70_000] * (16 - sequence["n_tokens"])
        for piece in sequence["pieces"]:
            indexed_tokens = enumerate(
                ids[piece["offset"] :][: piece["length"]], piece["start"]
            )
            actual.update(
                (piece["doc_id"], position, token) for position, token in indexed_tokens
            )
    tokenizer = byte_file.open()
    assert actual == Counter(
        (row.get("doc_id"), position, token)
        for row in rows
        for position, token in enumerate([*tokenizer.encode(row["text"] or "").ids, 9])
    )
    assert_same_rows(pack(docs_df.coalesce(1)), sequences)
    assert pack(docs_df.limit(0)) == []
