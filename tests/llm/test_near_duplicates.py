import random

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import jobs, near_duplicates, shingles
from shelfrank.llm.chosen_path import JoinSettings
from shelfrank.llm.components import connected_components, component_roots
from shelfrank.llm.near_duplicates import group_near_duplicates
from shelfrank.session import MAX_BLOCK_ROWS_KEY
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import index_by_key, collect_rows, session_settings


def test_sample_corpus_matches_brute_force(spark, corpus, corpus_texts):
    actual = index_by_key(jobs.near_duplicate_groups(spark, corpus), "doc_id")
    assert actual == brute_force.near_duplicate_groups(corpus_texts, 85)
    assert sum(not row["kept"] for row in actual.values()) > 20


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed in range(1500):
        words = generate_words(seed, 104)
        texts += [" ".join(words), " ".join(words[: 89 if seed < 1000 else 88])]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    actual = index_by_key(
        group_near_duplicates(docs_df, JoinSettings(threshold=0.85)), "doc_id"
    )
    assert (
        sum(
            actual[doc_id]["component_id"] == doc_id - 1 for doc_id in range(1, 2000, 2)
        )
        >= 999
    )
    assert all(actual[doc_id]["kept"] for doc_id in range(2000, 3000))


@pytest.mark.parametrize(("leaf_size", "task_size"), [(20, 20), (4, 1000)])
def test_handles_large_groups_chains_and_near_misses_with_small_leaves(
    spark, leaf_size, task_size
):
    rng = random.Random(0)

    def replace_random_words(words, n_edits):
        words = list(words)
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.random()}"
        return words

    base = generate_words(1, 200)
    template = generate_words(2, 200)
    chain_words = generate_words(3, 400)
    near_misses = [replace_random_words(template, 4) for _ in range(40)]
    word_lists = [
        *[base] * 30,
        *(replace_random_words(base, rng.choice([1, 1, 2, 5, 6])) for _ in range(80)),
        *near_misses,
        *(replace_random_words(words, 1) for words in near_misses[::4]),
        *(chain_words[start : start + 150] for start in range(0, 200, 10)),
    ]
    rng.shuffle(word_lists)
    texts = dict(enumerate(map(" ".join, word_lists)))
    docs_df = make_documents_df(spark, make_document_rows(texts.values()))

    settings = JoinSettings(leaf_size=leaf_size, task_size=task_size)
    groups_df = group_near_duplicates(docs_df, settings, block_documents=8)

    assert index_by_key(groups_df, "doc_id") == brute_force.near_duplicate_groups(
        texts, 80
    )


def test_prunes_templated_page_comparisons_without_missing_matches(spark, monkeypatch):
    template = generate_words(0, 204)
    pages = [template + generate_words(seed, 30) for seed in range(1, 301)]
    unmatchable_pages = [
        template + generate_words(seed, 51) for seed in range(301, 321)
    ]
    # The last two documents share 200 of their 250 distinct shingles, exactly the Jaccard threshold.
    word_lists = [*pages, *unmatchable_pages, pages[7][:-1], pages[8][:-2]]
    word_lists += [template + generate_words(seed, 25) for seed in (401, 402)]
    texts = dict(enumerate(map(" ".join, word_lists)))
    tile_counts = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_counts.append(tiles_df.select("cluster", "tile").distinct().count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    docs_df = make_documents_df(spark, make_document_rows(texts.values()))

    actual = index_by_key(group_near_duplicates(docs_df, block_documents=8), "doc_id")

    assert actual == brute_force.near_duplicate_groups(texts, 80)
    assert sum(not row["kept"] for row in actual.values()) == 3
    assert 0 < sum(tile_counts) <= 2 * len(texts) / 8


def test_only_shingles_unique_to_one_document_have_a_holder():
    texts = pa.array(["a b c d e f", None, "a b c d e g h", ""])
    rows = shingles.find_unique_holders(
        texts, pa.array([10, 11, 12, 13]), 5
    ).to_pylist()
    holders = sorted(((row["holder"], row["n_shingles"]) for row in rows), key=str)
    assert holders == [(10, 2), (12, 3), (12, 3), (None, None)]


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    words = generate_words(1, 60)
    text = " ".join(words)
    similar_text = " ".join(words[1:])
    pairs = [
        (3, similar_text),
        (3, similar_text),
        (5, text),
        (None, text),
        (6, None),
        (7, None),
        (8, " "),
    ]
    docs_df = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    )
    docs_df = with_extra_columns(docs_df, "digest", "root", "kept", "s", "node")
    actual = collect_rows(group_near_duplicates(docs_df))
    assert sorted((tuple(row.values()) for row in actual), key=str) == [
        (3, 55, 3, True),
        (3, 55, 3, True),
        (5, 56, 3, False),
        (6, 0, 6, True),
        (7, 0, 7, True),
        (8, 0, 8, True),
        (None, 56, None, True),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(group_near_duplicates(make_documents_df(spark, []))) == []


def test_intersection_sizes_match_python_sets():
    words = generate_words(1, 6000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 5000]) for start in (0, 7, 900)),
    ]
    sets = list(map(brute_force.shingles_of, texts))
    sizes = shingles.intersection_sizes(shingles.shingle_sets(pa.array(texts), 5))
    assert sizes.tolist() == [[len(left & right) for right in sets] for left in sets]


def test_signature_match_rate_has_binomial_mean_and_std():
    word_lists = [generate_words(seed, 104) for seed in range(400)]
    texts = [" ".join(words[:end]) for words in word_lists for end in (104, 84)]
    signatures = np.array(
        shingles.compute_sketches(pa.array(texts), 5).field("signature").to_pylist()
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


def test_higher_recall_requires_more_trees():
    assert (
        JoinSettings(recall=0.9).trees
        < JoinSettings(recall=0.99).trees
        < JoinSettings().trees
    )
    assert JoinSettings(threshold=1).trees == 1


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_connected_components_of_shuffled_path_and_star_graphs(spark, block_rows):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((node, 999) for node in range(100, 150)),
        (5, 5),
        (777, 777),
    ]
    edges += [(-1, node) for node in range(200, 250)] * 2
    node_ids = sorted({node for edge in edges for node in edge})
    expected = brute_force.find_connected_components(node_ids, edges)
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["doc_id", "root"]))

    with session_settings(spark, {MAX_BLOCK_ROWS_KEY: block_rows}):
        actual = {
            row["doc_id"]: row["root"]
            for row in collect_rows(connected_components(edges_df))
        }

    assert actual == {node: root for node, root in expected.items() if node != root}
    adjacency = np.eye(len(node_ids), dtype=bool)
    adjacency[tuple(np.searchsorted(node_ids, edges).T)] = True
    assert [node_ids[i] for i in component_roots(adjacency | adjacency.T)] == [
        expected[node] for node in node_ids
    ]
