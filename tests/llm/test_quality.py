from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit

from shelfrank.llm import jobs, quality, robust
from tests.llm import brute_force
from tests.llm.support import (
    make_document_rows,
    make_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import index_by_key, read_table, collect_rows


@pytest.fixture(scope="module")
def verdicts(spark, corpus):
    return index_by_key(jobs.quality_outliers(spark, corpus), "doc_id")


def test_statistics_match_brute_force(verdicts, corpus_texts):
    assert verdicts.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        assert (
            brute_force.compute_text_statistics(text).items()
            <= verdicts[doc_id].items()
        )
        assert not (verdicts[doc_id]["base_failed"] and verdicts[doc_id]["kept"])


def test_verdicts_match_held_out_labels(verdicts, shop):
    kept_by_label = {0: [], 1: []}
    for label in collect_rows(read_table(shop, "labels")):
        if not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.05


def test_counts_overlapping_and_non_adjacent_repeated_ngrams(spark):
    passage = generate_words(1, 10)
    texts = [
        "a " * 8,
        "a " * 9,
        " ".join([*passage, *generate_words(2, 5), *passage[1:], "x"]),
    ]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    stats = index_by_key(quality.text_statistics(docs_df, "doc_id"), "doc_id")
    assert [stats[doc_id]["n_repeat_words"] for doc_id in range(3)] == [0, 9, 18]


@pytest.mark.parametrize("all_collide", [False, True])
def test_repeat_counts_are_unaffected_by_fingerprint_collisions(
    spark, monkeypatch, all_collide
):
    def make_colliding_fingerprints(words):
        return array_repeat(lit(-1), F.size(words) - 7)

    if all_collide:
        monkeypatch.setattr(quality, "_fingerprints", make_colliding_fingerprints)
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["a", "aa"], size)) for size in range(120)]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    stats = index_by_key(quality.text_statistics(docs_df, "doc_id"), "doc_id")
    expected = [
        brute_force.compute_text_statistics(text)["n_repeat_words"] for text in texts
    ]
    assert [stats[doc_id]["n_repeat_words"] for doc_id in range(len(texts))] == expected


def test_mcd_is_robust_to_20_percent_outliers_and_matches_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    inliers = rng.multivariate_normal([10, -3], true_covariance, 4000)
    cohorts = {
        0: inliers,
        1: np.concatenate([inliers, rng.normal([30, 30], 1, (1000, 2))]),
        2: np.concatenate([rng.normal(0, 1, (9, 2)), [[40, 0], [0, 50], [-60, 9]]]),
        3: np.ones((20, 2)),
        4: inliers[:5],
    }
    rows = [
        {"cohort": cohort, "point": list(x)}
        for cohort, points in cohorts.items()
        for x in points
    ]
    points_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    fits = index_by_key(
        robust.fit_mcd(points_df, [0.01, 0.01], min_points=10), "cohort"
    )

    def get_covariance(cohort):
        return np.linalg.inv(np.reshape(fits[cohort]["precision"], (2, 2)))

    assert fits.keys() == {0, 1, 2, 3}
    np.testing.assert_allclose(get_covariance(0), true_covariance, rtol=0.12)
    np.testing.assert_allclose(fits[1]["center"], [10, -3], atol=0.15)
    best_subset = min(
        combinations(cohorts[2], 9), key=lambda x: np.linalg.det(np.cov(np.array(x).T))
    )
    np.testing.assert_allclose(fits[2]["center"], np.mean(best_subset, axis=0))
    scatter = robust.consistency_factor(2, 0.75) * np.cov(
        np.array(best_subset).T, bias=True
    )
    np.testing.assert_allclose(get_covariance(2), scatter + 1e-4 * np.eye(2))
    np.testing.assert_allclose(get_covariance(3), 1e-4 * np.eye(2), atol=1e-12)


def test_outlier_baseline_is_fit_per_source_and_ignores_duplicates(spark):
    def make_plain_text(seed):
        return " ".join(generate_words(seed, 80 + seed % 70))

    def make_tabular_text(seed):
        return " | ".join(generate_words(seed, 80 + seed % 70))

    rows = [
        *make_document_rows(map(make_plain_text, range(200)), 0, source="blog"),
        *make_document_rows(
            map(make_tabular_text, range(200, 255)), 200, source="tables"
        ),
        *make_document_rows([make_tabular_text(999)] * 150, 1000, source="blog"),
        *make_document_rows(
            [make_plain_text(998), make_tabular_text(997)], 2000, source=None
        ),
        *make_document_rows([make_tabular_text(996)], 3000, lang="rare"),
        *[
            {
                "doc_id": None,
                "text": make_plain_text(995),
                "lang": "en",
                "source": "blog",
            }
        ]
        * 2,
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "n_words", "kept", "cohort", "point", "words"
    )

    actual = collect_rows(quality.evaluate_quality(docs_df))

    assert len(actual) == len(rows)
    assert {row["doc_id"] for row in actual if not row["kept"]} == {
        *range(1000, 1150),
        2001,
    }
    assert [row["doc_id"] for row in actual if row["distance"] is None] == [3000]


def test_handles_empty_input(spark):
    assert collect_rows(quality.evaluate_quality(make_documents_df(spark, []))) == []
