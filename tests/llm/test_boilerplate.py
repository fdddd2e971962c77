from pyspark.sql.functions import explode, lit, sequence, xxhash64

from shelfrank.llm import boilerplate, jobs
from tests.llm import brute_force
from tests.llm.support import make_documents_df, with_extra_columns
from tests.support import assert_same_rows, index_by_key, collect_rows


def test_matches_brute_force_on_sample_corpus(spark, corpus, corpus_rows):
    actual = index_by_key(jobs.cross_site_lines(spark, corpus), "doc_id")
    expected = brute_force.remove_boilerplate_lines(corpus_rows, 10)
    assert [actual[row["doc_id"]]["text"] for row in corpus_rows] == expected
    assert sum(row["n_removed_lines"] for row in actual.values()) > 100


def test_handles_edge_cases_and_column_name_collisions(spark):
    cases = [
        (1, "a", "notice\nown a\n\n  notice \r", "own a\n", 2),
        (2, "b", "notice", "", 1),
        (2, "", "two sites\nnotice", "two sites", 1),
        (None, None, "two sites\nnotice\nend", "two sites\nend", 1),
        (4, "a", None, None, 0),
        (5, "b", "", "", 0),
        (6, "c", "notice\n" * 50_000 + "tail", "tail", 50_000),
        *[(7, "a", "two sites\n\nmenu of a", "two sites\n\nmenu of a", 0)] * 5,
    ]
    rows = [
        {"doc_id": doc_id, "source": site, "text": text}
        for doc_id, site, text, *_ in cases
    ]
    extra_columns = ("key", "row", "line", "site", "positions", "_route", "a.b")
    input_df = with_extra_columns(
        make_documents_df(spark, rows).drop("lang", "n_chars"),
        *extra_columns,
        "n_removed_lines",
    )

    actual = collect_rows(boilerplate.remove_boilerplate(input_df, min_sites=3))

    passthrough_values = dict(zip(extra_columns, extra_columns))
    assert_same_rows(
        actual,
        [
            {
                "doc_id": doc_id,
                "source": site,
                "text": text,
                "n_removed_lines": num_removed,
                **passthrough_values,
            }
            for doc_id, site, _, text, num_removed in cases
        ],
    )
    assert collect_rows(boilerplate.remove_boilerplate(input_df.limit(0))) == []


def test_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [*range(280, 320), 10, 100, 2000]
    lines_df = spark.range(1).select(explode(lit(site_counts)).alias("line_hash"))
    sites_df = lines_df.select(
        "*", explode(sequence(lit(1), "line_hash")).alias("site")
    )
    sites_df = sites_df.withColumn("site", xxhash64("line_hash", "site"))

    duplicated_df = sites_df.union(sites_df).repartition(7)
    actual = index_by_key(
        boilerplate.find_boilerplate_lines(duplicated_df, 300, sketch_bits=8),
        "line_hash",
    )

    assert actual.keys() == {count for count in site_counts if count >= 300}
    assert not actual.pop(2000)["is_exact"]
    assert all(
        row["is_exact"] and row["n_sites"] == count for count, row in actual.items()
    )
