from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    make_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import index_by_key, collect_rows, read_parquet_rows


@pytest.fixture(scope="module")
def run_folder(spark, tmp_path_factory, corpus):
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, corpus, str(output_dir))
    return output_dir


def read_texts_by_id(stage_dir) -> dict[int, str]:
    rows = read_parquet_rows(stage_dir)
    assert all(
        list(row) == DOCUMENTS_SCHEMA.names and row["n_chars"] == len(row["text"])
        for row in rows
    )
    return {row["doc_id"]: row["text"] for row in rows}


def test_each_stage_consumes_previous_stage_output(run_folder, corpus_texts, byte_file):
    filtered = read_texts_by_id(run_folder / "quality_rules")
    assert filtered.items() < corpus_texts.items() and len(filtered) > 0.75 * len(
        corpus_texts
    )
    assert not any(
        brute_force.compute_text_statistics(text)["base_failed"]
        for text in filtered.values()
    )

    stripped = read_texts_by_id(run_folder / "line_dedup")
    expected = brute_force.remove_boilerplate_lines(
        read_parquet_rows(run_folder / "quality_rules"), 10
    )
    articles = {
        doc_id: text
        for doc_id, text in filtered.items()
        if len(brute_force.split_words(text)) >= 50
    }
    assert stripped == articles | {
        doc_id: text for doc_id, text in zip(filtered, expected) if text.strip()
    }

    deduplicated = read_texts_by_id(run_folder / "near_dedup")
    groups = brute_force.near_duplicate_groups(stripped, 80)
    assert deduplicated == {
        doc_id: text for doc_id, text in stripped.items() if groups[doc_id]["kept"]
    }

    redacted = read_texts_by_id(run_folder / "secret_scan")
    changed_ids = [
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    ]
    assert changed_ids and all("[SECRET]" in redacted[doc_id] for doc_id in changed_ids)

    ids_by_doc = defaultdict(list)
    for piece in sorted(
        read_parquet_rows(run_folder / "packing"), key=lambda piece: piece["start"]
    ):
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = byte_file.open()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == redacted


def test_interrupted_run_resumes_after_last_completed_stage(spark, run_folder, corpus):
    def list_part_files(stage):
        return sorted((run_folder / stage).glob("part-*"))

    files_before = {
        stage: list_part_files(stage) for stage, _ in corpus_pipeline.STAGES
    }
    (run_folder / "secret_scan" / "_FINISHED").unlink()
    corpus_pipeline.run(spark, corpus, str(run_folder))
    rerun_stages = [
        stage for stage in files_before if list_part_files(stage) != files_before[stage]
    ]
    assert rerun_stages == ["secret_scan", "packing"]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, {2: 2, 3: 1, 4: 1, None: 1}),
        (corpus_pipeline.remove_shared_lines, {0: 1, 1: 1, 2: 2, 3: 1, 4: 1, None: 1}),
        (corpus_pipeline.remove_near_duplicates, {0: 1, 1: 1, 2: 1, 4: 1, None: 1}),
        (corpus_pipeline.redact_secrets, {0: 1, 1: 1, 2: 2, 3: 1, 4: 1, None: 1}),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, stage, kept):
    text = " ".join(generate_words(1, 50))
    long_text = " ".join(generate_words(2, 100_000))
    rows = make_document_rows([None, "", text, text, long_text], lang=None, source=None)
    extra_columns = (
        "kept",
        "rows",
        "row",
        "rest",
        "key",
        "spans",
        "n_removed_lines",
        "a.b",
    )
    docs_df = with_extra_columns(
        make_documents_df(spark, [*rows, rows[2], {"text": text}]), *extra_columns
    )

    result_df = stage(spark, docs_df, "")

    assert result_df.columns == docs_df.columns
    result_rows = collect_rows(result_df)
    assert all(row[name] == name for row in result_rows for name in extra_columns)
    assert {
        doc_id: sum(row["doc_id"] == doc_id for row in result_rows) for doc_id in kept
    } == kept
    assert len(result_rows) == sum(kept.values())


def test_quality_filter_keeps_only_valid_rows_among_duplicate_ids(spark):
    valid_text = " ".join(generate_words(1, 50))
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id in (1, None)
        for text in (valid_text, "junk", None)
    ]
    actual = collect_rows(
        corpus_pipeline.filter_quality(spark, make_documents_df(spark, rows), "")
    )
    assert len(actual) == 2 and {row["doc_id"]: row["text"] for row in actual} == {
        1: valid_text,
        None: valid_text,
    }


def test_keeps_one_copy_of_article_duplicated_across_all_sources(spark):
    article = " ".join(generate_words(1, 50))
    boilerplate = " ".join(generate_words(2, 49))
    rows = [
        row
        for i in range(10)
        for row in make_document_rows(
            [article, boilerplate, f"own {i}\n{boilerplate}"], 3 * i, source=str(i)
        )
    ]
    stripped_df = corpus_pipeline.remove_shared_lines(
        spark, make_documents_df(spark, rows), ""
    )
    actual = collect_rows(
        corpus_pipeline.remove_near_duplicates(spark, stripped_df, "")
    )
    expected = {0: article} | {3 * i + 2: f"own {i}" for i in range(10)}
    assert {row["doc_id"]: row["text"] for row in actual} == expected


def test_packing_stage_handles_edge_case_rows(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [{"doc_id": 1}, {"text": ""}]), "ids", "offset"
    )
    pieces = index_by_key(corpus_pipeline.pack(spark, docs_df, ""), "offset")
    assert [
        (pieces[offset]["doc_id"], pieces[offset]["length"]) for offset in (0, 1)
    ] == [(None, 1), (1, 1)]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input(spark, stage):
    assert collect_rows(stage(spark, make_documents_df(spark, []), "")) == []
