import zlib

import numpy as np
import pytest

from shelfrank.llm import jobs, perfect_hash
from shelfrank.llm.arrays import mix64
from shelfrank.llm.token_store import TokenStore, write_store
from tests.llm.support import (
    make_document_rows,
    make_documents_df,
    generate_words,
    with_extra_columns,
)
from tests.support import index_by_key, collect_rows, session_settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 64, 50_000])
def test_hash_function_is_perfect_and_minimal(size):
    hashes = mix64(np.arange(size) * 1024 - 9)
    pilots = perfect_hash.find_pilots(hashes)[perfect_hash.bucket_indices(hashes, size)]
    assert sorted(perfect_hash.slot_indices(hashes, pilots, size)) == list(range(size))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(mix64(np.array([4, 5, 4])))


def test_documents_round_trip_through_index(spark, tmp_path, corpus, word_ids):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = index_by_key(jobs.token_shards(spark, corpus, str(tmp_path)), "doc_id")

    token_stream = []
    for doc_id in sorted(word_ids):
        ids = [*word_ids[doc_id], 1]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        assert list(actual.pop(doc_id).values()) == [
            doc_id,
            len(token_stream),
            len(ids),
            checksum,
        ]
        token_stream += ids
    assert not actual
    shards = sorted((tmp_path / "token_store" / "shards").iterdir())
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == token_stream
    )


def test_key_lookup_handles_edge_case_rows(spark, tmp_path, byte_file):
    texts = {7 * n - 100: " ".join(generate_words(n, n)) for n in range(40)} | {
        2**63 - 1: "last"
    }
    rows = [{"doc_id": doc_id, "text": text or None} for doc_id, text in texts.items()]
    rows += [rows[3], {"doc_id": 2**63 - 1, "text": "later"}, {"text": "no id"}]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "shard", "start", "part"
    )
    store_dir = str(tmp_path / "with space")
    write_store(docs_df, byte_file, store_dir, end_id=70_000, keys_per_part=2)

    store = TokenStore.open(spark, store_dir)
    tokenizer = byte_file.open()

    expected = {
        doc_id: [*tokenizer.encode(text).ids, 70_000] for doc_id, text in texts.items()
    }
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert not any(store.get(doc_id) is not None for doc_id in range(1000, 1300))
    keys = [{"doc_id": doc_id} for doc_id in (-100, 5, 5, None, *range(1000, 1300))]
    fetched = index_by_key(store.fetch(make_documents_df(spark, keys)), "doc_id")
    assert {
        doc_id: np.frombuffer(row["ids"], "<u4").tolist()
        for doc_id, row in fetched.items()
    } == {doc_id: expected[doc_id] for doc_id in (-100, 5)}
    with pytest.raises(FileExistsError):
        write_store(docs_df, byte_file, store_dir, end_id=0)


def test_task_rolls_over_to_new_shard_when_full(spark, tmp_path, byte_file):
    long_text = " internationally" * 300_000
    docs_df = make_documents_df(
        spark, make_document_rows([long_text, long_text, "end"])
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store = write_store(
            docs_df, byte_file, str(tmp_path), end_id=1, shard_tokens=1000
        )
    assert len(list((tmp_path / "shards").iterdir())) == 3
    locations = index_by_key(store.fetch(store.keys(spark)).drop("ids"), "doc_id")
    assert [locations[doc_id]["start"] for doc_id in range(3)] == [0, 300_001, 600_002]


def test_empty_and_incomplete_stores(spark, tmp_path, byte_file):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    store = write_store(
        make_documents_df(spark, []), byte_file, str(tmp_path), end_id=1
    )
    assert store.get(1) is None
    assert collect_rows(store.fetch(make_documents_df(spark, [{"doc_id": 1}]))) == []
