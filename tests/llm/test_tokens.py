import hashlib
import json
import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays, bpe, jobs
from shelfrank.llm.token_counts import count_tokens
from shelfrank.llm.tokenization import TextEncoder, TokenizerFile, library_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    with_extra_columns,
)
from tests.support import index_by_key, collect_rows, read_parquet_rows

FRAGMENTS = [
    *" \t\n\r  \u0085\x1c.,'!<|>aZ9éΣİ́日😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text(max_size=40) | st.lists(
    st.sampled_from(FRAGMENTS), max_size=25
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def override_settings(tokenizer_file: TokenizerFile, **overrides) -> TokenizerFile:
    return TokenizerFile(json.dumps(tokenizer_file.settings | overrides))


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    return arrays.list_column(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


@pytest.mark.parametrize("method", [library_encoder, bpe.RankArrayEncoder])
@pytest.mark.parametrize("name", ["word_file", "byte_file"])
def test_per_word_encoding_matches_full_text_encoding(request, name, method):
    tokenizer_file = request.getfixturevalue(name)
    tokenizer = tokenizer_file.open()
    encoder = TextEncoder(tokenizer_file, method)
    assert tokenizer_file.is_word_local

    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    rng = random.Random(0)
    lengths = range(bpe.SHORT_WORD_BYTES - 3, bpe.SHORT_WORD_BYTES + 4)
    assert_encodings_match(
        [*EDGE_CASE_TEXTS, "".join(rng.choices(string.ascii_lowercase, k=20_000))]
    )
    assert_encodings_match(
        [
            *("a" * n for n in lengths),
            *("".join(rng.choices("ethan", k=n)) for n in lengths),
        ]
    )
    settings(max_examples=200, deadline=None)(
        given(st.lists(TEXT_STRATEGY, max_size=6))(assert_encodings_match)
    )()


def test_cross_word_tokenizer_falls_back_to_full_text_encoding(byte_file):
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer_file = override_settings(byte_file, normalizer=cross_word_normalizer)
    assert not tokenizer_file.is_word_local
    assert encode_texts(TextEncoder(tokenizer_file), ["a b", None]) == [
        tokenizer_file.open().encode("c").ids,
        [],
    ]


@pytest.mark.parametrize("name", ["word_file", "byte_file"])
def test_decoding_matches_reference_tokenizer_for_arbitrary_ids(request, name):
    tokenizer_file = request.getfixturevalue(name)
    tokenizer = tokenizer_file.open()
    decoder = bpe.Decoder(tokenizer_file.definition)
    rng = np.random.default_rng(0)
    vocab_size = tokenizer.get_vocab_size()
    id_lists = [[], [vocab_size - 1, vocab_size + 5, 7], list(range(vocab_size))]
    id_lists += rng.integers(0, 300, (300, 6)).tolist()
    decoded = decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert decoder(pa.array([None, [None, -1]], pa.list_(pa.int32()))).to_pylist() == [
        "",
        "",
    ]


def test_round_trip_digests(spark, corpus, word_file, word_ids):
    tokenizer = word_file.open()
    assert index_by_key(jobs.bpe_round_trip(spark, corpus), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        }
        for doc_id, ids in word_ids.items()
    }


def test_byte_level_round_trip_preserves_text_rows_and_columns(spark, byte_file):
    rows = make_document_rows(EDGE_CASE_TEXTS) * 2 + [{"text": "no id"}]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "ids", "decoded", "note"
    )
    actual = collect_rows(bpe.decode(bpe.encode(docs_df, byte_file), byte_file))
    assert [row["decoded"] for row in actual] == [row["text"] or "" for row in rows]
    assert {row["note"] for row in actual} == {"note"}
    assert (
        collect_rows(
            bpe.decode(bpe.encode(make_documents_df(spark, []), byte_file), byte_file)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizers(spark, byte_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, []),
            override_settings(byte_file, pre_tokenizer={"type": "Whitespace"}),
        )


def test_token_counts_match_reference_tokenizer(spark, corpus, corpus_texts, word_ids):
    assert index_by_key(jobs.token_counts(spark, corpus), "doc_id") == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(corpus_texts[doc_id].encode()),
            "n_tokens": len(ids),
            "over_limit": len(ids) > 2048,
            "was_cached": False,
        }
        for doc_id, ids in word_ids.items()
    }


def test_cache_appends_only_distinct_misses(spark, tmp_path, word_file, byte_file):
    def count_with_cache(texts, tokenizer_file=word_file):
        docs_df = with_extra_columns(
            make_documents_df(spark, make_document_rows(texts)),
            "digest",
            "n_tokens",
            "content",
        )
        counts = index_by_key(
            count_tokens(docs_df, tokenizer_file, str(tmp_path)), "doc_id"
        )
        return [
            (counts[doc_id]["n_tokens"], counts[doc_id]["was_cached"])
            for doc_id in range(len(texts))
        ]

    assert count_with_cache([]) == []
    assert count_with_cache(["a b", "a b", " a \n b", None]) == [(2, False)] * 3 + [
        (0, False)
    ]
    assert len(read_parquet_rows(tmp_path)) == 2
    assert count_with_cache(["a\tb", "", "a b c"]) == [(2, True), (0, True), (3, False)]
    assert len(read_parquet_rows(tmp_path)) == 3

    cache_files = sorted(tmp_path.rglob("*"))
    assert count_with_cache(["a b c"]) == [(3, True)]
    assert sorted(tmp_path.rglob("*")) == cache_files

    assert count_with_cache(["a b", "a  b"], byte_file) == [(2, False), (3, False)]
    assert len(os.listdir(tmp_path)) == 2


def test_counts_all_rows_with_null_or_duplicate_ids(spark, tmp_path, word_file):
    rows = [
        {"doc_id": 1, "text": "a"},
        {"doc_id": 1, "text": "a b"},
        {"text": "a b c"},
    ] * 2
    counts = collect_rows(
        count_tokens(make_documents_df(spark, rows), word_file, str(tmp_path))
    )
    assert sorted(row["n_tokens"] for row in counts) == [1, 1, 2, 2, 3, 3]
