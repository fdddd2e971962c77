import pytest

from shelfrank.llm import jobs
from shelfrank.llm.tokenization import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, make_document_rows, write_documents
from tests.support import read_table, collect_rows


@pytest.fixture(scope="session")
def word_file() -> TokenizerFile:
    return TokenizerFile.load(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_file() -> TokenizerFile:
    return TokenizerFile.load(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def corpus_rows(shop) -> list[dict]:
    """Return the sample documents followed by edge cases with null language and source."""
    edge_case_rows = make_document_rows(
        EDGE_CASE_TEXTS, first_id=10**12, lang=None, source=None
    )
    return collect_rows(read_table(shop, "documents")) + edge_case_rows


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, corpus_rows) -> str:
    return write_documents(tmp_path_factory.mktemp("corpus"), corpus_rows)


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in corpus_rows}


@pytest.fixture(scope="session")
def word_ids(word_file, corpus_texts) -> dict[int, list[int]]:
    """Return reference token IDs for each full document, encoded directly with ``tokenizers``."""
    encodings = word_file.open().encode_batch(
        list(corpus_texts.values()), add_special_tokens=False
    )
    return {
        doc_id: encoding.ids
        for doc_id, encoding in zip(corpus_texts, encodings, strict=True)
    }
