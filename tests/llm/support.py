"""Helpers for building small document tables in tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  two  words \n",
    "TWO words",
    "It's they'll 'tis we'VE x'd. Well,then...why?! a.b a ,b 1,000.50",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é ́x K ǅ ½ ² ٣",
    "no  break    em　 \u0085 next        ᠎  \x1c  x  ",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 \U0010ffff \x00 nul",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|><|endoftext|>. <|endoftext",
    "line\r\nline\r\n\r\n\n line\nline",
    "an" * 700 + " " + "=" * 333,
    "the same eight words come round again here " * 3000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random synthetic words. In practice, different seeds share no 5-grams."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_document_rows(
    texts: Iterable[str | None], first_id: int = 0, **columns
) -> list[dict]:
    columns = {"lang": "en", "source": "site", **columns}
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": None if text is None else len(text),
            **columns,
        }
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_documents_df(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def write_documents(directory: Path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), directory / "documents.parquet"
    )
    return str(directory)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})
