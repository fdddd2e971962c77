"""From raw documents to packed training tokens, in five stages.

    python corpus_pipeline.py FOLDER_WITH_DOCUMENTS OUTPUT_FOLDER

Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most part of one stage, and an interrupted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shelfrank.llm import jobs, packing, stages
from shelfrank.llm.tokenization import TokenizerFile
from shelfrank.session import build_session
from shelfrank.sources.formats import read_parquet
from shelfrank.sources.layout import spread
from shelfrank.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents, including those with null or empty text."""
    return stages.drop_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines found in ten or more sources; null and empty texts pass through.

    A document that is entirely boilerplate is dropped if it has under 50 words. A longer one is
    treated as a widely copied article and left for the next stage to deduplicate.
    """
    return stages.strip_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with 5-word shingle similarity >= 0.8, keeping the lowest id."""
    return stages.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]``. No rows are dropped, and null text stays null."""
    return stages.redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids, checksum and position in a 1024-token sequence.

    Every row is packed; null text yields only the end token. ``packing.build_sequences``
    concatenates the chunks into padded sequences.
    """
    tokenizer_file = TokenizerFile.load(jobs.BYTE_TOKENIZER)
    chunks = packing.split_into_pieces(
        docs, tokenizer_file, jobs.WINDOW, jobs.PACKING_END_ID
    )
    packed = packing.assign_pieces(chunks, jobs.WINDOW).withColumn(
        "ids_crc32", crc32("ids")
    )
    meta_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return packed.select(*meta_cols, "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to ``documents.parquet``, store each under its name, and return the last.

    Stages that ``out`` already holds for the same input are reused.
    """
    workspace = Workspace(spark, sf_dir, out)
    docs = read_parquet(spark, workspace.inputs.path_of("documents"))
    version = repr(workspace.version_of("documents"))
    is_current = True
    for name, stage in STAGES:
        checkpoint = workspace.place(name)
        is_current = is_current and checkpoint.finished_note() == version
        if not is_current:
            workspace.store(stage(spark, spread(docs), sf_dir), name)
            checkpoint.mark_finished(version)
        docs = read_parquet(spark, checkpoint.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="folder for the output of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
