"""Read and write search indexes along with their encoder metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.encoders import Encoder
from shelfrank.operators import catalog
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet, write_parquet
from shelfrank.sources.incremental import BatchTable, FeedTable
from shelfrank.sources.schemas import SchemaError

ENCODER_METADATA_FILE = "_ENCODER"

_INDEX_SCHEMA = "parent_asin string, title string, embedding array<double>"


def write_index(index: DataFrame, encoder: Encoder, path: str) -> DataFrame:
    """Overwrite a Parquet index and read it back. The encoder file is the completion marker."""
    stored_df = write_parquet(index, path)
    Location(index.sparkSession, path).mark_finished(
        repr(encoder), ENCODER_METADATA_FILE
    )
    return stored_df


def load_index(spark: SparkSession, path: str, encoder: Encoder) -> DataFrame:
    """Load the current rows of a Parquet, incremental or streaming index built with ``encoder``.

    Indexes built with another encoder are rejected because their embeddings are not comparable.
    """
    index_dir = Location(spark, path).require()
    stored_encoder = index_dir.finished_note(ENCODER_METADATA_FILE)
    if not stored_encoder:
        raise FileNotFoundError(f"No complete index in {index_dir.path}")
    if stored_encoder != repr(encoder):
        raise SchemaError(
            f"The index in {index_dir.path} was made by {stored_encoder}, not {encoder!r}"
        )
    feed_table = FeedTable(index_dir)
    batch_table = BatchTable(index_dir, catalog.latest_changes)
    if feed_table.exists():
        index_df = feed_table.read()
    elif batch_table.exists():
        index_df = catalog.drop_deletions(batch_table.read())
    else:
        index_df = read_parquet(spark, index_dir.path, _INDEX_SCHEMA)
    return index_df.select("parent_asin", "title", "embedding")
