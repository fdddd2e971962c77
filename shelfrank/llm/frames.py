"""Shared Spark helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, transform

from shelfrank.llm.arrays import batch_slices
from shelfrank.operators.skew import broadcast_if_small
from shelfrank.session import new_checkpoint_path
from shelfrank.sources.formats import write_parquet

# A word is a sequence of characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint directory and read it back.

    Unlike a checkpoint, the result has size statistics. Spark therefore broadcasts it if and only
    if it is small, which avoids shuffling the documents it is joined to.
    """
    return write_parquet(df, new_checkpoint_path(df.sparkSession))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric lookup table, and broadcast it if it fits in one block."""
    lookup = stored(df)
    return broadcast_if_small(lookup, lookup.count())


def cache_per_worker[A, T](
    spark: SparkSession, factory: Callable[[A], T], argument: A
) -> Callable[[], T]:
    """Broadcast a small, plain ``argument`` and return a lazy getter for ``factory(argument)``.

    Python workers retain broadcast values between tasks, so the result is built once per worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"argument": argument})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["argument"])
        return state["built"]

    return get_or_create


def map_column(
    function: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``function`` to a column of strings or id lists in batches of a few megabytes."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in batch_slices(batch):
                yield function(batch[row_slice])

    # Mark this expensive UDF nondeterministic so the optimizer does not copy it into later filters.
    return arrow_udf(apply, return_type).asNondeterministic()(column)
