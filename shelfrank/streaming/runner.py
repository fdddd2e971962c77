"""Stream incoming files into output tables in micro-batches.

Each micro-batch is processed independently and stored under its batch ID, and the stored batches
are merged by key. As a result, no state is kept in memory between batches, late data is never
dropped, and replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import run_concurrently
from shelfrank.sources.files import Location, literal_path
from shelfrank.sources.incremental import BatchTable
from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and trigger interval. No interval means ``availableNow``."""

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class Output:
    """An output table maintained by a streaming query.

    ``of_batch`` transforms an input micro-batch into output rows, and ``merge`` combines rows
    across batches. ``schema`` is required only if ``of_batch`` cannot be applied to a stream.
    """

    name: str
    of_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch
    merge: Callable[[DataFrame], DataFrame] | None = None
    schema: str | None = None

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table's current state from ``output_dir``, even while the job is running."""
        return BatchTable(
            Location(spark, output_dir) / self.name, self.merge, self.schema
        ).read()


def _read_input_stream(workspace: Workspace, table_name: str, pace: Pace) -> DataFrame:
    source = Location(workspace.spark, workspace.inputs.path_of(table_name)).require()
    pattern = literal_path(source.path)
    if not source.is_folder():
        # The file source only accepts directories and globs, so wrap the file name in a brace glob.
        pattern = f"{literal_path(source.parent.path)}/{{{literal_path(source.name)}}}"
    reader = workspace.spark.readStream.schema(SCHEMAS[table_name].struct())
    # The default maxFileAge skips files modified more than a week before the newest file.
    reader = reader.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(pattern)


def run_stream(
    workspace: Workspace,
    table_name: str,
    pace: Pace,
    main_output: Output,
    *side_outputs: Output,
) -> DataFrame:
    """Stream an input table to all outputs and return the main table when the query terminates."""
    stream_df = _read_input_stream(workspace, table_name, pace)
    sinks = {
        output: BatchTable(
            workspace.place(output.name),
            output.merge,
            output.schema or output.of_batch(stream_df).schema,
        )
        for output in (main_output, *side_outputs)
    }
    checkpoint = workspace.place(f"{main_output.name}_checkpoint")
    if sinks[main_output].next_batch() and not checkpoint.exists():
        # Without the checkpoint, batch IDs would restart and new rows would be skipped as replays.
        raise FileNotFoundError(
            f"{main_output.name} cannot be continued without {checkpoint.path}"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_tasks = [
            partial(sink.add, batch_id, partial(output.of_batch, batch))
            for output, sink in sinks.items()
        ]
        run_concurrently(batch.sparkSession, *write_tasks)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sinks[main_output].read()
