"""Compare two tables block by block without materializing their cross product as rows.

A *kernel* receives one bounded Arrow block from each table and returns a reduced result, such as
top matches or counts. Rows are hash-partitioned into blocks by their first column, which must be
unique, so duplicate vectors or texts cannot skew block sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.session import materialize, run_concurrently

CELL = "_cell"

_MAX_TASKS = 100_000
_TILES_PER_TASK = 8
_MIN_LEFT_ROWS = 250
_RESULT_BATCH_ROWS = 50_000
_GRID_SCHEMA = pa.schema(
    dict.fromkeys([CELL, "_first", "_height", "_width"], pa.int64())
)


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has at most ``limit`` rows, scanning only as much as needed."""
    return df.offset(limit).isEmpty()


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= block_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_blocks(
    df: DataFrame, block_id: Column, num_blocks: int, output_col: str
) -> DataFrame:
    """Serialize each block to a single Arrow IPC stream value in its own partition."""

    def serialize(table):
        table = table.drop_columns("_block")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return pa.table({output_col: pa.array([sink.getvalue().to_pybytes()])})

    partitioned = df.withColumn("_block", block_id.cast("int")).repartitionById(
        num_blocks, "_block"
    )
    return materialize(
        partitioned.groupBy("_block").applyInArrow(serialize, f"{output_col} binary")
    )


class TileLayout(NamedTuple):
    """The side to broadcast, if any, and the number of blocks to shuffle each side into.

    A side without a block count is not shuffled and is processed in its existing partitions.
    """

    broadcast: Literal["left", "right"] | None = None
    left_blocks: int | None = None
    right_blocks: int | None = None


@dataclass(frozen=True)
class TiledComparison:
    """A blockwise comparison defined by a kernel, its output schema and a block size per side.

    The kernel returns its output columns or yields them in chunks. If ``right_rows_per_left`` is
    set, the right side is processed in smaller blocks when only a few left rows are broadcast.
    """

    kernel: Callable[
        [pa.Table, pa.Table], Mapping[str, object] | Iterator[Mapping[str, object]]
    ]
    schema: StructType
    left_rows: int
    right_rows: int
    right_rows_per_left: int | None = None

    def choose_layout(self, left: DataFrame, right: DataFrame) -> TileLayout:
        """Choose a broadcast or grid layout by row count. A broadcast side must fit in one block."""
        cores = _default_parallelism(left)
        left_count, right_fits = run_concurrently(
            left.sparkSession,
            left.count,
            lambda: has_at_most_rows(right, self.right_rows),
        )
        if left_count <= min(_MIN_LEFT_ROWS, self.left_rows):
            return TileLayout("left")
        if right_fits:
            left_blocks = self.grid(left_count, 0, cores).left_blocks
            return TileLayout("right", left_blocks if left_blocks <= cores else None)
        right_count = right.count()
        if left_count <= self.left_rows and right_count >= cores * self.right_rows:
            return TileLayout("left")
        return self.grid(left_count, right_count, cores)

    def grid(self, left_count: int, right_count: int, cores: int = 1) -> TileLayout:
        """Return a grid with bounded block sizes, adding left blocks if cores would be idle."""
        right_blocks = max(1, ceil(right_count / self.right_rows))
        min_left_blocks = min(cores // right_blocks, ceil(left_count / _MIN_LEFT_ROWS))
        return TileLayout(
            None,
            max(1, ceil(left_count / self.left_rows), min_left_blocks),
            right_blocks,
        )

    def run(
        self, left: DataFrame, right: DataFrame, layout: TileLayout | None = None
    ) -> DataFrame:
        """Compare every left row with every right row exactly once."""
        broadcast_side, height, width = layout or self.choose_layout(left, right)
        compare = self._typed_kernel()
        if broadcast_side == "left":
            left_block = left.limit(self.left_rows + 1).toArrow()
            if left_block.num_rows > self.left_rows:
                raise ValueError(f"Cannot broadcast more than {self.left_rows} rows")
            target_rows = (
                self.right_rows_per_left or self.right_rows
            ) * left_block.num_rows
            block_rows = min(self.right_rows, target_rows)
            return self._scan(
                right, block_rows, left_block, lambda rhs, lhs: compare(lhs, rhs)
            )
        if broadcast_side == "right":
            streamed = left.repartition(height) if height else left
            return self._scan(streamed, self.left_rows, right.toArrow(), compare)
        grid = {"_first": lit(0), "_height": lit(height), "_width": lit(width)}
        return self._on_tiles(
            left, right, lambda df: df.withColumns(grid), height * width
        )

    def within_cells(
        self,
        left: DataFrame,
        right: DataFrame,
        cell_counts: Mapping[int, tuple[int, int]],
    ) -> DataFrame:
        """Compare only rows in the same ``CELL``, splitting large cells into a grid of tiles.

        ``cell_counts`` maps each cell to its left and right row counts. Right rows in a cell with
        no left rows are not shuffled.
        """
        grids, num_tiles = [], 0
        for cell, (left_count, right_count) in cell_counts.items():
            if left_count:
                _, height, width = self.grid(left_count, right_count)
                grids.append(
                    {
                        CELL: cell,
                        "_first": num_tiles,
                        "_height": height,
                        "_width": width,
                    }
                )
                num_tiles += height * width
        grid_lookup = left.sparkSession.createDataFrame(
            pa.Table.from_pylist(grids, _GRID_SCHEMA)
        )
        return self._on_tiles(
            left, right, lambda df: df.join(F.broadcast(grid_lookup), CELL), num_tiles
        )

    def across_cells(
        self,
        left: DataFrame,
        right: DataFrame,
        left_count: int,
        right_counts: Sequence[int],
    ) -> DataFrame:
        """Compare every left row with every right ``CELL``, shuffling each row only once.

        A grid layout replicates a block for each of its tiles. Here blocks are materialized once,
        and each task reads the two it compares. Large cells are split into multiple blocks.
        """
        height = self.grid(left_count, 0).left_blocks
        widths = [ceil(count / self.right_rows) for count in right_counts]
        offset, width = (
            lit(values)[col(CELL)] for values in ([0, *accumulate(widths)], widths)
        )
        left_block_id = pmod(xxhash64(left.columns[0]), lit(height))
        right_block_id = offset + pmod(xxhash64(right.columns[0]), width)
        left_blocks, right_blocks = run_concurrently(
            left.sparkSession,
            lambda: _serialize_blocks(left, left_block_id, height, "left"),
            lambda: _serialize_blocks(
                right, right_block_id, max(1, sum(widths)), "right"
            ),
        )
        compare = self._typed_kernel()

        def deserialize_and_compare(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in zip(batch["left"], batch["right"]):
                    readers = (pa.ipc.open_stream(block.as_buffer()) for block in tile)
                    yield from compare(*(reader.read_all() for reader in readers))

        tiles = left_blocks.hint("shuffle_replicate_nl").crossJoin(right_blocks)
        return tiles.mapInArrow(deserialize_and_compare, self.schema)

    def _scan(
        self,
        df: DataFrame,
        block_rows: int,
        broadcast_table: pa.Table,
        compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        broadcast_var = df.sparkSession.sparkContext.broadcast(broadcast_table)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches, block_rows):
                yield from compare(block, broadcast_var.value)

        return df.mapInArrow(scan_partition, self.schema)

    def _on_tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        with_grid: Callable[[DataFrame], DataFrame],
        num_tiles: int,
    ) -> DataFrame:
        # Tiles are small but slow to process, so assign them round-robin and never coalesce by size.
        num_tasks = min(
            num_tiles or 1,
            max(_default_parallelism(left), num_tiles // _TILES_PER_TASK),
            _MAX_TASKS,
        )

        def group_by_tile(
            df: DataFrame, grid_row: Column, grid_col: Column
        ) -> GroupedData:
            with_coords = (
                with_grid(df)
                .withColumn("_row", grid_row)
                .withColumn("_column", grid_col)
            )
            tile_id = (
                col("_first")
                + col("_row").cast("long") * col("_width")
                + col("_column")
            )
            task_id = (tile_id % num_tasks).cast("int")
            return (
                with_coords.select(
                    *df.columns, task_id.alias("_task"), tile_id.alias("_tile")
                )
                .repartitionById(num_tasks, "_task")
                .groupBy("_task", "_tile")
            )

        def hash_to_block(df: DataFrame, num_blocks_col: str) -> Column:
            return pmod(xxhash64(df.columns[0]), num_blocks_col)

        def explode_block_ids(num_blocks_col: str) -> Column:
            return explode(sequence(lit(0), col(num_blocks_col) - 1))

        compare = self._typed_kernel()
        schema = to_arrow_schema(self.schema)

        def compare_tile(left_block, right_block):
            return pa.Table.from_batches(compare(left_block, right_block), schema)

        left_tiles = group_by_tile(
            left, hash_to_block(left, "_height"), explode_block_ids("_width")
        )
        right_tiles = group_by_tile(
            right, explode_block_ids("_height"), hash_to_block(right, "_width")
        )
        return left_tiles.cogroup(right_tiles).applyInArrow(compare_tile, self.schema)

    def _typed_kernel(self) -> Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]:
        kernel = self.kernel
        schema = to_arrow_schema(self.schema)

        def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
            result = kernel(left, right) if left.num_rows else iter(())
            for chunk in result if isinstance(result, Iterator) else [result]:
                table = pa.table(chunk).select(schema.names).cast(schema)
                yield from table.to_batches(_RESULT_BATCH_ROWS)

        return compare
