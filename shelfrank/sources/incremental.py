"""Incrementally updated Parquet tables whose write cost scales with the batch size.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfrank.operators import catalog, feedback
from shelfrank.sources.files import Location, literal_path
from shelfrank.sources.formats import read_parquet, write_parquet

_SEGMENT_PATTERN = re.compile(r"batches-(\d+)-(\d+)")

# Compaction rewrites the whole table, so defer it until it costs at most this many rows per change.
_COMPACTION_ROWS_PER_CHANGE = 10

_MONTHLY_SUMS_SCHEMA = (
    "parent_asin string, rating_sum double, review_count long, total_helpful_votes long, "
    "verified_count long, new_reviews long, load_month date"
)


class BatchTable:
    """A merge-on-read table that writes each batch to its own segment directory.

    ``merge`` reduces rows to one per key and must be associative and commutative; without it,
    batches are appended. A batch is committed once its directory is marked finished, and is skipped
    if replayed. Every ``fan_in`` segments of equal span are compacted into one, so reads scan only
    a few. Committed segments are never modified or deleted, since readers may be using them.
    """

    def __init__(
        self,
        place: Location,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        schema: StructType | str | None = None,
        fan_in: int = 8,
    ) -> None:
        self._place = place
        self._merge = merge
        self._schema = schema
        self._fan_in = fan_in

    def exists(self) -> bool:
        """Return whether any segment exists, committed or not."""
        return bool(self._listed())

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for an empty table."""
        return max((segment.stop for segment in self._current()), default=0)

    def add(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> None:
        """Write a batch and compact as needed. ``build_batch`` must return already merged rows."""
        if batch_id < self.next_batch():
            return
        self._write(range(batch_id, batch_id + 1), build_batch())
        while True:
            latest_segments = self._current()[-self._fan_in :]
            if len(latest_segments) < self._fan_in or len(latest_segments[0]) > len(
                latest_segments[-1]
            ):
                return
            self._write(
                range(latest_segments[0].start, latest_segments[-1].stop),
                self._combined(latest_segments),
            )

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch."""
        self.add(self.next_batch(), lambda: df)

    def read(self, since: int = 0) -> DataFrame:
        """Read and merge the segments that contain batch ``since`` or a later one."""
        segments = [segment for segment in self._current() if segment.stop > since]
        if segments:
            return self._combined(segments)
        if self._schema is None:
            raise FileNotFoundError(f"No finished batch in {self._place.path}")
        return self._place.spark.createDataFrame([], self._schema)

    def superseded(self) -> list[str]:
        """Return the segment paths superseded by compaction; a retention job may delete them."""
        active_segments = self._current()
        return [
            self._folder(segment).path
            for segment in self._listed()
            if any(
                segment != active and segment[0] in active and segment[-1] in active
                for active in active_segments
            )
        ]

    def _listed(self) -> list[range]:
        matches = filter(None, map(_SEGMENT_PATTERN.fullmatch, self._place.children()))
        segments = (range(int(match[1]), int(match[2]) + 1) for match in matches)
        return sorted(segments, key=lambda segment: (segment.start, -segment.stop))

    def _current(self) -> list[range]:
        """Return the widest committed segments, which together cover each batch exactly once."""
        active_segments: list[range] = []
        for segment in self._listed():
            is_covered = active_segments and segment.start < active_segments[-1].stop
            if not is_covered and self._folder(segment).is_finished():
                active_segments.append(segment)
        return active_segments

    def _folder(self, segment: range) -> Location:
        return self._place / f"batches-{segment[0]:010d}-{segment[-1]:010d}"

    def _write(self, segment: range, df: DataFrame) -> None:
        segment_dir = self._folder(segment)
        self._schema = write_parquet(df, segment_dir.path).schema
        segment_dir.mark_finished()

    def _combined(self, segments: list[range]) -> DataFrame:
        reader = self._place.spark.read
        reader = reader.schema(self._schema) if self._schema else reader
        df = reader.parquet(*(literal_path(self._folder(s).path) for s in segments))
        return self._merge(df) if self._merge and len(segments) > 1 else df


class FeedTable:
    """A table with one row per product, stored as a snapshot plus the latest changes from a feed.

    Accumulated changes are compacted into a new table version, so reads join only recent changes.
    Earlier versions remain in ``folded``; a retention job may delete all but the latest.
    """

    def __init__(self, place: Location, fan_in: int = 8) -> None:
        self._snapshot = place / "snapshot"
        self._folded = place / "folded"
        self._changes = BatchTable(
            place / "changes", catalog.latest_changes, fan_in=fan_in
        )
        self._fan_in = fan_in

    def exists(self) -> bool:
        """Return whether a snapshot exists, committed or not."""
        return self._snapshot.exists()

    def snapshot(self) -> DataFrame:
        """Read the initial snapshot."""
        if not self._snapshot.is_finished():
            raise FileNotFoundError(f"No finished snapshot in {self._snapshot.path}")
        return read_parquet(self._snapshot.spark, self._snapshot.path)

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the initial snapshot, unless one is already committed."""
        if not self._snapshot.is_finished():
            write_parquet(snapshot, self._snapshot.path)
            self._snapshot.mark_finished()

    def unapplied(self, changes: DataFrame) -> DataFrame:
        """Drop replayed changes and those older than the product's latest applied change."""
        if not self._changes.next_batch():
            return changes
        return catalog.filter_newer_changes(changes, self._changes.read())

    def apply(self, changes: DataFrame) -> None:
        """Atomically apply ``unapplied`` changes, with at most one change per product."""
        self._changes.append(changes)

    def fold(self) -> None:
        """Compact the table into a new version if enough batches and changes have accumulated."""
        (compacted_batches, base_df), total_batches = (
            self._latest_copy(),
            self._changes.next_batch(),
        )
        if total_batches - compacted_batches < self._fan_in:
            return
        recent_changes = self._changes.read(since=compacted_batches)
        if recent_changes.count() * _COMPACTION_ROWS_PER_CHANGE >= base_df.count():
            version_dir = self._folded / f"{total_batches:010d}"
            write_parquet(
                catalog.apply_changes(base_df, recent_changes), version_dir.path
            )
            version_dir.mark_finished()

    def read(self) -> DataFrame:
        """Return the current rows, each with its ``action`` relative to the snapshot."""
        compacted_batches, df = self._latest_copy()
        if compacted_batches < self._changes.next_batch():
            df = catalog.apply_changes(df, self._changes.read(since=compacted_batches))
        return df.filter("action != 'deleted'")

    def _latest_copy(self) -> tuple[int, DataFrame]:
        """Return the compacted batch count and the rows of the latest committed version."""
        for name in sorted(filter(str.isdigit, self._folded.children()), reverse=True):
            if (version_dir := self._folded / name).is_finished():
                return int(name), read_parquet(version_dir.spark, version_dir.path)
        return 0, self.snapshot().withColumn("action", lit("kept"))


class MonthlySums:
    """Running review totals per product, partitioned by load month."""

    def __init__(self, place: Location) -> None:
        self._place = place

    def open_month(self) -> datetime.date | None:
        """Return the month that the next load starts from; all earlier months are final."""
        note = self._place.finished_note()
        return datetime.date.fromisoformat(note) if note else None

    def load(self, reviews: DataFrame, next_open_month: datetime.date) -> None:
        """Overwrite the partitions for the months in ``reviews``, skipping finalized months.

        Months before the first loaded month contribute their stored totals instead of raw reviews.
        """
        open_month, prior_sums = self.open_month(), None
        if open_month is not None:
            reviews = reviews.filter(feedback.received_since(open_month))
            first_load_month = reviews.agg(F.min(feedback.load_month())).first()[0]
            prior_sums = self.read().filter(
                col("load_month") < (first_load_month or open_month)
            )
        writer = (
            feedback.compute_running_sums(reviews, prior_sums)
            .hint("rebalance", "load_month")
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
        writer.partitionBy("load_month").parquet(self._place.path)
        self._place.mark_finished(
            max(next_open_month, open_month or next_open_month).isoformat()
        )

    def read(self) -> DataFrame:
        if not self._place.exists():
            return self._place.spark.createDataFrame([], _MONTHLY_SUMS_SCHEMA)
        return read_parquet(self._place.spark, self._place.path, _MONTHLY_SUMS_SCHEMA)
