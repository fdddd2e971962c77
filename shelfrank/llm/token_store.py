"""Token ids in raw binary shards, with an index that locates any document in three reads.

A store is a directory with the following layout. All numbers are little-endian.

``shards/N.ids``
    Concatenated token ids, 16-bit if the vocabulary fits and 32-bit otherwise. In file name order,
    the shards hold the documents by ascending ``doc_id``; no document spans two shards.
``index/P.mph``
    For the keys that hash to partition P: the key count (64 bits), the pilots of their minimal
    perfect hash function, and one ``SLOT_DTYPE`` record per key. A slot's fingerprint uniquely
    identifies its key.
``keys``
    The ``doc_id`` values as Parquet, since a perfect hash function cannot enumerate its keys.
``_FINISHED``
    The completion marker, written last. It holds the settings as JSON.

Tasks access these files through ``pyarrow.fs``, so the store may be on a mounted file system, HDFS,
S3 or GCS. File writes are atomic and idempotent: a retried task writes the same bytes.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from shelfrank.llm import perfect_hash
from shelfrank.llm.arrays import (
    binary_column,
    mix64,
    lengths_to_offsets,
    batch_slices,
    run_slices,
)
from shelfrank.llm.frames import text_or_empty
from shelfrank.llm.tokenization import TokenizerFile, shared_encoder
from shelfrank.session import materialize
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet, write_parquet

# Positions are in tokens: ``offset`` is relative to the shard and ``start`` to the whole store.
_LOCATION_COLUMNS = ("shard", "offset", "start", "n_tokens")
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_COLUMNS)]
)

_HEADER_DTYPE = np.dtype("<i8")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, start long, n_tokens long"
_SHARDS_PER_TASK = 10**6
_IDS_PER_BATCH = 2**20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _open(path: str) -> pa.NativeFile:
    filesystem, fs_path = _file_system(path)
    return filesystem.open_input_file(fs_path)


def _write_then_rename(path: str, *arrays: np.ndarray) -> None:
    filesystem, fs_path = _file_system(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as file:
        for array in arrays:
            file.write(array.tobytes())
    filesystem.move(temp_path, fs_path)


def _read(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype
    )


class _IndexPart:
    """Reader for the header, pilots and slots of an open index partition file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.size = int(_read(file, _HEADER_DTYPE, 0)[0])
        self.n_pilots = perfect_hash.bucket_count(self.size)

    def pilots(self, start: int, count: int) -> np.ndarray:
        byte_offset = _HEADER_DTYPE.itemsize + start * perfect_hash.PILOT_DTYPE.itemsize
        return _read(self._file, perfect_hash.PILOT_DTYPE, byte_offset, count)

    def slots(self, start: int, count: int) -> np.ndarray:
        slots_offset = (
            _HEADER_DTYPE.itemsize + self.n_pilots * perfect_hash.PILOT_DTYPE.itemsize
        )
        return _read(
            self._file, SLOT_DTYPE, slots_offset + start * SLOT_DTYPE.itemsize, count
        )


@dataclass(frozen=True)
class TokenStore:
    """A lightweight handle to a completed store. ``get`` works without a Spark session."""

    folder: str
    id_type: str
    tokenizer: str
    index_parts: int = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        root = Location(spark, folder)
        if not (metadata := root.finished_note()):
            raise FileNotFoundError(f"No complete token store in {root.path}")
        return cls(
            **json.loads(metadata) | {"folder": root.local_path() or root.qualified()}
        )

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shards/{shard:014d}.ids"

    def index_path(self, part: int) -> str:
        return f"{self.folder}/index/{part:08d}.mph"

    def part_of(self, key_column: str) -> Column:
        return pmod(xxhash64(key_column), lit(max(1, self.index_parts)))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Look up a document's token ids in constant time. Return None if it is not stored."""
        if not self.index_parts:
            return None
        key = np.array([doc_id], "<i8")
        spark_hash = int.from_bytes(
            xxhash.xxh64_digest(key.tobytes(), seed=42), signed=True
        )
        fingerprint = mix64(key)
        with _open(self.index_path(spark_hash % self.index_parts)) as file:
            part = _IndexPart(file)
            if not part.size:
                return None
            pilot = part.pilots(
                perfect_hash.bucket_indices(fingerprint, part.size)[0], 1
            )
            (slot,) = part.slots(
                perfect_hash.slot_indices(fingerprint, pilot, part.size)[0], 1
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        return self._read_ids(slot["shard"], [slot["offset"]], [slot["n_tokens"]])

    def keys(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, f"{self.folder}/keys", "doc_id long")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read ``start``, ``n_tokens`` and ``ids`` for each distinct stored ``doc_id`` in ``keys``.

        ``ids`` is a binary column of unsigned 32-bit integers. Null and unknown keys are dropped.
        Only keys and locations are shuffled: first by index partition, then by shard.
        """
        lookup_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        lookup_keys = lookup_keys.withColumn("part", self.part_of("doc_id"))
        lookup_keys = lookup_keys.filter(col("part") < self.index_parts)
        by_part = lookup_keys.repartition("part").sortWithinPartitions("part")
        by_shard = by_part.mapInArrow(self._locate, _LOCATION_SCHEMA).repartition(
            "shard"
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            self._load, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            for rows in run_slices(parts):
                with _open(self.index_path(parts[rows.start])) as file:
                    part = _IndexPart(file)
                    pilots, slots = part.pilots(0, part.n_pilots), part.slots(
                        0, part.size
                    )
                if part.size:
                    keys = batch["doc_id"].to_numpy()[rows]
                    fingerprints = mix64(keys)
                    key_pilots = pilots[
                        perfect_hash.bucket_indices(fingerprints, part.size)
                    ]
                    key_slots = slots[
                        perfect_hash.slot_indices(fingerprints, key_pilots, part.size)
                    ]
                    locations = {"doc_id": keys} | {
                        name: key_slots[name] for name in _LOCATION_COLUMNS
                    }
                    yield pa.record_batch(locations).filter(
                        key_slots["fingerprint"] == fingerprints
                    )

    def _load(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_rows in run_slices(batch["shard"].to_numpy()):
                locations = batch[shard_rows]
                shard = locations["shard"][0].as_py()
                offsets = locations["offset"].to_numpy()
                sizes = locations["n_tokens"].to_numpy()
                for rows in run_slices(np.cumsum(sizes) // _IDS_PER_BATCH):
                    ids = self._read_ids(shard, offsets[rows], sizes[rows])
                    metadata = locations[rows].select(["doc_id", "start", "n_tokens"])
                    yield metadata.append_column(
                        "ids", binary_column(ids, lengths_to_offsets(sizes[rows]))
                    )

    def _read_ids(
        self, shard: int, offsets: Iterable[int], sizes: Iterable[int]
    ) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        with _open(self.shard_path(shard)) as file:
            ranges = zip(offsets, sizes, strict=True)
            ids = [
                _read(file, dtype, offset * dtype.itemsize, size)
                for offset, size in ranges
            ]
        return np.concatenate(ids).astype("<u4")


def _deduplicate_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the sorted batches, keeping only the first row for each ``doc_id``."""
    last_key = None
    for batch in filter(len, batches):
        keys = batch["doc_id"].to_numpy()
        is_first = np.concatenate([[keys[0] != last_key], keys[1:] != keys[:-1]])
        batch, last_key = batch if is_first.all() else batch.filter(is_first), keys[-1]
        yield from (batch[rows] for rows in batch_slices(batch["text"]))


def _write_shards(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    store: TokenStore,
    end_id: int,
    shard_tokens: int,
) -> DataFrame:
    """Write the shards and return each document's location, with ``start`` relative to its task."""
    get_encoder = shared_encoder(docs.sparkSession, tokenizer)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
        buffer, shard_offset, task_offset = [], 0, 0
        for batch in _deduplicate_sorted_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"]).with_end(end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard),
                    "offset": shard_offset + offsets[:-1],
                    "start": task_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            buffer.append(ids.astype(store.id_type))
            shard_offset = shard_offset + len(ids)
            task_offset = task_offset + len(ids)
            if shard_offset >= shard_tokens:
                _write_then_rename(store.shard_path(shard), *buffer)
                shard, buffer, shard_offset = shard + 1, [], 0
        if buffer:
            _write_then_rename(store.shard_path(shard), *buffer)

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna()
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return materialize(sorted_texts.mapInArrow(write_partition, _LOCATION_SCHEMA))


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    locations = locations.withColumn("task", expr(f"shard div {_SHARDS_PER_TASK}"))
    task_totals = locations.groupBy("task").agg(F.sum("n_tokens").alias("ids"))
    preceding_tokens = F.sum("ids").over(Window.orderBy("task")) - col("ids")
    task_offsets = broadcast(
        task_totals.select("task", preceding_tokens.alias("shift"))
    )
    locations = locations.join(task_offsets, "task").withColumn(
        "start", col("start") + col("shift")
    )

    def write_partition(part: pa.Table, entries: pa.Table) -> pa.Table:
        fingerprints = mix64(entries["doc_id"].to_numpy())
        n_keys = len(entries)
        pilots = perfect_hash.find_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.bucket_indices(fingerprints, n_keys)]
        indices = perfect_hash.slot_indices(fingerprints, key_pilots, n_keys)
        slots = np.zeros(n_keys, SLOT_DTYPE)
        slots["fingerprint"][indices] = fingerprints
        for name in _LOCATION_COLUMNS:
            slots[name][indices] = entries[name].to_numpy()
        _write_then_rename(
            store.index_path(part["part"][0].as_py()),
            np.array(n_keys, _HEADER_DTYPE),
            pilots,
            slots,
        )
        return part

    parts = locations.sparkSession.range(store.index_parts).toDF("part").groupBy("part")
    entries = locations.select(
        "doc_id", *_LOCATION_COLUMNS, store.part_of("doc_id").alias("part")
    )
    written_parts = parts.cogroup(entries.groupBy("part")).applyInArrow(
        write_partition, "part long"
    )
    written_parts.write.format("noop").mode("overwrite").save()


def write_store(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    *,
    end_id: int,
    shard_tokens: int = 2**25,
    keys_per_part: int = 2**16,
) -> TokenStore:
    """Encode every text, append ``end_id``, and write a store to a new or empty ``folder``.

    A null or empty text is stored as ``end_id`` alone, and long texts are not truncated. Rows with
    a null ``doc_id`` cannot be looked up and are dropped. For a duplicate ``doc_id``, the text that
    sorts first is stored. Other columns are ignored. A shard is closed after the batch that brings
    it to at least ``shard_tokens`` tokens.
    """
    root = Location(docs.sparkSession, folder)
    if root.children():
        raise FileExistsError(f"A token store needs a new or empty folder: {root.path}")
    max_token_id = max(end_id, *tokenizer.open().get_vocab().values())
    store = TokenStore(
        folder=root.local_path() or root.qualified(),
        id_type="<u2" if max_token_id < 2**16 else "<u4",
        tokenizer=tokenizer.version,
    )
    locations = _write_shards(docs, tokenizer, store, end_id, shard_tokens)
    keys = write_parquet(locations.select("doc_id"), f"{store.folder}/keys")
    store = replace(store, index_parts=ceil(keys.count() / keys_per_part))
    _write_index(locations, store)
    root.mark_finished(json.dumps(asdict(store)))
    return store
