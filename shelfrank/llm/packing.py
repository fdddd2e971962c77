"""Pack documents into fixed-length training sequences with little padding.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, which
``numpy.frombuffer`` reads without copying.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
)

from shelfrank.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from shelfrank.llm.frames import stored, text_or_empty
from shelfrank.llm.pack_plan import Pattern, plan_sequences
from shelfrank.llm.tokenization import TokenizerFile, shared_encoder
from shelfrank.operators.skew import with_global_row_number

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SLOT_COLUMNS = ("length", "first_sequence", "first_offset", "copies", "n_pieces")


def split_into_pieces(
    docs: DataFrame, tokenizer_file: TokenizerFile, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into full windows and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` per piece. A null or empty
    text yields one piece containing only ``end_id``. Each row is treated as a document, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"]):
                ids, offsets = (
                    get_encoder().encode(batch["text"][rows]).with_end(end_id)
                )
                doc_lengths = np.diff(offsets)
                n_pieces = -(-doc_lengths // window)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                starts = window * concat_ranges(np.zeros_like(doc_lengths), n_pieces)
                piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": np.diff(piece_offsets),
                        "ids": binary_column(ids, piece_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a table mapping each pattern and length to its range of piece row numbers."""
    slots, sequence_id = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, copies in pieces.items():
            slots.append((length, sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        sequence_id += repeats
    columns = np.array(sorted(slots), np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    table = dict(zip(_SLOT_COLUMNS, columns, strict=True))
    return pa.table(
        {**table, "first_number": lengths_to_offsets(table["n_pieces"])[:-1]}
    )


def assign_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    Only the length histogram is collected to the driver, and the broadcast plan has a few rows per
    length. Pieces are numbered by ``length``, ``doc_id`` and ``start`` over range partitions, so a
    frequent length is spread across many tasks and the layout is independent of partitioning.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through.
    """
    pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("key")
        )
    )
    keys = pieces.select("piece.length", "piece.doc_id", "piece.start", "key")
    histogram = dict(keys.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, window))
    )

    index_in_slot = col("number") - col("first_number")
    assignments = (
        with_global_row_number(keys, keys.columns, "number")
        .join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < col("n_pieces")))
        .select(
            "key",
            expr("first_sequence + (number - first_number) div copies").alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )
    return pieces.join(assignments, "key").select("piece.*", "sequence_id", "offset")


def build_sequences(assigned_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window``, ``n_tokens`` and ``pieces``.

    ``pieces`` records the document boundaries, for building attention masks and position ids.
    """
    metadata_cols = ("offset", "length", "doc_id", "start")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*metadata_cols, "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
