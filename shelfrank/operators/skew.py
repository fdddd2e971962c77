"""Skew-tolerant joins, rankings and per-group aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfrank.session import (
    MAX_BLOCK_ROWS_KEY,
    MAX_GROUP_ROWS_KEY,
    materialize,
    get_size_limit,
)

Columns = Sequence[Column | str]

_KEYS_PER_WORD = 4
_MAX_WORDS_PER_ROW = 16


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table on a possibly skewed key.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions.
    It only splits them if no upstream aggregate or downstream window relies on the join's
    partitioning. A second, redundant join key prevents both. That key is a single bit, because a
    full hash would add four incompressible bytes to every shuffled row.
    """
    hash_bit = F.hash(join_key).bitwiseAND(1)
    keyed_rows, keyed_lookup = (
        df.withColumn("_route", hash_bit) for df in (rows, lookup)
    )
    return keyed_rows.join(keyed_lookup, [join_key, "_route"], how).drop("_route")


def broadcast_if_small(lookup: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow table if ``rows``, an upper bound on its row count, fits in one block.

    Spark has no size statistics for a checkpoint and would shuffle the other side to find out.
    """
    is_small = rows <= get_size_limit(lookup.sparkSession, MAX_BLOCK_ROWS_KEY)
    return broadcast(lookup) if is_small else lookup


def _build_bloom_filter(
    keys: DataFrame, num_keys: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter stored in one block of rows, which widen as ``num_keys`` grows.

    The returned function adds ``_hit``, which is true for all ``keys`` and some false positives.
    """
    (key,) = keys.columns
    num_rows = get_size_limit(keys.sparkSession, MAX_BLOCK_ROWS_KEY)
    words_per_row = min(ceil(num_keys / _KEYS_PER_WORD / num_rows), _MAX_WORDS_PER_ROW)
    row_index = pmod(shiftright("_code", 32), lit(num_rows))
    word_index = pmod(shiftright("_code", 24).bitwiseAND(255), lit(words_per_row))
    mask = expr(
        " | ".join(f"shiftleft(1L, int((_code >> {n}) & 63))" for n in range(0, 24, 6))
    )

    def with_hash(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_code", xxhash64(key)).withColumn("_row", row_index)

    words = array(
        *(
            bit_or(when(word_index == n, mask).otherwise(0))
            for n in range(words_per_row)
        )
    )
    bitset = materialize(with_hash(keys).groupBy("_row").agg(words.alias("_words")))
    is_hit = col(key).isNotNull() & col("_words")[word_index].bitwiseAND(
        mask
    ).eqNullSafe(mask)

    def probe(rows: DataFrame) -> DataFrame:
        joined = with_hash(rows).join(broadcast(bitset), "_row", "left")
        return joined.select(*rows.columns, is_hit.alias("_hit"))

    return probe


def exclude_keys(
    rows: DataFrame, excluded_keys: DataFrame, retained_keys: DataFrame
) -> DataFrame:
    """Drop rows whose key is in ``excluded_keys``, keeping rows with a null key.

    Together, the two single-column key tables must contain each key in ``rows`` exactly once. If
    there are too many excluded keys to broadcast, a Bloom filter is used. Its false positives are
    precomputed from ``retained_keys``, so a shuffle is needed only if those also exceed one block,
    and then only for rows that match the filter.
    """
    (key,) = excluded_keys.columns
    max_rows = get_size_limit(rows.sparkSession, MAX_BLOCK_ROWS_KEY)
    num_excluded = excluded_keys.count()
    if num_excluded <= max_rows:
        return rows.join(broadcast(excluded_keys), key, "anti").select(rows.columns)
    probe = _build_bloom_filter(excluded_keys, num_excluded)
    is_hit = col("_hit")
    probed = probe(rows)
    false_positives = materialize(probe(retained_keys).filter(is_hit).select(key))
    if false_positives.count() <= max_rows:
        flagged = probed.join(
            broadcast(false_positives.withColumn("_wanted", lit(True))), key, "left"
        )
        return flagged.filter(~is_hit | col("_wanted")).select(rows.columns)
    false_positive_rows = join_lookup(
        probed.filter(is_hit), false_positives, key, "semi"
    )
    return probed.filter(~is_hit).unionByName(false_positive_rows).select(rows.columns)


def top_k_per_group(
    rows: DataFrame, keys: Columns, order_by: Columns, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1.

    Regardless of group size, each input partition shuffles at most ``k`` rows per group. Spark
    applies this partial limit itself for ``k`` up to ``windowGroupLimitThreshold``; above that, it
    is applied explicitly here.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_window = Window.partitionBy(*keys, "_part").orderBy(*order_by)
        with_part_id = rows.withColumn("_part", spark_partition_id())
        rows = with_part_id.withColumn(
            rank_col, row_number().over(local_window)
        ).filter(col(rank_col) <= k)
        rows = rows.drop("_part")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def with_global_row_number(
    rows: DataFrame, order_by: Columns, output_col: str
) -> DataFrame:
    """Add a zero-based global row number without moving all rows to a single partition.

    ``order_by`` must define a total order. Rows are range-partitioned and numbered within each
    partition. Range bounds come from a random sample, so the partitions are checkpointed before
    their offsets are computed.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    stats = partitioned.groupBy("_part").agg(
        count("*").alias("rows"), F.min(output_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_part")) - col("rows")
    partition_offsets = stats.select(
        "_part", (preceding_rows - col("first")).alias("_shift")
    )
    return (
        partitioned.join(broadcast(partition_offsets), "_part")
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop("_part", "_shift")
    )


@dataclass(frozen=True)
class Groups:
    """Runs joins, aggregations and rankings over rows grouped by ``key``.

    Use ``Groups(key)`` when group sizes are known to be bounded: everything runs as window
    functions over one shuffle. ``Groups.measure`` detects skew first, so that work on
    ``oversized`` groups is distributed across tasks.
    """

    key: str
    oversized: DataFrame | None = None
    oversized_count: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> Groups:
        """Detect keys with too many rows for one task. ``rows`` may be a cheaper superset."""
        limit = get_size_limit(rows.sparkSession, MAX_GROUP_ROWS_KEY)
        skewed_keys = rows.groupBy(key).count().filter(col("count") > limit).select(key)
        if skewed_keys.isEmpty():
            return cls(key)
        skewed_keys = materialize(skewed_keys)
        return cls(key, skewed_keys, skewed_keys.count())

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table that has one row per group."""
        if self.oversized is None:
            return rows.join(lookup, self.key, how)
        return join_lookup(rows, lookup, self.key, how)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        if self.oversized is None:
            window = Window.partitionBy(self.key)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        rows = materialize(rows)
        totals = rows.groupBy(self.key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return self.join(rows, totals)

    def with_rank(
        self, rows: DataFrame, rank_col: str, *order_by: Column | str
    ) -> DataFrame:
        """Rank rows within each group from 1. ``order_by`` must define a total order."""
        rank = row_number().over(Window.partitionBy(self.key).orderBy(*order_by))
        if self.oversized is None:
            return rows.withColumn(rank_col, rank)
        rows = materialize(rows)
        skewed_keys = broadcast_if_small(self.oversized, self.oversized_count)
        non_skewed = self.join(rows, skewed_keys, "anti").withColumn(rank_col, rank)
        skewed = with_global_row_number(
            self.join(rows, skewed_keys, "semi"), [self.key, *order_by], rank_col
        )
        offsets = skewed.groupBy(self.key).agg(F.min(rank_col).alias("_start"))
        with_offsets = self.join(
            skewed, broadcast_if_small(offsets, self.oversized_count)
        )
        group_rank = (col(rank_col) - col("_start") + 1).cast("int")
        return non_skewed.unionByName(
            with_offsets.withColumn(rank_col, group_rank).drop("_start")
        )
