"""Test that stored tables are unaffected by input batching, ordering, replays and interruptions."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfrank.models.encoders import HashingEncoder
from shelfrank.operators.feedback import add_up
from shelfrank.operators.ratings import REVIEW_VALIDATOR
from shelfrank.plans import (
    catalog,
    catalog_sql,
    indexing,
    ranking_sql,
    ratings,
    ratings_sql,
)
from shelfrank.sources.files import Location
from shelfrank.sources.incremental import BatchTable, FeedTable
from shelfrank.sources.workspace import Inputs, Workspace
from shelfrank.streaming import reviews, search, tables_sql
from shelfrank.streaming.runner import Pace
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    interrupt_at_marker,
    read_table,
    collect_rows,
    write_tables,
)

STREAMS = {
    reviews.stream_review_ingest: ("reviews", tables_sql.CLEAN_REVIEWS),
    reviews.stream_review_stats: ("reviews", tables_sql.LABELLED_REVIEW_STATS),
    reviews.stream_latest_ratings: ("reviews", ratings_sql.LATEST_RATINGS),
    reviews.stream_weekly_ratings: ("reviews", tables_sql.WEEKLY_RATINGS),
    search.stream_index_updates: ("product_feed", tables_sql.FEED_INDEX),
    search.stream_personalized_search: (
        "search_requests",
        ranking_sql.PERSONALIZED_RESULTS,
    ),
}


class SpoofedDefaultEncoder(HashingEncoder):
    """Encoder that reports the default encoder's repr regardless of its own settings."""

    def __repr__(self) -> str:
        return repr(HashingEncoder())


def split_into_thirds(table: pa.Table) -> list[pa.Table]:
    return [table.take(list(range(start, table.num_rows, 3))) for start in range(3)]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_single_file_stream_matches_sql(spark, shop, job):
    assert_matches_sql(job(spark, shop), STREAMS[job][1], shop)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, messy_shop, tmp_path, job
):
    table_name, expected_sql = STREAMS[job]
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    inputs = Inputs(messy_shop, {table_name: str(source_dir)})
    run = partial(
        job, spark, inputs, str(tmp_path / "out"), pace=Pace(files_per_batch=1)
    )
    first, second, third = split_into_thirds(read_table(messy_shop, table_name))

    pq.write_table(first, source_dir / "a.parquet")
    pq.write_table(second, source_dir / "b.parquet")
    for marker_written in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            interrupt_at_marker(patch, written=marker_written)
            run()
    pq.write_table(third, source_dir / "c.parquet")
    assert_matches_sql(run(), expected_sql, messy_shop)


def test_active_stream_output_is_readable_and_includes_old_files(
    spark, messy_shop, tmp_path
):
    source_dir = tmp_path / "reviews.parquet"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="100 milliseconds")
        future = pool.submit(
            reviews.stream_review_ingest, spark, tmp_path, output_dir, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for age, batch in enumerate(
                split_into_thirds(read_table(messy_shop, "reviews"))
            ):
                pq.write_table(batch, tmp_path / "upload")
                os.utime(tmp_path / "upload", (0, time.time() - age * 10**7))
                (tmp_path / "upload").rename(source_dir / f"{age}.parquet")
                query.processAllAvailable()
            clean_df = reviews.CLEAN_REVIEWS.read(spark, output_dir)
            assert_matches_sql(clean_df, tables_sql.CLEAN_REVIEWS, messy_shop)
        finally:
            query.stop()
    reviews_df = Workspace(spark, messy_shop).read("reviews")
    quarantine_df = reviews.REVIEW_QUARANTINE.read(spark, output_dir)
    assert_same_rows(
        collect_rows(quarantine_df), collect_rows(REVIEW_VALIDATOR.rejected(reviews_df))
    )


def test_stream_cannot_resume_without_checkpoint(spark, small_shop, tmp_path):
    BatchTable(Location(spark, tmp_path / "latest_ratings")).append(spark.range(1))
    with pytest.raises(FileNotFoundError, match="cannot be continued"):
        reviews.stream_latest_ratings(spark, small_shop, str(tmp_path))


def test_batch_writes_are_idempotent_and_compacted(spark, tmp_path):
    table = BatchTable(Location(spark, tmp_path), add_up, fan_in=2)
    with pytest.raises(FileNotFoundError):
        table.read()
    for batch_id in [0, 1, 1, 2, 3, 0, 4]:
        table.add(
            batch_id,
            partial(spark.sql, f"SELECT 'P' AS parent_asin, {10**batch_id}L AS total"),
        )
    assert collect_rows(table.read()) == [{"parent_asin": "P", "total": 11111}]
    assert len(table.read().inputFiles()) == 2
    assert len(table.superseded()) == len(list(tmp_path.iterdir())) - 2


def test_catalog_upsert_handles_out_of_order_batches_and_interruption(
    spark, messy_shop, tmp_path
):
    def upsert(batch: pa.Table):
        pq.write_table(batch, tmp_path / "batch.parquet")
        inputs = Inputs(messy_shop, {"product_feed": str(tmp_path / "batch.parquet")})
        return catalog.catalog_upsert(spark, inputs, str(tmp_path))

    first, second, third = split_into_thirds(read_table(messy_shop, "product_feed"))
    rows_before = collect_rows(upsert(third))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Interrupted):
        interrupt_at_marker(patch, written=False)
        upsert(second)
    assert_same_rows(
        collect_rows(FeedTable(Location(spark, tmp_path / "catalog")).read()),
        rows_before,
    )
    upsert(first)
    upsert(second)
    assert_matches_sql(upsert(third), catalog_sql.MERGED_CATALOG, messy_shop)


def test_compaction_preserves_rows_and_leaves_only_recent_changes_to_join(
    spark, tmp_path
):
    table = FeedTable(Location(spark, tmp_path), fan_in=2)
    table.start_from(
        spark.sql("SELECT explode(array('A', 'B', 'C')) AS parent_asin, 0 AS price")
    )

    def apply(timestamp: int, **is_deleted: bool) -> None:
        values = ", ".join(
            f"('{key}', {deleted})" for key, deleted in is_deleted.items()
        )
        changes_df = spark.sql(f"VALUES {values} AS changes(parent_asin, is_deleted)")
        literal_columns = dict.fromkeys(
            ["price", "changed_at", "feed_id"], lit(timestamp)
        )
        table.apply(table.unapplied(changes_df.withColumns(literal_columns)))

    def read_state() -> dict:
        return {
            row["parent_asin"]: (row["price"], row["action"])
            for row in collect_rows(table.read())
        }

    apply(2, A=False, D=False, E=False)
    apply(3, B=True, E=True)
    expected = {"A": (2, "updated"), "C": (0, "kept"), "D": (2, "inserted")}
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Interrupted):
        interrupt_at_marker(patch, written=False)
        table.fold()
    assert read_state() == expected
    table.fold()
    assert read_state() == expected
    assert all("/folded/" in file for file in table.read().inputFiles())

    apply(1, A=True, B=False, E=False)
    assert read_state() == expected
    apply(4, B=False, D=False, E=False)
    assert read_state() == expected | {
        "B": (4, "updated"),
        "D": (4, "inserted"),
        "E": (4, "inserted"),
    }


def test_refresh_encodes_only_new_text(spark, tmp_path):
    def make_change(feed_id: int, key: str, title: str, **fields) -> dict:
        changed_at = datetime(2024, 1, feed_id)
        return dict(
            feed_id=feed_id,
            parent_asin=key,
            title=title,
            changed_at=changed_at,
            **fields,
        )

    products = [
        {"parent_asin": key, "title": "old", "product_text": "red hub"}
        for key in "ABCD"
    ]
    feed = [
        make_change(1, "A", "red", features=["hub"]),
        make_change(2, "B", "red fan"),
        make_change(3, "C", "red hub", is_deleted=True),
        make_change(4, "E", "red lamp"),
    ]
    output_dir = str(tmp_path / "out")
    indexing.index_refresh(
        spark, write_tables(tmp_path, products=products, product_feed=[]), output_dir
    )

    # With max_tokens=1, re-encoded rows are identifiable by their single nonzero embedding value.
    data_dir = write_tables(tmp_path, product_feed=feed)
    one_token_encoder = SpoofedDefaultEncoder(max_tokens=1)
    for _ in range(2):
        index = index_by_key(
            indexing.index_refresh(
                spark, data_dir, output_dir, encoder=one_token_encoder
            ),
            "parent_asin",
        )
        actual = {
            key: (row["title"], row["reembedded"], sum(map(bool, row["embedding"])))
            for key, row in index.items()
        }
        assert actual == {
            "A": ("red", False, 2),
            "B": ("red fan", True, 1),
            "D": ("old", False, 2),
            "E": ("red lamp", True, 1),
        }
    with pytest.raises(FileExistsError, match="size=8"):
        indexing.index_refresh(
            spark, data_dir, output_dir, encoder=HashingEncoder(size=8)
        )


def test_extend_lookups_is_idempotent(spark, messy_shop, tmp_path):
    for _ in range(2):
        lookups_df = ratings.extend_lookups(spark, messy_shop, str(tmp_path))
    assert_matches_sql(lookups_df, ratings_sql.EXTENDED_LOOKUPS, messy_shop)


def test_reembedded_flag_is_independent_of_batch_boundaries(spark, tmp_path):
    products = [{"parent_asin": key, "product_text": "old"} for key in "AB"]
    feed = [
        {
            "feed_id": n,
            "parent_asin": key,
            "title": title,
            "changed_at": datetime(2024, 1, n),
        }
        for n, key, title in [
            (1, "A", "new"),
            (2, "B", "new"),
            (3, "A", "new"),
            (4, "B", "old"),
        ]
    ]
    for batch in (feed[:2], feed[2:]):
        data_dir = write_tables(tmp_path, products=products, product_feed=batch)
        index = collect_rows(indexing.index_refresh(spark, data_dir, data_dir))
    assert {row["parent_asin"]: row["reembedded"] for row in index} == {
        "A": True,
        "B": False,
    }
