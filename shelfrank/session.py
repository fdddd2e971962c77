"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config keys for the row limits that control how work is split across tasks.
MAX_GROUP_ROWS_KEY = "spark.shelfrank.maxGroupRows"
MAX_BLOCK_ROWS_KEY = "spark.shelfrank.maxBlockRows"
_LIMIT_DEFAULTS = {MAX_GROUP_ROWS_KEY: 100_000, MAX_BLOCK_ROWS_KEY: 250_000}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults; if ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("shelfrank")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for ``MAX_GROUP_ROWS_KEY`` or ``MAX_BLOCK_ROWS_KEY``."""
    return int(spark.conf.get(key, str(_LIMIT_DEFAULTS[key])))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the context's checkpoint directory if unset; MLlib's internal checkpoints also use it."""
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shelfrank-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is computed once and survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 4
) -> list[Any]:
    """Run independent actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
