"""Versioned storage for a rating model, its lookup tables and its settings.

Each save adds a numbered version to the model directory, and the latest version with a manifest is
the current model. An interrupted save therefore leaves the previous version active, and concurrent
readers are unaffected. Cleanup of old versions is left to a retention policy.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfrank.operators.lookups import ITEM, KINDS, USER, select_kind, union_kinds
from shelfrank.operators.rating_model import RatingModel
from shelfrank.operators.training import with_ids
from shelfrank.settings import AlsSettings
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet, write_parquet

_MODEL_SCHEMA = "kind string, id string, idx long, factors array<float>"
_VERSION_PATTERN = re.compile(r"version-(\d+)")
_MLLIB_PARTS = ("metadata", "userFactors", "itemFactors")


def _get_version_dir(model_dir: Location, version: int) -> Location:
    return model_dir / f"version-{version:06d}"


def get_latest_version(spark: SparkSession, path: str) -> int:
    """Return the latest committed model version at ``path``, or 0 if there is none."""
    model_dir = Location(spark, path)
    versions = (
        int(match[1])
        for match in map(_VERSION_PATTERN.fullmatch, model_dir.children())
        if match
    )
    for version in sorted(versions, reverse=True):
        if _get_version_dir(model_dir, version).finished_note():
            return version
    return 0


def save_model(model: RatingModel, path: str) -> None:
    """Save a new model version at ``path``. The manifest is written last to commit it."""
    factors = when(model.is_trained(), col("factors").cast("array<float>"))
    model_df = union_kinds(*map(model.table, KINDS)).withColumns(
        {"idx": col("idx").cast("long"), "factors": factors}
    )
    spark = model_df.sparkSession
    version_dir = _get_version_dir(
        Location(spark, path), get_latest_version(spark, path) + 1
    )
    num_files = len(write_parquet(model_df, version_dir.path).inputFiles())
    version_dir.mark_finished(
        json.dumps({"settings": asdict(model.settings), "files": num_files})
    )


def load_model(spark: SparkSession, path: str) -> RatingModel:
    """Load a saved model, raising an error if it is missing or incomplete.

    To roll back, point ``path`` at a specific version directory.
    """
    model_dir = Location(spark, path).require()
    if version := get_latest_version(spark, path):
        model_dir = _get_version_dir(model_dir, version)
    manifest = json.loads(model_dir.finished_note() or "{}")
    model_df = read_parquet(spark, model_dir.path, _MODEL_SCHEMA)
    if manifest.get("files") != len(model_df.inputFiles()):
        raise FileNotFoundError(f"The model at {path} is not complete")
    users, items = (select_kind(model_df, kind) for kind in KINDS)
    return RatingModel(users, items, AlsSettings(**manifest["settings"]))


def publish_model(model: RatingModel, path: str) -> RatingModel:
    """Save and reload a model so that it no longer depends on data cached on executors."""
    save_model(model, path)
    return load_model(model.users.sparkSession, path)


def is_mllib_model(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains any component of a native MLlib model."""
    return any(name in _MLLIB_PARTS for name in Location(spark, path).children())


def import_mllib_model(
    path: str, user_lookup: DataFrame, item_lookup: DataFrame
) -> RatingModel:
    """Load an MLlib ALS model using the user and item lookup tables it was trained with."""
    model_dir = Location(user_lookup.sparkSession, path).require()
    for component in _MLLIB_PARTS:
        file_names = (model_dir / component).children()
        if "_temporary" in file_names or not any(
            name.startswith("part-") for name in file_names
        ):
            raise FileNotFoundError(
                f"The model at {path} is not complete: it lacks its {component}"
            )
    als_model = ALSModel.load(model_dir.path)
    cold_start = "drop" if als_model.getColdStartStrategy() == "drop" else "zero"
    return RatingModel(
        with_ids(als_model.userFactors, user_lookup, USER),
        with_ids(als_model.itemFactors, item_lookup, ITEM),
        AlsSettings(rank=als_model.rank, cold_start=cold_start),
    )
