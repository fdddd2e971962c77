"""Manage the input tables and output locations of a job run."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.operators.rating_model import RatingModel
from shelfrank.session import new_checkpoint_path, run_concurrently
from shelfrank.sources import shards
from shelfrank.sources.files import Location
from shelfrank.sources.formats import read_parquet, write_parquet
from shelfrank.sources.model_store import import_mllib_model, is_mllib_model, load_model
from shelfrank.sources.schemas import SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class Inputs:
    """Locations of a job's input tables.

    Table NAME defaults to ``folder/NAME.parquet``. ``paths`` can override this with a Parquet or
    CSV file or shard directory; drafts may also be JSON reports. ``model`` is the path of a saved
    model to use instead of the ``user_model`` and ``item_model`` tables. An MLlib model also
    requires ``user_lookup`` and ``item_lookup``.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    model: str | None = None

    def path_of(self, name: str) -> str:
        if name not in self.paths and self.folder is None:
            raise FileNotFoundError(f"No path is given for table {name}")
        return self.paths.get(name) or f"{self.folder}/{name}.parquet"


Source = str | os.PathLike | Inputs


class Workspace:
    """Reads and validates input tables, and writes each output to a subdirectory of ``out``."""

    def __init__(
        self, spark: SparkSession, data: Source, out: str | None = None
    ) -> None:
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(os.fspath(data))
        self.out = os.path.expanduser(out) if out else new_checkpoint_path(spark)
        self._scans: dict[str, DataFrame] = {}

    def read(
        self,
        name: str,
        *,
        needs: Iterable[str] = (),
        unused: Iterable[str] = (),
        fixed: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Read a table and validate it with ``conform_to_schema``.

        ``fixed`` adds or overwrites columns with constant values.
        """
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        df = self._scans[name]
        if fixed:
            df = df.withColumns({column: lit(value) for column, value in fixed.items()})
        return conform_to_schema(df, name, needs, unused)

    def model(self) -> RatingModel:
        """Load the saved model if one is configured, otherwise the user and item model tables."""
        path = self.inputs.model
        if not path:
            return RatingModel(self.read("user_model"), self.read("item_model"))
        if is_mllib_model(self.spark, path):
            return import_mllib_model(
                path, self.read("user_lookup"), self.read("item_lookup")
            )
        return load_model(self.spark, path)

    def _scan(self, name: str) -> DataFrame:
        path = Location(self.spark, self.inputs.path_of(name)).require().path
        if name not in self.inputs.paths:
            return read_parquet(self.spark, path)
        if name == "products":
            return shards.load_catalog(self.spark, path)
        if name == "report_drafts":
            return shards.load_drafts(self.spark, path)
        return shards.load_table(self.spark, path, SCHEMAS[name])

    def version_of(self, name: str) -> tuple[str, int, int]:
        """Return the qualified path, size and modification time of an input table."""
        model_path = self.inputs.model if name in ("user_model", "item_model") else None
        source = Location(self.spark, model_path or self.inputs.path_of(name))
        return source.qualified(), source.size(), source.modified()

    def path(self, name: str) -> str:
        """Return an output's directory, which must not contain any explicitly configured input."""
        output_path = f"{self.out}/{name}"
        for input_path in filter(
            None, [*self.inputs.paths.values(), self.inputs.model]
        ):
            source, target = (
                Location(self.spark, p).qualified() + "/"
                for p in (input_path, output_path)
            )
            if source.startswith(target):
                raise FileExistsError(
                    f"Output {output_path} is also an input of this job"
                )
        return output_path

    def place(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def pin(self, name: str, setting: object) -> None:
        """Persist a setting on the first run and fail if a later run uses a different value."""
        setting_file = self.place(name)
        stored_value = setting_file.first_line() if setting_file.exists() else ""
        if not stored_value:
            setting_file.write_bytes(repr(setting).encode())
        elif stored_value != repr(setting):
            raise FileExistsError(
                f"{setting_file.path} is {stored_value}, not {setting!r}"
            )

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a Parquet output and read it back."""
        return write_parquet(df, self.path(name))

    def store_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several independent outputs concurrently."""
        write_tasks = [
            partial(write_parquet, df, self.path(name)) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, *write_tasks)
