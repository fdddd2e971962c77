"""Checkpoint the stages of a long-running job so that it can resume after a restart."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from shelfrank.sources.formats import read_parquet, write_parquet
from shelfrank.sources.workspace import Workspace

_log = logging.getLogger(__name__)

_STAGE_MARKER = "_STAGE"


class StageTracker:
    """Tracks completed stages with marker files containing a fingerprint of their inputs.

    A stage is reused only if its ``settings`` and the upstream tables and stages listed in
    ``after`` are unchanged. Output without a marker is treated as incomplete and recomputed.
    With ``resume=False``, every stage is recomputed.
    """

    def __init__(self, workspace: Workspace, resume: bool = True) -> None:
        self.spark = workspace.spark
        self._work = workspace
        self._resume = resume
        self._stamps: dict[str, str] = {}

    def folder(
        self,
        name: str,
        write_fn: Callable[[str], object],
        after: Iterable[str] = (),
        settings: object = None,
    ) -> str:
        """Return the stage's directory, overwriting it with ``write_fn`` unless it is reusable."""
        versions = [
            self._stamps.get(source) or self._work.version_of(source)
            for source in after
        ]
        fingerprint = hashlib.sha256(repr([settings, versions]).encode()).hexdigest()
        stage_dir = self._work.place(name)
        stage_version = stage_dir.finished_note(_STAGE_MARKER) if self._resume else ""
        if stage_version.startswith(fingerprint):
            _log.info("Reusing %s", stage_dir.path)
        else:
            if stage_dir.is_finished(_STAGE_MARKER):
                stage_dir.mark_finished("", _STAGE_MARKER)
            write_fn(stage_dir.path)
            stage_version = f"{fingerprint} {uuid.uuid4().hex}"
            stage_dir.mark_finished(stage_version, _STAGE_MARKER)
        self._stamps[name] = stage_version
        return stage_dir.path

    def table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        after: Iterable[str] = (),
        settings: object = None,
    ) -> DataFrame:
        """Compute or reuse a stage whose output is a single Parquet table."""
        written_dfs = []
        path = self.folder(
            name,
            lambda p: written_dfs.append(write_parquet(build_fn(), p)),
            after,
            settings,
        )
        return written_dfs[0] if written_dfs else read_parquet(self.spark, path)
