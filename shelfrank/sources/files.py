"""File metadata and marker files on any file system that the session is configured for."""

from __future__ import annotations

import os
import re
from contextlib import closing

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.path.expanduser(path).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._handle = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._handle.getFileSystem(self._conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return os.path.basename(self.path)

    @property
    def parent(self) -> Location:
        return Location(self.spark, os.path.dirname(self.path) or ".")

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``hdfs://host/a/b``."""
        return self._system.makeQualified(self._handle).toString()

    def local_path(self) -> str | None:
        """Return the local file system path, or None on a remote file system."""
        uri = self._system.makeQualified(self._handle).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def require(self) -> Location:
        if not self.exists():
            raise FileNotFoundError(f"No such file or folder: {self.path}")
        return self

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._handle).isDirectory()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def modified(self) -> int:
        return self._system.getFileStatus(self._handle).getModificationTime()

    def first_line(self) -> str:
        """Read the first line of an optionally compressed UTF-8 file; empty for an empty file."""
        io = self._jvm.java.io
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )
        codec = codec_factory.getCodec(self._handle)
        stream = self._system.open(self._handle)
        with closing(codec.createInputStream(stream) if codec else stream) as content:
            return (
                io.BufferedReader(io.InputStreamReader(content, "UTF-8")).readLine()
                or ""
            )

    def write_bytes(self, content: bytes) -> None:
        with closing(self._system.create(self._handle, True)) as stream:
            stream.write(bytearray(content))

    def mark_finished(self, note: str = "", marker: str = _FINISHED) -> None:
        """Write the completion marker. Call this as the last step of writing the directory."""
        (self / marker).write_bytes(note.encode())

    def is_finished(self, marker: str = _FINISHED) -> bool:
        return (self / marker).exists()

    def finished_note(self, marker: str = _FINISHED) -> str:
        """Return the one-line note written by ``mark_finished``; empty if the marker is missing."""
        return (self / marker).first_line() if self.is_finished(marker) else ""
