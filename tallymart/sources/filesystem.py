"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(str(location)).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str, folders: bool | None = None) -> list[str]:
        """Return the sorted paths matching ``pattern``, optionally only folders or only files."""
        matches = self._system.globStatus(self._path(pattern)) or []
        statuses = (
            match
            for match in matches
            if folders is None or match.isDirectory() == folders
        )
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}")

    def put_in_place(self, source: str, target: str) -> None:
        """Atomically rename a completed file to ``target``, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        if (
            self.exists(target)
            and self._system.getFileStatus(target_path).isDirectory()
        ):
            raise IsADirectoryError(target)
        if not self._system.rename(source_path, target_path):
            # Some file systems, such as HDFS, need an explicit option to overwrite on rename.
            hadoop = self._gateway.jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(source_path, target_path, options)

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path), True).close()

    def write_note(self, path: str, content: Any) -> None:
        """Write a small metadata file as a single line of JSON."""
        with closing(self._system.create(self._path(path), True)) as output:
            output.write(f"{json.dumps(content)}\n".encode())

    def read_note(self, path: str) -> Any:
        """Read a JSON metadata file; return None if missing or truncated (no trailing newline)."""
        if not self.exists(path):
            return None
        with closing(self._system.open(self._path(path))) as stream:
            line = bytes(stream.readAllBytes())
        return json.loads(line) if line.endswith(b"\n") else None

    def _new_folder(self, parent: str, label: str) -> tuple[str, JavaObject]:
        folder = join_path(parent, f"{label}-{uuid.uuid4().hex}")
        path = self._path(folder)
        self._system.mkdirs(path)
        return folder, path

    def session_folder(self, parent: str, label: str) -> str:
        """Create a temporary folder in ``parent`` that is deleted when the application exits."""
        folder, path = self._new_folder(parent, label)
        self._system.deleteOnExit(path)
        return folder

    @contextmanager
    def step_folder(self, parent: str, label: str) -> Iterator[str]:
        """Yield a temporary folder in ``parent`` that is deleted on success and kept on failure."""
        folder, path = self._new_folder(parent, label)
        yield folder
        self._system.delete(path, True)
