"""A Parquet table that is fully rewritten and switches to the new version atomically."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.tables import Schema, schema_to_ddl, create_empty_dataframe

_VERSION_FILE = "_VERSION"


class SnapshotTable:
    """A single-writer table whose snapshots alternate between two folders.

    Each write targets the inactive folder, so it can be derived from the current snapshot, and a
    failed write leaves the table unchanged. A version file, written last, commits the snapshot. It
    also stores the writer's metadata about the rows, so data and metadata are always consistent.
    """

    def __init__(self, spark: SparkSession, root: str, schema: Schema):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._files = HadoopFileSystem(spark, root)

    def read(self) -> DataFrame:
        """Read the current snapshot. It remains valid until the second write after this call."""
        version = self._note()["version"]
        if version == 0:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(schema_to_ddl(self.schema)).parquet(
            self._folder(version)
        )

    def contents(self) -> Any:
        """Return the writer's metadata for the current snapshot, or None."""
        return self._note()["contents"]

    def write(self, df: DataFrame, contents: Any = None) -> None:
        """Commit ``df`` as a new snapshot, described by the small JSON value ``contents``."""
        version = self._note()["version"] + 1
        folder = self._folder(version)
        df.select(*self.schema).write.parquet(folder, mode="overwrite")
        metadata = {"version": version, "contents": contents}
        self._files.write_note(join_path(folder, _VERSION_FILE), metadata)

    def _folder(self, version: int) -> str:
        return join_path(self.root, "odd" if version % 2 else "even")

    def _note(self) -> dict[str, Any]:
        metadata_entries = (
            self._files.read_note(join_path(self._folder(n), _VERSION_FILE))
            for n in (0, 1)
        )
        default_metadata = {"version": 0, "contents": None}
        return max(
            filter(None, metadata_entries),
            key=lambda entry: entry["version"],
            default=default_metadata,
        )
