"""Copy files on executors so that the data never passes through the driver.

Tasks access shared disks, HDFS and object stores through Arrow file systems.
"""

from __future__ import annotations

import re
import shutil
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

_BUFFER_BYTES = 4 << 20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and move it to ``uri`` on success, so task retries are safe."""
    file_system, path = _resolve_file_system(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, path)


class FileCopySpec(NamedTuple):
    """A copy that writes ``heading`` followed by the concatenated ``sources`` to ``target``."""

    sources: Sequence[str]
    target: str
    heading: bytes = b""


def run_copies(spark: SparkSession, specs: Sequence[FileCopySpec]) -> None:
    """Run each copy in its own Spark task."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spec in (specs[index] for index in batch["id"].to_pylist()):
                with create_file(spec.target) as output:
                    output.write(spec.heading)
                    for source in spec.sources:
                        with open_file(source) as source_file:
                            shutil.copyfileobj(source_file, output, _BUFFER_BYTES)
            yield batch

    spark.range(len(specs), numPartitions=len(specs)).mapInArrow(
        copy_files, "id bigint"
    ).collect()
