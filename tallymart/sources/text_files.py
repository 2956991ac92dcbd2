"""Read lines from plain text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.sources.filesystem import HadoopFileSystem, join_path
from tallymart.sources.scratch import session_folder
from tallymart.sources.task_files import FileCopySpec, run_copies


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _is_hidden_file(path: str) -> bool:
    """Return whether Spark readers skip the file because of its name prefix."""
    return bool(
        re.fullmatch(
            r"\..*|_(?!metadata|common_metadata)[^=]*", path.rpartition("/")[2]
        )
    )


def _stage_hidden_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a scratch folder with copies of the files under non-hidden names, keeping extensions."""
    folder = session_folder(spark, "hidden-files")
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    names = (f"{index}{path.rpartition('/')[2]}" for index, path in enumerate(paths))
    run_copies(
        spark,
        [
            FileCopySpec([path], join_path(folder, name))
            for path, name in zip(paths, names)
        ],
    )
    return folder


def read_lines(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the lines of a file, or of all top-level files in a folder, into column ``value``.

    Spark skips names that start with ``_`` or ``.``, so executors first copy those files to the
    shared scratch folder. Only Hadoop checksum files are excluded. Files in subfolders are never
    opened. Lines end in CRLF, CR or LF unless ``line_separator`` is given.
    """
    fs = HadoopFileSystem(spark, path)
    path = fs.qualified(path)
    pattern = _escape_glob(path)
    if fs.glob(pattern, folders=False):
        file_paths, folder_paths = [path], []
    elif fs.glob(f"{pattern}/*=*", folders=True):
        # Partition discovery would read key=value subfolders instead of the top-level files.
        file_paths, folder_paths = fs.glob(f"{pattern}/*", folders=False), []
    else:
        file_paths, folder_paths = list(
            filter(_is_hidden_file, fs.glob(f"{pattern}/[_.]*", False))
        ), [path]
    paths = folder_paths + [file for file in file_paths if not _is_hidden_file(file)]
    if hidden_files := [
        file for file in file_paths if _is_hidden_file(file) and fs.size(file)
    ]:
        paths.append(_stage_hidden_files(spark, hidden_files))
    return spark.read.text(list(map(_escape_glob, paths)), lineSep=line_separator)


def filter_top_level_lines(text_lines: DataFrame) -> DataFrame:
    """Keep only the lines from top-level files, excluding those in subfolders."""
    return text_lines.filter(~col("file_path").contains("/"))
