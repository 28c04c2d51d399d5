"""File listing and small text file I/O on any Hadoop-compatible filesystem."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern`` under ``folder``, relative to ``folder``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = fs.globStatus(path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def total_bytes(spark: SparkSession, files: Iterable[str]) -> int:
    fs_paths = (_get_fs_and_path(spark, unquote(file)) for file in files)
    return sum(fs.getFileStatus(path).getLen() for fs, path in fs_paths)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the filesystem scheme Spark resolves it to."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
    fs, path = _get_fs_and_path(spark, file)
    if fs.exists(path):
        raise FileExistsError(file)
    temp_path = path.suffix(f".{uuid.uuid4().hex[:12]}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"Could not create {file}.")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return bool(find(spark, folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the success marker, unless Spark's writer has already done so."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _get_fs_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder. The library deletes only these folders, and only through their owner."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"

    def discard(self) -> None:
        fs, path = _get_fs_and_path(self._spark, self.path)
        fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
