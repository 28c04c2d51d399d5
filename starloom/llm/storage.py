"""Executor-side access to files on shared cluster storage."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location (mounted folder, HDFS or object store) to a PyArrow file system and path."""
    local_path = re.sub(r"^file:/+", "/", location)
    if local_path.startswith("/"):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
