"""Read and write WARC files as DataFrames with one record per row. Files are streamed, never fully loaded in memory."""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.arrays import slice_batches
from starloom.llm.storage import resolve_filesystem
from starloom.llm.warc.derivatives import derive_records
from starloom.llm.warc.records import (
    RECORD_END,
    MalformedRecord,
    block_length,
    parse_message,
)
from starloom.sources.files import find, mark_complete, qualify_path
from starloom.workspace import stage, temporary_tables

_BATCH_BYTES = 8 * 2**20
_READ_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into ``file``, ``record_no`` and ``record`` columns.

    Bytes between records are skipped. A truncated record is returned as is, and corrupt gzip data ends the file with
    a null record, so that :func:`derive_records` can report both cases.
    """
    paths_df = spark.read.format("binaryFile").load(path).select("path")
    return paths_df.mapInArrow(
        _read_files, "file string, record_no long, record binary"
    )


def write_warc(records: DataFrame, folder: str, extension: str = "warc.gz") -> int:
    """Write the non-null ``record`` values to a new folder, one gzip member each, and return the record count.

    Each partition is written to a temporary file and renamed on completion, so task retries create no duplicates.
    """
    spark = records.sparkSession
    if find(spark, folder, "*"):
        raise FileExistsError(folder)
    write = partial(
        _write_partition, folder=qualify_path(spark, folder), extension=extension
    )
    n_written = (
        records.select("record")
        .dropna()
        .mapInArrow(write, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    mark_complete(spark, folder)
    return n_written or 0


def build_derivatives(spark: SparkSession, crawl_path: str, output_dir: str) -> None:
    """Convert the WARC files at ``crawl_path`` to ``wat`` and ``wet`` files and a Parquet ``index`` in ``output_dir``."""
    with temporary_tables(spark):
        derived_df = stage(derive_records(read_warc(spark, crawl_path))).frame
        write_warc(
            derived_df.where(F.col("warc_type") == "metadata"),
            f"{output_dir}/wat",
            "warc.wat.gz",
        )
        write_warc(
            derived_df.where(F.col("warc_type") == "conversion"),
            f"{output_dir}/wet",
            "warc.wet.gz",
        )
        derived_df.drop("record").write.parquet(f"{output_dir}/index")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
    )
    rows, n_bytes = [], 0
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record_no, record in enumerate(_read_file(file)):
            rows.append({"file": file, "record_no": record_no, "record": record})
            n_bytes += len(record or b"")
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(file: str) -> Iterator[bytes | None]:
    fs, path = resolve_filesystem(file)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _READ_BYTES
    ) as reader:
        stream = (
            gzip.GzipFile(fileobj=reader, mode="rb")
            if reader.peek(2).startswith(_GZIP_MAGIC)
            else reader
        )
        try:
            while line := stream.readline(_READ_BYTES):
                if line.startswith(b"WARC/"):
                    yield _read_record(line, stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _read_record(version_line: bytes, stream: BinaryIO) -> bytes:
    parts = [version_line]
    while parts[-1].strip():
        parts.append(stream.readline(_READ_BYTES))
    try:
        remaining_bytes = block_length(parse_message(b"".join(parts)))
    except MalformedRecord:
        return b"".join(parts)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
        parts.append(chunk)
        remaining_bytes -= len(chunk)
    return b"".join(parts if remaining_bytes else [*parts, RECORD_END])


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, extension: str
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(
        batch["record"].to_pylist() for batch in slice_batches(batches, "record")
    )
    if (first_record := next(records, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    n_written = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for n_written, record in enumerate(chain([first_record], records), 1):
            stream.write(gzip.compress(record, compresslevel=6, mtime=0))
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.{extension}")
    yield pa.record_batch({"records": [n_written]})
