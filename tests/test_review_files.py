"""Tests for raw file ingestion: line parsing, type casting, row numbering across files, and reruns.

The malformed lines in these tests are synthetic.
"""

from __future__ import annotations

import gzip
import itertools

import pytest
from starloom.plans.ingest import ingest, report_malformed_lines
from starloom.schemas import TABLE_SCHEMAS
from starloom.session import create_small_df
from starloom.sources.tables import read_table
from starloom.sources.versions import read_published
from tests.comparing import assert_same_rows, recorded_plans


def reference_split_line(line: str) -> list[str]:
    fields, pos = [], 0
    while True:
        quoted_text = ""
        if line[pos : pos + 1] == '"':
            pos += 1
            while pos < len(line) and (line[pos] != '"' or line[pos : pos + 2] == '""'):
                quoted_text += line[pos]
                pos += 2 if line[pos] == '"' else 1
            pos += 1
        end = line.find("\t", pos)
        if end < 0:
            return [*fields, quoted_text + line[pos:]]
        fields.append(quoted_text + line[pos:end])
        pos = end + 1


def write_gzip(path, *lines: str, ending: str = "\n") -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(gzip.compress(ending.join(lines).encode()))


def test_ingest_writes_once_and_counts_quoted_tabs_consistently_with_parser(
    spark, tmp_path
):
    tabs = "\t" * 20
    write_gzip(
        tmp_path / "files/a.tsv.gz",
        "",
        f'US\t0\t"{tabs}"',
        f'US\t9\tx"{tabs}"',
        f'US\t1\t"{tabs}',
        "US\t2",
    )
    with recorded_plans(spark) as plans:
        ingested_df = ingest(spark, str(tmp_path / "files"), str(tmp_path / "table"))
    assert_same_rows(
        ingested_df.select("row_id", "customer_id"), [(0, 0), (1, 1), (2, 2)]
    )
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 1


def test_ingest_rerun_replaces_table(spark, tmp_path):
    input_dir = tmp_path / "files"
    table_path = str(tmp_path / "table")
    write_gzip(input_dir / "b.tsv.gz", "header", "US\t2")
    ingest(spark, str(input_dir), table_path)
    write_gzip(input_dir / "a.tsv.gz", "header", "US\t1")
    ingest(spark, str(input_dir), table_path)
    assert_same_rows(
        read_published(spark, table_path).select("row_id", "customer_id"),
        [(0, 1), (1, 2)],
    )


def test_only_skipped_lines_are_quarantined(spark, tmp_path):
    raw_lines = ["header", "", "\t" * 15, "short", "\t" * 14, "US\tword" + "\t" * 13]
    lines_df = create_small_df(
        spark,
        [("f", line_number, line) for line_number, line in enumerate(raw_lines, 1)],
        TABLE_SCHEMAS["review_lines"],
    )
    assert_same_rows(
        report_malformed_lines(lines_df, str(tmp_path)).drop("file_name"),
        [
            (2, 0, "empty", True),
            (3, 16, "too_many", True),
            (4, 1, "too_few", False),
            (6, 15, "bad_value", False),
        ],
    )
    assert_same_rows(
        read_published(spark, str(tmp_path)), [("f", 2, ""), ("f", 3, "\t" * 15)]
    )
