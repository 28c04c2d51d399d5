"""Ingestion of raw review files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import exploration_report
from starloom.operators.review_lines import faulty_lines, parse_reviews
from starloom.schemas import RATING_COLUMNS
from starloom.sources.review_files import read_lines, scan_reviews
from starloom.sources.versions import publish
from starloom.workspace import checkpoint, stage


def ingest(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Publish the reviews from all files as one typed table, numbered in file order."""
    return publish(scan_reviews(spark, input_dir), table_dir)


def explore(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the exploration report for a directory of files, decompressing and parsing them only once."""
    ratings = stage(parse_reviews(read_lines(spark, input_dir)).select(*RATING_COLUMNS))
    return exploration_report(ratings.frame)


def report_malformed_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Report the lines that ingestion skips or repairs, and quarantine the skipped ones unchanged for manual repair."""
    malformed = checkpoint(faulty_lines(lines)).frame
    publish(
        malformed.where("skipped").select("file_name", "line_no", "line_text"),
        quarantine_dir,
    )
    return malformed.select("file_name", "line_no", "n_fields", "fault", "skipped")
