"""Test helpers for order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a float tolerance. Rows are aligned by their non-float values first."""
    if isinstance(actual, (DataFrame, pa.Table)):
        actual = collect_rows(actual)
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all SQL executions in the block, including checkpoints and staging writes."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    prior_ids = {execution.executionId() for execution in list_executions()}
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() not in prior_ids
    ]


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Capture the shuffle write metrics (records, bytes) of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffles = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffles
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    status_store = spark._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    stages = map(status_store.lastStageAttempt, stage_ids)
    shuffles += [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(actual: Any, expected: Any) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return False
