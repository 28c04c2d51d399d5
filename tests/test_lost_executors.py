"""Tests that results are unchanged when all executor state is lost mid-job."""

from __future__ import annotations

import numpy as np
import pytest
from starloom.queries import preparing, recommending
from tests.comparing import assert_same_rows, collect_rows
from tests.plain_model import collect_parameters


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    "query", [preparing.prepare_evaluation_data, recommending.similar_products]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, as_if_huge, query):
    result_df = query(spark, awkward)
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
