"""Test that multi-step operators recover from executor loss, clean up intermediate data and avoid cross joins."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from starloom import workspace
from starloom.llm import queries
from tests.comparing import assert_same_rows, recorded_plans, collect_rows
from tests.test_lost_executors import simulate_executor_loss

MULTI_STEP_QUERIES = [
    queries.quality_resampling,
    queries.suffix_array_dedup,
    queries.minhash_near_dedup,
]


@pytest.mark.parametrize("query", MULTI_STEP_QUERIES)
def test_operator_recovers_from_executor_loss_after_each_step(
    spark, tiny_shop, monkeypatch, query
):
    expected = collect_rows(query(spark, tiny_shop))
    original_measured = workspace._measured

    def measure_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_measured(*args)

    monkeypatch.setattr(workspace, "_measured", measure_after_executor_loss)
    with workspace.temporary_tables(spark):
        assert_same_rows(query(spark, tiny_shop), expected)
        scratch_dir = Path(
            workspace.new_folder_path(spark, "probe").removeprefix("file:")
        ).parent
        assert [folder.name.split("-")[0] for folder in scratch_dir.iterdir()] == [
            "result"
        ]


def test_source_mix_avoids_cross_joins_and_python_udfs(spark, tiny_shop):
    with recorded_plans(spark) as plans:
        queries.plan_source_mix(
            queries.read_table(spark, tiny_shop, "documents")
        ).documents().collect()
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", "".join(plans)
    )
