"""Test every query against its reference SQL and on empty tables."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starloom.session import session_settings
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_SCALE_SETTINGS
from tests.query_list import QUERIES

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]

# Expected row counts for the reports that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_matrix_shape": 1,
    "matrix_shape_by_threshold": 12,
    "validate_reviews": 8,
}


def run_all(spark, data_dir: str, query_names: Iterable[str]) -> dict[str, Future]:
    """Run queries concurrently, since planning dominates on small inputs. Failures are raised in each query's test."""
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda run=QUERIES[name].run: run(spark, data_dir).toArrow()
            )
            for name in query_names
        }


def selected(request, query_names: Iterable[str]) -> set[str]:
    """Return the subset of ``query_names`` whose tests are selected in this pytest session."""
    tests = (item for item in request.session.items if item.module is request.module)
    return {item.callspec.params["name"] for item in tests} & set(query_names)


@pytest.fixture(scope="module", params=["shop", "awkward", "awkward as if huge"])
def results(request, spark) -> tuple[str, dict[str, Future]]:
    data_dir = request.getfixturevalue(request.param.split()[0])
    with session_settings(
        spark, LARGE_SCALE_SETTINGS if "huge" in request.param else {}
    ):
        return data_dir, run_all(spark, data_dir, sorted(selected(request, WITH_SQL)))


@pytest.fixture(scope="module")
def results_without_data(request, spark, empty_shop) -> dict[str, Future]:
    return run_all(spark, empty_shop, sorted(selected(request, QUERIES)))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), QUERIES[name].sql, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(results_without_data, name):
    assert len(results_without_data[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
