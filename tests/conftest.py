from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom import settings as limits
from starloom.session import DEFAULT_SETTINGS, session_settings
from tests import awkward_shop

# Lower the thresholds so that small test tables exercise the large-scale code paths.
LARGE_SCALE_SETTINGS = {
    limits.BROADCAST_BYTES.name: "0",
    limits.HOT_KEY_ROWS.name: "40",
    limits.SEARCH_BLOCK_BYTES.name: "8192",
    limits.SHARDS_PER_BUCKET.name: "2",
    limits.CHUNK_LINES.name: "45",
    limits.LARGE_FILE_BYTES.name: "1000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        **DEFAULT_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.python.unix.domain.socket.enabled": "true",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-table and large-table execution strategies."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def tiny_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_shop.write(
        awkward_shop.generate_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset that is empty except for the two dense layers that every model has."""
    layers = {
        name: rows
        for name, rows in awkward_shop.generate_tables().items()
        if name.endswith("dense_layers")
    }
    return awkward_shop.write(layers, tmp_path_factory.mktemp("empty"))
