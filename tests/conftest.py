import os
from pathlib import Path

import pytest

from lapsewatch.session import build_session
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_caching(spark, monkeypatch):
    """Fail if a DataFrame is cached or locally checkpointed, since executor memory does not scale with table size."""
    for method in ("persist", "cache", "localCheckpoint"):
        monkeypatch.setattr(
            type(spark.range(0)),
            method,
            lambda df, *_, **__: pytest.fail(f"{df} was cached."),
        )


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), shops.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"), {})
