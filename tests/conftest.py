"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from garimpo.operators.leads import build_leads
from garimpo.plans.scratch import materialize
from garimpo.queries.inputs import QueryInputs
from garimpo.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with a few thousand leads."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with many nulls, duplicates, ties and malformed values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty input tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, companies=0)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> QueryInputs:
    return QueryInputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def awkward_leads(awkward):
    """The full leads table built from the edge-case registry."""
    return materialize(
        build_leads(awkward.extract, awkward.partners, awkward.scoring).repartition(4)
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so that small tables are shuffled like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
