from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.support import SHUFFLE_CONFIG, create_session
from wrackline.operators import components, joins, proximity, ranking
from wrackline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", config, memory="6g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def spread_out(spark) -> SparkSession:
    """Yield a session that forces large-scale code paths on small inputs: no broadcasts, many blocks, split hot keys."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MIN_PIECE_ROWS", 5)
        patch.setattr(ranking, "RUN_ROWS", 7)
        patch.setattr(proximity, "CUBE_CAPACITY", 8)
        patch.setattr(components, "EDGES_AT_ONCE", 60)
        yield create_session(spark, SHUFFLE_CONFIG)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_edge_case_tables()
    )


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that writes a data directory from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: awkward_data.write_tables(
        tmp_path_factory.mktemp("data"), tables
    )
