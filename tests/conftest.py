import os
from pathlib import Path

import pytest

from tests.books import Book, add_edge_case_rows
from tieout.runtime.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Extract timestamps fall on a different date in this time zone, which must not affect any result.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    # Allow one retry per task, since tasks are also retried on a cluster.
    session = build_local_session("tieout tests", "local[*,2]", "4g", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows added."""
    return add_edge_case_rows(Book.read(data_dir / "sf0.001")).write(
        tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def medium_source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture
def dest(tmp_path) -> str:
    return str(tmp_path / "dest")
