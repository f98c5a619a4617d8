from __future__ import annotations

import os

import pytest

from quayside import FileStore, FolderWarehouse, build_session
from tests.support.landing import LandingFolder
from tests.support.snapshots import SnapshotBuilder, build_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return build_edge_case_snapshot().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return SnapshotBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def store(landing) -> FileStore:
    return FileStore(str(landing.root))


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    return FolderWarehouse(spark, str(tmp_path / "tables"))
