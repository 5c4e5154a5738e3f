import os
from pathlib import Path

import pytest

from tributary.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the root directory of the sample landing zones."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, tables) -> str:
    """Provide the standard landing zone and, if available, one with extra nulls and duplicates."""
    landing_dir = tables / request.param
    if request.param == "odd" and not landing_dir.exists():
        pytest.skip("there is no landing zone with odd rows")
    return str(landing_dir)


@pytest.fixture
def own_shared_folder(monkeypatch, tmp_path_factory) -> Path:
    """Point the shared folder at a temporary directory isolated from other tests and sessions."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr("tributary.session.shared_folder", lambda _: str(shared_dir))
    return shared_dir


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.tributary.bytesPerTask", 8 << 10)
    yield
    spark.conf.unset("spark.tributary.bytesPerTask")


@pytest.fixture(params=[3600, 7])
def any_slice_width(request, spark):
    spark.conf.set("spark.tributary.sliceSeconds", request.param)
    yield
    spark.conf.unset("spark.tributary.sliceSeconds")
