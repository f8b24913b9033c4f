from __future__ import annotations

import os
from pathlib import Path

import pytest

from pageworth.operators import lookups
from pageworth.session import build_session
from tests.made_up import make_edge_case_logs, write_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Deliberately far from the logs' time zone, to expose any dependence on this setting.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def site(data_dir) -> str:
    """Return the path to a month of logs, large enough for some pages to be reported."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_site(tmp_path_factory) -> str:
    log_dir = tmp_path_factory.mktemp("messy")
    write_logs(log_dir, make_edge_case_logs(seed=8), prefix="outlet_")
    return write_logs(log_dir, make_edge_case_logs(seed=7))


@pytest.fixture
def large_tables(monkeypatch):
    """Treat every stored table as too large to broadcast, and lower the hot key threshold."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_ROWS_PER_KEY", 20)


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
