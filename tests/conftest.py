import importlib
import os

import pytest

from tests import made_up
from tests.helpers import write_tables
from wardbook.session import build_session


@pytest.fixture(scope="session", autouse=True)
def pandas_loaded():
    """Preload pandas so that Arrow's lazy import does not count against a Hypothesis deadline."""
    importlib.import_module("pandas")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("work")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Synthetic tables, with each code map and list padded past 100 codes as in a large hospital group."""
    tables = made_up.tables(seed=7)
    entries = tables["code_maps"]
    for map_name in sorted({entry["map_name"] for entry in entries}):
        max_entry_no = max(entry["entry_no"] for entry in entries)
        entries += [
            {
                "entry_no": max_entry_no + n,
                "map_name": map_name,
                "code": f"spare {n}",
                "label": "Spare",
            }
            for n in range(1, 121)
        ]
    return tables


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def eager_consolidation(monkeypatch):
    """Lower the store compaction threshold to two appends so that short tests trigger it."""
    monkeypatch.setattr("wardbook.sources.store.MAX_FOLDERS_PER_MONTH", 2)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test against both the sample tables and the small, much dirtier synthetic tables."""
    return request.getfixturevalue(request.param)
