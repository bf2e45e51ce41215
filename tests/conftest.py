import os
from pathlib import Path

import pytest

from lotkeeper import Warehouse, build_session
from lotkeeper.operators import keyed
from lotkeeper.operators.skew import MAX_BROADCAST_BYTES_KEY, MIN_SLICE_ROWS_KEY
from tests.support.awkward import generate_edge_case_dataset
from tests.support.rows import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session that forces skew handling, disables broadcasts and uses a DST time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "8")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop():
    return generate_edge_case_dataset(seed=1)


@pytest.fixture(scope="session")
def shop_folder(shop, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), shop)


@pytest.fixture
def shop_warehouse(spark, shop_folder, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), shop_folder)


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from rows keyed by table name."""

    def build_warehouse(**rows_by_table):
        export_dir = tmp_path_factory.mktemp("shop")
        return Warehouse(
            spark,
            str(export_dir / "warehouse"),
            write_export(export_dir, rows_by_table),
        )

    return build_warehouse


@pytest.fixture
def narrowing(monkeypatch):
    """Force pruning by treating batches as far smaller than inventory, as in a long-lived stream."""
    monkeypatch.setattr(keyed, "_FAR_LARGER", 0)
    monkeypatch.setattr(keyed, "is_small", lambda df: df.columns == ["product_id"])
