"""Tests for the storage location and lifetime of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from lotkeeper.sources.scratch import materialize, new_scratch_path
from lotkeeper.tables import STOCK
from tests.support.rows import collect_sorted, create_df, lot


def mock_cluster_session(conf):
    """Return a mock SparkSession on a cluster; the paths used with it are test placeholders."""
    session = Mock(conf=conf)
    context = session.sparkContext
    context.master = "yarn"
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: setattr(
        context.getCheckpointDir, "return_value", path
    )
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(session, "table").startswith("hdfs:///shared/table-")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "table")


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    assert all(
        urlparse(path).path.startswith(checkpoint_dir) for path in df.inputFiles()
    )
    assert collect_sorted(df) == [(0,), (1,), (2,)]


def test_intermediate_files_are_deleted_when_transaction_ends(spark, warehouse_of):
    warehouse = warehouse_of()
    with warehouse.change() as txn:
        materialized_df = txn.hold(create_df(spark, STOCK, lot(1, 1, 5)))
        files = [Path(urlparse(path).path) for path in materialized_df.inputFiles()]
        txn.append(STOCK, materialized_df)
    assert files and not any(path.exists() for path in files)
    assert collect_sorted(warehouse.read(STOCK), "lot_id") == [(1,)]
