"""Tests for warehouse snapshots, atomic commits, failed transactions and compaction."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from lotkeeper import Warehouse, tables
from lotkeeper.jobs.load import compact
from lotkeeper.tables import PRODUCTS, SALES, STOCK
from tests.support.rows import collect_sorted, create_df, lot, product, sale


def collect_lot_quantities(source):
    return collect_sorted(source.read(STOCK), "lot_id", "quantity")


def test_new_warehouse_reads_export_in_place(warehouse_of):
    warehouse = warehouse_of(stock=[lot(1, 1, 5)])
    with warehouse.change():
        pass
    assert collect_lot_quantities(warehouse) == [(1, 5)]
    assert not Path(warehouse.folder.root).exists()


def test_snapshot_is_isolated_and_new_reader_sees_commit(spark, warehouse_of):
    warehouse = warehouse_of(stock=[lot(1, 1, 5)])
    before = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.append(STOCK, create_df(spark, STOCK, lot(2, 1, 6))).result()
        assert collect_lot_quantities(warehouse) == [(1, 5)]
    assert collect_lot_quantities(before) == [(1, 5)]
    assert collect_lot_quantities(Warehouse(spark, warehouse.folder.root)) == [
        (1, 5),
        (2, 6),
    ]


def test_failed_write_aborts_entire_transaction(spark, warehouse_of):
    warehouse = warehouse_of(stock=[lot(1, 1, 5)])
    failing_df = create_df(spark, PRODUCTS, product(1)).withColumn(
        "name", raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.change() as txn:
        txn.replace(STOCK, create_df(spark, STOCK, lot(2, 1, 6)))
        txn.append(PRODUCTS, failing_df)
    assert warehouse.snapshot().version == 0
    assert collect_lot_quantities(warehouse) == [(1, 5)]


def test_later_concurrent_commit_fails_with_conflict(spark, warehouse_of):
    warehouse = warehouse_of()
    with pytest.raises(FileExistsError), warehouse.change() as slow_txn:
        slow_txn.append(STOCK, create_df(spark, STOCK, lot(1, 1, 5)))
        with Warehouse(spark, warehouse.folder.root).change() as fast_txn:
            fast_txn.append(STOCK, create_df(spark, STOCK, lot(2, 1, 6)))
    assert collect_lot_quantities(warehouse) == [(2, 6)]


@pytest.mark.parametrize("max_patches", [16, 2])
def test_upsert_inserts_updates_deletes_and_reinserts(
    spark, warehouse_of, monkeypatch, max_patches
):
    monkeypatch.setattr("lotkeeper.sources.warehouse.MAX_PATCHES", max_patches)
    warehouse = warehouse_of(stock=[lot(1, 1, 5), lot(2, 1, 5)])
    steps = [
        ({2: 7, 3: 1}, [(1, 5), (2, 7), (3, 1)]),
        ({1: -1, 3: 2}, [(2, 7), (3, 2)]),
        ({3: -1, 9: -1}, [(2, 7)]),
        ({1: 4}, [(1, 4), (2, 7)]),
    ]
    for updates, expected in steps:
        updates_df = create_df(
            spark,
            STOCK,
            *(lot(lot_id, 1, quantity) for lot_id, quantity in updates.items())
        )
        with warehouse.change() as txn:
            txn.upsert(STOCK, updates_df, removed="quantity < 0")
        assert collect_lot_quantities(warehouse) == expected
    assert len(warehouse.snapshot().manifest.patches["stock"]) <= max_patches

    compact(warehouse, STOCK)
    assert collect_lot_quantities(warehouse) == expected
    assert len(warehouse.read(STOCK).inputFiles()) == 1


def test_highest_id_tracks_appends_and_persists_after_deletes(spark, warehouse_of):
    warehouse = warehouse_of(stock=[lot(-5, 1, 5)])
    with warehouse.change() as txn:
        assert (txn.highest_id(STOCK), txn.highest_id(PRODUCTS)) == (-5, 0)
        txn.append(STOCK, create_df(spark, STOCK, lot(40, 1, 6)))
    with warehouse.change() as txn:
        txn.replace(STOCK, create_df(spark, STOCK))
    with warehouse.change() as txn:
        assert txn.highest_id(STOCK) == 40


def test_date_range_read_prunes_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    timestamps = [
        datetime(2024, 9, 30),
        datetime(2024, 10, 1),
        datetime(2024, 10, 9),
        None,
    ]
    with warehouse.change() as txn:
        sales = [
            sale(sale_id, 1, at=sold_at) for sale_id, sold_at in enumerate(timestamps)
        ]
        txn.append(SALES, create_df(spark, SALES, *sales))
    range_df = warehouse.snapshot().read_between(
        SALES, date(2024, 10, 1), date(2024, 10, 9)
    )
    assert collect_sorted(range_df, "sale_id") == [(1,)]
    assert all("month=2024-10" in path for path in range_df.inputFiles())
    assert warehouse.read(SALES).count() == 4


def test_incremental_read_returns_appended_rows_once_across_compaction(
    spark, warehouse_of
):
    warehouse = warehouse_of(stock=[lot(1, 1, 5)])
    for lot_id in (2, 3):
        with warehouse.change() as txn:
            txn.append(STOCK, create_df(spark, STOCK, lot(lot_id, 1, 5)))
        compact(warehouse, STOCK)
    latest = warehouse.snapshot()
    assert collect_sorted(latest.appended_since(STOCK, 0), "lot_id") == [(2,), (3,)]
    assert collect_sorted(latest.appended_since(STOCK, 1), "lot_id") == [(3,)]
    assert latest.appended_since(STOCK, 3) is None


def test_compaction_auto_detects_fragmented_tables_and_quarantines(spark, warehouse_of):
    warehouse = warehouse_of(products=[product(1)])
    for lot_id in range(3):
        lots_df = create_df(spark, STOCK, lot(lot_id, 1, 5), lot(-1 - lot_id, 1, 5))
        with warehouse.change() as txn:
            reason = when(col("lot_id") < 0, "lot_id: negative")
            txn.append(STOCK, lots_df.withColumn("reason", reason), screened=True)
    before = warehouse.snapshot()
    compact(warehouse)
    after = warehouse.snapshot()
    assert collect_sorted(after.read_screened(STOCK)) == collect_sorted(
        before.read_screened(STOCK)
    )
    old_files, new_files = (
        set(snapshot.read_screened(STOCK).inputFiles()) for snapshot in (before, after)
    )
    assert [Path(path).name for path in old_files & new_files] == ["stock.parquet"]
    assert sorted(Path(path).parts[-3] for path in new_files - old_files) == [
        "stock",
        "stock_quarantine",
    ]
    assert after.read(PRODUCTS).inputFiles() == before.read(PRODUCTS).inputFiles()


def test_all_non_feed_tables_are_registered_as_persisted():
    declared_tables = {
        table for table in vars(tables).values() if isinstance(table, tables.Table)
    }
    assert declared_tables - set(tables.KEPT) == set(tables.FEEDS)


def test_compaction_skips_partitions_written_by_single_commit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for sale_id, month in enumerate([9, 10, 10]):
        with warehouse.change() as txn:
            txn.append(
                SALES,
                create_df(spark, SALES, sale(sale_id, 1, at=datetime(2024, month, 5))),
            )
    old_files = set(warehouse.read(SALES).inputFiles())
    compact(warehouse)
    new_files = set(warehouse.read(SALES).inputFiles())
    assert [Path(path).parent.name for path in new_files & old_files] == [
        "month=2024-09"
    ]
    assert [Path(path).parent.name for path in new_files - old_files] == [
        "month=2024-10"
    ]
    assert collect_sorted(warehouse.read(SALES), "sale_id") == [(0,), (1,), (2,)]
