"""Tests that jobs run in sequence on one warehouse never lose, mask or duplicate writes."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import pytest

from lotkeeper import Mode, Warehouse, tables
from lotkeeper.analytics.records import get_product_records
from lotkeeper.jobs import amendments, periodic, reports, retention, sales, stock
from lotkeeper.plans import streams as plans
from lotkeeper.plans.catalog import live_lookup
from lotkeeper.rules import MAX_DIRECT_SALE_ID
from lotkeeper.streaming import sales as sale_streams
from lotkeeper.streaming import stock as stock_streams
from lotkeeper.streaming.reports import total_incoming_weeks
from lotkeeper.streaming.running import backfill_feeds
from lotkeeper.tables import INCOMING_SALES, SALE_REQUESTS, SALES, STOCK, STOCK_UPDATES
from tests.support.bookkeeper import ReferenceModel, distinct
from tests.support.faults import stopped_at_commit
from tests.support.inbox import run_stream_job
from tests.support.rows import (
    LATER,
    NOON,
    assert_same_rows,
    collect_sorted,
    create_df,
    incoming_sale,
    lot,
    product,
    request,
    run_duckdb_sql,
    sale,
    update,
    write_export,
)

FIRST_OF_MONTH = datetime(2024, 12, 1)


@pytest.mark.parametrize("is_large", [False, True])
def test_deduplication_keeps_earliest_conflicting_request(
    spark, slicing_spark, tmp_path, is_large
):
    spark = slicing_spark if is_large else spark
    export_dir = write_export(
        tmp_path, {"products": [product(1)], "stock": [lot(1, 1, 50)]}
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), export_dir)
    for request_id in (1, 2):
        versions = [
            request(request_id, 1, 3 + n, LATER + timedelta(hours=n)) for n in range(30)
        ]
        sales.process_sales(
            warehouse, create_df(spark, SALE_REQUESTS, *reversed(versions))
        )
        assert collect_sorted(warehouse.read(STOCK), "quantity") == [
            (50 - 3 * request_id,)
        ]


@pytest.mark.parametrize(
    "jobs", [*permutations([sale_streams.take_sales, total_incoming_weeks])]
)
def test_sales_ingestion_and_weekly_aggregation_are_order_independent(
    shop, shop_folder, shop_warehouse, jobs
):
    for job in jobs:
        run_stream_job(shop_warehouse, job, INCOMING_SALES, shop[INCOMING_SALES.name])
    reference = ReferenceModel(shop)
    for row in distinct(shop, INCOMING_SALES):
        reference.sell(row, row.received_at)
    reference.assert_matches(shop_warehouse, SALES, tables.MOVEMENTS, STOCK)
    _, expected_weeks = run_duckdb_sql(plans.STREAM_WEEKLY_SALES_SQL, shop_folder)
    assert_same_rows(
        shop_warehouse.read(tables.WEEKLY_INTAKE).collect(), expected_weeks
    )


def test_request_sale_ids_do_not_collide_with_future_direct_sales(warehouse_of):
    warehouse = warehouse_of(
        products=[product(1)], stock=[lot(1, 1, 50)], product_sales=[sale(1, 1)]
    )
    for event_id in (2, 3):
        run_stream_job(
            warehouse,
            sale_streams.answer_requests,
            SALE_REQUESTS,
            [request(event_id, 1, 1)],
        )
        run_stream_job(
            warehouse,
            sale_streams.take_sales,
            INCOMING_SALES,
            [incoming_sale(event_id, 1, 10)],
        )
    ids = [sale_id for (sale_id,) in collect_sorted(warehouse.read(SALES), "sale_id")]
    assert ids == [1, 2, 3, MAX_DIRECT_SALE_ID + 1, MAX_DIRECT_SALE_ID + 2]
    assert collect_sorted(warehouse.read(STOCK), "quantity") == [(28,)]


def test_combined_sales_and_requests_stream_recovers_from_interruption(
    shop, shop_folder, shop_warehouse
):
    args = shop_warehouse, sale_streams.sell_side_by_side, shop_folder
    with stopped_at_commit(2, published=True):
        backfill_feeds(*args, INCOMING_SALES, SALE_REQUESTS)
    backfill_feeds(*args, INCOMING_SALES, SALE_REQUESTS)

    reference = ReferenceModel(shop)
    other_feeds = set(tables.FEEDS) - {INCOMING_SALES, SALE_REQUESTS}
    reference.replay(
        shop | {feed.name: [] for feed in other_feeds},
        first_day=date.max,
        last_day=date.min,
    )
    reference.assert_matches(shop_warehouse)


def test_requests_are_streamed_when_direct_sales_feed_is_empty(spark, tmp_path):
    dataset = {
        "products": [product(1)],
        "stock": [lot(1, 1, 5)],
        "sale_requests": [request(1, 1, 2)],
    }
    result_df = plans.stream_sales_and_requests(spark, write_export(tmp_path, dataset))
    assert collect_sorted(result_df, "source", "balance_after") == [("request", 3)]


def test_availability_and_alert_streams_do_not_duplicate_alerts(shop, shop_warehouse):
    updates = sorted(shop[STOCK_UPDATES.name], key=lambda row: row[0])
    run_stream_job(
        shop_warehouse, stock_streams.alert_on_updates, STOCK_UPDATES, updates[:100]
    )
    with stopped_at_commit(published=True):
        run_stream_job(
            shop_warehouse,
            stock_streams.track_availability,
            STOCK_UPDATES,
            updates[100:],
        )
    reference = ReferenceModel(shop)
    for row in distinct(shop, STOCK_UPDATES, "update_id"):
        reference.update(row)
    reference.assert_matches(
        shop_warehouse, tables.PRODUCTS, STOCK, tables.UPDATE_ALERTS
    )
    for job in (stock_streams.track_availability, stock_streams.alert_on_updates):
        run_stream_job(shop_warehouse, job, STOCK_UPDATES)
    reference.assert_matches(shop_warehouse, tables.UPDATE_ALERTS)


@pytest.mark.parametrize("by_hand_first", [True, False])
def test_job_run_is_recorded_once_whether_manual_or_scheduled(
    warehouse_of, by_hand_first
):
    warehouse = warehouse_of(
        products=[
            product(1),
            product(2, status="inactivo"),
            product(3, status="inactivo"),
        ],
        stock=[lot(1, 1, 9), lot(2, 2, 5)],
        stock_movements=[(1, 3, 0, "ajuste", NOON)],
    )
    run_date = FIRST_OF_MONTH.date()
    if not by_hand_first:
        periodic.run_due_jobs(warehouse, run_date, run_date)
    assert periodic.scan_low_stock(warehouse, FIRST_OF_MONTH).count() == 1
    periodic.scan_low_stock(warehouse, FIRST_OF_MONTH + timedelta(hours=9))
    audit_df = retention.purge_obsolete(warehouse, FIRST_OF_MONTH)
    assert collect_sorted(audit_df, "product_id", "deleted") == [(2, True), (3, False)]
    runs_df = periodic.run_due_jobs(warehouse, run_date, run_date).drop(
        "run_date", "revenue"
    )
    assert collect_sorted(runs_df) == [
        ("purge", 0, 1, 1),
        ("scan", 1, 0, 0),
        ("weekly", 0, 0, 0),
    ]
    assert warehouse.read(tables.JOB_RUNS).count() == 4


def test_literal_schedule_reports_current_week_and_aborts_blocked_purge(warehouse_of):
    warehouse = warehouse_of(
        products=[product(1, status="inactivo"), product(2, status="inactivo")],
        product_sales=[
            sale(1, 1, at=None),
            sale(2, 9, at=LATER),
            sale(3, 9, total="1", at=NOON),
        ],
    )
    runs_df = periodic.run_due_jobs(
        warehouse, *[FIRST_OF_MONTH.date()] * 2, Mode.LITERAL
    )
    assert collect_sorted(runs_df, "job", "products_deleted", "revenue") == [
        ("purge_literal", 0, None),
        ("scan", 0, None),
        ("weekly_literal", 0, Decimal(10)),
    ]


def test_purged_product_is_restocked_once_and_can_be_sold(spark, warehouse_of):
    warehouse = warehouse_of(
        products=[product(1, status="inactivo")], stock=[lot(7, 1, 0)]
    )
    updates_df = create_df(
        spark, STOCK_UPDATES, update(1, 3, product_id=1), update(2, 20, product_id=1)
    )
    retention.purge_inactive_stock(warehouse)
    stock.set_stock(warehouse, updates_df.filter("update_id = 1"))
    stock.restock_products(warehouse, updates_df)
    sales.process_sales(warehouse, create_df(spark, SALE_REQUESTS, request(1, 1, 5)))
    for job in (stock.restock_products, stock.set_stock, stock.alert_on_updates):
        job(warehouse, updates_df)
    assert collect_sorted(warehouse.read(STOCK), "lot_id", "quantity") == [(8, 15)]
    assert collect_sorted(warehouse.read(tables.PRODUCTS), "status") == [("activo",)]
    assert warehouse.read(tables.UPDATE_ALERTS).isEmpty()


def test_live_lookup_reflects_four_sequential_jobs(spark, shop, shop_folder):
    reference = ReferenceModel(shop)
    for feed, apply_row in (
        (tables.PRODUCT_EDITS, reference.edit),
        (STOCK_UPDATES, reference.update),
    ):
        for row in distinct(shop, feed):
            apply_row(row)
    for row in distinct(shop, SALE_REQUESTS):
        reference.request(row)
    for row in distinct(shop, INCOMING_SALES, "sold_at", "sale_id"):
        reference.sell(row, row.sold_at)
    table_dfs = {
        table: create_df(
            spark,
            table,
            *(vars(r).values() for r in rows.values() if r.product_id == 0)
        )
        for table, rows in reference.rows.items()
    }
    actual_df = live_lookup(spark, shop_folder)
    expected_df = get_product_records(table_dfs, 0)
    assert dict(actual_df.dtypes)["quantity"] == "bigint"
    assert collect_sorted(actual_df.drop("row_id")) == collect_sorted(
        expected_df.drop("row_id")
    )


def test_corrections_apply_once_ignore_stale_versions_and_update_totals(
    spark, warehouse_of
):
    warehouse = warehouse_of(products=[product(1)], product_sales=[sale(1, 1, 1)])
    stale = incoming_sale(1, 1, 2)
    latest = incoming_sale(1, 1, 3, at=LATER + timedelta(1))
    reports.refresh_product_totals(warehouse)
    for rows in ([latest, incoming_sale(2, 9)], [stale, incoming_sale(2, 9)]):
        amendments.correct_sales(warehouse, create_df(spark, INCOMING_SALES, *rows))
    reports.refresh_product_totals(warehouse)
    assert collect_sorted(warehouse.read(SALES), "sale_id", "quantity", "sold_at") == [
        (1, 3, NOON)
    ]
    assert collect_sorted(warehouse.read(tables.SALE_CORRECTIONS), "old_quantity") == [
        (1,)
    ]
    assert collect_sorted(warehouse.read(tables.PRODUCT_TOTALS), "units_sold") == [(3,)]
    quarantined_df = warehouse.read(tables.CORRECTION_RECEIPTS.quarantine)
    assert collect_sorted(quarantined_df, "sale_id", "reason") == [
        (2, "product_id: unknown")
    ]


def test_merge_and_archive_preserve_rows_after_interruption_or_rerun(
    spark, warehouse_of
):
    dataset = {
        "products": [product(1), product(2), product(3, status="inactivo")],
        "stock": [lot(1, 2, 5), lot(2, 3, 5)],
        "product_sales": [sale(1, 2), sale(2, 3, at=None)],
        "update_alerts": [(4, 2, None, None)],
    }
    warehouse = warehouse_of(**dataset)
    groups_df = spark.sql("VALUES (1L, 'a'), (2L, 'a'), (0L, 'a')").toDF(
        "product_id", "group"
    )
    for job, *args in (
        (amendments.merge_products, groups_df),
        (amendments.archive_obsolete,),
    ):
        with stopped_at_commit(published=True):
            job(warehouse, *args, FIRST_OF_MONTH)
        job(warehouse, *args, FIRST_OF_MONTH)
    stock.alert_on_updates(
        warehouse, create_df(spark, STOCK_UPDATES, update(1, 2, lot_id=1))
    )

    def collect_product_refs(table):
        return collect_sorted(warehouse.read(table), table.id, "product_id")

    assert [
        collect_product_refs(table) for table in (tables.PRODUCTS, STOCK, SALES)
    ] == [[(1, 1)]] * 3
    assert collect_product_refs(tables.UPDATE_ALERTS) == [(4, 1), (5, 1), (6, 1)]
    assert collect_sorted(warehouse.read(tables.PRODUCT_MERGES)) == [
        (2, 1, FIRST_OF_MONTH)
    ]
    for table in (tables.PRODUCTS, STOCK, SALES):
        archived_df = warehouse.read(tables.ARCHIVES[table])
        assert collect_sorted(archived_df, *table.columns) == dataset[table.name][-1:]
