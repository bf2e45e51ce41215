"""Test batch job output, including failure recovery, idempotency and incremental input."""

from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotkeeper import Mode, tables
from lotkeeper.jobs import catalog, load, periodic, reports, retention, sales, stock
from lotkeeper.operators.reports import product_totals, weekly_totals
from lotkeeper.sources.exports import SchemaMismatchError, read_table
from tests.support.bookkeeper import ReferenceModel, distinct
from tests.support.faults import stopped_at_commit
from tests.support.rows import (
    to_arrow_table,
    assert_same_rows,
    collect_sorted,
    create_df,
    lot,
    product,
    request,
    sale,
    write_export,
)

# Case name -> (feed, job, reference model row handler, sort columns).
FEED_JOBS = {
    "imports": (
        tables.PRODUCT_IMPORTS,
        catalog.import_products,
        ReferenceModel.import_line,
        ["line_id"],
    ),
    "new products": (
        tables.PRODUCT_REQUESTS,
        catalog.add_products,
        ReferenceModel.add_product,
        [],
    ),
    "edits": (tables.PRODUCT_EDITS, catalog.update_products, ReferenceModel.edit, []),
    "updates": (tables.STOCK_UPDATES, stock.set_stock, ReferenceModel.update, []),
    "direct sales": (
        tables.INCOMING_SALES,
        sales.apply_sales,
        lambda model, row: model.sell(row, row.sold_at),
        ["sold_at", "sale_id"],
    ),
    "requests": (tables.SALE_REQUESTS, sales.process_sales, ReferenceModel.request, []),
    "literal requests": (
        tables.SALE_REQUESTS,
        partial(sales.process_sales, mode=Mode.LITERAL),
        partial(ReferenceModel.request, mode=Mode.LITERAL),
        [],
    ),
}


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_is_applied_exactly_once(spark, shop, shop_folder, shop_warehouse, name):
    feed, job, handler, sort_cols = FEED_JOBS[name]
    feed_df = read_table(spark, shop_folder, feed)
    model = ReferenceModel(shop)
    with stopped_at_commit():
        job(shop_warehouse, feed_df)
    assert shop_warehouse.snapshot().version == 0

    job(shop_warehouse, feed_df)
    job(shop_warehouse, feed_df)
    for row in distinct(shop, feed, *sort_cols):
        handler(model, row)
    model.assert_matches(shop_warehouse)

    receipts_df = shop_warehouse.snapshot().read_screened(tables.RECEIPTS[feed])
    assert collect_sorted(receipts_df, feed.id) == collect_sorted(
        feed_df.select(feed.id).distinct()
    )
    reasons = collect_sorted(
        shop_warehouse.read(tables.RECEIPTS[feed].quarantine), "reason"
    )
    assert reasons and all(reason for (reason,) in reasons)


@pytest.mark.usefixtures("narrowing")
@pytest.mark.parametrize("name", ["updates", "direct sales", "requests"])
def test_small_batch_matches_reference_with_product_pruning(
    spark, shop, shop_warehouse, name
):
    feed, job, handler, sort_cols = FEED_JOBS[name]
    batch = {feed.name: shop[feed.name][:25]}
    model = ReferenceModel(shop)
    job(shop_warehouse, create_df(spark, feed, *batch[feed.name]))
    for row in distinct(batch, feed, *sort_cols):
        handler(model, row)
    model.assert_matches(shop_warehouse)


def test_update_alerts_are_not_duplicated_across_jobs(
    spark, shop, shop_folder, shop_warehouse
):
    updates_df = read_table(spark, shop_folder, tables.STOCK_UPDATES)
    model = ReferenceModel(shop)
    stock.alert_on_updates(shop_warehouse, updates_df.filter("update_id < 100"))
    stock.alert_on_updates(shop_warehouse, updates_df.filter("update_id < 200"))
    stock.set_stock(shop_warehouse, updates_df)
    for row in distinct(shop, tables.STOCK_UPDATES):
        model.update(row)
    model.assert_matches(shop_warehouse, tables.UPDATE_ALERTS)


def test_refresh_statuses_updates_only_products(
    spark, shop, shop_folder, shop_warehouse
):
    stock.refresh_statuses(
        shop_warehouse, read_table(spark, shop_folder, tables.STOCK_UPDATES)
    )
    model = ReferenceModel(shop)
    model.assert_matches(shop_warehouse, tables.STOCK, tables.UPDATE_ALERTS)
    for row in distinct(shop, tables.STOCK_UPDATES):
        model.update(row)
    model.assert_matches(shop_warehouse, tables.PRODUCTS)


def test_totals_match_full_recompute_after_overlapping_ingests(
    spark, shop_folder, shop_warehouse
):
    incoming_df = read_table(spark, shop_folder, tables.INCOMING_SALES)

    def refresh_totals():
        reports.refresh_product_totals(shop_warehouse)
        reports.refresh_weekly_totals(shop_warehouse)

    refresh_totals()
    sales.ingest_sales(shop_warehouse, incoming_df.filter("sale_id < 2000"))
    with stopped_at_commit(2):
        refresh_totals()
    for _ in range(2):
        sales.ingest_sales(shop_warehouse, incoming_df)
        refresh_totals()

    sales_df = shop_warehouse.read(tables.SALES)
    aggregations = {
        tables.PRODUCT_TOTALS: product_totals,
        tables.WEEKLY_TOTALS: weekly_totals,
    }
    for table, aggregate in aggregations.items():
        assert collect_sorted(shop_warehouse.read(table)) == collect_sorted(
            aggregate(sales_df), *table.columns
        )


def test_sales_detail_quarantines_undated_and_orphaned_sales_once(warehouse_of):
    sale_rows = [sale(1, 1), sale(2, 1, at=None), sale(3, 9)]
    warehouse = warehouse_of(products=[product(1)], product_sales=sale_rows)
    for _ in range(2):
        reports.write_sales_detail(warehouse)
    assert collect_sorted(warehouse.read(tables.SALES_DETAIL), "sale_id") == [(1,)]
    quarantined = collect_sorted(
        warehouse.read(tables.SALES_DETAIL.quarantine), "sale_id", "reason"
    )
    assert quarantined == [(2, "sold_at: missing"), (3, "product_id: unknown")]


def test_price_sales_quarantines_invalid_requests(spark, warehouse_of):
    warehouse = warehouse_of(products=[product(1, price="10.00")])
    requests = [
        request(1, 1, 10**7),
        request(2, 9, 1),
        request(3, 1, None),
        request(4, 1, 1),
    ]
    sales.price_sales(warehouse, create_df(spark, tables.SALE_REQUESTS, *requests))
    assert collect_sorted(warehouse.read(tables.PRICED_SALES), "request_id") == [(4,)]
    assert collect_sorted(
        warehouse.read(tables.PRICED_SALES.quarantine), "request_id", "reason"
    ) == [
        (1, "total: out_of_range"),
        (2, "product_id: unknown"),
        (3, "quantity: missing"),
    ]


def test_weekly_reports_backfill_without_duplicates(shop_warehouse):
    for as_of in (date(2024, 10, 7), date(2024, 12, 1), date(2024, 12, 1)):
        reports.write_weekly_reports(shop_warehouse, as_of)
    weekly_df = weekly_totals(shop_warehouse.read(tables.SALES)).filter(
        "week_start < '2024-11-25'"
    )
    expected = [
        (report_id, *week)
        for report_id, week in enumerate(collect_sorted(weekly_df, "week_start"), 1)
    ]
    assert (
        collect_sorted(
            shop_warehouse.read(tables.WEEKLY_REPORTS), "report_id", "week_start"
        )
        == expected
    )


def test_low_stock_scan_is_idempotent_and_alerts_again_next_day(warehouse_of):
    warehouse = warehouse_of(
        products=[product(1)],
        stock=[lot(1, 1, 9), lot(2, 1, 10)],
        scan_alerts=[(7, 1, None, None)],
    )
    for day in (1, 1, 2):
        alerts_df = periodic.scan_low_stock(warehouse, datetime(2024, 12, day))
    assert collect_sorted(alerts_df, "alert_id", "lot_id") == [(9, 1)]
    assert collect_sorted(warehouse.read(tables.SCAN_ALERTS), "alert_id") == [
        (7,),
        (8,),
        (9,),
    ]


@pytest.mark.parametrize("fatal_commit", [2, 3])
def test_scheduled_jobs_resume_after_failure(shop, shop_warehouse, fatal_commit):
    days = [date(2024, 11, 30), *(date(2024, 12, day) for day in range(1, 16))]
    with stopped_at_commit(fatal_commit):
        periodic.run_due_jobs(shop_warehouse, days[0], days[-1])
    periodic.run_due_jobs(shop_warehouse, days[0], days[4])
    run_log_df = periodic.run_due_jobs(shop_warehouse, days[0], days[-1])

    model = ReferenceModel(shop)
    for day in days:
        model.start_day(day)
    model.assert_matches(shop_warehouse)
    assert_same_rows(run_log_df.collect(), model.runs)
    weekly_df = shop_warehouse.read(tables.WEEKLY_REPORTS).drop("report_id")
    assert_same_rows(weekly_df.collect(), model.weeks)


def test_delete_products_cascades_to_lots_and_skips_referenced_products(
    spark, warehouse_of
):
    warehouse = warehouse_of(
        products=[product(product_id) for product_id in (1, 2, 3)],
        stock=[lot(row_id, row_id, 5) for row_id in (1, 2, 3)],
        product_sales=[sale(1, 2)],
        update_alerts=[(1, 1, None, None)],
    )
    product_ids_df = spark.createDataFrame(
        [(1,), (1,), (2,), (99,)], "product_id bigint"
    )
    deleted_df = retention.delete_products(warehouse, product_ids_df)
    assert collect_sorted(deleted_df, "table_name", "row_id") == [
        ("products", 1),
        ("stock", 1),
    ]
    for table in (tables.PRODUCTS, tables.STOCK):
        assert collect_sorted(warehouse.read(table), "product_id") == [(2,), (3,)]
    assert retention.delete_products(warehouse, product_ids_df).isEmpty()


def test_load_is_atomic_and_preserves_all_rows(shop, shop_folder, warehouse_of):
    warehouse = warehouse_of(products=[product(1)])
    with stopped_at_commit():
        load.load_inventory(warehouse, shop_folder)
    assert collect_sorted(warehouse.read(tables.PRODUCTS), "product_id") == [(1,)]

    load.load_inventory(warehouse, shop_folder)
    for table in tables.STORED:
        written_df = warehouse.snapshot().read_screened(table)
        assert_same_rows(collect_sorted(written_df, *table.columns), shop[table.name])
    assert any(
        "month=undated" in path for path in warehouse.read(tables.SALES).inputFiles()
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda table: table.drop_columns("status"),
            "status should be string but is missing",
        ),
        (
            lambda table: table.set_column(2, "quantity", pa.array([1.5])),
            "int but is double",
        ),
    ],
)
def test_load_rejects_schema_mismatch(warehouse_of, tmp_path, damage, complaint):
    export_dir = write_export(tmp_path, {})
    pq.write_table(
        damage(to_arrow_table(tables.STOCK, [lot(1, 1, 5)])), tmp_path / "stock.parquet"
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        load.load_inventory(warehouse_of(), export_dir)


def test_validate_and_split_feeds_preserves_all_rows(
    spark, shop, shop_folder, shop_warehouse
):
    feed_dfs = {
        feed: read_table(spark, shop_folder, feed) for feed in tables.TYPED_FEEDS
    }
    load.validate_and_split_feeds(shop_warehouse, feed_dfs)
    for feed, table in tables.CHECKED_FEEDS.items():
        written_df = shop_warehouse.snapshot().read_screened(table)
        assert_same_rows(collect_sorted(written_df, *feed.columns), shop[feed.name])
