"""Tests for streaming jobs across micro-batches, duplicates, late data and restarts."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest

from lotkeeper import tables
from lotkeeper.plans import streams as plans
from lotkeeper.sources.deliveries import MAX_BATCH_BYTES_KEY, stream_in_batches
from lotkeeper.streaming import catalog, reports, sales, stock
from lotkeeper.streaming.running import backfill, run_available_now
from lotkeeper.tables import (
    INCOMING_SALES,
    PRODUCT_EDITS,
    SALE_REQUESTS,
    SALES,
    STOCK_UPDATES,
)
from tests.support.bookkeeper import ReferenceModel, distinct
from tests.support.faults import stopped_at_commit
from tests.support.inbox import run_stream_job
from tests.support.rows import (
    to_arrow_table,
    assert_same_rows,
    collect_sorted,
    lot,
    product,
    run_duckdb_sql,
    sale,
    update,
)


def run_stream_with_failures(warehouse, job, feed, shop, arrival_column=None):
    """Stream a feed in two batches and inject two failures into the second.

    The second batch also redelivers rows from the first, unless the feed is ``SALES``. One
    failure occurs before that batch is committed to the warehouse. The other occurs after the
    commit but before Spark checkpoints it, so the batch is replayed.
    """
    rows = list(shop[feed.name])
    if arrival_column:
        arrival_index = list(feed.columns).index(arrival_column)
        rows.sort(key=lambda row: (row[arrival_index], row[0]))
    first_batch = rows[: len(rows) // 2]
    second_batch = rows[len(rows) // 2 :]
    run_stream_job(warehouse, job, feed, first_batch)
    duplicates = [] if feed is SALES else Random(3).sample(first_batch, 20)
    with stopped_at_commit():
        run_stream_job(warehouse, job, feed, second_batch + duplicates)
    with stopped_at_commit(published=True):
        run_stream_job(warehouse, job, feed)
    run_stream_job(warehouse, job, feed)


def test_chained_sales_alert_and_status_jobs_process_exactly_once(shop, shop_warehouse):
    downstream_jobs = [sales.alert_on_sales, sales.switch_statuses_on_sales]
    early_sales = [
        row for row in shop[INCOMING_SALES.name] if row[-1] < datetime(2024, 12, 2)
    ]
    run_stream_job(shop_warehouse, sales.take_sales, INCOMING_SALES, early_sales)
    run_available_now(*(job(shop_warehouse) for job in downstream_jobs))
    run_stream_with_failures(
        shop_warehouse, sales.take_sales, INCOMING_SALES, shop, "received_at"
    )
    for job in downstream_jobs:
        for published in (False, True):
            with stopped_at_commit(published=published):
                run_available_now(job(shop_warehouse))
        run_available_now(job(shop_warehouse))

    reference = ReferenceModel(shop)
    for row in distinct(shop, INCOMING_SALES):
        reference.sell(row, row.received_at)
    reference.assert_matches(shop_warehouse)


def test_requests_are_processed_once_in_id_order(shop, shop_warehouse):
    run_stream_with_failures(
        shop_warehouse, sales.answer_requests, SALE_REQUESTS, shop, "request_id"
    )
    reference = ReferenceModel(shop)
    for row in distinct(shop, SALE_REQUESTS, "request_id"):
        reference.request(row)
    reference.assert_matches(shop_warehouse)


def test_out_of_order_edits_keep_latest_version(shop, shop_warehouse):
    run_stream_with_failures(shop_warehouse, catalog.merge_edits, PRODUCT_EDITS, shop)
    reference = ReferenceModel(shop)
    for row in distinct(shop, PRODUCT_EDITS):
        reference.edit(row)
    reference.assert_matches(shop_warehouse, tables.PRODUCTS)


def test_out_of_order_updates_alert_exactly_once(shop, shop_warehouse):
    run_stream_with_failures(
        shop_warehouse, stock.alert_on_updates, STOCK_UPDATES, shop
    )
    reference = ReferenceModel(shop)
    for row in distinct(shop, STOCK_UPDATES):
        reference.update(row)
    reference.assert_matches(shop_warehouse, tables.UPDATE_ALERTS)


# Maps each job to (input feed, arrival order column, output table, reference SQL).
STATEFUL_JOB_CASES = {
    stock.track_availability: (
        STOCK_UPDATES,
        "update_id",
        tables.AVAILABILITY,
        plans.STREAM_PRODUCT_STATUS_SQL,
    ),
    stock.bundle_alerts: (
        STOCK_UPDATES,
        None,
        tables.ALERT_BURSTS,
        plans.STREAM_ALERT_BURSTS_SQL,
    ),
    reports.total_incoming_weeks: (
        INCOMING_SALES,
        "received_at",
        tables.WEEKLY_INTAKE,
        plans.STREAM_WEEKLY_SALES_SQL,
    ),
    reports.total_literal_weeks: (
        SALES,
        None,
        tables.LIVE_LITERAL_WEEKS,
        plans.STREAM_WEEKLY_SALES_LITERAL_SQL,
    ),
    reports.report_sales: (
        SALES,
        None,
        tables.LIVE_SALES_REPORT,
        plans.STREAM_SALES_REPORT_SQL,
    ),
}


@pytest.mark.usefixtures("narrowing")
@pytest.mark.parametrize("job", STATEFUL_JOB_CASES)
def test_output_table_is_correct_after_failures_and_duplicates(
    shop, shop_folder, shop_warehouse, job
):
    feed, arrival_column, table, sql = STATEFUL_JOB_CASES[job]
    run_stream_with_failures(shop_warehouse, job, feed, shop, arrival_column)
    assert_same_rows(
        shop_warehouse.read(table).collect(), run_duckdb_sql(sql, shop_folder)[1]
    )


def test_interrupted_backfill_resumes_from_next_batch(shop_folder, shop_warehouse):
    run_backfill = partial(
        backfill, shop_warehouse, sales.ingest_sales, shop_folder, INCOMING_SALES
    )
    with stopped_at_commit(2):
        run_backfill("received_at")
    run_backfill("received_at")
    receipts_df = shop_warehouse.snapshot().read_screened(tables.INGEST_RECEIPTS)
    _, expected = run_duckdb_sql(plans.STREAM_SALES_INGEST_SQL, shop_folder)
    assert_same_rows(
        collect_sorted(receipts_df, "sale_id", "outcome"), [row[:2] for row in expected]
    )
    assert shop_warehouse.snapshot().version == 3


def test_multi_file_export_is_streamed_in_place(warehouse_of, tmp_path):
    sales_dir = tmp_path / "product_sales.parquet"
    sales_dir.mkdir()
    for sale_id in range(4):
        pq.write_table(
            to_arrow_table(SALES, [sale(sale_id, 1)]), sales_dir / f"{sale_id}.parquet"
        )
    warehouse = warehouse_of(products=[product(1)])
    backfill(warehouse, reports.report_sales, str(tmp_path), SALES, batches=2)
    assert collect_sorted(warehouse.read(tables.LIVE_SALES_REPORT), "units_sold") == [
        (4,)
    ]
    assert warehouse.snapshot().version == 2 and not warehouse.folder.exists("spool")


def test_product_dropped_from_report_reappears_with_cumulative_totals(warehouse_of):
    warehouse = warehouse_of(products=[product(1)])
    steps = [
        (2, "20.00", [(2, Decimal(20))]),
        (-2, "-15.00", []),
        (1, "10.00", [(1, Decimal(15))]),
    ]
    for sale_id, (quantity, total, expected) in enumerate(steps):
        run_stream_job(
            warehouse, reports.report_sales, SALES, [sale(sale_id, 1, quantity, total)]
        )
        assert (
            collect_sorted(
                warehouse.read(tables.LIVE_SALES_REPORT), "units_sold", "revenue"
            )
            == expected
        )


def test_large_backlog_is_split_into_batches_by_size(
    spark, shop, shop_folder, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "500")
    steps = list(
        stream_in_batches(
            session, shop_folder, SALE_REQUESTS, str(tmp_path), "request_id"
        )
    )
    batches = [
        pq.read_table(tmp_path / "inbox" / str(batch_id))
        for batch_id in range(len(steps))
    ]
    request_ids = [
        request_id
        for batch in batches
        for request_id in sorted(batch["request_id"].to_pylist())
    ]
    assert len(steps) > 5 and request_ids == sorted(
        row[0] for row in shop[SALE_REQUESTS.name]
    )


def test_weekly_totals_include_arbitrarily_late_sales(warehouse_of):
    warehouse = warehouse_of()
    job = reports.total_weeks
    sunday_night = datetime(2024, 10, 6, 23, 59, 59)
    for sale_id, sold_at in enumerate(
        [sunday_night, datetime(2024, 11, 4), sunday_night]
    ):
        run_stream_job(warehouse, job, SALES, [sale(sale_id, 1, at=sold_at)])
    weekly_counts = collect_sorted(
        warehouse.read(tables.LIVE_WEEKS), "week_start", "sale_count"
    )
    assert weekly_counts == [(date(2024, 9, 30), 2), (date(2024, 11, 4), 1)]


def test_late_alert_merges_adjacent_bursts_without_state_store(warehouse_of):
    warehouse = warehouse_of(stock=[lot(1, 1, 5)])
    job = stock.bundle_alerts
    timestamps = [
        datetime(2024, 12, 2) + timedelta(seconds=s) for s in (0, 7200, 10_801, 3600)
    ]
    updates = [
        update(update_id, 9 - update_id, lot_id=1, at=ts)
        for update_id, ts in enumerate(timestamps)
    ]
    run_stream_job(warehouse, job, STOCK_UPDATES, updates[:3])
    assert warehouse.read(tables.ALERT_BURSTS).count() == 3
    run_stream_job(warehouse, job, STOCK_UPDATES, updates[2:])
    assert collect_sorted(warehouse.read(tables.ALERT_BURSTS)) == [
        (1, timestamps[0], timestamps[1], 3, 6),
        (1, timestamps[2], timestamps[2], 1, 7),
    ]
    assert "state" not in warehouse.folder.names("checkpoints/bundle_alerts")
