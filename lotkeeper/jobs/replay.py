"""Backfill a warehouse by replaying a backlog of all six feeds."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, when

from lotkeeper import tables
from lotkeeper.functions.calendar import to_calendar_date, list_days, week_start
from lotkeeper.jobs import periodic
from lotkeeper.jobs.intake import (
    append_with_ids,
    get_last_request_sale_id,
    exclude_ingested_sales,
    filter_unprocessed,
)
from lotkeeper.jobs.runs import JOBS, claim_runs, build_run_log
from lotkeeper.jobs.stock import append_alerts
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import assign_ids
from lotkeeper.operators.requests import is_accepted
from lotkeeper.operators.sales import ledger_entry_columns
from lotkeeper.replay.cleanups import apply_cleanups
from lotkeeper.replay.journal import JOURNAL_ORDER, build_journal, is_from_feeds
from lotkeeper.replay.timelines import replay_journal
from lotkeeper.rules import Mode
from lotkeeper.sources.scratch import materialize
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import MOVEMENTS, PRODUCTS, SALES, SCAN_ALERTS, STOCK, Table


def replay_feeds(
    warehouse: Warehouse,
    feeds: Mapping[Table, DataFrame],
    start_date: date,
    end_date: date,
) -> None:
    """Apply all new feed rows in global arrival order, with the jobs scheduled in a date range.

    The result is the same as applying each change on arrival: request prices and alert messages
    use the catalog at that point in time, scans see the stock as of their midnight run, and a
    weekly report excludes sales that arrived after it ran. Rows before or after the date range
    are also applied, before the first run or after the last run respectively.

    Everything is written in one commit. Rows already processed by any job and completed runs are
    skipped.
    """
    with warehouse.change() as txn:
        scan_days, report_days, purge_days = (
            claim_runs(txn, job, list_days(start_date, end_date)) for job in JOBS
        )
        journal = _write_journal(txn, feeds)
        replayed = replay_journal(
            journal, txn.read(PRODUCTS), txn.read(STOCK), scan_days, purge_days
        )
        blocking_tables = SALES, MOVEMENTS, SCAN_ALERTS
        referenced_ids = [
            txn.read(table).select("product_id") for table in blocking_tables
        ]
        effects = apply_cleanups(replayed, union_by_name(*referenced_ids), purge_days)

        outcomes_future = txn.append(tables.REPLAY_OUTCOMES, effects.demands)
        scan_alerts_future = periodic.append_scan_alerts(txn, effects.scan_alerts)
        txn.upsert(PRODUCTS, effects.products, removed="deleted_at IS NOT NULL")
        txn.upsert(STOCK, effects.stock, removed="cleared_at IS NOT NULL")
        txn.append(tables.LOT_CHANGES, effects.lot_changes)
        append_alerts(txn, effects.update_alerts)
        sales = _record_sales(txn, outcomes_future.result().filter(is_accepted()))

        run_logs = [
            periodic.build_scan_log(scan_alerts_future.result(), scan_days),
            _log_purges(txn, effects.fates, purge_days),
        ]
        if report_days:
            report_delay = periodic.REPORT_DELAYS[Mode.INTENDED]
            arrived_before_report = to_calendar_date("at") < date_add(
                week_start("sold_at"), report_delay.days
            )
            reportable_sales = union_by_name(
                periodic.read_sales_for_reports(txn, report_days),
                sales.filter(arrived_before_report),
            )
            run_logs.append(
                periodic.report_due_weeks(txn, reportable_sales, report_days)
            )
        txn.append(tables.JOB_RUNS, union_by_name(*run_logs))


def _write_journal(txn: Change, feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Append new feed rows to the journal, quarantining invalid ones, and return the valid ones."""
    unprocessed_feeds = {
        feed: filter_unprocessed(txn.before, feed, df) for feed, df in feeds.items()
    }
    existing_sales = exclude_ingested_sales(
        txn.before, txn.read(SALES), feeds[tables.INCOMING_SALES]
    )
    entries = build_journal(
        unprocessed_feeds,
        existing_sales,
        txn.highest_id(PRODUCTS),
        txn.highest_id(STOCK),
    )
    journal = txn.append(tables.JOURNAL, entries, screened=True).result()
    is_new_product = is_from_feeds(tables.PRODUCT_IMPORTS, tables.PRODUCT_REQUESTS)
    # Sales created from requests get ids above all direct sales, even those that arrive later.
    max_ids = journal.agg(
        F.max(when(is_new_product, col("product_id"))),
        F.max(when(is_new_product, col("lot_id"))),
        F.max(when(is_from_feeds(tables.INCOMING_SALES), col("row_id"))),
    ).first()
    for table, max_id in zip((PRODUCTS, STOCK, SALES), max_ids):
        txn.reserve_ids(table, max_id)
    return journal


def _record_sales(txn: Change, accepted: DataFrame) -> DataFrame:
    """Append the sales and one movement per sale; direct sales keep their ids and timestamps."""
    direct_sales = accepted.filter(is_from_feeds(tables.INCOMING_SALES)).selectExpr(
        "*", "row_id AS sale_id"
    )
    sale_requests = accepted.filter(is_from_feeds(tables.SALE_REQUESTS)).selectExpr(
        "*", "row_id AS request_id"
    )
    request_sales = assign_ids(
        sale_requests, "sale_id", JOURNAL_ORDER, get_last_request_sale_id(txn)
    )
    sales = materialize(
        union_by_name(direct_sales, request_sales).withColumnRenamed(
            "stated_at", "sold_at"
        )
    )
    txn.append(SALES, exclude_ingested_sales(txn.before, sales, sales))
    movements = sales.withColumns(
        ledger_entry_columns(col("covered")) | {"moved_at": col("at")}
    )
    append_with_ids(txn, MOVEMENTS, movements, JOURNAL_ORDER)
    return sales


def _log_purges(
    txn: Change, purge_outcomes: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Append the purges' deletion counts per product, and return the run log rows."""
    removals = union_by_name(
        purge_outcomes.filter("lot_count > 0").selectExpr(
            "date(cleared_at) AS run_date", "product_id", "lot_count AS lots_deleted"
        ),
        purge_outcomes.selectExpr(
            "date(deleted_at) AS run_date", "product_id", "1 AS products_deleted"
        ),
    ).filter("run_date IS NOT NULL")
    txn.append(tables.REPLAY_REMOVALS, removals.fillna(0))
    return build_run_log("purge", days, removals)
