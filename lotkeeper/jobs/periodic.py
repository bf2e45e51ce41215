"""Scheduled jobs: a daily low-stock scan, a weekly report on Sundays and a monthly purge.

They are due at midnight, in that order. ``run_due_jobs`` is idempotent because each run is logged
in the same commit as its writes, so an external scheduler can safely call it repeatedly with any
date range.
"""

from collections.abc import Sequence
from concurrent.futures import Future
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit

from lotkeeper.functions.calendar import to_calendar_date, list_days, timestamp_lit
from lotkeeper.jobs.intake import append_with_ids
from lotkeeper.jobs.reports import append_unreported_weeks
from lotkeeper.jobs.retention import purge_obsolete
from lotkeeper.jobs.runs import (
    JOBS,
    claim_run,
    claim_runs,
    is_due,
    build_run_log,
    format_run_name,
)
from lotkeeper.operators.alerts import scan_alerts
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.reports import weekly_totals
from lotkeeper.rules import LOW_STOCK_THRESHOLD, Mode
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import JOB_RUNS, PRODUCTS, SALES, SCAN_ALERTS, STOCK

# Offset from the start of a week to the Sunday on which it is reported: the first Sunday after the
# week ends or, in literal mode, the Sunday on which it starts.
REPORT_DELAYS = {Mode.INTENDED: timedelta(days=13), Mode.LITERAL: timedelta()}


def scan_low_stock(
    warehouse: Warehouse, as_of: datetime, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Run and log a low-stock scan, at most once per ``as_of`` timestamp, and return its alerts."""
    with warehouse.change() as txn:
        if claim_run(txn, "scan", as_of):
            alerts = append_scan_alerts(
                txn, _compute_scan_alerts(txn, [as_of], threshold)
            ).result()
            txn.append(
                JOB_RUNS,
                build_scan_log(alerts, [as_of], format_run_name("scan", at=as_of)),
            )
    is_current_run = col("lot_id").isNotNull() & (
        col("alerted_at") == timestamp_lit(as_of)
    )
    return warehouse.read(SCAN_ALERTS).filter(is_current_run)


def run_due_jobs(
    warehouse: Warehouse, start_date: date, end_date: date, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Execute the pending runs in an inclusive date range, and return the log of all due runs.

    Only a purge changes the input of later runs, so all scans and reports up to the next purge
    are batched into a single pass and commit.
    """
    for days in periods(start_date, end_date):
        with warehouse.change() as txn:
            run_logs = []
            if scan_days := claim_runs(txn, "scan", days):
                alerts = _compute_scan_alerts(txn, scan_days)
                append_scan_alerts(txn, alerts)
                run_logs.append(build_scan_log(alerts, scan_days))
            if report_days := claim_runs(txn, "weekly", days, mode):
                sales = read_sales_for_reports(txn, report_days, mode)
                run_logs.append(report_due_weeks(txn, sales, report_days, mode))
            if run_logs:
                txn.append(JOB_RUNS, union_by_name(*run_logs))
        if is_due("purge", days[-1]):
            purge_obsolete(warehouse, days[-1], mode)
    is_scheduled = col("job").isin([format_run_name(job, mode) for job in JOBS])
    in_range = col("run_date").between(start_date, end_date)
    return warehouse.read(JOB_RUNS).filter(is_scheduled & in_range)


def periods(start_date: date, end_date: date) -> list[list[date]]:
    """Split a date range into batches of days, starting a new batch after each purge day."""
    batches: list[list[date]] = [[]]
    for day in list_days(start_date, end_date):
        batches[-1].append(day)
        if is_due("purge", day):
            batches.append([])
    return [days for days in batches if days]


def append_scan_alerts(txn: Change, alerts: DataFrame) -> Future[DataFrame]:
    """Append scan alerts with new ids."""
    return append_with_ids(txn, SCAN_ALERTS, alerts, ["alerted_at", "lot_id"])


def build_scan_log(
    alerts: DataFrame, days: Sequence[date], run_name: str = "scan"
) -> DataFrame:
    """Build the run log rows for the scans that raised these alerts."""
    metrics = alerts.select(
        to_calendar_date("alerted_at").alias("run_date"), lit(1).alias("rows_added")
    )
    return build_run_log(run_name, days, metrics)


def read_sales_for_reports(
    txn: Change, report_days: Sequence[date], mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Read the stored sales for the weeks that are reported on the given Sundays."""
    first_week, last_week = (
        report_days[index] - REPORT_DELAYS[mode] for index in (0, -1)
    )
    return txn.before.read_between(SALES, first_week, last_week + timedelta(weeks=1))


def report_due_weeks(
    txn: Change,
    sales: DataFrame,
    report_days: Sequence[date],
    mode: Mode = Mode.INTENDED,
) -> DataFrame:
    """Append the weekly report due on each given Sunday, and return the run log rows."""
    run_date = date_add("week_start", REPORT_DELAYS[mode].days)
    new_reports = append_unreported_weeks(
        txn, weekly_totals(sales, mode).filter(run_date.isin(*report_days)), mode
    )
    metrics = new_reports.select(
        run_date.alias("run_date"), lit(1).alias("rows_added"), "revenue"
    )
    return build_run_log(format_run_name("weekly", mode), report_days, metrics)


def _compute_scan_alerts(
    txn: Change, scan_times: Sequence[date], threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    return scan_alerts(txn.read(PRODUCTS), txn.read(STOCK), scan_times, threshold)
