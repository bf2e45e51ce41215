"""Queries that run the scheduled jobs, standalone or as part of a replay of all feeds."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.analytics.records import build_product_overview
from lotkeeper.jobs import periodic
from lotkeeper.jobs.replay import replay_feeds
from lotkeeper.plans.shared import (
    ALERT_MESSAGE,
    BLOCKED_PRODUCTS_CTE,
    EXPORTED_AT,
    create_scratch_warehouse,
)
from lotkeeper.sources.exports import read_table
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.tables import FEEDS, STORED


def low_stock_scan(
    spark: SparkSession, folder: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Run the daily low-stock scan and return the alerts it wrote."""
    alerts = periodic.scan_low_stock(create_scratch_warehouse(spark, folder), as_of)
    return alerts.select("alert_id", "lot_id", "product_id", "message", "alerted_at")


LOW_STOCK_SCAN_SQL = f"""
SELECT (SELECT coalesce(max(alert_id), 0) FROM scan_alerts)
        + row_number() OVER (ORDER BY lot_id) AS alert_id,
    lot_id, product_id, {ALERT_MESSAGE} AS message, TIMESTAMP '2024-12-01' AS alerted_at
FROM stock JOIN products USING (product_id, status) WHERE status = 'activo' AND quantity < 10
"""


def run_scheduled_jobs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2024, 12, 8),
) -> DataFrame:
    """Run the scans, weekly reports and purges due in a date range and return the run log.

    Calling again with the same ``output`` folder resumes the range, skipping completed runs.
    """
    warehouse = (
        Warehouse(spark, output, folder)
        if output
        else create_scratch_warehouse(spark, folder)
    )
    return periodic.run_due_jobs(warehouse, first_day, last_day)


# A purge never deletes active products or their lots, so all scans in the range find the same lots.
RUN_SCHEDULED_JOBS_SQL = f"""
WITH {BLOCKED_PRODUCTS_CTE}, days AS (SELECT DATE '2024-12-01' + range::INT AS run_date FROM range(8))
SELECT run_date, 'scan' AS job, (SELECT count(*) FROM ({LOW_STOCK_SCAN_SQL})) AS rows_added,
    0::BIGINT AS products_deleted, 0::BIGINT AS lots_deleted, NULL::DECIMAL(20, 2) AS revenue
FROM days
UNION ALL
SELECT run_date, 'weekly', least(count(sale_id), 1), 0, 0, sum(total)::DECIMAL(20, 2)
FROM days LEFT JOIN product_sales ON date_trunc('week', sold_at)::DATE = run_date - 13
WHERE isodow(run_date) = 7 GROUP BY run_date
UNION ALL
SELECT run_date, 'purge', 0,
    (SELECT count(*) FROM products ANTI JOIN blocked_products USING (product_id)
     WHERE status = 'inactivo'),
    (SELECT count(*)
     FROM stock ANTI JOIN (FROM products WHERE status = 'activo') USING (product_id)),
    NULL
FROM days WHERE day(run_date) = 1
"""


def replay_all_changes(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Replay all six feeds and the scheduled jobs in one sequence; return final product states."""
    warehouse = create_scratch_warehouse(spark, folder)
    feeds = {feed: read_table(spark, folder, feed) for feed in FEEDS}
    replay_feeds(warehouse, feeds, first_day, last_day)
    snapshot = warehouse.snapshot()
    return build_product_overview({table: snapshot.read(table) for table in STORED})
