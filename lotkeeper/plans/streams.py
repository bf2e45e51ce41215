"""Queries that backfill an entire feed through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lotkeeper import tables
from lotkeeper.jobs.sales import keep_ids_free
from lotkeeper.operators.sales import ledger_entry_columns
from lotkeeper.plans.catalog import EDITED_CATALOGUE_CTE
from lotkeeper.plans.reports import SALES_REPORT_SQL, WEEKLY_SALES_LITERAL_SQL
from lotkeeper.plans.sales import LEDGER_ENTRY_COLUMNS
from lotkeeper.plans.shared import (
    ACTIVE_TOTALS_CTE,
    ALERT_MESSAGE,
    CURRENT_LOTS_CTE,
    PAYMENT_IS_VALID,
    PRICED_REQUESTS_CTE,
    SALES_AGGREGATES,
    MATCHED_UPDATES_CTE,
    VALID_SALES_CTE,
    create_scratch_warehouse,
    build_request_fulfillment_cte,
    build_sales_fulfillment_cte,
    build_running_balance_cte,
)
from lotkeeper.plans.stock import LOW_STOCK_ALERTS_SQL, read_direct_update_alerts
from lotkeeper.rules import MAX_DIRECT_SALE_ID
from lotkeeper.sources.exports import read_table
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.streaming import catalog, reports, sales, stock
from lotkeeper.streaming.running import (
    StreamJob,
    backfill,
    backfill_feeds,
    run_available_now,
)
from lotkeeper.tables import INCOMING_SALES, SALES, STOCK_UPDATES, Table


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streamed sales and return each outcome, flagging sales over 24 hours late."""
    warehouse = _run_streaming_job(
        spark, folder, sales.ingest_sales, INCOMING_SALES, "received_at"
    )
    is_late_expr = "received_at - sold_at > INTERVAL 24 HOURS AS is_late"
    receipts_df = warehouse.snapshot().read_screened(tables.INGEST_RECEIPTS)
    return receipts_df.selectExpr(
        "sale_id", "outcome", "quantity", "total", "sold_at", is_late_expr
    )


STREAM_SALES_INGEST_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT sale_id,
    CASE WHEN sale_id IN (SELECT sale_id FROM product_sales) THEN 'already_stored'
        WHEN product_id IS NULL OR quantity IS NULL OR total IS NULL OR NOT {PAYMENT_IS_VALID}
            THEN 'invalid'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        ELSE 'appended' END AS outcome,
    quantity, total, sold_at, received_at > sold_at + INTERVAL 24 HOURS AS is_late
FROM first_deliveries
"""


def stream_apply_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduct streamed sales from stock and return each sale's movement and remaining balance."""
    warehouse = _run_streaming_job(
        spark, folder, sales.take_sales, INCOMING_SALES, "received_at"
    )
    receipts_df = warehouse.read(tables.SALE_RECEIPTS)
    movements_df = receipts_df.withColumns(ledger_entry_columns(receipts_df["covered"]))
    return movements_df.select(
        "sale_id",
        "product_id",
        "lot_id",
        "quantity_change",
        "movement_type",
        "balance_after",
    )


STREAM_APPLY_SALES_SQL = f"""
WITH RECURSIVE {build_sales_fulfillment_cte("received_at")}
SELECT sale_id, product_id, lot_id, {LEDGER_ENTRY_COLUMNS}, balance_after FROM taken
"""


def stream_sale_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sales into lot changes, then into alerts and statuses, and summarize per product."""
    warehouse = _run_streaming_job(
        spark, folder, sales.take_sales, INCOMING_SALES, "received_at"
    )
    run_available_now(
        sales.alert_on_sales(warehouse), sales.switch_statuses_on_sales(warehouse)
    )
    snapshot = warehouse.snapshot()
    return spark.sql(
        """
        SELECT product_id, change_count, coalesce(alert_count, 0) AS alert_count, first_alert_at,
            active_total, status
        FROM {statuses}
        JOIN (SELECT product_id, count(*) AS change_count FROM {changes} GROUP BY product_id)
            USING (product_id)
        LEFT JOIN (SELECT product_id, count(*) AS alert_count, min(alerted_at) AS first_alert_at
                   FROM {alerts} WHERE cause = 'sale' GROUP BY product_id) USING (product_id)
        """,
        statuses=snapshot.read(tables.SOLD_AVAILABILITY),
        changes=snapshot.read(tables.SALE_LOT_FEED),
        alerts=snapshot.read(tables.UPDATE_ALERTS),
    )


STREAM_SALE_TRIGGERS_SQL = f"""
WITH RECURSIVE {build_sales_fulfillment_cte("received_at")}, {ACTIVE_TOTALS_CTE}
SELECT product_id, count(*) AS change_count, count(*) FILTER (balance_after < 10) AS alert_count,
    min(received_at) FILTER (balance_after < 10) AS first_alert_at,
    (min(a.active_total) - sum(quantity))::BIGINT AS active_total,
    CASE WHEN min(a.active_total) <= sum(quantity) THEN 'inactivo' ELSE 'activo' END AS status
FROM taken JOIN active_totals a USING (product_id)
WHERE lot_id IS NOT NULL AND balance >= quantity GROUP BY product_id
"""


def stream_process_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Process streamed sale requests and return the outcome of each."""
    warehouse = _run_streaming_job(
        spark, folder, sales.answer_requests, tables.SALE_REQUESTS, "request_id"
    )
    outcomes_df = warehouse.snapshot().read_screened(tables.REQUEST_OUTCOMES)
    return outcomes_df.select("request_id", "outcome", "total", "balance_after")


STREAM_PROCESS_SALES_SQL = f"""
WITH RECURSIVE {build_request_fulfillment_cte("request_id")}
SELECT request_id, outcome, total, balance_after FROM served
"""


def stream_sales_and_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream direct sales and requests against shared stock and return each valid row's outcome."""
    warehouse = create_scratch_warehouse(spark, folder)
    keep_ids_free(warehouse, read_table(spark, folder, INCOMING_SALES))
    feeds = INCOMING_SALES, tables.SALE_REQUESTS
    backfill_feeds(warehouse, sales.sell_side_by_side, folder, *feeds)
    snapshot = warehouse.snapshot()
    return spark.sql(
        """
        SELECT 'direct' AS source, sale_id AS source_id, covered AND lot_id IS NOT NULL AS taken,
            sale_id, total, IF(lot_id IS NULL, NULL, balance_after) AS balance_after
        FROM {direct}
        UNION ALL
        SELECT 'request', request_id, outcome = 'accepted', sale_id, total, lot_balance
        FROM {answers} LEFT JOIN {numbered} USING (request_id)
        """,
        direct=snapshot.read(tables.SALE_RECEIPTS),
        answers=snapshot.read(tables.REQUEST_OUTCOMES),
        numbered=snapshot.read(SALES).select("request_id", "sale_id"),
    )


_QUEUE_WITH_OPENING_BALANCE = """SELECT q.*, c.quantity AS opening
    FROM arrivals q LEFT JOIN current_lots c USING (product_id)"""

STREAM_SALES_AND_REQUESTS_SQL = f"""
WITH RECURSIVE {VALID_SALES_CTE}, {PRICED_REQUESTS_CTE}, {CURRENT_LOTS_CTE},
arrivals AS (
    SELECT 'direct' AS source, sale_id AS source_id, product_id, quantity, total,
        received_at AS arrived_at
    FROM valid_sales
    UNION ALL
    SELECT 'request', request_id, product_id, quantity, (price * quantity)::DECIMAL(10, 2),
        requested_at
    FROM sellable),
{build_running_balance_cte("played", _QUEUE_WITH_OPENING_BALANCE, "arrived_at, source, source_id")},
decided AS (SELECT *, coalesce(balance >= quantity, false) AS taken FROM played)
SELECT source, source_id, taken,
    CASE WHEN source = 'direct' THEN source_id
        WHEN taken THEN greatest({MAX_DIRECT_SALE_ID}, (SELECT max(sale_id) FROM product_sales),
                (SELECT max(sale_id) FROM incoming_sales))
            + row_number() OVER (PARTITION BY source, taken ORDER BY arrived_at, source_id)
        END AS sale_id,
    CASE WHEN source = 'direct' OR taken THEN total END AS total, balance_after
FROM decided
"""


def stream_low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise and return low-stock alerts for streamed direct updates."""
    return read_direct_update_alerts(
        _run_streaming_job(spark, folder, stock.alert_on_updates, STOCK_UPDATES)
    )


STREAM_LOW_STOCK_ALERTS_SQL = LOW_STOCK_ALERTS_SQL


def stream_product_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed direct updates and return the latest status of each affected product."""
    warehouse = _run_streaming_job(
        spark, folder, stock.track_availability, STOCK_UPDATES, "update_id"
    )
    return warehouse.read(tables.AVAILABILITY)


_UPDATE_STEPS_CTE = f"""{MATCHED_UPDATES_CTE},
lots_then AS (
    SELECT * FROM (SELECT DISTINCT product_id, update_id FROM hits) JOIN stock USING (product_id)),
steps AS (
    SELECT l.product_id, l.update_id,
        sum(coalesce(h.quantity, l.quantity)) FILTER (l.status = 'activo') AS total,
        CASE WHEN total <= 0 THEN 'inactivo' ELSE 'activo' END AS new_status
    FROM lots_then l ASOF LEFT JOIN hits h ON h.lot_id = l.lot_id AND h.update_id <= l.update_id
    GROUP BY l.product_id, l.update_id)"""

STREAM_PRODUCT_STATUS_SQL = f"""
WITH {_UPDATE_STEPS_CTE},
compared AS (
    SELECT steps.*,
        coalesce(lag(new_status) OVER (PARTITION BY product_id ORDER BY update_id), status) AS was
    FROM steps JOIN products USING (product_id))
SELECT product_id, last(new_status ORDER BY update_id) AS status,
    last(total ORDER BY update_id)::BIGINT AS active_total,
    count(*) FILTER (new_status IS DISTINCT FROM was) AS status_changes
FROM compared GROUP BY product_id
"""


def stream_stock_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed direct updates and return the alert, total and status after each lot change."""
    warehouse = _run_streaming_job(
        spark, folder, stock.track_availability, STOCK_UPDATES, "update_id"
    )
    effects_df = warehouse.read(tables.UPDATE_EFFECTS)
    return effects_df.withColumn("old_quantity", effects_df["old_quantity"].cast("int"))


STREAM_STOCK_TRIGGERS_SQL = f"""
WITH {_UPDATE_STEPS_CTE}
SELECT update_id, lot_id, product_id,
    lag(quantity, 1, stored) OVER (PARTITION BY lot_id ORDER BY update_id) AS old_quantity,
    quantity, CASE WHEN quantity < 10 THEN {ALERT_MESSAGE} END AS message,
    total::BIGINT AS active_total, CASE WHEN name IS NOT NULL THEN new_status END AS status
FROM hits JOIN (SELECT lot_id, quantity AS stored FROM stock) USING (lot_id)
JOIN steps USING (product_id, update_id) LEFT JOIN products USING (product_id)
"""


def stream_alert_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize alerts from streamed updates and return one row per product and burst."""
    warehouse = _run_streaming_job(
        spark, folder, stock.bundle_alerts, STOCK_UPDATES, "changed_at"
    )
    return warehouse.read(tables.ALERT_BURSTS)


STREAM_ALERT_BURSTS_SQL = f"""
WITH {MATCHED_UPDATES_CTE},
alerts AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at)
        + INTERVAL 3600 SECONDS AS opens
    FROM hits WHERE quantity < 10),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY changed_at) AS burst
    FROM alerts)
SELECT product_id, min(changed_at) AS first_at, max(changed_at) AS last_at,
    count(*) AS alert_count, min(quantity) AS lowest_quantity
FROM numbered GROUP BY product_id, burst
"""


def stream_update_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge streamed edits and return the updated catalog with each product's latest edit."""
    warehouse = _run_streaming_job(
        spark, folder, catalog.merge_edits, tables.PRODUCT_EDITS
    )
    return warehouse.read(tables.PRODUCTS).drop(
        "registered_at", "edited_at", "edits_applied"
    )


STREAM_UPDATE_PRODUCTS_SQL = f"""
WITH {EDITED_CATALOGUE_CTE} SELECT * EXCLUDE (registered_at, edits_applied) FROM edited
"""


def stream_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of incoming sales by week, including late-arriving sales."""
    job = reports.total_incoming_weeks
    return _run_streaming_job(spark, folder, job, INCOMING_SALES, "received_at").read(
        tables.WEEKLY_INTAKE
    )


STREAM_WEEKLY_SALES_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT date_trunc('week', sold_at)::DATE AS week_start, week_start + 6 AS week_end, {SALES_AGGREGATES}
FROM valid_sales GROUP BY week_start
"""


def stream_weekly_sales_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of recorded sales by week, as defined by ``WEEKLY_SALES_LITERAL_SQL``."""
    warehouse = _run_streaming_job(spark, folder, reports.total_literal_weeks, SALES)
    return warehouse.read(tables.LIVE_LITERAL_WEEKS)


STREAM_WEEKLY_SALES_LITERAL_SQL = WEEKLY_SALES_LITERAL_SQL


def stream_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the sales report from a stream of recorded sales."""
    return _run_streaming_job(spark, folder, reports.report_sales, SALES).read(
        tables.LIVE_SALES_REPORT
    )


STREAM_SALES_REPORT_SQL = f"""
SELECT * FROM ({SALES_REPORT_SQL})
JOIN (SELECT product_id, max(sold_at) AS last_sold_at FROM product_sales GROUP BY product_id)
    USING (product_id)
"""


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    job: StreamJob,
    feed: Table,
    arrival_column: str | None = None,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, folder)
    backfill(warehouse, job, folder, feed, arrival_column)
    return warehouse
