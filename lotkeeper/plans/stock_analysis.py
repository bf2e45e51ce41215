"""Analytical queries over stock, the movement ledger and low-stock alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotkeeper import tables
from lotkeeper.analytics import alerts, ledger, stock
from lotkeeper.plans.shared import ACTIVE_TOTALS_CTE, EXPORTED_AT, MATCHED_UPDATES_CTE
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import (
    MOVEMENTS,
    PRODUCTS,
    SALES,
    STOCK,
    STOCK_UPDATES,
    UPDATE_ALERTS,
)

_ON_HAND_CTE = f"""{ACTIVE_TOTALS_CTE},
stocked AS (
    SELECT product_id, coalesce(active_total, 0) AS on_hand
    FROM products LEFT JOIN active_totals USING (product_id) WHERE status = 'activo')"""


def inventory_valuation(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Compute stock value, bucketed by days since each product's last sale."""
    return stock.compute_stock_valuation(
        *read_tables(spark, folder, PRODUCTS, STOCK, SALES), as_of
    )


INVENTORY_VALUATION_SQL = """
WITH idle AS (
    SELECT product_id, DATE '2024-12-01' - max(sold_at)::DATE AS days FROM product_sales
    WHERE quantity > 0 AND sold_at < '2024-12-01' GROUP BY product_id)
SELECT p.status IS NOT DISTINCT FROM 'activo' AS product_active,
    CASE WHEN days <= 30 THEN '1-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180'
        WHEN days > 180 THEN 'over 180' ELSE 'never' END AS idle_band,
    count(DISTINCT product_id) AS product_count, count(*) AS lot_count,
    sum(quantity)::BIGINT AS units,
    sum(price::DECIMAL(28, 2) * quantity)::DECIMAL(30, 2) AS stock_value
FROM stock JOIN products p USING (product_id) LEFT JOIN idle USING (product_id)
WHERE quantity > 0 GROUP BY ALL
"""


def days_of_cover(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Compute each active product's days of cover at its trailing four-week sales rate."""
    return stock.days_of_cover(
        *read_tables(spark, folder, PRODUCTS, STOCK, SALES), as_of
    )


DAYS_OF_COVER_SQL = f"""
WITH {_ON_HAND_CTE},
recent AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM product_sales
    WHERE sold_at >= '2024-11-03' AND sold_at < '2024-12-01' GROUP BY product_id)
SELECT product_id, on_hand, coalesce(units, 0) AS recent_units,
    CASE WHEN units > 0 THEN greatest(28 * on_hand, 0) // units END AS cover_days
FROM stocked LEFT JOIN recent USING (product_id)
"""


def reorder_points(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Compute each active product's reorder point as the 95th percentile of 7-day demand."""
    return stock.reorder_points(
        *read_tables(spark, folder, PRODUCTS, STOCK, SALES), as_of
    )


REORDER_POINTS_SQL = f"""
WITH {_ON_HAND_CTE},
spans AS (SELECT *, DATE '2024-06-02' + unnest(range(182))::INT AS last_day FROM stocked),
daily AS (
    SELECT product_id, sold_at::DATE AS day, sum(quantity) AS units FROM product_sales
    WHERE quantity > 0 AND sold_at >= '2024-05-01' GROUP BY ALL),
demands AS (
    SELECT s.product_id, on_hand, last_day, coalesce(sum(units), 0)::BIGINT AS demand
    FROM spans s
    LEFT JOIN daily d ON d.product_id = s.product_id AND day BETWEEN last_day - 6 AND last_day
    GROUP BY ALL)
SELECT product_id, list(demand ORDER BY demand)[173] AS reorder_point, max(demand) AS peak_demand,
    on_hand, greatest(reorder_point - on_hand, 0) AS shortfall
FROM demands GROUP BY product_id, on_hand
"""


def daily_stock_levels(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Compute each product's end-of-day stock level from stock counts over a date range."""
    input_dfs = read_tables(spark, folder, STOCK, STOCK_UPDATES)
    return stock.compute_daily_stock_levels(*input_dfs, start_date, end_date)


DAILY_STOCK_LEVELS_SQL = f"""
WITH {MATCHED_UPDATES_CTE},
lot_days AS (
    SELECT *, DATE '2024-12-01' + unnest(range(90))::INT AS stock_date
    FROM stock WHERE status = 'activo'),
levels AS (
    SELECT d.product_id, stock_date, coalesce(h.quantity, d.quantity) AS held
    FROM lot_days d LEFT JOIN hits h ON h.lot_id = d.lot_id AND changed_at::DATE <= stock_date
    QUALIFY row_number() OVER (
        PARTITION BY d.lot_id, stock_date ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT product_id, stock_date, sum(held)::BIGINT AS units, count(*) FILTER (held < 10) AS low_lots
FROM levels GROUP BY ALL
"""


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lot's stockout periods, based on stock counts."""
    return stock.stockout_spells(*read_tables(spark, folder, STOCK, STOCK_UPDATES))


STOCKOUT_SPELLS_SQL = f"""
WITH {MATCHED_UPDATES_CTE},
counts AS (
    SELECT lot_id, product_id, quantity, changed_at, update_id FROM hits
    UNION ALL SELECT lot_id, product_id, quantity, NULL, NULL FROM stock),
starts AS (
    SELECT *, min(changed_at) FILTER (quantity > 0)
        OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
    FROM counts WINDOW w AS (PARTITION BY lot_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY quantity <= 0 AND lag(quantity, 1, 1) OVER w > 0)
SELECT lot_id,
    row_number() OVER (PARTITION BY lot_id ORDER BY changed_at NULLS FIRST, update_id) AS spell_no,
    product_id, changed_at AS started_at, ended_at
FROM starts
"""


def movement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's movements, ranked from newest to oldest."""
    return ledger.movement_history(read_table(spark, folder, MOVEMENTS))


MOVEMENT_HISTORY_SQL = """
SELECT movement_id, product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY moved_at DESC NULLS LAST, movement_id DESC)
        AS recency,
    quantity_change, movement_type, moved_at
FROM stock_movements
"""


def ledger_monthly_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each product's monthly quantity changes by movement type."""
    return ledger.summarize_monthly_movements(read_table(spark, folder, MOVEMENTS))


LEDGER_MONTHLY_FLOW_SQL = """
SELECT product_id, date_trunc('month', moved_at)::DATE AS month_start,
    sum(if(movement_type = 'venta', quantity_change, 0))::BIGINT AS sale_change,
    sum(if(movement_type = 'compra', quantity_change, 0))::BIGINT AS purchase_change,
    sum(if(movement_type = 'ajuste', quantity_change, 0))::BIGINT AS adjustment_change,
    sum(quantity_change)::BIGINT AS net_change,
    (sum(net_change) OVER (PARTITION BY product_id ORDER BY month_start))::BIGINT AS running_change
FROM stock_movements WHERE moved_at IS NOT NULL GROUP BY product_id, month_start
"""


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile recorded sales with the ledger and return mismatches by product and day."""
    return ledger.reconcile_sales_with_ledger(
        *read_tables(spark, folder, SALES, MOVEMENTS)
    )


LEDGER_RECONCILIATION_SQL = """
WITH sold AS (
    SELECT product_id, sold_at::DATE AS ledger_date, count(*) AS n, sum(quantity) AS units
    FROM product_sales WHERE sold_at::DATE >= (SELECT min(moved_at)::DATE FROM stock_movements)
    GROUP BY ALL),
logged AS (
    SELECT product_id, moved_at::DATE AS ledger_date, count(*) AS n, -sum(quantity_change) AS units
    FROM stock_movements WHERE movement_type = 'venta' AND moved_at IS NOT NULL GROUP BY ALL)
SELECT product_id, ledger_date, coalesce(sold.n, 0) AS sale_count,
    coalesce(sold.units, 0)::BIGINT AS units_sold, coalesce(logged.n, 0) AS entry_count,
    coalesce(logged.units, 0)::BIGINT AS units_logged
FROM sold FULL JOIN logged USING (product_id, ledger_date)
WHERE sale_count <> entry_count OR units_sold <> units_logged
"""


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group scan and update alerts into one row per product and run of consecutive days."""
    return alerts.find_alert_episodes(
        *read_tables(spark, folder, tables.SCAN_ALERTS, UPDATE_ALERTS)
    )


ALERT_EPISODES_SQL = """
WITH alerts AS (
    SELECT product_id, alerted_at::DATE AS day, true AS by_scan FROM scan_alerts
    UNION ALL SELECT product_id, alerted_at::DATE, false FROM update_alerts),
runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY product_id ORDER BY day))::INT AS run
    FROM alerts WHERE product_id IS NOT NULL AND day IS NOT NULL)
SELECT product_id, min(day) AS first_day, max(day) AS last_day,
    (last_day - first_day + 1)::INT AS day_count, count(*) FILTER (by_scan) AS scan_count,
    count(*) FILTER (NOT by_scan) AS update_count
FROM runs GROUP BY product_id, run
"""


def alert_to_restock(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lead time and units sold between each update alert and the next purchase."""
    return alerts.compute_restock_lead_times(
        *read_tables(spark, folder, UPDATE_ALERTS, MOVEMENTS, SALES)
    )


ALERT_TO_RESTOCK_SQL = """
WITH waits AS (
    SELECT alert_id, a.product_id, alerted_at, movement_id, moved_at
    FROM update_alerts a
    LEFT JOIN (FROM stock_movements WHERE movement_type = 'compra' AND quantity_change > 0) m
        ON m.product_id = a.product_id AND moved_at >= alerted_at
    WHERE alerted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY moved_at, movement_id) = 1)
SELECT alert_id, w.product_id, movement_id,
    (epoch_us(moved_at) - epoch_us(alerted_at)) // 1000000 AS wait_seconds,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold_waiting
FROM waits w LEFT JOIN product_sales s ON s.product_id = w.product_id AND sold_at >= alerted_at
    AND sold_at < coalesce(moved_at, TIMESTAMP 'infinity')
GROUP BY ALL
"""
