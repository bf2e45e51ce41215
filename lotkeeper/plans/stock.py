"""Queries on lots, direct stock updates and the product status derived from them."""

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.jobs import stock as jobs
from lotkeeper.jobs.retention import purge_inactive_stock
from lotkeeper.operators import lots
from lotkeeper.plans.shared import (
    ACTIVE_TOTALS_CTE,
    ALERT_MESSAGE,
    CURRENT_LOTS_CTE,
    MATCHED_UPDATES_CTE,
    create_scratch_warehouse,
)
from lotkeeper.sources.exports import conform_to_schema, read_table, read_tables
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.tables import (
    LOT_CHANGES,
    PRODUCTS,
    RESTOCK_RECEIPTS,
    STOCK,
    STOCK_UPDATES,
    UPDATE_ALERTS,
)


def current_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lot that each product's next sale will be deducted from."""
    return lots.current_lots(read_table(spark, folder, STOCK))


CURRENT_LOT_SQL = f"""
WITH {CURRENT_LOTS_CTE} SELECT product_id, lot_id, quantity, updated_at FROM current_lots
"""


def active_stock_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total units available in each product's active lots."""
    return lots.aggregate_stock(read_table(spark, folder, STOCK))


ACTIVE_STOCK_TOTAL_SQL = """
SELECT product_id, count(*) AS lot_count, count(*) FILTER (status = 'activo') AS active_lots,
    (sum(quantity) FILTER (status = 'activo'))::BIGINT AS total
FROM stock GROUP BY product_id
"""


def set_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Apply direct updates and return every lot's final state with its update count."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.set_stock(warehouse, read_table(spark, folder, STOCK_UPDATES))
    snapshot = warehouse.snapshot()
    change_counts_df = (
        snapshot.read(LOT_CHANGES)
        .groupBy("lot_id")
        .count()
        .toDF("lot_id", "change_count")
    )
    stock_df = conform_to_schema(snapshot.read(STOCK), STOCK.columns)
    return stock_df.join(change_counts_df, "lot_id", "left").fillna(0, "change_count")


SET_STOCK_SQL = f"""
WITH {MATCHED_UPDATES_CTE},
closing AS (
    SELECT lot_id, last(quantity ORDER BY changed_at, update_id) AS counted, count(*) AS changes
    FROM hits GROUP BY lot_id)
SELECT lot_id, product_id, coalesce(counted, quantity) AS quantity, updated_at, status,
    coalesce(changes, 0) AS change_count
FROM stock LEFT JOIN closing USING (lot_id)
"""


def restock_products(spark: SparkSession, folder: str) -> DataFrame:
    """Purge inactive stock, restock products left without a lot and summarize each new lot."""
    warehouse = create_scratch_warehouse(spark, folder)
    purge_inactive_stock(warehouse)
    jobs.restock_products(warehouse, read_table(spark, folder, STOCK_UPDATES))
    snapshot = warehouse.snapshot()
    return spark.sql(
        """
        SELECT product_id, lot_id, update_id, changed_at AS opened_at,
            o.quantity AS opening_quantity, int(s.quantity) AS quantity,
            coalesce(alert_count, 0) AS alert_count, p.status AS product_status
        FROM {openings} o
        JOIN {stock} s USING (lot_id, product_id)
        LEFT JOIN (SELECT lot_id, count(*) AS alert_count FROM {alerts} GROUP BY lot_id)
            USING (lot_id)
        JOIN {products} p USING (product_id)
        """,
        openings=snapshot.read(RESTOCK_RECEIPTS).filter("opens"),
        stock=snapshot.read(STOCK),
        alerts=snapshot.read(UPDATE_ALERTS),
        products=snapshot.read(PRODUCTS),
    )


RESTOCK_PRODUCTS_SQL = """
WITH counts AS (
    SELECT DISTINCT u.*, p.status FROM stock_updates u JOIN products p USING (product_id)
    WHERE u.lot_id IS NULL AND u.quantity IS NOT NULL
      AND (p.status IS DISTINCT FROM 'activo' OR product_id NOT IN (SELECT product_id FROM stock))),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at, update_id) AS turn
    FROM counts),
closings AS (
    SELECT product_id, max(turn) AS last_turn, last(quantity ORDER BY turn) AS closing,
        count(*) FILTER (turn > 1 AND quantity < 10) AS alert_count
    FROM turns GROUP BY product_id)
SELECT product_id,
    (SELECT coalesce(max(lot_id), 0) FROM stock)
        + row_number() OVER (ORDER BY changed_at, update_id) AS lot_id,
    update_id, changed_at AS opened_at, quantity AS opening_quantity, closing AS quantity,
    alert_count,
    CASE WHEN last_turn = 1 THEN status WHEN closing <= 0 THEN 'inactivo'
        ELSE 'activo' END AS product_status
FROM turns JOIN closings USING (product_id) WHERE turn = 1
"""


def low_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return an alert for every direct update that leaves a lot low on stock."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.alert_on_updates(warehouse, read_table(spark, folder, STOCK_UPDATES))
    return read_direct_update_alerts(warehouse)


def read_direct_update_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the stored alerts raised by direct updates, keyed by update and lot."""
    alerts_df = warehouse.read(UPDATE_ALERTS).filter("cause = 'update'")
    return alerts_df.selectExpr(
        "source_id AS update_id", "lot_id", "product_id", "message", "alerted_at"
    )


LOW_STOCK_ALERTS_SQL = f"""
WITH {MATCHED_UPDATES_CTE}
SELECT update_id, lot_id, product_id, {ALERT_MESSAGE} AS message, changed_at AS alerted_at
FROM hits LEFT JOIN products USING (product_id) WHERE quantity < 10
"""


def product_status(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh statuses from direct updates and return every product's old and new status."""
    warehouse = create_scratch_warehouse(spark, folder)
    return jobs.refresh_statuses(warehouse, read_table(spark, folder, STOCK_UPDATES))


PRODUCT_STATUS_SQL = f"""
WITH totals AS (
    SELECT product_id, sum(change_count) > 0 AS hit,
        (sum(quantity) FILTER (status = 'activo'))::BIGINT AS active_total
    FROM ({SET_STOCK_SQL}) GROUP BY product_id)
SELECT product_id, coalesce(hit, false) AS touched, active_total, p.status AS old_status,
    CASE WHEN NOT touched THEN p.status WHEN active_total <= 0 THEN 'inactivo'
        ELSE 'activo' END AS status
FROM products p LEFT JOIN totals USING (product_id)
"""


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose stored status differs from the status derived from their lots."""
    return lots.find_status_drift(*read_tables(spark, folder, PRODUCTS, STOCK))


STATUS_DRIFT_SQL = f"""
WITH {ACTIVE_TOTALS_CTE}
SELECT product_id, status AS stored_status,
    CASE WHEN active_total <= 0 THEN 'inactivo' ELSE 'activo' END AS expected_status, active_total
FROM products JOIN active_totals USING (product_id)
WHERE status IS DISTINCT FROM expected_status
"""
