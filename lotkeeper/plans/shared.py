"""Shared helpers for the built-in queries: scratch warehouse setup and reusable SQL fragments."""

from datetime import datetime

from pyspark.sql import SparkSession

from lotkeeper.sources.exports import LiveTables, read_table
from lotkeeper.sources.scratch import create_scratch_dir
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.tables import STORED

# Export timestamp of the stored tables, used as the queries' default as-of time.
EXPORTED_AT = datetime(2024, 12, 1)


def create_scratch_warehouse(
    spark: SparkSession, folder: str | LiveTables
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory, seeded from the tables in ``folder``.

    Live tables are copied so that a query can preview a job's effects without modifying them.
    """
    root = create_scratch_dir(spark, "warehouse")
    if not isinstance(folder, LiveTables):
        return Warehouse(spark, root, export=folder)
    warehouse = Warehouse(spark, root)
    with warehouse.change() as txn:
        for table in STORED:
            txn.replace(table, read_table(spark, folder, table))
    return warehouse


PAYMENT_IS_VALID = (
    "coalesce(payment_method IN ('efectivo', 'tarjeta', 'transferencia'), false)"
)
STATUS_IS_VALID = "coalesce(status IN ('activo', 'inactivo'), true)"
PRODUCT_IS_VALID = f"coalesce(length(name) <= 255 AND abs(price) < 100000000 AND {STATUS_IS_VALID}, false)"
ALERT_MESSAGE = """'Alerta: El producto "' || name || '" tiene bajo inventario. Stock actual: ' || quantity"""
OUTCOME_MESSAGE = """CASE outcome
    WHEN 'not_found' THEN 'Producto no encontrado.'
    WHEN 'insufficient' THEN 'No hay suficiente stock para procesar la venta.'
    WHEN 'accepted' THEN 'Venta procesada correctamente.' END"""
SALES_AGGREGATES = """sum(total)::DECIMAL(20, 2) AS revenue, sum(quantity)::BIGINT AS units_sold,
    count(*) AS sale_count"""

CURRENT_LOTS_CTE = """current_lots AS (
    SELECT * FROM stock WHERE status = 'activo'
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, lot_id DESC) = 1)"""

ACTIVE_TOTALS_CTE = """active_totals AS (
    SELECT product_id, (sum(quantity) FILTER (status = 'activo'))::BIGINT AS active_total
    FROM stock GROUP BY product_id)"""

MATCHED_UPDATES_CTE = """hits AS (
    SELECT u.update_id, s.lot_id, s.product_id, s.status, u.quantity, u.changed_at
    FROM stock_updates u JOIN stock s ON u.lot_id = s.lot_id
    WHERE u.quantity IS NOT NULL
    UNION
    SELECT u.update_id, s.lot_id, s.product_id, s.status, u.quantity, u.changed_at
    FROM stock_updates u JOIN stock s ON u.product_id = s.product_id
    WHERE u.quantity IS NOT NULL AND u.lot_id IS NULL)"""

VALID_EDITS_CTE = (
    f"valid_edits AS (SELECT DISTINCT * FROM product_edits WHERE {PRODUCT_IS_VALID})"
)

VALID_SALES_CTE = f"""first_deliveries AS (
    SELECT * REPLACE (coalesce(sold_at, received_at) AS sold_at) FROM incoming_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1),
valid_sales AS (
    SELECT * FROM first_deliveries
    WHERE product_id IN (SELECT product_id FROM products)
      AND sale_id NOT IN (SELECT sale_id FROM product_sales)
      AND quantity IS NOT NULL AND total IS NOT NULL AND {PAYMENT_IS_VALID})"""

PRICED_REQUESTS_CTE = f"""priced AS (
    SELECT r.*, p.price,
        quantity IS NULL OR NOT {PAYMENT_IS_VALID}
            OR coalesce(abs(price::DECIMAL(28, 2) * quantity) >= 100000000, false) AS invalid
    FROM (SELECT DISTINCT * FROM sale_requests) r LEFT JOIN products p USING (product_id)),
sellable AS (SELECT * FROM priced WHERE NOT invalid AND price IS NOT NULL)"""

BLOCKED_PRODUCTS_CTE = """blocked_products AS (
    SELECT product_id FROM product_sales
    UNION SELECT product_id FROM stock_movements
    UNION SELECT product_id FROM scan_alerts WHERE product_id IS NOT NULL)"""

DECREMENT_ONCE = (
    "CASE WHEN balance >= quantity THEN balance - quantity ELSE balance END"
)


def build_running_balance_cte(
    name: str, source_sql: str, order: str, balance_expr: str = DECREMENT_ONCE
) -> str:
    """Build recursive CTEs that compute a running balance per product over ``source_sql``.

    The source must have an ``opening`` balance column. The resulting CTE ``name`` has the source
    columns plus the balance before (``balance``) and after (``balance_after``) each row.
    """
    return f"""{name}_queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS turn FROM ({source_sql})),
{name}_balances AS (
    SELECT product_id, turn, opening::BIGINT AS balance FROM {name}_queue WHERE turn = 1
    UNION ALL
    SELECT product_id, turn + 1, {balance_expr}
    FROM {name}_balances JOIN {name}_queue USING (product_id, turn)),
{name} AS (
    SELECT *, {balance_expr} AS balance_after
    FROM {name}_queue JOIN {name}_balances USING (product_id, turn))"""


def build_sales_fulfillment_cte(time_column: str) -> str:
    """Build the ``taken`` CTE: valid incoming sales applied to stock in ``time_column`` order."""
    source_sql = """SELECT v.*, c.lot_id, coalesce(c.quantity, 0) AS opening
        FROM valid_sales v LEFT JOIN current_lots c USING (product_id)"""
    balance_expr = f"CASE WHEN lot_id IS NULL THEN 0 ELSE {DECREMENT_ONCE} END"
    return f"{VALID_SALES_CTE}, {CURRENT_LOTS_CTE}, {build_running_balance_cte('taken', source_sql, f'{time_column}, sale_id', balance_expr)}"


def build_request_fulfillment_cte(order: str) -> str:
    """Build the ``served`` CTE: each request's ``outcome`` when applied to stock in ``order``."""
    source_sql = """SELECT r.*, c.quantity AS opening
        FROM sellable r JOIN current_lots c USING (product_id)"""
    return f"""{PRICED_REQUESTS_CTE}, {CURRENT_LOTS_CTE}, {build_running_balance_cte("played", source_sql, order)},
served AS (
    SELECT r.*,
        CASE WHEN r.invalid THEN 'invalid' WHEN r.price IS NULL THEN 'not_found'
            WHEN w.balance >= r.quantity THEN 'accepted' ELSE 'insufficient' END AS outcome,
        CASE WHEN outcome = 'accepted' THEN (r.price * r.quantity)::DECIMAL(10, 2) END AS total,
        CASE WHEN outcome = 'accepted' THEN w.balance_after END AS balance_after
    FROM priced r LEFT JOIN played w USING (request_id))"""
