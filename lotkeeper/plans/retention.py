"""Queries that preview and run deletions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.functions.availability import is_inactive
from lotkeeper.jobs import retention as jobs
from lotkeeper.operators import retention
from lotkeeper.plans.shared import (
    BLOCKED_PRODUCTS_CTE,
    EXPORTED_AT,
    create_scratch_warehouse,
)
from lotkeeper.rules import Mode
from lotkeeper.sources.exports import conform_to_schema, read_table, read_tables
from lotkeeper.tables import (
    MOVEMENTS,
    PRODUCTS,
    SALES,
    SCAN_ALERTS,
    STOCK,
    UPDATE_ALERTS,
)

_IS_BLOCKED = "product_id IN (FROM blocked_products)"
_LOT_COUNT = (
    "(SELECT count(*) FROM stock WHERE stock.product_id = candidates.product_id)"
)


def obsolete_products(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Return all inactive products with an obsolete flag for each mode."""
    return retention.flag_obsolete_products(
        *read_tables(spark, folder, PRODUCTS, SALES), as_of
    )


OBSOLETE_PRODUCTS_SQL = """
SELECT product_id, count(sale_id) AS sale_count, min(sold_at) AS first_sold_at,
    max(sold_at) AS last_sold_at,
    count(*) FILTER (sold_at >= '2024-06-01') < count(*) AS by_literal_rule,
    count(*) FILTER (sold_at >= '2024-06-01') = 0 AS by_intended_rule
FROM products LEFT JOIN product_sales USING (product_id)
WHERE status = 'inactivo' GROUP BY product_id
"""


def obsolete_products_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of products flagged as obsolete in literal mode."""
    return (
        obsolete_products(spark, folder).filter("by_literal_rule").select("product_id")
    )


OBSOLETE_PRODUCTS_LITERAL_SQL = f"""
SELECT product_id FROM ({OBSOLETE_PRODUCTS_SQL}) WHERE by_literal_rule
"""


def purge_obsolete(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Run the monthly purge and return the audit record for each candidate product."""
    return jobs.purge_obsolete(create_scratch_warehouse(spark, folder), as_of).drop(
        "run_date", "mode"
    )


PURGE_OBSOLETE_SQL = f"""
WITH {BLOCKED_PRODUCTS_CTE}
SELECT product_id, last_sold_at, {_IS_BLOCKED} AS blocked, NOT {_IS_BLOCKED} AS deleted,
    {_LOT_COUNT} AS lots_removed
FROM ({OBSOLETE_PRODUCTS_SQL}) candidates WHERE by_intended_rule
"""


def purge_obsolete_literal(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Run the purge in literal mode, where any blocked candidate aborts the entire purge."""
    audit = jobs.purge_obsolete(
        create_scratch_warehouse(spark, folder), as_of, Mode.LITERAL
    )
    return audit.select("product_id", "blocked", "deleted", "lots_removed")


PURGE_OBSOLETE_LITERAL_SQL = f"""
WITH {BLOCKED_PRODUCTS_CTE},
candidates AS (
    SELECT *, NOT bool_or(blocked) OVER () AS deleted
    FROM (SELECT product_id, {_IS_BLOCKED} AS blocked FROM ({OBSOLETE_PRODUCTS_LITERAL_SQL})))
SELECT *, CASE WHEN deleted THEN {_LOT_COUNT} ELSE 0 END AS lots_removed FROM candidates
"""


def purge_inactive_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the lots of products that are not active and return the remaining stock."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.purge_inactive_stock(warehouse)
    return conform_to_schema(warehouse.read(STOCK), STOCK.columns)


PURGE_INACTIVE_STOCK_SQL = """
SELECT * FROM stock SEMI JOIN (FROM products WHERE status = 'activo') USING (product_id)
"""


def restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows referencing each product and flag whether they block its deletion."""
    return retention.flag_blocked_deletions(
        read_table(spark, folder, PRODUCTS).select("product_id"),
        *read_tables(spark, folder, SALES, MOVEMENTS, SCAN_ALERTS),
        update_alert_count=read_table(spark, folder, UPDATE_ALERTS),
        lot_count=read_table(spark, folder, STOCK),
    )


RESTRICT_DELETE_SQL = f"""
WITH {BLOCKED_PRODUCTS_CTE}
SELECT product_id,
    (SELECT count(*) FROM product_sales c WHERE c.product_id = p.product_id) AS sale_count,
    (SELECT count(*) FROM stock_movements c WHERE c.product_id = p.product_id) AS movement_count,
    (SELECT count(*) FROM scan_alerts c WHERE c.product_id = p.product_id) AS scan_alert_count,
    (SELECT count(*) FROM update_alerts c WHERE c.product_id = p.product_id) AS update_alert_count,
    (SELECT count(*) FROM stock c WHERE c.product_id = p.product_id) AS lot_count,
    {_IS_BLOCKED} AS blocked
FROM products p
"""


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete unblocked inactive products, cascading to their lots, and return the deleted rows."""
    warehouse = create_scratch_warehouse(spark, folder)
    inactive_ids = warehouse.read(PRODUCTS).filter(is_inactive()).select("product_id")
    deleted = jobs.delete_products(warehouse, inactive_ids)
    return deleted.withColumn("quantity", deleted["quantity"].cast("int"))


CASCADE_DELETE_SQL = f"""
WITH {BLOCKED_PRODUCTS_CTE},
deleted AS (SELECT product_id FROM products WHERE status = 'inactivo' EXCEPT FROM blocked_products)
SELECT 'stock' AS table_name, lot_id AS row_id, product_id, quantity
FROM stock JOIN deleted USING (product_id)
UNION ALL SELECT 'products', product_id, product_id, NULL FROM deleted
"""
