"""Queries that correct sales, merge duplicate products and archive obsolete ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotkeeper import tables
from lotkeeper.analytics.records import compute_archive_totals, build_product_overview
from lotkeeper.functions.text import match_key
from lotkeeper.jobs import amendments as jobs
from lotkeeper.plans.catalog import NAME_MATCH_KEY
from lotkeeper.plans.retention import OBSOLETE_PRODUCTS_SQL
from lotkeeper.plans.shared import (
    EXPORTED_AT,
    PAYMENT_IS_VALID,
    VALID_SALES_CTE,
    create_scratch_warehouse,
)
from lotkeeper.sources.exports import read_table
from lotkeeper.tables import ARCHIVES, MONEY_SUM, STORED


def apply_sale_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply re-sent sales that correct recorded or replace rejected ones; return the changes."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.correct_sales(warehouse, read_table(spark, folder, tables.INCOMING_SALES))
    return warehouse.read(tables.SALE_CORRECTIONS).selectExpr(
        *(
            "sale_id",
            "action",
            "product_id",
            "quantity",
            "total",
            "payment_method",
            "sold_at",
        ),
        "bigint(quantity) - coalesce(old_quantity, 0) AS units_change",
        f"CAST(total - coalesce(old_total, 0) AS {MONEY_SUM}) AS revenue_change",
    )


APPLY_SALE_CORRECTIONS_SQL = f"""
WITH {VALID_SALES_CTE},
booked AS (FROM product_sales UNION ALL SELECT * EXCLUDE (received_at) FROM valid_sales),
finals AS (
    SELECT * FROM incoming_sales SEMI JOIN products USING (product_id)
    WHERE quantity IS NOT NULL AND total IS NOT NULL AND {PAYMENT_IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC) = 1)
SELECT f.sale_id, CASE WHEN b.sale_id IS NULL THEN 'recovered' ELSE 'corrected' END AS action,
    f.product_id, f.quantity, f.total, f.payment_method,
    CASE WHEN b.sale_id IS NULL THEN coalesce(f.sold_at, received_at) ELSE b.sold_at END AS sold_at,
    f.quantity::BIGINT - coalesce(b.quantity, 0) AS units_change,
    (f.total - coalesce(b.total, 0))::DECIMAL(20, 2) AS revenue_change
FROM finals f LEFT JOIN booked b ON b.sale_id = f.sale_id
WHERE b.sale_id IS NULL OR f.product_id <> b.product_id OR f.quantity <> b.quantity
    OR f.total <> b.total OR f.payment_method <> b.payment_method
"""


def merge_duplicate_products(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Merge products whose names differ only in case, accents or spacing; return the survivors."""
    warehouse = create_scratch_warehouse(spark, folder)
    name_keys = warehouse.read(tables.PRODUCTS).select(
        "product_id", match_key("name").alias("group")
    )
    jobs.merge_products(warehouse, name_keys.filter(col("group") != ""), as_of)
    snapshot = warehouse.snapshot()
    merge_counts = snapshot.read(tables.PRODUCT_MERGES).groupBy("survivor_id").count()
    overview = build_product_overview({table: snapshot.read(table) for table in STORED})
    return overview.join(
        merge_counts.toDF("product_id", "merged_count"), "product_id"
    ).select(
        *("product_id", "merged_count", "lot_count", "sale_count", "movement_count"),
        *(
            "scan_alert_count",
            "update_alert_count",
            "revenue",
            "active_total",
            "status",
        ),
    )


def _survivor_subquery(agg_expr: str, table: str) -> str:
    return (
        f"(SELECT {agg_expr} FROM {table} JOIN members USING (product_id) "
        "WHERE survivor_id = p.product_id)"
    )


_IS_DUPLICATE = "product_id <> survivor_id"

MERGE_DUPLICATE_PRODUCTS_SQL = f"""
WITH members AS MATERIALIZED (
    SELECT product_id, min(product_id) OVER (PARTITION BY {NAME_MATCH_KEY}) AS survivor_id
    FROM products WHERE {NAME_MATCH_KEY} <> ''),
merged AS (
    SELECT survivor_id AS product_id, count(*) AS merged_count FROM members WHERE {_IS_DUPLICATE}
    GROUP BY survivor_id),
counted AS (
    SELECT product_id, merged_count, {_survivor_subquery("count(*)", "stock")} AS lot_count,
        {_survivor_subquery("count(*)", "product_sales")} AS sale_count,
        {_survivor_subquery("count(*)", "stock_movements")} AS movement_count,
        {_survivor_subquery("count(*)", "scan_alerts")} AS scan_alert_count,
        {_survivor_subquery("count(*)", "update_alerts")}
            + {_survivor_subquery(f"count(*) FILTER ({_IS_DUPLICATE} AND quantity < 10)", "stock")}
            AS update_alert_count,
        {_survivor_subquery("coalesce(sum(total), 0)", "product_sales")}::DECIMAL(20, 2) AS revenue,
        {_survivor_subquery("sum(quantity) FILTER (status = 'activo')", "stock")}::BIGINT
            AS active_total,
        {_survivor_subquery(f"count(*) FILTER ({_IS_DUPLICATE})", "stock")} AS moved_lots
    FROM merged p)
SELECT counted.* EXCLUDE (moved_lots),
    CASE WHEN moved_lots = 0 THEN status WHEN active_total <= 0 THEN 'inactivo'
        ELSE 'activo' END AS status
FROM counted JOIN products USING (product_id)
"""


def archive_product_history(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Archive obsolete products and their history; return control totals by table and month."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.archive_obsolete(warehouse, as_of)
    snapshot = warehouse.snapshot()
    return compute_archive_totals(
        {table: snapshot.read(table) for table in STORED},
        {table: snapshot.read(archive) for table, archive in ARCHIVES.items()},
    )


ARCHIVE_PRODUCT_HISTORY_SQL = f"""
WITH obsolete AS (SELECT product_id FROM ({OBSOLETE_PRODUCTS_SQL}) WHERE by_intended_rule),
stored (table_name, product_id, dated, units, revenue) AS (
    SELECT 'product_sales', product_id, sold_at, quantity, total FROM product_sales
    UNION ALL SELECT 'products', product_id, registered_at, 0, 0 FROM products
    UNION ALL SELECT 'stock', product_id, updated_at, quantity, 0 FROM stock
    UNION ALL SELECT 'stock_movements', product_id, moved_at, quantity_change, 0
        FROM stock_movements
    UNION ALL SELECT 'scan_alerts', product_id, alerted_at, 0, 0 FROM scan_alerts
    UNION ALL SELECT 'update_alerts', product_id, alerted_at, 0, 0 FROM update_alerts),
sorted AS (SELECT *, coalesce(product_id IN (FROM obsolete), false) AS archived FROM stored)
SELECT table_name, coalesce(strftime(dated, '%Y-%m'), 'undated') AS period,
    count(*) FILTER (archived) AS rows_archived, count(*) FILTER (NOT archived) AS rows_kept,
    sum(if(archived, units, 0))::BIGINT AS units_archived,
    sum(if(archived, 0, units))::BIGINT AS units_kept,
    sum(if(archived, revenue, 0))::DECIMAL(20, 2) AS revenue_archived,
    sum(if(archived, 0, revenue))::DECIMAL(20, 2) AS revenue_kept
FROM sorted GROUP BY table_name, period
"""
