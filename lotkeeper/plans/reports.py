"""Queries that build the standard reports and incrementally refresh the stored ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lotkeeper import tables
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.jobs import reports as jobs
from lotkeeper.jobs.sales import ingest_sales
from lotkeeper.plans.shared import (
    EXPORTED_AT,
    SALES_AGGREGATES,
    VALID_SALES_CTE,
    create_scratch_warehouse,
)
from lotkeeper.rules import Mode
from lotkeeper.sources.exports import read_table
from lotkeeper.tables import INCOMING_SALES, PRODUCT_TOTALS, WEEKLY_TOTALS


def stock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quantity in each active lot of each active product, with the product name."""
    report = jobs.build_stock_and_sales_reports(
        create_scratch_warehouse(spark, folder).snapshot()
    ).stock
    return report.withColumn("current_stock", col("current_stock").cast("int"))


STOCK_REPORT_SQL = """
SELECT product_id, name, quantity AS current_stock
FROM products JOIN stock USING (product_id, status) WHERE status = 'activo'
"""


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time units sold and revenue per product, with the product name."""
    return jobs.build_stock_and_sales_reports(
        create_scratch_warehouse(spark, folder).snapshot()
    ).sales


SALES_REPORT_SQL = f"""
WITH totals AS (SELECT product_id, {SALES_AGGREGATES} FROM product_sales GROUP BY product_id)
SELECT product_id, name, units_sold, revenue
FROM totals JOIN products USING (product_id) WHERE units_sold > 0
"""


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each sale that has a timestamp, with its product name."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.write_sales_detail(warehouse)
    return warehouse.read(tables.SALES_DETAIL).select(*tables.SALES_DETAIL.columns)


SALES_DETAIL_SQL = """
SELECT sale_id, name, quantity AS units_sold, total AS revenue, sold_at::DATE AS sale_date,
    payment_method, 1 AS sale_count
FROM product_sales JOIN products USING (product_id) WHERE sold_at IS NOT NULL
"""


def weekly_sales(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Write and return the report for each Monday-to-Sunday week completed by ``as_of``."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.write_weekly_reports(warehouse, as_of)
    return warehouse.read(tables.WEEKLY_REPORTS).drop("report_id")


WEEKLY_SALES_SQL = f"""
SELECT date_trunc('week', sold_at)::DATE AS week_start, week_start + 6 AS week_end, {SALES_AGGREGATES}
FROM product_sales WHERE week_start + 7 <= DATE '2024-12-01' GROUP BY week_start
"""


def weekly_sales_literal(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Write and return literal-mode reports for all weeks, or only the one containing ``as_of``."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.write_weekly_reports(warehouse, as_of, Mode.LITERAL)
    return warehouse.read(tables.LITERAL_WEEKLY_REPORTS).drop("report_id")


WEEKLY_SALES_LITERAL_SQL = f"""
SELECT sold_at::DATE - dayofweek(sold_at)::INT AS week_start, week_start + 6 AS week_end,
    {SALES_AGGREGATES}
FROM product_sales WHERE dayofweek(sold_at) < 6 OR sold_at::TIME = TIME '00:00:00'
GROUP BY week_start
"""


def sales_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-product totals, merge in incoming sales, and label each row's change type."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.refresh_product_totals(warehouse)
    old_totals = warehouse.read(PRODUCT_TOTALS).selectExpr(
        "product_id", "sale_count AS old_count"
    )
    ingest_sales(warehouse, read_table(spark, folder, INCOMING_SALES))
    jobs.refresh_product_totals(warehouse)
    change_type = (
        when(col("old_count").isNull(), "inserted")
        .when(col("old_count") < col("sale_count"), "updated")
        .otherwise("unchanged")
    )
    joined = warehouse.read(PRODUCT_TOTALS).join(old_totals, "product_id", "left")
    return joined.select(
        "product_id",
        "units_sold",
        "revenue",
        "sale_count",
        change_type.alias("change_type"),
    )


_ALL_SALES_CTE = f"""{VALID_SALES_CTE},
all_sales AS (
    SELECT product_id, quantity, total, sold_at, false AS is_new FROM product_sales
    UNION ALL SELECT product_id, quantity, total, sold_at, true FROM valid_sales)"""

SALES_REPORT_MERGE_SQL = f"""
WITH {_ALL_SALES_CTE}
SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(total)::DECIMAL(20, 2) AS revenue,
    count(*) AS sale_count,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS change_type
FROM all_sales GROUP BY product_id
"""


def weekly_sales_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write weekly totals, refresh them with incoming sales, and report the changes per week."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.refresh_weekly_totals(warehouse)
    old_totals = warehouse.read(WEEKLY_TOTALS).selectExpr(
        "week_start", "sale_count AS old_count", "revenue AS old_revenue"
    )
    ingest_sales(warehouse, read_table(spark, folder, INCOMING_SALES))
    jobs.refresh_weekly_totals(warehouse)
    added_sales = (col("sale_count") - coalesce_zero("old_count")).alias("added_sales")
    joined = warehouse.read(WEEKLY_TOTALS).join(old_totals, "week_start", "left")
    return joined.select("week_start", *tables.FIGURES, added_sales, "old_revenue")


WEEKLY_SALES_REPAIR_SQL = f"""
WITH {_ALL_SALES_CTE}
SELECT date_trunc('week', sold_at)::DATE AS week_start, {SALES_AGGREGATES},
    count(*) FILTER (is_new) AS added_sales,
    (sum(total) FILTER (NOT is_new))::DECIMAL(20, 2) AS old_revenue
FROM all_sales WHERE sold_at IS NOT NULL GROUP BY week_start
"""
