"""Listing and what-if queries, each demonstrating one operator or function on full tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, dayofweek, lit

from lotkeeper import tables
from lotkeeper.functions import calendar, numbers, text
from lotkeeper.functions.availability import (
    is_active,
    is_low_stock,
    derive_product_status,
)
from lotkeeper.functions.domains import is_valid
from lotkeeper.jobs.reports import write_weekly_reports
from lotkeeper.jobs.sales import ingest_sales
from lotkeeper.operators import alerts, keyed, lots, ordered, reports
from lotkeeper.operators.catalog import validate_feed
from lotkeeper.operators.skew import look_up
from lotkeeper.plans.reports import WEEKLY_SALES_SQL
from lotkeeper.plans.shared import (
    ACTIVE_TOTALS_CTE,
    ALERT_MESSAGE,
    CURRENT_LOTS_CTE,
    EXPORTED_AT,
    PRODUCT_IS_VALID,
    SALES_AGGREGATES,
    VALID_SALES_CTE,
    create_scratch_warehouse,
)
from lotkeeper.rules import OBSOLETE_MONTHS, Mode
from lotkeeper.sources.exports import read_table, read_tables, verify_schema
from lotkeeper.tables import PRODUCT_REQUESTS, PRODUCTS, SALE_REQUESTS, SALES, STOCK


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full product catalog after verifying its files against the declared schema."""
    verify_schema(spark, folder, PRODUCTS)
    return read_table(spark, folder, PRODUCTS)


SCAN_TABLE_SQL = "SELECT * FROM products"


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid incoming sales and return the updated sales table."""
    warehouse = create_scratch_warehouse(spark, folder)
    ingest_sales(warehouse, read_table(spark, folder, tables.INCOMING_SALES))
    return warehouse.read(SALES).select(*SALES.columns)


APPEND_ROWS_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT * FROM product_sales UNION ALL SELECT * EXCLUDE (received_at) FROM valid_sales
"""


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weekly reports and return the stored table, including report ids."""
    warehouse = create_scratch_warehouse(spark, folder)
    write_weekly_reports(warehouse, EXPORTED_AT)
    return warehouse.read(tables.WEEKLY_REPORTS)


WRITE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY week_start) AS report_id, * FROM ({WEEKLY_SALES_SQL})
"""


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the catalog with all status drift corrected."""
    products, stock = read_tables(spark, folder, PRODUCTS, STOCK)
    updates = lots.find_status_drift(products, stock).selectExpr(
        "product_id", "expected_status AS status"
    )
    return keyed.update_by_key(products, updates, "product_id")


UPDATE_BY_KEY_SQL = f"""
WITH {ACTIVE_TOTALS_CTE}
SELECT p.* REPLACE (CASE WHEN a.product_id IS NULL THEN status
    WHEN active_total <= 0 THEN 'inactivo' ELSE 'activo' END AS status)
FROM products p LEFT JOIN active_totals a ON a.product_id = p.product_id
"""


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the update alerts after deleting those whose product no longer exists."""
    update_alerts, products = read_tables(spark, folder, tables.UPDATE_ALERTS, PRODUCTS)
    orphan_keys = (
        update_alerts.select("product_id")
        .distinct()
        .join(products, "product_id", "left_anti")
    )
    return keyed.delete_by_key(update_alerts, orphan_keys, "product_id")


DELETE_BY_KEY_SQL = "SELECT * FROM update_alerts SEMI JOIN products USING (product_id)"


def update_top1(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Preview the stock after deducting all requested units from each product's current lot."""
    stock, requests = read_tables(spark, folder, STOCK, SALE_REQUESTS)
    deltas = (
        requests.distinct()
        .groupBy("product_id")
        .agg((-F.sum("quantity")).alias("delta"))
    )
    return lots.adjust_current_lots(stock, deltas.dropna(), as_of)


UPDATE_TOP1_SQL = f"""
WITH {CURRENT_LOTS_CTE},
asked AS (
    SELECT lot_id, sum(r.quantity) AS units FROM (SELECT DISTINCT * FROM sale_requests) r
    JOIN current_lots USING (product_id) GROUP BY lot_id)
SELECT lot_id, product_id, (quantity - coalesce(units, 0))::BIGINT AS quantity,
    if(units IS NULL, updated_at, greatest(updated_at, TIMESTAMP '2024-12-01')) AS updated_at,
    status
FROM stock LEFT JOIN asked USING (lot_id)
"""


def fill_defaults(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Apply catalog defaults to product requests, which omit the timestamp but not the status."""
    requests = read_table(spark, folder, PRODUCT_REQUESTS)
    return keyed.fill_defaults(
        requests.drop("quantity", "requested_at"), PRODUCTS, as_of
    )


FILL_DEFAULTS_SQL = """
SELECT request_id, name, description, price, status, TIMESTAMP '2024-12-01' AS registered_at
FROM product_requests
"""


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product id that would be assigned to each valid product request."""
    requests, products = read_tables(spark, folder, PRODUCT_REQUESTS, PRODUCTS)
    valid_requests = validate_feed(requests, PRODUCT_REQUESTS).filter(is_valid())
    max_id = products.agg(F.max("product_id")).first()[0] or 0
    order_by = ["requested_at", "request_id"]
    with_ids = ordered.assign_ids(
        valid_requests, "product_id", order_by, max_id, like=requests
    )
    return with_ids.select("request_id", "product_id")


ASSIGN_IDS_SQL = f"""
SELECT request_id, (SELECT coalesce(max(product_id), 0) FROM products)
    + row_number() OVER (ORDER BY requested_at, request_id) AS product_id
FROM (SELECT DISTINCT * FROM product_requests) WHERE {PRODUCT_IS_VALID} AND quantity IS NOT NULL
"""


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Select product id, name and status; column pruning skips the long descriptions."""
    products = read_table(spark, folder, PRODUCTS)
    return products.select("product_id", col("name").alias("product"), "status")


PROJECT_ALIAS_SQL = "SELECT product_id, name AS product, status FROM products"


def filter_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales of the product with the lowest id."""
    products, sales = read_tables(spark, folder, PRODUCTS, SALES)
    return sales.filter(col("product_id") == products.agg(F.min("product_id")).scalar())


FILTER_BY_PRODUCT_SQL = """
SELECT * FROM product_sales WHERE product_id = (SELECT min(product_id) FROM products)
"""


def filter_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lots that would trigger an alert in the next low-stock scan."""
    return alerts.low_lots(*read_tables(spark, folder, PRODUCTS, STOCK))


FILTER_THRESHOLD_SQL = """
SELECT lot_id, product_id, name, quantity
FROM stock JOIN products USING (product_id, status) WHERE status = 'activo' AND quantity < 10
"""


def filter_date_range(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 11, 24),
    end: date = date(2024, 11, 30),
) -> DataFrame:
    """Return sales from midnight on ``start`` to midnight on ``end``, both bounds inclusive."""
    bounds = calendar.timestamp_lit(start), calendar.timestamp_lit(end)
    return read_table(spark, folder, SALES).filter(col("sold_at").between(*bounds))


FILTER_DATE_RANGE_SQL = """
SELECT * FROM product_sales WHERE sold_at BETWEEN DATE '2024-11-24' AND DATE '2024-11-30'
"""


def filter_null_or_before(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Return stale lots, whose ``updated_at`` is null or more than six months before ``as_of``."""
    cutoff = calendar.months_ago(calendar.timestamp_lit(as_of), OBSOLETE_MONTHS).cast(
        tables.TIME
    )
    updated_at = col("updated_at")
    return read_table(spark, folder, STOCK).filter(
        updated_at.isNull() | (updated_at < cutoff)
    )


FILTER_NULL_OR_BEFORE_SQL = (
    "SELECT * FROM stock WHERE (updated_at >= '2024-06-01') IS NOT TRUE"
)


def conditional_value(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each product's status from its stock total; a null total maps to active."""
    totals = lots.aggregate_stock(read_table(spark, folder, STOCK))
    return totals.select(
        "product_id", derive_product_status(col("total")).alias("status")
    )


CONDITIONAL_VALUE_SQL = f"""
WITH {ACTIVE_TOTALS_CTE}
SELECT product_id, if(active_total <= 0, 'inactivo', 'activo') AS status FROM active_totals
"""


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join products to their lots."""
    products, stock = read_tables(spark, folder, PRODUCTS, STOCK)
    joined = look_up(stock, products, "lot_id", how="inner")
    return joined.select("product_id", "name", "lot_id", "quantity")


JOIN_INNER_SQL = """
SELECT product_id, name, lot_id, quantity FROM products JOIN stock USING (product_id)
"""


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join products to their lots, keeping products with no lots."""
    products, stock = read_tables(spark, folder, PRODUCTS, STOCK)
    unmatched = products.join(
        stock.select("product_id").distinct(), "product_id", "left_anti"
    )
    return keyed.union_by_name(
        join_inner(spark, folder), unmatched.select("product_id", "name")
    )


JOIN_LEFT_SQL = """
SELECT product_id, name, lot_id, quantity FROM products LEFT JOIN stock USING (product_id)
"""


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each raw sale request with its product's name and price, null for unknown products."""
    requests, products = read_tables(spark, folder, SALE_REQUESTS, PRODUCTS)
    enriched = look_up(requests, products, "request_id")
    return enriched.select("request_id", "product_id", "quantity", "name", "price")


JOIN_LOOKUP_SQL = """
SELECT request_id, product_id, quantity, name, price
FROM sale_requests LEFT JOIN products USING (product_id)
"""


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lots with no active product, which the next purge would delete."""
    products, stock = read_tables(spark, folder, PRODUCTS, STOCK)
    return keyed.delete_by_key(stock, products.filter(is_active()), "product_id")


JOIN_ANTI_SQL = """
SELECT * FROM stock ANTI JOIN (FROM products WHERE status = 'activo') USING (product_id)
"""


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all-time sales by product id, including ids missing from the catalog."""
    return reports.product_totals(read_table(spark, folder, SALES))


GROUPED_SUM_SQL = (
    f"SELECT product_id, {SALES_AGGREGATES} FROM product_sales GROUP BY product_id"
)


def having_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter ``grouped_sum`` to products with positive units sold, net of returns."""
    return grouped_sum(spark, folder).filter(col("units_sold") > 0)


HAVING_FILTER_SQL = f"{GROUPED_SUM_SQL} HAVING units_sold > 0"


def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by week, including the final partial week."""
    return reports.weekly_totals(read_table(spark, folder, SALES))


GROUPED_COUNT_SQL = f"""
SELECT date_trunc('week', sold_at)::DATE AS week_start, {SALES_AGGREGATES}, week_start + 6 AS week_end
FROM product_sales WHERE sold_at IS NOT NULL GROUP BY week_start
"""


def alert_message(spark: SparkSession, folder: str) -> DataFrame:
    """Build the alert message each low-stock lot would get if recounted at its current quantity."""
    products, stock = read_tables(spark, folder, PRODUCTS, STOCK)
    low_stock_lots = look_up(stock.filter(is_low_stock()), products, "lot_id")
    message = text.alert_message(col("name"), col("quantity"))
    return low_stock_lots.select("lot_id", message.alias("message"))


ALERT_MESSAGE_SQL = f"""
SELECT lot_id, {ALERT_MESSAGE} AS message
FROM stock LEFT JOIN products USING (product_id) WHERE quantity < 10
"""


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price times quantity for each raw sale request, null if unknown or on overflow."""
    total = numbers.line_total(col("price"), col("quantity"))
    return join_lookup(spark, folder).select("request_id", total.alias("total"))


LINE_TOTAL_SQL = f"""
SELECT request_id, try_cast(price::DECIMAL(28, 2) * quantity AS DECIMAL(10, 2)) AS total
FROM ({JOIN_LOOKUP_SQL})
"""


def quantity_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw sale request's stock delta and the lot balance if applied in isolation."""
    requests, stock = read_tables(spark, folder, SALE_REQUESTS, STOCK)
    on_hand = lots.current_lots(stock).selectExpr("product_id", "quantity AS on_hand")
    delta = numbers.to_stock_delta(col("quantity"))
    return look_up(requests, on_hand, "request_id").select(
        "request_id",
        delta.alias("quantity_change"),
        (col("on_hand") + delta).alias("remaining"),
    )


QUANTITY_DELTA_SQL = f"""
WITH {CURRENT_LOTS_CTE}
SELECT request_id, -r.quantity::BIGINT AS quantity_change,
    c.quantity::BIGINT - r.quantity AS remaining
FROM sale_requests r LEFT JOIN current_lots c USING (product_id)
"""


def run_clock(spark: SparkSession, folder: str, as_of: date = EXPORTED_AT) -> DataFrame:
    """Compute the number of days from each lot's last update to ``as_of``."""
    checked_at = calendar.timestamp_lit(as_of)
    age_days = datediff(
        calendar.to_calendar_date(checked_at), calendar.to_calendar_date("updated_at")
    )
    stock = read_table(spark, folder, STOCK)
    return stock.select(
        "lot_id", checked_at.alias("checked_at"), age_days.alias("age_days")
    )


RUN_CLOCK_SQL = """
SELECT lot_id, TIMESTAMP '2024-12-01' AS checked_at,
    (DATE '2024-12-01' - updated_at::DATE)::INT AS age_days
FROM stock
"""


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day of week (Sunday = 1, null for sales with no timestamp)."""
    weekday = dayofweek(calendar.to_calendar_date("sold_at")).alias("weekday")
    return (
        read_table(spark, folder, SALES)
        .groupBy(weekday)
        .agg(*reports.sales_aggregates())
    )


DAY_OF_WEEK_SQL = f"""
SELECT dayofweek(sold_at)::INT + 1 AS weekday, {SALES_AGGREGATES} FROM product_sales GROUP BY weekday
"""


def week_bounds(
    spark: SparkSession, folder: str, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Return each sale's week start and end dates, and whether the weekly report includes it."""
    week_start = calendar.week_start("sold_at", mode)
    return read_table(spark, folder, SALES).select(
        "sale_id",
        week_start.alias("week_start"),
        calendar.week_end(week_start).alias("week_end"),
        coalesce(calendar.is_in_report_week("sold_at", mode), lit(False)).alias(
            "counted"
        ),
    )


WEEK_BOUNDS_SQL = """
SELECT sale_id, date_trunc('week', sold_at)::DATE AS week_start, week_start + 6 AS week_end,
    sold_at IS NOT NULL AS counted
FROM product_sales
"""


def week_bounds_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``week_bounds`` in literal mode."""
    return week_bounds(spark, folder, Mode.LITERAL)


WEEK_BOUNDS_LITERAL_SQL = """
SELECT sale_id, sold_at::DATE - dayofweek(sold_at)::INT AS week_start, week_start + 6 AS week_end,
    coalesce(sold_at <= week_end, false) AS counted
FROM product_sales
"""


def months_ago(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention cutoff that a purge would use on each distinct sale date."""
    run_dates = read_table(spark, folder, SALES).select(
        calendar.to_calendar_date("sold_at").alias("run_date")
    )
    cutoff = calendar.months_ago("run_date", OBSOLETE_MONTHS)
    return run_dates.dropna().distinct().withColumn("cutoff", cutoff)


MONTHS_AGO_SQL = """
SELECT DISTINCT sold_at::DATE AS run_date, (run_date - INTERVAL 6 MONTHS)::DATE AS cutoff
FROM product_sales WHERE sold_at IS NOT NULL
"""
