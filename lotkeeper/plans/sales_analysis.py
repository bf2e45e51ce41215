"""Aggregation, ranking, audit and approximate queries over recorded sales."""

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.analytics import audits, sales, sketches
from lotkeeper.plans.shared import SALES_AGGREGATES
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import PRODUCTS, SALES


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by month and payment method, with subtotals and a grand total."""
    return sales.build_sales_rollup(read_table(spark, folder, SALES))


SALES_ROLLUP_SQL = """
SELECT ['month_payment', 'month', 'payment', 'total'][grouping(month, method) + 1] AS grain,
    coalesce(month, 'all') AS sale_month, coalesce(method, 'all') AS payment_method,
    count(*) AS sale_count, sum(quantity)::BIGINT AS units_sold,
    sum(total)::DECIMAL(20, 2) AS revenue, -sum(least(quantity, 0))::BIGINT AS returned_units,
    count(DISTINCT product_id) AS product_count
FROM (SELECT coalesce(strftime(sold_at, '%Y-%m'), 'undated') AS month, payment_method AS method,
    product_id, quantity, total FROM product_sales)
GROUP BY CUBE (month, method) HAVING count(*) > 0
"""


def top_products_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top ten products by revenue, with their rank in the previous week."""
    return sales.rank_weekly_top_products(*read_tables(spark, folder, SALES, PRODUCTS))


TOP_PRODUCTS_WEEKLY_SQL = f"""
WITH ranked AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start, product_id, {SALES_AGGREGATES},
        row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, product_id) AS place
    FROM product_sales WHERE sold_at IS NOT NULL GROUP BY week_start, product_id)
SELECT r.week_start, r.place::INT AS place, r.product_id, name, r.revenue, r.units_sold,
    earlier.place AS previous_place
FROM ranked r LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN ranked earlier
    ON earlier.product_id = r.product_id AND earlier.week_start = r.week_start - 7
WHERE r.place <= 10
"""


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue share."""
    return sales.abc_classes(*read_tables(spark, folder, PRODUCTS, SALES))


ABC_CLASSES_SQL = """
WITH revenues AS (
    SELECT product_id, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM products LEFT JOIN product_sales USING (product_id) GROUP BY product_id),
ranked AS (
    SELECT product_id, sum(revenue) OVER () AS whole,
        sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS ahead
    FROM revenues WHERE revenue > 0)
SELECT product_id, revenue, ahead::DECIMAL(30, 2) AS revenue_before,
    CASE WHEN ahead < whole * 0.8 THEN 'A' WHEN ahead < whole * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM revenues LEFT JOIN ranked USING (product_id)
"""


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with rolling totals and revenue for the same weekday a year earlier."""
    return sales.compute_daily_trend(read_table(spark, folder, SALES))


DAILY_SALES_TREND_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(sold_at)::DATE, max(sold_at)::DATE, INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM product_sales),
days AS (
    SELECT sale_date, count(sale_id) AS sale_count,
        coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN product_sales ON sold_at::DATE = sale_date GROUP BY sale_date)
SELECT *,
    (SELECT sum(revenue) FROM days WHERE sale_date BETWEEN d.sale_date - 6 AND d.sale_date)
        ::DECIMAL(20, 2) AS revenue_7d,
    (SELECT sum(revenue) FROM days WHERE sale_date BETWEEN d.sale_date - 27 AND d.sale_date)
        ::DECIMAL(20, 2) AS revenue_28d,
    (SELECT sum(revenue) FROM days
     WHERE sale_date BETWEEN date_trunc('month', d.sale_date) AND d.sale_date)
        ::DECIMAL(20, 2) AS month_to_date,
    (SELECT revenue FROM days WHERE sale_date = d.sale_date - 364) AS revenue_year_ago
FROM days d
"""


def double_entered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicates: sales made within 60 seconds of an earlier matching sale."""
    return audits.find_duplicate_sales(read_table(spark, folder, SALES))


DOUBLE_ENTERED_SALES_SQL = """
SELECT sale_id, lag(sale_id) OVER w AS previous_sale_id, product_id, total,
    ((epoch_us(sold_at) - epoch_us(lag(sold_at) OVER w)) // 1000000)::INT AS gap_seconds
FROM product_sales WHERE sold_at IS NOT NULL
WINDOW w AS (PARTITION BY product_id, quantity, total, payment_method ORDER BY sold_at, sale_id)
QUALIFY sold_at <= lag(sold_at) OVER w + INTERVAL 60 SECONDS
"""


def sale_total_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize discounts and overcharges per product against the current list price."""
    return audits.compare_totals_to_list_price(
        *read_tables(spark, folder, SALES, PRODUCTS)
    )


SALE_TOTAL_AUDIT_SQL = """
SELECT product_id, count(*) FILTER (total = listed) AS at_list,
    count(*) FILTER (total < listed) AS below_list, count(*) FILTER (total > listed) AS above_list,
    sum(greatest(listed - total, 0))::DECIMAL(30, 2) AS undercharged,
    sum(greatest(total - listed, 0))::DECIMAL(30, 2) AS overcharged
FROM (SELECT product_id, total, price::DECIMAL(20, 2) * quantity AS listed
      FROM product_sales JOIN products USING (product_id) WHERE quantity > 0)
GROUP BY product_id
"""


def unusual_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose unit price is over three times or under a third of the product's median."""
    return audits.find_price_outliers(read_table(spark, folder, SALES))


UNUSUAL_SALE_PRICES_SQL = """
WITH priced AS (
    SELECT sale_id, product_id,
        (sign(total) * (((abs(total) * 200)::BIGINT + quantity) // (2 * quantity::BIGINT)) * 0.01)
            ::DECIMAL(10, 2) AS unit_price
    FROM product_sales WHERE quantity > 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT * FROM priced JOIN medians USING (product_id)
WHERE median_price > 0 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
"""


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match each return to the original sale it reverses, keeping unmatched returns."""
    return audits.match_returns_to_sales(read_table(spark, folder, SALES))


MATCH_RETURNS_SQL = """
SELECT r.sale_id, r.product_id, -r.quantity::BIGINT AS units, -r.total AS refund,
    s.sale_id AS original_sale_id, (r.sold_at::DATE - s.sold_at::DATE)::INT AS days_kept
FROM (FROM product_sales WHERE quantity < 0 AND sold_at IS NOT NULL) r
LEFT JOIN product_sales s ON s.product_id = r.product_id AND s.quantity = -r.quantity::BIGINT
    AND s.total = -r.total AND s.sold_at <= r.sold_at
QUALIFY row_number() OVER (PARTITION BY r.sale_id ORDER BY s.sold_at DESC, s.sale_id DESC) = 1
"""


def approx_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily, rolling four-week and cumulative counts of distinct products sold."""
    return sketches.estimate_distinct_products_sold(read_table(spark, folder, SALES))


def approx_sale_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of sale totals by month and payment method."""
    return sketches.estimate_total_quantiles(read_table(spark, folder, SALES))


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's most frequently sold products, with approximate counts."""
    return sketches.find_frequent_sellers(read_table(spark, folder, SALES))
