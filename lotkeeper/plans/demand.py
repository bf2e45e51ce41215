"""Queries that model demand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.analytics import demand
from lotkeeper.analytics.dormancy import backtest_dormancy
from lotkeeper.analytics.forecast import backtest_forecast
from lotkeeper.analytics.replenishment import backtest_reordering
from lotkeeper.analytics.segments import cluster_by_weekday
from lotkeeper.plans.shared import EXPORTED_AT
from lotkeeper.rules import LOW_STOCK_THRESHOLD
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import PRODUCTS, SALES


def seasonal_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seasonal demand indices by month of the year."""
    return demand.compute_seasonal_indices(read_table(spark, folder, SALES))


def intermittent_demand(
    spark: SparkSession, folder: str, as_of: date = EXPORTED_AT
) -> DataFrame:
    """Forecast each product's weekly demand using Croston's method."""
    return demand.forecast_croston(read_table(spark, folder, SALES), as_of)


# Closed form of the recurrence: a week's weight is multiplied by 0.9 per later week with sales.
INTERMITTENT_DEMAND_SQL = """
WITH weeks AS (
    SELECT product_id, date_trunc('week', sold_at)::DATE AS week, sum(quantity) AS units
    FROM product_sales WHERE quantity > 0 AND sold_at < '2024-11-25' GROUP BY ALL),
weighted AS (
    SELECT *, coalesce((week - lag(week) OVER w) / 7, 1) AS gap,
        if(row_number() OVER w = 1, 1, 0.1)
            * pow(0.9, count(*) OVER (PARTITION BY product_id) - row_number() OVER w) AS weight
    FROM weeks WINDOW w AS (PARTITION BY product_id ORDER BY week))
SELECT product_id, count(*)::INT AS selling_weeks, sum(weight * units) AS demand_size,
    sum(weight * gap) AS demand_interval, demand_size / demand_interval AS weekly_demand
FROM weighted GROUP BY product_id
"""


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of each product's weekly demand from the prices charged."""
    return demand.price_elasticity(*read_tables(spark, folder, SALES, PRODUCTS))


PRICE_ELASTICITY_SQL = """
WITH weeks AS (
    SELECT product_id, sum(quantity) AS units,
        ((sum(total) * 200)::HUGEINT + units) // (2 * units) AS cents
    FROM product_sales JOIN products USING (product_id)
    WHERE sold_at IS NOT NULL AND quantity > 0 AND total > 0
      AND total BETWEEN price::DECIMAL(20, 2) * quantity * 0.5
                    AND price::DECIMAL(20, 2) * quantity * 2
    GROUP BY product_id, date_trunc('week', sold_at)),
lines AS (
    SELECT product_id, count(*)::INT AS week_count,
        regr_slope(ln(units), ln(cents / 100)) AS slope,
        regr_intercept(ln(units), ln(cents / 100)) AS height
    FROM weeks GROUP BY product_id HAVING count(*) >= 12 AND max(cents) * 20 >= min(cents) * 21)
SELECT product_id, week_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
    if(abs(height) < 1e-9, 0, height) AS intercept
FROM lines
"""


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 10, 28)
) -> DataFrame:
    """Return a four-week forecast per product starting at ``cutoff``, alongside actual sales."""
    return backtest_forecast(read_table(spark, folder, SALES), cutoff)


def dormancy_risk(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Return each selling product's risk of six months without a sale, and the actual outcome."""
    return backtest_dormancy(read_table(spark, folder, SALES), cutoff)


def demand_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into three segments by their day-of-week sales pattern."""
    return cluster_by_weekday(read_table(spark, folder, SALES))


def replenishment_backtest(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 11, 30),
    thresholds: Sequence[int] = (5, LOW_STOCK_THRESHOLD, 20, 50),
    lead_days: int = 7,
) -> DataFrame:
    """Backtest reorder thresholds against a year of demand; return lost sales and stock held."""
    inputs = read_tables(spark, folder, PRODUCTS, SALES)
    return backtest_reordering(*inputs, first_day, last_day, thresholds, lead_days)


REPLENISHMENT_BACKTEST_SQL = """
WITH RECURSIVE sold AS (
    SELECT product_id, sold_at::DATE - DATE '2023-12-01' AS day, sum(quantity) AS units
    FROM product_sales WHERE quantity > 0 GROUP BY ALL),
days AS MATERIALIZED (
    SELECT product_id, day, coalesce(units, 0)::BIGINT AS demand,
        coalesce(sum(units) OVER (PARTITION BY product_id ORDER BY day
            ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS recent
    FROM (SELECT product_id, unnest(range(-28, 366)) AS day FROM products)
    LEFT JOIN sold USING (product_id, day)),
evenings (product_id, threshold, day, demand, lost, stock, ordered, due) AS (
    SELECT product_id, threshold, -1::BIGINT, 0::BIGINT, 0::BIGINT,
        threshold + greatest(recent, threshold), 0::BIGINT, -1::BIGINT
    FROM (SELECT *, unnest([5, 10, 20, 50]) AS threshold FROM days WHERE day = 0)
    UNION ALL
    SELECT product_id, threshold, day, demand, greatest(-rest, 0), greatest(rest, 0),
        if(rest < threshold AND due <= day, greatest(recent, threshold), ordered),
        if(rest < threshold AND due <= day, day + 7, due)
    FROM (
        SELECT d.*, threshold, ordered, due, stock + if(due = d.day, ordered, 0) - d.demand AS rest
        FROM evenings e JOIN days d ON d.product_id = e.product_id AND d.day = e.day + 1))
SELECT product_id, threshold, sum(demand)::BIGINT AS demand_units, sum(lost)::BIGINT AS lost_units,
    sum(stock)::BIGINT AS unit_days, (count(*) FILTER (lost > 0))::INT AS short_days,
    (count(*) FILTER (due = day + 7))::INT AS order_count
FROM evenings WHERE day >= 0 GROUP BY product_id, threshold
"""
