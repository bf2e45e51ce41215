"""Stock and sales reports. Sales totals are always aggregated before the catalogue join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lotkeeper.functions.availability import is_active
from lotkeeper.functions.calendar import (
    is_in_report_week,
    to_calendar_date,
    week_end,
    week_start,
)
from lotkeeper.functions.numbers import from_cents, sum_cents
from lotkeeper.functions.text import sort_key
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import Mode
from lotkeeper.tables import MONEY_SUM


def sales_aggregates() -> list[Column]:
    """Return the sales aggregates. Revenue sums the stored totals, never price times quantity."""
    return [
        from_cents(sum_cents("total"), MONEY_SUM).alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count("*").alias("sale_count"),
    ]


def order_by_name(df: DataFrame) -> DataFrame:
    """Sort by name, ignoring case and accents, and then by product id."""
    # Adding the sort key as a column computes it once per row instead of in every comparison.
    return (
        df.withColumn("_key", sort_key("name"))
        .orderBy("_key", "product_id")
        .drop("_key")
    )


def build_stock_report(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return one row per active lot of an active product, sorted by name. Lots are not summed."""
    product_names = products.filter(is_active()).select("product_id", "name")
    active_lots = look_up(
        stock.filter(is_active()), product_names, "lot_id", how="inner"
    )
    return order_by_name(
        active_lots.selectExpr("product_id", "name", "quantity AS current_stock")
    )


def product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate all-time sales metrics per product id."""
    return sales.groupBy("product_id").agg(*sales_aggregates())


def build_sales_report(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return all-time units and revenue per product with positive net units, sorted by name."""
    positive_totals = product_totals(sales).filter(col("units_sold") > 0)
    with_names = products.join(positive_totals, "product_id")
    return order_by_name(
        with_names.select("product_id", "name", "units_sold", "revenue")
    )


def sales_detail(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each sale with its product name and date, and a ``reason`` if either is missing."""
    reason = when(col("sold_at").isNull(), "sold_at: missing").when(
        col("name").isNull(), "product_id: unknown"
    )
    return look_up(sales, products.select("product_id", "name"), "sale_id").select(
        "sale_id",
        "product_id",
        "name",
        col("quantity").alias("units_sold"),
        col("total").alias("revenue"),
        to_calendar_date("sold_at").alias("sale_date"),
        "payment_method",
        lit(1).alias("sale_count"),
        reason.alias("reason"),
    )


def weekly_totals(sales: DataFrame, mode: Mode = Mode.INTENDED) -> DataFrame:
    """Aggregate sales metrics for every week that has a sale, excluding undated sales."""
    return (
        sales.filter(is_in_report_week("sold_at", mode))
        .groupBy(week_start("sold_at", mode).alias("week_start"))
        .agg(*sales_aggregates())
        .withColumn("week_end", week_end("week_start"))
    )


def add_stored_totals(
    stored_totals: DataFrame, new_totals: DataFrame, keys: list[str]
) -> DataFrame:
    """Return ``new_totals`` with the stored metrics for the same keys added in."""
    return (
        stored_totals.join(new_totals.select(*keys), keys, "left_semi")
        .unionByName(new_totals)
        .groupBy(*keys)
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("sale_count").alias("sale_count"),
        )
    )
