"""Low-stock alerts. They are raised per lot and are never merged or suppressed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from lotkeeper.functions.availability import is_active, is_low_stock
from lotkeeper.functions.calendar import (
    timestamp_lit,
    timestamp_array_lit,
    seconds_between,
)
from lotkeeper.functions.numbers import integer_divide
from lotkeeper.functions.text import alert_message
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import LOW_STOCK_THRESHOLD


def build_low_stock_alerts(
    changes: DataFrame, products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Build one alert per change that leaves a lot low on stock, regardless of lot or product status."""
    low_stock_changes = changes.filter(is_low_stock(threshold=threshold))
    return format_alerts(
        look_up(low_stock_changes, products.select("product_id", "name"), "source_id")
    )


def format_alerts(changes: DataFrame) -> DataFrame:
    """Format lot changes as alerts. The input must include the product's ``name``."""
    return changes.select(
        "cause",
        "source_id",
        "step",
        "lot_id",
        "product_id",
        alert_message(col("name"), col("quantity")).alias("message"),
        col("changed_at").alias("alerted_at"),
    )


def low_lots(
    products: DataFrame, stock: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return the active lots of active products that are below the threshold, with product names."""
    product_names = products.filter(is_active()).select("product_id", "name")
    low_stock_lots = stock.filter(is_active() & is_low_stock(threshold=threshold))
    joined = look_up(low_stock_lots, product_names, "lot_id", how="inner")
    return joined.select("lot_id", "product_id", "name", "quantity")


def scan_alerts(
    products: DataFrame,
    stock: DataFrame,
    scan_times: Sequence[date],
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Build one alert per low-stock lot and scan time, using the same stock snapshot for all scans."""
    return low_lots(products, stock, threshold).select(
        "lot_id",
        "product_id",
        alert_message(col("name"), col("quantity")).alias("message"),
        explode(timestamp_array_lit(scan_times)).alias("alerted_at"),
    )


def merge_alert_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each product's alert sessions that are at most ``gap_seconds`` apart.

    A single alert is a session with equal start and end times. Sessions that start in the same
    ``gap_seconds`` time bucket always merge, so they are pre-aggregated before the shuffle. The
    window then processes one row per product and bucket, regardless of alert volume.
    """
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("alert_count").alias("alert_count"),
        F.min("lowest_quantity").alias("lowest_quantity"),
    ]
    elapsed = seconds_between(timestamp_lit(date.min), col("first_at"))
    time_bucket = integer_divide(elapsed, lit(gap_seconds)).alias("period")
    product_window = Window.partitionBy("product_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > previous_end + expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    return (
        sessions.groupBy("product_id", time_bucket)
        .agg(*aggregations)
        .withColumn("opens", is_new_session)
        .withColumn("burst", count_if("opens").over(product_window))
        .groupBy("product_id", "burst")
        .agg(*aggregations)
        .drop("burst")
    )
