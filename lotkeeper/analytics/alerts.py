"""Analysis of historical low-stock alerts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lit,
    row_number,
    struct,
    when,
)

from lotkeeper.functions.calendar import (
    to_calendar_date,
    is_in_time_range,
    seconds_between,
)
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import SkewAwareWindow, nearest_non_null, running_sum
from lotkeeper.rules import PURCHASE

# Tie-break order for a product's events that have the same timestamp.
_ALERT, _RESTOCK, _SALE = range(3)


def find_alert_episodes(scan_alerts: DataFrame, update_alerts: DataFrame) -> DataFrame:
    """Return one row per product and streak of consecutive days with a scan or update alert."""
    alerts = union_by_name(
        scan_alerts.withColumn("by_scan", lit(True)),
        update_alerts.withColumn("by_scan", lit(False)),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = date_sub(
        "day", row_number().over(Window.partitionBy("product_id").orderBy("day"))
    )
    return (
        alerts.dropna(subset=["product_id", "alerted_at"])
        .groupBy("product_id", to_calendar_date("alerted_at").alias("day"))
        .agg(
            count_if("by_scan").alias("scans"),
            count_if(~col("by_scan")).alias("updates"),
        )
        .withColumn("run", episode_key)
        .groupBy("product_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("scans").alias("scan_count"),
            F.sum("updates").alias("update_count"),
        )
        .drop("run")
    )


def compute_restock_lead_times(
    alerts: DataFrame, movements: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each timestamped alert's next purchase, lead time and net units sold while waiting.

    Alerts, purchases and sales are unioned into one event stream per product, with a reverse
    running sum of units sold. Units sold while waiting are the difference between the sums at the
    alert and at the restock, which avoids a range join between alerts and sales.
    """
    alert_events = alerts.filter(col("alerted_at").isNotNull()).selectExpr(
        "product_id", "alerted_at AS at", f"{_ALERT} AS kind", "alert_id AS row_id"
    )
    purchases = movements.filter(
        (col("movement_type") == PURCHASE) & (col("quantity_change") > 0)
    )
    stock_events = union_by_name(
        purchases.selectExpr(
            "product_id",
            "moved_at AS at",
            f"{_RESTOCK} AS kind",
            "movement_id AS row_id",
        ),
        sales.selectExpr(
            "product_id",
            "sold_at AS at",
            f"{_SALE} AS kind",
            "sale_id AS row_id",
            "quantity",
        ),
    )
    first_alert_at = alert_events.agg(F.min("at")).first()[0]
    events = union_by_name(
        alert_events,
        stock_events.filter(is_in_time_range("at", first_alert_at or date.max)),
    )
    window = SkewAwareWindow(events, ["product_id"], ["at", "kind", "row_id"])
    running_totals = window.scan(
        events, sold_later=running_sum(col("quantity"), backwards=True)
    )
    restock = when(col("kind") == _RESTOCK, struct("row_id", "at", "sold_later"))
    with_next_restock = window.scan(
        window.pin(running_totals.filter(col("kind") != _SALE)),
        restock=nearest_non_null(restock, backwards=True),
    )
    return with_next_restock.filter(col("kind") == _ALERT).select(
        col("row_id").alias("alert_id"),
        "product_id",
        col("restock.row_id").alias("movement_id"),
        seconds_between(col("at"), col("restock.at")).alias("wait_seconds"),
        (col("sold_later") - coalesce_zero("restock.sold_later")).alias(
            "units_sold_waiting"
        ),
    )
