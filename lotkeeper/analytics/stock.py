"""Stock valuation, days of cover, reorder points and stock history from direct updates."""

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from lotkeeper.functions.availability import is_active, is_low_stock
from lotkeeper.functions.calendar import (
    to_calendar_date,
    is_in_time_range,
    timestamp_lit,
)
from lotkeeper.functions.numbers import coalesce_zero, integer_divide
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import (
    build_latest_update_changes,
    aggregate_stock,
    build_update_changes,
)
from lotkeeper.operators.ordered import SkewAwareWindow, adjacent_row, running_sum
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY_WIDE

# Inclusive upper bound, in idle days, of each bucket except the final open-ended one.
_IDLE_DAY_BUCKETS = {30: "1-30", 90: "31-90", 180: "91-180"}


def on_hand(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the total units in each active product's active lots, or 0 if it has none."""
    product_stock = products.filter(is_active()).join(
        aggregate_stock(stock), "product_id", "left"
    )
    return product_stock.select("product_id", coalesce_zero("total").alias("on_hand"))


def compute_stock_valuation(
    products: DataFrame, stock: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Value stock at catalogue prices, grouped by active flag and days since the last sale."""
    stock_totals = (
        stock.filter("quantity > 0")
        .groupBy("product_id")
        .agg(count("*").alias("lots"), F.sum("quantity").alias("units"))
    )
    idle_times = (
        sales.filter((col("quantity") > 0) & is_in_time_range("sold_at", end=as_of))
        .groupBy("product_id")
        .agg(
            datediff(
                to_calendar_date(timestamp_lit(as_of)),
                to_calendar_date(F.max("sold_at")),
            ).alias("idle_days")
        )
    )
    bucket = when(col("idle_days").isNull(), "never")
    for max_days, label in _IDLE_DAY_BUCKETS.items():
        bucket = bucket.when(col("idle_days") <= max_days, label)
    return (
        stock_totals.join(products, "product_id")
        .join(idle_times, "product_id", "left")
        .groupBy(
            coalesce(is_active(), lit(False)).alias("product_active"),
            bucket.otherwise(f"over {max(_IDLE_DAY_BUCKETS)}").alias("idle_band"),
        )
        .agg(
            count("*").alias("product_count"),
            F.sum("lots").alias("lot_count"),
            F.sum("units").alias("units"),
            F.sum(col("price") * col("units")).cast(MONEY_WIDE).alias("stock_value"),
        )
    )


def days_of_cover(
    products: DataFrame, stock: DataFrame, sales: DataFrame, as_of: date, days: int = 28
) -> DataFrame:
    """Compute whole days of cover for each active product at its recent net sales rate.

    ``cover_days`` is null unless that rate is positive.
    """
    recent_sales = (
        sales.filter(is_in_time_range("sold_at", as_of - timedelta(days=days), as_of))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    cover_days = greatest(integer_divide(col("on_hand") * days, col("units")), lit(0))
    return (
        on_hand(products, stock)
        .join(recent_sales, "product_id", "left")
        .select(
            "product_id",
            "on_hand",
            coalesce_zero("units").alias("recent_units"),
            when(col("units") > 0, cover_days).alias("cover_days"),
        )
    )


def reorder_points(
    products: DataFrame,
    stock: DataFrame,
    sales: DataFrame,
    as_of: date,
    lead_days: int = 7,
    service_level: Fraction = Fraction(95, 100),
    num_windows: int = 182,
) -> DataFrame:
    """Compute reorder points as the ``service_level`` quantile of historical lead-time demand.

    Demand per active product is summed over sliding windows of ``lead_days`` days, one ending on
    each of the ``num_windows`` days before ``as_of``. Only windows with demand are generated; the
    rest count as 0.
    """
    days_ago = datediff(
        to_calendar_date(timestamp_lit(as_of)), to_calendar_date("sold_at")
    )
    in_lookback = is_in_time_range(
        "sold_at", as_of - timedelta(days=num_windows + lead_days), as_of
    )
    window_ends = sequence(
        greatest(col("back") - lead_days + 1, lit(1)), least("back", lit(num_windows))
    )
    lead_time_demand = (
        sales.filter((col("quantity") > 0) & in_lookback)
        .filter(days_ago.between(1, num_windows + lead_days - 1))
        .groupBy("product_id", days_ago.alias("back"))
        .agg(F.sum("quantity").alias("units"))
        # Each product now has at most one row per day, so both aggregations can share this shuffle.
        .repartition("product_id")
        .withColumn("span", explode(window_ends))
        .groupBy("product_id", "span")
        .agg(F.sum("units").alias("units"))
        .groupBy("product_id")
        .agg(sort_array(collect_list("units"), asc=False).alias("largest_first"))
    )
    reorder_point = coalesce_zero(
        get("largest_first", num_windows - math.ceil(service_level * num_windows))
    )
    return (
        on_hand(products, stock)
        .join(lead_time_demand, "product_id", "left")
        .select(
            "product_id",
            reorder_point.alias("reorder_point"),
            coalesce_zero(get("largest_first", 0)).alias("peak_demand"),
            "on_hand",
            greatest(reorder_point - col("on_hand"), lit(0)).alias("shortfall"),
        )
    )


def compute_daily_stock_levels(
    stock: DataFrame, updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each product's end-of-day counted units and low-stock lot count across active lots.

    Only days with changes are shuffled; the remaining days are forward-filled in the final step.
    """
    active_lots = stock.filter(is_active())
    updates_in_range = updates.filter(
        is_in_time_range("changed_at", end=last_day + timedelta(days=1))
    )
    day = greatest(to_calendar_date("changed_at"), lit(first_day))
    counts = union_by_name(
        active_lots.select("lot_id", "product_id", "quantity"),
        build_latest_update_changes(updates_in_range, active_lots, day),
    )
    lot_levels = counts.groupBy("product_id", "lot_id", day.alias("day")).agg(
        max_by("quantity", struct("changed_at", "source_id"))
        .cast("bigint")
        .alias("quantity")
    )
    metrics = {"units": col("quantity"), "low_lots": is_low_stock().cast("bigint")}
    lot_window = Window.partitionBy("lot_id").orderBy("day")
    product_window = Window.partitionBy("product_id").orderBy("day")
    fill_until = coalesce(date_sub(lead("day").over(product_window), 1), lit(last_day))
    return (
        lot_levels.withColumns(
            {
                name: value - lag(value, 1, 0).over(lot_window)
                for name, value in metrics.items()
            }
        )
        .groupBy("product_id", "day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns({name: F.sum(name).over(product_window) for name in metrics})
        .withColumn("until", fill_until)
        .select(
            "product_id",
            explode(sequence("day", "until")).alias("stock_date"),
            *metrics,
        )
    )


def stockout_spells(stock: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the contiguous periods in which a lot's counted quantity was 0 or less.

    ``started_at`` is null if the stored quantity was already 0 or less, and ``ended_at`` is null if
    the stockout is ongoing.
    """
    counts = materialize(
        union_by_name(
            stock, build_update_changes(updates.distinct(), stock, like=updates)
        ).selectExpr(
            "lot_id", "product_id", "changed_at", "source_id", "quantity <= 0 AS out"
        )
    )
    lot_window = SkewAwareWindow(counts, ["lot_id"], ["changed_at", "source_id"])
    with_previous = lot_window.scan(counts, earlier=adjacent_row("out"))
    transitions = with_previous.filter(
        col("out") != coalesce("earlier.out", lit(False))
    ).drop("earlier")
    numbered = lot_window.scan(
        lot_window.pin(transitions),
        spell_no=running_sum(col("out").cast("int")),
        refill=adjacent_row("changed_at", backwards=True),
    )
    return numbered.filter("out").select(
        "lot_id",
        "spell_no",
        "product_id",
        col("changed_at").alias("started_at"),
        col("refill.changed_at").alias("ended_at"),
    )
