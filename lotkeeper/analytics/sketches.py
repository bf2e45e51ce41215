"""Single-pass approximate aggregates.

Each task shuffles a fixed-size sketch per day or month instead of raw rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
)

from lotkeeper.analytics.demand import filter_demand_sales
from lotkeeper.functions.calendar import to_calendar_date, month_start
from lotkeeper.functions.numbers import from_cents, to_cents

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_products_sold(sales: DataFrame) -> DataFrame:
    """Estimate daily, trailing 28-day and cumulative distinct products for each day with sales.

    The longer windows merge the daily HyperLogLog sketches, so sales are scanned only once.
    """
    date_window = Window.orderBy(unix_date("sale_date"))

    def estimate_over(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return (
        filter_demand_sales(sales)
        .groupBy(to_calendar_date("sold_at").alias("sale_date"))
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("product_id", _HLL_BITS).alias("sketch"),
        )
        .select(
            "sale_date",
            "sale_count",
            hll_sketch_estimate("sketch").alias("products_day"),
            estimate_over(date_window.rangeBetween(-27, 0)).alias("products_28d"),
            estimate_over(date_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
                "products_to_date"
            ),
        )
    )


def estimate_total_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale totals by month and payment method."""
    quantiles_in_cents = percentile_approx(
        to_cents(col("total")), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sales.filter(col("sold_at").isNotNull())
        .groupBy(month_start("sold_at").alias("month_start"), "payment_method")
        .agg(count("*").alias("sale_count"), quantiles_in_cents.alias("cents"))
        .withColumns(
            {name: from_cents(col("cents")[i]) for i, name in enumerate(_QUANTILES)}
        )
        .drop("cents")
    )


def find_frequent_sellers(sales: DataFrame, share: float = 0.005) -> DataFrame:
    """Find each month's heavy hitters: products with at least ``share`` of the month's sales.

    Products below half of ``share`` are never returned. The sketch is sized to keep the error under
    a quarter of ``share``, and the cutoff is the midpoint, three quarters of ``share``.
    """
    k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    top_k = call_function("approx_top_k", col("product_id"), lit(k), lit(max_tracked))
    return (
        filter_demand_sales(sales)
        .groupBy(month_start("sold_at").alias("month_start"))
        .agg(top_k.alias("leaders"), count("*").alias("month_sales"))
        .select(
            "month_start",
            inline("leaders").alias("product_id", "estimated_sales"),
            "month_sales",
        )
        .filter(col("estimated_sales") >= col("month_sales") * (0.75 * share))
    )
