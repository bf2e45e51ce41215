"""Data quality checks for sales. Totals are supplied by writers and are not validated on write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, struct, when

from lotkeeper.functions.calendar import to_calendar_date, seconds_between
from lotkeeper.functions.numbers import cents_per_unit, from_cents, sum_where, to_cents
from lotkeeper.operators.ordered import (
    SkewAwareWindow,
    nearest_non_null,
    adjacent_row,
    running_sum,
)
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY_WIDE


def find_duplicate_sales(sales: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find sales that closely follow one with the same product, quantity, total and payment method."""
    dated_sales = sales.filter(col("sold_at").isNotNull())
    window = SkewAwareWindow(
        sales,
        ["product_id", "quantity", "total", "payment_method"],
        ["sold_at", "sale_id"],
    )
    previous_sold_at = col("earlier.sold_at")
    return (
        window.scan(dated_sales, earlier=adjacent_row("sale_id", "sold_at"))
        .filter(
            col("sold_at") - previous_sold_at
            <= expr(f"INTERVAL {within_seconds} SECONDS")
        )
        .select(
            "sale_id",
            col("earlier.sale_id").alias("previous_sale_id"),
            "product_id",
            "total",
            seconds_between(previous_sold_at, col("sold_at"))
            .cast("int")
            .alias("gap_seconds"),
        )
    )


def compare_totals_to_list_price(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize per product how often and by how much totals differ from price times quantity.

    Sales are pre-aggregated by quantity and total, which usually leaves few rows per product to join.
    """
    difference = col("total") - col("price") * col("quantity")
    count = col("count")
    total_difference = F.abs(difference) * count.cast("decimal(14,0)")
    sale_counts = (
        sales.filter("quantity > 0").groupBy("product_id", "quantity", "total").count()
    )
    return (
        look_up(
            sale_counts,
            products.select("product_id", "price"),
            "total",
            how="inner",
            like=sales,
        )
        .groupBy("product_id")
        .agg(
            sum_where(difference == 0, count).alias("at_list"),
            sum_where(difference < 0, count).alias("below_list"),
            sum_where(difference > 0, count).alias("above_list"),
            sum_where(difference < 0, total_difference)
            .cast(MONEY_WIDE)
            .alias("undercharged"),
            sum_where(difference > 0, total_difference)
            .cast(MONEY_WIDE)
            .alias("overcharged"),
        )
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Find sales whose unit price differs from the product's median by more than a given factor.

    The exact lower median is computed from a price histogram, which avoids sorting the sales.
    """
    unit_price = cents_per_unit(to_cents(col("total")), col("quantity"))
    priced_sales = sales.filter("quantity > 0").select(
        "sale_id", "product_id", unit_price.alias("cents")
    )
    histogram = materialize(priced_sales.groupBy("product_id", "cents").count())
    window = SkewAwareWindow(histogram, ["product_id"], ["cents"])
    cumulative_counts = window.scan(
        histogram,
        up_to=running_sum(col("count")),
        onwards=running_sum(col("count"), backwards=True),
    )
    medians = (
        cumulative_counts.withColumn("sales", expr("up_to + onwards - count"))
        .filter("2 * (up_to - count) < sales AND sales <= 2 * up_to")
        .filter((col("sales") >= min_sales) & (col("cents") > 0))
        .select("product_id", col("cents").alias("median"))
    )
    cents, median = col("cents"), col("median")
    outlier_prices = materialize(
        window.look_up(histogram, medians, "inner").filter(
            (cents > median * factor) | (cents * factor < median)
        )
    )
    return look_up(
        priced_sales, outlier_prices, "sale_id", ["product_id", "cents"], "inner"
    ).select(
        "sale_id",
        "product_id",
        from_cents(cents).alias("unit_price"),
        from_cents(median).alias("median_price"),
    )


def match_returns_to_sales(sales: DataFrame) -> DataFrame:
    """Match each timestamped return to its most likely original sale, or null if there is none.

    The match is the product's latest sale at or before the return with the opposite quantity and
    total. An unmatched return is a refund with no corresponding charge.
    """
    transactions = sales.filter("sold_at IS NOT NULL AND quantity != 0").selectExpr(
        "*",
        "quantity < 0 AS is_return",
        "abs(CAST(quantity AS bigint)) AS units",
        "IF(quantity < 0, -total, total) AS amount",
    )
    window = SkewAwareWindow(
        transactions,
        ["product_id", "units", "amount"],
        ["sold_at", "is_return", "sale_id"],
    )
    original_sale = when(~col("is_return"), struct("sale_id", "sold_at"))
    returns = window.scan(
        transactions, original=nearest_non_null(original_sale)
    ).filter("is_return")
    return returns.select(
        "sale_id",
        "product_id",
        "units",
        col("amount").alias("refund"),
        col("original.sale_id").alias("original_sale_id"),
        datediff(
            to_calendar_date("sold_at"), to_calendar_date("original.sold_at")
        ).alias("days_kept"),
    )
