"""Sales rollups, product rankings and daily trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    when,
)

from lotkeeper.functions.calendar import (
    to_calendar_date,
    month_label,
    month_start,
    week_start,
)
from lotkeeper.functions.numbers import (
    from_cents,
    id_block,
    id_bitmap_agg,
    coalesce_zero,
    sum_cents,
)
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import SkewAwareWindow, running_sum
from lotkeeper.operators.reports import product_totals, sales_aggregates
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY_SUM, MONEY_WIDE

# Grouping columns for each rollup grain, ordered to match Spark's grouping ids.
_GROUPING_SETS = {
    "month_payment": ["month", "payment_method"],
    "month": ["month"],
    "payment": ["payment_method"],
    "total": [],
}


def build_sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month and payment method, with subtotals and a grand total.

    Distinct product counts are exact. Sales are pre-aggregated per block of product ids, so the
    grouping sets expand only the aggregated rows.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("sales", "units", "cents", "returned")
    ]
    block_totals = (
        sales.groupBy(
            month_start("sold_at").alias("month"),
            "payment_method",
            id_block("product_id").alias("block"),
        )
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            sum_cents("total").alias("cents"),
            (-F.sum(least("quantity", lit(0)))).alias("returned"),
            id_bitmap_agg("product_id").alias("products"),
        )
        .withColumn("month", month_label("month"))
    )
    grouping_sets = [[*keys, "block"] for keys in _GROUPING_SETS.values()]
    grain = lit(list(_GROUPING_SETS))[shiftright(grouping_id(), 1)]
    return (
        block_totals.groupingSets(grouping_sets, "month", "payment_method", "block")
        .agg(
            grain.alias("grain"),
            *sum_exprs,
            bit_count(bit_or("products")).alias("products"),
        )
        .groupBy("grain", "month", "payment_method")
        .agg(*sum_exprs, F.sum("products").alias("product_count"))
        .select(
            "grain",
            coalesce("month", lit("all")).alias("sale_month"),
            coalesce("payment_method", lit("all")).alias("payment_method"),
            col("sales").alias("sale_count"),
            col("units").alias("units_sold"),
            from_cents(col("cents"), MONEY_SUM).alias("revenue"),
            col("returned").alias("returned_units"),
            "product_count",
        )
    )


def rank_weekly_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top products by revenue, with their rank in the previous week.

    Avoids ranking a full week: the top rows are selected within each task before the shuffle, and
    the previous rank is computed by counting the products that ranked higher that week.
    """
    weekly_sales = materialize(
        sales.filter(isnotnull("sold_at"))
        .groupBy(week_start("sold_at").alias("week_start"), "product_id")
        .agg(sum_cents("total").alias("cents"), F.sum("quantity").alias("units_sold"))
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("cents"), "product_id")
    ranked = weekly_sales.withColumn("place", row_number().over(rank_window))
    top_products = materialize(ranked.filter(col("place") <= top_n))

    # Each broadcast is bounded by `top_n` rows per calendar week, regardless of sales volume.
    prev_keys = top_products.select(
        date_sub("week_start", 7).alias("week_start"), "product_id"
    )
    prev_sales = weekly_sales.join(
        broadcast(prev_keys), ["week_start", "product_id"]
    ).selectExpr("week_start AS week", "product_id AS leader", "cents AS leader_cents")
    rank_condition = (
        "cents > leader_cents OR (cents = leader_cents AND product_id <= leader)"
    )
    prev_ranks = (
        weekly_sales.join(
            broadcast(prev_sales), expr(f"week_start = week AND ({rank_condition})")
        )
        .groupBy(
            date_add("week", 7).alias("week_start"), col("leader").alias("product_id")
        )
        .agg(count("*").alias("previous_place"))
    )
    product_names = products.join(broadcast(top_products), "product_id", "left_semi")
    return (
        top_products.join(broadcast(prev_ranks), ["week_start", "product_id"], "left")
        .join(broadcast(product_names), "product_id", "left")
        .withColumn("revenue", from_cents(col("cents"), MONEY_SUM))
        .select(
            "week_start",
            "place",
            "product_id",
            "name",
            "revenue",
            "units_sold",
            "previous_place",
        )
    )


def abc_classes(
    products: DataFrame, sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products.

    Products without positive revenue are excluded from the ranking and assigned class C.
    """
    revenues = materialize(
        products.join(product_totals(sales), "product_id", "left").select(
            "product_id", coalesce_zero("revenue").cast(MONEY_SUM).alias("revenue")
        )
    )
    with_revenue = revenues.filter("revenue > 0").withColumn(
        "largest_first", -col("revenue")
    )
    rank_window = SkewAwareWindow(with_revenue, [], ["largest_first", "product_id"])
    ranked = rank_window.scan(
        with_revenue, so_far=running_sum(col("revenue"))
    ).selectExpr(
        "product_id",
        "revenue",
        f"CAST(so_far - revenue AS {MONEY_WIDE}) AS revenue_before",
    )
    total = with_revenue.agg(F.sum("revenue")).scalar()
    scaled_cumsum = col("revenue_before") * 100
    label = when(scaled_cumsum < total * a_percent, "A").when(
        scaled_cumsum < total * b_percent, "B"
    )
    unranked = revenues.filter("revenue <= 0")
    return union_by_name(ranked, unranked).withColumn("abc_class", label.otherwise("C"))


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with rolling totals and the same weekday's revenue a year ago.

    The windows process one row per calendar day, regardless of sales volume.
    """
    date_window = Window.orderBy("sale_date")
    fill_until = coalesce(date_sub(lead("sale_date").over(date_window), 1), "sale_date")
    has_sales = col("day") == col("sale_date")
    daily_sales = (
        sales.filter(col("sold_at").isNotNull())
        .groupBy(to_calendar_date("sold_at").alias("sale_date"))
        .agg(*sales_aggregates())
        .withColumn("until", fill_until)
        .withColumn("day", explode(sequence("sale_date", "until")))
        .select(
            col("day").alias("sale_date"),
            coalesce_zero(when(has_sales, col("sale_count"))).alias("sale_count"),
            coalesce_zero(when(has_sales, col("revenue")))
            .cast(MONEY_SUM)
            .alias("revenue"),
        )
    )
    windows = {
        "revenue_7d": date_window.rowsBetween(-6, 0),
        "revenue_28d": date_window.rowsBetween(-27, 0),
        "month_to_date": date_window.partitionBy(month_start("sale_date")),
    }
    rolling_sums = {
        name: F.sum("revenue").over(window).cast(MONEY_SUM)
        for name, window in windows.items()
    }
    return daily_sales.withColumns(
        rolling_sums | {"revenue_year_ago": lag("revenue", 364).over(date_window)}
    )
