"""Demand analysis: seasonality, intermittent demand forecasting and price elasticity.

Demand is the quantity of timestamped sales with a positive quantity; returns are not subtracted.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    log,
    month,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    try_multiply,
    when,
    year,
)

from lotkeeper.functions.calendar import (
    to_calendar_date,
    is_in_time_range,
    get_week_start,
    week_start,
)
from lotkeeper.functions.numbers import cents_per_unit, to_cents
from lotkeeper.operators.skew import look_up

_FIT_TOLERANCE = 1e-12
_MAX_FIT_STEPS = 500
_EPSILON = 1e-9


def filter_demand_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a timestamp and a positive quantity."""
    return sales.filter("sold_at IS NOT NULL AND quantity > 0")


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Sum ``units`` per product and Monday-to-Sunday week, omitting weeks without demand."""
    grouped = filter_demand_sales(sales).groupBy(
        "product_id", week_start("sold_at").alias("week_start")
    )
    return grouped.agg(F.sum("quantity").alias("units"))


def compute_seasonal_indices(sales: DataFrame) -> DataFrame:
    """Compute a demand index per month of the year, with mean 1 and unbiased by product turnover.

    From its first to its last month with demand, each product is modelled as a base level times
    the month's index. Products with the same starting month of the year and span length can be
    pooled, so Spark aggregates them to at most twelve rows per span length, regardless of product
    count. The indices are then fitted on the driver.
    """
    month_index = (
        year(to_calendar_date("sold_at")) * 12 + month(to_calendar_date("sold_at")) - 1
    )
    monthly_aggs = {
        f"units_{n}": expr(f"sum(IF(month % 12 = {n}, quantity, 0))") for n in range(12)
    }
    cohort_rows = (
        filter_demand_sales(sales)
        .withColumn("month", month_index)
        .groupBy("product_id")
        .agg(
            (F.min("month") % 12).alias("start"),
            (F.max("month") - F.min("month") + 1).alias("length"),
            *(agg_expr.alias(name) for name, agg_expr in monthly_aggs.items()),
        )
        .groupBy("start", "length")
        .agg(
            count("*").alias("products"),
            *(F.sum(name).alias(name) for name in monthly_aggs),
        )
        .collect()
    )
    cohort_matrix = np.array(sorted(cohort_rows), np.int64).reshape(
        -1, 3 + len(monthly_aggs)
    )
    start_month, span_length, product_counts, units_sold = np.hsplit(
        cohort_matrix, [1, 2, 3]
    )
    month_counts = span_length // 12 + (
        (np.arange(12) - start_month) % 12 < span_length % 12
    )
    (active_months,) = units_sold.sum(axis=0).nonzero()
    month_counts = month_counts[:, active_months]
    units_sold = units_sold[:, active_months]
    result_columns = {
        "month_of_year": (active_months + 1).astype(np.int32),
        "units": units_sold.sum(axis=0),
        "cell_count": (month_counts * product_counts).sum(axis=0),
        "seasonal_index": _fit_indices(month_counts, units_sold),
    }
    return sales.sparkSession.createDataFrame(pa.table(result_columns))


def _fit_indices(month_counts: np.ndarray, units_sold: np.ndarray) -> np.ndarray:
    """Fit seasonal indices to the observed monthly totals using Newton's method in log space.

    Raises:
        ArithmeticError: If the fit does not converge within the tolerance.
    """
    cohort_totals = units_sold.sum(axis=1)
    month_totals = units_sold.sum(axis=0)
    indices = np.ones(len(month_totals))
    scale = np.sqrt(month_totals)
    for _ in range(_MAX_FIT_STEPS):
        shares = month_counts * indices / (month_counts @ indices)[:, None]
        residuals = month_totals - cohort_totals @ shares
        if np.all(np.abs(residuals) <= _FIT_TOLERANCE * month_totals):
            return indices
        hessian = -(shares.T * cohort_totals) @ shares
        np.fill_diagonal(hessian, 0)
        np.fill_diagonal(hessian, -hessian.sum(axis=1))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), residuals / scale)[0]
            / scale
        )
        # This damping always improves the fit and approaches a full Newton step near the solution.
        step_range = max(np.ptp(step), _FIT_TOLERANCE)
        indices *= np.exp(step * np.log1p(step_range) / step_range)
        indices /= indices.mean()
    raise ArithmeticError(
        f"Seasonal indices miss the monthly sums by {residuals.tolist()} units"
    )


def forecast_croston(sales: DataFrame, as_of: date, alpha: float = 0.1) -> DataFrame:
    """Forecast weekly demand with Croston's method, using the weeks completed by ``as_of``.

    Demand size and the interval between weeks with demand are smoothed separately, which suits
    intermittent demand. Each product's collected array is bounded at one entry per calendar week.
    """

    def smooth(level: Column, observation: Column) -> Column:
        return level * (1 - alpha) + observation * alpha

    def update_state(state: Column, week: Column) -> Column:
        gap_weeks = datediff(week.week_start, state.week_start) / 7
        return struct(
            coalesce(smooth(state.size, week.units), week.units).alias("size"),
            coalesce(smooth(state.gap, gap_weeks), lit(1.0)).alias("gap"),
            week.week_start.alias("week_start"),
        )

    initial_state = lit(None).cast(
        "struct<size: double, gap: double, week_start: date>"
    )
    return (
        weekly_demand(
            sales.filter(is_in_time_range("sold_at", end=get_week_start(as_of)))
        )
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("week_start", "units"))).alias("weeks"))
        .select("*", aggregate("weeks", initial_state, update_state).alias("final"))
        .selectExpr(
            "product_id",
            "size(weeks) AS selling_weeks",
            "final.size AS demand_size",
            "final.gap AS demand_interval",
            "final.size / final.gap AS weekly_demand",
        )
    )


def price_elasticity(
    sales: DataFrame,
    products: DataFrame,
    min_weeks: int = 12,
    min_spread_percent: int = 5,
) -> DataFrame:
    """Estimate price elasticity per product by regressing log weekly units on log price charged.

    Totals below half or above twice the list total are excluded as data entry errors. Products
    with too few weeks or too little price variation for a meaningful slope are omitted.
    """
    log_units = log("units")
    log_price = log(col("cents") / 100)

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    has_price_spread = F.max("cents") * 100 >= F.min("cents") * (
        100 + min_spread_percent
    )
    list_prices = products.select("product_id", to_cents(col("price")).alias("price"))
    amount_columns = {
        "paid": to_cents(col("total")),
        "listed": try_multiply("price", "quantity"),
    }
    return (
        look_up(filter_demand_sales(sales), list_prices, "sale_id", like=sales)
        .withColumns(amount_columns)
        .filter("paid > 0 AND paid * 2 >= listed AND (paid + 1) DIV 2 <= listed")
        .groupBy("product_id", week_start("sold_at"))
        .agg(
            F.sum("quantity").alias("units"),
            cents_per_unit(F.sum("paid"), F.sum("quantity")).alias("cents"),
        )
        .groupBy("product_id")
        .agg(
            count("*").cast("int").alias("week_count"),
            snap_to_zero(regr_slope(log_units, log_price)).alias("elasticity"),
            snap_to_zero(regr_intercept(log_units, log_price)).alias("intercept"),
            has_price_spread.alias("varied"),
        )
        .filter((col("week_count") >= min_weeks) & col("varied"))
        .drop("varied")
    )
