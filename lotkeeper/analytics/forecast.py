"""Top-down weekly demand forecast: the store-wide total times each product's predicted share.

Weeks are indexed from 0 at the cutoff, so past weeks are negative. Product history is aggregated
into four-week *periods*, indexed the same way.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    datediff,
    expr,
    floor,
    greatest,
    inline,
    lit,
    struct,
)

from lotkeeper.analytics.demand import filter_demand_sales
from lotkeeper.functions.calendar import (
    to_calendar_date,
    is_in_time_range,
    get_week_start,
)
from lotkeeper.sources.scratch import materialize

_PERIOD_WEEKS = 4
# Lookback window lengths, in periods. A product's share of demand in each is a model feature.
_LOOKBACKS = (1, 3, 6)
_TRAINING_PERIODS = range(-6, 0)
_HISTORY_PERIODS = range(min(_TRAINING_PERIODS) - max(_LOOKBACKS), 0)
_BASELINE_WEEKS = 8
_WEEKS_PER_YEAR = 52


def backtest_forecast(sales: DataFrame, cutoff: date, horizon: int = 4) -> DataFrame:
    """Forecast ``horizon`` weeks starting with the cutoff week, with a naive baseline and actuals.

    Returns one row per week and product with demand before the cutoff week, and only that demand
    is used to forecast. Most products sell too rarely to estimate their own seasonality, so it
    is taken from the store-wide total. A regression on past periods learns the weights of a
    product's short- and long-term shares of that total.
    """
    cutoff_week_start = get_week_start(cutoff)
    demand = (
        filter_demand_sales(sales)
        .filter(
            is_in_time_range(
                "sold_at", end=cutoff_week_start + timedelta(weeks=horizon)
            )
        )
        .withColumn(
            "week",
            floor(datediff(to_calendar_date("sold_at"), lit(cutoff_week_start)) / 7),
        )
    )
    histories = materialize(
        demand.groupBy("product_id")
        .agg(
            F.min("week").alias("first_week"),
            array(
                *(
                    _sum_units(_periods_to_weeks([period]))
                    for period in _HISTORY_PERIODS
                )
            ).alias("periods"),
            _sum_units([-1]).alias("naive_units"),
            array(*(_sum_units([week]) for week in range(horizon))).alias("actuals"),
        )
        .filter("first_week < 0")
    )
    in_history_range = is_in_time_range(
        "sold_at",
        cutoff_week_start - timedelta(weeks=_WEEKS_PER_YEAR + _BASELINE_WEEKS),
        cutoff_week_start,
    )
    weekly_totals = dict(
        demand.filter(in_history_range).groupBy("week").agg(F.sum("quantity")).collect()
    )

    weights = _fit_lookback_weights(histories, weekly_totals)
    predicted_share = sum(
        weight * share
        for weight, share in zip(weights, _lookback_shares(0, weekly_totals))
    )
    weekly_forecasts = [
        struct(
            lit(cutoff_week_start + timedelta(weeks=week)).alias("week_start"),
            greatest(
                predicted_share * _forecast_weekly_total(weekly_totals, week), lit(0.0)
            ).alias("forecast_units"),
            "naive_units",
            col("actuals")[week].alias("actual_units"),
        )
        for week in range(horizon)
    ]
    return histories.select("product_id", inline(array(*weekly_forecasts)))


def _fit_lookback_weights(
    histories: DataFrame, weekly_totals: dict[int, int]
) -> list[float]:
    """Fit one weight per lookback, falling back to equal weights if the history is too short."""
    examples = []
    for period in _TRAINING_PERIODS:
        period_total = _sum_weekly_totals(weekly_totals, _periods_to_weeks([period]))
        if period_total and _sum_weekly_totals(
            weekly_totals, _periods_to_weeks([period - 1])
        ):
            features = array(
                *(
                    share * period_total
                    for share in _lookback_shares(period, weekly_totals)
                )
            )
            examples.append(
                struct(
                    features.alias("inputs"), _units_in_period(period).alias("label")
                )
            )
    if not examples:
        return [1 / len(_LOOKBACKS)] * len(_LOOKBACKS)
    # Count variance grows with the mean, so a few best sellers would dominate an unweighted fit.
    train_df = (
        histories.select(inline(array(*examples)))
        .filter(array_max("inputs") > 0)
        .select(
            array_to_vector(col("inputs")).alias("features"),
            "label",
            (1 / (1 + array_max("inputs"))).alias("weight"),
        )
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal", standardization=False
    )
    return regression.fit(train_df).coefficients.toArray().tolist()


def _forecast_weekly_total(weekly_totals: dict[int, int], week: int) -> float:
    """Return the recent mean weekly total, scaled by the prior year's seasonal ratio if available."""
    recent_mean = _sum_weekly_totals(weekly_totals, range(-_BASELINE_WEEKS, 0)) / min(
        _BASELINE_WEEKS, -min(weekly_totals, default=-1)
    )
    prior_baseline_weeks = range(-_WEEKS_PER_YEAR - _BASELINE_WEEKS, -_WEEKS_PER_YEAR)
    if not all(
        baseline_week in weekly_totals for baseline_week in prior_baseline_weeks
    ):
        return recent_mean
    prior_target_weeks = range(week - _WEEKS_PER_YEAR - 1, week - _WEEKS_PER_YEAR + 2)
    prior_baseline_mean = _sum_weekly_totals(weekly_totals, prior_baseline_weeks) / len(
        prior_baseline_weeks
    )
    return (
        recent_mean
        * _sum_weekly_totals(weekly_totals, prior_target_weeks)
        / len(prior_target_weeks)
        / prior_baseline_mean
    )


def _lookback_shares(period: int, weekly_totals: dict[int, int]) -> list[Column]:
    windows = [range(period - lookback, period) for lookback in _LOOKBACKS]
    return [
        sum(map(_units_in_period, window))
        / max(_sum_weekly_totals(weekly_totals, _periods_to_weeks(window)), 1)
        for window in windows
    ]


def _units_in_period(period: int) -> Column:
    return col("periods")[_HISTORY_PERIODS.index(period)]


def _periods_to_weeks(periods: Iterable[int]) -> list[int]:
    return [
        period * _PERIOD_WEEKS + week
        for period in periods
        for week in range(_PERIOD_WEEKS)
    ]


def _sum_units(weeks: list[int]) -> Column:
    return expr(f"sum(IF(week BETWEEN {weeks[0]} AND {weeks[-1]}, quantity, 0))")


def _sum_weekly_totals(weekly_totals: dict[int, int], weeks: Iterable[int]) -> int:
    return sum(weekly_totals.get(week, 0) for week in weeks)
