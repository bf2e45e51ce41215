"""Backtest a reorder-point policy on historical demand to compare lost sales with stock on hand."""

import sys
from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, datediff, lit, struct

from lotkeeper.analytics.demand import filter_demand_sales
from lotkeeper.functions.calendar import to_calendar_date, is_in_time_range

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Order quantity is the total demand over this many trailing days.
_ORDER_COVERAGE_DAYS = 28
_RESULT_SCHEMA = (
    "product_id bigint, threshold int, demand_units bigint, lost_units bigint, unit_days bigint, "
    "short_days int, order_count int"
)


def backtest_reordering(
    products: DataFrame,
    sales: DataFrame,
    first_day: date,
    last_day: date,
    thresholds: Sequence[int],
    lead_days: int,
) -> DataFrame:
    """Simulate lost demand, stock on hand and orders placed for each product and threshold.

    Opening stock is the threshold plus one order quantity. Each day, any due order is received,
    demand is filled from available stock, and an order is placed if stock is below the threshold
    and none is outstanding. The order quantity is never smaller than the threshold.

    Sales are pre-aggregated by day before the shuffle, so even a best seller yields one small row.
    """
    history_start = first_day - timedelta(_ORDER_COVERAGE_DAYS)
    day_index = datediff(to_calendar_date("sold_at"), lit(history_start)).alias("day")
    histories = (
        filter_demand_sales(sales)
        .filter(is_in_time_range("sold_at", history_start, last_day + timedelta(1)))
        .groupBy("product_id", day_index)
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(collect_list(struct("day", "units")).alias("history"))
    )
    days = (last_day - history_start).days + 1
    simulate = partial(
        _simulate_batches, days=days, thresholds=thresholds, lead_days=lead_days
    )
    products_with_history = products.select("product_id").join(
        histories, "product_id", "left"
    )
    return products_with_history.mapInArrow(simulate, _RESULT_SCHEMA)


def _simulate_batches(
    batches: Iterator[pa.RecordBatch],
    days: int,
    thresholds: Sequence[int],
    lead_days: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        day_indices, units = (
            field.to_numpy() for field in batch["history"].flatten().flatten()
        )
        history_lengths = batch["history"].value_lengths().fill_null(0).to_numpy()
        demand = np.zeros((days, len(batch)), np.int64)
        demand[day_indices, np.repeat(np.arange(len(batch)), history_lengths)] = units
        for threshold in thresholds:
            key_columns = {
                "product_id": batch["product_id"],
                "threshold": np.full(len(batch), threshold, np.int32),
            }
            yield pa.record_batch(
                key_columns | _simulate_inventory(demand, threshold, lead_days)
            )


def _simulate_inventory(
    demand: np.ndarray, threshold: int, lead_days: int
) -> dict[str, np.ndarray]:
    """Simulate daily inventory from a (days, products) demand matrix, vectorized across products."""
    trailing_demand = demand[:_ORDER_COVERAGE_DAYS].sum(axis=0)
    stock = threshold + np.maximum(trailing_demand, threshold)
    order_quantity, due_day, lost_units, unit_days, stockout_days, order_count = (
        np.zeros((6, len(stock)), np.int64)
    )
    for day in range(_ORDER_COVERAGE_DAYS, len(demand)):
        stock += order_quantity * (due_day == day)
        fulfilled_units = np.minimum(stock, demand[day])
        stock -= fulfilled_units
        lost_units += demand[day] - fulfilled_units
        stockout_days += fulfilled_units < demand[day]
        unit_days += stock
        reorder_mask = (stock < threshold) & (due_day <= day)
        order_quantity[reorder_mask], due_day[reorder_mask] = (
            np.maximum(trailing_demand[reorder_mask], threshold),
            day + lead_days,
        )
        order_count += reorder_mask
        trailing_demand += demand[day] - demand[day - _ORDER_COVERAGE_DAYS]
    return {
        "demand_units": demand[_ORDER_COVERAGE_DAYS:].sum(axis=0),
        "lost_units": lost_units,
        "unit_days": unit_days,
        "short_days": stockout_days.astype(np.int32),
        "order_count": order_count.astype(np.int32),
    }
