"""Test that sketch estimates are within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from lotkeeper.analytics import sketches
from lotkeeper.sources.exports import read_table
from lotkeeper.tables import SALES


@pytest.fixture(scope="module", params=["awkward", "crowded"])
def sales(request, spark, shop_folder):
    """Return edge-case ("awkward") or high-cardinality ("crowded") sales.

    The latter has far more products per month than any sketch can track exactly.
    """
    if request.param == "awkward":
        return read_table(spark, shop_folder, SALES)
    return spark.range(0, 120_000, numPartitions=6).selectExpr(
        "CAST(pow(200000, pmod(xxhash64(id), 1000003) / 1000003) AS bigint) AS product_id",
        "CAST(id % 11 - 1 AS int) AS quantity",
        "CAST(pmod(xxhash64(id, 1), 500000) / 100 - 40 AS decimal(10,2)) AS total",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(CAST(id % 29 * 2 AS int)) AS sold_at",
        "IF(id % 3 = 0, 'efectivo', 'tarjeta') AS payment_method",
    )


@pytest.fixture(scope="module")
def dated(sales):
    return sales.filter("sold_at IS NOT NULL").collect()


def get_sale_month(row):
    return row.sold_at.date().replace(day=1)


def test_distinct_product_estimates_are_within_five_percent(sales, dated):
    products_by_day = defaultdict(list)
    for row in dated:
        if row.quantity > 0:
            products_by_day[row.sold_at.date()].append(row.product_id)
    results = sketches.estimate_distinct_products_sold(sales).collect()
    assert {row[0]: row.sale_count for row in results} == {
        day: len(products_by_day[day]) for day in products_by_day
    }
    for window_end, _, *estimates in results:
        for estimate, window_size in zip(estimates, (1, 28, 10_000)):
            window_days = [
                day
                for day in products_by_day
                if window_end - timedelta(window_size) < day <= window_end
            ]
            exact = len(set().union(*(products_by_day[day] for day in window_days)))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_estimates_are_observed_totals_within_rank_error(sales, dated):
    totals_by_group = defaultdict(list)
    for row in dated:
        totals_by_group[get_sale_month(row), row.payment_method].append(row.total)
    results = sketches.estimate_total_quantiles(sales).collect()
    expected_counts = {key: len(totals) for key, totals in totals_by_group.items()}
    assert {row[:2]: row.sale_count for row in results} == expected_counts
    for month, method, sale_count, *estimates in results:
        totals, tolerance = (
            sorted(totals_by_group[month, method]),
            0.002 * sale_count + 1,
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * sale_count
                <= max_rank + tolerance
            )


def test_reports_all_frequent_sellers_and_excludes_rare_ones(sales, dated):
    exact_counts = Counter(
        (get_sale_month(row), row.product_id) for row in dated if row.quantity > 0
    )
    monthly_counts = Counter(get_sale_month(row) for row in dated if row.quantity > 0)
    reported = {row[:2]: row for row in sketches.find_frequent_sellers(sales).collect()}
    frequent_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_counts[key[0]]
    }
    assert frequent_keys <= reported.keys()
    for key, row in reported.items():
        assert row.month_sales == monthly_counts[row.month_start]
        assert (
            abs(row.estimated_sales - exact_counts[key])
            <= 0.0025 * row.month_sales
            <= exact_counts[key]
        )
