"""Tests for the demand models: holdout accuracy, data leakage and synthetic pattern recovery."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from lotkeeper.analytics.demand import compute_seasonal_indices
from lotkeeper.analytics.dormancy import backtest_dormancy
from lotkeeper.analytics.forecast import backtest_forecast
from lotkeeper.analytics.segments import cluster_by_weekday
from lotkeeper.plans import demand
from lotkeeper.sources.exports import read_table
from lotkeeper.tables import SALES
from tests.support.rows import (
    assert_same_rows,
    collect_sorted,
    create_df,
    run_duckdb_sql,
    sale,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_forecast_beats_naive_baseline(spark, folder):
    result = demand.demand_forecast(spark, folder).toPandas()
    actual = result.actual_units
    forecast = result.forecast_units
    _, [(product_count, units_sold)] = run_duckdb_sql(
        """SELECT count(*), sum(units) FROM (
            SELECT sum(quantity)
                FILTER (sold_at >= '2024-10-28' AND sold_at < '2024-11-25') AS units
            FROM product_sales WHERE quantity > 0
            GROUP BY product_id HAVING min(sold_at) < '2024-10-28')""",
        folder,
    )
    assert (len(result), actual.sum()) == (4 * product_count, units_sold)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert forecast.sum() == pytest.approx(units_sold, rel=0.25)
    assert (forecast - actual).abs().sum() < (result.naive_units - actual).abs().sum()


def test_dormancy_risk_meets_auc_threshold_and_beats_constant_baseline(spark, folder):
    result = demand.dormancy_risk(spark, folder).toPandas()
    dormant = result.went_dormant
    mann_whitney_u = (
        result.risk.rank()[dormant].sum() - dormant.sum() * (dormant.sum() + 1) / 2
    )
    assert result.risk.between(0, 1).all()
    assert mann_whitney_u / (dormant.sum() * (~dormant).sum()) >= 0.75
    assert ((result.risk - dormant) ** 2).mean() < dormant.var(ddof=0)


def test_dormancy_labels_use_all_dated_sales(spark, shop_folder):
    _, expected = run_duckdb_sql(
        """SELECT product_id, count(*) FILTER (sold_at < '2024-06-01') AS n, n = count(*)
        FROM product_sales WHERE sold_at >= '2023-12-01' AND sold_at < '2024-12-01'
        GROUP BY product_id HAVING n > 0""",
        shop_folder,
    )
    assert_same_rows(
        demand.dormancy_risk(spark, shop_folder).drop("risk").collect(), expected
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (backtest_forecast, date(2024, 10, 28), "actual_units"),
        (backtest_dormancy, date(2024, 6, 1), "went_dormant"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, data_dir, model, cutoff, outcome
):
    sales_df = read_table(spark, str(data_dir / "sf0.001"), SALES)
    train_df = sales_df.where(col("sold_at") < cutoff)
    assert_same_rows(
        *(model(df, cutoff).drop(outcome).collect() for df in (sales_df, train_df))
    )


def test_all_models_handle_single_sale(spark):
    sales_df = create_df(
        spark, SALES, sale(1, 1, 3, at=datetime(2024, 5, 20)), sale(2, 2, at=None)
    )
    assert collect_sorted(backtest_dormancy(sales_df, date(2024, 6, 1))) == [
        (1, 1, 0.5, True)
    ]
    assert (
        collect_sorted(backtest_forecast(sales_df, date(2024, 5, 27)), "forecast_units")
        == [(3.0,)] * 4
    )
    assert collect_sorted(cluster_by_weekday(sales_df, min_sales=1)) == [
        (1, 1, 2, 0, 0.0)
    ]
    assert collect_sorted(compute_seasonal_indices(sales_df)) == [(5, 3, 1, 1.0)]


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, folder):
    result = demand.demand_segments(spark, folder).orderBy("product_id").toPandas()
    weekday_counts_sql = ", ".join(
        f"count(*) FILTER (dayofweek(sold_at) = {day})" for day in range(7)
    )
    _, rows = run_duckdb_sql(
        f"""SELECT {weekday_counts_sql} FROM product_sales WHERE quantity > 0
        GROUP BY product_id HAVING count(sold_at) >= 30 ORDER BY product_id""",
        folder,
    )
    counts = np.array(rows)
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(segments):
        centroids = np.array(
            [profiles[segments == n].mean(axis=0) for n in np.unique(segments)]
        )
        return np.linalg.norm(profiles[:, None] - centroids, axis=2)

    def compute_kmeans_inertia(seed):
        segments = np.random.default_rng(seed).integers(3, size=len(profiles))
        for _ in range(40):
            segments = compute_centroid_distances(segments).argmin(axis=1)
        return (compute_centroid_distances(segments).min(axis=1) ** 2).sum()

    distances = compute_centroid_distances(result.segment.to_numpy())
    assert (result.sale_count == counts.sum(axis=1)).all()
    assert (result.peak_day == counts.argmax(axis=1) + 1).all()
    assert np.allclose(
        result.distance, distances[np.arange(len(distances)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(20))
    )


def test_seasonal_indices_are_unbiased_by_product_churn(spark):
    true_factors = [2, 1, 1, 1, 1, 2, 3, 3, 1, 2, 3, 4]
    product_specs = {
        1: (1, range(24)),
        2: (50, range(9, 14)),
        3: (7, range(3)),
        4: (9, range(3)),
    }
    sale_rows = [
        sale(
            0,
            product_id,
            level * true_factors[month % 12],
            at=datetime(2023, 1, 15) + timedelta(30.4 * month),
        )
        for product_id, (level, months) in product_specs.items()
        for month in months
    ]
    fitted = collect_sorted(
        compute_seasonal_indices(create_df(spark, SALES, *sale_rows)),
        "month_of_year",
        "seasonal_index",
    )
    assert_same_rows(
        fitted, [(month, index / 2) for month, index in enumerate(true_factors, 1)]
    )


def test_seasonal_indices_reproduce_monthly_totals(spark, shop, shop_folder):
    indices = demand.seasonal_indices(spark, shop_folder).collect()
    fitted = {row.month_of_year - 1: row for row in indices}
    units_by_product = {}
    for _, product_id, quantity, _, sold_at, _ in shop[SALES.name]:
        if sold_at and quantity > 0:
            units_by_product.setdefault(product_id, Counter())[
                sold_at.year * 12 + sold_at.month - 1
            ] += quantity
    units = Counter()
    cell_count = Counter()
    fitted_units = Counter()
    for monthly_units in units_by_product.values():
        active_months = range(min(monthly_units), max(monthly_units) + 1)
        level = monthly_units.total() / sum(
            fitted[month % 12].seasonal_index for month in active_months
        )
        for month in active_months:
            units[month % 12] += monthly_units[month]
            cell_count[month % 12] += 1
            fitted_units[month % 12] += level * fitted[month % 12].seasonal_index
    for month, row in fitted.items():
        assert (row.units, row.cell_count) == (units[month], cell_count[month])
        assert fitted_units[month] == pytest.approx(row.units, rel=1e-9)


@pytest.mark.parametrize(
    "link", [1, 0], ids=["weakly linked", "without a finite solution"]
)
def test_seasonal_indices_converge_with_minimal_product_overlap(spark, link):
    monthly_sales = [
        (1, 1, 10**9),
        (1, 2, 10**9),
        (2, 2, 1),
        (2, 3, 1000),
        (3, 3, 10**9),
        (3, 4, 10**9),
    ]
    if not link:
        monthly_sales = [(1, 1, 5), (1, 3, 5), (2, 2, 7)]
    rows = [
        sale(n, p, units, at=datetime(2024, m, 9))
        for n, (p, m, units) in enumerate(monthly_sales)
    ]
    actual = collect_sorted(
        compute_seasonal_indices(create_df(spark, SALES, *rows)),
        "month_of_year",
        "seasonal_index",
    )
    expected = np.array([1, 1, 1000, 1000] if link else [1, 0, 1])
    assert [index for _, index in actual] == pytest.approx(
        expected / expected.mean(), 1e-3, 1e-9
    )
