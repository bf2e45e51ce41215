"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest

from lotkeeper.plans import listings, reports, requests, sales_analysis, stock_analysis
from tests.support.plans import get_formatted_plan


def scans(plan, table):
    """Return the formatted plan's detail section for each scan of the table."""
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_sales_report_uses_column_pruning_and_partial_aggregation(spark, folder):
    plan = get_formatted_plan(reports.sales_report(spark, folder))
    (sales_scan,), (products_scan,) = scans(plan, "product_sales"), scans(
        plan, "products"
    )
    assert "struct<product_id:bigint,quantity:int,total:decimal(10,2)>" in sales_scan
    assert "struct<product_id:bigint,name:string>" in products_scan
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    ("query", "table", "pushed"),
    [
        (stock_analysis.days_of_cover, "product_sales", "GreaterThanOrEqual(sold_at"),
        (stock_analysis.reorder_points, "product_sales", "GreaterThanOrEqual(sold_at"),
        (
            stock_analysis.alert_to_restock,
            "product_sales",
            "GreaterThanOrEqual(sold_at",
        ),
        (listings.filter_threshold, "stock", "LessThan(quantity,10)"),
        (reports.stock_report, "stock", "EqualTo(status,activo)"),
    ],
)
def test_predicates_are_pushed_down(spark, folder, query, table, pushed):
    (scan,) = scans(get_formatted_plan(query(spark, folder)), table)
    assert pushed in scan


def test_unmet_demand_scans_requests_once_and_allocates_lots_without_join(
    spark, folder
):
    plan = get_formatted_plan(requests.unmet_demand(spark, folder))
    assert len(scans(plan, "sale_requests")) == 1
    upstream_plan = plan[
        plan.index("\n(1) ") : re.search(r"\n\(\d+\) MapInArrow", plan).start()
    ]
    assert "Join" not in upstream_plan


def test_rollup_scans_sales_once_and_aggregates_before_expand(spark, folder):
    plan = get_formatted_plan(sales_analysis.sales_rollup(spark, folder))
    operators = re.findall(r"\n\(\d+\) (\w+)", plan)
    assert operators.count("Scan") == 1
    assert operators.index("Exchange") < operators.index("Expand")
