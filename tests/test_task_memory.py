"""Tests that per-task memory stays bounded as tables grow, regardless of session config."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from lotkeeper import Warehouse, tables
from lotkeeper.jobs.intake import filter_unprocessed
from lotkeeper.jobs.reports import write_sales_detail
from lotkeeper.operators.ordered import SkewAwareWindow, assign_ids, row_position
from lotkeeper.operators.reports import sales_detail
from lotkeeper.operators.skew import MAX_BROADCAST_BYTES_KEY, MIN_SLICE_ROWS_KEY
from lotkeeper.replay.journal import build_journal
from lotkeeper.sources.exports import read_table
from lotkeeper.sources.files import write_new
from tests.support.plans import get_formatted_plan
from tests.support.rows import collect_sorted

ROWS, SORT_ROWS = 20_000, 1_000
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default writer settings and far too few shuffle partitions."""
    session = spark.newSession()
    session.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.lotkeeper.maxSortRows", str(SORT_ROWS))
    session.conf.set(MIN_SLICE_ROWS_KEY, "400")
    return session


def get_max_partition_rows(df):
    """Return the row count of the largest partition."""
    return max(
        Counter(
            row[0] for row in collect_sorted(df, spark_partition_id(), "*")
        ).values()
    )


def create_uniform_sales_df(spark):
    return spark.range(ROWS).selectExpr("id", "id % 2000 AS product_id")


def test_window_scan_uses_more_partitions_for_large_table(untuned):
    sales_df = create_uniform_sales_df(untuned)
    ranked_df = SkewAwareWindow(sales_df, ["product_id"], ["id"]).scan(
        sales_df, rank=row_position()
    )
    assert dict(collect_sorted(ranked_df, "id", "rank")) == {
        n: n // 2000 + 1 for n in range(ROWS)
    }
    assert get_max_partition_rows(ranked_df) < 2 * SORT_ROWS
    assert len(re.findall(r"\n\(\d+\) Exchange", get_formatted_plan(ranked_df))) == 1


def test_assign_ids_splits_global_sort_into_more_partitions(untuned):
    numbered_df = assign_ids(create_uniform_sales_df(untuned), "number", ["id"])
    assert dict(collect_sorted(numbered_df, "id", "number")) == {
        n: n + 1 for n in range(ROWS)
    }
    assert get_max_partition_rows(numbered_df) < 4 * SORT_ROWS


@pytest.mark.parametrize("with_table", [False, True])
def test_line_up_uses_more_partitions_for_large_table(untuned, with_table):
    sales_df = create_uniform_sales_df(untuned)
    lots_df = untuned.range(2000).selectExpr("id AS product_id", "id AS lot_id")
    partitioned_df = SkewAwareWindow(sales_df, ["product_id"], ["id"]).line_up(
        sales_df, lots_df if with_table else None
    )
    assert collect_sorted(
        partitioned_df, "id", "lot_id" if with_table else "product_id"
    ) == collect_sorted(sales_df)
    assert get_max_partition_rows(partitioned_df) < 2 * SORT_ROWS
    assert (
        len(re.findall(r"\n\(\d+\) Exchange", get_formatted_plan(partitioned_df))) == 1
    )


def test_journal_avoids_hash_aggregation_of_requests(
    spark, shop_folder, shop_warehouse
):
    snapshot = shop_warehouse.snapshot()
    feeds = {
        f: filter_unprocessed(snapshot, f, read_table(spark, shop_folder, f))
        for f in tables.FEEDS
    }
    plan = get_formatted_plan(build_journal(feeds, snapshot.read(tables.SALES), 0, 0))
    assert set(re.findall(r"\) (\w+Aggregate)\nInput .*request_id", plan)) == {
        "SortAggregate"
    }


def test_overlapping_writes_avoid_sort_and_restore_session_config(untuned, monkeypatch):
    slow_started = Event()
    quick_finished = Event()
    max_writers_by_path = {}

    def fake_parquet(writer, path, **options):
        if path == "quick":
            pool.submit(
                write_new, create_uniform_sales_df(untuned), "slow", "product_id"
            )
            slow_started.wait(60)
        else:
            slow_started.set()
            quick_finished.wait(60)
        max_writers_by_path[path] = untuned.conf.get(MAX_CONCURRENT_WRITERS_KEY)

    monkeypatch.setattr(DataFrameWriter, "parquet", fake_parquet)
    with ThreadPoolExecutor(1) as pool:
        write_new(create_uniform_sales_df(untuned), "quick", "product_id")
        quick_finished.set()
    assert max_writers_by_path == {"quick": "4", "slow": "4"}
    assert untuned.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def test_write_preserves_explicit_max_concurrent_writers(untuned, tmp_path):
    untuned.conf.set(MAX_CONCURRENT_WRITERS_KEY, "9")
    write_new(
        untuned.range(4).selectExpr("id", "id % 2 AS side"),
        str(tmp_path / "out"),
        "side",
    )
    assert untuned.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "9"


def test_sales_detail_is_written_without_sort(
    untuned, shop_folder, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    observed_max_writers = []

    def spy_parquet(writer, path, **options):
        observed_max_writers.append(untuned.conf.get(MAX_CONCURRENT_WRITERS_KEY))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    write_sales_detail(Warehouse(untuned, str(tmp_path / "warehouse"), shop_folder))
    assert observed_max_writers == ["4"]


@pytest.mark.parametrize("product", ["id % 2000", "IF(id % 3 = 0, 7, id % 2000)"])
def test_sales_join_with_large_catalog_uses_more_partitions(untuned, product):
    untuned.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    untuned.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    products_df = untuned.range(2000).selectExpr(
        "id AS product_id", "string(id) AS name"
    )
    sales_df = untuned.range(ROWS).selectExpr(
        "id AS sale_id",
        f"{product} AS product_id",
        "1 AS quantity",
        "1.50 AS total",
        "TIMESTAMP_NTZ '2024-11-01' AS sold_at",
        "'efectivo' AS payment_method",
    )
    detail_df = sales_detail(products_df, sales_df)
    assert collect_sorted(detail_df, "sale_id", "name") == collect_sorted(
        sales_df, "sale_id", expr("string(product_id)")
    )
    assert get_max_partition_rows(detail_df) < 3 * SORT_ROWS
