"""Tests for the ordered replay of all six feeds against a row-by-row reference model."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

from lotkeeper import Warehouse, tables
from lotkeeper.jobs.catalog import update_products
from lotkeeper.jobs.replay import replay_feeds
from lotkeeper.jobs.sales import ingest_sales, process_sales
from lotkeeper.operators.ordered import SLICE_COLUMN
from lotkeeper.plans.periodic import replay_all_changes
from lotkeeper.replay import timelines
from lotkeeper.replay.cleanups import apply_cleanups
from lotkeeper.replay.journal import build_journal
from lotkeeper.sources.exports import conform_to_schema, read_table
from lotkeeper.sources.scratch import materialize
from tests.support.awkward import generate_edge_case_dataset
from tests.support.bookkeeper import ReferenceModel
from tests.support.faults import stopped_at_commit
from tests.support.plans import get_formatted_plan
from tests.support.rows import (
    assert_same_rows,
    collect_sorted,
    edit,
    create_df,
    incoming_sale,
    lot,
    product,
    request,
    run_duckdb_sql,
    update,
    write_export,
)

FIRST_DAY = date(2024, 12, 1)
LAST_DAY = date(2025, 2, 28)


def read_feeds(spark, export_dir):
    return {feed: read_table(spark, export_dir, feed) for feed in tables.FEEDS}


def assert_replay_matches_reference(warehouse, dataset, first_day, last_day):
    reference = ReferenceModel(dataset)
    reference.replay(dataset, first_day, last_day)
    reference.assert_matches(warehouse)
    assert_same_rows(warehouse.read(tables.JOB_RUNS).collect(), reference.runs)
    assert_same_rows(
        warehouse.read(tables.WEEKLY_REPORTS).drop("report_id").collect(),
        reference.weeks,
    )


def test_replay_matches_reference_when_hot_keys_are_sliced(
    slicing_spark, shop, shop_folder, tmp_path
):
    warehouse = Warehouse(slicing_spark, str(tmp_path), shop_folder)
    date_range = date(2024, 12, 2), date(2025, 2, 20)
    replay_feeds(warehouse, read_feeds(slicing_spark, shop_folder), *date_range)
    assert_replay_matches_reference(warehouse, shop, *date_range)


def test_replay_is_idempotent_after_interruption_or_rerun(spark, tmp_path):
    dataset = generate_edge_case_dataset(seed=2)
    export_dir = write_export(tmp_path, dataset)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), export_dir)
    feeds = read_feeds(spark, export_dir)
    date_range = (date(2024, 11, 30), date(2025, 3, 1))
    with stopped_at_commit(published=True):
        replay_feeds(warehouse, feeds, *date_range)
    replay_feeds(warehouse, feeds, *date_range)
    process_sales(warehouse, feeds[tables.SALE_REQUESTS])
    assert_replay_matches_reference(warehouse, dataset, *date_range)


def test_final_product_summary_matches_reference_on_sample_data(spark, data_dir):
    export_dir = str(data_dir / "sf0.001")
    dataset = {
        table.name: run_duckdb_sql(f"FROM {table.name}", export_dir)[1]
        for table in (*tables.STORED, *tables.FEEDS)
    }
    reference = ReferenceModel(dataset)
    reference.replay(dataset, FIRST_DAY, LAST_DAY)

    def summarize_product(row):
        sales = reference.rows[tables.SALES].values()
        product_sales = [sale for sale in sales if sale.product_id == row.product_id]
        metrics = (
            len(reference.lots(row.product_id)),
            len(product_sales),
            sum(sale.total for sale in product_sales),
        )
        return row.product_id, row.name, row.price, row.status, *metrics

    columns = (
        "product_id",
        "name",
        "price",
        "status",
        "lot_count",
        "sale_count",
        "revenue",
    )
    actual = collect_sorted(replay_all_changes(spark, export_dir), *columns)
    assert_same_rows(actual, map(summarize_product, reference.products.values()))


def test_requests_and_alerts_use_point_in_time_catalog(spark, warehouse_of):
    warehouse = warehouse_of(
        products=[product(1, "Vieja", "10.00")], stock=[lot(1, 1, 10)]
    )
    timestamps = [datetime(2024, 12, 3, hour) for hour in (9, 10)]
    feeds = {feed: create_df(spark, feed) for feed in tables.FEEDS} | {
        tables.PRODUCT_EDITS: create_df(
            spark, tables.PRODUCT_EDITS, edit(1, 1, "Nueva", "12.00", at=timestamps[1])
        ),
        tables.SALE_REQUESTS: create_df(
            spark,
            tables.SALE_REQUESTS,
            request(1, 1, 1, timestamps[0]),
            request(2, 1, 1, timestamps[1]),
        ),
    }
    replay_feeds(warehouse, feeds, date(2024, 12, 3), date(2024, 12, 4))

    assert collect_sorted(warehouse.read(tables.SALES), "total") == [
        (Decimal(10),),
        (Decimal(12),),
    ]
    alerts = collect_sorted(warehouse.read(tables.UPDATE_ALERTS), "alert_id", "message")
    names = [message.split('"')[1] for _, message in alerts]
    assert names == ["Vieja", "Nueva"]
    assert collect_sorted(warehouse.read(tables.SCAN_ALERTS), "alerted_at") == [
        (datetime(2024, 12, 4),)
    ]


def test_replay_preserves_prior_edits_and_ingested_sales(spark, warehouse_of):
    warehouse = warehouse_of(products=[product(1)], stock=[lot(1, 1, 4)])
    feeds = {feed: create_df(spark, feed) for feed in tables.FEEDS}
    feeds[tables.INCOMING_SALES] = create_df(
        spark, tables.INCOMING_SALES, incoming_sale(1, 1, 4)
    )
    update_products(warehouse, create_df(spark, tables.PRODUCT_EDITS, edit(1, 1)))
    ingest_sales(warehouse, feeds[tables.INCOMING_SALES])
    replay_feeds(warehouse, feeds, date(2024, 12, 3), date(2024, 12, 3))
    assert collect_sorted(
        warehouse.read(tables.PRODUCTS), "status", "edits_applied"
    ) == [("inactivo", 1)]
    assert collect_sorted(warehouse.read(tables.SALES), "sale_id") == [(1,)]


def test_product_skewed_only_by_tied_lot_updates_is_sliced(slicing_spark):
    spark = slicing_spark
    updates = [update(update_id, 5, lot_id=1) for update_id in range(2000)]
    feeds = {feed: create_df(spark, feed) for feed in tables.FEEDS}
    feeds[tables.STOCK_UPDATES] = create_df(spark, tables.STOCK_UPDATES, *updates)
    journal_df = materialize(
        build_journal(feeds, create_df(spark, tables.SALES), 2, 2).drop("reason")
    )
    raw_products_df = create_df(
        spark, tables.PRODUCTS, product(1), product(2, status="inactivo")
    )
    products_df = conform_to_schema(raw_products_df, tables.PRODUCTS.stored_columns)
    with patch.object(timelines, "deplete", wraps=timelines.deplete) as deplete_spy:
        replayed = timelines.replay_journal(
            journal_df,
            products_df,
            create_df(spark, tables.STOCK, lot(1, 1, 5)),
            [],
            [FIRST_DAY],
        )
    df, window = deplete_spy.call_args.args[:2]
    assert window.label(df).select(SLICE_COLUMN).distinct().count() > 10

    effects = apply_cleanups(
        replayed, raw_products_df.select("product_id"), [FIRST_DAY]
    )
    assert "hash(struct(at" in get_formatted_plan(effects.lot_changes)
