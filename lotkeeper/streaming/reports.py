"""Incrementally updated sales reports. Each micro-batch writes only the rows it changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper import tables
from lotkeeper.functions.calendar import (
    is_in_report_week,
    to_event_date,
    event_time,
    week_end,
)
from lotkeeper.jobs.reports import upsert_totals
from lotkeeper.jobs.sales import append_valid_sales
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.reports import sales_aggregates, weekly_totals
from lotkeeper.rules import Mode
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.streaming.running import foreach_batch_writer, foreach_update_writer

LIVE_WEEKLY_TABLES = {
    Mode.INTENDED: tables.LIVE_WEEKS,
    Mode.LITERAL: tables.LIVE_LITERAL_WEEKS,
}

# Windows align to the epoch (a Thursday); these offsets start them on Monday and on Sunday.
_WEEK_OFFSETS = {Mode.INTENDED: "4 days", Mode.LITERAL: "3 days"}


def total_incoming_weeks(warehouse: Warehouse, incoming: DataFrame) -> DataStreamWriter:
    """Ingest incoming sales and maintain weekly totals; a late sale updates the week it belongs to.

    Direct sales already recorded by another job are included in the next micro-batch.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            table = tables.WEEKLY_INTAKE
            base_snapshot = txn.before
            new_sales_df = append_valid_sales(txn, batch_df)
            other_sales_df = base_snapshot.appended_since(
                tables.SALES, base_snapshot.mark(table.name) or 0
            )
            if other_sales_df is not None:
                new_sales_df = union_by_name(
                    new_sales_df, other_sales_df.filter("request_id IS NULL")
                )
            upsert_totals(txn, table, weekly_totals(new_sales_df))
            txn.set_mark(table.name, base_snapshot.version + 1)

    return foreach_batch_writer(
        warehouse, "total_incoming_weeks", incoming, process_batch
    )


def total_weeks(
    warehouse: Warehouse, sales: DataFrame, mode: Mode = Mode.INTENDED
) -> DataStreamWriter:
    """Aggregate a stream of recorded sales into weekly totals using seven-day event-time windows.

    There is no watermark, so back-dated sales always count, at the cost of one state row per week.
    """
    table = LIVE_WEEKLY_TABLES[mode]
    events_df = sales.filter(is_in_report_week("sold_at", mode)).withColumn(
        "at", event_time("sold_at")
    )
    weekly_df = (
        events_df.groupBy(window("at", "7 days", startTime=_WEEK_OFFSETS[mode]))
        .agg(*sales_aggregates())
        .withColumn("week_start", to_event_date("window.start"))
        .withColumn("week_end", week_end("week_start"))
        .drop("window")
    )

    def upsert_batch(txn: Change, batch_df: DataFrame) -> None:
        txn.upsert(table, batch_df)

    return foreach_update_writer(warehouse, table.name, weekly_df, upsert_batch)


def total_literal_weeks(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Run ``total_weeks`` in literal mode."""
    return total_weeks(warehouse, sales, Mode.LITERAL)


def report_sales(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Maintain the per-product sales report from a stream of recorded sales.

    Streaming state retains every product's totals, so a product dropped from the report because of
    returns reappears with its full totals when it sells again.
    """
    last_sold_at = F.max("sold_at").alias("last_sold_at")
    totals_df = sales.groupBy("product_id").agg(*sales_aggregates(), last_sold_at)

    def upsert_batch(txn: Change, batch_df: DataFrame) -> None:
        report_df = batch_df.join(
            txn.read(tables.PRODUCTS).select("product_id", "name"), "product_id"
        )
        txn.upsert(tables.LIVE_SALES_REPORT, report_df, removed="units_sold <= 0")

    return foreach_update_writer(warehouse, "report_sales", totals_df, upsert_batch)
