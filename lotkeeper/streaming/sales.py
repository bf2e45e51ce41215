"""Streaming jobs for direct sales and sale requests. Rows are applied in arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper.functions.availability import derive_product_status
from lotkeeper.jobs import sales, stock
from lotkeeper.operators import lots
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.streaming.running import foreach_append_writer, foreach_batch_writer
from lotkeeper.tables import (
    INCOMING_SALES,
    SALE_LOT_FEED,
    SALE_REQUESTS,
    SOLD_AVAILABILITY,
    STOCK,
)


def ingest_sales(warehouse: Warehouse, incoming: DataFrame) -> DataStreamWriter:
    """Append each valid sale exactly once and quarantine the rest, without updating stock."""
    return foreach_batch_writer(warehouse, "ingest_sales", incoming, sales.ingest_sales)


def take_sales(warehouse: Warehouse, incoming: DataFrame) -> DataStreamWriter:
    """Record incoming sales, deduct them from stock, and log their movements and lot changes.

    ``alert_on_sales`` and ``switch_statuses_on_sales`` consume the lot changes asynchronously.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            changes_df = sales.take_sales(txn, batch_df, "received_at")
            txn.append(SALE_LOT_FEED, changes_df)
            stock.write_closing_lots(txn, changes_df, lots.ORDER_BY_TIME)

    return foreach_batch_writer(warehouse, "take_sales", incoming, process_batch)


def alert_on_sales(warehouse: Warehouse) -> DataStreamWriter:
    """Append an alert for each lot change from ``take_sales`` that leaves the lot low on stock."""
    return foreach_append_writer(
        warehouse, "alert_on_sales", SALE_LOT_FEED, stock.raise_alerts
    )


def switch_statuses_on_sales(warehouse: Warehouse) -> DataStreamWriter:
    """Recompute status from current stock for each product whose lots ``take_sales`` changed."""

    def update_statuses(txn: Change, changes_df: DataFrame) -> None:
        totals_df = lots.aggregate_stock(
            lots.get_product_lots(txn.read(STOCK), changes_df)
        ).withColumns(
            {
                "active_total": col("total"),
                "status": derive_product_status(col("total")),
            }
        )
        txn.upsert(SOLD_AVAILABILITY, totals_df)
        stock.write_product_statuses(txn, totals_df)

    return foreach_append_writer(
        warehouse, "switch_statuses_on_sales", SALE_LOT_FEED, update_statuses
    )


def answer_requests(warehouse: Warehouse, requests: DataFrame) -> DataStreamWriter:
    """Process sale requests in id order and fully apply the accepted ones. Outcomes are final."""
    process_in_id_order = partial(sales.process_sales, by_id=True)
    return foreach_batch_writer(
        warehouse, "answer_requests", requests, process_in_id_order
    )


def sell_side_by_side(
    warehouse: Warehouse, incoming: DataFrame, requests: DataFrame
) -> DataStreamWriter:
    """Process direct sales and sale requests against shared stock, interleaved in arrival order."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        direct_sales_df, requests_df = (
            batch_df.filter(isnotnull(feed.id)).select(*feed.columns)
            for feed in (INCOMING_SALES, SALE_REQUESTS)
        )
        sales.sell_side_by_side(warehouse, direct_sales_df, requests_df)

    return foreach_batch_writer(
        warehouse, "sell_side_by_side", union_by_name(incoming, requests), process_batch
    )
