"""Shared job steps: filtering out already processed feed rows and assigning ids to new rows."""

from collections.abc import Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotkeeper.functions.domains import is_valid
from lotkeeper.operators.keyed import (
    deduplicate_feed,
    prune_ids_to_batch,
    prune_by_id_ranges,
    union_by_name,
)
from lotkeeper.operators.ordered import SkewAwareWindow, assign_ids, running_sum
from lotkeeper.rules import MAX_DIRECT_SALE_ID
from lotkeeper.sources.warehouse import Change, Snapshot
from lotkeeper.tables import (
    INCOMING_SALES,
    INGEST_RECEIPTS,
    JOURNAL,
    RECEIPTS,
    RESTOCK_RECEIPTS,
    SALES,
    STOCK_UPDATES,
    Table,
)


def filter_unprocessed(snapshot: Snapshot, feed: Table, batch: DataFrame) -> DataFrame:
    """Return the first delivery of each id that has been neither applied nor rejected.

    A sale that was only ingested has not been deducted from stock yet, so it counts as
    unprocessed and its ingested version is returned.
    """
    receipt_tables = [RECEIPTS[feed], JOURNAL]
    if feed is STOCK_UPDATES:
        receipt_tables.append(RESTOCK_RECEIPTS)
    if feed is not INCOMING_SALES:
        return filter_without_receipt(snapshot, feed, batch, receipt_tables)
    new_sales = filter_unrecorded_sales(snapshot, batch)
    if not snapshot.holds(INGEST_RECEIPTS):
        return new_sales
    ingested_sales = prune_by_id_ranges(
        snapshot.read(INGEST_RECEIPTS), batch, feed.id
    ).select(*feed.columns)
    unapplied_sales = filter_without_receipt(snapshot, feed, batch, receipt_tables)
    return union_by_name(
        new_sales, ingested_sales.join(unapplied_sales, feed.id, "left_semi")
    )


def filter_unrecorded_sales(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Return the first delivery of each sale that no job has recorded or rejected."""
    receipt_tables = [RECEIPTS[INCOMING_SALES], JOURNAL, INGEST_RECEIPTS]
    return filter_without_receipt(snapshot, INCOMING_SALES, incoming, receipt_tables)


def exclude_ingested_sales(
    snapshot: Snapshot, sales: DataFrame, batch: DataFrame
) -> DataFrame:
    """Filter out sales recorded by ingestion, pruning the lookup to the ids of ``batch``."""
    if not snapshot.holds(INGEST_RECEIPTS):
        return sales
    ingested_ids = prune_ids_to_batch(snapshot.read(INGEST_RECEIPTS), batch, "sale_id")
    return sales.join(ingested_ids, "sale_id", "left_anti")


def filter_without_receipt(
    snapshot: Snapshot, feed: Table, batch: DataFrame, receipt_tables: Sequence[Table]
) -> DataFrame:
    """Return the first delivery of each id not found in the receipt tables or their quarantines."""

    def read_ids(table: Table) -> DataFrame:
        receipts = snapshot.read(table)
        if table.id == "feed":
            return receipts.filter(col("feed") == feed.name).selectExpr(
                f"row_id AS {feed.id}"
            )
        return receipts.select(feed.id)

    lookup_tables = (
        lookup_table
        for table in receipt_tables
        for lookup_table in (table, table.quarantine)
    )
    processed_ids = [
        read_ids(table) for table in lookup_tables if snapshot.holds(table)
    ]
    deduplicated = deduplicate_feed(batch, feed)
    if not processed_ids:
        return deduplicated
    return deduplicated.join(
        prune_ids_to_batch(union_by_name(*processed_ids), batch, feed.id),
        feed.id,
        "left_anti",
    )


def get_last_request_sale_id(txn: Change) -> int:
    """Return the id after which this transaction assigns ids to sales created from requests."""
    return max(txn.highest_id(SALES), MAX_DIRECT_SALE_ID)


def append_with_ids(
    txn: Change,
    table: Table,
    df: DataFrame,
    order: Sequence[str],
    like: DataFrame | None = None,
) -> Future[DataFrame]:
    """Assign the table's next sequential ids to the rows in the given order, and append them."""
    return txn.append(
        table, assign_ids(df, table.id, order, txn.highest_id(table), like)
    )


def rank_valid_rows(
    validated: DataFrame, order: Sequence[str], batch: DataFrame
) -> DataFrame:
    """Add a ``rank`` column that numbers the valid rows from 1 and is null for invalid rows."""
    global_window = SkewAwareWindow(batch, [], order)
    ranked = global_window.scan(
        global_window.pin(validated), rank=running_sum(when(is_valid(), 1))
    )
    return ranked.withColumn("rank", when(is_valid(), col("rank")))
