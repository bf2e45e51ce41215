"""Combine all six feeds into a single ordered change log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lotkeeper import tables
from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.operators.catalog import validate_feed
from lotkeeper.operators.imports import parse_lines
from lotkeeper.operators.keyed import (
    deduplicate_feed,
    prune_ids_to_batch,
    union_by_name,
)
from lotkeeper.operators.ordered import SkewAwareWindow, running_sum
from lotkeeper.operators.sales import first_deliveries
from lotkeeper.sources.exports import conform_to_schema
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import JOURNAL, Table

# Changes are applied by arrival time, with ties broken by feed priority (``turn``) and then by id.
JOURNAL_ORDER = ("at", "turn", "row_id")
FEED_PRIORITY = {
    tables.PRODUCT_IMPORTS: 1,
    tables.PRODUCT_REQUESTS: 2,
    tables.PRODUCT_EDITS: 3,
    tables.STOCK_UPDATES: 4,
    tables.INCOMING_SALES: 5,
    tables.SALE_REQUESTS: 6,
}


def is_from_feeds(*feeds: Table) -> Column:
    """Return whether a journal row comes from one of the given feeds."""
    return col("turn").isin([FEED_PRIORITY[feed] for feed in feeds])


def build_journal(
    feeds: Mapping[Table, DataFrame],
    sales: DataFrame,
    last_product_id: int,
    last_lot_id: int,
) -> DataFrame:
    """Deduplicate and union the feeds, setting ``reason`` on rows that fail stateless validation.

    New products and their initial lots are assigned ids. ``stated_at`` is the timestamp that the
    producer supplied for a sale or an imported product.
    """

    def to_journal_entries(
        feed: Table, df: DataFrame, stated_at_col: str | None = None
    ) -> DataFrame:
        with_metadata = df.withColumns(
            {
                "feed": lit(feed.name),
                "row_id": col(feed.id),
                "at": col(feed.time),
                "turn": lit(FEED_PRIORITY[feed]),
                "stated_at": col(stated_at_col or feed.time),
            }
        )
        return conform_to_schema(with_metadata, JOURNAL.quarantine.columns)

    def build_validated_entries(feed: Table) -> DataFrame:
        return to_journal_entries(feed, validate_feed(feeds[feed], feed))

    parsed_lines = parse_lines(feeds[tables.PRODUCT_IMPORTS])
    import_entries = to_journal_entries(
        tables.PRODUCT_IMPORTS, parsed_lines, "registered_at"
    )
    new_products = materialize(
        union_by_name(import_entries, build_validated_entries(tables.PRODUCT_REQUESTS))
    )
    incoming_sales = feeds[tables.INCOMING_SALES]
    requests = feeds[tables.SALE_REQUESTS]
    direct_sales = first_deliveries(
        incoming_sales, prune_ids_to_batch(sales, incoming_sales, "sale_id")
    )
    # This streams rows that are already sorted by id, whereas ``distinct`` would buffer them all.
    unique_requests = deduplicate_feed(requests, tables.SALE_REQUESTS)
    rejection_reason = build_rejection_reason(
        tables.SALE_REQUESTS, unchecked=["product_id"]
    )
    return union_by_name(
        _assign_new_ids(new_products, last_product_id, last_lot_id),
        build_validated_entries(tables.PRODUCT_EDITS),
        build_validated_entries(tables.STOCK_UPDATES),
        to_journal_entries(tables.INCOMING_SALES, direct_sales, "sold_at"),
        to_journal_entries(
            tables.SALE_REQUESTS, unique_requests.withColumn("reason", rejection_reason)
        ),
    )


def _assign_new_ids(
    new_products: DataFrame, last_product_id: int, last_lot_id: int
) -> DataFrame:
    creates_lot = is_valid() & is_from_feeds(tables.PRODUCT_REQUESTS)
    with_running_counts = SkewAwareWindow(new_products, [], JOURNAL_ORDER).scan(
        new_products,
        products=running_sum(is_valid().cast("int")),
        lots=running_sum(creates_lot.cast("int")),
    )
    return with_running_counts.withColumns(
        {
            "product_id": when(is_valid(), col("products") + last_product_id),
            "lot_id": when(creates_lot, col("lots") + last_lot_id),
        }
    ).drop("products", "lots")
