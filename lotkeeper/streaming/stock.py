"""Streaming jobs for direct stock updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper.functions.availability import is_low_stock
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.jobs import stock
from lotkeeper.jobs.intake import filter_without_receipt
from lotkeeper.operators import lots
from lotkeeper.operators.alerts import merge_alert_sessions
from lotkeeper.operators.keyed import prune_by_batch_products
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.streaming.running import foreach_batch_writer
from lotkeeper.tables import (
    ALERT_BURSTS,
    AVAILABILITY,
    BURST_RECEIPTS,
    PRODUCTS,
    STOCK,
    STOCK_UPDATES,
    UPDATE_EFFECTS,
)


def alert_on_updates(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Append each stock update's alerts exactly once, even if it arrives late or out of order."""
    return foreach_batch_writer(
        warehouse, "alert_on_updates", updates, stock.alert_on_updates
    )


def track_availability(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Apply updates in id order, committing each batch's stock, alerts and statuses atomically.

    Also log the effect of each update and count status transitions per product.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with warehouse.change() as txn:
            changes_df = stock.record_stock_updates(txn, batch_df)
            products_df = txn.read(PRODUCTS)
            stock.write_closing_lots(txn, changes_df, lots.ORDER_BY_ID)
            stock.raise_update_alerts(txn, changes_df)
            deltas_df = txn.hold(
                lots.compute_lot_deltas(
                    prune_by_batch_products(txn.read(STOCK), changes_df), changes_df
                )
            )
            totals_df = txn.hold(lots.compute_running_totals(deltas_df))
            txn.append(
                UPDATE_EFFECTS, lots.update_effects(products_df, deltas_df, totals_df)
            )
            transitions_df = lots.count_status_transitions(products_df, totals_df)
            stock.write_product_statuses(txn, transitions_df)
            previous_counts_df = txn.read(AVAILABILITY).selectExpr(
                "product_id", "status_changes AS so_far"
            )
            availability_df = transitions_df.join(
                previous_counts_df, "product_id", "left"
            ).withColumn(
                "status_changes", col("status_changes") + coalesce_zero("so_far")
            )
            txn.upsert(AVAILABILITY, availability_df)

    return foreach_batch_writer(warehouse, "track_availability", updates, process_batch)


def bundle_alerts(
    warehouse: Warehouse, updates: DataFrame, gap_seconds: int = 3600
) -> DataStreamWriter:
    """Sessionize low-stock alerts per product, upserting one row per session as it grows.

    Updates are deduplicated against receipts, so the stream is stateless and never drops late data.

    Args:
        gap_seconds: The maximum gap between consecutive alerts in a session.
    """

    def process_batch(warehouse: Warehouse, low_stock_df: DataFrame) -> None:
        with warehouse.change() as txn:
            unprocessed_df = filter_without_receipt(
                txn.before, STOCK_UPDATES, low_stock_df, [BURST_RECEIPTS]
            )
            upsert_sessions(txn, txn.append(BURST_RECEIPTS, unprocessed_df).result())

    def upsert_sessions(txn: Change, batch_df: DataFrame) -> None:
        alerts_df = lots.build_update_changes(batch_df, txn.read(STOCK)).selectExpr(
            "product_id",
            "changed_at AS first_at",
            "changed_at AS last_at",
            "1 AS alert_count",
            "quantity AS lowest_quantity",
        )
        lookback_start = expr(f"min(changed_at) - INTERVAL {gap_seconds} SECONDS")
        candidate_sessions_df = (
            txn.read(ALERT_BURSTS)
            .filter(col("last_at") >= batch_df.agg(lookback_start).scalar())
            .join(alerts_df.select("product_id").distinct(), "product_id", "left_semi")
        )
        merged_df = merge_alert_sessions(
            candidate_sessions_df.unionByName(alerts_df), gap_seconds
        )
        # A late alert can merge two sessions or move a session start, leaving a stale key to delete.
        upserts_df = merged_df.join(
            candidate_sessions_df.select(*ALERT_BURSTS.key), ALERT_BURSTS.key, "full"
        )
        txn.upsert(ALERT_BURSTS, upserts_df, removed="alert_count IS NULL")

    return foreach_batch_writer(
        warehouse, "bundle_alerts", updates.filter(is_low_stock()), process_batch
    )
