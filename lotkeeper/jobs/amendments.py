"""Jobs that rewrite history: correcting sales, merging products and archiving obsolete ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotkeeper import tables
from lotkeeper.functions.calendar import timestamp_lit
from lotkeeper.jobs.reports import mark_sales_rewritten
from lotkeeper.jobs.retention import delete_rows
from lotkeeper.jobs.sales import ingest_sales
from lotkeeper.operators import lots
from lotkeeper.operators.alerts import build_low_stock_alerts
from lotkeeper.operators.catalog import map_duplicates_to_survivors
from lotkeeper.operators.corrections import (
    diff_against_stored_sales,
    select_final_versions,
)
from lotkeeper.operators.keyed import prune_by_id_ranges, union_by_name
from lotkeeper.operators.ordered import assign_ids
from lotkeeper.operators.retention import flag_obsolete_products
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import OBSOLETE_MONTHS
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.tables import (
    CORRECTION_RECEIPTS,
    PRODUCTS,
    SALES,
    STOCK,
    UPDATE_ALERTS,
    Table,
)


def correct_sales(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Upsert the latest valid version of each sale and write the replaced values to an audit table.

    Sales that no job has recorded are ingested first. A rejected sale is recovered if a later
    valid version exists, and quarantined otherwise. A version that is no newer than one already
    processed is ignored. Stock is neither checked nor updated.
    """
    ingest_sales(warehouse, incoming)
    with warehouse.change() as txn:
        receipts = prune_by_id_ranges(
            txn.before.read_screened(CORRECTION_RECEIPTS), incoming, "sale_id"
        )
        watermarks = receipts.groupBy("sale_id").agg(
            F.max("received_at").alias("weighed_to")
        )
        final_versions = select_final_versions(incoming, txn.read(PRODUCTS)).join(
            watermarks, "sale_id", "left"
        )
        new_versions = final_versions.filter(
            "weighed_to IS NULL OR received_at > weighed_to"
        )
        stored_sales = prune_by_id_ranges(txn.read(SALES), incoming, "sale_id")
        sales_diff = txn.hold(diff_against_stored_sales(new_versions, stored_sales))
        txn.append(CORRECTION_RECEIPTS, sales_diff, screened=True)
        corrections = sales_diff.filter("action IS NOT NULL")
        if (max_sale_id := corrections.agg(F.max("sale_id")).first()[0]) is not None:
            txn.reserve_ids(SALES, max_sale_id)
            txn.upsert(SALES, corrections)
            txn.append(tables.SALE_CORRECTIONS, corrections)
            mark_sales_rewritten(txn)


def merge_products(warehouse: Warehouse, groups: DataFrame, as_of: date) -> None:
    """Merge each group of products into its lowest id and reassign all referencing rows to it.

    Lots are not combined. A reassigned lot counts as changed: it raises an alert if its stock is
    low, and the survivor's status is recomputed from its stock. Later feed rows that reference a
    merged product are treated as referencing an unknown product.

    Args:
        groups: ``product_id, group``. Ids missing from the catalog are ignored, and a product
            listed in several groups is assigned to the lowest group.
    """
    with warehouse.change() as txn:
        products = txn.read(PRODUCTS)
        merge_plan = map_duplicates_to_survivors(products, groups).withColumn(
            "merged_at", timestamp_lit(as_of)
        )
        merges = (
            txn.append(tables.PRODUCT_MERGES, merge_plan).result().drop("merged_at")
        )

        def reassign_to_survivors(table: Table) -> DataFrame:
            matched_rows = look_up(txn.read(table), merges, table.id, how="inner")
            return matched_rows.withColumn("product_id", col("survivor_id"))

        for table in (SALES, tables.MOVEMENTS, tables.SCAN_ALERTS):
            txn.upsert(table, reassign_to_survivors(table))
        mark_sales_rewritten(txn)
        reassigned_lots = txn.hold(reassign_to_survivors(STOCK))
        txn.upsert(STOCK, reassigned_lots)

        closing_lots = union_by_name(
            txn.read(STOCK), reassigned_lots.withColumn("change_count", lit(1))
        )
        status_updates = lots.get_products_with_changed_status(
            products, lots.compute_closing_totals(closing_lots).filter("touched")
        )
        txn.note_ids(PRODUCTS)
        txn.upsert(
            PRODUCTS,
            union_by_name(status_updates, merges),
            removed="survivor_id IS NOT NULL",
        )

        lot_changes = reassigned_lots.selectExpr(
            "*", "'merge' AS cause", "lot_id AS source_id", "1 AS step"
        )
        alerts = build_low_stock_alerts(
            lot_changes.withColumn("changed_at", timestamp_lit(as_of)), products
        )
        last_alert_id = txn.highest_id(UPDATE_ALERTS)
        alerts_with_ids = txn.hold(
            assign_ids(
                alerts, "alert_id", ["lot_id"], last_alert_id, like=reassigned_lots
            )
        )
        txn.reserve_ids(UPDATE_ALERTS, last_alert_id + alerts_with_ids.count())
        txn.upsert(
            UPDATE_ALERTS,
            union_by_name(reassign_to_survivors(UPDATE_ALERTS), alerts_with_ids),
        )


def archive_obsolete(
    warehouse: Warehouse, as_of: date, months: int = OBSOLETE_MONTHS
) -> None:
    """Move obsolete products and all rows that reference them, unchanged, to the archive tables.

    Unlike a purge, this also handles products that have history, and preserves that history.
    """
    with warehouse.change() as txn:
        flagged_products = flag_obsolete_products(
            txn.read(PRODUCTS), txn.read(SALES), as_of, months
        )
        obsolete_ids = txn.hold(
            flagged_products.filter("by_intended_rule").select("product_id")
        )
        if obsolete_ids.isEmpty():
            return
        archive_futures = {}
        for table, archive_table in tables.ARCHIVES.items():
            obsolete_rows = look_up(
                txn.read(table), obsolete_ids, table.id, how="left_semi"
            )
            archive_futures[table] = txn.append(archive_table, obsolete_rows)
        for table, future in archive_futures.items():
            delete_rows(txn, table, future.result())
        mark_sales_rewritten(txn)
