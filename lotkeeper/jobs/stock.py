"""Jobs for direct stock updates, and the alerts and product statuses derived from lot changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotkeeper import tables
from lotkeeper.functions.availability import is_low_stock
from lotkeeper.jobs.intake import (
    append_with_ids,
    filter_unprocessed,
    filter_without_receipt,
)
from lotkeeper.operators import lots
from lotkeeper.operators.alerts import build_low_stock_alerts
from lotkeeper.operators.catalog import validate_feed
from lotkeeper.operators.keyed import prune_ids_to_batch, prune_by_batch_products
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import (
    LOT_CHANGES,
    PRODUCTS,
    RESTOCK_RECEIPTS,
    STOCK,
    STOCK_UPDATES,
    UPDATE_ALERTS,
    Table,
)


def set_stock(warehouse: Warehouse, updates: DataFrame) -> None:
    """Set absolute quantities in time order, update product statuses and raise alerts.

    Direct updates do not modify a lot's ``updated_at`` or log a stock movement.
    """
    with warehouse.change() as change:
        changes = record_stock_updates(change, updates)
        _sync_statuses_with_stock(
            change, write_closing_lots(change, changes, lots.ORDER_BY_TIME)
        )
        raise_update_alerts(change, changes)


def restock_products(warehouse: Warehouse, updates: DataFrame) -> None:
    """Create a lot for each product that has none, from updates that specify only the product.

    The first update creates an active lot without an alert, a movement or a status change. Later
    updates are applied to that lot as in ``set_stock``, which will not reapply them. An update
    already applied to a lot is skipped, but one that ``set_stock`` could not match is eligible.
    """
    with warehouse.change() as change:
        new_updates = filter_without_receipt(
            change.before, STOCK_UPDATES, updates, [RESTOCK_RECEIPTS]
        )
        unapplied = new_updates.join(
            _get_logged_update_ids(change, LOT_CHANGES, updates),
            "update_id",
            "left_anti",
        )
        restock_updates = change.hold(
            lots.find_restock_updates(
                unapplied, change.read(PRODUCTS), change.read(STOCK)
            )
        )
        restock_lots = change.hold(
            lots.build_restock_lots(restock_updates, change.highest_id(STOCK))
        )
        lot_lookup = restock_lots.selectExpr(
            "product_id", "lot_id", "update_id AS opened_by"
        )
        receipts = look_up(restock_updates, lot_lookup, "update_id").selectExpr(
            "*", "update_id = opened_by AS opens"
        )
        later_updates = (
            change.append(RESTOCK_RECEIPTS, receipts).result().filter("NOT opens")
        )
        new_lots = restock_lots.select(*STOCK.columns)
        changes = change.append(
            LOT_CHANGES, lots.build_update_changes(later_updates, new_lots)
        ).result()
        closing_lots = lots.stock_after(new_lots, changes)
        change.append(STOCK, closing_lots)
        _sync_statuses_with_stock(change, closing_lots)
        raise_alerts(change, changes)


def alert_on_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Raise alerts for direct updates without applying them. ``set_stock`` will not alert again."""
    with warehouse.change() as change:
        low_stock = updates.filter(is_low_stock())
        new_updates = filter_without_receipt(
            change.before, STOCK_UPDATES, low_stock, [RESTOCK_RECEIPTS]
        )
        unalerted = new_updates.join(
            _get_logged_update_ids(change, UPDATE_ALERTS, low_stock),
            "update_id",
            "left_anti",
        )
        changes = lots.build_update_changes(
            unalerted, change.read(STOCK), like=low_stock
        )
        raise_alerts(change, change.hold(changes))


def refresh_statuses(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Write only the status changes from direct updates; return all old and new statuses."""
    with warehouse.change() as change:
        stock = change.read(STOCK)
        changes = lots.build_latest_update_changes(updates, stock)
        totals = materialize(
            lots.compute_closing_totals(lots.stock_after(stock, changes))
        )
        write_product_statuses(change, totals.filter("touched"))
    return lots.derive_product_statuses(change.read(PRODUCTS), totals)


def record_stock_updates(change: Change, updates: DataFrame) -> DataFrame:
    """Record new updates, quarantine the incomplete ones, and log and return the lot changes."""
    validated = validate_feed(
        filter_unprocessed(change.before, STOCK_UPDATES, updates), STOCK_UPDATES
    )
    valid_updates = change.append(
        tables.UPDATE_RECEIPTS, validated, screened=True
    ).result()
    return change.append(
        LOT_CHANGES, lots.build_update_changes(valid_updates, change.read(STOCK))
    ).result()


def apply_lot_changes(change: Change, changes: DataFrame, order: Sequence[str]) -> None:
    """Apply lot changes to stock, update product statuses and raise alerts."""
    _sync_statuses_with_stock(change, write_closing_lots(change, changes, order))
    raise_alerts(change, changes)


def write_closing_lots(
    change: Change, changes: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert the changed lots; return the final state of at least all lots of their products."""
    closing_lots = lots.stock_after(
        prune_by_batch_products(change.read(STOCK), changes), changes, order
    )
    change.upsert(STOCK, closing_lots.filter("change_count > 0"))
    return closing_lots


def write_product_statuses(change: Change, totals: DataFrame) -> None:
    """Upsert the products whose status changes given their new ``active_total``."""
    change.upsert(
        PRODUCTS, lots.get_products_with_changed_status(change.read(PRODUCTS), totals)
    )


def raise_alerts(change: Change, changes: DataFrame) -> None:
    """Append an update alert for each lot change that results in low stock."""
    low_stock = changes.filter(is_low_stock()).withColumnRenamed(
        "changed_at", "alerted_at"
    )
    append_alerts(
        change, build_low_stock_alerts(changes, change.read(PRODUCTS)), like=low_stock
    )


def raise_update_alerts(change: Change, changes: DataFrame) -> None:
    """Raise alerts for direct updates, skipping those already raised by ``alert_on_updates``."""
    alerted_ids = _get_logged_update_ids(change, UPDATE_ALERTS, changes, "source_id")
    raise_alerts(change, changes.join(alerted_ids, "source_id", "left_anti"))


def append_alerts(
    change: Change, alerts: DataFrame, like: DataFrame | None = None
) -> None:
    """Append update alerts, assigning new ids in time order."""
    order = ["alerted_at", "cause", "source_id", "step", "lot_id"]
    append_with_ids(change, UPDATE_ALERTS, alerts, order, like)


def _sync_statuses_with_stock(change: Change, closing_lots: DataFrame) -> None:
    write_product_statuses(
        change, lots.compute_closing_totals(closing_lots).filter("touched")
    )


def _get_logged_update_ids(
    change: Change, log_table: Table, batch: DataFrame, id_column: str = "update_id"
) -> DataFrame:
    """Return the ids of direct updates in a log table, pruned to those near the batch's ids."""
    entries = change.read(log_table).filter("cause = 'update'")
    return prune_ids_to_batch(
        entries.select(col("source_id").alias(id_column)), batch, id_column
    )
