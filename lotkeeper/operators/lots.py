"""Operators for lots, lot changes and the product status derived from them.

A *lot change* is a row with a lot's ``quantity`` after one update, sale or request (identified by
``cause`` and ``source_id``), using the ``tables.LOT_CHANGES`` schema. ``stamped_at`` is set if the
change refreshes the lot's ``updated_at``, which sales do and direct updates do not.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from lotkeeper.functions.availability import (
    active_units,
    current_lot,
    is_active,
    is_low_stock,
    derive_product_status,
)
from lotkeeper.functions.calendar import timestamp_lit
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.functions.text import alert_message
from lotkeeper.operators.keyed import first_per_key, union_by_name, update_by_key
from lotkeeper.operators.ordered import (
    SkewAwareWindow,
    assign_ids,
    nearest_non_null,
    adjacent_row,
    running_sum,
)
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import ACTIVE
from lotkeeper.tables import TIME

# Sort orders for applying lot changes.
ORDER_BY_TIME = ("changed_at", "source_id", "step")
ORDER_BY_ID = ("source_id", "step")

_TARGET_JOIN_KEYS = ["names_lot", "target"]


def current_lots(stock: DataFrame) -> DataFrame:
    """Return the lot each product sells from: its latest active lot, with ties to the highest id.

    A sale only ever advances that lot's timestamp, so the choice is stable while sales are applied.
    """
    current_df = (
        stock.filter(is_active()).groupBy("product_id").agg(current_lot().alias("lot"))
    )
    return current_df.select(
        "product_id", "lot.lot_id", "lot.quantity", "lot.updated_at"
    )


def adjust_current_lots(stock: DataFrame, deltas: DataFrame, as_of: date) -> DataFrame:
    """Return the stock with each product's ``delta`` added to its current lot, unvalidated."""
    lots_with_deltas = current_lots(stock).join(deltas, "product_id")
    changes = lots_with_deltas.select(
        "lot_id",
        (col("quantity") + col("delta").cast("bigint")).alias("quantity"),
        greatest("updated_at", timestamp_lit(as_of)).alias("updated_at"),
    )
    return update_by_key(stock, changes, "lot_id")


def aggregate_stock(stock: DataFrame) -> DataFrame:
    """Count lots, active lots and active units (null without an active lot) per product."""
    return stock.groupBy("product_id").agg(
        count("*").alias("lot_count"),
        count_if(is_active()).alias("active_lots"),
        active_units().alias("total"),
    )


def get_product_lots(stock: DataFrame, df: DataFrame) -> DataFrame:
    """Return all lots of the products referenced in ``df``."""
    return look_up(stock, df.select("product_id").distinct(), "lot_id", how="left_semi")


def build_update_changes(
    updates: DataFrame, stock: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Build one lot change per update and matching lot. Rows are not deduplicated.

    An update matches on ``lot_id`` or, only if that is null, matches every lot of its product.
    Updates without a quantity or with an unknown target match nothing.

    Args:
        like: The raw feed, sampled for hot keys if ``updates`` is expensive to compute.
    """
    sample_source = None if like is None else _key_updates_by_target(like)
    matched_df = look_up(
        _key_updates_by_target(updates),
        _key_lots_by_target(stock),
        "source_id",
        _TARGET_JOIN_KEYS,
        "inner",
        sample_source,
    )
    return matched_df.drop(*_TARGET_JOIN_KEYS)


def build_latest_update_changes(
    updates: DataFrame, stock: DataFrame, *period_columns: Column
) -> DataFrame:
    """Build lot changes from only the latest update of each target, overall or per period.

    Closing quantities do not depend on earlier updates, and dropping those removes any key skew.
    """
    latest_first = [desc("changed_at"), desc("source_id")]
    latest_updates = first_per_key(
        _key_updates_by_target(updates),
        [*_TARGET_JOIN_KEYS, *period_columns],
        latest_first,
    )
    return latest_updates.join(_key_lots_by_target(stock), _TARGET_JOIN_KEYS).drop(
        *_TARGET_JOIN_KEYS
    )


def find_restock_updates(
    updates: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Find product-level quantity updates for catalogue products that have no lots."""
    products_without_lots = products.select("product_id").join(
        aggregate_stock(stock), "product_id", "left_anti"
    )
    product_updates = updates.filter("lot_id IS NULL AND quantity IS NOT NULL").drop(
        "lot_id"
    )
    return look_up(product_updates, products_without_lots, "update_id", how="left_semi")


def build_restock_lots(restock_updates: DataFrame, last_lot_id: int) -> DataFrame:
    """Build a new active lot per product in ``find_restock_updates``, numbered by first update."""
    order = ["changed_at", "update_id"]
    first_updates = first_per_key(restock_updates, ["product_id"], order)
    return assign_ids(
        first_updates, "lot_id", order, last_lot_id, like=restock_updates
    ).withColumns({"updated_at": col("changed_at"), "status": lit(ACTIVE)})


def stock_after(
    stock: DataFrame, changes: DataFrame, order: Sequence[str] = ORDER_BY_TIME
) -> DataFrame:
    """Return every lot with its changes applied and counted in ``change_count``."""
    closing_df = changes.groupBy("lot_id").agg(
        max_by("quantity", struct(*order)).alias("closing"),
        F.max("stamped_at").alias("stamped_at"),
        count("*").alias("change_count"),
    )
    updated_columns = {
        "quantity": coalesce("closing", "quantity"),
        "updated_at": greatest("updated_at", "stamped_at"),
        "change_count": coalesce_zero("change_count"),
    }
    return (
        stock.join(closing_df, "lot_id", "left")
        .withColumns(updated_columns)
        .drop("closing", "stamped_at")
    )


def compute_closing_totals(changed_stock: DataFrame) -> DataFrame:
    """Aggregate ``stock_after`` output per product: whether any lot changed, and active units."""
    return changed_stock.groupBy("product_id").agg(
        bool_or(col("change_count") > 0).alias("touched"),
        active_units().alias("active_total"),
    )


def derive_product_statuses(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Return every product's old and new status, recomputed only for products with lot changes."""
    has_changes = coalesce("touched", lit(False))
    status = when(has_changes, derive_product_status(col("active_total"))).otherwise(
        col("status")
    )
    return products.join(totals, "product_id", "left").select(
        "product_id",
        has_changes.alias("touched"),
        "active_total",
        col("status").alias("old_status"),
        status.alias("status"),
    )


def get_products_with_changed_status(
    products: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the products whose status changes given the active totals, with the new status."""
    new_status = derive_product_status(col("active_total"))
    return (
        products.join(totals.select("product_id", "active_total"), "product_id")
        .filter(~new_status.eqNullSafe(col("status")))
        .withColumn("status", new_status)
        .drop("active_total")
    )


def compute_lot_deltas(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``old_quantity`` and, for active lots, ``delta`` to update changes applied in id order.

    Each lot's history starts with its stored state, as a row with a null ``source_id``.
    """
    columns = ["lot_id", "product_id", "status", "quantity"]
    lot_history = union_by_name(
        stock.select(*columns), changes.select(*columns, "source_id")
    )
    delta = when(
        is_active(), col("quantity").cast("bigint") - coalesce_zero("earlier.quantity")
    )
    return (
        SkewAwareWindow(changes, ["lot_id"], ["source_id"])
        .scan(lot_history, earlier=adjacent_row("quantity"))
        .withColumns({"old_quantity": col("earlier.quantity"), "delta": delta})
        .drop("earlier", "status")
    )


def compute_running_totals(lot_deltas: DataFrame) -> DataFrame:
    """Compute the sequence ``number``, ``delta`` and new ``active_total`` per product and update.

    Takes the output of ``compute_lot_deltas``. The total is evaluated after each complete update,
    not between the lots that one update affects.
    """
    product_window = SkewAwareWindow(lot_deltas, ["product_id"], ["source_id"])
    update_deltas = lot_deltas.groupBy("product_id", "source_id").agg(
        F.sum("delta").alias("delta")
    )
    cumulative_df = product_window.scan(
        product_window.pin(update_deltas),
        units=running_sum(col("delta")),
        last_delta=nearest_non_null(col("delta")),
        number=running_sum(expr("IF(source_id IS NULL, 0, 1)")),
    )
    return cumulative_df.filter("number > 0").selectExpr(
        *update_deltas.columns,
        "number",
        "IF(last_delta IS NULL, NULL, units) AS active_total",
    )


def update_effects(
    products: DataFrame, lot_deltas: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return old and new quantity, any alert, and product total and status per update and lot."""
    with_totals = look_up(
        lot_deltas, totals.drop("delta"), "lot_id", ["product_id", "source_id"], "inner"
    )
    name, total = col("name"), col("active_total")
    with_names = look_up(
        with_totals, products.select("product_id", "name"), "source_id", like=lot_deltas
    )
    return with_names.withColumns(
        {
            "update_id": col("source_id"),
            "message": when(is_low_stock(), alert_message(name, col("quantity"))),
            "status": when(name.isNotNull(), derive_product_status(total)),
        }
    )


def count_status_transitions(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each product's closing status, closing total and number of status transitions.

    ``totals`` is the output of ``compute_running_totals``.
    """
    total = col("active_total")
    new_status = derive_product_status(total)
    old_status = derive_product_status(total - coalesce_zero("delta"))
    is_first = expr("number = 1")
    return (
        totals.groupBy("product_id")
        .agg(
            max_by(total, "number").alias("active_total"),
            derive_product_status(F.max(when(is_first, total))).alias("first_status"),
            count_if(~is_first & (new_status != old_status)).alias("later_changes"),
        )
        .join(products.select("product_id", "status"), "product_id")
        .select(
            "product_id",
            "active_total",
            expr("later_changes + IF(status <=> first_status, 0, 1) AS status_changes"),
            derive_product_status(col("active_total")).alias("status"),
        )
    )


def find_status_drift(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Find products with lots whose stored status differs from the one derived from their stock."""
    comparison_df = products.join(aggregate_stock(stock), "product_id").select(
        "product_id",
        col("status").alias("stored_status"),
        derive_product_status(col("total")).alias("expected_status"),
        col("total").alias("active_total"),
    )
    return comparison_df.filter(
        ~col("stored_status").eqNullSafe(col("expected_status"))
    )


def _key_updates_by_target(updates: DataFrame) -> DataFrame:
    return updates.filter("quantity IS NOT NULL").selectExpr(
        "lot_id IS NOT NULL AS names_lot",
        "coalesce(lot_id, product_id) AS target",
        "'update' AS cause",
        "update_id AS source_id",
        "1 AS step",
        "quantity",
        "changed_at",
        f"CAST(NULL AS {TIME}) AS stamped_at",
    )


def _key_lots_by_target(stock: DataFrame) -> DataFrame:
    """Key each lot by both its lot id and its product id, turning an OR join into an equi-join."""
    return stock.drop("quantity", "updated_at").selectExpr(
        "*", "stack(2, true, lot_id, false, product_id) AS (names_lot, target)"
    )
