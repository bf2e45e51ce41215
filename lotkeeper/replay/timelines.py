"""Replay the journal in four window passes, without applying cleanups.

1. Per product, look up the price in effect at each sale or request.
2. Per product, track the current lot's running balance across updates, sales and requests.
3. Per lot, compute each quantity's validity interval and its delta to the product's active total.
4. Per product, snapshot the name and status at each alert, scan and cleanup, and at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lotkeeper import tables
from lotkeeper.functions.availability import (
    is_active,
    is_low_stock,
    derive_product_status,
)
from lotkeeper.functions.calendar import to_calendar_date, timestamp_array_lit
from lotkeeper.functions.domains import is_valid
from lotkeeper.functions.numbers import line_total, coalesce_zero
from lotkeeper.operators.catalog import EDITABLE_COLUMNS
from lotkeeper.operators.depletion import RECOUNT, deplete
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import current_lots, build_update_changes
from lotkeeper.operators.ordered import (
    SkewAwareWindow,
    nearest_non_null,
    adjacent_row,
    running_sum,
)
from lotkeeper.operators.requests import invalid_request_reason
from lotkeeper.operators.skew import look_up
from lotkeeper.replay.journal import JOURNAL_ORDER, FEED_PRIORITY, is_from_feeds
from lotkeeper.rules import ACTIVE
from lotkeeper.sources.exports import conform_to_schema
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY, TIME

# Tie-break order at midnight: the scan, the cleanup, new products, then the feeds by priority.
SCAN_TURN, CLEANUP_TURN, _OPENING_TURN = -2, -1, 0
END_OF_TIME = datetime.max


@dataclass(frozen=True)
class Timelines:
    """The inventory history produced by replaying the journal.

    Attributes:
        catalogue: Stored and new products, before any edits; new ones have a ``born_at``.
        lots: Stored and new lots, before any changes; new ones have a ``born_at``.
        edits: Edits to products that existed at the time of the edit.
        demands: Each sale and request, with the ``price`` in effect and its number of stock
            deductions (``takes``).
        lot_changes: All lot changes, regardless of cause.
        sightings: Snapshots of the product's name and status at each lot change that leaves the
            lot low on stock (these have a ``cause``), at each scan that alerts on a lot, and at
            each cleanup. ``END_OF_TIME`` is included as a sentinel cleanup.
    """

    catalogue: DataFrame
    lots: DataFrame
    edits: DataFrame
    demands: DataFrame
    lot_changes: DataFrame
    sightings: DataFrame


def replay_journal(
    journal: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    scan_days: Sequence[date],
    cleanup_days: Sequence[date],
) -> Timelines:
    """Apply valid journal rows in order, taking snapshots at the start of the given days.

    Scans and cleanups do not modify state here. A change that references a product or lot before
    it exists is treated as referencing an unknown one.
    """
    catalog, lots = _append_new_products_and_lots(journal, products, stock)
    creation_times = catalog.select("product_id", "born_at")
    edits = (
        look_up(
            journal.filter(is_from_feeds(tables.PRODUCT_EDITS)),
            creation_times,
            "row_id",
            how="inner",
        )
        .filter(_exists_at("at"))
        .withColumn("price", col("price").cast(MONEY))
        .select("product_id", *JOURNAL_ORDER, *EDITABLE_COLUMNS)
    )
    recounts = materialize(_build_recount_changes(journal, lots))
    demands = materialize(_fulfill_demands(journal, catalog, edits, recounts, lots))
    changes = union_by_name(recounts, _build_demand_changes(demands))
    lot_levels = materialize(_compute_lot_levels(lots, changes))
    snapshots = materialize(
        _compute_status_snapshots(catalog, edits, lot_levels, scan_days, cleanup_days)
    )
    return Timelines(catalog, lots, edits, demands, changes, snapshots)


def _exists_at(time: str) -> Column:
    return col("born_at").isNull() | (col("born_at") <= col(time))


def _append_new_products_and_lots(
    journal: DataFrame, products: DataFrame, stock: DataFrame
) -> tuple[DataFrame, DataFrame]:
    new_products = journal.filter(
        is_from_feeds(tables.PRODUCT_IMPORTS, tables.PRODUCT_REQUESTS)
    ).selectExpr("*", "at AS born_at", "stated_at AS registered_at", "at AS updated_at")
    new_lots = new_products.filter(col("lot_id").isNotNull())
    return (
        union_by_name(
            products,
            conform_to_schema(
                new_products, tables.PRODUCTS.stored_columns | {"born_at": TIME}
            ),
        ),
        union_by_name(
            stock,
            conform_to_schema(
                new_lots, tables.STOCK.stored_columns | {"born_at": TIME}
            ),
        ),
    )


def _build_opening_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Build the initial row of each product's or lot's timeline."""
    return df.selectExpr(
        "product_id", "born_at AS at", f"{_OPENING_TURN} AS turn", *columns
    )


def _build_recount_changes(journal: DataFrame, lots: DataFrame) -> DataFrame:
    """Build the lot changes caused by direct stock updates."""
    updates = journal.filter(is_from_feeds(tables.STOCK_UPDATES)).withColumnsRenamed(
        {"row_id": "update_id", "at": "changed_at"}
    )
    matched_updates = (
        build_update_changes(updates, lots)
        .filter(_exists_at("changed_at"))
        .drop("born_at")
    )
    return matched_updates.selectExpr(
        "*",
        "changed_at AS at",
        f"{FEED_PRIORITY[tables.STOCK_UPDATES]} AS turn",
        "source_id AS row_id",
    )


def _fulfill_demands(
    journal: DataFrame,
    catalog: DataFrame,
    edits: DataFrame,
    recounts: DataFrame,
    lots: DataFrame,
) -> DataFrame:
    """Price each sale and request, then fulfill it from the current lot (passes 1 and 2)."""
    # An update keyed by lot has no product id until it is resolved, so use the recounts instead.
    non_updates = journal.filter(~is_from_feeds(tables.STOCK_UPDATES))
    key_distribution = union_by_name(
        non_updates, recounts.select("product_id", *JOURNAL_ORDER)
    )
    product_window = SkewAwareWindow(key_distribution, ["product_id"], JOURNAL_ORDER)
    is_demand = is_from_feeds(tables.INCOMING_SALES, tables.SALE_REQUESTS)
    demands = journal.filter(is_demand).select(
        "feed",
        "product_id",
        *JOURNAL_ORDER,
        "quantity",
        "total",
        "payment_method",
        "stated_at",
    )
    prices = union_by_name(
        _build_opening_rows(catalog, "price"),
        edits.select("product_id", *JOURNAL_ORDER, "price"),
    )
    priced_demands = (
        product_window.scan(
            union_by_name(demands, prices), price=nearest_non_null(col("price"))
        )
        .filter(is_demand)
        .withColumn(
            "reason",
            when(is_from_feeds(tables.SALE_REQUESTS), invalid_request_reason()),
        )
        .withColumn(
            "total", coalesce("total", line_total(col("price"), col("quantity")))
        )
    )

    balances = current_lots(lots).selectExpr(
        "product_id", "lot_id", "quantity AS on_hand"
    )
    resets = recounts.selectExpr(
        "product_id", *JOURNAL_ORDER, "quantity", "lot_id AS recounted"
    )
    is_eligible = is_valid() & isnotnull("price")
    attempts = when(expr("recounted = lot_id"), RECOUNT).when(is_eligible, 1)
    allocated = deplete(
        union_by_name(priced_demands, resets),
        product_window,
        col("on_hand"),
        attempts,
        balances,
    )
    return allocated.filter(is_demand)


def _build_demand_changes(demands: DataFrame) -> DataFrame:
    """Build the lot changes caused by sales and requests."""
    return demands.filter("takes > 0").selectExpr(
        f"IF(turn = {FEED_PRIORITY[tables.INCOMING_SALES]}, 'sale', 'request') AS cause",
        "row_id AS source_id",
        "1 AS step",
        "lot_id",
        "product_id",
        "balance_after AS quantity",
        f"'{ACTIVE}' AS status",
        "at AS changed_at",
        "at AS stamped_at",
        *JOURNAL_ORDER,
    )


def _compute_lot_levels(lots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each lot's initial row and changes, with ``until`` and, if active, ``delta`` (pass 3)."""
    lot_levels = SkewAwareWindow(changes, ["lot_id"], JOURNAL_ORDER).scan(
        union_by_name(
            _build_opening_rows(lots, "lot_id", "quantity", "status"), changes
        ),
        earlier=adjacent_row("quantity"),
        later=adjacent_row("at", backwards=True),
    )
    delta = when(is_active(), col("quantity") - coalesce_zero("earlier.quantity"))
    return lot_levels.withColumns({"delta": delta, "until": col("later.at")}).drop(
        "earlier", "later"
    )


def _find_low_stock_at_scans(lot_levels: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return one row per scan and active lot low on stock at the time, ignoring product status."""
    scan_times = timestamp_array_lit(days)
    first_day = greatest(
        date_add(to_calendar_date("at"), 1), to_calendar_date(array_min(scan_times))
    )
    last_day = least(to_calendar_date("until"), to_calendar_date(array_max(scan_times)))
    return (
        lot_levels.filter(is_active() & is_low_stock() & (first_day <= last_day))
        .select(
            "product_id",
            "lot_id",
            "quantity",
            explode(sequence(first_day, last_day)).alias("at"),
        )
        .withColumns({"at": col("at").cast(TIME), "turn": lit(SCAN_TURN)})
        .filter(array_contains(scan_times, col("at")))
    )


def _compute_status_snapshots(
    catalog: DataFrame,
    edits: DataFrame,
    lot_levels: DataFrame,
    scan_days: Sequence[date],
    cleanup_days: Sequence[date],
) -> DataFrame:
    """Snapshot each product's name and status at alerts, scans and cleanups (pass 4).

    The status comes from the latest ``record``, or is derived from stock if a lot has changed since.
    """
    records = union_by_name(
        _build_opening_rows(catalog, "name", "status"),
        edits.drop("description", "price"),
    )
    cleanup_times = explode(timestamp_array_lit([*cleanup_days, END_OF_TIME]))
    is_lot_change = col("cause").isNotNull()
    events = union_by_name(
        records.withColumn("by_stock", lit(False)),
        lot_levels.drop("status", "until", "stamped_at").withColumn(
            "by_stock", when(is_lot_change, True)
        ),
        _find_low_stock_at_scans(lot_levels, scan_days),
        catalog.select(
            "product_id", cleanup_times.alias("at"), lit(CLEANUP_TURN).alias("turn")
        ),
    )
    events_with_state = SkewAwareWindow(
        events, ["product_id"], [*JOURNAL_ORDER, "lot_id"]
    ).scan(
        events,
        record=nearest_non_null(
            when(col("name").isNotNull(), struct("name", "status", "at"))
        ),
        follows_stock=nearest_non_null(col("by_stock")),
        units=running_sum(col("delta")),
        last_delta=nearest_non_null(col("delta")),
    )
    active_total = when(col("last_delta").isNotNull(), col("units"))
    derived_status = when(col("follows_stock"), derive_product_status(active_total))
    priority = col("turn")
    is_in_catalog = col("record").isNotNull()
    is_scheduled_snapshot = (priority == CLEANUP_TURN) | (
        (priority == SCAN_TURN) & is_active()
    )
    return (
        events_with_state.withColumn("name", col("record.name"))
        .withColumn("status", derived_status.otherwise(col("record.status")))
        .filter(
            (is_lot_change & is_low_stock()) | (is_in_catalog & is_scheduled_snapshot)
        )
        .drop("follows_stock", "units", "last_delta", "delta", "by_stock")
    )
