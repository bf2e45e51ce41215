"""Apply the monthly cleanups to timelines that were replayed without them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from lotkeeper.functions.availability import is_inactive
from lotkeeper.functions.calendar import timestamp_lit, timestamp_array_lit
from lotkeeper.functions.text import alert_message
from lotkeeper.operators.alerts import format_alerts
from lotkeeper.operators.catalog import apply_product_edits
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import stock_after
from lotkeeper.operators.requests import add_outcome, is_accepted
from lotkeeper.operators.sales import is_covered
from lotkeeper.operators.skew import look_up
from lotkeeper.replay.journal import JOURNAL_ORDER, is_from_feeds
from lotkeeper.replay.timelines import CLEANUP_TURN, END_OF_TIME, SCAN_TURN, Timelines
from lotkeeper.rules import ACTIVE
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import INCOMING_SALES


@dataclass(frozen=True)
class ReplayEffects:
    """All changes produced by a replay. Alerts have not been assigned ids yet.

    Attributes:
        fates: Each product's final status and ``lot_count``, and when a cleanup removed its lots
            (``cleared_at``) and deleted it (``deleted_at``), if ever.
        products: Inserted, updated or deleted catalog rows; deleted ones have a ``deleted_at``.
        stock: Inserted, updated or deleted lots; deleted ones have a ``cleared_at``.
        demands: Each sale and request with its ``outcome``, ``total`` and ``covered``.
    """

    fates: DataFrame
    products: DataFrame
    stock: DataFrame
    demands: DataFrame
    lot_changes: DataFrame
    update_alerts: DataFrame
    scan_alerts: DataFrame


def apply_cleanups(
    timelines: Timelines, referenced_ids: DataFrame, days: Sequence[date]
) -> ReplayEffects:
    """Truncate each product's timeline at the first cleanup where the product is not active.

    Args:
        referenced_ids: The ``product_id`` of every stored row that blocks a deletion.
    """
    final_states = materialize(
        _compute_product_final_states(timelines, referenced_ids, days)
    )
    cleared_products = final_states.filter("cleared_at IS NOT NULL").select(
        "product_id", "cleared_at", "deleted_at"
    )

    def filter_before_cleanup(df: DataFrame) -> DataFrame:
        salt_key = struct(*JOURNAL_ORDER, "lot_id")
        return look_up(df, cleared_products, salt_key).filter(_is_before("cleared_at"))

    snapshots = filter_before_cleanup(timelines.sightings)
    scans = snapshots.filter(col("turn") == SCAN_TURN)
    lots = stock_after(timelines.lots, timelines.lot_changes, JOURNAL_ORDER)
    return ReplayEffects(
        fates=final_states,
        products=_get_changed_products(timelines, final_states),
        stock=look_up(lots, cleared_products, "lot_id", like=timelines.lots).filter(
            "change_count > 0 OR born_at IS NOT NULL OR cleared_at IS NOT NULL"
        ),
        demands=_resolve_demand_outcomes(
            look_up(timelines.demands, cleared_products, "row_id")
        ),
        lot_changes=filter_before_cleanup(timelines.lot_changes),
        update_alerts=format_alerts(snapshots.filter("cause IS NOT NULL")),
        scan_alerts=scans.withColumns(
            {
                "message": alert_message(col("name"), col("quantity")),
                "alerted_at": col("at"),
            }
        ),
    )


def _is_before(cutoff_col: str, time_col: str = "at") -> Column:
    return col(cutoff_col).isNull() | (col(time_col) < col(cutoff_col))


def _compute_product_final_states(
    timelines: Timelines, referenced_ids: DataFrame, days: Sequence[date]
) -> DataFrame:
    is_cleanup = col("at") < timestamp_lit(END_OF_TIME)
    clearing_event = when(
        is_cleanup & ~col("status").eqNullSafe(ACTIVE), struct("at", "status")
    )
    # Once a product's lots are removed, only an edit can change its status.
    status = (
        when(_is_before("cleared_at"), col("status"))
        .when(col("record.at") >= col("cleared_at"), col("record.status"))
        .otherwise(col("strike.status"))
    )
    catalog_states = (
        timelines.sightings.filter(col("turn") == CLEANUP_TURN)
        .withColumn(
            "strike", F.min(clearing_event).over(Window.partitionBy("product_id"))
        )
        .withColumn("cleared_at", col("strike.at"))
        .withColumn("status", status)
        .groupBy("product_id")
        .agg(
            lit(True).alias("listed"),
            F.min("cleared_at").alias("cleared_at"),
            F.min(when(is_cleanup & is_inactive(), col("at"))).alias("inactive_at"),
            max_by("status", "at").alias("status"),
        )
    )
    # History is append-only, so a deletion blocked at one cleanup is blocked at all later ones.
    is_deletion_blocked = expr(
        "has_history OR first_direct_at < inactive_at OR first_stocked_at < cleared_at"
    )
    orphans_cleared_at = array_min(timestamp_array_lit(days))
    return catalog_states.join(
        _summarize_product_references(timelines, referenced_ids), "product_id", "full"
    ).select(
        "product_id",
        "status",
        "lot_count",
        when(col("listed"), col("cleared_at"))
        .otherwise(orphans_cleared_at)
        .alias("cleared_at"),
        when(is_deletion_blocked, None)
        .otherwise(col("inactive_at"))
        .alias("deleted_at"),
    )


def _summarize_product_references(
    timelines: Timelines, referenced_ids: DataFrame
) -> DataFrame:
    """Return each product's lot count and when rows that block its deletion would first exist.

    A direct sale is recorded regardless of stock; a fulfilled request or scan alert requires a lot.
    """
    direct_sales = timelines.demands.filter(
        is_from_feeds(INCOMING_SALES) & col("price").isNotNull()
    )
    scans = timelines.sightings.filter(col("turn") == SCAN_TURN)
    return (
        union_by_name(
            referenced_ids.selectExpr("product_id", "true AS stored"),
            timelines.lots.select("product_id", "lot_id"),
            direct_sales.selectExpr("product_id", "at AS direct_at"),
            timelines.demands.filter("takes > 0").select("product_id", "at"),
            scans.select("product_id", "at"),
        )
        .groupBy("product_id")
        .agg(
            count("lot_id").alias("lot_count"),
            bool_or("stored").alias("has_history"),
            F.min("direct_at").alias("first_direct_at"),
            F.min("at").alias("first_stocked_at"),
        )
    )


def _resolve_demand_outcomes(demands: DataFrame) -> DataFrame:
    """Add each demand's outcome, ignoring any lot or product that a cleanup had already removed."""
    cutoff_by_column = {"lot_id": "cleared_at", "takes": "cleared_at"}
    cutoff_by_column |= {"price": "deleted_at", "reason": "deleted_at"}
    masked_columns = {
        name: when(_is_before(cutoff), col(name))
        for name, cutoff in cutoff_by_column.items()
    }
    # Insufficient stock rejects a request, but a direct sale is recorded even if it is not covered.
    passes_stock_check = is_from_feeds(INCOMING_SALES) | (col("takes") > 0)
    with_outcome = add_outcome(demands.withColumns(masked_columns), passes_stock_check)
    return with_outcome.withColumn("covered", is_accepted() & is_covered())


def _get_changed_products(timelines: Timelines, final_states: DataFrame) -> DataFrame:
    edits = timelines.edits.withColumnsRenamed({"row_id": "edit_id", "at": "edited_at"})
    final_statuses = final_states.selectExpr(
        "product_id", "status AS closing", "deleted_at"
    )
    return (
        apply_product_edits(timelines.catalogue, edits, how="left")
        .join(final_statuses, "product_id")
        .filter(
            "new_edits > 0 OR born_at IS NOT NULL OR deleted_at IS NOT NULL"
            " OR status IS DISTINCT FROM closing"
        )
        .withColumn("status", col("closing"))
    )
