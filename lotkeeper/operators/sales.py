"""Process directly inserted sales: always record them, and deduct stock when it is sufficient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.functions.numbers import coalesce_zero, to_stock_delta
from lotkeeper.operators.depletion import deplete
from lotkeeper.operators.keyed import first_per_key, prune_ids_to_batch
from lotkeeper.operators.lots import current_lots
from lotkeeper.operators.ordered import SkewAwareWindow
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import ACTIVE, ADJUSTMENT, SALE
from lotkeeper.tables import INCOMING_SALES


def first_deliveries(incoming: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Deduplicate sales to the earliest-received row and run all checks except the product lookup.

    A null ``sold_at`` defaults to ``received_at``. ``outcome`` and ``reason`` are set if the sale
    id is already in ``stored_ids`` or a value is invalid.
    """
    is_stored = col("stored")
    rejection_reason = build_rejection_reason(INCOMING_SALES)
    validation_cols = {
        "sold_at": _effective_sold_at(),
        "outcome": when(is_stored, "already_stored").when(
            isnotnull(rejection_reason), "invalid"
        ),
        "reason": when(is_stored, "sale_id: already_stored").otherwise(
            rejection_reason
        ),
    }
    return (
        first_per_key(incoming, ["sale_id"], ["received_at"])
        .join(stored_ids.selectExpr("sale_id", "true AS stored"), "sale_id", "left")
        .withColumns(validation_cols)
        .drop("stored")
    )


def validate_sales(
    incoming: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per incoming sale with its ``outcome``, plus a ``reason`` if it is rejected.

    Args:
        like: The full batch, if ``incoming`` is a subset of it that is expensive to compute.
    """
    batch_df = incoming if like is None else like
    deduped_df = first_deliveries(
        incoming, prune_ids_to_batch(sales, batch_df, "sale_id")
    )
    known_ids = products.selectExpr("product_id", "true AS known")
    is_unknown = isnull("known")
    validation_cols = {
        "outcome": coalesce(
            "outcome", when(is_unknown, "unknown_product"), lit("appended")
        ),
        "reason": coalesce("reason", when(is_unknown, "product_id: unknown")),
    }
    return (
        look_up(deduped_df, known_ids, "sale_id", like=batch_df)
        .withColumns(validation_cols)
        .drop("known")
    )


def fulfill_sales(
    validated_df: DataFrame,
    stock: DataFrame,
    time_col: str = "sold_at",
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduct valid sales from each product's current lot, ordered by ``time_col`` and sale id.

    A sale is fulfilled in full or not at all, and never spans multiple lots. A product without a
    current lot is treated as having a constant balance of 0.

    Args:
        like: The raw batch, used to detect hot keys if ``validated_df`` is expensive to compute.

    Returns:
        The input rows with ``lot_id``, ``covered``, ``balance_after`` and ``applied_at``, which are
        all null for an invalid sale.
    """
    proxy_df = (
        validated_df
        if like is None
        else like.withColumn("sold_at", _effective_sold_at())
    )
    depleted_df = deplete(
        validated_df,
        SkewAwareWindow(proxy_df, ["product_id"], [time_col, "sale_id"]),
        opening=col("on_hand"),
        attempts=when(is_valid(), 1),
        per_product=current_lots(stock).selectExpr(
            "product_id", "lot_id", "quantity AS on_hand"
        ),
    )
    return add_coverage_columns(depleted_df, time_col)


def add_coverage_columns(depleted_df: DataFrame, time_col: str) -> DataFrame:
    """Add the columns documented in ``fulfill_sales`` to the output of ``deplete``."""
    coverage_cols = {
        "lot_id": col("lot_id"),
        "covered": is_covered(),
        "balance_after": coalesce_zero("balance_after"),
        "applied_at": col(time_col),
    }
    masked_cols = {
        name: when(is_valid(), value) for name, value in coverage_cols.items()
    }
    return depleted_df.withColumns(masked_cols).drop("on_hand", "takes")


def is_covered() -> Column:
    """Return whether a sale was fulfilled after depletion; with no lot, only if quantity <= 0."""
    return when(col("lot_id").isNull(), col("quantity") <= 0).otherwise(
        col("takes") > 0
    )


def ledger_entry_columns(covered: Column) -> dict[str, Column]:
    """Build a sale's movement columns: its negated quantity if covered, else a zero adjustment."""
    return {
        "quantity_change": when(covered, to_stock_delta(col("quantity"))).otherwise(0),
        "movement_type": when(covered, SALE).otherwise(ADJUSTMENT),
    }


def build_sale_movements(outcomes: DataFrame) -> DataFrame:
    """Build one ledger entry per valid sale from ``fulfill_sales``, without assigning ids."""
    entries = outcomes.filter("covered IS NOT NULL").withColumns(
        ledger_entry_columns(col("covered"))
    )
    return entries.select(
        "sale_id",
        "product_id",
        "quantity_change",
        "movement_type",
        col("applied_at").alias("moved_at"),
    )


def build_sale_changes(outcomes: DataFrame) -> DataFrame:
    """Build one lot change record per sale that was fulfilled from a lot."""
    return outcomes.filter("covered AND lot_id IS NOT NULL").selectExpr(
        "'sale' AS cause",
        "sale_id AS source_id",
        "1 AS step",
        "lot_id",
        "product_id",
        "balance_after AS quantity",
        f"'{ACTIVE}' AS status",
        "applied_at AS changed_at",
        "applied_at AS stamped_at",
    )


def _effective_sold_at() -> Column:
    return coalesce("sold_at", "received_at")
