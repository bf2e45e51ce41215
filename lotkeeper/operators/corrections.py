"""Corrections for sales that were resent with different values, which ingestion ignores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, struct, when

from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.operators.keyed import first_per_key
from lotkeeper.operators.skew import look_up
from lotkeeper.tables import INCOMING_SALES, SALES

_CORRECTABLE_COLUMNS = ("product_id", "quantity", "total", "payment_method")


def select_final_versions(incoming: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sale's latest valid row or, if none is valid, its latest row with a ``reason``."""
    known_products = products.selectExpr("product_id", "true AS known")
    unknown_product_reason = when(isnull("known"), "product_id: unknown")
    validated = look_up(incoming, known_products, "sale_id").withColumns(
        {
            "reason": coalesce(
                build_rejection_reason(INCOMING_SALES), unknown_product_reason
            ),
            "sold_at": coalesce("sold_at", "received_at"),
        }
    )
    return first_per_key(
        validated.drop("known"), ["sale_id"], [~is_valid(), desc("received_at")]
    )


def diff_against_stored_sales(final_versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the required ``action``, if any, and the ``old_`` values to ``select_final_versions`` output.

    A corrected sale keeps its stored ``sold_at``. Only sales that are not stored keep their ``reason``.
    """
    stored = col("booked")
    is_stored = stored.isNotNull()
    has_changed = struct(*_CORRECTABLE_COLUMNS) != struct(
        *(stored[name].alias(name) for name in _CORRECTABLE_COLUMNS)
    )
    diff_columns = {
        "action": when(
            is_valid(), when(~is_stored, "recovered").when(has_changed, "corrected")
        ),
        "reason": when(~is_stored, col("reason")),
        "sold_at": when(is_stored, stored.sold_at).otherwise(col("sold_at")),
        **{f"old_{name}": stored[name] for name in _CORRECTABLE_COLUMNS},
        **{name: stored[name] for name in SALES.extras},
    }
    stored_sales = sales.select("sale_id", struct("*").alias("booked"))
    return (
        final_versions.join(stored_sales, "sale_id", "left")
        .withColumns(diff_columns)
        .drop("booked")
    )
