"""Column expressions for lot and product status and low-stock checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from lotkeeper.rules import ACTIVE, INACTIVE, LOW_STOCK_THRESHOLD


def is_active(status_col: str = "status") -> Column:
    """Check whether a status is active. A null status yields null, which filters treat as false."""
    return expr(f"{status_col} = '{ACTIVE}'")


def is_inactive(status_col: str = "status") -> Column:
    """Check whether a status is inactive. Null or unknown values are neither active nor inactive."""
    return expr(f"{status_col} = '{INACTIVE}'")


def is_low_stock(
    quantity_col: str = "quantity", threshold: int = LOW_STOCK_THRESHOLD
) -> Column:
    """Check whether a quantity is strictly below the alert threshold."""
    return expr(f"{quantity_col} < {threshold:d}")


def active_units() -> Column:
    """Sum the quantities of a group's active lots; null if no lot is active."""
    return F.sum(when(is_active(), col("quantity")))


def current_lot() -> Column:
    """Return a group's most recently updated active lot as a struct; null if no lot is active.

    A null ``updated_at`` sorts as oldest, and ties are broken by the highest ``lot_id``.
    """
    return F.max(when(is_active(), struct("updated_at", "lot_id", "quantity")))


def derive_product_status(active_total: Column) -> Column:
    """Derive a product's status after a lot change.

    A product is inactive once its active lots sum to 0 or less. Without any active lot the total is
    null and the product is active, so the total must not be coalesced to 0 beforehand.
    """
    return when(active_total <= 0, INACTIVE).otherwise(ACTIVE)
