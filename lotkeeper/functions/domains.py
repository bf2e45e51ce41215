"""Column constraints: required values, text length, amount range and allowed values."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, lit, str_to_map

from lotkeeper.rules import (
    MAX_TEXT_LENGTH,
    MONEY_LIMIT,
    MOVEMENT_TYPES,
    PAYMENT_METHODS,
    STATUSES,
)
from lotkeeper.tables import STOCK_UPDATES, Table

_ALLOWED_VALUES = {
    "status": STATUSES,
    "payment_method": PAYMENT_METHODS,
    "movement_type": MOVEMENT_TYPES,
}
_SHORT_TEXT_COLUMNS = ("name", "message")


def build_rejection_reason(table: Table, unchecked: Collection[str] = ()) -> Column:
    """Format a row's constraint violations as ``column: rule; ...``; null for a valid row."""
    violations = ", ".join(
        f"CASE WHEN {condition} THEN '{column}: {rule}' END"
        for column in table.columns
        if column not in unchecked
        for rule, condition in _build_validation_rules(table, column).items()
    )
    return expr(
        f"CASE WHEN coalesce({violations}) IS NOT NULL THEN concat_ws('; ', {violations}) END"
    )


def parse_rejection_reason(reason_col: str = "reason") -> Column:
    """Parse a rejection reason into a map from column name to violated rule."""
    return str_to_map(reason_col, lit("; "), lit(": "))


def is_valid() -> Column:
    """Check whether a validated row has no rejection reason."""
    return isnull("reason")


def _build_validation_rules(table: Table, column: str) -> dict[str, str]:
    """Map each of a column's rule names to the SQL condition that detects a violation."""
    rules = {}
    if column in table.required:
        rules["missing"] = f"{column} IS NULL"
    if table is STOCK_UPDATES and column == "product_id":
        # An update may reference a lot instead of a product.
        rules["missing"] += " AND lot_id IS NULL"
    if column in _SHORT_TEXT_COLUMNS:
        rules["too_long"] = f"length({column}) > {MAX_TEXT_LENGTH}"
    if column == "price":
        rules["out_of_range"] = f"abs({column}) >= {MONEY_LIMIT}"
    if column in _ALLOWED_VALUES:
        rules["bad_token"] = f"{column} NOT IN {_ALLOWED_VALUES[column]}"
    return rules
