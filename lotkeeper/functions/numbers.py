"""Exact arithmetic on amounts and quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    when,
)

from lotkeeper.rules import MONEY_LIMIT
from lotkeeper.tables import MONEY


def coalesce_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``; 0 if none match."""
    return coalesce_zero(F.sum(when(condition, value)))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return call_function("div", dividend, divisor)


def to_stock_delta(quantity: Column) -> Column:
    """Convert a sold quantity to a stock delta, as bigint so the minimum int can be negated."""
    return -quantity.cast("bigint")


def is_amount_overflow(amount: Column) -> Column:
    """Check whether an amount is too large to store as a price or total."""
    return F.abs(amount) >= MONEY_LIMIT


def line_total(price: Column, quantity: Column) -> Column:
    """Return price times quantity as ``MONEY``; null on overflow."""
    return (price * quantity).try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, data_type: str = MONEY) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(19,0)") * Decimal("0.01")).cast(data_type)


def sum_cents(amount_col: str) -> Column:
    """Sum amounts exactly as integer cents, which Spark adds faster than wide decimals."""
    return F.sum(to_cents(col(amount_col)))


def cents_per_unit(cents: Column, units: Column) -> Column:
    """Divide cents by a positive unit count, rounding to the cent with ties away from zero."""
    rounding_offset = when(cents < 0, -units).otherwise(units)
    return integer_divide(cents * 2 + rounding_offset, units.cast("bigint") * 2)


def id_block(id_col: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains an id."""
    return shiftright(id_col, 6)


def id_bitmap_agg(id_col: str) -> Column:
    """Aggregate the ids within an ``id_block`` into a bitmap with one bit per distinct id.

    Bitmaps give exact distinct counts while shuffling up to 64 times fewer rows, and never more.
    """
    return expr(f"bit_or(shiftleft(1L, CAST({id_col} & 63 AS int)))")
