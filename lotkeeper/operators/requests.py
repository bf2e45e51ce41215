"""Validate, price and fulfill sale requests, which can be rejected for insufficient stock.

A request's outcome is the first of the following that applies. Product status is ignored, and zero
and negative quantities follow the same rules as any other.

``invalid``
    The request lacks a quantity or a known payment method, or its total is out of range.
``not_found``
    The product is not in the catalogue.
``ambiguous_lot``
    Literal mode only: the product has multiple lots.
``insufficient``
    The fulfilling lot has too few units. This is the current lot, which must exist. In literal mode
    it is the product's only lot, of any status, and having no lot does not reject the request.
``accepted``
    None of the above applies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from lotkeeper.functions.availability import current_lot, is_active
from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.functions.numbers import line_total, is_amount_overflow
from lotkeeper.functions.text import build_response_message
from lotkeeper.operators.depletion import RECOUNT, deplete
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import current_lots, build_update_changes
from lotkeeper.operators.ordered import SkewAwareWindow
from lotkeeper.operators.sales import ledger_entry_columns
from lotkeeper.operators.skew import is_small, look_up
from lotkeeper.rules import Mode
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import SALE_REQUESTS

# Sort orders for fulfilling requests.
BY_TIME = ("requested_at", "request_id")
BY_ID = ("request_id",)
# When combined with direct updates or direct sales, sort by time, with requests last on ties.
QUEUE_ORDER = ("at", "is_request", "source_id")


def is_accepted() -> Column:
    """Return whether a processed request was accepted as a sale."""
    return expr("outcome = 'accepted'")


def is_sellable() -> Column:
    """Return whether a request is valid and has a ``price``, leaving only the stock check."""
    return isnotnull("price") & isnull(invalid_request_reason())


def invalid_request_reason() -> Column:
    """Return the rejection reason of a request joined to its ``price``, or null if it is valid."""
    overflow_reason = when(
        is_amount_overflow(col("price") * col("quantity")), "total: out_of_range"
    )
    return coalesce(
        build_rejection_reason(SALE_REQUESTS, unchecked=["product_id"]), overflow_reason
    )


def get_price_and_availability(
    products: DataFrame, stock: DataFrame, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Return each product's price, fulfilling lot and units ``on_hand`` (null without that lot)."""
    if mode == Mode.LITERAL:
        has_single_lot = count("lot_id") == 1
        lot_aggregates = {
            "lot_id": when(has_single_lot, F.max("lot_id")),
            "on_hand": when(has_single_lot, F.max("quantity")),
            "lot_active": when(has_single_lot, bool_or(is_active())),
            "ambiguous": count("lot_id") > 1,
        }
    else:
        lot = current_lot()
        lot_aggregates = {
            "lot_id": lot["lot_id"],
            "on_hand": lot["quantity"],
            "lot_active": isnotnull(lot),
        }
    return (
        union_by_name(products.select("product_id", "price"), stock)
        .groupBy("product_id")
        .agg(
            F.max("price").alias("price"),
            *(value.alias(name) for name, value in lot_aggregates.items()),
        )
    )


def price_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Deduplicate requests, join ``prices``, and add a ``total`` or, if invalid, a ``reason``."""
    return _validate_and_add_total(
        look_up(requests.distinct(), prices, "request_id", like=requests)
    )


def add_outcome(
    priced_requests: DataFrame, has_enough_stock: Column, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Add ``outcome`` and ``message``, given whether the fulfilling lot has enough stock."""
    outcome = when(~is_valid(), "invalid").when(isnull("price"), "not_found")
    if mode == Mode.LITERAL:
        outcome = outcome.when(col("ambiguous"), "ambiguous_lot")
        has_enough_stock |= isnull("lot_id")
    outcome = outcome.when(has_enough_stock, "accepted").otherwise("insufficient")
    return priced_requests.withColumn("outcome", outcome).withColumns(
        {
            "message": build_response_message(),
            "total": when(is_accepted(), col("total")),
        }
    )


def check_requests(
    requests: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    mode: Mode = Mode.INTENDED,
) -> DataFrame:
    """Evaluate each request independently against the current stock, without depleting it."""
    priced_requests = price_requests(
        requests, get_price_and_availability(products, stock, mode)
    )
    outcomes = add_outcome(priced_requests, col("on_hand") >= col("quantity"), mode)
    return outcomes.select("request_id", "outcome", "message")


def fulfill_requests(
    requests: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    mode: Mode = Mode.INTENDED,
    order: Sequence[str] = BY_TIME,
    like: DataFrame | None = None,
) -> DataFrame:
    """Process requests in order, each against the stock remaining after earlier requests.

    An accepted request decrements its lot once. In literal mode it decrements an active lot a
    second time if enough stock remains. ``decrements`` holds the count, and ``balance_after`` is
    set if there was at least one; ``lot_balance`` is also set when stock is insufficient.

    Args:
        like: The full batch, sampled for skew if ``requests`` is an expensive-to-compute subset.
    """
    max_decrements = expr("IF(lot_active, 2, 1)") if mode == Mode.LITERAL else lit(1)
    depleted_df = deplete(
        requests.distinct(),
        SkewAwareWindow(requests if like is None else like, ["product_id"], order),
        opening=col("on_hand"),
        attempts=when(is_sellable(), max_decrements),
        per_product=get_price_and_availability(products, stock, mode),
    )
    return add_fulfillment_columns(depleted_df, mode)


def add_fulfillment_columns(
    depleted_df: DataFrame, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Add the columns described in ``fulfill_requests`` to the output of ``deplete``."""
    was_decremented = expr("takes > 0")
    balance = col("balance_after")
    return (
        add_outcome(_validate_and_add_total(depleted_df), was_decremented, mode)
        .withColumns(
            {"balance_after": when(was_decremented, balance), "lot_balance": balance}
        )
        .withColumnRenamed("takes", "decrements")
    )


def union_sales_and_requests(
    incoming_sales: DataFrame, requests: DataFrame
) -> DataFrame:
    """Union direct sales and requests, adding the ``QUEUE_ORDER`` columns."""
    return union_by_name(
        incoming_sales.selectExpr(
            "*", "received_at AS at", "false AS is_request", "sale_id AS source_id"
        ),
        requests.selectExpr(
            "*", "requested_at AS at", "true AS is_request", "request_id AS source_id"
        ),
    )


def deplete_by_queue(
    queue: DataFrame, products: DataFrame, stock: DataFrame, like: DataFrame
) -> DataFrame:
    """Deplete current lots by the validated sales and requests of ``union_sales_and_requests``."""
    is_eligible = when(col("is_request"), is_sellable()).otherwise(is_valid())
    return deplete(
        queue,
        SkewAwareWindow(like, ["product_id"], QUEUE_ORDER),
        opening=col("on_hand"),
        attempts=when(is_eligible, 1),
        per_product=get_price_and_availability(products, stock),
    )


def deplete_with_recounts(
    requests: DataFrame, updates: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Apply requests and direct updates to the current lots, interleaved in ``QUEUE_ORDER``.

    Each row has ``takes`` and ``balance_after`` from ``deplete``, plus its product's columns from
    ``get_price_and_availability`` except ``lot_active``.
    """
    recounts = build_update_changes(
        updates.distinct(), current_lots(stock), like=updates
    ).selectExpr(
        "product_id", "quantity", "changed_at AS at", "false AS is_request", "source_id"
    )

    def to_queue_schema(df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {"requested_at": "at", "request_id": "source_id"}
        )
        return renamed_df.withColumn("is_request", lit(True))

    sample_source = to_queue_schema(requests)
    if not is_small(updates):
        recounts = materialize(recounts)
        sample_source = union_by_name(sample_source, recounts)
    return deplete(
        union_by_name(recounts, to_queue_schema(requests.distinct())),
        SkewAwareWindow(sample_source, ["product_id"], QUEUE_ORDER),
        opening=col("on_hand"),
        attempts=when(~col("is_request"), RECOUNT).when(is_sellable(), 1),
        per_product=get_price_and_availability(products, stock).drop("lot_active"),
    )


def fulfill_requests_with_recounts(
    requests: DataFrame, updates: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Process sellable requests, with interleaved direct updates resetting the current lots."""
    depleted_df = deplete_with_recounts(requests, updates, products, stock)
    return depleted_df.filter(col("is_request") & is_sellable()).selectExpr(
        "source_id AS request_id",
        "IF(takes > 0, 'accepted', 'insufficient') AS outcome",
        "balance_after",
    )


def build_request_sales(outcomes: DataFrame, mode: Mode = Mode.INTENDED) -> DataFrame:
    """Convert accepted requests to sales, without assigning sale ids.

    Literal mode also applies the stock check for direct sales; ``covered_again`` holds the result.
    """
    covered_again_sql = (
        "IF(lot_active, decrements = 2, quantity <= 0)"
        if mode == Mode.LITERAL
        else "NULL"
    )
    return outcomes.filter(is_accepted()).selectExpr(
        *SALE_REQUESTS.columns,
        "total",
        "requested_at AS sold_at",
        f"{covered_again_sql} AS covered_again",
    )


def build_request_movements(sales: DataFrame, mode: Mode = Mode.INTENDED) -> DataFrame:
    """Build ledger entries from ``build_request_sales`` output with sale ids assigned.

    Literal mode logs two entries per sale, distinguished by ``step``: first the second decrement,
    then the sale itself.
    """
    covered_sql = "covered_again, true" if mode == Mode.LITERAL else "true"
    entries = sales.selectExpr(
        "*", f"posexplode(array({covered_sql})) AS (step, covered)"
    )
    return entries.withColumns(ledger_entry_columns(col("covered"))).selectExpr(
        "sale_id",
        "step",
        "product_id",
        "quantity_change",
        "movement_type",
        "sold_at AS moved_at",
    )


def build_request_changes(outcomes: DataFrame, mode: Mode = Mode.INTENDED) -> DataFrame:
    """Build one lot change per decrement. In literal mode only the second sets ``stamped_at``."""
    timestamp_step = 2 if mode == Mode.LITERAL else 1
    return (
        outcomes.filter("decrements > 0")
        .withColumn("step", explode(sequence(lit(1), "decrements")))
        .selectExpr(
            "'request' AS cause",
            "request_id AS source_id",
            "step",
            "lot_id",
            "product_id",
            "balance_after + (decrements - step) * CAST(quantity AS bigint) AS quantity",
            "requested_at AS changed_at",
            f"IF(step = {timestamp_step}, requested_at, NULL) AS stamped_at",
        )
    )


def _validate_and_add_total(requests: DataFrame) -> DataFrame:
    total = line_total(col("price"), col("quantity"))
    validated_df = requests.withColumn("reason", invalid_request_reason())
    return validated_df.withColumn("total", when(is_valid(), total))
