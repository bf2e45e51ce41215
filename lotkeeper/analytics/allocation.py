"""FIFO allocation of requests across all of a product's lots (a sale uses only the current lot)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotkeeper.functions.availability import is_active
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import (
    SkewAwareWindow,
    nearest_non_null,
    adjacent_row,
    running_sum,
)
from lotkeeper.operators.requests import BY_TIME, is_sellable, price_requests
from lotkeeper.sources.scratch import materialize


def allocate_fifo(
    requests: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build a pick list of the ``units`` each request takes from each active lot, oldest lot first.

    Sellable requests with a positive quantity are filled in time order and may span lots. Any
    unfilled quantity is returned as a backorder with a null ``lot_id``.

    Per product, the cumulative quantities of requests and of lots are merged into one sorted list
    of boundaries. Each interval between adjacent boundaries is assigned to the next request and
    the next lot, which avoids a many-to-many join between requests and lots.
    """
    request_window = SkewAwareWindow(requests, ["product_id"], BY_TIME)
    priced_requests = price_requests(
        requests.filter("quantity > 0"), products.select("product_id", "price")
    )
    sellable_requests = request_window.pin(
        priced_requests.filter(is_sellable()).select("product_id", *BY_TIME, "quantity")
    )
    available_lots = stock.filter(is_active() & (col("quantity") > 0))
    lot_window = SkewAwareWindow(
        available_lots, ["product_id"], ["updated_at", "lot_id"]
    )
    cumulative_units = running_sum(col("quantity"))
    request_bounds = request_window.scan(
        sellable_requests, end=cumulative_units
    ).selectExpr("product_id", "end", "request_id", "0 AS kind")
    lot_bounds = lot_window.scan(available_lots, end=cumulative_units).selectExpr(
        "product_id", "end", "lot_id", "1 AS kind"
    )
    boundaries = materialize(union_by_name(request_bounds, lot_bounds))
    intervals = SkewAwareWindow(boundaries, ["product_id"], ["end", "kind"]).scan(
        boundaries,
        earlier=adjacent_row("end"),
        request=nearest_non_null(col("request_id"), backwards=True),
        lot=nearest_non_null(col("lot_id"), backwards=True),
    )
    return intervals.select(
        col("request").alias("request_id"),
        "product_id",
        col("lot").alias("lot_id"),
        (col("end") - coalesce_zero("earlier.end")).alias("units"),
    ).filter("request_id IS NOT NULL AND units > 0")
