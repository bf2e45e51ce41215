"""Product catalogue transformations: new products, edits and version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.functions.numbers import line_total, coalesce_zero
from lotkeeper.functions.text import sort_key
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import (
    SkewAwareWindow,
    assign_ids,
    nearest_non_null,
    adjacent_row,
    row_position,
)
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import MONEY, PRODUCT_EDITS, Table

EDITABLE_COLUMNS = ("name", "description", "price", "status")
_VERSIONED_COLUMNS = ("name", "price", "status")


def validate_feed(df: DataFrame, feed: Table) -> DataFrame:
    """Deduplicate a feed and add a rejection ``reason`` to rows that violate a constraint."""
    return df.distinct().withColumn("reason", build_rejection_reason(feed))


def valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that pass validation, with ``price`` cast to the catalogue's type."""
    valid = edits.withColumn("reason", build_rejection_reason(PRODUCT_EDITS)).filter(
        is_valid()
    )
    return valid.withColumn("price", col("price").try_cast(MONEY)).drop("reason")


def apply_product_edits(
    products: DataFrame, edits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply deduplicated, valid edits to products and add their count as ``new_edits``.

    Only products with edits are returned, unless ``how="left"``. A product's latest edit overwrites
    all four editable fields, even with nulls. Each product stores that edit's timestamp and id, so
    a late-arriving older edit is counted but not applied.
    """
    edit_order = struct("edited_at", col("edit_id").alias("last_edit_id"))
    latest_edits = edits.groupBy("product_id").agg(
        F.max(edit_order).alias("turn"),
        max_by(struct(*EDITABLE_COLUMNS), edit_order).alias("edit"),
        count("*").alias("new_edits"),
    )
    is_newer = col("turn") > struct("edited_at", "last_edit_id")
    source_structs = dict.fromkeys(EDITABLE_COLUMNS, "edit") | {
        "edited_at": "turn",
        "last_edit_id": "turn",
    }
    updated_columns = {
        name: when(is_newer, col(source)[name]).otherwise(col(name))
        for name, source in source_structs.items()
    }
    return (
        products.join(latest_edits, "product_id", how)
        .withColumns(updated_columns)
        .withColumn(
            "edits_applied", coalesce_zero("edits_applied") + coalesce_zero("new_edits")
        )
        .drop("turn", "edit")
    )


def product_versions(products: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, price and status.

    Version 1 is the stored row. An edit that changes none of the three creates no new version.
    """
    distinct_edits = (
        valid_edits(edits)
        .select("product_id", "edit_id", "edited_at", *_VERSIONED_COLUMNS)
        .distinct()
    )
    window = SkewAwareWindow(edits, ["product_id"], ["edited_at", "edit_id"])
    states = union_by_name(
        products.select("product_id", *_VERSIONED_COLUMNS),
        window.look_up(distinct_edits, products, "left_semi"),
    )
    with_previous = window.scan(
        window.pin(states), earlier=adjacent_row(*_VERSIONED_COLUMNS)
    )
    changed = with_previous.filter(
        ~col("earlier").eqNullSafe(struct(*_VERSIONED_COLUMNS))
    ).drop("earlier")
    versions = window.scan(
        window.pin(changed),
        version=row_position(),
        later=adjacent_row("edited_at", backwards=True),
    )
    return versions.select(
        "product_id",
        "version",
        "edit_id",
        *_VERSIONED_COLUMNS,
        col("edited_at").alias("valid_from"),
        col("later.edited_at").alias("valid_to"),
    )


def price_as_of(
    requests: DataFrame, products: DataFrame, edits: DataFrame
) -> DataFrame:
    """Price each request for a known product as of the request time.

    The as-of join unions prices and requests into one timeline per product and forward-fills the
    price, which avoids joining each request to all of its product's edits.
    """
    base_prices = products.selectExpr(
        "product_id", "price", "false AS is_request", "true AS listed"
    )
    price_events = valid_edits(edits).selectExpr(
        "product_id",
        "price",
        "false AS is_request",
        "edited_at AS at",
        "edit_id AS row_id",
    )
    request_events = requests.filter(col("quantity").isNotNull()).selectExpr(
        "product_id",
        "quantity",
        "true AS is_request",
        "requested_at AS at",
        "request_id AS row_id",
    )
    events = union_by_name(price_events, request_events)
    window = SkewAwareWindow(events, ["product_id"], ["at", "is_request", "row_id"])
    quote = when(~col("is_request"), struct("row_id", "price"))
    forward_filled = window.scan(
        window.pin(union_by_name(base_prices, events.distinct())),
        quote=nearest_non_null(quote),
        listed=nearest_non_null(col("listed")),
    )
    return forward_filled.filter("is_request AND listed").select(
        col("row_id").alias("request_id"),
        col("quote.row_id").alias("edit_id"),
        col("quote.price").alias("price"),
        line_total(col("quote.price"), col("quantity")).alias("total"),
    )


def map_duplicates_to_survivors(products: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each duplicate catalogue ``product_id`` to ``survivor_id``, the lowest id in its ``group``."""
    members = groups.groupBy("product_id").agg(F.min("group").alias("group"))
    members = materialize(members.join(products, "product_id", "left_semi"))
    survivors = members.groupBy("group").agg(F.min("product_id").alias("survivor_id"))
    joined = look_up(members, survivors, "product_id", on="group", how="inner")
    return joined.filter("product_id != survivor_id").select(
        "product_id", "survivor_id"
    )


def rank_by_name(products: DataFrame) -> DataFrame:
    """Rank products from 1 by name, ignoring case and accents, and break ties by id."""
    keyed = products.select("product_id", "name", sort_key("name").alias("key"))
    ranked = assign_ids(keyed, "list_position", ["key", "product_id"])
    return ranked.select("list_position", "product_id", "name")
