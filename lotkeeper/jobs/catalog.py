"""Jobs that insert and update products in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lotkeeper import tables
from lotkeeper.functions.domains import is_valid
from lotkeeper.jobs.intake import rank_valid_rows, filter_unprocessed
from lotkeeper.operators.catalog import (
    apply_product_edits,
    product_versions,
    validate_feed,
)
from lotkeeper.operators.imports import parse_lines
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.tables import (
    PRODUCT_EDITS,
    PRODUCT_IMPORTS,
    PRODUCT_REQUESTS,
    PRODUCTS,
    STOCK,
)


def import_products(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append one product, without a lot, per parseable and valid catalog line, in line order."""
    with warehouse.change() as txn:
        parsed_lines = parse_lines(
            filter_unprocessed(txn.before, PRODUCT_IMPORTS, lines)
        )
        lines_with_ids = rank_valid_rows(parsed_lines, ["line_id"], lines).withColumn(
            "product_id", col("rank") + txn.highest_id(PRODUCTS)
        )
        new_products = txn.append(
            tables.IMPORT_RECEIPTS, lines_with_ids, screened=True
        ).result()
        txn.append(PRODUCTS, new_products)


def add_products(warehouse: Warehouse, requests: DataFrame) -> None:
    """Create one product and one opening lot of the same status per valid request, in time order.

    An opening lot raises no alert and logs no movement, even if its quantity is low.
    """
    with warehouse.change() as txn:
        validated_requests = validate_feed(
            filter_unprocessed(txn.before, PRODUCT_REQUESTS, requests), PRODUCT_REQUESTS
        )
        requests_with_ids = rank_valid_rows(
            validated_requests, ["requested_at", "request_id"], requests
        ).withColumns(
            {
                "outcome": when(is_valid(), "added").otherwise("invalid"),
                "product_id": col("rank") + txn.highest_id(PRODUCTS),
                "lot_id": col("rank") + txn.highest_id(STOCK),
            }
        )
        new_products = txn.append(
            tables.PRODUCT_RECEIPTS, requests_with_ids, screened=True
        ).result()
        txn.append(
            PRODUCTS, new_products.withColumnRenamed("requested_at", "registered_at")
        )
        txn.append(STOCK, new_products.withColumnRenamed("requested_at", "updated_at"))


def update_products(warehouse: Warehouse, edits: DataFrame) -> None:
    """Upsert edits into the catalog; the latest edit wins regardless of how edits are batched."""
    with warehouse.change() as txn:
        validated_edits = validate_feed(
            filter_unprocessed(txn.before, PRODUCT_EDITS, edits), PRODUCT_EDITS
        )
        valid_edits = txn.append(
            tables.EDIT_RECEIPTS, validated_edits, screened=True
        ).result()
        txn.upsert(PRODUCTS, apply_product_edits(txn.read(PRODUCTS), valid_edits))


def write_product_versions(warehouse: Warehouse, edits: DataFrame) -> None:
    """Write the product version history for these edits. Run this before applying the edits."""
    with warehouse.change() as txn:
        txn.replace(
            tables.PRODUCT_VERSIONS, product_versions(txn.read(PRODUCTS), edits)
        )
