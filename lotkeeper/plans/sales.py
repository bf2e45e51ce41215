"""Queries that deduct directly inserted sales from stock."""

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.functions.domains import is_valid
from lotkeeper.jobs import sales as jobs
from lotkeeper.jobs.intake import append_with_ids
from lotkeeper.operators import lots, sales
from lotkeeper.plans.shared import create_scratch_warehouse, build_sales_fulfillment_cte
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import (
    INCOMING_SALES,
    MOVEMENTS,
    PRODUCTS,
    SALE_RECEIPTS,
    SALES,
    STOCK,
)

LEDGER_ENTRY_COLUMNS = """
    CASE WHEN balance >= quantity THEN -quantity::BIGINT ELSE 0 END AS quantity_change,
    CASE WHEN balance >= quantity THEN 'venta' ELSE 'ajuste' END AS movement_type"""


def apply_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Apply incoming sales with all side effects and return whether stock covered each valid sale."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.apply_sales(warehouse, read_table(spark, folder, INCOMING_SALES))
    valid_df = warehouse.read(SALE_RECEIPTS)
    return valid_df.select(
        "sale_id", "product_id", "lot_id", "quantity", "covered", "balance_after"
    )


APPLY_SALES_SQL = f"""
WITH RECURSIVE {build_sales_fulfillment_cte("sold_at")}
SELECT sale_id, product_id, lot_id, quantity, balance >= quantity AS covered, balance_after
FROM taken
"""


def sale_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return the ledger entries for incoming sales without writing any other table."""
    movements_df = sales.build_sale_movements(_fulfill_incoming_sales(spark, folder))
    with create_scratch_warehouse(spark, folder).change() as txn:
        sort_columns = ["moved_at", "sale_id"]
        appended_df = append_with_ids(
            txn, MOVEMENTS, txn.hold(movements_df), sort_columns
        ).result()
    return appended_df.select(
        "movement_id",
        "sale_id",
        "product_id",
        "quantity_change",
        "movement_type",
        "moved_at",
    )


SALE_MOVEMENTS_SQL = f"""
WITH RECURSIVE {build_sales_fulfillment_cte("sold_at")}
SELECT (SELECT coalesce(max(movement_id), 0) FROM stock_movements)
        + row_number() OVER (ORDER BY sold_at, sale_id) AS movement_id,
    sale_id, product_id, {LEDGER_ENTRY_COLUMNS}, sold_at AS moved_at
FROM taken
"""


def stock_after_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the projected state of every lot after the incoming sales, without writing anything."""
    changes_df = sales.build_sale_changes(_fulfill_incoming_sales(spark, folder))
    closing_stock_df = lots.stock_after(read_table(spark, folder, STOCK), changes_df)
    return closing_stock_df.drop("status").withColumnRenamed(
        "change_count", "covered_sales"
    )


STOCK_AFTER_SALES_SQL = f"""
WITH RECURSIVE {build_sales_fulfillment_cte("sold_at")},
covered AS (
    SELECT lot_id, sum(quantity) AS units, max(sold_at) AS last_sold_at, count(*) AS sales
    FROM taken WHERE balance >= quantity GROUP BY lot_id)
SELECT lot_id, product_id, (quantity - coalesce(units, 0))::BIGINT AS quantity,
    greatest(updated_at, last_sold_at) AS updated_at, coalesce(sales, 0) AS covered_sales
FROM stock LEFT JOIN covered USING (lot_id)
"""


def _fulfill_incoming_sales(spark: SparkSession, folder: str) -> DataFrame:
    incoming_df, stock_df = read_tables(spark, folder, INCOMING_SALES, STOCK)
    validated_df = sales.validate_sales(
        incoming_df, *read_tables(spark, folder, PRODUCTS, SALES)
    )
    valid_df = validated_df.filter(is_valid()).drop(
        "total", "payment_method", "received_at", "outcome"
    )
    return sales.fulfill_sales(valid_df, stock_df, like=incoming_df)
