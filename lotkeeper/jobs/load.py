"""Jobs that load exported tables, validate feeds and compact tables fragmented by many commits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, lit

from lotkeeper.functions.domains import build_rejection_reason
from lotkeeper.functions.numbers import id_block, id_bitmap_agg, coalesce_zero
from lotkeeper.operators.integrity import (
    list_constraint_violations,
    validate_stored_rows,
    find_missing_products,
)
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.sources.exports import read_table, verify_schema
from lotkeeper.sources.scratch import materialize
from lotkeeper.sources.warehouse import Snapshot, Warehouse
from lotkeeper.tables import CHECKED_FEEDS, KEPT, PRODUCTS, STORED, Table


def load_inventory(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Run a full load of the warehouse from an export, and return ``summarize_load`` of the result.

    Rows that violate a constraint are quarantined with the reason, as are rows whose product was
    quarantined. Reports and receipts from earlier snapshots are not carried over, since they
    describe different data. Sales are not shuffled before the write, so each task writes one file
    per month in its input.

    Raises:
        SchemaMismatch: If a column is missing or has the wrong type. Raised before any write.
    """
    for table in STORED:
        verify_schema(warehouse.spark, export_dir, table)
    exports = {
        table: read_table(warehouse.spark, export_dir, table) for table in STORED
    }
    with warehouse.change(afresh=True) as txn:
        validated_products = validate_stored_rows(exports.pop(PRODUCTS), PRODUCTS)
        valid_products = txn.replace(
            PRODUCTS, validated_products, screened=True
        ).result()
        child_tables = {
            table: df for table, df in exports.items() if table.needs_product
        }
        missing_products = materialize(
            find_missing_products(child_tables, valid_products)
        )
        for table, df in exports.items():
            txn.replace(
                table, validate_stored_rows(df, table, missing_products), screened=True
            )
    return summarize_load(warehouse.snapshot())


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return loaded and rejected row counts per stored table.

    The distinct product count and the time range in the summary cover loaded rows only.
    """
    table_names = lit([table.name for table in STORED])
    dfs = [snapshot.warehouse.spark.tvf.explode(table_names).toDF("table_name")]
    for table in STORED:
        table_name_expr = f"'{table.name}' AS table_name"
        loaded = snapshot.read(table)
        rejected = snapshot.read(table.quarantine)
        dfs.append(
            loaded.selectExpr(
                table_name_expr, "true AS loaded", "product_id", f"{table.time} AS at"
            )
        )
        dfs.append(rejected.selectExpr(table_name_expr, "true AS rejected"))
    return (
        union_by_name(*dfs)
        .groupBy("table_name", id_block("product_id"))
        .agg(
            count("loaded").alias("loaded"),
            count("rejected").alias("rejected"),
            bit_count(id_bitmap_agg("product_id")).alias("products"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .groupBy("table_name")
        .agg(
            F.sum("loaded").alias("rows_loaded"),
            F.sum("rejected").alias("rows_rejected"),
            coalesce_zero(F.sum("products")).alias("product_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def validate_and_split_feeds(
    warehouse: Warehouse, feeds: Mapping[Table, DataFrame]
) -> DataFrame:
    """Write every row of each typed feed as valid or rejected, and return the violations."""
    with warehouse.change() as txn:
        for feed, df in feeds.items():
            validated = df.withColumn("reason", build_rejection_reason(feed))
            txn.replace(CHECKED_FEEDS[feed], validated, screened=True)
    snapshot = warehouse.snapshot()
    return list_constraint_violations(
        {feed: snapshot.read(CHECKED_FEEDS[feed].quarantine) for feed in feeds}
    )


def compact(warehouse: Warehouse, *tables: Table) -> None:
    """Compact tables fragmented by many commits; defaults to all tables and their quarantines."""
    with warehouse.change() as txn:
        for table in tables or KEPT:
            txn.compact(table)
