"""Bulk key and domain constraint checks, since Parquet enforces no constraints on write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
)

from lotkeeper.functions.calendar import to_calendar_date
from lotkeeper.functions.domains import parse_rejection_reason, build_rejection_reason
from lotkeeper.functions.numbers import id_block, id_bitmap_agg
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.skew import is_small, look_up
from lotkeeper.sources.scratch import materialize
from lotkeeper.tables import Table


def validate_stored_rows(
    df: DataFrame, table: Table, missing_products: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` to rows that violate a constraint or reference ``missing_products``.

    Joining the few missing ids instead of the catalogue usually avoids shuffling a large table.
    """
    reason = build_rejection_reason(table)
    if not table.needs_product:
        return df.withColumn("reason", reason)
    orphan_reasons = missing_products.select(
        "product_id", lit("product_id: unknown").alias("orphaned")
    )
    flagged_df = look_up(df, orphan_reasons.distinct(), table.id)
    return flagged_df.select(*df.columns, coalesce(reason, "orphaned").alias("reason"))


def list_constraint_violations(
    rejected_by_table: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return one row per table, id, column and violated rule for rows that have a ``reason``."""
    violation_dfs = [
        df.select(
            lit(table.name).alias("table_name"),
            col(table.id).alias("row_id"),
            explode(parse_rejection_reason()).alias("column_name", "rule"),
        )
        for table, df in rejected_by_table.items()
    ]
    return union_by_name(*violation_dfs).distinct()


def find_duplicate_keys(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate ids in each named DataFrame, whose first column must be its id.

    ``version_count`` is 1 for exact duplicates (redeliveries) and higher for conflicting rows.
    """
    version_dfs = [
        _count_row_versions(df).withColumn("table_name", lit(name))
        for name, df in dfs_by_name.items()
    ]
    return (
        union_by_name(*version_dfs)
        .groupBy("table_name", "row_id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def _count_row_versions(df: DataFrame) -> DataFrame:
    """Return the id and occurrence count of each distinct row; unique ids may be omitted."""
    id_column = df.columns[0]
    if not is_small(df):
        # Shuffle full rows only for id blocks that have more rows than distinct ids. A large
        # table without duplicates has no such blocks.
        duplicate_count = count("*") - bit_count(id_bitmap_agg(id_column))
        blocks = df.groupBy(id_block(id_column).alias("block")).agg(
            duplicate_count.alias("excess")
        )
        duplicate_blocks = materialize(blocks.filter("excess > 0").select("block"))
        if is_small(duplicate_blocks):
            df = df.join(
                broadcast(duplicate_blocks),
                id_block(id_column) == col("block"),
                "left_semi",
            )
    return df.groupBy(*df.columns).count().selectExpr(f"{id_column} AS row_id", "count")


def find_missing_products(
    child_tables: Mapping[Table, DataFrame], products: DataFrame
) -> DataFrame:
    """Find each table's product ids that are missing from the catalogue, ignoring nulls."""
    reference_dfs = [
        df.selectExpr(
            f"'{table.name}' AS table_name", "product_id", f"{table.id} AS id"
        )
        for table, df in child_tables.items()
    ]
    return (
        union_by_name(*reference_dfs)
        .filter(col("product_id").isNotNull())
        .groupBy("table_name", "product_id")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_row_id"))
        .join(products, "product_id", "left_anti")
        .select("table_name", "product_id", "row_count", "first_row_id")
    )


def feed_health(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Count new ids, redeliveries and invalid ids per typed feed and date of first arrival.

    An id is invalid if any of its deliveries violates a constraint.
    """
    delivery_dfs = [
        df.select(
            lit(feed.name).alias("feed"),
            col(feed.id).alias("row_id"),
            col(feed.time).alias("at"),
            isnotnull(build_rejection_reason(feed)).alias("invalid"),
        )
        for feed, df in feeds.items()
    ]
    return (
        union_by_name(*delivery_dfs)
        .groupBy("feed", "row_id")
        .agg(
            F.min("at").alias("at"),
            count("*").alias("rows"),
            F.max("invalid").alias("invalid"),
        )
        .groupBy("feed", to_calendar_date("at").alias("arrival_date"))
        .agg(
            count("*").alias("new_ids"),
            (F.sum("rows") - count("*")).alias("redeliveries"),
            count_if("invalid").alias("invalid_ids"),
        )
    )
