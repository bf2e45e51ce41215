"""Identify obsolete products, the references that block their deletion, and cascading deletes.

A sale, a movement or a scan alert blocks the deletion of its product. Deletes cascade to lots,
while update alerts are left orphaned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from lotkeeper.functions.availability import is_active, is_inactive
from lotkeeper.functions.calendar import timestamp_lit, months_ago
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.skew import look_up
from lotkeeper.rules import OBSOLETE_MONTHS, Mode
from lotkeeper.tables import TIME


def with_row_counts(products: DataFrame, **child_dfs: DataFrame) -> DataFrame:
    """Add a column per keyword argument, counting that table's rows that reference the product.

    All tables are counted in one aggregation, so each shuffles at most a row per product and task.
    """
    references = [
        df.select("product_id", lit(index).alias("child"))
        for index, df in enumerate(child_dfs.values())
    ]
    child_index = col("child")
    counts = [
        count_if(child_index == index).alias(name)
        for index, name in enumerate(child_dfs)
    ]
    counts_df = union_by_name(*references).groupBy("product_id").agg(*counts)
    return products.join(counts_df, "product_id", "left").fillna(0, list(child_dfs))


def flag_blocked_deletions(
    products: DataFrame,
    sales: DataFrame,
    movements: DataFrame,
    scan_alerts: DataFrame,
    **extra_dfs: DataFrame,
) -> DataFrame:
    """Add row counts for the blocking tables and any extra tables, plus a ``blocked`` flag."""
    counts_df = with_row_counts(
        products,
        sale_count=sales,
        movement_count=movements,
        scan_alert_count=scan_alerts,
        **extra_dfs,
    )
    return counts_df.selectExpr(
        "*", "sale_count + movement_count + scan_alert_count > 0 AS blocked"
    )


def flag_obsolete_products(
    products: DataFrame, sales: DataFrame, as_of: date, months: int = OBSOLETE_MONTHS
) -> DataFrame:
    """Return every inactive product with an obsolescence flag for each mode.

    The intended rule matches products with no sales since the cutoff. The literal rule matches
    products with no sales at all or with any old or undated sale, even if they also sold recently.
    """
    cutoff = months_ago(timestamp_lit(as_of), months).cast(TIME)
    sales_stats = sales.groupBy("product_id").agg(
        count("*").alias("sales"),
        count("sold_at").alias("dated_sales"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    has_old_or_undated = (col("dated_sales") < col("sales")) | (
        col("first_sold_at") < cutoff
    )
    return (
        products.filter(is_inactive())
        .join(sales_stats, "product_id", "left")
        .select(
            "product_id",
            coalesce_zero("sales").alias("sale_count"),
            "first_sold_at",
            "last_sold_at",
            coalesce(has_old_or_undated, lit(True)).alias("by_literal_rule"),
            coalesce(col("last_sold_at") < cutoff, lit(True)).alias("by_intended_rule"),
        )
    )


def get_purge_candidates(
    flagged_df: DataFrame,
    stock: DataFrame,
    movements: DataFrame,
    scan_alerts: DataFrame,
    mode: Mode = Mode.INTENDED,
) -> DataFrame:
    """Return products flagged by ``flag_obsolete_products``, with ``blocked`` and ``lot_count``."""
    rule_col = "by_literal_rule" if mode == Mode.LITERAL else "by_intended_rule"
    log_df = union_by_name(
        movements.select("product_id"), scan_alerts.select("product_id")
    )
    return with_row_counts(
        flagged_df.filter(rule_col), logged=log_df, lot_count=stock
    ).selectExpr(
        "product_id", "last_sold_at", "sale_count + logged > 0 AS blocked", "lot_count"
    )


def filter_lots_of_active_products(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the lots of active products, which a cleanup retains at any lot status or quantity."""
    active_ids = products.filter(is_active()).select("product_id")
    return look_up(stock, active_ids, "lot_id", how="left_semi").select(*stock.columns)


def get_cascade_deletes(deleted_df: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the rows removed by a cascading delete: the given products and all their lots."""
    lots = look_up(stock, deleted_df.select("product_id"), "lot_id", how="left_semi")
    return union_by_name(
        deleted_df.selectExpr(
            "'products' AS table_name", "product_id AS row_id", "product_id"
        ),
        lots.selectExpr(
            "'stock' AS table_name", "lot_id AS row_id", "product_id", "quantity"
        ),
    )
