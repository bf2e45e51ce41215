"""Cross-table views of product data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lotkeeper import tables
from lotkeeper.functions.calendar import month_label
from lotkeeper.functions.numbers import from_cents, sum_where, to_cents
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import aggregate_stock
from lotkeeper.operators.reports import product_totals
from lotkeeper.operators.retention import with_row_counts
from lotkeeper.tables import MONEY_SUM, Table

# Each table's source columns for the quantity, amount and detail fields of the common schema.
_RECORD_COLUMNS_BY_TABLE = {
    tables.PRODUCTS: ("NULL", "price", "name"),
    tables.STOCK: ("quantity", "NULL", "status"),
    tables.SALES: ("quantity", "total", "payment_method"),
    tables.MOVEMENTS: ("quantity_change", "NULL", "movement_type"),
    tables.SCAN_ALERTS: ("NULL", "NULL", "message"),
    tables.UPDATE_ALERTS: ("NULL", "NULL", "message"),
}


def get_product_records(
    table_dfs: Mapping[Table, DataFrame], product_id: int | None
) -> DataFrame:
    """Return a product's rows from all the given tables in a common schema."""

    def select_records(table: Table, df: DataFrame) -> DataFrame:
        quantity, amount, detail = _RECORD_COLUMNS_BY_TABLE[table]
        return df.filter(col("product_id") == lit(product_id)).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"{quantity} AS quantity",
            f"{amount} AS amount",
            f"{detail} AS detail",
            f"{table.time} AS recorded_at",
        )

    return union_by_name(
        *(select_records(table, df) for table, df in table_dfs.items())
    )


def build_product_overview(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each product with its stock and sales totals and its movement and alert counts."""
    products_with_counts = with_row_counts(
        table_dfs[tables.PRODUCTS].select("product_id", "name", "price", "status"),
        movement_count=table_dfs[tables.MOVEMENTS],
        scan_alert_count=table_dfs[tables.SCAN_ALERTS],
        update_alert_count=table_dfs[tables.UPDATE_ALERTS],
    )
    stock_totals = aggregate_stock(table_dfs[tables.STOCK]).selectExpr(
        "product_id", "lot_count", "total AS active_total"
    )
    return (
        products_with_counts.join(stock_totals, "product_id", "left")
        .join(product_totals(table_dfs[tables.SALES]), "product_id", "left")
        .fillna(0, ["lot_count", *tables.FIGURES])
    )


def compute_archive_totals(
    retained_dfs: Mapping[Table, DataFrame], archived_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return archived and retained row counts, units and revenue per table and month."""

    def select_metrics(table: Table, df: DataFrame, tier: str) -> DataFrame:
        units = _RECORD_COLUMNS_BY_TABLE[table][0]
        revenue = "total" if table is tables.SALES else "0"
        return df.select(
            lit(table.name).alias("table_name"),
            month_label(table.time).alias("period"),
            lit(tier).alias("place"),
            expr(f"bigint({units}) AS units"),
            to_cents(expr(revenue)).alias("cents"),
        )

    def sum_for_tier(value: Column, tier: str) -> Column:
        return sum_where(col("place") == tier, value)

    tiers = {"archived": archived_dfs, "kept": retained_dfs}
    metric_dfs = (
        select_metrics(*item, tier)
        for tier, table_dfs in tiers.items()
        for item in table_dfs.items()
    )
    revenue_by_tier = {
        tier: from_cents(sum_for_tier(col("cents"), tier), MONEY_SUM) for tier in tiers
    }
    return (
        union_by_name(*metric_dfs)
        .groupBy("table_name", "period")
        .agg(
            *(sum_for_tier(lit(1), tier).alias(f"rows_{tier}") for tier in tiers),
            *(
                sum_for_tier(col("units"), tier).alias(f"units_{tier}")
                for tier in tiers
            ),
            *(
                revenue.alias(f"revenue_{tier}")
                for tier, revenue in revenue_by_tier.items()
            ),
        )
    )
