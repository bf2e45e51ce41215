"""Stock ledger reports and reconciliation against recorded sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from lotkeeper.functions.calendar import to_calendar_date, month_start
from lotkeeper.functions.numbers import coalesce_zero, sum_where
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import SkewAwareWindow, row_position
from lotkeeper.rules import ADJUSTMENT, PURCHASE, SALE
from lotkeeper.tables import TIME


def movement_history(movements: DataFrame) -> DataFrame:
    """Rank each product's movements from newest to oldest, with null timestamps last."""
    window = SkewAwareWindow(movements, ["product_id"], ["moved_at", "movement_id"])
    return window.scan(movements, recency=row_position(backwards=True)).select(
        "movement_id",
        "product_id",
        "recency",
        "quantity_change",
        "movement_type",
        "moved_at",
    )


def summarize_monthly_movements(movements: DataFrame) -> DataFrame:
    """Return each product's monthly quantity change by movement type and its running net change.

    The running total is not a stock balance, because opening lots and direct updates are not logged.
    """
    type_by_column = {
        "sale_change": SALE,
        "purchase_change": PURCHASE,
        "adjustment_change": ADJUSTMENT,
    }
    change_aggs = [
        sum_where(col("movement_type") == movement_type, col("quantity_change")).alias(
            name
        )
        for name, movement_type in type_by_column.items()
    ]
    window = Window.partitionBy("product_id").orderBy("month_start")
    return (
        movements.filter(col("moved_at").isNotNull())
        .groupBy("product_id", month_start("moved_at").alias("month_start"))
        .agg(*change_aggs, F.sum("quantity_change").alias("net_change"))
        .withColumn("running_change", F.sum("net_change").over(window))
    )


def reconcile_sales_with_ledger(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Find mismatches between sales and sale movements per product and day since the ledger began."""
    ledger_start = movements.agg(
        to_calendar_date(F.min("moved_at")).cast(TIME)
    ).scalar()
    recorded_sales = sales.filter(col("sold_at") >= ledger_start).select(
        "product_id", to_calendar_date("sold_at").alias("ledger_date"), "quantity"
    )
    sale_movements = movements.filter(
        (col("movement_type") == SALE) & isnotnull("moved_at")
    ).select(
        "product_id",
        to_calendar_date("moved_at").alias("ledger_date"),
        "quantity_change",
    )
    return (
        union_by_name(recorded_sales, sale_movements)
        .groupBy("product_id", "ledger_date")
        .agg(
            count("quantity").alias("sale_count"),
            coalesce_zero(F.sum("quantity")).alias("units_sold"),
            count("quantity_change").alias("entry_count"),
            coalesce_zero(-F.sum("quantity_change")).alias("units_logged"),
        )
        .filter("sale_count != entry_count OR units_sold != units_logged")
    )
