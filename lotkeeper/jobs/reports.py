"""Jobs that build reports from a warehouse or maintain its report tables."""

from collections.abc import Callable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from lotkeeper import tables
from lotkeeper.analytics.records import get_product_records
from lotkeeper.functions.calendar import get_week_start
from lotkeeper.operators import reports
from lotkeeper.rules import Mode
from lotkeeper.sources.warehouse import Change, Snapshot, Warehouse
from lotkeeper.tables import PRODUCTS, SALES, STOCK, Table

WEEKLY_TABLES = {
    Mode.INTENDED: tables.WEEKLY_REPORTS,
    Mode.LITERAL: tables.LITERAL_WEEKLY_REPORTS,
}

_ONE_DAY = timedelta(days=1)
_SALES_REWRITTEN_MARKER = "sales rewritten"


class Reports(NamedTuple):
    """The stock report and the sales report of one snapshot."""

    stock: DataFrame
    sales: DataFrame


def build_stock_and_sales_reports(snapshot: Snapshot) -> Reports:
    """Build both reports from one snapshot, so they are consistent despite concurrent commits."""
    products = snapshot.read(PRODUCTS)
    return Reports(
        reports.build_stock_report(products, snapshot.read(STOCK)),
        reports.build_sales_report(products, snapshot.read(SALES)),
    )


def look_up_product(
    spark: SparkSession, warehouse_dir: str, product_id: int | None
) -> DataFrame:
    """Return all records for one product from the latest snapshot in ``warehouse_dir``."""
    snapshot = Warehouse(spark, warehouse_dir).snapshot()
    return get_product_records(
        {table: snapshot.read(table) for table in tables.STORED}, product_id
    )


def write_sales_detail(warehouse: Warehouse) -> None:
    """Rebuild the sales detail table, quarantining sales without a date or a known product."""
    with warehouse.change() as txn:
        sales_detail = reports.sales_detail(txn.read(PRODUCTS), txn.read(SALES))
        txn.replace(tables.SALES_DETAIL, sales_detail, screened=True)


def write_weekly_reports(
    warehouse: Warehouse, as_of: date | None, mode: Mode = Mode.INTENDED
) -> None:
    """Append weeks missing from the mode's report table; all of them if ``as_of`` is None.

    Intended mode backfills every week that has ended by ``as_of``. Literal mode reports only the
    week containing ``as_of``, even if that week is incomplete.
    """
    with warehouse.change() as txn:
        if as_of is None:
            sales = txn.read(SALES)
        elif mode == Mode.LITERAL:
            sunday = get_week_start(as_of + _ONE_DAY) - _ONE_DAY
            sales = txn.before.read_between(SALES, sunday, sunday + 7 * _ONE_DAY)
        else:
            sales = txn.before.read_between(SALES, date.min, get_week_start(as_of))
        append_unreported_weeks(txn, reports.weekly_totals(sales, mode), mode)


def append_unreported_weeks(
    txn: Change, weekly_totals: DataFrame, mode: Mode = Mode.INTENDED
) -> DataFrame:
    """Append the weeks not yet in the report table with new ids, and return the appended rows."""
    table = WEEKLY_TABLES[mode]
    unreported_weeks = weekly_totals.join(txn.read(table), "week_start", "left_anti")
    # An unpartitioned window is safe here: it has one row per week regardless of sales volume.
    report_id = row_number().over(Window.orderBy("week_start")) + txn.highest_id(table)
    return txn.append(
        table, unreported_weeks.withColumn("report_id", report_id)
    ).result()


def refresh_product_totals(warehouse: Warehouse) -> None:
    """Incrementally update the per-product totals with sales appended since the last refresh."""
    _refresh_totals(warehouse, tables.PRODUCT_TOTALS, reports.product_totals)


def refresh_weekly_totals(warehouse: Warehouse) -> None:
    """Incrementally update the weekly totals, rewriting only the weeks that have new sales."""
    _refresh_totals(warehouse, tables.WEEKLY_TOTALS, reports.weekly_totals)


def upsert_totals(txn: Change, table: Table, increments: DataFrame) -> None:
    """Add ``increments`` to the sales totals stored in a table and upsert the result."""
    key_columns = [column for column in table.columns if column not in tables.FIGURES]
    txn.upsert(
        table, reports.add_stored_totals(txn.read(table), increments, key_columns)
    )


def mark_sales_rewritten(txn: Change) -> None:
    """Force the next totals refresh to recompute in full; an incremental update would be wrong."""
    txn.set_mark(_SALES_REWRITTEN_MARKER, txn.before.version + 1)


def _refresh_totals(
    warehouse: Warehouse, table: Table, compute_totals: Callable[[DataFrame], DataFrame]
) -> None:
    """Aggregate all sales on the first run or after a rewrite, and only appended sales otherwise."""
    with warehouse.change() as txn:
        checkpoint_version = txn.before.mark(table.name)
        if checkpoint_version is None or checkpoint_version < (
            txn.before.mark(_SALES_REWRITTEN_MARKER) or 0
        ):
            txn.replace(table, compute_totals(txn.read(SALES)))
        elif (
            new_sales := txn.before.appended_since(SALES, checkpoint_version)
        ) is not None:
            upsert_totals(txn, table, compute_totals(new_sales))
        else:
            return
        txn.set_mark(table.name, txn.before.version)
