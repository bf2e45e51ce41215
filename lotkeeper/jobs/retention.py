"""Jobs that delete products and lots. Deleting raises no alert and logs no movement."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lotkeeper.functions.calendar import to_calendar_date, timestamp_lit
from lotkeeper.jobs.runs import claim_run, build_run_log, format_run_name
from lotkeeper.operators import retention
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.lots import get_product_lots
from lotkeeper.rules import OBSOLETE_MONTHS, Mode
from lotkeeper.sources.scratch import materialize
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import (
    JOB_RUNS,
    MOVEMENTS,
    PRODUCTS,
    PURGE_AUDIT,
    SALES,
    SCAN_ALERTS,
    STOCK,
    Table,
)


class PurgeResult(NamedTuple):
    """The output of a purge: one audit row per candidate, and the remaining lots."""

    audit: DataFrame
    stock: DataFrame


def purge_obsolete(
    warehouse: Warehouse,
    as_of: date,
    mode: Mode = Mode.INTENDED,
    months: int = OBSOLETE_MONTHS,
) -> DataFrame:
    """Run and log the monthly purge, at most once per date and mode, and return its audit rows."""
    run_date = date(as_of.year, as_of.month, as_of.day)
    with warehouse.change() as txn:
        if claim_run(txn, "purge", run_date, mode):
            audit, remaining_lots = purge(txn, run_date, mode, months)
            metrics = union_by_name(
                audit.filter("deleted").selectExpr("1 AS products_deleted"),
                txn.read(STOCK).selectExpr("1 AS lots_deleted"),
                remaining_lots.selectExpr("-1 AS lots_deleted"),
            ).withColumn("run_date", lit(run_date))
            txn.append(
                JOB_RUNS,
                build_run_log(
                    format_run_name("purge", mode, run_date), [run_date], metrics
                ),
            )
    is_current_run = (col("run_date") == to_calendar_date(timestamp_lit(as_of))) & (
        col("mode") == str(mode)
    )
    return warehouse.read(PURGE_AUDIT).filter(is_current_run)


def purge(
    txn: Change, as_of: date, mode: Mode = Mode.INTENDED, months: int = OBSOLETE_MONTHS
) -> PurgeResult:
    """Delete unblocked obsolete products, then all lots whose product is missing or not active.

    Intended mode skips blocked candidates. In literal mode, any blocked candidate cancels both
    steps.
    """
    products = txn.read(PRODUCTS)
    stock = txn.read(STOCK)
    flagged_products = retention.flag_obsolete_products(
        products, txn.read(SALES), as_of, months
    )
    candidates = materialize(
        retention.get_purge_candidates(
            flagged_products, stock, txn.read(MOVEMENTS), txn.read(SCAN_ALERTS), mode
        )
    )
    should_purge = mode != Mode.LITERAL or candidates.filter("blocked").isEmpty()
    audit = candidates.withColumns(
        {
            "run_date": to_calendar_date(timestamp_lit(as_of)),
            "mode": lit(str(mode)),
            "deleted": ~col("blocked") & lit(should_purge),
            "lots_removed": col("lot_count") if should_purge else lit(0),
        }
    )
    txn.append(PURGE_AUDIT, audit)
    if should_purge:
        delete_rows(txn, PRODUCTS, audit.filter("deleted"))
        stock = _retain_active_product_lots(txn)
    return PurgeResult(audit, stock)


def purge_inactive_stock(warehouse: Warehouse) -> None:
    """Delete every lot whose product is missing or not active."""
    with warehouse.change() as txn:
        _retain_active_product_lots(txn)


def delete_products(warehouse: Warehouse, product_ids: DataFrame) -> DataFrame:
    """Delete products and their lots, skipping blocked products, and return every deleted row."""
    with warehouse.change() as txn:
        candidates = txn.read(PRODUCTS).join(
            product_ids.distinct(), "product_id", "left_semi"
        )
        flagged_candidates = retention.flag_blocked_deletions(
            candidates, txn.read(SALES), txn.read(MOVEMENTS), txn.read(SCAN_ALERTS)
        )
        deleted_ids = materialize(
            flagged_candidates.filter(~col("blocked")).select("product_id")
        )
        stock = txn.read(STOCK)
        delete_rows(txn, PRODUCTS, deleted_ids)
        delete_rows(txn, STOCK, get_product_lots(stock, deleted_ids))
    return retention.get_cascade_deletes(deleted_ids, stock)


def delete_rows(txn: Change, table: Table, df: DataFrame) -> None:
    """Delete rows by key. Their ids are never reused."""
    txn.note_ids(table)
    txn.upsert(table, df.select(*table.key), removed="true")


def _retain_active_product_lots(txn: Change) -> DataFrame:
    txn.note_ids(STOCK)
    remaining_lots = retention.filter_lots_of_active_products(
        txn.read(PRODUCTS), txn.read(STOCK)
    )
    return txn.replace(STOCK, remaining_lots).result()
