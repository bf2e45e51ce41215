"""Jobs that record direct sales and process sale requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from lotkeeper import tables
from lotkeeper.jobs.intake import (
    append_with_ids,
    get_last_request_sale_id,
    exclude_ingested_sales,
    rank_valid_rows,
    filter_unrecorded_sales,
    filter_unprocessed,
)
from lotkeeper.jobs.stock import apply_lot_changes
from lotkeeper.operators import lots, requests, sales
from lotkeeper.operators.keyed import prune_by_batch_products, union_by_name
from lotkeeper.operators.ordered import assign_ids
from lotkeeper.rules import MAX_DIRECT_SALE_ID, Mode
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import (
    INCOMING_SALES,
    MOVEMENTS,
    PRODUCTS,
    SALE_REQUESTS,
    SALES,
    STOCK,
)


def ingest_sales(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Append each valid sale once and quarantine the rest, without changing stock.

    ``apply_sales`` can deduct the ingested sales from stock later.
    """
    with warehouse.change() as txn:
        append_valid_sales(txn, incoming)


def apply_sales(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Record direct sales in ``sold_at`` order; update stock, ledger, alerts and product status."""
    with warehouse.change() as txn:
        apply_lot_changes(txn, take_sales(txn, incoming, "sold_at"), lots.ORDER_BY_TIME)


def append_valid_sales(txn: Change, incoming: DataFrame) -> DataFrame:
    """Append the new, valid sales with their source ids and totals, and return them."""
    new_sales = filter_unrecorded_sales(txn.before, incoming)
    validated_sales = sales.validate_sales(
        new_sales, txn.read(PRODUCTS), txn.read(SALES), like=incoming
    )
    valid_sales = txn.append(
        tables.INGEST_RECEIPTS, validated_sales, screened=True
    ).result()
    txn.append(SALES, valid_sales)
    return valid_sales


def take_sales(txn: Change, incoming: DataFrame, time_column: str) -> DataFrame:
    """Fulfill new, valid sales in ``time_column`` order and return the resulting lot changes.

    Also appends the sales and their movements.
    """
    stock = prune_by_batch_products(txn.read(STOCK), incoming)
    outcomes = sales.fulfill_sales(
        _validate_new_sales(txn, incoming), stock, time_column, like=incoming
    )
    receipts_future = txn.append(tables.SALE_RECEIPTS, outcomes, screened=True)
    txn.note_ids(MOVEMENTS, tables.UPDATE_ALERTS)
    valid_sales = receipts_future.result()
    txn.append(SALES, exclude_ingested_sales(txn.before, valid_sales, incoming))
    append_with_ids(
        txn, MOVEMENTS, sales.build_sale_movements(valid_sales), ["moved_at", "sale_id"]
    )
    return sales.build_sale_changes(valid_sales)


def process_sales(
    warehouse: Warehouse,
    calls: DataFrame,
    mode: Mode = Mode.INTENDED,
    by_id: bool = False,
) -> None:
    """Process sale requests and record the accepted ones with their lot changes and movements.

    Args:
        by_id: Process requests in id order, which is arrival order, instead of by request time.
    """
    order = requests.BY_ID if by_id else requests.BY_TIME
    with warehouse.change() as txn:
        products, stock = (
            prune_by_batch_products(txn.read(table), calls)
            for table in (PRODUCTS, STOCK)
        )
        new_requests = filter_unprocessed(txn.before, SALE_REQUESTS, calls)
        processed_requests = requests.fulfill_requests(
            new_requests, products, stock, mode, order, like=calls
        )
        outcomes_future = txn.append(
            tables.REQUEST_OUTCOMES, processed_requests, screened=True
        )
        last_sale_id = get_last_request_sale_id(txn)
        txn.note_ids(MOVEMENTS, tables.UPDATE_ALERTS)
        outcomes = outcomes_future.result()

        request_sales = requests.build_request_sales(outcomes, mode)
        sales_future = txn.append(
            SALES, assign_ids(request_sales, "sale_id", order, last_sale_id)
        )
        lot_changes = requests.build_request_changes(outcomes, mode)
        apply_lot_changes(
            txn, lot_changes, lots.ORDER_BY_ID if by_id else lots.ORDER_BY_TIME
        )
        _log_movements(txn, sales_future.result(), last_sale_id, mode)


def sell_side_by_side(
    warehouse: Warehouse, incoming: DataFrame, calls: DataFrame
) -> None:
    """Process direct sales and sale requests against the same stock, in combined arrival order.

    Each row has the same effects as in ``apply_sales`` or ``process_sales``. Requests for unknown
    products are quarantined, just like direct sales of unknown products.
    """
    with warehouse.change() as txn:
        batch = requests.union_sales_and_requests(incoming, calls)
        products, stock = (
            prune_by_batch_products(txn.read(table), batch)
            for table in (PRODUCTS, STOCK)
        )
        new_requests = filter_unprocessed(txn.before, SALE_REQUESTS, calls)
        queue = requests.union_sales_and_requests(
            _validate_new_sales(txn, incoming), new_requests
        )
        processed_queue = txn.hold(
            requests.deplete_by_queue(queue, products, stock, like=batch)
        )

        direct_sales = sales.add_coverage_columns(
            processed_queue.filter("NOT is_request"), "at"
        )
        unknown_product_reason = when(
            col("outcome") == "not_found", "product_id: unknown"
        )
        outcomes = requests.add_fulfillment_columns(
            processed_queue.filter("is_request")
        )
        outcomes = outcomes.withColumn(
            "reason", coalesce("reason", unknown_product_reason)
        )
        txn.append(tables.SALE_RECEIPTS, direct_sales, screened=True)
        txn.append(tables.REQUEST_OUTCOMES, outcomes, screened=True)

        accepted_requests = outcomes.filter(requests.is_accepted()).withColumns(
            {"sold_at": col("at"), "covered": lit(True)}
        )
        request_sales = assign_ids(
            accepted_requests,
            "sale_id",
            requests.BY_TIME,
            get_last_request_sale_id(txn),
        )
        all_sales = union_by_name(
            direct_sales.filter("covered IS NOT NULL"), request_sales
        )
        txn.append(SALES, exclude_ingested_sales(txn.before, all_sales, incoming))
        movements = all_sales.withColumns(
            sales.ledger_entry_columns(col("covered")) | {"moved_at": col("at")}
        )
        append_with_ids(
            txn, MOVEMENTS, movements, requests.QUEUE_ORDER, like=processed_queue
        )

        lot_changes = union_by_name(
            sales.build_sale_changes(direct_sales),
            requests.build_request_changes(outcomes),
        )
        changes_with_sort_keys = lot_changes.selectExpr(
            "*", "changed_at AS at", "cause = 'request' AS is_request"
        )
        apply_lot_changes(txn, changes_with_sort_keys, requests.QUEUE_ORDER)


def keep_ids_free(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Reserve a backlog's direct sale ids above ``MAX_DIRECT_SALE_ID`` so requests skip them."""
    out_of_range_sales = incoming.filter(col("sale_id") > MAX_DIRECT_SALE_ID)
    if max_sale_id := out_of_range_sales.agg(F.max("sale_id")).first()[0]:
        with warehouse.change() as txn:
            txn.reserve_ids(SALES, max_sale_id)
            txn.set_mark("direct sale ids", max_sale_id)


def price_sales(warehouse: Warehouse, calls: DataFrame) -> None:
    """Write the sales that the requests would produce, assuming unlimited stock.

    This is only a quote: it uses the next available sale ids but does not modify the sales table.
    """
    with warehouse.change() as txn:
        priced_requests = requests.price_requests(
            calls, txn.read(PRODUCTS).select("product_id", "price")
        )
        unknown_product_reason = when(isnull("price"), "product_id: unknown")
        validated_requests = priced_requests.withColumn(
            "reason", coalesce("reason", unknown_product_reason)
        )
        priced_sales = rank_valid_rows(
            validated_requests, requests.BY_TIME, calls
        ).withColumns(
            {
                "sale_id": col("rank") + txn.highest_id(SALES),
                "sold_at": col("requested_at"),
            }
        )
        txn.replace(tables.PRICED_SALES, priced_sales, screened=True)


def _validate_new_sales(txn: Change, incoming: DataFrame) -> DataFrame:
    new_sales = filter_unprocessed(txn.before, INCOMING_SALES, incoming)
    existing_sales = exclude_ingested_sales(txn.before, txn.read(SALES), incoming)
    return sales.validate_sales(
        new_sales, txn.read(PRODUCTS), existing_sales, like=incoming
    )


def _log_movements(
    txn: Change, request_sales: DataFrame, last_sale_id: int, mode: Mode
) -> None:
    """Append the sales' movements, deriving their ids from the sale ids.

    This works because every sale logs the same number of movements.
    """
    id_offset = (col("sale_id") - (last_sale_id + 1)) * (
        2 if mode == Mode.LITERAL else 1
    )
    movement_id = id_offset + col("step") + (txn.highest_id(MOVEMENTS) + 1)
    movements = requests.build_request_movements(request_sales, mode)
    txn.append(MOVEMENTS, movements.withColumn("movement_id", movement_id))
