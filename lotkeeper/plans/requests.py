"""Queries that validate, price and fulfill sale requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size, when

from lotkeeper import tables
from lotkeeper.analytics import allocation, service
from lotkeeper.jobs import sales as jobs
from lotkeeper.operators import requests
from lotkeeper.plans.shared import (
    ACTIVE_TOTALS_CTE,
    OUTCOME_MESSAGE,
    CURRENT_LOTS_CTE,
    PRICED_REQUESTS_CTE,
    SALES_AGGREGATES,
    DECREMENT_ONCE,
    MATCHED_UPDATES_CTE,
    create_scratch_warehouse,
    build_request_fulfillment_cte,
    build_running_balance_cte,
)
from lotkeeper.rules import LOW_STOCK_THRESHOLD, Mode
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import PRODUCTS, SALE_REQUESTS, STOCK, STOCK_UPDATES

_ORDER_BY_TIME = "requested_at, request_id"
_LOT_SUMMARY_CTE = """only_lots AS (
    SELECT product_id, count(*) AS lots, min(quantity) AS opening, min(status) AS lot_status
    FROM stock GROUP BY product_id)"""
_SINGLE_LOT_REQUESTS = (
    "SELECT * FROM sellable JOIN only_lots USING (product_id) WHERE lots = 1"
)
_DECREMENT_COUNT = """CASE WHEN balance < quantity THEN 0
    WHEN lot_status = 'activo' AND balance - quantity >= quantity THEN 2 ELSE 1 END"""
_DECREMENT_TWICE = f"balance - quantity::BIGINT * {_DECREMENT_COUNT}"


def check_sale_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each request, taken in isolation, can be fulfilled from the stored stock."""
    return requests.check_requests(
        *read_tables(spark, folder, SALE_REQUESTS, PRODUCTS, STOCK)
    )


CHECK_SALE_REQUESTS_SQL = f"""
WITH {PRICED_REQUESTS_CTE}, {CURRENT_LOTS_CTE}
SELECT request_id,
    CASE WHEN invalid THEN 'invalid' WHEN price IS NULL THEN 'not_found'
        WHEN c.quantity >= r.quantity THEN 'accepted' ELSE 'insufficient' END AS outcome,
    {OUTCOME_MESSAGE} AS message
FROM priced r LEFT JOIN current_lots c USING (product_id)
"""


def check_sale_requests_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``check_sale_requests`` in literal mode.

    The stock check fails if the product has multiple lots and passes if it has no lots.
    """
    inputs = read_tables(spark, folder, SALE_REQUESTS, PRODUCTS, STOCK)
    return requests.check_requests(*inputs, Mode.LITERAL)


CHECK_SALE_REQUESTS_LITERAL_SQL = f"""
WITH {PRICED_REQUESTS_CTE}, {_LOT_SUMMARY_CTE}
SELECT request_id,
    CASE WHEN invalid THEN 'invalid' WHEN price IS NULL THEN 'not_found'
        WHEN lots > 1 THEN 'ambiguous_lot' WHEN opening < quantity THEN 'insufficient'
        ELSE 'accepted' END AS outcome,
    {OUTCOME_MESSAGE} AS message
FROM priced LEFT JOIN only_lots USING (product_id)
"""


def price_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Convert requests to sales with sequential ids and catalog prices, without checking stock."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.price_sales(warehouse, read_table(spark, folder, SALE_REQUESTS))
    return warehouse.read(tables.PRICED_SALES)


PRICE_SALES_SQL = f"""
WITH {PRICED_REQUESTS_CTE}
SELECT (SELECT coalesce(max(sale_id), 0) FROM product_sales)
        + row_number() OVER (ORDER BY {_ORDER_BY_TIME}) AS sale_id,
    request_id, product_id, quantity, (price * quantity)::DECIMAL(10, 2) AS total,
    requested_at AS sold_at, payment_method
FROM sellable
"""


def process_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Process requests in timestamp order, write all resulting changes, and return the outcomes."""
    outcomes = _run_process_sales(spark, folder, Mode.INTENDED)
    return outcomes.select("request_id", "outcome", "message", "total", "balance_after")


PROCESS_SALES_SQL = f"""
WITH RECURSIVE {build_request_fulfillment_cte(_ORDER_BY_TIME)}
SELECT request_id, outcome, {OUTCOME_MESSAGE} AS message, total, balance_after FROM served
"""


def process_sales_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``process_sales`` in literal mode, adding each request's decrement and alert counts."""
    balance_after = col("balance_after")
    interim_balance = when(col("decrements") == 2, balance_after + col("quantity"))
    alert_count = size(
        F.filter(
            array(interim_balance, balance_after),
            lambda balance: balance < LOW_STOCK_THRESHOLD,
        )
    )
    return _run_process_sales(spark, folder, Mode.LITERAL).select(
        "request_id",
        "outcome",
        "total",
        "decrements",
        alert_count.alias("alert_count"),
        "balance_after",
    )


PROCESS_SALES_LITERAL_SQL = f"""
WITH RECURSIVE {PRICED_REQUESTS_CTE}, {_LOT_SUMMARY_CTE},
{build_running_balance_cte("played", _SINGLE_LOT_REQUESTS, _ORDER_BY_TIME, _DECREMENT_TWICE)},
taken AS (SELECT request_id, balance, balance_after, {_DECREMENT_COUNT} AS takes FROM played)
SELECT request_id,
    CASE WHEN invalid THEN 'invalid' WHEN price IS NULL THEN 'not_found'
        WHEN lots > 1 THEN 'ambiguous_lot' WHEN takes = 0 THEN 'insufficient'
        ELSE 'accepted' END AS outcome,
    CASE WHEN outcome = 'accepted' THEN (price * quantity)::DECIMAL(10, 2) END AS total,
    coalesce(takes, 0) AS decrements,
    coalesce((takes > 0 AND balance - quantity < 10)::INT
        + (takes > 1 AND taken.balance_after < 10)::INT, 0) AS alert_count,
    CASE WHEN takes > 0 THEN taken.balance_after END AS balance_after
FROM priced LEFT JOIN only_lots USING (product_id) LEFT JOIN taken USING (request_id)
"""


def process_sales_with_recounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return request outcomes when direct stock updates are interleaved with the requests."""
    inputs = read_tables(spark, folder, SALE_REQUESTS, STOCK_UPDATES, PRODUCTS, STOCK)
    return requests.fulfill_requests_with_recounts(*inputs)


_REQUESTS_AND_RECOUNTS = """
    SELECT r.product_id, r.quantity, c.quantity AS opening, requested_at AS happened_at,
        true AS is_request, request_id AS id
    FROM sellable r LEFT JOIN current_lots c USING (product_id)
    UNION ALL
    SELECT h.product_id, h.quantity, c.quantity, changed_at, false, update_id
    FROM hits h JOIN current_lots c USING (lot_id)"""
_DECREMENT_OR_RECOUNT = f"CASE WHEN is_request THEN {DECREMENT_ONCE} ELSE quantity END"
_DEPLETION_WITH_RECOUNTS_CTE = f"""{PRICED_REQUESTS_CTE}, {CURRENT_LOTS_CTE}, {MATCHED_UPDATES_CTE},
{build_running_balance_cte("played", _REQUESTS_AND_RECOUNTS, "happened_at, is_request, id", _DECREMENT_OR_RECOUNT)}"""

PROCESS_SALES_WITH_RECOUNTS_SQL = f"""
WITH RECURSIVE {_DEPLETION_WITH_RECOUNTS_CTE}
SELECT id AS request_id,
    CASE WHEN balance >= quantity THEN 'accepted' ELSE 'insufficient' END AS outcome, balance_after
FROM played WHERE is_request
"""


def count_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each recount of a current lot to its book balance after prior counts and requests."""
    inputs = read_tables(spark, folder, SALE_REQUESTS, STOCK_UPDATES, PRODUCTS, STOCK)
    return service.count_variances(requests.deplete_with_recounts(*inputs))


COUNT_VARIANCES_SQL = f"""
WITH RECURSIVE {_DEPLETION_WITH_RECOUNTS_CTE}
SELECT id AS update_id, c.lot_id, product_id, happened_at AS counted_at, balance AS book_quantity,
    played.quantity AS counted_quantity, played.quantity - balance AS variance,
    (price * variance)::DECIMAL(30, 2) AS variance_value
FROM played JOIN current_lots c USING (product_id) LEFT JOIN products USING (product_id)
WHERE NOT is_request
"""


def allocate_oldest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Build a FIFO pick list for the requests from all active lots, including back orders."""
    return allocation.allocate_fifo(
        *read_tables(spark, folder, SALE_REQUESTS, PRODUCTS, STOCK)
    )


ALLOCATE_OLDEST_FIRST_SQL = f"""
WITH {PRICED_REQUESTS_CTE},
wanted AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY {_ORDER_BY_TIME}) AS reach
    FROM sellable WHERE quantity > 0),
held AS (
    SELECT *, sum(quantity) OVER (
        PARTITION BY product_id ORDER BY updated_at NULLS FIRST, lot_id) AS reach
    FROM stock WHERE status = 'activo' AND quantity > 0),
picks AS (
    SELECT request_id, product_id, lot_id,
        least(w.reach, h.reach) - greatest(w.reach - w.quantity, h.reach - h.quantity) AS units
    FROM wanted w JOIN held h USING (product_id) WHERE units > 0),
back_orders AS (
    SELECT request_id, w.product_id, NULL, quantity - coalesce(sum(units), 0) AS missing
    FROM wanted w LEFT JOIN picks USING (request_id)
    GROUP BY request_id, w.product_id, quantity HAVING missing > 0)
SELECT * REPLACE (units::BIGINT AS units) FROM (FROM picks UNION ALL FROM back_orders)
"""


def inventory_after_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the requests and return each product's sales, alerts, closing stock and status."""
    sale_requests, products, stock = read_tables(
        spark, folder, SALE_REQUESTS, PRODUCTS, STOCK
    )
    outcomes = requests.fulfill_requests(sale_requests, products, stock)
    return service.compute_closing_inventory(outcomes, products, stock)


INVENTORY_AFTER_REQUESTS_SQL = f"""
WITH RECURSIVE {build_request_fulfillment_cte(_ORDER_BY_TIME)}, {ACTIVE_TOTALS_CTE},
sold AS (
    SELECT product_id, {SALES_AGGREGATES}, count(*) FILTER (balance_after < 10) AS alerts
    FROM served WHERE outcome = 'accepted' GROUP BY product_id)
SELECT product_id, coalesce(sale_count, 0) AS sale_count, coalesce(revenue, 0) AS revenue,
    coalesce(alerts, 0) AS alert_count, a.active_total - coalesce(units_sold, 0) AS active_total,
    CASE WHEN units_sold IS NULL THEN status WHEN a.active_total <= units_sold THEN 'inactivo'
        ELSE 'activo' END AS status
FROM products LEFT JOIN sold USING (product_id) LEFT JOIN active_totals a USING (product_id)
"""


def unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's demand rejected for insufficient stock and its units in other lots."""
    sale_requests, products, stock = read_tables(
        spark, folder, SALE_REQUESTS, PRODUCTS, STOCK
    )
    return service.unmet_demand(
        requests.fulfill_requests(sale_requests, products, stock), stock
    )


UNMET_DEMAND_SQL = f"""
WITH RECURSIVE {build_request_fulfillment_cte(_ORDER_BY_TIME)},
spare AS (
    SELECT product_id, sum(quantity) AS units FROM stock ANTI JOIN current_lots USING (lot_id)
    WHERE status = 'activo' AND quantity > 0 GROUP BY product_id)
SELECT product_id, count(*) AS refused_count, sum(quantity)::BIGINT AS refused_units,
    sum(price * quantity)::DECIMAL(30, 2) AS lost_revenue, min(requested_at) AS first_refused_at,
    coalesce(min(units), 0)::BIGINT AS spare_units
FROM served LEFT JOIN spare USING (product_id)
WHERE outcome = 'insufficient' AND quantity > 0 GROUP BY product_id
"""


def double_decrement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales and units lost per product to the double stock decrement in literal mode."""
    inputs = read_tables(spark, folder, SALE_REQUESTS, PRODUCTS, STOCK)
    return service.double_decrement_audit(*inputs)


_SINGLE_ACTIVE_LOT_REQUESTS = f"{_SINGLE_LOT_REQUESTS} AND lot_status = 'activo'"

DOUBLE_DECREMENT_AUDIT_SQL = f"""
WITH RECURSIVE {PRICED_REQUESTS_CTE}, {_LOT_SUMMARY_CTE},
{build_running_balance_cte("once", _SINGLE_ACTIVE_LOT_REQUESTS, _ORDER_BY_TIME)},
{build_running_balance_cte("twice", _SINGLE_ACTIVE_LOT_REQUESTS, _ORDER_BY_TIME, _DECREMENT_TWICE)}
SELECT product_id, count(*) FILTER (a.balance >= quantity) AS intended_accepted,
    count(*) FILTER (b.balance >= quantity) AS literal_accepted,
    max_by(a.balance_after, turn) AS intended_balance,
    max_by(b.balance_after, turn) AS literal_balance,
    coalesce(sum(b.balance - b.balance_after - quantity) FILTER (b.balance >= quantity), 0)::BIGINT
        AS units_taken_twice,
    sum(price * quantity * ((a.balance >= quantity)::INT - (b.balance >= quantity)::INT))
        ::DECIMAL(30, 2) AS revenue_gap
FROM once a JOIN twice b USING (product_id, turn, quantity, price) GROUP BY product_id
"""


def _run_process_sales(spark: SparkSession, folder: str, mode: Mode) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.process_sales(warehouse, read_table(spark, folder, SALE_REQUESTS), mode)
    return warehouse.snapshot().read_screened(tables.REQUEST_OUTCOMES)
