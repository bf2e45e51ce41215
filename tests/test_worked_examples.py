"""One edge case per query, with a small input and a hand-computed expected result."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lotkeeper.plans.index import discover_queries
from tests.support.rows import (
    LATER,
    NOON,
    assert_same_rows,
    edit,
    incoming_sale,
    lot,
    product,
    request,
    sale,
    update,
    write_export,
)

at = datetime.fromisoformat
day = date.fromisoformat


def later(seconds):
    return LATER + timedelta(seconds=seconds)


def sold(*rows):
    """Build sales from ``(product, quantity, total, time)`` tuples, with IDs starting at 1."""
    return [sale(sale_id, *row) for sale_id, row in enumerate(rows, 1)]


def asked(*quantities):
    """Build sale requests for product 1, one second apart, with IDs starting at 1."""
    return [
        request(request_id, 1, quantity, later(request_id))
        for request_id, quantity in enumerate(quantities, 1)
    ]


def make_case(columns, expected, where="true", **input_tables):
    """Build a test case from input tables and the expected values of the given columns.

    The ``products`` table defaults to product 1, priced at 10.00.
    """
    return {"products": [product(1)]} | input_tables, where, columns.split(), expected


def new_product(request_id, status="activo", name="Taza", time=LATER):
    return (request_id, name, None, Decimal(1), 1, status, time)


CASES = {
    "abc_classes": make_case(
        "product_id revenue_before abc_class",
        [(1, 0, "A"), (2, 80, "B"), (3, 95, "C"), (4, None, "C")],
        products=[product(product_id) for product_id in (1, 2, 3, 4)],
        product_sales=sold((1, 1, "80"), (2, 1, "15"), (3, 1, "5"), (9, 1, "900")),
    ),
    "alert_episodes": make_case(
        "first_day day_count scan_count update_count",
        [(day("2024-06-30"), 2, 1, 1), (day("2024-07-03"), 1, 1, 0)],
        scan_alerts=[(1, 1, None, at("2024-06-30")), (2, 1, None, at("2024-07-03"))],
        update_alerts=[(1, 1, None, at("2024-07-01 23:59:59")), (2, 1, None, None)],
    ),
    "alert_to_restock": make_case(
        "alert_id movement_id wait_seconds units_sold_waiting",
        [(1, 2, 60, 3), (2, 2, 0, 0), (3, None, None, 0)],
        update_alerts=[
            (1, 1, None, LATER),
            (2, 1, None, later(60)),
            (3, 1, None, later(61)),
        ],
        stock_movements=[(1, 1, 0, "compra", later(5)), (2, 1, 9, "compra", later(60))],
        product_sales=sold((1, 3, "30", LATER), (1, 4, "40", later(60))),
    ),
    "allocate_oldest_first": make_case(
        "request_id lot_id units",
        [(1, 2, 3), (1, 1, 1), (2, 1, 4), (2, None, 2)],
        stock=[lot(1, 1, 5), lot(2, 1, 3, None), lot(3, 1, 9, status="inactivo")],
        sale_requests=asked(4, 6),
    ),
    "check_foreign_key": make_case(
        "table_name product_id row_count first_row_id",
        [("sale_requests", 9, 3, 4)],
        sale_requests=[
            request(5, 9, 1),
            request(5, 9, 1),
            request(4, 9, 1),
            request(3, None, 1),
        ],
        stock=[lot(1, 1, 1)],
    ),
    "check_primary_key": make_case(
        "table_name row_id row_count version_count",
        [("all_sales", 1, 2, 1), ("all_sales", 2, 2, 2)],
        product_sales=[sale(1, 1), sale(2, 1)],
        incoming_sales=[
            incoming_sale(1, 1, at=NOON, received_at=LATER),
            incoming_sale(2, 1, 7, at=NOON),
        ],
    ),
    "count_variances": make_case(
        "update_id book_quantity variance variance_value",
        [(1, 17, -2, -20)],
        stock=[lot(1, 1, 20)],
        sale_requests=asked(3, 5),
        stock_updates=[update(1, 15, lot_id=1, at=later(2))],
    ),
    "daily_sales_trend": make_case(
        "sale_date revenue_7d revenue_28d month_to_date revenue_year_ago",
        [(day("2023-12-31"), 11, 11, 11, None), (day("2024-01-01"), 7, 15, 4, 1)],
        where="sale_date >= '2023-12-31'",
        product_sales=sold(
            *((1, 1, "1", at("2023-01-02")), (1, 1, "8", at("2023-12-25"))),
            *((1, 1, "3", at("2023-12-26")), (1, 1, "4", at("2024-01-01"))),
        ),
    ),
    "daily_stock_levels": make_case(
        "stock_date units low_lots",
        [
            (day("2024-12-01"), 8, 1),
            (day("2024-12-02"), 18, 2),
            (day("2024-12-03"), 18, 2),
        ],
        where="stock_date <= '2024-12-03'",
        stock=[lot(1, 1, 10), lot(2, 1, -2), lot(3, 1, 50, status=None)],
        stock_updates=[update(2, 9, product_id=1), update(1, 30, lot_id=1)],
    ),
    "days_of_cover": make_case(
        "on_hand recent_units cover_days",
        [(10, 3, 93)],
        stock=[lot(1, 1, 12), lot(2, 1, -2)],
        product_sales=sold(
            (1, 3, "0", at("2024-11-03")), (1, 50, "0", at("2024-12-01"))
        ),
    ),
    "double_decrement_audit": make_case(
        "intended_accepted literal_accepted literal_balance units_taken_twice revenue_gap",
        [(3, 2, 0, 4, 30)],
        stock=[lot(1, 1, 10)],
        sale_requests=asked(4, 3, 2),
    ),
    "double_entered_sales": make_case(
        "sale_id previous_sale_id gap_seconds",
        [(2, 1, 60), (4, 3, 0)],
        product_sales=sold(
            *((1, 1, "5", later(seconds)) for seconds in (0, 60, 121, 121))
        ),
    ),
    "duplicate_product_names": make_case(
        "name_key product_count first_product_id active_units",
        [("taza anil", 2, 1, 3)],
        products=[
            *map(
                product,
                range(1, 6),
                ["Taza añil", " TAZA  ANIL ", "Taza\tañil", "", " "],
            )
        ],
        stock=[lot(1, 1, 5), lot(2, 2, -2), lot(3, 2, 9, status="inactivo")],
    ),
    "feed_health": make_case(
        "feed arrival_date new_ids redeliveries invalid_ids",
        [("incoming_sales", day("2024-11-18"), 2, 1, 1)],
        incoming_sales=[
            incoming_sale(1, 1, at=NOON),
            incoming_sale(1, None),
            incoming_sale(2, 1, at=NOON),
        ],
    ),
    "intermittent_demand": make_case(
        "selling_weeks demand_size demand_interval weekly_demand",
        [(2, 12.0, 1.2, 10.0)],
        product_sales=sold(
            (1, 10, "0", at("2024-11-03")),
            (1, 30, "0", at("2024-11-24 23:59:59")),
            (1, 99, "0", at("2024-11-25")),
        ),
    ),
    "inventory_after_requests": make_case(
        "sale_count revenue alert_count active_total status",
        [(2, 120, 1, 0, "inactivo")],
        stock=[lot(1, 1, 12)],
        sale_requests=asked(2, 11, 10),
    ),
    "inventory_valuation": make_case(
        "product_active idle_band units stock_value",
        [(True, "1-30", 2, 20), (False, "31-90", 3, 30)],
        products=[product(1), product(2, status=None)],
        stock=[lot(1, 1, 2, status="inactivo"), lot(2, 2, 3), lot(3, 2, -5)],
        product_sales=sold(
            (1, 1, "1", at("2024-11-01")), (2, 1, "1", at("2024-10-31 23:59:59"))
        ),
    ),
    "ledger_monthly_flow": make_case(
        "month_start sale_change purchase_change net_change running_change",
        [(day("2024-11-01"), -2, 0, 3, 3), (day("2024-12-01"), 0, 4, 4, 7)],
        stock_movements=[
            *[(1, 1, -2, "venta", NOON), (2, 1, 5, "Compra", NOON)],
            *[(3, 1, 4, "compra", LATER), (4, 1, 99, "compra", None)],
        ],
    ),
    "ledger_reconciliation": make_case(
        "ledger_date sale_count units_sold entry_count units_logged",
        [(day("2024-12-02"), 1, 2, 2, 2)],
        product_sales=sold((1, 9, "1", NOON), (1, 2, "1", at("2024-12-02"))),
        stock_movements=[(1, 1, -1, "venta", LATER), (2, 1, -1, "venta", LATER)],
    ),
    "match_returns": make_case(
        "sale_id original_sale_id days_kept",
        [(3, 2, 14), (4, None, None)],
        product_sales=sold(
            *[(1, 2, "20")] * 2, (1, -2, "-20", LATER), (1, -2, "-19", LATER)
        ),
    ),
    "movement_history": make_case(
        "movement_id recency",
        [(1, 1), (3, 2), (2, 3), (4, 4)],
        stock_movements=[
            (n, 1, 0, "ajuste", time)
            for n, time in enumerate([LATER, NOON, NOON, None], 1)
        ],
    ),
    "price_elasticity": make_case(
        "week_count elasticity intercept",
        [(12, -1.0, math.log(20))],
        product_sales=sold(
            *(
                (1, 1 + 3 * (week % 2), "20", NOON - timedelta(weeks=week))
                for week in range(12)
            ),
            (1, 1, "20.01", LATER),
        ),
    ),
    "price_sales": make_case(
        "sale_id request_id total",
        [(8, 2, 99_999_990), (9, 3, -10)],
        product_sales=[sale(7, 1)],
        sale_requests=asked(10**7, 10**7 - 1, -1),
    ),
    "price_sales_as_of": make_case(
        "request_id edit_id total",
        [(1, None, 20), (2, 6, 8), (3, 6, 8)],
        sale_requests=asked(2, 2, 2),
        product_edits=[
            *[edit(6, 1, price="4", at=later(2)), edit(5, 1, price="5", at=later(2))],
            edit(7, 1, price="6", status="ACTIVO", at=later(3)),
        ],
    ),
    "process_sales_with_recounts": make_case(
        "request_id outcome balance_after",
        [(1, "insufficient", 4), (2, "accepted", 0)],
        stock=[lot(1, 1, 4)],
        sale_requests=asked(5, 5),
        stock_updates=[update(9, 5, product_id=1, at=later(2))],
    ),
    "product_versions": make_case(
        "version edit_id price valid_from valid_to",
        [(1, None, 10, None, LATER), (2, 2, 11, LATER, LATER), (3, 3, 10, LATER, None)],
        product_edits=[edit(1, 1), edit(2, 1, price="11"), edit(3, 1)],
    ),
    "reorder_points": make_case(
        "product_id reorder_point peak_demand shortfall",
        [(1, 0, 9, 0), (2, 4, 9, 3)],
        products=[product(1), product(2)],
        stock=[lot(1, 2, 1)],
        product_sales=sold(
            *((1, 5, "0", at("2024-08-01")), (1, 4, "0", at("2024-08-03"))),
            *((2, 5, "0", at("2024-08-01")), (2, 4, "0", at("2024-08-04"))),
        ),
    ),
    "sale_total_audit": make_case(
        "at_list below_list above_list undercharged overcharged",
        [(1, 1, 1, Decimal("0.01"), 5)],
        product_sales=sold(
            (1, 2, "20"), (1, 2, "19.99", None), (1, 1, "15"), (1, 0, "7")
        ),
    ),
    "sales_detail": make_case(
        "sale_id units_sold revenue sale_date sale_count",
        [(1, -1, -3, day("2024-11-18"), 1)],
        product_sales=sold((1, -1, "-3"), (1, 1, "1", None), (9, 1, "1")),
    ),
    "sales_rollup": make_case(
        "grain sale_month sale_count units_sold returned_units product_count",
        [("month", "2024-11", 2, 3, 2, 2), ("month", "undated", 1, 1, 0, 1)]
        + [("total", "all", 3, 4, 2, 2)],
        where="payment_method = 'all'",
        product_sales=sold((1, 5, "1"), (2, -2, "1"), (1, 1, "1", None)),
    ),
    "stockout_spells": make_case(
        "spell_no started_at ended_at",
        [(1, None, later(2)), (2, later(3), None)],
        stock=[lot(1, 1, 0)],
        stock_updates=[
            update(n, units, 1, at=later(n)) for n, units in enumerate([-1, 1, 0], 1)
        ],
    ),
    "top_products_weekly": make_case(
        "week_start place product_id previous_place",
        [(day("2024-11-18"), 10, 10, None), (day("2024-11-25"), 1, 11, 11)],
        where="product_id >= 10",
        product_sales=sold(
            *((n, 1, "5") for n in range(1, 12)), (11, 1, "5", at("2024-11-25"))
        ),
    ),
    "unmet_demand": make_case(
        "refused_count refused_units lost_revenue first_refused_at spare_units",
        [(1, 5, 50, later(2), 6)],
        stock=[lot(3, 1, 10), lot(2, 1, 6), lot(1, 1, -4)],
        sale_requests=asked(7, 5, 3),
    ),
    "unusual_sale_prices": make_case(
        "sale_id unit_price median_price",
        [(1, Decimal("0.99"), 3), (6, Decimal("9.01"), 3)],
        product_sales=sold(
            *((1, 2, total) for total in ("1.98", "1.99", "6", "8", "18", "18.01"))
        ),
    ),
    "apply_sale_corrections": make_case(
        "sale_id action quantity sold_at units_change revenue_change",
        [(1, "corrected", 3, None, 2, 20), (2, "recovered", 4, later(1), 4, 10)],
        product_sales=[sale(1, 1, at=None)],
        incoming_sales=[
            *[incoming_sale(1, 1, 3, "30"), incoming_sale(1, 9, at=later(1))],
            *[incoming_sale(2, 9), incoming_sale(2, 1, 4, at=later(1))],
            *[
                incoming_sale(3, 1),
                incoming_sale(3, 1, 5, at=later(1)),
                incoming_sale(3, 1, at=later(2)),
            ],
        ],
    ),
    "archive_product_history": make_case(
        "period rows_archived rows_kept units_archived revenue_kept",
        [("2024-05", 1, 0, 2, 0), ("2024-06", 0, 1, 0, 7), ("undated", 1, 1, 4, 9)],
        where="table_name = 'product_sales'",
        products=[product(1, status="inactivo"), product(2, status="inactivo")],
        product_sales=sold(
            *((1, 2, "5", at("2024-05-31 23:59:59")), (2, 3, "7", at("2024-06-01"))),
            *((1, 4, "8", None), (9, 1, "9", None)),
        ),
    ),
    "merge_duplicate_products": make_case(
        "product_id merged_count lot_count sale_count update_alert_count active_total status",
        [(1, 1, 2, 1, 1, 0, "inactivo"), (3, 1, 1, 0, 0, 5, None)],
        products=[
            product(1),
            product(2, "TAZA"),
            product(3, "Ñu", status=None),
            product(4, "nu"),
        ],
        stock=[lot(1, 1, 3), lot(2, 2, -3), lot(3, 3, 5)],
        product_sales=[sale(1, 2)],
    ),
    "replenishment_backtest": make_case(
        "demand_units lost_units unit_days short_days order_count",
        [(24, 12, 11 + 7 * 0 + 5 * 358, 2, 1)],
        where="threshold = 5",
        product_sales=sold(
            *((1, 6, "0", at("2023-11-04")), (1, 20, "0", at("2023-12-02"))),
            *((1, 3, "0", at("2023-12-08")), (1, 1, "0", at("2023-12-09"))),
        ),
    ),
    "restock_products": make_case(
        "product_id lot_id opening_quantity quantity alert_count product_status",
        [(2, 8, 3, 3, 0, None), (1, 9, 5, 0, 1, "inactivo")],
        products=[product(1), product(2, status=None)],
        stock=[lot(7, 2, 50)],
        stock_updates=[
            update(1, 3, None, 2),
            update(2, 5, None, 1),
            update(3, 0, None, 1),
        ],
    ),
    "stream_sales_and_requests": make_case(
        "source source_id taken sale_id balance_after",
        [("direct", 1, True, 1, 4), ("request", 1, False, None, 4)]
        + [("request", 2, True, 2**62 + 1, 0), ("direct", 2**62, False, 2**62, 0)],
        stock=[lot(1, 1, 10)],
        incoming_sales=[
            incoming_sale(1, 1, 6, at=later(1)),
            incoming_sale(2**62, 1, at=later(9)),
        ],
        sale_requests=asked(5, 4),
    ),
    "stream_stock_triggers": make_case(
        "update_id lot_id old_quantity active_total status",
        [(1, 1, 20, 0, "inactivo"), (1, 2, 30, 0, "inactivo"), (2, 2, 0, 10, "activo")],
        stock=[lot(1, 1, 20), lot(2, 1, 30)],
        stock_updates=[update(1, 0, product_id=1), update(2, 10, lot_id=2, at=NOON)],
    ),
    "append_rows": make_case(
        "sale_id quantity",
        [(1, 1), (2, 3)],
        product_sales=[sale(1, 1)],
        incoming_sales=[
            incoming_sale(1, 1, 2),
            incoming_sale(2, 1, 3),
            incoming_sale(3, 9),
        ],
    ),
    "update_by_key": make_case("status", [("inactivo",)], stock=[lot(1, 1, 0)]),
    "delete_by_key": make_case(
        "alert_id", [(1,)], update_alerts=[(1, 1, "a", None), (2, 9, "b", None)]
    ),
    "update_top1": make_case(
        "lot_id quantity",
        [(1, 5), (2, -2)],
        stock=[lot(1, 1, 5), lot(2, 1, 5)],
        sale_requests=asked(3, 4) * 2,
    ),
    "fill_defaults": make_case(
        "status registered_at",
        [(None, at("2024-12-01"))],
        product_requests=[new_product(1, None)],
    ),
    "assign_ids": make_case(
        "request_id product_id",
        [(3, 2), (1, 3)],
        product_requests=[
            new_product(1),
            new_product(2, name=None),
            new_product(3, time=NOON),
        ],
    ),
    "filter_by_product": make_case(
        "sale_id", [(2,)], product_sales=[sale(1, 0), sale(2, 1)]
    ),
    "filter_threshold": make_case(
        "lot_id", [(1,)], stock=[lot(1, 1, 9), lot(2, 1, 10), lot(3, 9, 0)]
    ),
    "filter_date_range": make_case(
        "sale_id",
        [(1,)],
        product_sales=[
            sale(1, 1, at=at("2024-11-30")),
            sale(2, 1, at=at("2024-11-30 00:00:01")),
        ],
    ),
    "filter_null_or_before": make_case(
        "lot_id", [(1,)], stock=[lot(1, 1, 5, None), lot(2, 1, 5, at("2024-06-01"))]
    ),
    "conditional_value": make_case(
        "product_id status",
        [(1, "inactivo"), (2, "activo")],
        stock=[lot(1, 1, 0), lot(2, 2, 0, status="inactivo")],
    ),
    "join_inner": make_case("lot_id", [(1,)], stock=[lot(1, 1, 5), lot(2, 9, 5)]),
    "join_left": make_case("product_id lot_id", [(1, None)], stock=[lot(2, 9, 5)]),
    "join_lookup": make_case(
        "name", [("Taza",), (None,)], sale_requests=[*asked(1), request(2, 9, 1)]
    ),
    "join_anti": make_case("lot_id", [(2,)], stock=[lot(1, 1, 0), lot(2, 9, 5)]),
    "having_filter": make_case(
        "product_id",
        [(2,)],
        product_sales=sold((1, 2, "9"), (1, -2, "-1"), (2, 1, "0")),
    ),
    "alert_message": make_case(
        "message",
        [
            ('Alerta: El producto "Taza" tiene bajo inventario. Stock actual: -1',),
            (None,),
        ],
        stock=[lot(1, 1, -1), lot(2, 9, 1)],
    ),
    "line_total": make_case(
        "total", [(None,), (99_999_990,)], sale_requests=asked(10**7, 10**7 - 1)
    ),
    "quantity_delta": make_case(
        "quantity_change remaining",
        [(2**31, 2**31 + 5)],
        stock=[lot(1, 1, 5)],
        sale_requests=asked(-(2**31)),
    ),
    "run_clock": make_case(
        "age_days", [(1,)], stock=[lot(1, 1, 5, at("2024-11-30 23:59:59"))]
    ),
    "day_of_week": make_case(
        "weekday", [(1,)], product_sales=[sale(1, 1, at=at("2024-11-17"))]
    ),
    "week_bounds": make_case(
        "week_start week_end",
        [(day("2024-11-11"), day("2024-11-17"))],
        product_sales=[sale(1, 1, at=at("2024-11-17 23:59:59"))],
    ),
    "months_ago": make_case(
        "cutoff",
        [(day("2024-02-29"),)],
        product_sales=[sale(1, 1, at=at("2024-08-31"))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    queries = discover_queries()

    def run_case(name, export_dir):
        input_tables, where, columns, _ = CASES[name]
        result_df = queries[name](spark, write_export(export_dir, input_tables))
        return result_df.filter(where).select(columns).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name][-1])
