"""Boundary tests for the business rules, with one minimal case per boundary."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lotkeeper import Mode, tables
from lotkeeper.jobs.retention import purge_obsolete
from lotkeeper.operators import (
    alerts,
    imports,
    keyed,
    lots,
    reports,
    requests,
    retention,
    sales,
)
from lotkeeper.tables import PRODUCTS, SALE_REQUESTS, SALES, STOCK, STOCK_UPDATES
from tests.support.rows import (
    LATER,
    NOON,
    collect_sorted,
    create_df,
    incoming_sale,
    lot,
    product,
    request,
    sale,
    update,
)

SOLD, UNCOVERED = "venta", (0, "ajuste")


@pytest.mark.parametrize(
    ("mode", "held", "asked", "outcome", "levels", "entries"),
    [
        (Mode.INTENDED, [50], 5, "accepted", [45], [(-5, SOLD)]),
        (Mode.LITERAL, [50], 5, "accepted", [45, 40], [(-5, SOLD), (-5, SOLD)]),
        (Mode.LITERAL, [10], 6, "accepted", [4], [UNCOVERED, (-6, SOLD)]),
        (Mode.LITERAL, [10], 5, "accepted", [5, 0], [(-5, SOLD), (-5, SOLD)]),
        (Mode.LITERAL, [], 3, "accepted", [], [UNCOVERED, (-3, SOLD)]),
        (Mode.INTENDED, [], 3, "insufficient", [], []),
        (Mode.INTENDED, [], -3, "insufficient", [], []),
        (Mode.LITERAL, [50, 50], 1, "ambiguous_lot", [], []),
        (Mode.INTENDED, [50, 2], 5, "insufficient", [], []),
        (Mode.INTENDED, [2**31 - 1], 10**7, "invalid", [], []),
    ],
)
def test_single_request_outcome_stock_levels_and_movements(
    spark, mode, held, asked, outcome, levels, entries
):
    outcomes_df = requests.fulfill_requests(
        create_df(spark, SALE_REQUESTS, request(1, 1, asked)),
        create_df(spark, PRODUCTS, product(1, price="10.00")),
        create_df(
            spark, STOCK, *(lot(lot_id, 1, units) for lot_id, units in enumerate(held))
        ),
        mode,
    ).checkpoint()
    sales_df = requests.build_request_sales(outcomes_df, mode).withColumnRenamed(
        "request_id", "sale_id"
    )
    movements_df = requests.build_request_movements(sales_df, mode)
    movement_rows = collect_sorted(
        movements_df, "step", "quantity_change", "movement_type"
    )
    changes_df = requests.build_request_changes(outcomes_df, mode)
    assert outcomes_df.first().outcome == outcome
    assert collect_sorted(changes_df, "step", "quantity") == list(enumerate(levels, 1))
    assert [row[1:] for row in movement_rows] == entries


@pytest.mark.parametrize(
    ("held", "quantity", "expected"),
    [
        ([10], -2, (2, SOLD, 12)),
        ([10], 10, (-10, SOLD, 0)),
        ([50, 2], 5, (*UNCOVERED, 2)),
        ([], 1, (*UNCOVERED, 0)),
        ([], -(2**31), (2**31, SOLD, 0)),
    ],
)
def test_single_direct_sale_movement_and_balance(spark, held, quantity, expected):
    stock_df = create_df(
        spark, STOCK, *(lot(lot_id, 1, units) for lot_id, units in enumerate(held))
    )
    validated_df = sales.validate_sales(
        create_df(spark, tables.INCOMING_SALES, incoming_sale(1, 1, quantity)),
        create_df(spark, PRODUCTS, product(1)),
        create_df(spark, SALES),
    )
    outcomes_df = sales.fulfill_sales(validated_df, stock_df)
    movement = sales.build_sale_movements(outcomes_df).first()
    assert (
        movement.quantity_change,
        movement.movement_type,
        outcomes_df.first().balance_after,
    ) == expected


def test_current_lot_is_latest_active_with_ties_broken_by_highest_id(spark):
    lot_rows = [
        lot(9, 1, 5, None),
        lot(8, 1, 5, LATER, None),
        lot(1, 1, 5),
        lot(2, 1, -5),
    ]
    assert collect_sorted(
        lots.current_lots(create_df(spark, STOCK, *lot_rows)), "lot_id"
    ) == [(2,)]


def test_updating_inactive_lot_reactivates_product_without_active_lots(spark):
    stock_df = create_df(spark, STOCK, lot(1, 1, 5, status="inactivo"))
    changes_df = lots.build_update_changes(
        create_df(spark, STOCK_UPDATES, update(1, 0, lot_id=1)), stock_df
    )
    totals_df = lots.compute_closing_totals(lots.stock_after(stock_df, changes_df))
    statuses_df = lots.derive_product_statuses(
        create_df(spark, PRODUCTS, product(1, status="inactivo")), totals_df
    )
    assert collect_sorted(statuses_df) == [(1, True, None, "inactivo", "activo")]


def test_alerts_fire_on_every_update_below_ten_and_are_not_truncated(spark):
    update_rows = [
        update(update_id, units, lot_id=1) for update_id, units in enumerate([10, 9, 9])
    ]
    updates_df = create_df(spark, STOCK_UPDATES, *update_rows)
    changes_df = lots.build_update_changes(
        updates_df, create_df(spark, STOCK, lot(1, 1, 5))
    )
    alerts_df = alerts.build_low_stock_alerts(
        changes_df, create_df(spark, PRODUCTS, product(1, "ñ" * 255))
    )
    assert [len(row.message) for row in alerts_df.collect()] == [316, 316]


@pytest.mark.parametrize(("mode", "counted"), [(Mode.LITERAL, 1), (Mode.INTENDED, 2)])
def test_literal_mode_week_ends_at_start_of_saturday(spark, mode, counted):
    timestamps = [datetime(2024, 11, 23), datetime(2024, 11, 23, microsecond=1), None]
    sales_df = create_df(
        spark,
        SALES,
        *(sale(sale_id, 1, at=at) for sale_id, at in enumerate(timestamps))
    )
    assert collect_sorted(reports.weekly_totals(sales_df, mode), "sale_count") == [
        (counted,)
    ]


def test_name_sort_ignores_case_and_accents(spark):
    names = ["zapato", "Ñu", "ábaco", "nube", "Abanico", "NU"]
    sorted_df = reports.order_by_name(
        create_df(spark, PRODUCTS, *map(product, range(6), names))
    )
    expected = ["ábaco", "Abanico", "Ñu", "NU", "nube", "zapato"]
    assert [row.name for row in sorted_df.collect()] == expected


@pytest.mark.parametrize(
    ("sold_at", "literal", "intended"),
    [
        ([], True, True),
        ([datetime(2024, 1, 31), datetime(2024, 8, 30)], True, False),
        ([None, datetime(2024, 8, 30)], True, False),
        ([datetime(2024, 2, 29)], False, False),
        ([datetime(2024, 2, 28, 23, 59, 59)], True, True),
    ],
)
def test_obsolete_flags_with_cutoff_clamped_to_end_of_february(
    spark, sold_at, literal, intended
):
    flagged_df = retention.flag_obsolete_products(
        create_df(spark, PRODUCTS, product(1, status="inactivo")),
        create_df(
            spark,
            SALES,
            *(sale(sale_id, 1, at=at) for sale_id, at in enumerate(sold_at))
        ),
        date(2024, 8, 31),
    )
    assert collect_sorted(flagged_df, "by_literal_rule", "by_intended_rule") == [
        (literal, intended)
    ]


@pytest.mark.parametrize(
    ("mode", "blocking", "products_left", "lots_left"),
    [
        (Mode.INTENDED, [(1, 2, 0, "ajuste", NOON)], [2, 3, 4], [3]),
        (Mode.LITERAL, [(1, 2, 0, "ajuste", NOON)], [1, 2, 3, 4], [1, 2, 3, 4]),
        (Mode.LITERAL, [], [3, 4], [3]),
    ],
)
def test_purge_with_and_without_blocked_candidate(
    warehouse_of, mode, blocking, products_left, lots_left
):
    statuses = {1: "inactivo", 2: "inactivo", 3: "activo", 4: None}
    warehouse = warehouse_of(
        products=[
            product(product_id, status=status)
            for product_id, status in statuses.items()
        ],
        stock=[lot(product_id, product_id, 5) for product_id in statuses],
        stock_movements=blocking,
    )
    audits = [
        collect_sorted(purge_obsolete(warehouse, date(2024, 12, 1), mode))
        for _ in range(2)
    ]
    assert audits[0] == audits[1] and len(audits[0]) == 2
    assert [
        key for (key,) in collect_sorted(warehouse.read(PRODUCTS), "product_id")
    ] == products_left
    assert [
        key for (key,) in collect_sorted(warehouse.read(STOCK), "lot_id")
    ] == lots_left


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    omitted_df = keyed.fill_defaults(spark.sql("SELECT 1 AS lot_id"), STOCK, NOON)
    null_df = keyed.fill_defaults(
        spark.sql("SELECT 1 AS lot_id, NULL AS status"), STOCK, NOON
    )
    assert collect_sorted(omitted_df, "status", "updated_at") == [("activo", NOON)]
    assert collect_sorted(null_df, "status", "updated_at") == [(None, NOON)]


# Synthetic catalog import payloads; the first two lists are intentionally malformed or invalid.
MALFORMED_PAYLOADS = [
    '{"name": "a", "price": "1"} x',
    '{"name": "a", "price": "1"}]',
    '{"name": "a", "price": "1"},{"name": "b"}',
    '{"name": "a", "price": "1",}',
    "{'name': 'a', 'price': '1'}",
    '[{"name": "a", "price": "1"}]',
    '{"name": "a", "price": NaN}',
    '{"name": "a", "price": 01}',
    '"text"',
    "null",
    "",
    None,
]
INVALID_PAYLOADS = [
    "{}",
    '{"Name": "a", "price": "1"}',
    '{"name": "a", "price": 1e2}',
    '{"name": "a", "price": 1.500}',
    '{"name": "a", "pr\\u0069ce": 1.500}',
    '{"name": "a", "price": "1."}',
    '{"name": "a", "price": "٣"}',
    '{"name": "a", "price": "100000000"}',
    '{"name": "a", "price": "1", "status": ""}',
    '{"name": "a", "price": "1", "registered_at": "2023-02-29 00:00:00"}',
    '{"name": "a", "price": "1", "registered_at": "2024-01-01 24:00:00"}',
    '{"name": "a", "price": "1", "registered_at": "2024-01-01T00:00:00"}',
]
ACCEPTED_PAYLOADS = {
    ' {"name": "", "price": "-0.5"}\n': ("", "-0.50", "activo", NOON),
    '{"name": 12.50, "price": 12345678.90}': ("12.50", "12345678.90", "activo", NOON),
    '{"name": "a", "pr\\u0069ce": 12345678.90}': ("a", "12345678.90", "activo", NOON),
    '{"name":{"price":5},"price":"1"}': ('{"price":5}', "1", "activo", NOON),
    '{"name" : [1.50, 12345678.90] ,"price":"1"}': (
        "[1.50, 12345678.90]",
        "1",
        "activo",
        NOON,
    ),
    '{"name": true, "price": 7, "status": null, "registered_at": null}': (
        "true",
        "7",
        None,
        None,
    ),
    '{"name": "\\u00f1,\\"price\\": 5", "price": "1", "x": [{}]}': (
        'ñ,"price": 5',
        "1",
        "activo",
        NOON,
    ),
}


def test_catalog_payloads_are_parsed_strictly(spark):
    payloads = [*MALFORMED_PAYLOADS, *INVALID_PAYLOADS, *ACCEPTED_PAYLOADS]
    import_rows = [(line_id, payload, NOON) for line_id, payload in enumerate(payloads)]
    lines_df = create_df(spark, tables.PRODUCT_IMPORTS, *import_rows)
    parsed = {row.payload: row for row in imports.parse_lines(lines_df).collect()}
    expected = dict.fromkeys(MALFORMED_PAYLOADS, "malformed") | dict.fromkeys(
        INVALID_PAYLOADS, "invalid"
    )
    expected |= dict.fromkeys(ACCEPTED_PAYLOADS, "added")
    assert {payload: row.outcome for payload, row in parsed.items()} == expected
    for payload, (name, price, *rest) in ACCEPTED_PAYLOADS.items():
        row = parsed[payload]
        assert [row.name, row.price, row.status, row.registered_at] == [
            name,
            Decimal(price),
            *rest,
        ]
