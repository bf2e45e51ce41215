"""End-to-end test of a five-product shop over a morning of changes, with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lotkeeper import Mode, Warehouse, tables
from lotkeeper.jobs import catalog, periodic, reports, retention, sales, stock
from lotkeeper.tables import (
    INCOMING_SALES,
    PRODUCTS,
    SALE_REQUESTS,
    STOCK,
    STOCK_UPDATES,
)
from tests.support import rows
from tests.support.rows import (
    collect_sorted,
    create_df,
    incoming_sale,
    lot,
    product,
    sale,
)

INITIAL_TABLES = {
    "products": [
        product(1, "Producto A", "50.00"),
        product(2, "Producto B", "75.50"),
        product(3, "Producto C", "150.00"),
        product(4, "Producto D", "200.00", "inactivo"),
        product(5, "Producto A", "50.00"),
    ],
    "stock": [
        lot(1, 1, 50),
        lot(2, 2, 30),
        lot(3, 3, 10),
        lot(4, 4, 0, status="inactivo"),
        lot(5, 1, 5),
    ],
    "product_sales": [
        sale(1, 1, 2, "100.00", datetime(2024, 11, 20, 12), "efectivo"),
        sale(2, 2, 1, "75.50", datetime(2024, 11, 21, 12), "tarjeta"),
        sale(3, 3, 5, "750.00", datetime(2024, 11, 22, 12), "transferencia"),
    ],
    "stock_movements": [
        (1, 1, -2, "venta", rows.NOON),
        (2, 2, -1, "venta", rows.NOON),
        (3, 3, -5, "venta", rows.NOON),
        (4, 4, 0, "ajuste", rows.NOON),
    ],
}
MONTH_END = date(2024, 12, 1)


def timestamp_at_minute(minute):
    return datetime(2024, 11, 25, 9, minute)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("walkthrough")
    shop_warehouse = Warehouse(
        spark, str(base_dir / "warehouse"), rows.write_export(base_dir, INITIAL_TABLES)
    )

    def run_job(job, feed, *feed_rows, **options):
        job(shop_warehouse, create_df(spark, feed, *feed_rows), **options)

    run_job(
        stock.set_stock,
        STOCK_UPDATES,
        rows.update(1, 4, product_id=1, at=timestamp_at_minute(1)),
    )
    run_job(
        sales.apply_sales,
        INCOMING_SALES,
        incoming_sale(4, 1, 2, "100.00", timestamp_at_minute(2)),
        incoming_sale(5, 1, 100, "5000.00", timestamp_at_minute(3)),
    )
    run_job(
        stock.set_stock,
        STOCK_UPDATES,
        rows.update(2, 0, lot_id=2, at=timestamp_at_minute(4)),
    )
    product_request = (
        1,
        "Nuevo Producto",
        None,
        Decimal("100.00"),
        50,
        "activo",
        timestamp_at_minute(5),
    )
    run_job(catalog.add_products, tables.PRODUCT_REQUESTS, product_request)
    product_edit = rows.edit(
        1, 1, "Producto A Modificado", "120.00", at=timestamp_at_minute(6)
    )
    run_job(catalog.update_products, tables.PRODUCT_EDITS, product_edit)
    run_job(
        sales.process_sales,
        SALE_REQUESTS,
        rows.request(1, 1, 5, timestamp_at_minute(7)),
        mode=Mode.LITERAL,
    )
    run_job(
        sales.process_sales,
        SALE_REQUESTS,
        rows.request(2, 1, 5, timestamp_at_minute(7)),
    )
    run_job(
        catalog.import_products,
        tables.PRODUCT_IMPORTS,
        (1, '{"name": "Producto X", "price": "100.00"}', timestamp_at_minute(8)),
        (2, '{"name": "Producto Y", "price": "200.00"}', timestamp_at_minute(8)),
    )
    run_job(
        sales.apply_sales,
        INCOMING_SALES,
        incoming_sale(6, 1, 5, "500.00", timestamp_at_minute(9)),
        incoming_sale(7, 2, 3, "600.00", timestamp_at_minute(9)),
    )
    return shop_warehouse


@pytest.fixture(scope="module")
def closing(warehouse):
    """Snapshot the warehouse after the setup jobs, before any test runs another job."""
    return warehouse.snapshot()


def test_final_table_contents(closing):
    assert [closing.read(table).count() for table in tables.STORED] == [
        8,
        6,
        7,
        8,
        0,
        4,
    ]
    quantities = collect_sorted(closing.read(STOCK), "lot_id", "quantity")
    assert quantities == list(enumerate([4, 0, 10, 0, 2, 50], 1))
    assert collect_sorted(
        closing.read(PRODUCTS).filter("status = 'inactivo'"), "product_id"
    ) == [(2,), (4,)]
    new_movements_df = closing.read(tables.MOVEMENTS).filter("movement_id > 4")
    assert collect_sorted(
        new_movements_df, "movement_id", "quantity_change", "movement_type"
    ) == [
        (5, -2, "venta"),
        (6, 0, "ajuste"),
        (7, 0, "ajuste"),
        (8, 0, "ajuste"),
    ]


def test_request_outcomes_for_product_with_two_lots(closing):
    assert collect_sorted(
        closing.read(tables.REQUEST_OUTCOMES), "request_id", "outcome", "message"
    ) == [
        (1, "ambiguous_lot", None),
        (2, "insufficient", "No hay suficiente stock para procesar la venta."),
    ]


def test_reports_are_sorted_by_product_name(closing):
    report_dfs = reports.build_stock_and_sales_reports(closing)
    assert [row.product_id for row in report_dfs.stock.collect()] == [6, 1, 1, 3]
    assert collect_sorted(report_dfs.stock, "product_id", "current_stock") == [
        (1, 2),
        (1, 4),
        (3, 10),
        (6, 50),
    ]
    assert report_dfs.sales.collect() == [
        (1, "Producto A Modificado", 109, Decimal("5700.00")),
        (2, "Producto B", 4, Decimal("675.50")),
        (3, "Producto C", 5, Decimal("750.00")),
    ]


def test_low_stock_scan_alerts_on_both_lots_of_renamed_product(warehouse, closing):
    message_prefix = 'Alerta: El producto "Producto A Modificado" tiene bajo inventario. Stock actual: '
    alerts_df = periodic.scan_low_stock(warehouse, datetime(2024, 11, 26))
    assert collect_sorted(alerts_df, "product_id", "message") == [
        (1, message_prefix + "2"),
        (1, message_prefix + "4"),
    ]


def test_weekly_reports_in_both_modes(warehouse, closing):
    reports.write_weekly_reports(warehouse, MONTH_END)
    reports.write_weekly_reports(warehouse, MONTH_END, Mode.LITERAL)
    assert warehouse.read(tables.LITERAL_WEEKLY_REPORTS).isEmpty()
    reports.write_weekly_reports(warehouse, date(2024, 11, 27), Mode.LITERAL)
    assert collect_sorted(warehouse.read(tables.WEEKLY_REPORTS)) == [
        (1, date(2024, 11, 18), date(2024, 11, 24), Decimal("925.50"), 8, 3)
    ]
    assert collect_sorted(warehouse.read(tables.LITERAL_WEEKLY_REPORTS)) == [
        (1, date(2024, 11, 24), date(2024, 11, 30), Decimal("6200.00"), 110, 4)
    ]


def test_purge_keeps_obsolete_product_referenced_by_movement(warehouse, closing):
    for mode, expected_lot_ids in (
        (Mode.LITERAL, [1, 2, 3, 4, 5, 6]),
        (Mode.INTENDED, [1, 3, 5, 6]),
    ):
        audit_df = retention.purge_obsolete(warehouse, MONTH_END, mode)
        assert collect_sorted(audit_df, "product_id", "blocked", "deleted") == [
            (4, True, False)
        ]
        assert [
            lot_id for (lot_id,) in collect_sorted(warehouse.read(STOCK), "lot_id")
        ] == expected_lot_ids
        assert warehouse.read(PRODUCTS).count() == 8
