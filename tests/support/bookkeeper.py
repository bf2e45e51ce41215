"""An in-memory reference model that applies changes row by row, used to verify job output."""

import json
import re
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import Decimal
from types import SimpleNamespace as Row

from lotkeeper import Mode, tables
from tests.support.rows import assert_same_rows

_PAYMENT_METHODS = ("efectivo", "tarjeta", "transferencia")


def to_records(table, rows):
    return [Row(**dict(zip(table.columns, row))) for row in rows]


def distinct(dataset, feed, *order):
    """Deduplicate a feed, keeping the earliest row per id.

    The result is sorted by the ``order`` columns, or by time and id if none are given.
    """
    earliest_by_id = {}
    for row in sorted(dataset[feed.name], key=lambda row: row[-1]):
        earliest_by_id.setdefault(row[0], row)
    rows = to_records(feed, earliest_by_id.values())
    if feed is tables.INCOMING_SALES:
        for row in rows:
            row.sold_at = row.sold_at or row.received_at
    return sorted(
        rows,
        key=lambda row: [vars(row)[name] for name in order or (feed.time, feed.id)],
    )


def _is_valid_product(row):
    if row.name is None or row.price is None:
        return False
    within_limits = len(row.name) <= 255 and abs(row.price) < 10**8
    return within_limits and row.status in (None, "activo", "inactivo")


class ReferenceModel:
    def __init__(self, dataset):
        self.rows = {
            table: {
                vars(row)[table.id]: row
                for row in to_records(table, dataset[table.name])
            }
            for table in tables.STORED
        }
        self.last_ids = {
            table: max(rows, default=0) for table, rows in self.rows.items()
        }
        self.products, self.stock = self.rows[tables.PRODUCTS], self.rows[tables.STOCK]
        self.weeks, self.runs = [], []

    def assert_matches(self, warehouse, *tables_to_check):
        """Assert that the given stored tables (all by default) match the model.

        Update alert ids are checked for uniqueness only; their values are not compared.
        """
        snapshot = warehouse.snapshot()
        for table in tables_to_check or tables.STORED:
            actual = snapshot.read(table).select(*table.columns).collect()
            assert len({row[0] for row in actual}) == len(actual), table.name
            start_col = 1 if table is tables.UPDATE_ALERTS else 0
            expected = [
                list(vars(row).values())[start_col:]
                for row in self.rows[table].values()
            ]
            assert_same_rows([row[start_col:] for row in actual], expected)

    def insert(self, table, *values, row_id=None):
        row_id = self.last_ids[table] + 1 if row_id is None else row_id
        self.last_ids[table] = max(self.last_ids[table], row_id)
        self.rows[table][row_id] = to_records(table, [(row_id, *values)])[0]
        return row_id

    def lots(self, product_id):
        return [lot for lot in self.stock.values() if lot.product_id == product_id]

    def current_lot(self, product_id):
        active_lots = [lot for lot in self.lots(product_id) if lot.status == "activo"]
        active_lots.sort(key=lambda lot: (lot.updated_at or datetime.min, lot.lot_id))
        return active_lots[-1] if active_lots else None

    def alert(self, table, lot, event_time):
        product = self.products.get(lot.product_id)
        message = product and (
            f'Alerta: El producto "{product.name}" tiene bajo inventario. '
            f"Stock actual: {lot.quantity}"
        )
        self.insert(table, lot.product_id, message, event_time)

    def set_lot(self, lot, quantity, event_time, stamp=False):
        lot.quantity = quantity
        if stamp:
            lot.updated_at = max(lot.updated_at or event_time, event_time)
        if quantity < 10:
            self.alert(tables.UPDATE_ALERTS, lot, event_time)
        if product := self.products.get(lot.product_id):
            quantities = [
                row.quantity
                for row in self.lots(lot.product_id)
                if row.status == "activo"
            ]
            product.status = (
                "inactivo" if quantities and sum(quantities) <= 0 else "activo"
            )

    def take(self, product_id, quantity, event_time):
        lot = self.current_lot(product_id)
        has_enough_stock = (lot.quantity if lot else 0) >= quantity
        if has_enough_stock and lot:
            self.set_lot(lot, lot.quantity - quantity, event_time, stamp=True)
        movement = (-quantity, "venta") if has_enough_stock else (0, "ajuste")
        self.insert(tables.MOVEMENTS, product_id, *movement, event_time)

    def import_line(self, line):
        try:
            defaults = {"name": None, "description": None, "status": "activo"}
            fields = defaults | json.loads(line.payload)
            registered_at = line.received_at
            if "registered_at" in fields:
                registered_at = fields["registered_at"] and datetime.fromisoformat(
                    fields["registered_at"]
                )
            price = re.fullmatch(r"-?\d{1,8}(\.\d\d?)?", str(fields["price"]))[0]
        except (TypeError, ValueError, KeyError):
            return
        row = Row(**fields | {"price": Decimal(price)})
        if _is_valid_product(row):
            self.insert(
                tables.PRODUCTS,
                row.name,
                row.description,
                row.price,
                row.status,
                registered_at,
            )

    def add_product(self, row):
        if _is_valid_product(row) and row.quantity is not None:
            event_time = row.requested_at
            product_id = self.insert(
                tables.PRODUCTS,
                row.name,
                row.description,
                row.price,
                row.status,
                event_time,
            )
            self.insert(tables.STOCK, product_id, row.quantity, event_time, row.status)

    def edit(self, row):
        if _is_valid_product(row) and row.product_id in self.products:
            for column in ("name", "description", "price", "status"):
                setattr(self.products[row.product_id], column, getattr(row, column))

    def update(self, row):
        matching_lots = [lot for lot in self.stock.values() if lot.lot_id == row.lot_id]
        for lot in self.lots(row.product_id) if row.lot_id is None else matching_lots:
            if row.quantity is not None:
                self.set_lot(lot, row.quantity, row.changed_at)

    def is_new_sale(self, row):
        has_required_fields = None not in (row.product_id, row.quantity, row.total)
        is_new = row.sale_id not in self.rows[tables.SALES]
        return has_required_fields and row.payment_method in _PAYMENT_METHODS and is_new

    def sell(self, row, event_time):
        if self.is_new_sale(row) and row.product_id in self.products:
            values = (
                row.product_id,
                row.quantity,
                row.total,
                row.sold_at,
                row.payment_method,
            )
            self.insert(tables.SALES, *values, row_id=row.sale_id)
            self.take(row.product_id, row.quantity, event_time)

    def request(self, row, mode=Mode.INTENDED):
        product = self.products.get(row.product_id)
        quantity = row.quantity
        event_time = row.requested_at
        if (
            product is None
            or quantity is None
            or row.payment_method not in _PAYMENT_METHODS
        ):
            return
        if abs(total := product.price * quantity) >= 10**8:
            return
        candidate_lots = [self.current_lot(row.product_id)]
        if mode == Mode.LITERAL:
            candidate_lots = self.lots(row.product_id)
        if len(candidate_lots) > 1 or any(
            lot is None or lot.quantity < quantity for lot in candidate_lots
        ):
            return
        if mode == Mode.LITERAL and candidate_lots:
            self.set_lot(
                candidate_lots[0], candidate_lots[0].quantity - quantity, event_time
            )
        self.last_ids[tables.SALES] = max(self.last_ids[tables.SALES], 10**18)
        self.insert(
            tables.SALES,
            row.product_id,
            quantity,
            total,
            event_time,
            row.payment_method,
        )
        self.take(row.product_id, quantity, event_time)
        if mode == Mode.LITERAL:
            self.insert(
                tables.MOVEMENTS, row.product_id, -quantity, "venta", event_time
            )

    def start_day(self, day):
        midnight = datetime.combine(day, time())
        active_ids = {
            key for key, row in self.products.items() if row.status == "activo"
        }
        active_lots = [
            lot for _, lot in sorted(self.stock.items()) if lot.status == "activo"
        ]
        low_stock_lots = [
            lot
            for lot in active_lots
            if lot.product_id in active_ids and lot.quantity < 10
        ]
        for lot in low_stock_lots:
            self.alert(tables.SCAN_ALERTS, lot, midnight)
        self.runs.append((day, "scan", len(low_stock_lots), 0, 0, None))
        if day.isoweekday() == 7:
            self._report_week(day)
        if day.day == 1:
            self._purge(day, active_ids)

    def _report_week(self, sunday):
        week_start = sunday - timedelta(13)
        week_end = sunday - timedelta(7)
        dated_sales = [row for row in self.rows[tables.SALES].values() if row.sold_at]
        week_sales = [
            row for row in dated_sales if week_start <= row.sold_at.date() <= week_end
        ]
        revenue = sum(row.total for row in week_sales) if week_sales else None
        if week_sales:
            self.weeks.append(
                (
                    week_start,
                    week_end,
                    revenue,
                    sum(row.quantity for row in week_sales),
                    len(week_sales),
                )
            )
        self.runs.append((sunday, "weekly", min(len(week_sales), 1), 0, 0, revenue))

    def _purge(self, day, active_ids):
        history_tables = (tables.SALES, tables.MOVEMENTS, tables.SCAN_ALERTS)
        ref_counts = Counter(
            row.product_id
            for table in history_tables
            for row in self.rows[table].values()
        )
        inactive_ids = [
            key for key, row in self.products.items() if row.status == "inactivo"
        ]
        purged_product_ids = [key for key in inactive_ids if not ref_counts[key]]
        purged_lot_ids = [
            key for key, lot in self.stock.items() if lot.product_id not in active_ids
        ]
        for key in purged_product_ids:
            del self.products[key]
        for key in purged_lot_ids:
            del self.stock[key]
        self.runs.append(
            (day, "purge", 0, len(purged_product_ids), len(purged_lot_ids), None)
        )

    def replay(self, dataset, first_day, last_day):
        handlers = {
            tables.PRODUCT_IMPORTS: self.import_line,
            tables.PRODUCT_REQUESTS: self.add_product,
            tables.PRODUCT_EDITS: self.edit,
            tables.STOCK_UPDATES: self.update,
            tables.INCOMING_SALES: lambda row: self.sell(row, row.received_at),
            tables.SALE_REQUESTS: self.request,
        }
        days = [
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ]
        events = [(datetime.combine(day, time()), self.start_day, day) for day in days]
        for feed, handler in handlers.items():
            events += [
                (vars(row)[feed.time], handler, row) for row in distinct(dataset, feed)
            ]
        incoming_sales = distinct(dataset, tables.INCOMING_SALES)
        direct_sale_ids = [
            row.sale_id for row in incoming_sales if self.is_new_sale(row)
        ]
        self.last_ids[tables.SALES] = max(
            [self.last_ids[tables.SALES], *direct_sale_ids]
        )
        for _, handler, payload in sorted(events, key=lambda event: event[0]):
            handler(payload)
