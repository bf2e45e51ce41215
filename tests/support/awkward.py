"""Generate a small synthetic dataset with a high rate of edge cases.

It covers a skewed product key, ties, nulls, unknown ids, ids beyond 32 bits, invalid enum values,
extreme numeric values, malformed catalogue lines and duplicate rows.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

_NAMES = ["Taza añil", "TAZA  ANIL ", "Taza añi", "Tazón", "Ñu", "nu"]
_NAMES += ['Caja "12\\" 🎁', "", " ", "é" * 255]
_STATUSES = ["activo"] * 9 + ["inactivo"] * 4 + [None, "ACTIVO", "activo "]
_PAYMENT_METHODS = ["efectivo", "tarjeta", "transferencia"] * 6 + ["Tarjeta", "all", ""]
_PRICES = [
    "0.00",
    "0.01",
    "2.50",
    "2.50",
    "10.00",
    "10.00",
    "19.99",
    "-3.00",
    "99999999.99",
]
_TOTALS = [
    "0.00",
    "2.50",
    "9.00",
    "10.00",
    "10.00",
    "20.00",
    "25.05",
    "-10.01",
    "99999999.99",
]
_QUANTITIES = [1, 1, 1, 2, 2, 3, 5, 7] * 4 + [0, -1, -2, -6, 12, 40, 2**31 - 1]
_STOCK_LEVELS = [-3, 0, 0, 1, 4, 9, 10, 11, 25, 60, 200]
_OFFSET_SECONDS = [0, 0, 0, 1, 60, 61, 3600, 3601, 7200, 43_200, 86_399]
_LARGE_ID_OFFSET = 2**40


def generate_edge_case_dataset(seed):
    """Return rows for all twelve tables, keyed by table name."""
    return _DatasetBuilder(Random(seed)).tables()


class _DatasetBuilder:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice
        self.product_ids = [0, *range(2, 38), _LARGE_ID_OFFSET]
        self.lot_ids = [*range(60), _LARGE_ID_OFFSET]

    def tables(self):
        rows_by_table = {
            "products": [self.product(product_id) for product_id in self.product_ids],
            "stock": [self.lot(lot_id) for lot_id in self.lot_ids],
            "product_sales": [
                self.sale(sale_id, self.past()) for sale_id in range(0, 1800, 2)
            ],
            "stock_movements": [
                self.movement(row_id)
                for row_id in range(_LARGE_ID_OFFSET, _LARGE_ID_OFFSET + 200)
            ],
            "scan_alerts": [
                self.alert(row_id, self.maybe(self.sold())) for row_id in range(150)
            ],
            "update_alerts": [self.alert(row_id, self.named()) for row_id in range(80)],
            "incoming_sales": self.incoming_sales(),
            "sale_requests": self.feed(self.request, 400),
            "stock_updates": self.feed(self.update, 300),
            "product_edits": self.feed(self.edit, 120),
            "product_requests": self.feed(self.new_product, 40),
            "product_imports": [
                (line_id, self.line(), self.arrival()) for line_id in range(60)
            ],
        }
        for rows in rows_by_table.values():
            self.random.shuffle(rows)
        return rows_by_table

    def maybe(self, value, null_rate=0.06):
        return None if self.random.random() < null_rate else value

    def sold(self):
        """Pick a product id for a stored row: 0 about a third of the time, never the last few."""
        return self.pick([0] * 13 + self.product_ids[:25] + [999])

    def named(self):
        """Pick a product id for a feed row; the product may be unknown or not yet created."""
        return self.pick(
            [0] * 22
            + self.product_ids
            + [999, *range(_LARGE_ID_OFFSET + 1, _LARGE_ID_OFFSET + 9)]
        )

    def past(self):
        days = self.pick(
            [self.random.randrange(n) for n in (4, 30, 200, 500)] + [183, 184]
        )
        return self.maybe(
            datetime(2024, 12, 1) - timedelta(days, -self.pick(_OFFSET_SECONDS))
        )

    def arrival(self):
        days = self.pick([self.random.randrange(-2, 95), self.random.randrange(3), 31])
        return datetime(2024, 12, 1) + timedelta(days, self.pick(_OFFSET_SECONDS))

    def product(self, product_id):
        if product_id == 0:
            return (0, "Taza añil", None, Decimal("10.00"), "activo", None)
        name = self.pick([*_NAMES, *_NAMES, "x" * 256])
        price = Decimal(self.pick(_PRICES))
        return (
            product_id,
            name,
            self.maybe("a\nb", 0.5),
            price,
            self.pick(_STATUSES),
            self.past(),
        )

    def lot(self, lot_id):
        if lot_id == 0:
            return (0, 0, 150, None, "activo")
        product_id = self.pick([*self.product_ids[1:], 999])
        return (
            lot_id,
            product_id,
            self.pick(_STOCK_LEVELS),
            self.past(),
            self.pick(_STATUSES),
        )

    def sale(self, sale_id, at):
        total = Decimal(self.pick(_TOTALS))
        return (
            sale_id,
            self.sold(),
            self.pick(_QUANTITIES),
            total,
            at,
            self.pick(_PAYMENT_METHODS),
        )

    def movement(self, movement_id):
        movement_type = self.pick(["venta", "venta", "compra", "ajuste", "Compra"])
        return (
            movement_id,
            self.sold(),
            self.pick([-1, -1, -2, 0, 5, 20]),
            movement_type,
            self.past(),
        )

    def alert(self, alert_id, product_id):
        message = self.pick(["Quedan 3", "Quedan 3", None, "m" * 256])
        return (alert_id, product_id, message, self.past())

    def quantity(self, product_id):
        return self.maybe(
            self.pick(_QUANTITIES + ([] if product_id == 0 else [-(2**31)]))
        )

    def incoming_sales(self):
        rows_by_key = {}
        for _ in range(400):
            sale_id = self.random.randrange(1780, 2300)
            product_id = self.maybe(self.named())
            received_at = self.arrival() + timedelta(
                microseconds=self.pick([0, 0, 1, 999_999])
            )
            delay = timedelta(self.pick([0, 0, 1, 9, 40, -1]))
            sold_at = received_at.replace(microsecond=0) - delay
            rows_by_key[sale_id, received_at] = (
                sale_id,
                product_id,
                self.quantity(product_id),
                self.maybe(Decimal(self.pick(_TOTALS))),
                self.maybe(sold_at),
                self.maybe(self.pick(_PAYMENT_METHODS)),
                received_at,
            )
        return self.with_repeats(list(rows_by_key.values()))

    def request(self, request_id):
        product_id = self.maybe(self.named())
        payment_method = self.maybe(self.pick(_PAYMENT_METHODS))
        return (
            request_id,
            product_id,
            self.quantity(product_id),
            payment_method,
            self.arrival(),
        )

    def update(self, update_id):
        lot_ids = (
            [0] * 20
            + self.lot_ids
            + [777, *range(_LARGE_ID_OFFSET + 1, _LARGE_ID_OFFSET + 9)]
        )
        lot_id = self.maybe(self.pick(lot_ids), 0.35)
        product_id = self.maybe(self.named(), 0.3)
        return (
            update_id,
            lot_id,
            product_id,
            self.maybe(self.pick(_STOCK_LEVELS)),
            self.arrival(),
        )

    def fields(self):
        name = self.maybe(self.pick([*_NAMES, *_NAMES[:1] * 9, "x" * 256]))
        price = Decimal(self.pick([*_PRICES, "100000000.00", "-100000000.00"]))
        return name, self.maybe("nuevo", 0.4), self.maybe(price)

    def edit(self, edit_id):
        product_id = self.maybe(self.named())
        return (
            edit_id,
            product_id,
            *self.fields(),
            self.pick(_STATUSES),
            self.arrival(),
        )

    def new_product(self, request_id):
        quantity = self.maybe(self.pick(_STOCK_LEVELS))
        return (
            request_id,
            *self.fields(),
            quantity,
            self.pick(_STATUSES),
            self.arrival(),
        )

    def line(self):
        name, description, price = self.fields()
        timestamps = ["2024-09-08 00:30:00"] * 4 + [
            None,
            "2024-02-30 10:00:00",
            "2024-9-8 0:30:00",
        ]
        record = {
            "name": name,
            "description": description,
            "price": self.pick([str(price)] * 6 + [7, "3.999", "12,50", "1.5\n"]),
            "status": self.pick(_STATUSES),
            "registered_at": self.pick(timestamps),
            "Name": "ignored",
        }
        text = json.dumps(
            {key: value for key, value in record.items() if self.maybe(key, 0.15)}
        )
        return self.pick(
            [text] * 20 + [text[:-3], text + " x", f"[{text}]", "null", "", None]
        )

    def feed(self, make_row, num_rows):
        return self.with_repeats([make_row(row_id) for row_id in range(num_rows)])

    def with_repeats(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 8)
