"""Schemas and constraints for the stored tables, input feeds and job output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
MONEY_WIDE = "decimal(30,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints.

    Attributes:
        columns: The source schema of the export or feed, as column name to SQL type.
        extras: Columns that the warehouse adds or widens, such as lineage columns.
        required: Non-nullable columns.
        time: The event-time column.
        by_month: Whether the table is partitioned by the month of ``time``.
        needs_product: Whether a non-null ``product_id`` must exist in the product catalog.
        key_size: The number of leading columns that form the primary key.
    """

    name: str
    columns: Mapping[str, str]
    extras: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    time: str | None = None
    by_month: bool = False
    needs_product: bool = False
    key_size: int = 1

    @property
    def id(self) -> str:
        """The name of the id column, which is always the first column."""
        return next(iter(self.columns))

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return list(self.columns)[: self.key_size]

    @property
    def stored_columns(self) -> dict[str, str]:
        """The schema stored in the warehouse, as column name to SQL type."""
        return {**self.columns, **self.extras}

    @property
    def quarantine(self) -> Table:
        """The table for rejected rows, with the same schema plus a ``reason`` column."""
        return Table(
            f"{self.name}_quarantine", {**self.stored_columns, "reason": "string"}
        )


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(", "))


# Stored tables. Returns can overflow a 32-bit balance, so the warehouse widens balances to bigint.

PRODUCTS = Table(
    "products",
    _parse_ddl(
        f"product_id bigint, name string, description string, price {MONEY}, status string, "
        f"registered_at {TIME}"
    ),
    extras=_parse_ddl(f"edited_at {TIME}, last_edit_id bigint, edits_applied bigint"),
    required=("product_id", "name", "price"),
    time="registered_at",
)
STOCK = Table(
    "stock",
    _parse_ddl(
        f"lot_id bigint, product_id bigint, quantity int, updated_at {TIME}, status string"
    ),
    extras=_parse_ddl("quantity bigint"),
    required=("lot_id", "product_id", "quantity"),
    time="updated_at",
    needs_product=True,
)
SALES = Table(
    "product_sales",
    _parse_ddl(
        f"sale_id bigint, product_id bigint, quantity int, total {MONEY}, sold_at {TIME}, "
        "payment_method string"
    ),
    extras=_parse_ddl("request_id bigint, covered_again boolean"),
    required=("sale_id", "product_id", "quantity", "total", "payment_method"),
    time="sold_at",
    by_month=True,
    needs_product=True,
)
MOVEMENTS = Table(
    "stock_movements",
    _parse_ddl(
        "movement_id bigint, product_id bigint, quantity_change int, movement_type string, "
        f"moved_at {TIME}"
    ),
    extras=_parse_ddl("quantity_change bigint, sale_id bigint"),
    required=("movement_id", "product_id", "quantity_change", "movement_type"),
    time="moved_at",
    needs_product=True,
)
_ALERT_COLUMNS = _parse_ddl(
    f"alert_id bigint, product_id bigint, message string, alerted_at {TIME}"
)
SCAN_ALERTS = Table(
    "scan_alerts",
    _ALERT_COLUMNS,
    extras=_parse_ddl("lot_id bigint"),
    required=("alert_id",),
    time="alerted_at",
    needs_product=True,
)
UPDATE_ALERTS = Table(
    "update_alerts",
    _ALERT_COLUMNS,
    extras=_parse_ddl("cause string, source_id bigint, lot_id bigint"),
    required=("alert_id", "product_id"),
    time="alerted_at",
)
STORED = (PRODUCTS, STOCK, SALES, MOVEMENTS, SCAN_ALERTS, UPDATE_ALERTS)

# Change feeds. Rows are unvalidated and may be delivered more than once.

INCOMING_SALES = Table(
    "incoming_sales",
    {**SALES.columns, "received_at": TIME},
    required=("product_id", "quantity", "total", "payment_method"),
    time="received_at",
)
SALE_REQUESTS = Table(
    "sale_requests",
    _parse_ddl(
        "request_id bigint, product_id bigint, quantity int, payment_method string, "
        f"requested_at {TIME}"
    ),
    required=("product_id", "quantity", "payment_method"),
    time="requested_at",
)
STOCK_UPDATES = Table(
    "stock_updates",
    _parse_ddl(
        f"update_id bigint, lot_id bigint, product_id bigint, quantity int, changed_at {TIME}"
    ),
    required=("product_id", "quantity"),
    time="changed_at",
)
PRODUCT_EDITS = Table(
    "product_edits",
    _parse_ddl(
        "edit_id bigint, product_id bigint, name string, description string, "
        f"price decimal(12,2), status string, edited_at {TIME}"
    ),
    required=("product_id", "name", "price"),
    time="edited_at",
)
PRODUCT_REQUESTS = Table(
    "product_requests",
    _parse_ddl(
        "request_id bigint, name string, description string, price decimal(12,2), "
        f"quantity int, status string, requested_at {TIME}"
    ),
    required=("name", "price", "quantity"),
    time="requested_at",
)
PRODUCT_IMPORTS = Table(
    "product_imports",
    _parse_ddl(f"line_id bigint, payload string, received_at {TIME}"),
    time="received_at",
)
TYPED_FEEDS = (
    INCOMING_SALES,
    SALE_REQUESTS,
    STOCK_UPDATES,
    PRODUCT_EDITS,
    PRODUCT_REQUESTS,
)
FEEDS = (*TYPED_FEEDS, PRODUCT_IMPORTS)

# Receipt tables. Together with its quarantine table, each holds one row per processed feed row.
# Jobs use them to stay idempotent across reruns, retried batches and redelivered rows.

SALE_RECEIPTS = Table(
    "sale_receipts",
    INCOMING_SALES.columns,
    extras=_parse_ddl(
        f"outcome string, lot_id bigint, covered boolean, balance_after bigint, applied_at {TIME}"
    ),
)
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    SALE_REQUESTS.columns,
    extras=_parse_ddl(
        f"outcome string, message string, total {MONEY}, lot_id bigint, lot_active boolean, "
        "decrements int, balance_after bigint, lot_balance bigint"
    ),
)
UPDATE_RECEIPTS = Table("update_receipts", STOCK_UPDATES.columns)
EDIT_RECEIPTS = Table("edit_receipts", PRODUCT_EDITS.columns)
PRODUCT_RECEIPTS = Table(
    "product_receipts",
    PRODUCT_REQUESTS.columns,
    extras=_parse_ddl("outcome string, product_id bigint, lot_id bigint"),
)
IMPORT_RECEIPTS = Table(
    "import_receipts",
    PRODUCT_IMPORTS.columns,
    extras={"outcome": "string", **PRODUCTS.columns},
)
RECEIPTS = {
    INCOMING_SALES: SALE_RECEIPTS,
    SALE_REQUESTS: REQUEST_OUTCOMES,
    STOCK_UPDATES: UPDATE_RECEIPTS,
    PRODUCT_EDITS: EDIT_RECEIPTS,
    PRODUCT_REQUESTS: PRODUCT_RECEIPTS,
    PRODUCT_IMPORTS: IMPORT_RECEIPTS,
}
# Secondary consumers of a feed have their own receipts, so no job skips rows because of another.
INGEST_RECEIPTS = Table(
    "ingest_receipts", INCOMING_SALES.columns, extras={"outcome": "string"}
)
CORRECTION_RECEIPTS = Table("correction_receipts", INCOMING_SALES.columns)
BURST_RECEIPTS = Table("burst_receipts", STOCK_UPDATES.columns)
RESTOCK_RECEIPTS = Table(
    "restock_receipts", STOCK_UPDATES.columns, extras={"opens": "boolean"}
)
CHECKED_FEEDS = {
    feed: Table(f"checked_{feed.name}", feed.columns) for feed in TYPED_FEEDS
}

# Log and audit tables.

LOT_CHANGES = Table(
    "lot_changes",
    _parse_ddl(
        "cause string, source_id bigint, step int, lot_id bigint, product_id bigint, "
        f"quantity bigint, status string, changed_at {TIME}, stamped_at {TIME}"
    ),
    key_size=4,
)
SALE_LOT_FEED = Table("sale_lot_feed", LOT_CHANGES.columns, key_size=4)
UPDATE_EFFECTS = Table(
    "update_effects",
    _parse_ddl(
        "update_id bigint, lot_id bigint, product_id bigint, old_quantity bigint, quantity int, "
        "message string, active_total bigint, status string"
    ),
    key_size=2,
)
SALE_CORRECTIONS = Table(
    "sale_corrections",
    _parse_ddl(
        f"sale_id bigint, received_at {TIME}, action string, product_id bigint, quantity int, "
        f"total {MONEY}, payment_method string, sold_at {TIME}, old_product_id bigint, "
        f"old_quantity int, old_total {MONEY}, old_payment_method string"
    ),
    extras=SALES.extras,
    key_size=2,
)
PRODUCT_MERGES = Table(
    "product_merges",
    _parse_ddl(f"product_id bigint, survivor_id bigint, merged_at {TIME}"),
)
ARCHIVES = {table: replace(table, name=f"archived_{table.name}") for table in STORED}
PURGE_AUDIT = Table(
    "purge_audit",
    _parse_ddl(
        f"run_date date, mode string, product_id bigint, last_sold_at {TIME}, blocked boolean, "
        "deleted boolean, lots_removed bigint"
    ),
    key_size=3,
)
JOB_RUNS = Table(
    "job_runs",
    _parse_ddl(
        "run_date date, job string, rows_added bigint, products_deleted bigint, "
        f"lots_deleted bigint, revenue {MONEY_SUM}"
    ),
    key_size=2,
)
JOURNAL = Table(
    "journal",
    _parse_ddl(
        f"feed string, row_id bigint, at {TIME}, turn int, product_id bigint, lot_id bigint, "
        f"quantity int, total {MONEY}, payment_method string, name string, description string, "
        f"price decimal(12,2), status string, stated_at {TIME}"
    ),
    key_size=2,
)
REPLAY_OUTCOMES = Table(
    "replay_outcomes",
    _parse_ddl(
        f"feed string, row_id bigint, at {TIME}, turn int, product_id bigint, quantity int, "
        f"total {MONEY}, payment_method string, stated_at {TIME}, outcome string, "
        "covered boolean, reason string"
    ),
    key_size=2,
)
REPLAY_REMOVALS = Table(
    "replay_removals",
    _parse_ddl(
        "run_date date, product_id bigint, products_deleted bigint, lots_deleted bigint"
    ),
    key_size=3,
)

# Reports.

FIGURES = _parse_ddl(f"revenue {MONEY_SUM}, units_sold bigint, sale_count bigint")
_WEEK_COLUMNS = {"week_start": "date", "week_end": "date", **FIGURES}
WEEKLY_REPORTS = Table("weekly_reports", {"report_id": "bigint", **_WEEK_COLUMNS})
LITERAL_WEEKLY_REPORTS = Table("literal_weekly_reports", WEEKLY_REPORTS.columns)
WEEKLY_TOTALS = Table("weekly_totals", _WEEK_COLUMNS)
WEEKLY_INTAKE = Table("weekly_intake", _WEEK_COLUMNS)
LIVE_WEEKS = Table("live_weeks", _WEEK_COLUMNS)
LIVE_LITERAL_WEEKS = Table("live_literal_weeks", _WEEK_COLUMNS)
PRODUCT_TOTALS = Table("product_totals", {"product_id": "bigint", **FIGURES})
LIVE_SALES_REPORT = Table(
    "live_sales_report",
    _parse_ddl(
        f"product_id bigint, name string, units_sold bigint, revenue {MONEY_SUM}, "
        f"last_sold_at {TIME}"
    ),
)
SALES_DETAIL = Table(
    "sales_detail",
    _parse_ddl(
        f"sale_id bigint, name string, units_sold int, revenue {MONEY}, sale_date date, "
        "payment_method string, sale_count int"
    ),
    extras=_parse_ddl("product_id bigint"),
)
PRICED_SALES = Table(
    "priced_sales",
    _parse_ddl(
        f"sale_id bigint, request_id bigint, product_id bigint, quantity int, total {MONEY}, "
        f"sold_at {TIME}, payment_method string"
    ),
)
PRODUCT_VERSIONS = Table(
    "product_versions",
    _parse_ddl(
        f"product_id bigint, version bigint, edit_id bigint, name string, price {MONEY}, "
        f"status string, valid_from {TIME}, valid_to {TIME}"
    ),
    key_size=2,
)
AVAILABILITY = Table(
    "availability",
    _parse_ddl(
        "product_id bigint, status string, active_total bigint, status_changes bigint"
    ),
)
SOLD_AVAILABILITY = Table(
    "sold_availability",
    _parse_ddl("product_id bigint, active_total bigint, status string"),
)
ALERT_BURSTS = Table(
    "alert_bursts",
    _parse_ddl(
        f"product_id bigint, first_at {TIME}, last_at {TIME}, alert_count bigint, "
        "lowest_quantity int"
    ),
    key_size=2,
)

# All tables that a warehouse can contain.

_WRITTEN = (
    *STORED,
    *RECEIPTS.values(),
    *(INGEST_RECEIPTS, CORRECTION_RECEIPTS, BURST_RECEIPTS, RESTOCK_RECEIPTS),
    *CHECKED_FEEDS.values(),
    *ARCHIVES.values(),
    *(LOT_CHANGES, SALE_LOT_FEED, UPDATE_EFFECTS, SALE_CORRECTIONS, PRODUCT_MERGES),
    *(PURGE_AUDIT, JOB_RUNS),
    *(JOURNAL, REPLAY_OUTCOMES, REPLAY_REMOVALS),
    *(
        WEEKLY_REPORTS,
        LITERAL_WEEKLY_REPORTS,
        WEEKLY_TOTALS,
        WEEKLY_INTAKE,
        PRODUCT_TOTALS,
    ),
    *(
        LIVE_WEEKS,
        LIVE_LITERAL_WEEKS,
        LIVE_SALES_REPORT,
        AVAILABILITY,
        SOLD_AVAILABILITY,
    ),
    *(SALES_DETAIL, PRICED_SALES, PRODUCT_VERSIONS, ALERT_BURSTS),
)
KEPT = (*_WRITTEN, *(table.quarantine for table in _WRITTEN))
