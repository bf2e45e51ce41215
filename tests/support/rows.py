"""Helpers for building test tables from Python rows and comparing results."""

import math
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lotkeeper.tables import FEEDS, STORED

NOON = datetime(2024, 11, 18, 12)
LATER = datetime(2024, 12, 2, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def product(product_id, name="Taza", price="10.00", status="activo"):
    return (product_id, name, None, Decimal(price), status, NOON)


def lot(lot_id, product_id, quantity, updated_at=NOON, status="activo"):
    return (lot_id, product_id, quantity, updated_at, status)


def sale(
    sale_id, product_id, quantity=1, total="10.00", at=NOON, payment_method="efectivo"
):
    return (sale_id, product_id, quantity, Decimal(total), at, payment_method)


def incoming_sale(
    sale_id, product_id, quantity=1, total="10.00", at=LATER, received_at=None
):
    return (*sale(sale_id, product_id, quantity, total, at), received_at or at)


def request(request_id, product_id, quantity, at=LATER):
    return (request_id, product_id, quantity, "efectivo", at)


def update(update_id, quantity, lot_id=None, product_id=None, at=LATER):
    return (update_id, lot_id, product_id, quantity, at)


def edit(edit_id, product_id, name="Taza", price="10.00", status="activo", at=LATER):
    return (edit_id, product_id, name, None, Decimal(price), status, at)


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def create_df(spark, table, *rows):
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_export(export_dir, rows_by_table):
    """Write all twelve tables as Parquet (empty if no rows are given) and return the directory."""
    for table in (*STORED, *FEEDS):
        arrow_table = to_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, export_dir / f"{table.name}.parquet")
    return str(export_dir)


def run_duckdb_sql(sql, export_dir):
    """Run a DuckDB query on an export and return its schema (as Spark ``dtypes``) and rows."""
    with duckdb.connect() as conn:
        for table in (*STORED, *FEEDS):
            conn.read_parquet(f"{export_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def sort_rows(rows):
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row):
        return [
            (cell is not None, round(cell, 6) if type(cell) is float else cell)
            for cell in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
