"""Queries that load the stored tables and check tables and feeds against their constraints."""

from pyspark.sql import DataFrame, SparkSession

from lotkeeper import tables
from lotkeeper.jobs import load
from lotkeeper.operators import integrity
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.plans.shared import (
    PAYMENT_IS_VALID,
    STATUS_IS_VALID,
    create_scratch_warehouse,
)
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import INCOMING_SALES, PRODUCTS, SALES, TYPED_FEEDS

_PRODUCT_CHILD_TABLES = [
    table
    for table in (*tables.STORED, *TYPED_FEEDS)
    if "product_id" in table.columns and table is not PRODUCTS
]
_FEEDS_WITH_OWN_IDS = [feed for feed in TYPED_FEEDS if feed is not INCOMING_SALES]


def load_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six stored tables as one validated snapshot and return per-table load statistics."""
    return load.load_inventory(create_scratch_warehouse(spark, folder), folder)


_PRODUCT_IS_LOADED = f"""(product_id IS NULL OR product_id IN (
    SELECT product_id FROM products WHERE length(name) <= 255 AND {STATUS_IS_VALID}))"""
_LOAD_CONDITIONS = {
    PRODUCTS: _PRODUCT_IS_LOADED,
    tables.STOCK: f"{_PRODUCT_IS_LOADED} AND {STATUS_IS_VALID}",
    SALES: f"{_PRODUCT_IS_LOADED} AND {PAYMENT_IS_VALID}",
    tables.MOVEMENTS: f"{_PRODUCT_IS_LOADED} AND movement_type IN ('venta', 'compra', 'ajuste')",
    tables.SCAN_ALERTS: f"{_PRODUCT_IS_LOADED} AND coalesce(length(message), 0) <= 255",
    tables.UPDATE_ALERTS: "coalesce(length(message), 0) <= 255",
}

LOAD_INVENTORY_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, count(*) FILTER (loaded) AS rows_loaded,
    count(*) FILTER (NOT loaded) AS rows_rejected,
    count(DISTINCT product_id) FILTER (loaded) AS product_count,
    min({table.time}) FILTER (loaded) AS first_at, max({table.time}) FILTER (loaded) AS last_at
FROM (SELECT *, {condition} AS loaded FROM {table.name})"""
    for table, condition in _LOAD_CONDITIONS.items()
)


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Split the typed feeds into valid and rejected rows and return one row per rule violation."""
    feeds = {feed: read_table(spark, folder, feed) for feed in TYPED_FEEDS}
    return load.validate_and_split_feeds(create_scratch_warehouse(spark, folder), feeds)


_FEED_CELLS = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS table_name, {feed.id} AS row_id, '{column}' AS column_name,
        {column}::VARCHAR AS cell, {"lot_id" if "lot_id" in feed.columns else "NULL"} AS lot_id
    FROM {feed.name}""" for feed in TYPED_FEEDS for column in feed.columns)

CHECK_DOMAINS_SQL = f"""
SELECT DISTINCT table_name, row_id, column_name,
    CASE WHEN cell IS NULL THEN
            CASE WHEN column_name IN ('name', 'price', 'quantity', 'total', 'payment_method')
                OR (column_name = 'product_id' AND lot_id IS NULL) THEN 'missing' END
        WHEN column_name = 'name' AND length(cell) > 255 THEN 'too_long'
        WHEN column_name = 'price' AND abs(try_cast(cell AS DECIMAL(12, 2))) >= 100000000
            THEN 'out_of_range'
        WHEN column_name = 'status' AND cell NOT IN ('activo', 'inactivo') THEN 'bad_token'
        WHEN column_name = 'payment_method' AND cell NOT IN ('efectivo', 'tarjeta', 'transferencia')
            THEN 'bad_token' END AS rule
FROM ({_FEED_CELLS}) WHERE rule IS NOT NULL
"""


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys within each feed, or across stored and incoming sales."""
    stored_sales, incoming_sales = read_tables(spark, folder, SALES, INCOMING_SALES)
    datasets = {
        feed.name: read_table(spark, folder, feed) for feed in _FEEDS_WITH_OWN_IDS
    }
    datasets["all_sales"] = union_by_name(
        stored_sales, incoming_sales.drop("received_at")
    )
    return integrity.find_duplicate_keys(datasets)


_PRIMARY_KEY_SOURCES = {
    feed.name: (feed.id, feed.name) for feed in _FEEDS_WITH_OWN_IDS
} | {
    "all_sales": (
        "sale_id",
        "(FROM product_sales UNION ALL SELECT * EXCLUDE (received_at) FROM incoming_sales)",
    )
}

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, {key} AS row_id, sum(copies)::BIGINT AS row_count,
    count(*) AS version_count
FROM (SELECT *, count(*) AS copies FROM {source} GROUP BY ALL)
GROUP BY {key} HAVING sum(copies) > 1"""
    for name, (key, source) in _PRIMARY_KEY_SOURCES.items()
)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find product ids that are referenced by a table or feed but missing from the catalog."""
    child_tables = {
        table: read_table(spark, folder, table) for table in _PRODUCT_CHILD_TABLES
    }
    return integrity.find_missing_products(
        child_tables, read_table(spark, folder, PRODUCTS)
    )


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, product_id, count(*) AS row_count,
    min({table.id}) AS first_row_id
FROM {table.name} ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id""" for table in _PRODUCT_CHILD_TABLES)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, redelivered and invalid records per typed feed and day."""
    return integrity.feed_health(
        {feed: read_table(spark, folder, feed) for feed in TYPED_FEEDS}
    )


_FIRST_SEEN = " UNION ALL ".join(f"""
    SELECT '{feed.name}' AS table_name, {feed.id} AS row_id, min({feed.time})::DATE AS arrival_date,
        count(*) - 1 AS repeats
    FROM {feed.name} GROUP BY {feed.id}""" for feed in TYPED_FEEDS)

FEED_HEALTH_SQL = f"""
SELECT table_name AS feed, arrival_date, count(*) AS new_ids, sum(repeats)::BIGINT AS redeliveries,
    count(invalid) AS invalid_ids
FROM ({_FIRST_SEEN})
LEFT JOIN (SELECT DISTINCT table_name, row_id, true AS invalid FROM ({CHECK_DOMAINS_SQL}))
    USING (table_name, row_id)
GROUP BY ALL
"""
