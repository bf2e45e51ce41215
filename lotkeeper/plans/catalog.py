"""Queries that add, update and list products in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lotkeeper import tables
from lotkeeper.analytics import names, records
from lotkeeper.functions.domains import is_valid
from lotkeeper.jobs import catalog as jobs
from lotkeeper.jobs.reports import look_up_product
from lotkeeper.jobs.sales import apply_sales, keep_ids_free, process_sales
from lotkeeper.jobs.stock import set_stock
from lotkeeper.operators import catalog
from lotkeeper.plans.shared import (
    ACTIVE_TOTALS_CTE,
    PRODUCT_IS_VALID,
    STATUS_IS_VALID,
    VALID_EDITS_CTE,
    create_scratch_warehouse,
)
from lotkeeper.sources.exports import read_table, read_tables
from lotkeeper.tables import MONEY, PRODUCT_EDITS, PRODUCTS, STOCK


def import_products(spark: SparkSession, folder: str) -> DataFrame:
    """Import raw catalog lines; return one row per line, with its product if one was added."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.import_products(warehouse, read_table(spark, folder, tables.PRODUCT_IMPORTS))
    receipts = warehouse.snapshot().read_screened(tables.IMPORT_RECEIPTS)
    return receipts.select("line_id", "outcome", *PRODUCTS.columns)


IMPORT_PRODUCTS_SQL = rf"""
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM product_imports),
fields AS (
    SELECT *, object ->> 'name' AS name, object ->> 'description' AS description,
        object ->> 'price' AS price, object ->> 'registered_at' AS stated,
        CASE WHEN json_exists(object, 'status') THEN object ->> 'status' ELSE 'activo' END AS status
    FROM objects),
added AS (
    SELECT line_id,
        (SELECT coalesce(max(product_id), 0) FROM products)
            + row_number() OVER (ORDER BY line_id) AS product_id,
        name, description, price::DECIMAL(10, 2) AS price, status,
        CASE WHEN json_exists(object, 'registered_at') THEN stated::TIMESTAMP
            ELSE received_at END AS registered_at
    FROM fields
    WHERE length(name) <= 255 AND regexp_full_match(price, '-?\d{{1,8}}(\.\d\d?)?')
      AND {STATUS_IS_VALID}
      AND (stated IS NULL
           OR strftime(try_strptime(stated, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = stated))
SELECT line_id,
    CASE WHEN object IS NULL THEN 'malformed' WHEN product_id IS NULL THEN 'invalid'
        ELSE 'added' END AS outcome,
    added.* EXCLUDE (line_id)
FROM objects LEFT JOIN added USING (line_id)
"""


def add_products(spark: SparkSession, folder: str) -> DataFrame:
    """Add the requested products; return one row per request, with its product and lot if valid."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.add_products(warehouse, read_table(spark, folder, tables.PRODUCT_REQUESTS))
    output_cols = {name: col(name) for name in ("name", "price", "quantity", "status")}
    output_cols |= {
        "price": col("price").try_cast(MONEY),
        "registered_at": col("requested_at"),
    }
    receipts = warehouse.snapshot().read_screened(tables.PRODUCT_RECEIPTS)
    return receipts.select(
        "request_id",
        "outcome",
        "product_id",
        "lot_id",
        *(when(is_valid(), value).alias(name) for name, value in output_cols.items()),
    )


ADD_PRODUCTS_SQL = f"""
WITH requests AS (SELECT DISTINCT * FROM product_requests),
added AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS place
    FROM requests WHERE {PRODUCT_IS_VALID} AND quantity IS NOT NULL)
SELECT request_id, CASE WHEN place IS NULL THEN 'invalid' ELSE 'added' END AS outcome,
    (SELECT coalesce(max(product_id), 0) FROM products) + place AS product_id,
    (SELECT coalesce(max(lot_id), 0) FROM stock) + place AS lot_id,
    a.name, a.price::DECIMAL(10, 2) AS price, a.quantity, a.status, a.requested_at AS registered_at
FROM requests LEFT JOIN added a USING (request_id)
"""


def update_products(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the edits; return the updated catalog with each product's number of valid edits."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.update_products(warehouse, read_table(spark, folder, PRODUCT_EDITS))
    updated_df = warehouse.read(PRODUCTS).select(*PRODUCTS.columns, "edits_applied")
    return updated_df.fillna(0, "edits_applied")


EDITED_CATALOGUE_CTE = f"""{VALID_EDITS_CTE},
last_edits AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS edits FROM valid_edits
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
    SELECT product_id, coalesce(e.name, p.name) AS name,
        CASE WHEN edit_id IS NULL THEN p.description ELSE e.description END AS description,
        coalesce(e.price, p.price)::DECIMAL(10, 2) AS price,
        CASE WHEN edit_id IS NULL THEN p.status ELSE e.status END AS status,
        registered_at, coalesce(edits, 0) AS edits_applied, edit_id AS last_edit_id
    FROM products p LEFT JOIN last_edits e USING (product_id))"""

UPDATE_PRODUCTS_SQL = (
    f"WITH {EDITED_CATALOGUE_CTE} SELECT * EXCLUDE (last_edit_id) FROM edited"
)


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's name, price and status."""
    warehouse = create_scratch_warehouse(spark, folder)
    jobs.write_product_versions(warehouse, read_table(spark, folder, PRODUCT_EDITS))
    return warehouse.read(tables.PRODUCT_VERSIONS)


PRODUCT_VERSIONS_SQL = f"""
WITH {VALID_EDITS_CTE},
states AS (
    SELECT product_id, edit_id, name, price::DECIMAL(10, 2) AS price, status, edited_at
    FROM valid_edits SEMI JOIN products USING (product_id)
    UNION ALL SELECT product_id, NULL, name, price, status, NULL FROM products),
changed AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY product_id ORDER BY edited_at NULLS FIRST, edit_id)
    QUALIFY name IS DISTINCT FROM lag(name) OVER w OR price IS DISTINCT FROM lag(price) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w)
SELECT product_id, row_number() OVER w AS version, edit_id, name, price, status,
    edited_at AS valid_from, lead(edited_at) OVER w AS valid_to
FROM changed
WINDOW w AS (PARTITION BY product_id ORDER BY edited_at NULLS FIRST, edit_id)
"""


def price_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sale request to the price in effect at request time (as-of join)."""
    inputs = read_tables(spark, folder, tables.SALE_REQUESTS, PRODUCTS, PRODUCT_EDITS)
    return catalog.price_as_of(*inputs)


PRICE_SALES_AS_OF_SQL = f"""
WITH {VALID_EDITS_CTE}
SELECT request_id, e.edit_id, coalesce(e.price, p.price)::DECIMAL(10, 2) AS price,
    try_cast(coalesce(e.price, p.price)::DECIMAL(28, 2) * quantity AS DECIMAL(10, 2)) AS total
FROM (SELECT DISTINCT * FROM sale_requests WHERE quantity IS NOT NULL) r
JOIN products p ON p.product_id = r.product_id
LEFT JOIN valid_edits e ON e.product_id = r.product_id AND e.edited_at <= r.requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY edited_at DESC, edit_id DESC) = 1
"""


def sort_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full catalog with row numbers in name order, for pagination."""
    return catalog.rank_by_name(read_table(spark, folder, PRODUCTS))


_SORT_KEY = "translate(lower(name), 'áéíóúüñ', 'aeiouun')"
NAME_MATCH_KEY = f"trim(regexp_replace({_SORT_KEY}, ' +', ' ', 'g'), ' ')"

SORT_BY_NAME_SQL = f"""
SELECT row_number() OVER (ORDER BY {_SORT_KEY}, product_id) AS list_position, product_id, name
FROM products
"""


def product_lookup(
    spark: SparkSession, folder: str, product_id: int | None = None
) -> DataFrame:
    """Return all stored records for one product, by default the one with the lowest id."""
    stored_dfs = {table: read_table(spark, folder, table) for table in tables.STORED}
    if product_id is None:
        product_id = stored_dfs[PRODUCTS].agg(F.min("product_id")).first()[0]
    return records.get_product_records(stored_dfs, product_id)


PRODUCT_LOOKUP_SQL = """
SELECT * EXCLUDE (product_id) FROM (
    SELECT product_id, 'products' AS table_name, product_id AS row_id, NULL::INT AS quantity,
        price AS amount, name AS detail, registered_at AS recorded_at FROM products
    UNION ALL SELECT product_id, 'stock', lot_id, quantity, NULL, status, updated_at FROM stock
    UNION ALL SELECT product_id, 'product_sales', sale_id, quantity, total, payment_method, sold_at
        FROM product_sales
    UNION ALL SELECT product_id, 'stock_movements', movement_id, quantity_change, NULL,
        movement_type, moved_at FROM stock_movements
    UNION ALL SELECT product_id, 'scan_alerts', alert_id, NULL, NULL, message, alerted_at
        FROM scan_alerts
    UNION ALL SELECT product_id, 'update_alerts', alert_id, NULL, NULL, message, alerted_at
        FROM update_alerts)
WHERE product_id = (SELECT min(product_id) FROM products)
"""


def live_lookup(
    spark: SparkSession, folder: str, product_id: int | None = None
) -> DataFrame:
    """Apply edits, updates, requests and direct sales in order; return one product's records."""
    warehouse = create_scratch_warehouse(spark, folder)
    for job, feed in (
        (keep_ids_free, tables.INCOMING_SALES),
        (jobs.update_products, PRODUCT_EDITS),
        (set_stock, tables.STOCK_UPDATES),
        (process_sales, tables.SALE_REQUESTS),
        (apply_sales, tables.INCOMING_SALES),
    ):
        job(warehouse, read_table(spark, folder, feed))
    if product_id is None:
        product_id = (
            read_table(spark, folder, PRODUCTS).agg(F.min("product_id")).first()[0]
        )
    return look_up_product(spark, warehouse.folder.root, product_id)


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by multiple products, ignoring case, accents and spacing."""
    return names.find_duplicate_names(*read_tables(spark, folder, PRODUCTS, STOCK))


DUPLICATE_PRODUCT_NAMES_SQL = f"""
WITH {ACTIVE_TOTALS_CTE}
SELECT {NAME_MATCH_KEY} AS name_key, count(*) AS product_count, min(product_id) AS first_product_id,
    min(price) AS min_price, max(price) AS max_price,
    coalesce(sum(active_total), 0)::BIGINT AS active_units
FROM products LEFT JOIN active_totals USING (product_id)
WHERE name_key <> '' GROUP BY name_key HAVING count(*) > 1
"""


def product_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every product to a cluster by fuzzy matching names that differ by typos."""
    return names.cluster_similar_names(read_table(spark, folder, PRODUCTS))
