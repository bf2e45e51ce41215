"""Key-based lookups, inserts, updates and deletes, each returning a new DataFrame."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from heapq import nlargest
from itertools import batched, chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from lotkeeper.functions.calendar import timestamp_lit
from lotkeeper.operators.skew import estimate_size_bytes, is_small, look_up
from lotkeeper.rules import ACTIVE
from lotkeeper.tables import Table

_FAR_LARGER = 10
# Id blocks are widened until there are at most _MAX_ID_BLOCKS; the last width guarantees this.
_BLOCK_BITS = (12, 24, 52)
_MAX_ID_BLOCKS = 2**12
_MAX_ID_RANGES = 32


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, key: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key. Spark keeps one row per key in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_feed(df: DataFrame, feed: Table) -> DataFrame:
    """Keep the earliest delivery of each id, breaking timestamp ties by the lowest values."""
    value_columns = [name for name in df.columns if name not in (feed.id, feed.time)]
    earliest = F.min(struct(feed.time, *value_columns)).alias("first")
    return (
        df.groupBy(feed.id).agg(earliest).select(feed.id, "first.*").select(*df.columns)
    )


def prune_ids_to_batch(table: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Return the table ids to check a batch against, pruned to its id ranges for a large table."""
    return prune_by_id_ranges(table, batch, id_column).select(id_column)


def prune_by_id_ranges(table: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Prune a table to a superset of the rows whose id occurs in the batch.

    Ids mostly increase over time, so a few range predicates let Parquet skip nearly all of a long
    history, even if the batch repeats some very old ids.
    """
    if is_small(table):
        return table
    range_filters = [
        col(id_column).between(*bounds)
        for bounds in _compute_id_ranges(batch, id_column)
    ]
    return table.filter(reduce(or_, range_filters, lit(False)))


def prune_by_batch_products(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune a table to a superset of the rows whose product occurs in the batch.

    A small batch filters a much larger table during the scan, so a stream does not shuffle the
    whole inventory for each micro-batch. Otherwise the filter would cost as much as it saves.
    """
    if is_small(table) or estimate_size_bytes(
        table
    ) < _FAR_LARGER * estimate_size_bytes(batch):
        return table
    product_ids = batch.select("product_id").distinct()
    return (
        table.join(broadcast(product_ids), "product_id", "left_semi")
        if is_small(product_ids)
        else table
    )


def fill_defaults(df: DataFrame, table: Table, as_of: date) -> DataFrame:
    """Add the table's status (active) and time (``as_of``) columns if missing; nulls are kept."""
    defaults = {"status": lit(ACTIVE), table.time: timestamp_lit(as_of)}
    missing_columns = table.columns.keys() - set(df.columns)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name in missing_columns}
    )


def update_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the full table with ``changes`` (one row per key) applied; nulls also overwrite."""
    update_columns = [name for name in changes.columns if name != key]
    new_values = col("_new")
    return (
        table.join(
            changes.select(key, struct(*update_columns).alias("_new")), key, "left"
        )
        .withColumns(
            {
                name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
                for name in update_columns
            }
        )
        .select(*table.columns)
    )


def delete_by_key(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Remove the rows whose key is in ``keys_df``. The table's first column must be its id."""
    remaining_df = look_up(
        table, keys_df.select(key), table.columns[0], key, "left_anti"
    )
    return remaining_df.select(*table.columns)


def _compute_id_ranges(df: DataFrame, id_column: str) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover all ids and exclude the widest gaps between them."""
    non_null_df = df.filter(isnotnull(id_column))
    for bits in _BLOCK_BITS:
        blocks = non_null_df.groupBy(shiftright(id_column, bits))
        block_bounds = blocks.agg(F.min(id_column), F.max(id_column)).take(
            _MAX_ID_BLOCKS + 1
        )
        if len(block_bounds) <= _MAX_ID_BLOCKS:
            break
    if not block_bounds:
        return []
    _, min_ids, max_ids = zip(*sorted(block_bounds))
    widest_gaps = nlargest(
        _MAX_ID_RANGES - 1, zip(max_ids, min_ids[1:]), lambda gap: gap[1] - gap[0]
    )
    return list(
        batched([min_ids[0], *chain.from_iterable(sorted(widest_gaps)), max_ids[-1]], 2)
    )
