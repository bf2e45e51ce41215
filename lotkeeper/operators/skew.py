"""Detect skewed keys and balance joins on them with broadcasting or salting.

A key is *hot* if it alone would fill an average shuffle partition. Hot keys are split into *slices*
of a quarter of that size. They are detected from a random sample, which only affects how work is
distributed. Every row is still processed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Session config: tables with at most this many rows fit in one task and are never sliced.
MIN_SLICE_ROWS_KEY = "spark.lotkeeper.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 200_000
# Session config: upper bound on the average rows sorted per task. Larger tables get more tasks.
MAX_SORT_ROWS_KEY = "spark.lotkeeper.maxSortRows"
_DEFAULT_MAX_SORT_ROWS = 500_000
# Session config: broadcast threshold for lookup tables, compared with their measured row data size.
MAX_BROADCAST_BYTES_KEY = "spark.lotkeeper.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
# Measuring a table is only worthwhile if it may avoid shuffling one this many times its size.
_SIZE_CHECK_FACTOR = 4

# Cap on the slice count. Beyond it slices get larger, which bounds the hot key count for any input.
MAX_SLICES = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_BYTES_PER_ROW = 40


class RowSample(NamedTuple):
    """A random sample, its rows per slice, and the table's ``choose_sort_partitions`` result."""

    rows: DataFrame
    per_slice: int
    partitions: int | None


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``, based on file sizes without running a job."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether a table easily fits in one task: by default, at most 8 MB of files."""
    return estimate_size_bytes(df) <= _get_min_slice_rows(df) * _BYTES_PER_ROW


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a flat table's full uncompressed size is within the broadcast threshold."""
    max_bytes = _get_int_conf(df, MAX_BROADCAST_BYTES_KEY, _DEFAULT_MAX_BROADCAST_BYTES)
    if estimate_size_bytes(df) > max_bytes:
        return False
    variable_bytes = [
        F.sum(octet_length(name)) for name in _get_string_and_binary_columns(df)
    ]
    fixed_bytes = F.count("*") * (8 * len(df.columns))
    scan_df = df.coalesce(1) if is_small(df) else df
    return (
        sum(filter(None, scan_df.agg(fixed_bytes, *variable_bytes).first()))
        <= max_bytes
    )


def draw(df: DataFrame) -> RowSample | None:
    """Sample a few rows per slice, or return None if the whole table fits in one task."""
    rows_per_task = _get_min_slice_rows(df)
    if is_small(df) or (row_count := df.count()) <= rows_per_task:
        return None
    partitions = choose_sort_partitions(df, row_count)
    num_tasks = min(
        max(get_shuffle_partitions(df), partitions or 0),
        math.ceil(row_count / rows_per_task),
    )
    rows_per_slice = math.ceil(
        row_count / min(num_tasks * _SLICES_PER_PARTITION, MAX_SLICES)
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return RowSample(
        df.sample(samples_per_slice / rows_per_slice, seed=0),
        samples_per_slice,
        partitions,
    )


def choose_sort_partitions(df: DataFrame, row_count: int) -> int | None:
    """Return the partition count for sorting ``row_count`` rows, or None to let Spark choose.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by their
    compressed size, down to one per core. A sort holds its rows uncompressed, which may take ten
    times as much space.
    """
    required = math.ceil(
        row_count / _get_int_conf(df, MAX_SORT_ROWS_KEY, _DEFAULT_MAX_SORT_ROWS)
    )
    configured = get_shuffle_partitions(df)
    if required <= min(configured, df.sparkSession.sparkContext.defaultParallelism):
        return None
    return min(required, max(configured, MAX_SLICES))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_hash(columns: Sequence[str]) -> Column:
    """Hash the key columns to a non-null number; a collision only causes both keys to be split."""
    return xxhash64(*columns) if columns else lit(0)


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a set of key columns.

    Attributes:
        slices: The number of slices each hot key fills, by key hash.
        partitions: The ``choose_sort_partitions`` result for the source table.
    """

    columns: list[str]
    slices: Mapping[int, int]
    partitions: int | None = None

    @classmethod
    def find(cls, df: DataFrame, columns: list[str]) -> HotKeys:
        """Detect the hot keys of a table, including null keys."""
        sample = draw(df)
        if sample is None:
            return cls(columns, {})
        key_counts = sample.rows.groupBy(key_hash(columns)).count()
        frequent_keys = key_counts.filter(col("count") >= sample.per_slice).collect()
        slice_counts = {key: count // sample.per_slice for key, count in frequent_keys}
        return cls.among(columns, slice_counts, sample.partitions)

    @classmethod
    def among(
        cls,
        columns: list[str],
        slice_counts: Mapping[int, int],
        partitions: int | None = None,
    ) -> HotKeys:
        """Select the key hashes whose slice count reaches the hot key threshold."""
        hot_keys = {
            key: count
            for key, count in slice_counts.items()
            if count >= _SLICES_PER_PARTITION
        }
        return cls(columns, hot_keys, partitions)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return key_hash(self.columns).isin(list(self.slices))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str | Column, how: str
    ) -> DataFrame:
        """Join on the key columns, salting hot keys and replicating only their lookup rows."""
        if not self.slices:
            return self._shuffled_join(df, lookup_df, self.columns, how)
        num_salts = _SLICES_PER_PARTITION * max(self.slices.values())
        salt = when(self.matches(), pmod(F.hash(spread_by), num_salts)).otherwise(0)
        max_salt = when(self.matches(), num_salts - 1).otherwise(0)
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        salted_df = df.withColumn("_salt", salt)
        return self._shuffled_join(
            salted_df, replicated_df, [*self.columns, "_salt"], how
        ).drop("_salt")

    def _shuffled_join(
        self, df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Join, repartitioning first if the session has too few shuffle partitions for the sort."""
        if (self.partitions or 0) > get_shuffle_partitions(df):
            df, lookup_df = (
                side.repartition(self.partitions, *on) for side in (df, lookup_df)
            )
        return df.join(lookup_df, on, how)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    spread_by: str | Column,
    on: str | list[str] = "product_id",
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    The lookup table is broadcast only if it passes a size check; otherwise hot keys are salted.
    Adaptive query execution alone would not balance the shuffle, as it does not split a skewed join
    when the lookup table is itself an aggregate or there are few partitions.

    Args:
        spread_by: The column to derive the salt from. It should vary within a key, like a row id.
        like: A cheaper DataFrame with the same key distribution, if ``df`` is expensive to compute.
    """
    proxy_df = df if like is None else like
    if is_small(lookup_df) and not _get_string_and_binary_columns(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    if is_small(lookup_df) or estimate_size_bytes(
        proxy_df
    ) >= _SIZE_CHECK_FACTOR * estimate_size_bytes(lookup_df):
        if is_broadcastable(lookup_df):
            return df.join(broadcast(lookup_df), on, how)
        # Spark also estimates from file sizes, and would broadcast large strings that compress well.
        lookup_df = lookup_df.hint("merge")
    hot_keys = HotKeys.find(proxy_df, [on] if isinstance(on, str) else on)
    return hot_keys.join(df, lookup_df, spread_by, how)


def _get_string_and_binary_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("string", "binary")]


def _get_min_slice_rows(df: DataFrame) -> int:
    return _get_int_conf(df, MIN_SLICE_ROWS_KEY, _DEFAULT_MIN_SLICE_ROWS)


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))
