"""Skew-aware window functions: row numbers, running sums and lag/lead over groups of any size.

A plain window sends each group to one task, and a best seller may account for a third of all rows.
Here a group that exceeds its share of a shuffle is split into consecutive slices. Windows run per
slice, and one summary row per slice carries counts, sums and last values across slice boundaries,
so the result is identical to that of a plain window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.skew import HotKeys, draw, key_hash
from lotkeeper.sources.scratch import materialize

SLICE_COLUMN = "_slice"

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and merged across slice boundaries.

    Attributes:
        within: Computes the partial result within one slice, given its ordered window.
        summary: Aggregates a slice to the state that other slices need, given each row's sort key.
        carry: Combines the summaries of the slices that precede this one in scan order.
        merge: Computes the final value from the ``within`` value and the carry, which may be null.
        backwards: Whether the slices are scanned from last to first.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False


def row_position(backwards: bool = False) -> WindowMeasure:
    """Return the 1-based row number within the group, counted from the end if ``backwards``."""
    return WindowMeasure(
        lambda window: row_number().over(window).cast("bigint"),
        lambda _: count("*"),
        F.sum,
        _add_carry,
        backwards,
    )


def running_sum(value: Column, backwards: bool = False) -> WindowMeasure:
    """Return the inclusive cumulative sum, from the end if ``backwards``; nulls count as 0."""
    return WindowMeasure(
        lambda window: coalesce_zero(F.sum(value).over(_cumulative_frame(window))),
        lambda _: F.sum(value),
        F.sum,
        _add_carry,
        backwards,
    )


def nearest_non_null(value: Column, backwards: bool = False) -> WindowMeasure:
    """Forward-fill nulls with the nearest non-null value, or backfill them if ``backwards``."""
    return _nearest_value_measure(
        lambda window: _last_non_null(value).over(_cumulative_frame(window)),
        value,
        backwards,
    )


def adjacent_row(*columns: str, backwards: bool = False) -> WindowMeasure:
    """Return the previous row's columns (next if ``backwards``) as a struct, or null if none."""
    value = struct(*columns)
    return _nearest_value_measure(
        lambda window: lag(value).over(window), value, backwards
    )


class SkewAwareWindow:
    """A window in ascending order (nulls first) that splits oversized groups into slices.

    Args:
        like: The DataFrame to sample split points from. Split points affect load balance but never
            results, so any cheap table with the same columns and distribution works, such as a
            feed before it is cleaned.
        partition_by: The columns that define a group; empty for a global ordering.
        order: Columns that uniquely order the rows of a group, ending with a non-null id.
    """

    def __init__(
        self, like: DataFrame, partition_by: Sequence[str], order: Sequence[str]
    ) -> None:
        self.by = list(partition_by)
        self.order = list(order)
        self._place = struct(key_hash(partition_by).alias("hashed"), *order)
        self._hot, self._levels = _choose_split_points(like, self.by, self._place)

    @property
    def is_cut(self) -> bool:
        """Whether any group was large enough to be split."""
        return bool(self._levels)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which increases along a split group and is -1 for other groups.

        The binary search uses one projection per tree level, which keeps it in generated code.
        """
        if not self.is_cut:
            return df.withColumn(SLICE_COLUMN, lit(-1))
        node = col(SLICE_COLUMN)
        root = when(self._hot.matches(), 0)
        df = df.withColumns({"_place": self._place, SLICE_COLUMN: root})
        for split_points in self._levels:
            branch_bit = when(get(split_points, node) <= col("_place"), 1).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, shiftleft(node, 1).bitwiseOR(branch_bit))
        return df.withColumn(SLICE_COLUMN, coalesce(node, lit(-1))).drop("_place")

    def line_up(self, df: DataFrame, lookup_df: DataFrame | None = None) -> DataFrame:
        """Add slice numbers, repartition by slice and sort within partitions.

        Args:
            lookup_df: At most one row per group, whose columns are added as in a left join. Its
                rows are unioned in as a header row per slice, so the lookup needs no extra shuffle.
        """
        keys = self._slice_keys
        if lookup_df is None:
            partitioned_df = self._spread(self.label(df).repartition(*keys))
            return partitioned_df.sortWithinPartitions(*keys, *self.order)
        header_rows = lookup_df.withColumns(
            {SLICE_COLUMN: self._every_slice(), "_is_head": lit(True)}
        )
        cumulative_window = _cumulative_frame(
            _ordered_window(keys, self.order, backwards=False)
        )
        lookup_columns = [name for name in lookup_df.columns if name not in self.by]
        return (
            self._spread(
                self.label(df).unionByName(header_rows, allowMissingColumns=True)
            )
            .withColumns(
                {name: first(name).over(cumulative_window) for name in lookup_columns}
            )
            .filter("_is_head IS NULL")
            .drop("_is_head")
            .sortWithinPartitions(*keys, *self.order)
        )

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join to a lookup table with one row per group, spreading hot keys across partitions."""
        return self._hot.join(df, lookup_df, self.order[-1], how)

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if ``scan`` will have to read it twice."""
        return materialize(df) if self.is_cut else df

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure, named after its keyword argument."""
        keys = self._slice_keys
        if not self.is_cut:
            return self._spread(df).withColumns(self._within(keys, measures))
        join_condition = [col(key).eqNullSafe(col(f"_of_{key}")) for key in keys]
        merged_columns = {
            name: measure.merge(col(name), col(f"_carry_{name}"))
            for name, measure in measures.items()
        }
        # Safe to broadcast: at most two rows per split point, and skew.MAX_SLICES caps the number
        # of split points regardless of the data.
        carry_df = broadcast(self._carries(df, measures))
        return (
            self._spread(self.label(df))
            .withColumns(self._within(keys, measures))
            .join(carry_df, join_condition, "left")
            .withColumns(merged_columns)
            .drop(SLICE_COLUMN, *carry_df.columns)
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.by, SLICE_COLUMN] if self.is_cut else self.by

    def _spread(self, df: DataFrame) -> DataFrame:
        """Shuffle a large table by slice into enough partitions; windows reuse this shuffle."""
        if self._hot.partitions is None or not self._slice_keys:
            return df
        return df.repartition(self._hot.partitions, *self._slice_keys)

    def _every_slice(self) -> Column:
        """Explode to one row per slice number that ``label`` can assign within the group."""
        if not self.is_cut:
            return lit(-1)
        hashes = sorted(self._hot.slices)
        slice_ranges = pairwise(
            accumulate(
                (self._hot.slices[hash_value] for hash_value in hashes), initial=0
            )
        )
        ranges_by_hash = from_json(
            lit(json.dumps(dict(zip(hashes, slice_ranges)))), "map<string,array<int>>"
        )
        slice_range = ranges_by_hash[key_hash(self.by).cast("string")]
        slice_numbers = when(
            self._hot.matches(), sequence(slice_range[0], slice_range[1])
        )
        return explode(slice_numbers.otherwise(lit([-1])))

    def _within(
        self, keys: list[str], measures: dict[str, WindowMeasure]
    ) -> dict[str, Column]:
        return {
            name: measure.within(_ordered_window(keys, self.order, measure.backwards))
            for name, measure in measures.items()
        }

    def _carries(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            self.label(df.filter(self._hot.matches()))
            .groupBy(*self.by, SLICE_COLUMN)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        carry_columns = [
            measure.carry(name)
            .over(
                _cumulative_frame(
                    _ordered_window(self.by, [SLICE_COLUMN], measure.backwards),
                    last_row=-1,
                )
            )
            .alias(f"_carry_{name}")
            for name, measure in measures.items()
        ]
        keys = [col(key).alias(f"_of_{key}") for key in (*self.by, SLICE_COLUMN)]
        return summaries.select(*keys, *carry_columns)


def assign_ids(
    df: DataFrame,
    id_column: str,
    order: Sequence[str],
    after: int = 0,
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign sequential ids ``after + 1, after + 2, ...`` in order, regardless of partitioning."""
    global_window = SkewAwareWindow(df if like is None else like, [], order)
    numbered_df = global_window.scan(df, _number=row_position())
    return numbered_df.withColumn(id_column, col("_number") + after).drop("_number")


def _choose_split_points(
    like: DataFrame, partition_by: list[str], sort_key: Column
) -> tuple[HotKeys, list[Column]]:
    """Return the hot keys to split, and their split points as the levels of a binary search tree.

    The split points become literals, so a retried task assigns every row to the same slice.
    """
    sample = draw(like)
    if sample is None:
        return HotKeys(partition_by, {}), []
    sort_keys_df = sample.rows.select(sort_key.alias("place"))
    rank = row_number().over(Window.partitionBy("place.hashed").orderBy("place"))
    candidates = (
        sort_keys_df.select(
            "place.hashed",
            rank.alias("rank"),
            to_json("place", _MICROSECOND_FORMAT_OPTIONS).alias("text"),
        )
        .filter(col("rank") % sample.per_slice == 0)
        .collect()
    )
    hot_keys = HotKeys.among(
        partition_by, Counter(point.hashed for point in candidates), sample.partitions
    )
    split_points = sorted(
        point for point in candidates if point.hashed in hot_keys.slices
    )
    array_type = ArrayType(sort_keys_df.schema["place"].dataType)
    levels = []
    for bit in reversed(range(len(split_points).bit_length())):
        level_json = ",".join(
            point.text for point in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        levels.append(
            from_json(lit(f"[{level_json}]"), array_type, _MICROSECOND_FORMAT_OPTIONS)
        )
    return hot_keys, levels


def _ordered_window(keys: list[str], order: list[str], backwards: bool) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(map(desc, order) if backwards else order)
    )


def _cumulative_frame(
    window: WindowSpec, last_row: int = Window.currentRow
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last_row)


def _nearest_value_measure(
    within: Callable[[WindowSpec], Column], value: Column, backwards: bool
) -> WindowMeasure:
    last_value_agg = min_by if backwards else max_by
    return WindowMeasure(
        within,
        lambda sort_key: last_value_agg(value, when(value.isNotNull(), sort_key)),
        _last_non_null,
        coalesce,
        backwards,
    )


def _last_non_null(value: str | Column) -> Column:
    return last(value, ignorenulls=True)


def _add_carry(within: Column, carry: Column) -> Column:
    return within + coalesce_zero(carry)
