"""Tests that skew-aware windows exactly match a sequential reference implementation."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lotkeeper.operators.ordered import (
    SLICE_COLUMN,
    SkewAwareWindow,
    assign_ids,
    nearest_non_null,
    adjacent_row,
    row_position,
    running_sum,
)
from tests.support.rows import collect_sorted, sort_rows

SCHEMA = "key bigint, at timestamp_ntz, id bigint, value int"


def generate_skewed_events(num_rows=900):
    """Generate events with 1/3 on a hot key, 1/3 with null keys and many tied or null times."""
    rng = Random(5)
    timestamps = [None, datetime(2024, 9, 8, 0, 30)] * 20
    timestamps += [datetime(2024, 1, 1) + timedelta(microseconds=n) for n in range(40)]
    return [
        (
            rng.choice([None, 7, rng.randrange(200)]),
            rng.choice(timestamps),
            event_id,
            rng.choice([None] * 60 + [-4, 9]),
        )
        for event_id in range(num_rows)
    ]


def reference_window_results(rows, backwards):
    for _, group in groupby(sort_rows(rows), lambda row: row[0]):
        total, last_non_null, previous_id = 0, None, None
        for position, (_, _, event_id, value) in enumerate(
            list(group)[:: -1 if backwards else 1], 1
        ):
            total = total + (value or 0)
            last_non_null = last_non_null if value is None else value
            yield event_id, position, total, last_non_null, previous_id
            previous_id = event_id


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_window_functions_match_reference(request, session, backwards):
    df = request.getfixturevalue(session).createDataFrame(
        generate_skewed_events(), SCHEMA
    )
    window = SkewAwareWindow(df, ["key"], ["at", "id"])
    result_df = window.scan(
        df,
        place=row_position(backwards),
        total=running_sum(col("value"), backwards),
        known=nearest_non_null(col("value"), backwards),
        beside=adjacent_row("id", backwards=backwards),
    )
    assert window.is_cut == (session == "slicing_spark")
    actual = collect_sorted(result_df, "id", "place", "total", "known", "beside.id")
    assert actual == sort_rows(
        reference_window_results(generate_skewed_events(), backwards)
    )


def test_slice_boundaries_from_subset_give_exact_results(slicing_spark):
    df = slicing_spark.createDataFrame(generate_skewed_events(), SCHEMA)
    window = SkewAwareWindow(df.filter("id < 150"), ["key"], ["at", "id"])
    positions = collect_sorted(window.scan(df, place=row_position()), "id", "place")
    assert positions == sort_rows(
        row[:2]
        for row in reference_window_results(generate_skewed_events(), backwards=False)
    )


def test_hot_key_is_sliced_evenly_when_all_timestamps_tie(slicing_spark):
    df = slicing_spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0 AS at", "id"
    )
    sliced_df = SkewAwareWindow(df, ["key"], ["at", "id"]).label(df)
    sizes = Counter(
        slice_id
        for (slice_id,) in sliced_df.filter("key = -1").select(SLICE_COLUMN).collect()
    )
    assert len(sizes) >= 8
    assert max(sizes.values()) < 90_000 / 16
    assert collect_sorted(
        sliced_df.filter("key >= 0").select(SLICE_COLUMN).distinct()
    ) == [(-1,)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_consecutive_and_independent_of_partitioning(slicing_spark, partitions):
    df = slicing_spark.createDataFrame(generate_skewed_events(), SCHEMA).repartition(
        partitions
    )
    result_df = assign_ids(df, "new_id", ["at", "id"], after=2**40)
    sorted_rows = sort_rows(row[1:3] for row in generate_skewed_events())
    expected = [(new_id, row[1]) for new_id, row in enumerate(sorted_rows, 2**40 + 1)]
    assert collect_sorted(result_df, "new_id", "id") == expected


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_line_up_joins_lookup_and_keeps_slices_contiguous_and_sorted(request, session):
    spark = request.getfixturevalue(session)
    events = [
        (key or event_id % 2, at, event_id, value)
        for key, at, event_id, value in generate_skewed_events()
    ]
    df = spark.createDataFrame(events, SCHEMA)
    labels = {key: f"label {key}" for key in range(1, 300, 2)}
    lookup_df = spark.createDataFrame(labels.items(), "key bigint, label string")
    joined_df = SkewAwareWindow(df, ["key"], ["at", "id"]).line_up(df, lookup_df)
    actual = joined_df.withColumn("partition", spark_partition_id()).collect()

    assert sort_rows((row.id, row.label) for row in actual) == [
        (event_id, labels.get(key)) for key, _, event_id, _ in events
    ]
    runs = [
        (group_key[1:], [(row.at, row.id) for row in run])
        for group_key, run in groupby(
            actual, lambda row: (row.partition, row.key, row[SLICE_COLUMN])
        )
    ]
    assert len(dict(runs)) == len(runs)
    assert all(run == sort_rows(run) for _, run in runs)
