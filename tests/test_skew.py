"""Tests for salting skewed joins, broadcast size limits and pruning tables to a batch."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lotkeeper.operators.keyed import prune_ids_to_batch, prune_by_batch_products
from lotkeeper.operators.skew import (
    MAX_BROADCAST_BYTES_KEY,
    MIN_SLICE_ROWS_KEY,
    HotKeys,
    is_small,
    look_up,
)
from lotkeeper.sources.scratch import materialize
from tests.support.plans import get_formatted_plan
from tests.support.rows import collect_sorted

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with low size thresholds and with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "1000")
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "200000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def sales(spark, hot="7"):
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, id) AS product_id"
    )


def create_prices_df(spark, num_rows):
    return spark.range(1, 2 * num_rows, 2).selectExpr(
        "id AS product_id", "id * 10 AS price"
    )


@pytest.mark.parametrize(
    "hot", ["7", "8", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_hot_key_is_spread_across_partitions(shuffling, hot):
    joined_df = look_up(
        sales(shuffling, hot), create_prices_df(shuffling, NUM_ROWS), "id"
    )
    row_counts = Counter(
        partition_id
        for partition_id, _ in collect_sorted(joined_df, spark_partition_id(), "price")
    )
    assert row_counts.total() == NUM_ROWS
    assert max(row_counts.values()) < NUM_ROWS / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling, how):
    sales_df = sales(shuffling)
    prices_df = create_prices_df(shuffling, NUM_ROWS)
    assert collect_sorted(
        look_up(sales_df, prices_df, "id", how=how)
    ) == collect_sorted(sales_df.join(prices_df, "product_id", how))


def test_uniform_keys_are_not_salted(shuffling):
    assert not HotKeys.find(sales(shuffling, hot="id"), ["product_id"]).slices


@pytest.mark.parametrize(
    ("size", "name_length", "is_broadcast"),
    [(100, 1, True), (5_000, 1, True), (5_000, 100, False), (NUM_ROWS, 1, False)],
)
def test_broadcasts_only_tables_within_size_limit(
    shuffling, size, name_length, is_broadcast
):
    lookup_df = create_prices_df(shuffling, size).withColumn(
        "name", lit("n" * name_length)
    )
    plan = get_formatted_plan(look_up(sales(shuffling), lookup_df, "id"))
    assert ("BroadcastExchange" in plan) == is_broadcast


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "200000")
    lookup_df = materialize(
        create_prices_df(session, 2_000).withColumn("name", lit("n" * 255)).coalesce(1)
    )
    assert is_small(lookup_df)
    assert "BroadcastExchange" not in get_formatted_plan(
        look_up(sales(session), lookup_df, "id")
    )


def test_small_batch_prunes_table_without_shuffle(shuffling):
    prices_df = create_prices_df(shuffling, NUM_ROWS)
    pruned_df = prune_by_batch_products(prices_df, create_prices_df(shuffling, 2))
    assert collect_sorted(pruned_df, "product_id") == [(1,), (3,)]
    assert "SortMergeJoin" not in get_formatted_plan(pruned_df)
    assert prune_by_batch_products(prices_df, sales(shuffling)) is prices_df


def test_history_is_pruned_to_batch_id_range(shuffling):
    pruned_df = prune_ids_to_batch(sales(shuffling), shuffling.range(10, 14, 3), "id")
    assert collect_sorted(pruned_df) == [(10,), (11,), (12,), (13,)]


def test_outlier_id_does_not_widen_pruning_range(shuffling):
    batch_df = shuffling.sql("VALUES (3L), (59000L), (59001L), (NULL)").toDF("id")
    assert collect_sorted(prune_ids_to_batch(sales(shuffling), batch_df, "id")) == [
        (3,),
        (59_000,),
        (59_001,),
    ]


def test_pruning_keeps_all_sparse_batch_ids(shuffling):
    history_df = shuffling.range(-5_000, 5_000).selectExpr("id * 1000000007 AS id")
    batch_df = history_df.filter("id % 2 = 0")
    assert set(collect_sorted(prune_ids_to_batch(history_df, batch_df, "id"))) >= set(
        collect_sorted(batch_df)
    )
