"""Test stock depletion, with and without skew slicing, against a sequential reference."""

from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotkeeper.operators.depletion import RECOUNT, deplete
from lotkeeper.operators.ordered import SLICE_COLUMN, SkewAwareWindow
from lotkeeper.operators.skew import MIN_SLICE_ROWS_KEY
from tests.support.rows import collect_sorted

SCHEMA = "id bigint, product_id bigint, opening bigint, attempts int, quantity int"

# Scenario name -> (opening balance, attempt counts to sample, quantities to sample).
SCENARIOS = {
    "never runs out": (10**6, [1], [1, 2, 3]),
    "runs out halfway": (1500, [1], [1, 1, 2, 5, 50]),
    "returns refill an empty lot": (40, [1], [1, 1, 2, 3, 8, -1, -6]),
    "huge orders among small ones": (
        2**31 - 1,
        [1],
        [1, 2, 3] * 9 + [2**30, 2**29 + 7, 2**31 - 1],
    ),
    "an odd unit is never sold": (101, [1], [2, 4, -2, 6]),
    "a negative opening": (-50, [1], [0, 1, -1, -49, -60]),
    "balances beyond 32 bits": (5, [1], [-(2**31), 2**31 - 1, 3]),
    "double decrements": (2000, [1, 2, 2, None], [1, 2, 7, 0, -3]),
    "recounts in between": (30, [1] * 90 + [RECOUNT], [1, 2, 5, -1, 200]),
}


def reference_depletion(rows):
    balances = {}
    for row_id, product_id, opening, attempts, quantity in sorted(rows):
        if None in (product_id, opening, attempts, quantity):
            yield row_id, 0, None
            continue
        balance = quantity if attempts == RECOUNT else balances.get(product_id, opening)
        num_decrements = 0
        for _ in range(attempts):
            if balance >= quantity:
                balance = balance - quantity
                num_decrements = num_decrements + 1
        balances[product_id] = balance
        yield row_id, num_decrements, balance


def played(spark, rows):
    demands_df = spark.createDataFrame(rows, SCHEMA)
    window = SkewAwareWindow(demands_df, ["product_id"], ["id"])
    result_df = deplete(demands_df, window, col("opening"), col("attempts"))
    return collect_sorted(result_df, "id", "takes", "balance_after")


def history(scenario, product_id=0, size=1200, first_id=0):
    opening, attempts, quantities = SCENARIOS[scenario]
    choice = Random(scenario).choice
    ids = range(first_id, first_id + size)
    return [
        (row_id, product_id, opening, choice(attempts), choice(quantities))
        for row_id in ids
    ]


@pytest.fixture(scope="module")
def small_batches(spark):
    """Return a session where slices can span several Arrow batches, and vice versa."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    return session


def test_rejected_demand_leaves_balance_unchanged(spark):
    rows = [(row_id, 1, 10, 1, quantity) for row_id, quantity in enumerate([7, 5, 3])]
    assert played(spark, rows) == [(0, 1, 3), (1, 0, 3), (2, 1, 0)]


def test_rows_with_nulls_do_not_affect_balances(spark):
    rows = [
        (1, None, 9, 1, 1),
        (2, 0, 5, 1, 4),
        (3, 0, 5, 1, None),
        (4, 0, 5, 1, 1),
        (5, 2, None, 1, -1),
    ]
    assert played(spark, rows) == list(reference_depletion(rows))


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_sliced_product_matches_reference(small_batches, scenario):
    rows = history(scenario)
    assert played(small_batches, rows) == list(reference_depletion(rows))


def test_mixed_sliced_and_unsliced_products_match_reference(small_batches):
    rows = []
    for product_id, scenario in enumerate([*SCENARIOS, *SCENARIOS]):
        rows += history(
            scenario, product_id, 900 if product_id % 2 else 20, first_id=len(rows)
        )
    session = small_batches.newSession()
    session.conf.set(MIN_SLICE_ROWS_KEY, "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    demands_df = session.createDataFrame(rows, SCHEMA)
    labelled_df = SkewAwareWindow(demands_df, ["product_id"], ["id"]).label(demands_df)
    sliced_ids = collect_sorted(
        labelled_df.filter(col(SLICE_COLUMN) >= 0).select("product_id").distinct()
    )
    assert sliced_ids == [
        (product_id,) for product_id in range(1, 2 * len(SCENARIOS), 2)
    ]
    assert played(session, rows) == list(reference_depletion(rows))


@pytest.mark.parametrize(
    "scenario", ["never runs out", "runs out halfway", "returns refill an empty lot"]
)
def test_thirty_slices_converge_within_four_passes(small_batches, scenario):
    df_class = type(small_batches.range(0))
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        played(small_batches, history(scenario, size=6000))
    assert spy.call_count <= 4


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    opening=st.integers(0, 400),
    quantities=st.lists(st.integers(0, 30), min_size=40, max_size=90),
    layout=st.randoms(use_true_random=True),
)
def test_stock_is_conserved_and_never_negative(
    small_batches, opening, quantities, layout
):
    rows = [
        (row_id, 1, opening, 1, quantity) for row_id, quantity in enumerate(quantities)
    ]
    balance = opening
    for row_id, num_decrements, balance_after in played(
        small_batches, layout.sample(rows, len(rows))
    ):
        assert num_decrements == (quantities[row_id] <= balance)
        balance -= num_decrements * quantities[row_id]
        assert balance_after == balance >= 0
