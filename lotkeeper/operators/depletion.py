"""Ordered stock depletion, where a rejected demand leaves the balance unchanged.

This is not a running sum: from 10 units, demands of 7, 5 and 3 are fulfilled, rejected and
fulfilled. Rows are therefore partitioned by product, sorted by Spark and scanned once in Arrow
batches. Cumulative sums resolve every row before a product's first rejection, and every later row
that demands more than returns could have restored. Only the rest are processed sequentially.

A skewed product is split into slices that are processed in parallel, which requires each slice's
opening balance. To find these, all slices are first simulated from guessed balances. A simulation
also gives the range of opening balances that lead to the same decisions, and within that range the
closing balance is known exactly. Simulations are chained from the product's actual opening balance,
and unresolved slices are simulated again with better guesses. Each iteration resolves at least one
more slice boundary. Two or three usually resolve them all, because ample stock fulfils the same
demands at any level, and stock that runs out reaches the same closing balance from any opening.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, StructField, StructType

from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.ordered import SLICE_COLUMN, SkewAwareWindow
from lotkeeper.sources.scratch import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel attempt count: the row resets the balance to its quantity.
RECOUNT = -1

_STEP_COLUMNS = ("_product", SLICE_COLUMN, "_opening", "_quantity")
_SIMULATION_SCHEMA = (
    "product bigint, piece bigint, stored bigint, opening bigint, closing bigint, "
    "margin bigint, shortage bigint, recounted bigint"
)

_SliceKey = tuple[int, int]


def deplete(
    rows: DataFrame,
    groups: SkewAwareWindow,
    opening: Column,
    attempts: Column,
    per_product: DataFrame | None = None,
    **other_attempts: Column,
) -> DataFrame:
    """Apply each product's rows to its balance in order.

    Args:
        rows: Rows with a ``quantity`` of any sign; other columns are passed through.
        groups: The window that orders the rows, partitioned by one integer column such as the
            product id.
        opening: The product's opening balance, which must be the same on all its rows.
        attempts: How many times the row attempts to deduct its quantity; an attempt succeeds if
            the balance is at least that quantity. ``RECOUNT`` resets the balance instead. Rows
            with null attempts or a null opening balance are skipped.
        per_product: One row per product, joined to ``rows`` first so that ``opening`` and
            ``attempts`` can reference its columns.
        other_attempts: Additional rules to evaluate in the same pass, each against its own
            balance. Each adds a column of successful attempts, named after its keyword.

    Returns:
        The rows with ``takes``, the number of successful attempts, and ``balance_after``, which is
        null for skipped rows.
    """
    (product_col,) = groups.by
    is_eligible = (
        col(product_col).isNotNull() & opening.isNotNull() & col("quantity").isNotNull()
    )
    rules = {"takes": attempts, **other_attempts}
    attempt_columns = {
        f"_tries_{name}": coalesce_zero(when(is_eligible, rule))
        for name, rule in rules.items()
    }
    input_columns = {
        "_product": col(product_col),
        "_opening": opening,
        "_quantity": col("quantity"),
    }
    steps = groups.line_up(rows, per_product).withColumns(
        {name: coalesce_zero(column) for name, column in input_columns.items()}
        | attempt_columns
    )
    openings = dict.fromkeys(rules, {})
    if groups.is_cut:
        sliced_steps = checkpoint(
            steps.filter(col(SLICE_COLUMN) >= 0).select(
                *_STEP_COLUMNS, *attempt_columns
            )
        )
        for name in rules:
            rule_steps = sliced_steps.select(
                *_STEP_COLUMNS, col(f"_tries_{name}").alias("_tries")
            )
            openings[name] = _resolve_opening_balances(rule_steps.filter("_tries != 0"))
    result_fields = [StructField(name, IntegerType()) for name in rules]
    schema = StructType([*steps.schema, *result_fields]).add("balance_after", "long")
    return (
        steps.mapInArrow(partial(_walk, openings=openings), schema)
        .withColumn(
            "balance_after", when(col("_tries_takes") != 0, col("balance_after"))
        )
        .drop(*_STEP_COLUMNS, *attempt_columns)
    )


def _walk(
    batches: Iterator[pa.RecordBatch], openings: dict[str, dict[_SliceKey, int]]
) -> Iterator[pa.RecordBatch]:
    """Process a sorted partition one batch at a time, tracking one balance per rule."""
    states = {
        name: _DepletionState(slice_openings)
        for name, slice_openings in openings.items()
    }
    for batch in batches:
        results = {
            name: state.advance(batch, f"_tries_{name}")
            for name, state in states.items()
        }
        for name, (successes, _) in results.items():
            batch = batch.append_column(name, pa.array(successes, pa.int32()))
        yield batch.append_column("balance_after", pa.array(results["takes"][1]))


@dataclass
class _DepletionState:
    """Opening balances per slice, plus the slice and balance carried over from the previous batch."""

    at_cuts: dict[_SliceKey, int]
    last_slice: _SliceKey | None = None
    balance: int = 0

    def advance(self, batch: pa.RecordBatch, attempts_col: str) -> np.ndarray:
        """Process a batch and return a (2, n) array of successful attempts and resulting balances."""
        results = np.zeros((2, len(batch)), np.int64)
        active_rows = np.flatnonzero(batch[attempts_col].to_numpy())
        if not len(active_rows):
            return results
        product_ids, slice_ids, opening, quantity, attempts = (
            batch[name].to_numpy()[active_rows].astype(np.int64)
            for name in (*_STEP_COLUMNS, attempts_col)
        )
        is_run_start = _slice_start_mask(product_ids, slice_ids)
        for row in np.flatnonzero(is_run_start & (slice_ids >= 0)):
            opening[row] = self.at_cuts[product_ids[row], slice_ids[row]]
        if (product_ids[0], slice_ids[0]) == self.last_slice:
            opening[0] = self.balance
        is_recount = attempts == RECOUNT
        is_run_start |= is_recount
        openings = np.where(is_recount, quantity, opening)[is_run_start]
        results[:, active_rows] = _deplete_runs(
            is_run_start, openings, np.maximum(attempts, 0), quantity
        )
        self.last_slice, self.balance = (product_ids[-1], slice_ids[-1]), results[
            1, active_rows[-1]
        ]
        return results


def _slice_start_mask(product_ids: np.ndarray, slice_ids: np.ndarray) -> np.ndarray:
    return np.append(
        True, (product_ids[1:] != product_ids[:-1]) | (slice_ids[1:] != slice_ids[:-1])
    )


def _deplete_runs(
    is_run_start: np.ndarray,
    openings: np.ndarray,
    attempts: np.ndarray,
    quantity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return successful attempts and balances per row, starting each run from its opening balance."""
    run_ids = np.cumsum(is_run_start) - 1

    def cumsum_by_run(amounts: np.ndarray) -> np.ndarray:
        sums = np.cumsum(amounts)
        return sums - (sums - amounts)[is_run_start][run_ids]

    demand = attempts * quantity
    projected_balance = openings[run_ids] - cumsum_by_run(demand)
    has_shortfall = (attempts > 0) & (
        np.minimum(projected_balance, projected_balance + demand - quantity) < 0
    )
    rejection_seen = cumsum_by_run(has_shortfall) > 0
    successes = np.where(rejection_seen, 0, attempts)
    balance_at_rejection = openings[run_ids] - cumsum_by_run(successes * quantity)
    max_balance = balance_at_rejection - cumsum_by_run(
        np.minimum(demand, 0) * rejection_seen
    )
    unresolved = np.flatnonzero(rejection_seen & (quantity <= max_balance))
    columns = run_ids, balance_at_rejection, attempts, quantity
    successes[unresolved] = _deplete_sequentially(
        *(column[unresolved].tolist() for column in columns)
    )
    return successes, openings[run_ids] - cumsum_by_run(successes * quantity)


def _deplete_sequentially(*columns: list[int]) -> list[int]:
    successes, current_run_id, balance = [], None, 0
    for run_id, opening, attempts, quantity in zip(*columns):
        if run_id != current_run_id:
            current_run_id, balance = run_id, opening
        success_count = 0
        while success_count < attempts and balance >= quantity:
            balance -= quantity
            success_count += 1
        successes.append(success_count)
    return successes


@dataclass
class _SliceSimulation:
    """A simulation of one slice from a guessed opening balance.

    Every decision stays the same if the opening balance is up to ``margin`` lower, or less than
    ``shortage`` higher. Decisions after a recount are independent of the opening balance.
    """

    opening: int
    closing: int
    margin: int = sys.maxsize
    shortage: int = sys.maxsize
    recounted: bool = False

    def advance(self, attempts: np.ndarray, quantity: np.ndarray) -> None:
        if len(recount_rows := np.flatnonzero(attempts == RECOUNT)):
            self.closing, self.recounted = int(quantity[recount_rows[-1]]), True
            attempts = np.maximum(attempts[recount_rows[-1] :], 0)
            quantity = quantity[recount_rows[-1] :]
        is_run_start = np.arange(len(attempts)) == 0
        successes, balances = _deplete_runs(
            is_run_start, np.array([self.closing]), attempts, quantity
        )
        min_balances = np.minimum(balances, balances + (successes - 1) * quantity)
        self.margin = int(min_balances[successes > 0].min(initial=self.margin))
        self.shortage = int(
            (quantity - balances)[successes < attempts].min(initial=self.shortage)
        )
        self.closing = int(balances[-1])

    def closing_from(self, opening: int) -> int | None:
        """Return the exact closing balance for ``opening``, or None if outside the valid range."""
        if self.recounted:
            return self.closing
        delta = opening - self.opening
        return self.closing + delta if -self.margin <= delta < self.shortage else None


def _simulate_slices(
    batches: Iterator[pa.RecordBatch], guesses: dict[_SliceKey, set[int]]
) -> Iterator[pa.RecordBatch]:
    """Simulate each slice from its guessed openings, defaulting to the stored balance and zero."""
    simulations: dict[tuple[_SliceKey, int], list[_SliceSimulation]] = {}
    for batch in batches:
        product_ids, slice_ids, opening, quantity, attempts = (
            column.to_numpy().astype(np.int64) for column in batch.columns
        )
        for start, end in pairwise(
            [*np.flatnonzero(_slice_start_mask(product_ids, slice_ids)), len(batch)]
        ):
            key, stored_balance = (int(product_ids[start]), int(slice_ids[start])), int(
                opening[start]
            )
            if (key, stored_balance) not in simulations:
                slice_guesses = guesses.get(key, {stored_balance, 0})
                simulations[key, stored_balance] = [
                    _SliceSimulation(guess, guess) for guess in slice_guesses
                ]
            for simulation in simulations[key, stored_balance]:
                simulation.advance(attempts[start:end], quantity[start:end])
    rows = [
        (*key, stored_balance, *map(int, vars(simulation).values()))
        for (key, stored_balance), slice_simulations in simulations.items()
        for simulation in slice_simulations
    ]
    if rows:
        names = [column.split()[0] for column in _SIMULATION_SCHEMA.split(", ")]
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*rows)], names=names
        )


@dataclass
class _SplitProduct:
    """The simulations run so far on the slices of one product."""

    stored: int
    trials: dict[int, list[_SliceSimulation]] = field(
        default_factory=lambda: defaultdict(list)
    )

    def chain(self) -> tuple[dict[int, int], dict[int, set[int]]]:
        """Return the resolved opening balances and the next guesses, both keyed by slice."""
        slice_ids = sorted(self.trials)
        balance = last_resolved = self.stored
        resolved, guesses = {slice_ids[0]: balance}, {}
        for slice_id, next_slice_id in zip(slice_ids, slice_ids[1:]):
            if new_guesses := {
                b
                for b in (balance, last_resolved)
                if self._closing(slice_id, b) is None
            }:
                guesses[slice_id] = new_guesses
            closing = self._closing(slice_id, balance)
            balance = self._estimate(slice_id, balance) if closing is None else closing
            if not guesses:
                resolved[next_slice_id] = last_resolved = balance
        return resolved, guesses

    def _closing(self, slice_id: int, opening: int) -> int | None:
        closings = (
            simulation.closing_from(opening) for simulation in self.trials[slice_id]
        )
        return next((closing for closing in closings if closing is not None), None)

    def _estimate(self, slice_id: int, opening: int) -> int:
        def distance_below(simulation: _SliceSimulation) -> float:
            return (
                opening - simulation.opening
                if simulation.opening <= opening
                else math.inf
            )

        return min(self.trials[slice_id], key=distance_below).closing


def _resolve_opening_balances(steps: DataFrame) -> dict[_SliceKey, int]:
    """Compute the exact opening balance of every slice, collecting only a few rows per slice."""
    products: dict[int, _SplitProduct] = {}
    guesses: dict[_SliceKey, set[int]] = {}
    unresolved_steps = steps
    while True:
        simulations = unresolved_steps.mapInArrow(
            partial(_simulate_slices, guesses=guesses), _SIMULATION_SCHEMA
        )
        for product_id, slice_id, stored_balance, *fields in simulations.collect():
            products.setdefault(product_id, _SplitProduct(stored_balance)).trials[
                slice_id
            ].append(_SliceSimulation(*fields))
        openings, guesses = {}, {}
        for product_id, split_product in products.items():
            resolved, new_guesses = split_product.chain()
            openings |= {
                (product_id, slice_id): value for slice_id, value in resolved.items()
            }
            guesses |= {
                (product_id, slice_id): values
                for slice_id, values in new_guesses.items()
            }
        if not guesses:
            return openings
        unresolved_steps = steps.filter(
            col(SLICE_COLUMN).isin([slice_id for _, slice_id in guesses])
        )
