"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null values and their zero-based boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_by_offsets(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the items between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` each. A larger value is never split."""
    _, offsets = flatten(values)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive runs with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


class PerWorker:
    """Lazily builds an expensive object from broadcast data and caches it per Python worker.

    The cache must only affect performance: a task must produce the same rows on a new worker.
    """

    def __init__(
        self, spark: SparkSession, data: Any, factory: Callable[[Any], Any]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = factory

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]
