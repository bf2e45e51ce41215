"""Vectorized sorting and comparison of substrings of a shared buffer, seven bytes at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotkeeper.llm.arrays import sizes_to_offsets

_BYTES_PER_KEY = 7
_PREFIX_MASKS = np.array(
    [2**64 - 256 ** (8 - size) for size in range(_BYTES_PER_KEY + 1)], np.uint64
)
_BYTE_PLACE_VALUES = np.array([256**place for place in range(8)], np.uint64)


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, big-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


@dataclass(frozen=True)
class Substrings:
    """Substrings defined by start offset and length in a buffer's ``sliding_uint64_words`` view."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def sort(self, indices: np.ndarray) -> np.ndarray:
        """Return the given substring indices in lexicographic byte order, using multikey quicksort.

        Each range is partitioned three ways around a pivot key, and only the equal partition
        advances to the next key (Bentley and Sedgewick, 1997). Each iteration processes all
        unsorted ranges together.
        """
        order = indices.copy()
        positions = np.arange(len(indices))
        sizes = np.array([len(indices)])
        depths = np.array([0])
        keys = self._keys(indices, np.zeros_like(indices))
        rng = np.random.default_rng(0)
        while len(positions):
            range_ids = np.repeat(np.arange(len(sizes)), sizes)
            pivots = keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            pivot_per_key = pivots[range_ids]
            partition_ids = (
                3 * range_ids + (keys >= pivot_per_key) + (keys > pivot_per_key)
            )
            perm = np.argsort(
                partition_ids.astype(np.min_scalar_type(3 * len(sizes))), kind="stable"
            )
            order[positions] = order[positions[perm]]
            sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
            depths = (depths[:, None] + [0, _BYTES_PER_KEY, 0]).ravel()
            is_unsorted = sizes > 1
            is_unsorted[1::3] &= _decode_key_lengths(pivots) == _BYTES_PER_KEY
            active_mask = np.repeat(is_unsorted, sizes)
            positions = positions[active_mask]
            perm = perm[active_mask]
            tied = np.flatnonzero((keys == pivot_per_key)[perm])
            keys = keys[perm]
            keys[tied] = self._keys(
                order[positions[tied]], depths[partition_ids[perm[tied]]]
            )
            sizes = sizes[is_unsorted]
            depths = depths[is_unsorted]
        return order

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bytes, of each pair of substrings."""
        lcp, pairs = np.zeros(len(left), np.int64), np.arange(len(left))
        while len(pairs):
            left_keys, right_keys = (
                self._keys(side[pairs], lcp[pairs]) for side in (left, right)
            )
            matched = 8 - np.searchsorted(
                _BYTE_PLACE_VALUES, left_keys ^ right_keys, "right"
            )
            step = np.minimum(
                matched,
                np.minimum(
                    _decode_key_lengths(left_keys), _decode_key_lengths(right_keys)
                ),
            )
            lcp[pairs] += step
            pairs = pairs[step == _BYTES_PER_KEY]
        return lcp

    def shared_with_previous(self, order: np.ndarray) -> np.ndarray:
        """Return each substring's LCP length with its predecessor in ``order``, or 0 for the first."""
        return np.append(0, self.common_prefixes(order[:-1], order[1:]))[: len(order)]

    def leading_keys(self) -> np.ndarray:
        """Return each substring's prefix key. Unequal keys sort in the same order as their strings."""
        return self._keys(np.arange(len(self.starts)), np.zeros_like(self.starts))

    def _keys(self, indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Pack up to seven bytes and a length byte, so a prefix sorts before longer strings."""
        sizes = np.minimum(self.lengths[indices] - depths, _BYTES_PER_KEY)
        prefixes = self.words[self.starts[indices] + depths] & _PREFIX_MASKS[sizes]
        return prefixes | sizes.astype(np.uint64)


def _decode_key_lengths(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFF).astype(np.int64)
