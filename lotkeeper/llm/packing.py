"""Best-two-fit bin packing of documents into training sequences. Documents that fit are not split.

Each sequence is filled greedily, longest piece first. Its shortest piece is then repeatedly swapped
for two unpacked pieces, as long as the swap leaves less unused capacity (Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm", 1991).

Pieces are hash-partitioned into groups of bounded size, which are packed in parallel. Each group
mirrors the corpus's length distribution, so partitioning wastes less than one sequence per group.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from lotkeeper.llm.arrays import sizes_to_offsets, split_by_offsets, members
from lotkeeper.llm.documents import doc_id
from lotkeeper.llm.tokenizer import DocumentEncoder, sanitize_text
from lotkeeper.operators.skew import HotKeys
from lotkeeper.sources.scratch import materialize

GROUP_SIZE = 2**15


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Every piece of a document except the first is full. A null or empty text yields only ``end_id``.
    Rows are processed independently, regardless of id or duplicates. Other columns are ignored.

    Returns:
        ``doc_id``; the zero-based ``piece`` index; ``start``, its token offset in the document;
        ``length``; and ``ids``, the token ids as little-endian unsigned 32-bit integers.
    """
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_file, end_id)
    return documents.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        partial(_pieces, encoder=encoder, capacity=capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Pieces of equal length are ordered by ``doc_id, piece``, null ids last, so the result does not
    depend on input partitioning. The exception is a row with too many duplicates for one task,
    which is salted by physical position. All duplicates are packed. Empty input returns no rows,
    and a length that is null or outside 1 to ``capacity`` raises ``ValueError``.

    Args:
        pieces: Rows with ``doc_id, piece, length``. Other columns are passed through.
        group_size: Average number of pieces per packing group.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    total_count, valid_count = pieces.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )
    num_groups = max(1, math.ceil(total_count / group_size))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence_indices, offsets = best_two_fit(group["length"].to_numpy(), capacity)
        sequence_ids = sequence_indices * num_groups + key[0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    bucketed = pieces.select(
        pmod(_salted_piece_hash(pieces), num_groups).alias("group"),
        *("doc_id", "piece", "length"),
        struct("*").alias("row"),
    )
    schema = bucketed.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema
    packed = bucketed.groupBy("group").applyInArrow(pack_group, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths between 1 and ``capacity``; return the sequence index and offset of each."""
    remaining = _RemainingLengths(lengths, capacity)
    packed_lengths, piece_counts = [], []
    while sequence := _fill_next_sequence(remaining, capacity):
        packed_lengths += sequence
        piece_counts.append(len(sequence))
    sequence_indices, positions = members(np.array(piece_counts, np.int64))
    starts = sizes_to_offsets(np.array(packed_lengths, np.int64))[:-1]
    offsets = starts - starts[np.arange(len(packed_lengths)) - positions]
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return sequence_indices[packed_indices], offsets[packed_indices]


def _salted_piece_hash(pieces: DataFrame) -> Column:
    """Hash each materialized piece by its key, salting hot keys by row position to avoid skew."""
    key_columns = ["doc_id", "piece", "length"]
    salted_hash = xxhash64(monotonically_increasing_id())
    return when(HotKeys.find(pieces, key_columns).matches(), salted_hash).otherwise(
        xxhash64(*key_columns)
    )


class _RemainingLengths:
    """Multiset of unpacked lengths, indexed by a bitset and its mirror image for pair lookups."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.bincount(lengths, minlength=capacity + 1).tolist()
        self._present = self._mirrored = 0
        for length in np.unique(lengths).tolist():
            self._flip(length)

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            self._flip(length)
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            self._flip(length)
        self._counts[length] += 1

    def longest(self, free_space: int) -> int | None:
        """Return the longest remaining length that fits in ``free_space``, if any."""
        return _highest_set_bit(self._present, free_space)

    def tightest_two(self, free_space: int, lower_bound: int) -> tuple[int, int] | None:
        """Return the pair with the largest sum above ``lower_bound`` that fits in ``free_space``.

        Ties are broken by the most balanced pair, which saves short pieces for later gaps.
        """
        shortest = (self._present & -self._present).bit_length() - 1
        for total in range(free_space, max(lower_bound, 2 * shortest - 1), -1):
            has_complement = self._present & (
                self._mirrored >> (self._capacity - total)
            )
            half = total // 2
            exclude_half = 2 * half == total and self._counts[half] < 2
            if shorter := _highest_set_bit(has_complement, half - exclude_half):
                return total - shorter, shorter
        return None

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)


def _fill_next_sequence(remaining: _RemainingLengths, capacity: int) -> list[int]:
    """Remove and return the piece lengths for the next sequence, longest first."""
    sequence, free_space = [], capacity
    while length := remaining.longest(free_space):
        sequence.append(remaining.take(length))
        free_space -= length
    while len(sequence) > 1 and (
        pair := remaining.tightest_two(free_space + sequence[-1], sequence[-1])
    ):
        free_space += sequence[-1] - sum(pair)
        remaining.put_back(sequence.pop())
        sequence = sorted([*sequence, *map(remaining.take, pair)], reverse=True)
    return sequence


def _highest_set_bit(bits: int, limit: int) -> int | None:
    masked = bits & ((2 << limit) - 1)
    return masked.bit_length() - 1 if masked else None


def _pieces(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, token_ids, offsets in encoder.encode(batch["text"]):
            num_full_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            doc_indices, piece_indices = members(num_full_pieces + 1)
            ends = remainders[doc_indices] + 1 + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": split_by_offsets(
                        token_ids.astype("<u4"), sizes_to_offsets(ends - starts)
                    ),
                }
            )
