"""Tests for sequence packing: no lost tokens, no overflow and little unused capacity."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotkeeper.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_sequences,
)
from tests.llm.support import (
    to_multiset,
    documents,
    library_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CAPACITY = 256
ROWS = [
    *[(doc_id, generate_text(doc_id % 90, doc_id)) for doc_id in range(300)],
    *[(400 + extra, " a" * (CAPACITY - 2 + extra)) for extra in range(3)],
    *make_edge_case_rows(),
]


def compute_expected_chunks():
    for doc_id, text in ROWS:
        ids = [*library_ids(text), 0]
        ends = range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def test_sequences_contain_every_chunk_exactly_once(spark):
    chunks_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, ROWS)), CAPACITY
    )
    packed_df = pack_sequences(
        chunks_df.selectExpr("*", "'mine' AS group", "'mine' AS offset"), CAPACITY, 400
    )
    expected = list(compute_expected_chunks())
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    sequences = assemble_sequences(packed_df).collect()
    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in sequences
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], CAPACITY])
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[4]) for chunk in expected)
    assert len(sequences) <= sum(chunk[3] for chunk in expected) / CAPACITY * 1.02


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    expected_df, actual_df = (
        pack_sequences(df, 10, group_size=100)
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert to_multiset(expected_df, "*") == to_multiset(actual_df, "*")


def test_skewed_identical_chunks_are_spread_across_all_groups(slicing_spark):
    chunks_df = slicing_spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece", "id % 3 + 1 AS length"
    )
    packed_df = pack_sequences(chunks_df, 10, group_size=300)
    assert to_multiset(packed_df, "doc_id", "length") == to_multiset(
        chunks_df, "doc_id", "length"
    )
    group_counts = to_multiset(
        packed_df.filter("doc_id IS NULL"), packed_df.sequence_id % 10
    )
    assert len(group_counts) == 10 and max(group_counts.values()) < 150


def test_two_chunks_replace_shortest_when_greedy_fill_leaves_gap():
    sequence_ids, _ = best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)
    assert sequence_ids.tolist() == [0, 1, 0, 0, 1, 1]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_sequences_are_contiguous_and_within_capacity(lengths):
    sequence_ids, offsets = best_two_fit(np.array(lengths, np.int64), 30)
    token_counts = Counter()
    for sequence_id, offset, length in sorted(zip(sequence_ids, offsets, lengths)):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert all(count <= 30 for count in token_counts.values())
    assert sum(count <= 15 for count in token_counts.values()) <= 1


def test_packing_is_near_optimal_for_realistic_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 20_000).astype(np.int64) % 2048 + 1
    )
    sequence_ids, _ = best_two_fit(lengths, 2048)
    assert sequence_ids.max() + 1 <= math.ceil(lengths.sum() / 2048) * 1.002


def test_oversized_chunk_raises(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(
            spark.range(10, 12).selectExpr(
                "id AS doc_id", "0 AS piece", "id AS length"
            ),
            10,
        )


def test_empty_input(spark):
    assert pack_sequences(tokenize_and_split(documents(spark, []))).collect() == []
