"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from lotkeeper.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_formatted_plan

LONG_TEXT = generate_text(2000, "original")
ROWS = [
    *[(n, generate_text(40, n)) for n in range(20)],
    *[(30 + n, f"{LONG_TEXT} {generate_text(3, n)}") for n in range(6)],
    (None, LONG_TEXT),
    (40, "Two  WORDS"),
    (41, "two\x0bwords\n"),
    (42, "two\u00a0words"),
    *make_edge_case_rows(),
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def expected():
    """Return each row's id and fingerprint, plus the minimum fingerprint and id in its group."""
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(set(fingerprints), 4)
    )
    rows = [
        (doc_id, fingerprint, components[fingerprint])
        for (doc_id, _), fingerprint in zip(ROWS, fingerprints)
    ]
    return [
        (
            *row,
            min(
                (
                    doc_id
                    for doc_id, _, root in rows
                    if root == row[2] and doc_id is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]


def test_groups_match_brute_force(spark, expected):
    groups = group_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == Counter(
        (doc_id, fingerprint, group_id) for doc_id, fingerprint, _, group_id in expected
    )
    assert {group_id for doc_id, _, group_id in groups if doc_id in range(30, 36)} == {
        30
    }


def test_keeps_one_row_per_group(slicing_spark, expected):
    docs_df = with_conflicting_columns(documents(slicing_spark, ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert (
        len(re.findall(r"\) Exchange\nInput .*\brow#", get_formatted_plan(deduped_df)))
        == 1
    )
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (group_id,) for _, group_id in {row[2:] for row in expected}
    )


@pytest.mark.parametrize(
    "tile_size", [8192, 4], ids=["one segment", "segments and split tiles"]
)
def test_edges_preserve_connectivity_of_chains_and_dense_clusters(spark, tile_size):
    rng = random.Random(1)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(20):
            value ^= sum(
                2**bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            values.add(value)
    values |= {value ^ low_bits for low_bits in range(256)}
    signed = [value - 2**64 * (value >> 63) for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, 4, tile_size).collect()
    pairs = brute_force_near_pairs(signed, 4)
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, pairs
    )
    assert len(edges) < len(pairs) / 4


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
