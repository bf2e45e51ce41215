"""Tests for exact substring deduplication, checked against a brute-force sliding window count."""

import os.path
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotkeeper.llm import suffix_dedup
from lotkeeper.llm.arrays import PerWorker, sizes_to_offsets
from lotkeeper.llm.substrings import Substrings, sliding_uint64_words
from lotkeeper.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def assert_matches_brute_force(df, rows, length, **options):
    result = remove_repeated_passages(df, length, **options).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept) for row in result
    )
    assert actual == Counter(brute_force_substring_dedup(rows, length))


def make_duplicate_passage_rows():
    """Return rows that repeat passages below, at and above the length threshold in varied contexts."""
    rng = random.Random(0)
    passages = [
        "".join(rng.choices("abcdefgh ", k=size)) for size in (150, 199, 200, 201, 450)
    ]
    rows = [
        (
            n,
            f"{generate_text(rng.randint(0, 40), n)}{passages[n % 5]}{generate_text(rng.randint(0, 40), -n - 1)}",
        )
        for n in range(400)
    ]
    repeated_text = generate_text(50, "twice")
    cross_boundary_text = (
        generate_text(40_000, "very long")
        .encode()[65_400:65_700]
        .decode(errors="ignore")
    )
    return [
        *rows,
        *[(500 + n, generate_text(100, "copy")) for n in range(150)],
        (700, f"{repeated_text}|{generate_text(9, 1)}|{repeated_text}"),
        (701, "ab " * 67),
        (702, "cd " * 68),
        (703, cross_boundary_text),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "bucket_bytes", [2**24, 2**17], ids=["one bucket", "many buckets"]
)
def test_substring_dedup_matches_brute_force(spark, bucket_bytes):
    rows = make_duplicate_passage_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_matches_brute_force(docs_df, rows, 200, bucket_bytes=bucket_bytes)


def test_extra_buckets_add_passes_without_growing_broadcast(spark, monkeypatch):
    broadcasts = []

    def spy_per_worker(session, splitters, build):
        broadcasts.append(splitters)
        return PerWorker(session, splitters, build)

    monkeypatch.setattr(suffix_dedup, "MAX_BUCKETS_PER_PASS", 3)
    monkeypatch.setattr(suffix_dedup, "PerWorker", spy_per_worker)
    hot_text = generate_text(100, "crowd").encode()[:203].decode(errors="ignore")
    rows = [
        *make_duplicate_passage_rows(),
        *[(1000 + n, hot_text) for n in range(4000)],
    ]
    assert_matches_brute_force(
        documents(spark, rows), rows, 200, bucket_bytes=2**17, passes=1
    )
    assert max(map(len, broadcasts)) == 4
    assert any(
        last - first > 3 for splitters in broadcasts for first, last, _ in splitters
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "a\0")]
)
def test_finds_duplicates_across_skewed_bucket_boundaries(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 3 * length))))
        for n in range(24)
    ]
    assert_matches_brute_force(
        documents(spark, rows, 1), rows, length, bucket_bytes=200, passes=1
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 7]), max_size=6).map(b"".join)
    )
)
def test_substring_order_and_common_prefixes_match_python_bytes(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    words = sliding_uint64_words(np.frombuffer(b"".join(strings), np.uint8))
    substrings = Substrings(words, sizes_to_offsets(lengths)[:-1], lengths)
    order = substrings.sort(np.arange(len(strings)))
    sorted_strings = sorted(strings)
    assert [strings[i] for i in order] == sorted_strings
    assert substrings.shared_with_previous(order).tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
