"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

import re
import string
from collections import Counter

import pytest

from lotkeeper.llm.decontamination import drop_contaminated, find_contamination
from lotkeeper.sources.scratch import materialize
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark questions and answers.
QUESTION = generate_text(25, "question")
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{generate_text(3, 'lead')} {' '.join(QUESTION.split()[5:17])}"),
    (3, "Blue, green?"),
    (3, "forty two"),
    (4, "la la la"),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
]
ROWS = [
    (1, f"Ünï: {QUESTION.replace('k', 'K').replace(' ', ' -- ')}!"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[15:])),
    (4, "BLUE\ngreen; forty_two, blue greenish"),
    (5, "la la la la la"),
    (6, "a nameless item"),
    *[(7, QUESTION)] * 2,
    (7, "the same id, but clean"),
    (None, f"{QUESTION} blue green"),
    *make_edge_case_rows(),
]


def split_words(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        size = min(10, len(item))
        windows = (
            [item[i : i + size] for i in range(len(item) - size + 1)] if item else []
        )
        for i in range(len(words)):
            if words[i : i + size] in windows:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@pytest.mark.parametrize(
    "max_window_bytes", [2**20, 600], ids=["one automaton", "in parts"]
)
def test_contamination_matches_brute_force(spark, max_window_bytes):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    result = find_contamination(
        docs_df, benchmark(spark), 10, max_window_bytes
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result
    ) == Counter((doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS)
    assert {(r.hits, r["a.b"]) for r in result} == {("mine", "mine")}


def test_span_offsets_refer_to_original_text(spark):
    text = "漢字 😀 (BLUE,\n  Green) and é forty-two."
    (row,) = find_contamination(
        documents(spark, [(1, text)]), benchmark(spark)
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "BLUE,\n  Green",
        "forty-two",
    ]


@pytest.mark.parametrize(
    "max_window_bytes", [2**20, 600], ids=["one automaton", "in parts"]
)
def test_drops_only_contaminated_documents(spark, max_window_bytes):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    clean_df = drop_contaminated(docs_df, benchmark(spark), 10, max_window_bytes)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        r for r in ROWS if not brute_force_contamination(r[1])[1]
    )


def test_extra_passes_materialize_matches_without_text(spark):
    docs_df = materialize(documents(spark, ROWS))
    result_df = find_contamination(docs_df, benchmark(spark), 10, 600)
    assert set(docs_df.inputFiles()) < set(result_df.inputFiles())
    matches_df = spark.read.parquet(
        *set(result_df.inputFiles()) - set(docs_df.inputFiles())
    )
    assert matches_df.columns == ["document", "spans", "item_ids"]
    assert (
        0
        < matches_df.count()
        <= len({row for row in ROWS if brute_force_contamination(row[1])[1]})
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, ROWS), benchmark(spark, [])
    ).count() == len(ROWS)
