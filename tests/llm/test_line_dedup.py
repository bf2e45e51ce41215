"""Tests for line deduplication, checked against a brute-force document frequency count."""

from collections import Counter

import pytest

from lotkeeper.llm.line_dedup import drop_repeated_lines, find_candidate_lines
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

ROWS = [
    (1, "Menu\nfirst text\n\nmenu\nin two"),
    (2, " MENU\t\r\nsecond text\n\nin two\nin two\nin two"),
    (3, "menu"),
    (4, "É\n\n\u00a0menu\n"),
    (5, "é\n \n"),
    (6, "é\nmenu"),
    (None, "menu\nno id"),
    *[(7, "only in a repeated row\nmenu")] * 3,
    *make_edge_case_rows(),
]


def key_of(line):
    return line.encode().strip().lower()


def brute_force_line_dedup(rows, min_documents):
    doc_lines = [(text or "").split("\n") for _, text in rows]
    doc_counts = Counter(
        key for lines in doc_lines for key in set(map(key_of, lines)) if key
    )
    for (doc_id, text), lines in zip(rows, doc_lines):
        kept_lines = [
            line for line in lines if doc_counts[key_of(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    ("session", "max_filter_bytes"),
    [("spark", 2**20), ("slicing_spark", 1)],
    ids=["roomy filter", "saturated filter and salted join"],
)
def test_line_dedup_matches_brute_force(request, session, max_filter_bytes):
    docs_df = with_conflicting_columns(
        documents(request.getfixturevalue(session), ROWS)
    )
    result_df = drop_repeated_lines(docs_df, 3, max_filter_bytes=max_filter_bytes)
    assert to_multiset(result_df, "doc_id", "text", "n_lines", "n_dropped") == Counter(
        brute_force_line_dedup(ROWS, 3)
    )


def test_keep_first_retains_first_occurrence(spark):
    docs_df = documents(spark, [(2, "menu\nb"), (1, "a\nMenu\nmenu"), (3, "menu")])
    result_df = drop_repeated_lines(docs_df, 2, keep_first=True)
    assert sorted(to_multiset(result_df, "doc_id", "text")) == [
        (1, "a\nMenu"),
        (2, "b"),
        (3, ""),
    ]


def test_filters_find_all_duplicates_across_tasks_with_few_false_positives(spark):
    rows = [
        (n, f"own {n}" if n % 20 else f"own {n}\nshared {n % 2000}")
        for n in range(4000)
    ]
    candidates = find_candidate_lines(documents(spark, rows, partitions=4)).collect()
    prefix_counts = Counter(row.key.split()[0] for row in candidates)
    assert prefix_counts.pop(b"shared") == 200
    assert prefix_counts.total() < 0.03 * len(rows)


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
