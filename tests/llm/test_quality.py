"""Tests for the quality classifier, evaluated on held-out documents."""

import numpy as np
import pytest

from lotkeeper.llm import quality
from lotkeeper.llm.quality import HashedNgramFeatures, FtrlSettings, train_quality_model
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def example(doc_id):
    """Return a labelled example: clean prose (label 1) or deliberately corrupted text (label 0)."""
    words = generate_text(20 + doc_id % 70, doc_id).split()
    corrupted = {
        0: "!! ".join(words).upper(),
        1: " | ".join(words),
        2: " ".join(f"{word}{doc_id} " * 15 for word in words[:4]),
    }
    return (
        doc_id,
        corrupted.get(doc_id % 7, " ".join(words)),
        int(doc_id % 7 not in corrupted),
    )


EXAMPLES = [example(doc_id) for doc_id in range(600)]
ROWS = [*(row[:2] for row in EXAMPLES), *make_edge_case_rows()]
LABELS = [
    *((doc_id, label) for doc_id, _, label in EXAMPLES[:300]),
    (0, 0),
    (1, None),
    (None, 1),
]


def labels(spark, rows=LABELS):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(2)


@pytest.fixture(scope="module", autouse=True)
def small_shards():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_EXAMPLES_PER_SHARD", 100)
        yield


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        with_conflicting_columns(documents(spark, ROWS)), labels(spark), 250
    )


def test_classifies_held_out_documents_and_scores_edge_cases(spark, model):
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    assert len(scored_rows) == len(ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[901] == scores[902]
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, _, label in EXAMPLES[300:]]
        )
        >= 0.98
    )


def test_training_is_independent_of_input_order_and_partitioning(spark, model):
    retrained_model = train_quality_model(
        documents(spark, ROWS[::-1], 1), labels(spark, LABELS[::-1]), 250
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_features_include_end_of_long_text():
    text = generate_text(50_000, 1).encode()
    assert not np.array_equal(
        HashedNgramFeatures().of(text)[1], HashedNgramFeatures().of(text + b" ???")[1]
    )


def test_ftrl_update_matches_expected_state_and_weights():
    ftrl = FtrlSettings(alpha=0.5, beta=1, l1=0.2, l2=1)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([2.0, 0.2]), label=1)
    assert state == pytest.approx(np.array([[-1, 0, -0.1], [1, 0, 0.01]]))
    assert ftrl.weights(*state) == pytest.approx([0.8 / 5, 0, 0])


def test_empty_training_set_keeps_all_documents(spark):
    untrained_model = train_quality_model(documents(spark, []), labels(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert untrained_model.keep(documents(spark, ROWS)).count() == len(ROWS)
