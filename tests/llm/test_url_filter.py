"""Tests for URL filtering: rules on hand-written cases and the model on held-out URLs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from lotkeeper.llm.queries import URL_RULES
from lotkeeper.llm.url_filter import (
    ALLOW,
    BLOCK,
    MAX_GRAMS,
    apply_url_rules,
    classify_urls,
    train_url_model,
)
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

# All URLs are synthetic.
URL_RULE_CASES = [
    (
        "https://A.Example.ORG/es/1?x#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
    ("http://example.org?to=/es/", "example.org", "", None, None),
    ("http://example.org:80/", "example.org:80", "/", None, None),
    ("x://com/de/a://b.org/", "com", "/de/a://b.org/", "com/de/", BLOCK),
    ("http://É.example.com/fr/\n#", "É.example.com", "/fr/\n", "com/fr/", ALLOW),
    ("http://telecom/de/", "telecom", "/de/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    *[(None, "", "", None, None)] * 2,
    ("://example.net/" + "a" * 600_000, "example.net", "/" + "a" * 600_000, None, None),
]


def example(number):
    rng = random.Random(number)
    if number % 3:
        return (
            f"https://{generate_text(1, number)}.example.net/{generate_text(1, -number)}/{number}",
            ALLOW,
        )
    spam_prefix = "-".join(
        rng.sample(["win", "cash", "free", "pills", "bet", "cheap"], 2)
    )
    return (
        f"https://{spam_prefix}{rng.randint(1, 99)}.example.net/{generate_text(1, -number)}/{number}",
        BLOCK,
    )


def examples(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string").coalesce(2)


def pages(spark):
    return with_conflicting_columns(
        examples(spark, [(row[0], None) for row in URL_RULE_CASES]).select("url")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(900)), (None, BLOCK), ("http://example.net", None)]
    return train_url_model(examples(spark, rows))


def test_applies_longest_matching_rule(spark):
    result_df = apply_url_rules(pages(spark), URL_RULES)
    assert to_multiset(result_df, "url", "host", "path", "rule", "verdict") == Counter(
        URL_RULE_CASES
    )


def test_rules_take_precedence_and_model_classifies_unmatched_urls(spark, model):
    for threshold, model_verdict in ((-1, BLOCK), (1, ALLOW)):
        result_df = classify_urls(pages(spark), URL_RULES, model, threshold)
        assert to_multiset(result_df, "url", "verdict") == Counter(
            (r[0], r[4] or model_verdict) for r in URL_RULE_CASES
        )


def test_model_is_accurate_and_calibrated_on_held_out_urls(spark, model):
    held_out_labels = dict(map(example, range(1000, 1600)))
    predictions = classify_urls(
        examples(spark, held_out_labels.items()), [], model
    ).collect()
    assert (
        np.mean([row.verdict == held_out_labels[row.url] for row in predictions])
        >= 0.98
    )
    assert np.mean([row.rejection for row in predictions]) == pytest.approx(
        1 / 3, abs=0.03
    )


def test_log_ratio_matches_reference_ngram_models(spark):
    examples_df = examples(spark, [*map(example, range(60))])
    train_rows = examples_df.filter(pmod(xxhash64("url"), 5) != 0).collect()

    def extract_ngrams(url):
        symbols = (None, None, *url.encode(), None)
        ends = range(3, len(symbols) + 1)
        return [[symbols[end - size : end] for size in (1, 2, 3)] for end in ends]

    def compute_log_probs(url, verdict):
        counts = Counter(
            g
            for u, v in train_rows
            if v == verdict
            for ngrams in extract_ngrams(u)
            for g in ngrams
        )
        for ngrams in extract_ngrams(url):
            probability = 1 / 257
            for ngram in ngrams:
                context_counts = {
                    other: n for other, n in counts.items() if other[:-1] == ngram[:-1]
                }
                denominator = sum(context_counts.values()) + len(context_counts)
                discounted_probs = {
                    other: n / denominator
                    for other, n in context_counts.items()
                    if n > 1
                }
                probability = (
                    discounted_probs.get(ngram, 0)
                    + (1 - sum(discounted_probs.values())) * probability
                )
            yield math.log(probability)

    url = "https://free-kalo.example.net/z"
    expected = np.mean([*compute_log_probs(url, BLOCK)]) - np.mean(
        [*compute_log_probs(url, ALLOW)]
    )
    log_ratio = train_url_model(examples_df, order=2).log_ratio()
    assert examples(spark, [(url, None)]).select(log_ratio).first()[0] == pytest.approx(
        expected
    )


def test_hot_host_does_not_evict_ngrams_of_other_hosts(spark):
    examples_df = examples(spark, [*map(example, range(300))])
    url_col = concat(lit("https://crowded.example.net/articles/"), "id").alias("url")
    hot_host_df = spark.range(20_000).select(url_col, lit(BLOCK))
    baseline_model = train_url_model(examples_df)
    skewed_model = train_url_model(examples_df.union(hot_host_df))
    assert len(baseline_model.rejected.shares.keys) > 0
    assert (
        len(
            np.setdiff1d(
                baseline_model.rejected.shares.keys, skewed_model.rejected.shares.keys
            )
        )
        == 0
    )


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_model_over_max_grams_is_not_collected_and_gives_same_predictions(
    request, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    examples_df = examples(spark, [*map(example, range(300))])
    urls = [
        row[0]
        for row in (*URL_RULE_CASES, *map(example, [*range(1000, 1100), *[999] * 100]))
    ]
    held_out_df = with_conflicting_columns(
        examples(spark, [(url, None) for url in urls]).select("url")
    )
    expected = (
        classify_urls(held_out_df, URL_RULES, train_url_model(examples_df))
        .toArrow()
        .sort_by("url")
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            type(examples_df),
            "toArrow",
            lambda _: pytest.fail("The grams were collected"),
        )
        actual = classify_urls(
            held_out_df, URL_RULES, train_url_model(examples_df, max_grams=500)
        )
    actual = actual.toArrow().sort_by("url")
    assert actual.column_names == expected.column_names
    assert (
        actual.drop("rejection").to_pylist() == expected.drop("rejection").to_pylist()
    )
    np.testing.assert_allclose(actual["rejection"], expected["rejection"], rtol=1e-8)


@pytest.mark.parametrize("max_grams", [MAX_GRAMS, 0])
@pytest.mark.parametrize("rows", [[], [example(3 * n) for n in range(20)]])
def test_model_defaults_to_allow_when_a_class_has_no_examples(spark, rows, max_grams):
    untrained_model = train_url_model(examples(spark, rows), max_grams=max_grams)
    result_df = classify_urls(pages(spark), [], untrained_model)
    assert set(to_multiset(result_df, "rejection", "verdict")) == {(0.5, ALLOW)}
    assert (
        classify_urls(examples(spark, []), URL_RULES, untrained_model).collect() == []
    )
