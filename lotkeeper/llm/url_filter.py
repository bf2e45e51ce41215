"""URL filtering with explicit rules and a character n-gram classifier as the fallback.

One character model is trained on accepted URLs and one on rejected URLs. Each predicts a byte from
the longest n-gram seen at least twice, interpolated with the shorter ones by Witten-Bell smoothing.
The per-byte log-likelihood ratio is converted to a probability by a logistic function fitted on
held-out examples (Platt, 1999).

Model size grows with the training data. Models too large to broadcast are stored in tables and
applied with joins.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from lotkeeper.llm.arrays import iter_chunk_slices, flatten, members, sigmoid
from lotkeeper.llm.documents import text_bytes
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize, releasing_shuffles, temporary

ALLOW, BLOCK = "allow", "block"
MAX_GRAMS = 1_000_000

# N-grams are packed into integers, nine bits per symbol: a byte plus one, or the URL boundary marker.
_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = _SYMBOLS = 257
_MAX_ORDER = 6
_MIN_GRAM_COUNT = 2
_HOLDOUT_MODULUS = 5
_RATIO_DIGITS = 3
_CHUNK_BYTES = 2**19
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def precedence(self) -> tuple[int, int, bool]:
        """Return the rule's sort key. The matching rule with the highest key takes precedence."""
        return len(self.host + self.path), len(self.host), self.verdict == BLOCK


class _SortedLookupTable(NamedTuple):
    """A numeric lookup table over sorted keys that returns 0 for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(query_keys))
        indices = np.minimum(np.searchsorted(self.keys, query_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """A variable-order Markov model.

    Attributes:
        shares: The discounted probability of each retained n-gram given its context.
        taken: The sum of those probabilities per context. The remaining mass backs off to the next
            shorter context.
    """

    order: int
    shares: _SortedLookupTable
    taken: _SortedLookupTable

    def predict(self, longest_grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given the preceding symbols."""
        probability = np.full(len(longest_grams), 1 / _SYMBOLS)
        for grams in _iter_gram_suffixes(longest_grams, self.order):
            backoff_weight = 1 - self.taken.get(grams >> _SYMBOL_BITS)
            probability = self.shares.get(grams) + backoff_weight * probability
        return probability


@dataclass(frozen=True, kw_only=True)
class UrlModel(ABC):
    """Two character models whose log-likelihood ratio is calibrated to a rejection probability."""

    slope: float = 0.0
    intercept: float = 0.0

    @abstractmethod
    def with_log_ratio(self, pages: DataFrame, output_col: str) -> DataFrame:
        """Add the log-likelihood ratio of each page's ``url`` as ``output_col``."""

    def with_rejection(self, pages: DataFrame) -> DataFrame:
        """Add ``rejection``, the calibrated probability that the URL should be rejected."""
        logit = self.slope * col("rejection") + self.intercept
        scored = self.with_log_ratio(pages, "rejection")
        return scored.withColumn("rejection", 1 / (1 + exp(-logit)))


@dataclass(frozen=True)
class BroadcastUrlModel(UrlModel):
    """A URL model small enough to broadcast, so scoring needs no shuffle."""

    accepted: CharacterModel
    rejected: CharacterModel

    @classmethod
    def of(cls, grams: DataFrame, order: int) -> BroadcastUrlModel:
        """Build the model by collecting the n-grams of both classes to the driver."""
        models = []
        for rejected in (False, True):
            class_grams = (
                grams.filter(col("rejected") == rejected).toArrow().sort_by("gram")
            )
            keys, probs, context_mass = (
                class_grams[name].to_numpy() for name in ("gram", "share", "taken")
            )
            contexts, first_indices = np.unique(keys >> _SYMBOL_BITS, return_index=True)
            tables = _SortedLookupTable(keys, probs), _SortedLookupTable(
                contexts, context_mass[first_indices]
            )
            models.append(CharacterModel(order, *tables))
        return cls(*models)

    def log_ratio(self, url_col: str = "url") -> Column:
        """Return the full URL's log-likelihood ratio, rejected over accepted, in nats per byte."""

        @arrow_udf("double")
        def log_ratio(urls: pa.Array) -> pa.Array:
            ratios = np.zeros(len(urls))
            for chunk in iter_chunk_slices(urls, _CHUNK_BYTES):
                url_indices, longest_grams = _extract_longest_grams(
                    urls[chunk], self.accepted.order
                )
                unique_grams, inverse = np.unique_inverse(longest_grams)
                odds = self.rejected.predict(unique_grams) / self.accepted.predict(
                    unique_grams
                )
                ratios[chunk] = np.bincount(
                    url_indices, np.log(odds)[inverse]
                ) / np.bincount(url_indices)
            return pa.array(ratios)

        return log_ratio(_to_model_input(url_col))

    def with_log_ratio(self, pages: DataFrame, output_col: str) -> DataFrame:
        """Score each row without a shuffle."""
        return pages.withColumn(output_col, self.log_ratio())


@dataclass(frozen=True)
class JoinedUrlModel(UrlModel):
    """A URL model of any size, stored in tables that persist until the application ends.

    Attributes:
        shares: ``gram``, ``allow_share`` and ``block_share``; see ``CharacterModel``.
        taken: ``context``, ``allow_taken`` and ``block_taken``; see ``CharacterModel``.
    """

    order: int
    shares: DataFrame
    taken: DataFrame

    @classmethod
    def of(cls, grams: DataFrame, order: int) -> JoinedUrlModel:
        """Build the model by materializing the n-gram tables with one column per class."""

        def pivot_by_verdict(key: Column, value_col: str) -> DataFrame:
            allow = F.max(when(~col("rejected"), col(value_col))).alias(
                f"{ALLOW}_{value_col}"
            )
            block = F.max(when(col("rejected"), col(value_col))).alias(
                f"{BLOCK}_{value_col}"
            )
            return materialize(grams.groupBy(key).agg(allow, block))

        gram_probs = pivot_by_verdict(col("gram"), "share")
        return cls(
            order,
            gram_probs,
            pivot_by_verdict(_ngram_context().alias("context"), "taken"),
        )

    def with_log_ratio(self, pages: DataFrame, output_col: str) -> DataFrame:
        """Eagerly score each distinct URL and join the ratios back, which rereads ``pages``."""
        keyed_pages = pages.select(
            _to_model_input("url").alias("url"), struct("*").alias("row")
        )
        ratios = self._ratios(keyed_pages.select("url").distinct())
        # Pages may have no id, so salt duplicate URLs by their input partition.
        scored = look_up(keyed_pages, ratios, spark_partition_id(), "url")
        row = col("row").withField(output_col, col("ratio"))
        return scored.select(row.alias("row")).select("row.*")

    def _ratios(self, urls: DataFrame) -> DataFrame:
        """Compute the log-likelihood ``ratio`` of each distinct ``url``."""
        spark = urls.sparkSession
        emit_grams = partial(_emit_grams, order=self.order)
        # N-gram rows carry a surrogate key instead of the URL. Materializing the key keeps it stable.
        with (
            releasing_shuffles(spark),
            temporary(
                urls.withColumn("number", monotonically_increasing_id()), spark
            ) as keyed_urls,
            temporary(
                keyed_urls.mapInArrow(emit_grams, "number bigint, longest bigint"),
                spark,
            ) as url_grams,
            temporary(url_grams.select("longest").distinct(), spark) as grams,
            temporary(self._log_odds(grams), spark) as log_odds,
        ):
            ratio = (F.sum("log_odds").cast("double") / count("*")).alias("ratio")
            ratios = (
                look_up(url_grams, log_odds, "number", "longest")
                .groupBy("number")
                .agg(ratio)
            )
            return materialize(keyed_urls.join(ratios, "number").drop("number"))

    def _log_odds(self, grams: DataFrame) -> DataFrame:
        """Compute the ``log_odds`` of the last symbol of each distinct ``longest`` n-gram."""
        gram = explode(
            array(*map(col("longest").bitwiseAND, _build_suffix_masks(self.order)))
        )
        suffixes = grams.withColumn("gram", gram).withColumn(
            "context", _ngram_context()
        )
        joined = look_up(suffixes, self.shares, "longest", "gram")
        joined = look_up(
            joined, self.taken, "longest", "context", like=suffixes
        ).fillna(0)
        # Longer suffixes encode to larger integers, so sorting by gram orders them by length.
        step = struct("gram", *self.shares.columns[1:], *self.taken.columns[1:])
        backoff_chains = joined.groupBy("longest").agg(
            sort_array(collect_list(step)).alias("steps")
        )

        def predict(verdict: str) -> Column:
            def interpolate(lower_order_prob: Column, step: Column) -> Column:
                return (
                    step[f"{verdict}_share"]
                    + (1 - step[f"{verdict}_taken"]) * lower_order_prob
                )

            return aggregate("steps", lit(1 / _SYMBOLS), interpolate)

        # Cast to decimal so the sum does not depend on aggregation order.
        log_odds = log(predict(BLOCK) / predict(ALLOW)).cast("decimal(18, 15)")
        return backoff_chains.select("longest", log_odds.alias("log_odds"))


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and its ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. Host and path are empty if the URL is
    null or has no ``://``. The longest rule takes precedence; ties go to the longer host, then to
    the blocking rule. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=UrlRule.precedence):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = when(
            host_matches & col("path").startswith(rule.path), rule_result
        ).otherwise(best_match)
    return parsed.withColumns({"rule": best_match.rule, "verdict": best_match.verdict})


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_url_rules``, add the ``rejection`` probability and fill in missing verdicts.

    A URL that matches no rule is blocked if its probability is strictly above the threshold, and
    allowed otherwise. A null URL is scored as an empty string. Each row is classified
    independently, including duplicates.
    """
    scored = model.with_rejection(apply_url_rules(pages, rules))
    model_verdict = when(col("rejection") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def train_url_model(
    examples: DataFrame, order: int = 6, max_grams: int = MAX_GRAMS
) -> UrlModel:
    """Train both character models on 80% of the examples and calibrate on the held-out 20%.

    Examples are deduplicated, and those with a null URL or verdict are dropped. Unless the training
    split contains both classes, every URL gets probability 0.5.

    Args:
        examples: Rows with a ``url`` and a ``verdict`` of ``ALLOW`` or ``BLOCK``.
        order: The maximum context length in bytes; at most 6.
        max_grams: The maximum number of n-grams per model to broadcast. Larger models are applied
            with joins rather than pruned, so this affects the execution strategy but not the result.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}")
    spark = examples.sparkSession
    valid_examples = examples.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    deduplicated = valid_examples.select(
        _lower_ascii(col("url")).alias("url"),
        (col("verdict") == BLOCK).alias("rejected"),
    ).distinct()
    is_held_out = pmod(xxhash64("url"), _HOLDOUT_MODULUS) == 0
    with temporary(deduplicated, spark) as labeled:
        with temporary(
            _compute_gram_probabilities(labeled.filter(~is_held_out), order), spark
        ) as grams:
            model_sizes = [
                size for _, size in grams.groupBy("rejected").count().collect()
            ]
            can_broadcast = all(size <= max_grams for size in model_sizes)
            model = (BroadcastUrlModel if can_broadcast else JoinedUrlModel).of(
                grams, order
            )
        if len(model_sizes) < 2:
            return model
        held_out = model.with_log_ratio(labeled.filter(is_held_out), "ratio")
        bins = (
            held_out.groupBy(F.round("ratio", _RATIO_DIGITS), "rejected")
            .count()
            .collect()
        )
    slope, intercept = _fit_logistic_calibration(
        *np.array(sorted(bins), float).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def _compute_gram_probabilities(examples: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's probability (``share``) and its context's total (``taken``) per class."""
    gram_counts = (
        examples.select("rejected", _to_model_input("url").alias("url"))
        .mapInArrow(
            partial(_count_grams, order=order),
            "rejected boolean, gram bigint, met bigint",
        )
        .groupBy("rejected", "gram")
        .agg(F.sum("met").alias("met"))
    )
    # Window partitions stay small because a context has at most one row per symbol.
    context_window = Window.partitionBy("rejected", _ngram_context())
    denominator = F.sum("met").over(context_window) + count("*").over(context_window)
    is_frequent = col("met") >= _MIN_GRAM_COUNT
    retained_count = F.sum(when(is_frequent, col("met"))).over(context_window)
    probs = gram_counts.withColumns(
        {"share": col("met") / denominator, "taken": retained_count / denominator}
    )
    return probs.filter(is_frequent).drop("met")


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["url"], _CHUNK_BYTES):
            url_indices, longest_grams = _extract_longest_grams(
                batch["url"][chunk], order
            )
            is_rejected = batch["rejected"][chunk].to_numpy(zero_copy_only=False)[
                url_indices
            ]
            for rejected in (False, True):
                suffixes = list(
                    _iter_gram_suffixes(longest_grams[is_rejected == rejected], order)
                )
                grams, counts = np.unique_counts(np.concatenate(suffixes))
                labels = np.full(len(grams), rejected)
                yield pa.record_batch(
                    {"rejected": labels, "gram": grams, "met": counts}
                )


def _emit_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["url"], _CHUNK_BYTES):
            url_indices, longest_grams = _extract_longest_grams(
                batch["url"][chunk], order
            )
            url_ids = batch["number"][chunk].to_numpy()[url_indices]
            yield pa.record_batch({"number": url_ids, "longest": longest_grams})


def _extract_longest_grams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the URL index and the longest n-gram ending at each byte and end-of-URL marker."""
    data, offsets = flatten(urls)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _BOUNDARY_SYMBOL)
    url_indices, positions = members(np.diff(offsets) + 1)
    grams = np.zeros(len(symbols), np.int64)
    for lag in range(order + 1):
        grams |= (
            np.where(positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL)
            << _SYMBOL_BITS * lag
        )
    return url_indices, grams


def _iter_gram_suffixes(longest_grams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the suffixes of the n-grams, from shortest to longest."""
    return (longest_grams & mask for mask in _build_suffix_masks(order))


def _build_suffix_masks(order: int) -> list[int]:
    return [2 ** (_SYMBOL_BITS * size) - 1 for size in range(1, order + 2)]


def _ngram_context() -> Column:
    return shiftright("gram", _SYMBOL_BITS)


def _fit_logistic_calibration(
    ratios: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the slope and intercept by Newton's method. With no examples, return slope 1, intercept 0."""
    num_rejected = counts @ rejected
    num_accepted = counts @ (1 - rejected)
    targets = np.where(
        rejected, (num_rejected + 1) / (num_rejected + 2), 1 / (num_accepted + 2)
    )
    features = np.stack([ratios, np.ones_like(ratios)], axis=1)
    prior, ridge = np.array([1.0, 0.0]), 1e-4

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ridge / 2 * np.sum((weights - prior) ** 2)
        return counts @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior
    while True:
        fitted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (fitted - targets)) + ridge * (
            weights - prior
        )
        hessian = features.T * (
            counts * fitted * (1 - fitted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-9 and loss(weights - step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-9:
            return weights.tolist()
        weights = weights - step


def _to_model_input(url_col: str) -> Column:
    return _lower_ascii(text_bytes(url_col).cast("string")).cast("binary")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
