"""Document quality classifier: logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader (FTRL) updates (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013). Shards of the examples are trained in parallel from a shared state,
and Spark then averages their updates. Scoring takes one sparse dot product per document.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, pmod, xxhash64

from lotkeeper.llm.arrays import run_start_mask, hash_integers, sigmoid
from lotkeeper.llm.documents import doc_id, text_bytes
from lotkeeper.operators.keyed import first_per_key
from lotkeeper.sources.scratch import temporary

MAX_EXAMPLES = 30_000

_EXAMPLES_PER_SHARD = 2048
# Runs of punctuation count as separate words. Case is preserved, as all-caps text is a signal.
_WORD = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# Sentinel values that cannot collide with a word's 32-bit hash.
_SAME_WORD_AGAIN, _END_OF_TEXT = 2**32, 2**32 + 1
# Updates are summed as fixed-point integers in this unit, so summation order does not matter.
_UNIT = 2.0**-40


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashes n-grams of up to ``ngrams`` words into ``buckets`` buckets, plus one for the bias."""

    ngrams: int = 2
    buckets: int = 2**18

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the full text's bucket indices and values (square roots of relative frequencies).

        Any word that repeats the previous word maps to the same sentinel, so repetition is
        detected even for words not seen in training.
        """
        word_hashes = np.fromiter(map(zlib.crc32, _WORD.findall(text)), np.int64)
        word_hashes = np.append(
            np.where(run_start_mask(word_hashes), word_hashes, _SAME_WORD_AGAIN),
            _END_OF_TEXT,
        )
        ngram_hashes = [hash_integers(word_hashes)]
        for offset in range(1, self.ngrams):
            ngram_hashes.append(
                hash_integers(
                    ngram_hashes[-1][:-1] + word_hashes[offset:].view(np.uint64)
                )
            )
        buckets, counts = np.unique_counts(np.concatenate(ngram_hashes) % self.buckets)
        values = np.sqrt(counts / counts.sum())
        return np.append(buckets.astype(np.int64), self.buckets), np.append(values, 1.0)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties.

    Here ``n`` is a bucket's sum of squared gradients.

    Attributes:
        epochs: Number of passes over each shard before the shards' updates are averaged.
        mixes: Number of train-and-average rounds.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.001
    l2: float = 0.001
    epochs: int = 3
    mixes: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update the ``z`` and ``n`` rows of ``state`` in place with one example."""
        z, n = state[0, buckets], state[1, buckets]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        state[1, buckets] = new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0, buckets] = z + gradient - sigma * weights


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Trained classifier with one weight per bucket, so its size is independent of the data."""

    features: HashedNgramFeatures
    weights: np.ndarray = field(repr=False)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability of label 1, based only on the full text.

        Null text is scored as an empty string. Rows are scored independently, regardless of id
        or duplicates. Does not shuffle.
        """
        return documents.withColumn("score", self._score(documents.sparkSession))

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to documents scoring at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(self._score(documents.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        features = self.features
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            vectors = map(features.of, texts.to_pylist())
            margins = [
                broadcast_weights.value[buckets] @ values for buckets, values in vectors
            ]
            return pa.array(sigmoid(np.array(margins)))

        return score(text_bytes())


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    ftrl: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a classifier on the full texts, independently of input partitioning and row order.

    Null labels and null ids are ignored. Rows with the same id are deduplicated to one example,
    using the mean label and the minimum text. With no examples, every document scores 0.5.

    Args:
        labels: ``doc_id`` and a ``label`` of 0 or 1.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
    """
    spark = documents.sparkSession
    texts = documents.select(doc_id(), text_bytes().alias("text"))
    sampled_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy(doc_id())
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(texts, "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    labelled = first_per_key(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
    )
    state = np.zeros((2, features.buckets + 1))
    with temporary(labelled, spark) as examples:
        num_shards = math.ceil(examples.count() / _EXAMPLES_PER_SHARD)
        for _ in range(ftrl.mixes if num_shards else 0):
            state = state + _compute_mean_update(
                examples, num_shards, state, features, ftrl
            )
    return QualityModel(features, ftrl.weights(*state))


def _compute_mean_update(
    examples: DataFrame,
    shards: int,
    state: np.ndarray,
    features: HashedNgramFeatures,
    ftrl: FtrlSettings,
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = [features.of(text) for text in shard["text"].to_pylist()]
        local_state = broadcast_state.value.copy()
        for _ in range(ftrl.epochs):
            for vector, label in zip(vectors, shard["label"].to_pylist()):
                ftrl.learn(local_state, *vector, label)
        delta = np.rint((local_state - broadcast_state.value) / _UNIT).astype(np.int64)
        updated_buckets = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            [updated_buckets, *delta[:, updated_buckets]],
            names=["bucket", "pull", "squares"],
        )

    deltas = examples.groupBy(pmod("draw", shards).alias("shard")).applyInArrow(
        train_shard, "bucket bigint, pull bigint, squares bigint"
    )
    updated_buckets, *sums = (
        deltas.groupBy("bucket").sum("pull", "squares").toArrow().columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, updated_buckets.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta * _UNIT / shards
