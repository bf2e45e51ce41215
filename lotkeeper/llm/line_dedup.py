"""Line-level deduplication of boilerplate shared by many documents, such as menus and notices.

Each task adds its line hashes to a "seen once" Bloom filter, and those already present to a "seen
twice" filter. When two pairs of filters merge, anything seen once in both counts as seen twice.
The merged "seen twice" filter has no false negatives, so only the candidate lines it matches are
shuffled. Candidates are then grouped by full text to get exact counts and first occurrences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    when,
    zeroifnull,
)

from lotkeeper.llm.arrays import iter_chunk_slices, members, hash_integers
from lotkeeper.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_on_document_key,
    document_key,
    text_bytes,
)
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize, releasing_shuffles, temporary

MAX_FILTER_BYTES = 128 * 2**20

_BITS_PER_LINE = 10
_MAX_HASH_FUNCTIONS = 4
_BLOCK_BYTES = 2**14
_CHUNK_BYTES = 2**21
_BLOCK_SCHEMA = "offset bigint, once binary, twice binary"


@dataclass(frozen=True)
class _BloomFilterSpec:
    """Size and hash count shared by all Bloom filters in a run. Each filter is a byte array."""

    size: int
    probes: int

    def add(self, bits: np.ndarray, hashes: np.ndarray) -> None:
        for byte_index, bit_mask in self._places(hashes):
            np.bitwise_or.at(bits, byte_index, bit_mask)

    def holds(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return np.all(
            [
                bits[byte_index] & bit_mask
                for byte_index, bit_mask in self._places(hashes)
            ],
            axis=0,
        )

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(self.probes):
            hashes = hash_integers(hashes)
            yield (hashes >> 3) % self.size, (1 << (hashes & 7)).astype(np.uint8)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove lines whose key appears in at least ``min_documents`` documents.

    Texts are split on ``\\n``. A line's key is the line stripped of surrounding ASCII whitespace,
    with A-Z lower-cased; lines with an empty key are always kept. Every row counts as a document,
    including duplicates and rows with a null id. A null or empty text counts as one empty line and
    is unchanged. A text that loses all its lines becomes empty. Empty input returns no rows.

    Args:
        keep_first: Keep the first occurrence of each key: its first line in the document with the
            lowest id. Null ids sort first, and duplicates of that document also keep the line.
        max_filter_bytes: Maximum size of each Bloom filter, which bounds the broadcast size. An
            undersized filter shuffles more false positives but does not change the result.

    Returns:
        The documents with the updated ``text``, the original ``n_lines``, and ``n_dropped``.
    """

    @arrow_udf("n_lines bigint, kept binary")
    def remove_lines_udf(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = map(_remove_lines, texts.to_pylist(), dropped.to_pylist())
        return pa.array(rows, pa.struct({"n_lines": pa.int64(), "kept": pa.binary()}))

    if min_documents < 2:
        raise ValueError("A repeated line is in at least 2 documents")
    spark = documents.sparkSession
    with (
        releasing_shuffles(spark),
        temporary(
            find_candidate_lines(documents, max_filter_bytes), spark
        ) as candidates,
    ):
        dropped = _confirm_repeated_lines(candidates, min_documents, keep_first)
    # Join the line numbers as n_dropped, which is overwritten anyway, so no other column is lost.
    result = remove_lines_udf(text_bytes(), "n_dropped")
    return join_on_document_key(
        documents, dropped.toDF("document", "n_dropped")
    ).withColumns(
        {
            "text": coalesce(result.kept.cast("string"), "text"),
            "n_lines": result.n_lines,
            "n_dropped": zeroifnull(array_size("n_dropped")).cast("bigint"),
        }
    )


def find_candidate_lines(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``key, document, lines`` for keys in multiple documents, plus some false positives."""

    @arrow_udf("array<bigint>")
    def hash_line_keys(texts: pa.Array) -> pa.Array:
        hashes = [
            _hash_keys(list(_group_lines_by_key(text))) for text in texts.to_pylist()
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    spark = documents.sparkSession
    with temporary(
        documents.select(hash_line_keys(text_bytes()).alias("hashes")), spark
    ) as line_hashes:
        num_lines = line_hashes.agg(F.sum(F.size("hashes"))).first()[0] or 1
        filter_bytes = min(math.ceil(num_lines * _BITS_PER_LINE / 8), max_filter_bytes)
        bloom = _BloomFilterSpec(
            filter_bytes,
            min(
                max(round(8 * filter_bytes / num_lines * math.log(2)), 1),
                _MAX_HASH_FUNCTIONS,
            ),
        )
        twice = spark.sparkContext.broadcast(
            _build_duplicate_filter(line_hashes, bloom)
        )
    return documents.select(document_key(), text_bytes().alias("text")).mapInArrow(
        partial(_emit_candidate_lines, bloom=bloom, twice=twice),
        f"key binary, document {DOCUMENT_KEY_TYPE}, lines array<int>",
    )


def _confirm_repeated_lines(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return ``document, lines`` with the line numbers to drop from each document."""
    key_counts = candidates.groupBy("key").agg(
        count("*").alias("documents"), F.min("document").alias("first")
    )
    repeated_keys = key_counts.filter(col("documents") >= min_documents)
    repeated_keys = materialize(
        repeated_keys if keep_first else repeated_keys.select("key")
    )
    confirmed = look_up(
        candidates, repeated_keys, spread_by="document", on="key", how="inner"
    )
    lines = col("lines")
    if keep_first:
        lines_after_first = F.slice(lines, 2, F.size(lines))
        lines = when(col("document") == col("first"), lines_after_first).otherwise(
            lines
        )
    line_numbers = flatten(collect_set(lines)).alias("lines")
    return materialize(confirmed.groupBy("document").agg(line_numbers))


def _build_duplicate_filter(
    line_hashes: DataFrame, bloom: _BloomFilterSpec
) -> np.ndarray:
    """Build the corpus-wide "seen twice" filter, merging it block by block on the executors."""
    blocks = (
        line_hashes.mapInArrow(
            partial(_build_partition_filters, bloom=bloom), _BLOCK_SCHEMA
        )
        .repartition("offset")
        .mapInArrow(_merge_filter_blocks, _BLOCK_SCHEMA)
    )
    twice = np.zeros(bloom.size, np.uint8)
    for offset, block in blocks.select("offset", "twice").collect():
        twice[offset : offset + len(block)] = np.frombuffer(block, np.uint8)
    return twice


def _build_partition_filters(
    batches: Iterator[pa.RecordBatch], bloom: _BloomFilterSpec
) -> Iterator[pa.RecordBatch]:
    once, twice = filters = np.zeros((2, bloom.size), np.uint8)
    for batch in batches:
        hashes, counts = np.unique_counts(batch["hashes"].flatten().to_numpy())
        bloom.add(twice, hashes[(counts > 1) | bloom.holds(once, hashes)])
        bloom.add(once, hashes)
    for offset in range(0, bloom.size, _BLOCK_BYTES):
        if (block := filters[:, offset : offset + _BLOCK_BYTES]).any():
            yield _make_block_batch(offset, *block)


def _merge_filter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = defaultdict(lambda: (0, 0))
    for batch in batches:
        for offset, *blocks in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = merged[offset]
            other_once, other_twice = (
                np.frombuffer(block, np.uint8) for block in blocks
            )
            merged[offset] = once | other_once, twice | other_twice | once & other_once
    for offset, block in merged.items():
        yield _make_block_batch(offset, *block)


def _make_block_batch(
    offset: int, once: np.ndarray, twice: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"offset": [offset], "once": [bytes(once)], "twice": [bytes(twice)]}
    )


def _emit_candidate_lines(
    batches: Iterator[pa.RecordBatch], bloom: _BloomFilterSpec, twice: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            doc_lines = [
                _group_lines_by_key(text) for text in batch["text"][chunk].to_pylist()
            ]
            keys = [key for lines_by_key in doc_lines for key in lines_by_key]
            doc_indices, _ = members(
                np.array([len(lines_by_key) for lines_by_key in doc_lines])
            )
            candidate_indices = np.flatnonzero(
                bloom.holds(twice.value, _hash_keys(keys))
            )
            line_numbers = [
                doc_lines[doc_indices[i]][keys[i]] for i in candidate_indices
            ]
            yield pa.record_batch(
                {
                    "key": pa.array([keys[i] for i in candidate_indices], pa.binary()),
                    "document": batch["document"][chunk].take(
                        doc_indices[candidate_indices]
                    ),
                    "lines": pa.array(line_numbers, pa.list_(pa.int32())),
                }
            )


def _group_lines_by_key(text: bytes) -> dict[bytes, list[int]]:
    lines_by_key = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        if key := line.strip():
            lines_by_key[key].append(line_number)
    return lines_by_key


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)).view(
        np.int64
    )


def _remove_lines(text: bytes, dropped: list[int] | None) -> tuple[int, bytes | None]:
    """Return the original line count and the text without ``dropped`` lines (None if unchanged)."""
    lines = text.split(b"\n")
    dropped_set = set(dropped or ())
    kept_lines = (
        line for line_number, line in enumerate(lines) if line_number not in dropped_set
    )
    return len(lines), b"\n".join(kept_lines) if dropped_set else None
