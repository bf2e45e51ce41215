"""Benchmark contamination detection in training documents, using an Aho-Corasick automaton.

Documents and benchmark items share one normalisation: A-Z are lower-cased, and a word is a run of
digits, letters and non-ASCII characters. A *window* is a word n-gram of a benchmark item. The
automaton holds every window and scans each text once, so the corpus is not shuffled.

A benchmark too large for one automaton is hash-partitioned. Scans of the additional partitions
materialize only their matches, which are joined back to the documents in a single join.
"""

import math
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from lotkeeper.llm.arrays import PerWorker, sizes_to_offsets
from lotkeeper.llm.documents import with_document_key, text_bytes
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.sources.scratch import materialize

# An automaton uses about 60 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 8 * 2**20

_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    code if code > 127 or bytes([code]).isalnum() else _SPACE for code in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCH_FIELDS = ("spans", "item_ids")
_HITS_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
        "item_ids": pa.list_(pa.string()),
    }
)
_HITS_SCHEMA = (
    "n_words bigint, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, "
    "item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by a matching benchmark window.

    Rows are processed independently, regardless of id or duplicates. A null or empty text has no
    words. An item with no words matches nothing, as does an empty benchmark. An item with a null
    id still flags words, but is omitted from ``item_ids``.

    Args:
        benchmark: ``item_id, text``. A question and its answers may be rows with the same id.
        window_words: Number of words per window. A shorter item forms a single window.
        max_window_bytes: Limit on window text per automaton, which bounds the broadcast size. A
            larger benchmark is split into partitions of about this size, with one scan each.

    Returns:
        The documents with ``n_words``; ``n_hit``, the flagged word count; ``item_ids``, sorted as
        strings; and ``spans``, which locates flagged passages by word (``first_word, end_word``)
        and by code point of the original text (``start, end``), zero-based and end-exclusive.
    """
    hits = col("hits")
    return _with_hits(documents, benchmark, window_words, max_window_bytes).select(
        *(
            col("row")[name].alias(name)
            for name in documents.drop("n_words", "n_hit", "item_ids", "spans").columns
        ),
        hits.n_words.alias("n_words"),
        _count_covered_words(hits.spans).alias("n_hit"),
        hits.item_ids.alias("item_ids"),
        hits.spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Return the documents in which ``find_contamination`` flags no words, unchanged."""
    scanned = _with_hits(documents, benchmark, window_words, max_window_bytes)
    return scanned.filter(size("hits.spans") == 0).select("row.*")


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int, max_window_bytes: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    total_bytes = windows.agg(F.sum(octet_length("window"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / max_window_bytes)
    partition_id = pmod(xxhash64("window", "item_id"), num_partitions)
    first_partition, *other_partitions = (
        windows.filter(partition_id == i) for i in range(num_partitions)
    )
    if not other_partitions:
        return documents.select(struct("*").alias("row")).withColumn(
            "hits", _build_scan_column(first_partition)
        )
    keyed_docs = with_document_key(documents)
    keyed_docs = keyed_docs.join(
        _find_window_matches(keyed_docs, other_partitions).hint("shuffle_hash"),
        "document",
        "left",
    )
    merged_fields = (
        array_sort(array_union(f"hits.{name}", coalesce(name, array()))).alias(name)
        for name in _MATCH_FIELDS
    )
    scanned = keyed_docs.withColumn("hits", _build_scan_column(first_partition))
    return scanned.select("row", struct("hits.n_words", *merged_fields).alias("hits"))


def _find_window_matches(
    keyed_docs: DataFrame, partitions: list[DataFrame]
) -> DataFrame:
    """Return ``document, spans, item_ids`` for documents matching a window in these partitions."""

    def scan_partition(windows: DataFrame) -> DataFrame:
        # A row filter would evaluate the UDF again, in a second worker with its own automaton.
        non_empty_hits = F.filter(
            array(_build_scan_column(windows)), lambda hits: size(hits.spans) > 0
        )
        return materialize(keyed_docs.select("document", inline(non_empty_hits)))

    aggregations = (flatten(collect_set(name)).alias(name) for name in _MATCH_FIELDS)
    return materialize(
        union_by_name(*map(scan_partition, partitions))
        .groupBy("document")
        .agg(*aggregations)
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    @arrow_udf("array<binary>")
    def extract_windows(texts: pa.Array) -> pa.Array:
        def build_ngrams(words: list[bytes]) -> list[bytes]:
            starts = range(max(len(words) - window_words, 0) + 1 if words else 0)
            return [
                _join_with_padding(words[start : start + window_words])
                for start in starts
            ]

        return pa.array(
            [build_ngrams(_split_normalised_words(text)) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    window = explode(extract_windows(text_bytes())).alias("window")
    return benchmark.select(
        window, col("item_id").cast("string").alias("item_id")
    ).distinct()


def _build_scan_column(windows: DataFrame) -> Column:
    item_ids_by_window = defaultdict(list)
    for window, item_id in windows.collect():
        item_ids_by_window[window.decode("latin-1")].append(item_id)
    matcher = PerWorker(windows.sparkSession, dict(item_ids_by_window), _WindowMatcher)

    @arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(map(matcher.get().hits, texts.to_pylist()), _HITS_ARROW_TYPE)

    return scan(text_bytes("row.text"))


class _WindowMatcher:
    """Aho-Corasick matcher. Decodes bytes as Latin-1 so that match offsets are byte offsets."""

    def __init__(self, item_ids_by_window: dict[str, list[str | None]]) -> None:
        self._items_of = item_ids_by_window
        self._automaton = ahocorasick.Automaton()
        for window in item_ids_by_window:
            self._automaton.add_word(window, window)
        self._automaton.make_automaton()

    def hits(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        words = _split_normalised_words(text)
        normalised = _join_with_padding(words).decode("latin-1")
        intervals, matched_windows = [], set()
        for last, window in self._automaton.iter(normalised) if self._items_of else ():
            matched_windows.add(window)
            first = last + 1 - len(window)
            while intervals and intervals[-1][1] >= first:
                first = min(first, intervals.pop()[0])
            intervals.append((first, last))
        item_ids = {
            item_id for window in matched_windows for item_id in self._items_of[window]
        } - {None}
        return (
            len(words),
            _map_to_original_spans(intervals, text) if intervals else [],
            sorted(item_ids),
        )


def _split_normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_with_padding(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" " + b" ".join(words) + b" "


def _map_to_original_spans(
    intervals: list[tuple[int, int]], text: bytes
) -> list[tuple]:
    """Map space-to-space intervals of the normalised text to spans in the original text."""
    in_word = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != _SPACE
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    first_word, end_word = np.searchsorted(
        sizes_to_offsets(ends - starts + 1), intervals
    ).T
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    byte_offsets = np.stack([starts[first_word], ends[end_word - 1]])
    return list(
        zip(
            first_word,
            end_word,
            *(byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)),
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted spans. Spans from different scans may overlap."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end_word)
        word_count = acc.words + end - greatest(acc.end, span.first_word)
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(spans, expr("struct(0L AS words, 0L AS end)"), merge_span).words
