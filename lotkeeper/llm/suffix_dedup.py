"""Exact substring deduplication using a sparse suffix array.

A *window* is any ``min_bytes`` consecutive bytes of a text. Sorting the suffix at every window would
shuffle ``min_bytes`` times the corpus size, so each window selects a content-defined *anchor*: the
position with the lowest hash (a minimizer). Identical windows select the same relative position,
and adjacent windows usually share an anchor. Only suffixes at anchors are sorted, each carrying the
bytes that its windows span.

Suffixes are range-partitioned by prefix using sampled splitters, and each bucket's distinct suffixes
are sorted with multikey quicksort. Two windows are equal if their suffixes have a long enough common
prefix and the bytes preceding their anchors also match.

Splitters are placed to balance the load, even if that spreads a heavily duplicated passage over
several buckets. A window can match one in another bucket only if its bytes from the anchor onward
are a prefix of a splitter. These boundary windows are deduplicated within each bucket, then compared
across buckets by repeating the algorithm with denser anchors. After the final round, at most two
windows per bucket remain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from lotkeeper.llm.arrays import (
    PerWorker,
    iter_chunk_slices,
    flatten,
    run_start_mask,
    hash_integers,
)
from lotkeeper.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_on_document_key,
    document_key,
    text_bytes,
)
from lotkeeper.llm.substrings import Substrings, sliding_uint64_words
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.ordered import assign_ids
from lotkeeper.sources.scratch import materialize, releasing_shuffles

BUCKET_BYTES = 16 * 2**20
# Each pass broadcasts only the splitters for its own buckets, so this caps the broadcast size.
MAX_BUCKETS_PER_PASS = 2**19

_DRAWS_PER_BUCKET = 32
_WINDOWS_PER_STRETCH = 2**16
# Anchors are computed in chunks that fit the CPU cache; later steps process many chunks per batch.
_CHUNK_BYTES = 2**16
_BATCH_BYTES = 2**21
_ROW_OVERHEAD_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SUFFIX_TYPE = f"document {DOCUMENT_KEY_TYPE}, start bigint, lead int, text binary, echoes_end bigint"
_FINDING_TYPE = f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint, text binary"
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})


@dataclass(frozen=True)
class _AnchorSpec:
    """Anchor settings: each ``length``-byte window is anchored within its first ``choices`` bytes."""

    length: int
    choices: int

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each offset: the leftmost minimum-hash candidate.

        The hash and offset are packed into 32 bits. The offset field is always sized for the
        largest chunk, so a window has the same hash in every chunk.
        """
        offset_bits = (_CHUNK_BYTES + _WINDOWS_PER_STRETCH + self.length).bit_length()
        ignored_bits = 8 * max(0, 8 - (self.length - self.choices + 1))
        hashes = sliding_uint64_words(data).view("<u8") * (
            _ODD_MULTIPLIER << ignored_bits
        )
        minima = hashes.view(np.uint32)[1::2] & np.uint32(2**32 - 2**offset_bits)
        minima |= np.arange(len(minima), dtype=np.uint32)
        width = 1
        while step := min(width, self.choices - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & np.uint32(2**offset_bits - 1)


@dataclass(frozen=True)
class _SuffixBatch:
    """The anchored suffixes of a batch of segments, stored as zero-copy offsets into its buffer.

    ``starts`` and ``ends`` bound the windows of each suffix. Periodic text produces runs of
    identical, overlapping suffixes. Only the first of a run is stored, and ``echo_ends`` records
    where the run ends; an echo end past the suffix's own end marks it as a duplicate.
    """

    stretches: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    echo_ends: np.ndarray

    @classmethod
    def of(cls, segments: pa.RecordBatch, anchoring: _AnchorSpec) -> Self:
        data, offsets = flatten(segments["text"])
        chunk_spans = [
            _compute_anchored_spans(*flatten(segments["text"][rows]), anchoring)
            + offsets[rows.start]
            for rows in iter_chunk_slices(segments["text"], _CHUNK_BYTES)
        ]
        starts, anchors, ends = np.concatenate(chunk_spans, axis=1)
        sizes = ends - starts
        overlaps = starts[1:] < ends[:-1]
        candidates = np.flatnonzero(
            overlaps & (np.diff(sizes) == 0) & (np.diff(anchors - starts) == 0)
        )
        is_repeat = np.zeros(len(starts), bool)
        left, right = (
            _slice_bytes(data, starts[side], ends[side])
            for side in (candidates, candidates + 1)
        )
        is_repeat[candidates + 1] = left == right
        first = np.flatnonzero(~is_repeat)
        last = np.append(first[1:], len(starts)) - 1
        return cls(
            segments,
            data,
            offsets,
            starts[first],
            anchors[first],
            ends[first],
            ends[last],
        )

    def rows(self, which: np.ndarray) -> pa.RecordBatch:
        """Return the selected suffixes as rows.

        ``start`` is the offset of ``text`` in its document, and ``lead`` is the number of bytes
        before the anchor.
        """
        starts = self.starts[which]
        ends = self.ends[which]
        echo_ends = self.echo_ends[which]
        documents, shift = self._origins(starts)
        return pa.record_batch(
            {
                "document": documents,
                "start": starts + shift,
                "lead": (self.anchors[which] - starts).astype(np.int32),
                "text": pa.array(_slice_bytes(self.data, starts, ends), pa.binary()),
                "echoes_end": np.where(echo_ends > ends, echo_ends + shift, 0),
            }
        )

    def salts(self, which: np.ndarray) -> np.ndarray:
        """Return a salt for each selected suffix by hashing its position in the corpus."""
        documents, shift = self._origins(self.starts[which])
        doc_id, text_hash = (
            field.fill_null(0).to_numpy() for field in documents.flatten()
        )
        position_hash = hash_integers(doc_id) + hash_integers(
            text_hash + self.starts[which] + shift
        )
        return hash_integers(position_hash).view(np.int64)

    def _origins(self, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each buffer offset's document key and the shift that makes it document-relative."""
        row = np.searchsorted(self.offsets, starts, "right") - 1
        shifts = self.stretches["start"].to_numpy() - self.offsets[:-1]
        return self.stretches["document"].take(row), shifts[row]


class _Splitters:
    """Range-partition boundaries for a range of buckets. Splitter ``n`` precedes bucket ``n``."""

    def __init__(self, numbered: list[tuple[int, int, bytes]]) -> None:
        """Initialize from sorted, distinct ``(first number, last number, suffix)`` tuples."""
        first_ids, last_ids, suffixes = zip(*numbered) if numbered else ([1], [], [])
        self._suffixes = np.array(suffixes, dtype=object)
        self._bucket_before = np.array([first_ids[0] - 1, *last_ids])
        data, offsets = flatten(pa.array(suffixes, pa.large_binary()))
        self._keys = _compute_leading_keys(data, offsets[:-1], offsets[1:])

    def beside(self, bucket: int) -> pa.Array:
        """Return the distinct splitters that bound a bucket."""
        lower, upper = self._bucket_before.searchsorted([bucket, bucket + 1])
        return pa.array(self._suffixes[max(lower - 1, 0) : upper], pa.large_binary())

    def buckets(self, suffixes: _SuffixBatch) -> np.ndarray:
        """Assign each suffix a bucket, salting those equal to a splitter across adjacent buckets.

        Prefix keys are compared first; the full suffix is compared only on a tie with a splitter.
        A suffix that belongs outside this range is assigned an arbitrary out-of-range bucket.
        """
        keys = _compute_leading_keys(suffixes.data, suffixes.anchors, suffixes.ends)
        positions = self._keys.searchsorted(keys, "left")
        tied = np.flatnonzero(positions < self._keys.searchsorted(keys, "right"))
        tied_suffixes = _slice_bytes(
            suffixes.data, suffixes.anchors[tied], suffixes.ends[tied]
        )
        bounds = [
            self._suffixes.searchsorted(tied_suffixes, side)
            for side in ("left", "right")
        ]
        min_bucket, max_bucket = self._bucket_before[np.stack(bounds)]
        buckets = self._bucket_before[positions]
        buckets[tied] = min_bucket + suffixes.salts(tied) % (
            max_bucket - min_bucket + 1
        )
        return buckets


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
    passes: int = 3,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never span documents. Duplicate rows count as repeats, and ids may be null. Null text is
    treated as empty, and empty input returns no rows. The input is scanned several times.

    Args:
        bucket_bytes: Target size of the suffix data sorted by one task.
        passes: Number of sequential passes, each sorting one range of buckets. The suffixes total
            about four times the text size, and only one range is on disk at a time. More passes
            are used if one would exceed ``MAX_BUCKETS_PER_PASS`` buckets.

    Returns:
        The documents with ``removed``, the merged removed spans as ``start, end`` byte offsets, and
        ``kept``, the remaining bytes. ``kept`` is binary because a span may split a character.
    """

    @arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = map(
            _remove_spans, texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
        return pa.array(
            rows, pa.struct({"removed": pa.list_(_SPAN), "kept": pa.binary()})
        )

    spans = find_repeated_spans(documents, min_bytes, bucket_bytes, passes)
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("removed")
    joined_df = join_on_document_key(
        documents, spans.groupBy("document").agg(sorted_spans)
    )
    result = remove_spans_udf(text_bytes(), "removed.start", "removed.end")
    return joined_df.withColumns({"removed": result.removed, "kept": result.kept})


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    bucket_bytes: int = BUCKET_BYTES,
    passes: int = 3,
) -> DataFrame:
    """Return ``document, start, end`` byte spans, possibly overlapping, that cover exactly the repeats."""
    segments = _split_into_segments(documents, min_bytes)
    spans = []
    max_choices = min_bytes - min_bytes // 6
    for choices in sorted({max_choices, math.isqrt(max_choices), 1}, reverse=True):
        results = _sort_suffixes(
            segments, _AnchorSpec(min_bytes, choices), bucket_bytes, passes
        )
        spans.append(results.filter("text IS NULL"))
        segments = results.filter("text IS NOT NULL")
        if segments.isEmpty():
            break
    else:
        occurrence_count = count("*").over(Window.partitionBy("text"))
        spans.append(
            segments.withColumn("copies", occurrence_count).filter("copies > 1")
        )
    return union_by_name(*spans).select("document", "start", "end")


def _split_into_segments(documents: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping ``document, start, text`` segments of bounded size.

    Each window is contained in exactly one segment.
    """
    texts = documents.select(document_key(), text_bytes().alias("text"))
    max_start = octet_length("text") - length
    start = explode(
        when(max_start >= 0, sequence(lit(0), max_start, lit(_WINDOWS_PER_STRETCH)))
    )
    return texts.withColumn("start", start).select(
        "document",
        col("start").cast("bigint"),
        substring("text", col("start") + 1, _WINDOWS_PER_STRETCH + length - 1).alias(
            "text"
        ),
    )


def _sort_suffixes(
    segments: DataFrame, anchoring: _AnchorSpec, bucket_bytes: int, passes: int
) -> DataFrame:
    """Return spans repeated within a bucket (null ``text``) and boundary segments (with ``text``)."""
    spark = segments.sparkSession
    n_segments, total_bytes = segments.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    extra_windows = (total_bytes or 0) - n_segments * anchoring.length
    n_suffixes = n_segments + extra_windows * 2 // (anchoring.choices + 1)
    estimated_bytes = extra_windows + n_suffixes * (
        anchoring.length + _ROW_OVERHEAD_BYTES
    )
    n_buckets = math.ceil(estimated_bytes / bucket_bytes)
    splitters = (
        _sample_splitters(segments, anchoring, n_buckets, n_segments, n_suffixes)
        if n_buckets > 1
        else None
    )
    buckets = _get_bucket_range(splitters)
    buckets_per_pass = max(
        math.ceil(len(buckets) / passes), spark.sparkContext.defaultParallelism
    )
    buckets_per_pass = min(buckets_per_pass, MAX_BUCKETS_PER_PASS)
    results = []
    with releasing_shuffles(spark):
        for first_bucket in buckets[::buckets_per_pass]:
            pass_buckets = buckets[first_bucket : first_bucket + buckets_per_pass]
            pass_splitters = PerWorker(
                spark, _collect_boundary_splitters(splitters, pass_buckets), _Splitters
            )
            route = partial(
                _route_to_buckets,
                anchoring=anchoring,
                splitters=pass_splitters,
                buckets=pass_buckets,
            )
            find_repeats = partial(
                _find_repeats_in_bucket, anchoring=anchoring, splitters=pass_splitters
            )
            routed_df = segments.mapInArrow(route, f"{_SUFFIX_TYPE}, bucket int")
            partitioned_df = routed_df.repartitionById(
                len(pass_buckets), col("bucket") - first_bucket
            )
            results.append(
                materialize(partitioned_df.mapInArrow(find_repeats, _FINDING_TYPE))
            )
    return union_by_name(*results)


def _sample_splitters(
    segments: DataFrame,
    anchoring: _AnchorSpec,
    buckets: int,
    n_segments: int,
    n_suffixes: int,
) -> DataFrame:
    """Select evenly spaced splitters from a sorted random sample of suffixes, numbered from 1.

    A frequent ``suffix`` is selected several times and covers the numbers ``first`` to ``last``.
    """
    sample_size = min(buckets * _DRAWS_PER_BUCKET, n_suffixes)
    fraction = min(1.0, sample_size / n_segments)
    sampler = partial(
        _sample_suffixes,
        anchoring=anchoring,
        share=sample_size / (n_suffixes * fraction),
    )
    sample_df = (
        segments.sample(fraction, seed=0)
        .mapInArrow(sampler, _SUFFIX_TYPE)
        .selectExpr(
            "substring(text, lead + 1) AS suffix", "xxhash64(document, start) AS place"
        )
    )
    ranked_df = assign_ids(materialize(sample_df), "rank", ["suffix", "place"])
    step = max(1, sample_size // buckets)
    selected_df = ranked_df.filter(col("rank") % step == 0)
    splitter_id = expr(f"rank DIV {step}")
    return materialize(
        selected_df.groupBy("suffix").agg(
            F.min(splitter_id).alias("first"), F.max(splitter_id).alias("last")
        )
    )


def _get_bucket_range(splitters: DataFrame | None) -> range:
    last_bucket = None if splitters is None else splitters.agg(F.max("last")).first()[0]
    return range((last_bucket or 0) + 1)


def _collect_boundary_splitters(
    splitters: DataFrame | None, buckets: range
) -> list[tuple[int, int, bytes]]:
    """Collect the splitters that bound the given buckets, at most ``len(buckets) + 1`` rows."""
    if splitters is None:
        return []
    boundary_df = splitters.filter(
        (col("last") >= buckets.start) & (col("first") <= buckets.stop)
    )
    return sorted(
        (first, last, bytes(suffix)) for suffix, first, last in boundary_df.collect()
    )


def _compute_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, anchoring: _AnchorSpec
) -> np.ndarray:
    """Return stacked starts, anchors and ends of the runs of windows sharing a text and an anchor."""
    anchors = anchoring.anchors(data)
    past_last_window = offsets[1:] - anchoring.length + 1
    is_boundary = run_start_mask(anchors)
    is_boundary[offsets[:-1]] = is_boundary[past_last_window] = True
    boundaries = np.flatnonzero(is_boundary[: past_last_window[-1] + 1])
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < past_last_window[row])
    starts = boundaries[valid_runs]
    return np.stack(
        [starts, anchors[starts], boundaries[valid_runs + 1] + anchoring.length - 1]
    )


def _suffixes(
    batches: Iterator[pa.RecordBatch], anchoring: _AnchorSpec
) -> Iterator[_SuffixBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], _BATCH_BYTES):
            yield _SuffixBatch.of(batch[rows], anchoring)


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], anchoring: _AnchorSpec, share: float
) -> Iterator[pa.RecordBatch]:
    """Deterministically sample a fraction ``share`` of the suffixes by position hash."""
    for suffixes in _suffixes(batches, anchoring):
        salts = suffixes.salts(np.arange(len(suffixes.starts)))
        yield suffixes.rows(np.flatnonzero(salts % 2**32 < share * 2**32))


def _route_to_buckets(
    batches: Iterator[pa.RecordBatch],
    anchoring: _AnchorSpec,
    splitters: PerWorker,
    buckets: range,
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes in ``buckets`` with their bucket id, without materializing the others."""
    for suffixes in _suffixes(batches, anchoring):
        bucket_ids = splitters.get().buckets(suffixes)
        selected = np.flatnonzero(
            (bucket_ids >= buckets.start) & (bucket_ids < buckets.stop)
        )
        yield suffixes.rows(selected).append_column(
            "bucket", pa.array(bucket_ids[selected], pa.int32())
        )


def _find_repeats_in_bucket(
    batches: Iterator[pa.RecordBatch], anchoring: _AnchorSpec, splitters: PerWorker
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans and its deduplicated boundary segments.

    Suffixes with identical text are reported as repeats in full and deduplicated before sorting.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    start, lead, echoes_end = (
        table[name].to_numpy() for name in ("start", "lead", "echoes_end")
    )
    documents = table["document"].combine_chunks()
    encoded = table["text"].cast(pa.large_binary()).dictionary_encode().combine_chunks()
    _, distinct_rows, text_ids, counts = np.unique_all(encoded.indices.to_numpy())
    bucket_bounds = splitters.get().beside(table["bucket"][0].as_py())
    data, offsets = flatten(pa.concat_arrays([encoded.dictionary, bucket_bounds]))

    indices = np.flatnonzero((counts[text_ids] > 1) | (echoes_end > 0))
    end = np.maximum(start + np.diff(offsets)[text_ids], echoes_end)
    yield _build_span_batch(documents, indices, start[indices], end[indices])

    start = start[distinct_rows]
    lead = lead[distinct_rows]
    n_distinct = len(distinct_rows)
    build_batch = partial(_build_span_batch, documents.take(distinct_rows))
    anchors = offsets[:-1] + np.pad(lead, (0, len(bucket_bounds)))
    forward = Substrings(sliding_uint64_words(data), anchors, offsets[1:] - anchors)
    backward = Substrings(
        sliding_uint64_words(data[::-1]), len(data) - anchors[:n_distinct], lead
    )
    indices, first_window, last_window = _find_repeated_windows(
        forward, backward, anchoring
    )
    yield build_batch(
        indices,
        start[indices] + first_window,
        start[indices] + last_window + anchoring.length,
    )

    all_indices = np.arange(n_distinct)
    match_lengths = np.zeros(n_distinct, np.int64)
    for splitter_index in range(n_distinct, len(anchors)):
        lcp = forward.common_prefixes(all_indices, np.full(n_distinct, splitter_index))
        match_lengths = np.maximum(match_lengths, lead + lcp)
    indices = np.flatnonzero(match_lengths >= anchoring.length)
    boundary_texts = _slice_bytes(
        data, offsets[indices], offsets[indices] + match_lengths[indices]
    )
    texts, first_occurrences = np.unique(boundary_texts, return_index=True)
    indices = indices[first_occurrences]
    yield build_batch(
        indices, start[indices], start[indices] + match_lengths[indices], texts
    )


def _build_span_batch(
    documents: pa.Array,
    which: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: np.ndarray | None = None,
) -> pa.RecordBatch:
    text = (
        pa.nulls(len(which), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    columns = {
        "document": documents.take(which),
        "start": starts,
        "end": ends,
        "text": text,
    }
    return pa.record_batch(columns)


def _find_repeated_windows(
    forward: Substrings, backward: Substrings, anchoring: _AnchorSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffixes that have repeated windows, and the offsets of the first and last one.

    Adjacent strings in sort order form a run if their longest common prefix (LCP) is long enough.
    A window with ``lookback`` bytes before its anchor is keyed by its run ids in the forward and
    backward sort orders. All windows of a suffix overlap, so the first and last cover the rest.
    """
    order = forward.sort(np.arange(len(backward.lengths)))
    lcp = forward.shared_with_previous(order)
    max_adjacent_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    order = order[backward.lengths[order] + max_adjacent_lcp >= anchoring.length]
    lcp = forward.shared_with_previous(order)
    lead = backward.lengths[order]
    min_lookback = anchoring.length - forward.lengths[order]
    backward = Substrings(backward.words, backward.starts[order], lead)
    backward_order = backward.sort(np.arange(len(order)))
    backward_lcp = backward.shared_with_previous(backward_order)
    backward_rank = np.argsort(backward_order)
    first = np.full(len(order), -1)
    last = np.full(len(order), -1)
    for lookback in range(anchoring.choices):
        candidates = np.flatnonzero((min_lookback <= lookback) & (lookback <= lead))
        forward_run_ids = np.cumsum(lcp < anchoring.length - lookback)[candidates]
        backward_run_ids = np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
        window_keys = np.unique_all(
            forward_run_ids * (len(order) + 1) + backward_run_ids
        )
        repeated = candidates[window_keys.counts[window_keys.inverse_indices] > 1]
        first[repeated] = lead[repeated] - lookback
        last[repeated] = np.maximum(last[repeated], first[repeated])
    return order[first >= 0], first[first >= 0], last[first >= 0]


def _compute_leading_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return Substrings(sliding_uint64_words(data), starts, ends - starts).leading_keys()


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    buffer = data.tobytes()
    slices = [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.fromiter(slices, object, len(starts))


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent sorted spans, and return them with the remaining bytes."""
    merged_spans, kept_parts, cursor = [], [], 0
    for start, end in zip(starts or (), ends or ()):
        if merged_spans and start <= cursor:
            start, _ = merged_spans.pop()
        else:
            kept_parts.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*kept_parts, text[cursor:]])
