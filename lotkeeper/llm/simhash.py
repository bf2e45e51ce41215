"""SimHash near-duplicate detection by exact comparison of fingerprint tiles.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and
the same holds for each bit segment. Distinct fingerprints are therefore grouped into *tiles* with
equal segment popcounts, and two tiles are joined only if their popcount differences sum to at most
the radius. Other tile pairs are never generated. Joined tiles are compared using XOR and popcount,
and only a spanning forest of the resulting edges is emitted.

Larger corpora use more segments, which keeps tiles small and prunes a larger share of the pairs.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
)

from lotkeeper.llm.documents import with_document_key, document_key, text_bytes
from lotkeeper.operators.components import find_connected_components
from lotkeeper.operators.keyed import first_per_key
from lotkeeper.operators.skew import look_up
from lotkeeper.sources.scratch import materialize

TILE_SIZE = 8192

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**17
_EDGE_BATCH_SIZE = 2**20
# Cap on per-tile join fan-out, beyond which more segments are not worth the replication.
_MAX_NEIGHBOURS = 20_000
_MAX_SEGMENTS = 16


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of non-null UTF-8 bytes as a signed integer.

    A-Z are lower-cased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates, so a tie gives 0. A text shorter
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return simhash(text)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null id is still grouped, but ``component_id`` is null only if the group
    has no other id. Other columns are ignored, and empty input returns no rows.

    Args:
        tile_size: Maximum number of fingerprints per tile. Affects only how work is distributed.

    Returns:
        ``doc_id, fingerprint, component_id`` per row; ``component_id`` is the group's lowest id.
    """
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance, tile_size
    )
    return grouped.select(
        "doc_id", "fingerprint", col("leader_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the lowest id, per ``group_near_duplicates`` group."""
    grouped = _with_group_representatives(
        documents, shingle_words, max_distance, tile_size
    )
    representatives = grouped.filter("doc_id <=> leader_id AND text_hash = leader_hash")
    representative_keys = representatives.select(
        struct("doc_id", "text_hash").alias("document")
    ).distinct()
    deduplicated = first_per_key(
        with_document_key(documents), ["document"], [isnull("row.text")]
    )
    return deduplicated.join(representative_keys, "document", "left_semi").select(
        "row.*"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``one, other`` edges that span the components of fingerprints within ``radius`` bits.

    The input is scanned more than once, so it should be cheap to read.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    widths = _choose_segment_widths(distinct.count(), radius, tile_size)
    base = max(widths) + radius + 1
    tiles = materialize(
        distinct.withColumn("counts", _segment_popcount_key(widths, base))
        .orderBy("counts", "fingerprint")
        .withColumn("tile", expr(f"monotonically_increasing_id() DIV {tile_size}"))
        .groupBy("counts", "tile")
        .agg(collect_list("fingerprint").alias("members"))
    )
    key_offsets = sorted(
        offset
        for offset in _neighbour_key_offsets(len(widths), radius, base)
        if offset >= 0
    )
    offset = explode(from_json(lit(json.dumps(key_offsets)), "array<bigint>"))
    probe_tiles = tiles.withColumn("step", offset).selectExpr(
        "counts + step AS counts", "step", "tile AS guest_tile", "members AS guests"
    )
    tile_pairs = probe_tiles.join(tiles, "counts").filter(
        "step > 0 OR guest_tile <= tile"
    )
    compare = partial(_compare_tiles, radius=radius)
    return tile_pairs.select("guests", "members").mapInArrow(
        compare, "one bigint, other bigint"
    )


def _with_group_representatives(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, with its representative's id and hash."""
    fingerprinted = documents.select(
        document_key(), fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprinted.select("document.*", "fingerprint"))
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, radius, tile_size)
    ).toDF("fingerprint", "root")
    with_roots = look_up(fingerprints, roots, "doc_id", "fingerprint")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    min_document_key = F.min(struct(isnull("doc_id"), "doc_id", "text_hash"))
    representatives = materialize(
        with_roots.groupBy("root")
        .agg(min_document_key.alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
        .selectExpr(
            "root", "first.doc_id AS leader_id", "first.text_hash AS leader_hash"
        )
    )
    return look_up(with_roots, representatives, "doc_id", "root").withColumns(
        {
            "leader_id": coalesce("leader_id", "doc_id"),
            "leader_hash": coalesce("leader_hash", "text_hash"),
        }
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view(np.int64)[0]
    )


def _choose_segment_widths(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Choose the fewest segments for which the most common key is expected to fit in one tile."""
    widths = [_FINGERPRINT_BITS]
    for num_segments in range(2, _MAX_SEGMENTS + 1):
        max_key_probability = math.prod(
            math.comb(width, width // 2) / 2**width for width in widths
        )
        num_neighbours = sum(
            2**num_changed
            * math.comb(num_segments, num_changed)
            * math.comb(radius, num_changed)
            for num_changed in range(radius + 1)
        )
        if (
            num_fingerprints * max_key_probability <= tile_size
            or num_neighbours > _MAX_NEIGHBOURS
        ):
            break
        boundaries = [
            _FINGERPRINT_BITS * segment // num_segments
            for segment in range(num_segments + 1)
        ]
        widths = [end - start for start, end in pairwise(boundaries)]
    return widths


def _segment_popcount_key(widths: list[int], base: int) -> Column:
    """Encode the per-segment popcounts as the digits of one integer join key."""
    key = lit(0).cast("bigint")
    remaining_bits = col("fingerprint")
    for width in widths[:-1]:
        key = key * base + bit_count(remaining_bits.bitwiseAND(2**width - 1))
        remaining_bits = shiftrightunsigned(remaining_bits, width)
    return key * base + bit_count(remaining_bits)


def _neighbour_key_offsets(num_digits: int, radius: int, base: int) -> list[int]:
    """List the offsets that change a key's digits by at most ``radius`` in total (L1 distance)."""
    if not num_digits:
        return [0]
    return [
        prefix * base + delta
        for delta in range(-radius, radius + 1)
        for prefix in _neighbour_key_offsets(num_digits - 1, radius - abs(delta), base)
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, num_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            for pairs in _find_near_pairs(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            ):
                edges.append(pairs)
                num_buffered += pairs.shape[1]
                if num_buffered >= _EDGE_BATCH_SIZE:
                    yield _build_spanning_forest(edges)
                    edges, num_buffered = [], 0
    if edges:
        yield _build_spanning_forest(edges)


def _find_near_pairs(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``radius`` as 2 x N arrays, for cache-sized blocks of ``left_tile``."""
    block_size = max(1, _PAIR_BATCH_SIZE // len(right_tile))
    for start in range(0, len(left_tile), block_size):
        block = left_tile[start : start + block_size]
        distances = np.bitwise_count((block[:, None] ^ right_tile).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(right_tile)
            )
            yield np.stack([block[rows], right_tile[columns]])


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    """Return one edge from each non-root vertex to the minimum vertex in its component."""
    vertices, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = vertices != vertices[roots]
    return pa.record_batch(
        {"one": vertices[is_non_root], "other": vertices[roots[is_non_root]]}
    )
