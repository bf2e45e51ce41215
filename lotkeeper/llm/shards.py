"""Write a corpus as shards of token ids, in the order that training reads them.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot*, its position in the training order, without a lookup
table or a random sort. Each range of slots is one file with a fixed stride, so a trainer reads
sequentially and needs only a slot number to resume::

    <path>/shard-000000.bin    little-endian token ids, ``sequence_length`` per slot
    <path>/index/              Parquet: the documents in each slot
    <path>/manifest.json       the ``ShardLayout``; written last to mark the output as complete
"""

from __future__ import annotations

import hashlib
import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, xxhash64

from lotkeeper.llm.arrays import (
    sizes_to_offsets,
    split_by_offsets,
    flatten,
    members,
    hash_integers,
)
from lotkeeper.llm.documents import doc_id
from lotkeeper.llm.tokenizer import DocumentEncoder, sanitize_text
from lotkeeper.sources.files import HadoopDirectory, write_new
from lotkeeper.sources.scratch import releasing_shuffles, temporary

_MANIFEST_FILE = "manifest.json"
_FEISTEL_ROUNDS = 8
_STREAM_SCHEMA = "part int, start bigint, length bigint, doc_id bigint, ids binary"
_FRAGMENT_SCHEMA = (
    "slot bigint, sequence bigint, offset bigint, doc_id bigint, ids binary"
)
_INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_offsets array<bigint>, crc32 bigint"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate and decode any slot."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        return range(self.sequences)[shard * self.sequences_per_shard :][
            : self.sequences_per_shard
        ]


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map indices through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes the smallest domain of 4**n values that covers ``size``. Out-of-range
    results are permuted again until in range (cycle walking), in at most four steps on average.
    """
    half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
    mask = np.uint64(2**half_bits - 1)
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (hash_integers(right ^ subkey) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def write_training_shards(
    documents: DataFrame,
    path: str,
    key: str,
    end_id: int,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    num_passes: int = 3,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize all documents, write them to shards in a new directory, and return the index.

    Documents are ordered by id, with nulls first and ties broken by text hash, so the output is
    independent of input partitioning and row order. Each is followed by ``end_id``, which also pads
    the last sequence. Null or empty text produces only ``end_id``, duplicate rows are all written,
    and other columns are ignored. Empty input produces a manifest and no shards.

    Args:
        path: An absolute path or URI accessible to Spark and ``pyarrow.fs`` on every executor.
        key: Seeds the sequence order; use a different key for each epoch.
        sequences_per_shard: Shard size. Each task holds one shard in memory.
        num_passes: Maximum number of sequential passes, each writing one range of shards. Only
            one pass's tokens are in shuffle files at a time.

    Returns:
        One row per ``slot``: ``shard``, ``byte_offset``, ``sequence`` (position in the stream),
        ``n_tokens`` (excluding padding), ``doc_ids``, ``doc_offsets`` and ``crc32``.
    """
    spark = documents.sparkSession
    output_dir = HadoopDirectory(spark, path)
    if output_dir.names(""):
        raise FileExistsError(f"{path} is not empty")
    output_dir.create("index")
    encoder = DocumentEncoder(spark, tokenizer_file, end_id)
    sorted_documents = (
        documents.select(doc_id(), "text")
        .orderBy("doc_id", xxhash64(coalesce("text", lit(""))))
        .withColumn("text", sanitize_text())
    )
    encoded = sorted_documents.mapInArrow(
        partial(_encode_partition, encoder=encoder), _STREAM_SCHEMA
    )
    with releasing_shuffles(spark), temporary(
        encoded, spark, compression="zstd"
    ) as stream:
        part_starts = _compute_partition_offsets(stream)
        layout = ShardLayout(
            int(part_starts[-1]),
            sequence_length,
            sequences_per_shard,
            encoder.id_type,
            end_id,
            key,
        )
        shards_per_pass = max(
            math.ceil(layout.shards / num_passes), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, layout.shards, shards_per_pass):
            shards = range(layout.shards)[first_shard : first_shard + shards_per_pass]
            split_fragments = partial(
                _split_into_fragments,
                part_starts=part_starts,
                layout=layout,
                shards=shards,
            )
            partition_id = expr(f"int(slot DIV {sequences_per_shard} - {first_shard})")
            index = (
                stream.mapInArrow(split_fragments, _FRAGMENT_SCHEMA)
                .repartitionById(len(shards), partition_id)
                .mapInArrow(
                    partial(_write_shard, path=output_dir.root, layout=layout),
                    _INDEX_SCHEMA,
                )
            )
            write_new(index, output_dir.path(f"index/from-{first_shard:06d}"))
    _write_atomically(
        output_dir.root, _MANIFEST_FILE, json.dumps(asdict(layout)).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        output_dir.path("index"), recursiveFileLookup=True
    )


def read_layout(path: str) -> ShardLayout:
    """Read the layout from the manifest of a complete set of shards. Does not require Spark."""
    fs, root = _resolve_file_system(path)
    with fs.open_input_stream(f"{root}/{_MANIFEST_FILE}") as manifest:
        return ShardLayout(**json.loads(manifest.read()))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Seek to ``first_slot`` and yield sequences in training order. Does not require Spark."""
    layout = read_layout(path)
    fs, root = _resolve_file_system(path)
    for shard in range(first_slot // layout.sequences_per_shard, layout.shards):
        slots = layout.slots(shard)
        skipped_slots = min(max(first_slot - slots.start, 0), len(slots))
        with fs.open_input_file(f"{root}/{_shard_file_name(shard)}") as file:
            file.seek(skipped_slots * layout.stride)
            ids = np.frombuffer(file.read(), layout.id_type)
        yield from ids.reshape(-1, layout.sequence_length)


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and their start offset within the partition."""
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        for rows, ids, offsets in encoder.encode(batch["text"]):
            yield pa.record_batch(
                {
                    "part": np.full(len(offsets) - 1, partition_id, np.int32),
                    "start": token_offset + offsets[:-1],
                    "length": np.diff(offsets),
                    "doc_id": batch["doc_id"][rows],
                    "ids": split_by_offsets(ids, offsets),
                }
            )
            token_offset += len(ids)


def _compute_partition_offsets(stream: DataFrame) -> np.ndarray:
    """Return each partition's start offset in the stream, followed by the total token count."""
    sizes = dict(stream.groupBy("part").sum("length").collect())
    return sizes_to_offsets(
        np.array([sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)])
    )


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch],
    part_starts: np.ndarray,
    layout: ShardLayout,
    shards: range,
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, assign slots, and keep fragments in ``shards``."""
    seq_len = layout.sequence_length
    for batch in batches:
        starts = part_starts[batch["part"].to_numpy()] + batch["start"].to_numpy()
        ends = starts + batch["length"].to_numpy()
        doc_index, fragment_index = members(
            (ends - 1) // seq_len - starts // seq_len + 1
        )
        sequences = starts[doc_index] // seq_len + fragment_index
        offsets = np.maximum(starts[doc_index] - sequences * seq_len, 0)
        sizes = np.minimum(ends[doc_index] - sequences * seq_len, seq_len) - offsets
        slots = permute(sequences, layout.sequences, layout.key)
        fragments = {
            "slot": slots,
            "sequence": sequences,
            "offset": offsets,
            "doc_id": batch["doc_id"].take(doc_index),
            "ids": split_by_offsets(
                flatten(batch["ids"])[0].view(layout.id_type), sizes_to_offsets(sizes)
            ),
        }
        shard = slots // layout.sequences_per_shard
        yield pa.record_batch(fragments).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )


def _write_shard(
    batches: Iterator[pa.RecordBatch], path: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write a partition's fragments to one shard file and yield its index rows."""
    sort_keys = [("slot", "ascending"), ("offset", "ascending")]
    fragments = pa.concat_batches(list(batches)).sort_by(sort_keys)
    shard = fragments["slot"][0].as_py() // layout.sequences_per_shard
    data, offsets = flatten(fragments["ids"])
    slot_boundaries = np.append(
        np.flatnonzero(fragments["offset"].to_numpy() == 0), len(fragments)
    )
    ids = data.view(layout.id_type)
    token_counts = np.diff(offsets[slot_boundaries]) // ids.itemsize
    rows = np.full(
        (len(token_counts), layout.sequence_length), layout.end_id, layout.id_type
    )
    rows[np.arange(layout.sequence_length) < token_counts[:, None]] = ids
    _write_atomically(path, _shard_file_name(shard), rows.tobytes())
    yield pa.record_batch(
        {
            "slot": np.array(layout.slots(shard)),
            "shard": np.full(len(rows), shard),
            "byte_offset": np.arange(len(rows)) * layout.stride,
            "sequence": fragments["sequence"].take(slot_boundaries[:-1]),
            "n_tokens": token_counts,
            "doc_ids": pa.ListArray.from_arrays(slot_boundaries, fragments["doc_id"]),
            "doc_offsets": pa.ListArray.from_arrays(
                slot_boundaries, fragments["offset"]
            ),
            "crc32": pa.array(map(zlib.crc32, rows), pa.int64()),
        }
    )


def _write_atomically(path: str, file_name: str, content: bytes) -> None:
    """Write a file atomically. Task retries are idempotent because they write the same bytes."""
    fs, root = _resolve_file_system(path)
    temp_path = f"{root}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, f"{root}/{file_name}")


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (unescaped, ``s3a`` for S3) to an Arrow file system and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"
