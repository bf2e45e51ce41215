"""Tests for training shards: a lossless round trip, with the order determined only by the key."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lotkeeper.llm.shards import (
    permute,
    read_layout,
    read_sequences,
    write_training_shards,
)
from tests.llm.support import (
    documents,
    library_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

END = 50256
SEQUENCE_LENGTH = 128
ROWS = [
    *[(doc_id, generate_text(doc_id * 3, doc_id)) for doc_id in range(60)],
    *make_edge_case_rows(),
]


def write(df, path, end_id=END):
    return write_training_shards(
        df, str(path), "key", end_id, SEQUENCE_LENGTH, sequences_per_shard=70
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards")
    index_df = write(with_conflicting_columns(documents(spark, ROWS)), path)
    return path, index_df.orderBy("slot").collect()


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_uncorrelated_with_input_order_and_other_keys():
    indices = np.arange(10_000)
    orders = [
        indices,
        *(permute(indices, len(indices), key) for key in ("one", "other")),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05


def test_inverting_permutation_recovers_all_documents(spark, written):
    path, index = written
    shuffled = np.array(list(read_sequences(str(path))))
    token_stream = (
        shuffled[permute(np.arange(len(shuffled)), len(shuffled), "key")]
        .ravel()
        .tolist()
    )
    sorted_docs = (
        documents(spark, ROWS).fillna("").orderBy("doc_id", xxhash64("text")).collect()
    )
    expected = [
        (doc_id, token_id)
        for doc_id, text in sorted_docs
        for token_id in [*library_ids(text), END]
    ]
    assert token_stream == [token_id for _, token_id in expected] + [END] * (
        -len(expected) % SEQUENCE_LENGTH
    )
    token_doc_ids = [
        doc_id
        for row in sorted(index, key=lambda row: row.sequence)
        for doc_id, size in zip(row.doc_ids, np.diff([*row.doc_offsets, row.n_tokens]))
        for _ in range(size)
    ]
    assert token_doc_ids == [doc_id for doc_id, _ in expected]


def test_index_offsets_and_checksums_match_shard_files(written):
    path, index = written
    shard_bytes = [file.read_bytes() for file in sorted(path.glob("shard-*.bin"))]
    assert [row.slot for row in index] == list(range(read_layout(str(path)).sequences))
    for row in index:
        assert (
            zlib.crc32(shard_bytes[row.shard][row.byte_offset :][: 2 * SEQUENCE_LENGTH])
            == row.crc32
        )


@pytest.mark.parametrize("slot", [1, 69, 70, 333, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    path = str(written[0])
    assert np.array_equal(
        list(read_sequences(path, slot)), list(read_sequences(path))[slot:]
    )


def test_shards_are_independent_of_input_order_and_partitioning(
    spark, written, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write(documents(session, ROWS[::-1], partitions=2), tmp_path)
    assert np.array_equal(
        *(list(read_sequences(str(path))) for path in (tmp_path, written[0]))
    )


def test_token_ids_above_16_bits_use_wider_dtype(spark, tmp_path):
    write(documents(spark, [(1, "hello")]), tmp_path, end_id=70_000)
    (sequence,) = read_sequences(str(tmp_path))
    assert sequence[:2].tolist() == [*library_ids("hello"), 70_000]


def test_existing_shards_are_never_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), written[0])


def test_empty_input(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).collect() == []
    assert list(read_sequences(str(tmp_path))) == []


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_tasks_resolve_paths_like_spark(spark, tmp_path, scheme):
    output_dir = tmp_path / "año 1%20#a"
    index_df = write_training_shards(
        documents(spark, [(1, "")]), f"{scheme}{output_dir}", "key", 7, 2
    )
    assert index_df.count() == 1 and (output_dir / "shard-000000.bin").exists()
    assert [ids.tolist() for ids in read_sequences(f"{scheme}{output_dir}")] == [[7, 7]]
