"""Tests that task code and broadcasts deserialize on executors without the library installed."""

import pickle
import subprocess
import sys

from pyspark import cloudpickle

from lotkeeper.llm import line_dedup, packing, shards, simhash, suffix_dedup, url_filter
from lotkeeper.llm.tokenizer import DocumentEncoder
from tests.llm.support import documents, generate_text

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = (
    "import pickle, sys; sys.modules['lotkeeper'] = None; pickle.load(sys.stdin.buffer)"
)


def assert_unpickles_without_library(pickled):
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT],
        input=pickled,
        check=True,
    )


def test_task_code_is_pickled_by_value():
    task_callables = [
        DocumentEncoder,
        line_dedup._emit_candidate_lines,
        packing._pieces,
        shards._write_shard,
        simhash._compare_tiles,
        suffix_dedup._route_to_buckets,
        suffix_dedup._find_repeats_in_bucket,
        url_filter.BroadcastUrlModel,
        url_filter._emit_grams,
    ]
    assert_unpickles_without_library(cloudpickle.dumps(task_callables))


def test_broadcast_values_unpickle_without_library(spark, monkeypatch):
    payloads = []
    original_broadcast = type(spark.sparkContext).broadcast

    def spy_broadcast(context, value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(context, value)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", spy_broadcast)
    DocumentEncoder(spark, None, end_id=0)
    suffix_dedup.find_repeated_spans(documents(spark, [(1, generate_text(100, 1))]))
    assert len(payloads) >= 2
    for pickled in payloads:
        assert_unpickles_without_library(pickled)
