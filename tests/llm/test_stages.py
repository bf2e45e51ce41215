"""Tests for running pipeline stages: intermediate output cleanup and resuming from checkpoints."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from lotkeeper.llm.stages import run_stages, run_stages_with_checkpoints
from tests.llm.support import to_multiset, documents

ROWS = [(doc_id, f"text {doc_id}") for doc_id in range(6)]


def without(doc_id, calls):
    """Build a named stage that drops one document and records each invocation in ``calls``."""

    def stage(spark, docs, corpus):
        calls.append(doc_id)
        return docs.filter(col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_intermediate_output_is_deleted_after_next_stage_writes(spark):
    input_dirs, exists_by_stage = [], []

    def spy_stage(spark, docs, corpus):
        input_dirs.extend(
            {Path(urlparse(file).path).parent for file in docs.inputFiles()}
        )
        exists_by_stage.append([input_dir.exists() for input_dir in input_dirs])
        return docs

    result_df = run_stages([("watch", spy_stage)] * 4, documents(spark, ROWS), "corpus")
    assert exists_by_stage == [[], [True], [False, True], [False, False, True]]
    assert not any(input_dir.exists() for input_dir in input_dirs)
    assert sorted(to_multiset(result_df, "*").elements()) == ROWS


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def failing_stage(spark, docs, corpus):
        return docs.filter("IF(doc_id = 5, raise_error('stopped while writing'), true)")

    calls, docs_df = [], documents(spark, ROWS)
    first, second, third = stages = [without(doc_id, calls) for doc_id in range(3)]
    with pytest.raises(Exception, match="stopped while writing"):
        run_stages_with_checkpoints(
            [first, (second[0], failing_stage), third], docs_df, "corpus", str(tmp_path)
        )
    paths = run_stages_with_checkpoints(stages, docs_df, "corpus", str(tmp_path))
    assert (
        run_stages_with_checkpoints(stages, docs_df, "corpus/", str(tmp_path)) == paths
    )
    assert calls == [0, 1, 2]
    checkpoint_rows = [
        sorted(to_multiset(spark.read.parquet(path), "*").elements()) for path in paths
    ]
    assert checkpoint_rows == [ROWS[1:], ROWS[2:], ROWS[3:]]


def test_rejects_checkpoints_from_different_run(spark, tmp_path):
    stages = [without(0, [])]
    empty_df = documents(spark, [])
    (path,) = run_stages_with_checkpoints(stages, empty_df, "corpus", str(tmp_path))
    assert spark.read.parquet(path).dtypes == empty_df.dtypes
    for other_stages, corpus in [(stages, "elsewhere"), ([without(1, [])], "corpus")]:
        with pytest.raises(ValueError, match="another run"):
            run_stages_with_checkpoints(other_stages, empty_df, corpus, str(tmp_path))
