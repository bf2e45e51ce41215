"""Run document processing stages sequentially, materializing each stage's output as Parquet."""

import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.sources.files import HadoopDirectory, write_new
from lotkeeper.sources.scratch import materialize, releasing_shuffles, temporary

# A (name, transform) pair. The transform takes the session, input documents and corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_PLAN_FILE = "plan.json"


def run_stages(
    stages: Sequence[Stage], documents: DataFrame, corpus_dir: str
) -> DataFrame:
    """Run the stages and return the final output, which is retained until the application exits.

    Each intermediate output is deleted once the next is written, so at most two exist at a time.
    """
    spark = documents.sparkSession
    *upstream_stages, final_stage = (stage for _, stage in stages)
    with releasing_shuffles(spark), ExitStack() as stack:
        for stage in upstream_stages:
            with stack.pop_all():
                documents = stack.enter_context(
                    temporary(stage(spark, documents, corpus_dir), spark)
                )
        return materialize(final_stage(spark, documents, corpus_dir))


def run_stages_with_checkpoints(
    stages: Sequence[Stage], documents: DataFrame, corpus_dir: str, output_dir: str
) -> list[str]:
    """Checkpoint each stage's output under ``output_dir`` and return the paths in stage order.

    A rerun resumes after the last completed stage, and requires the corpus to be unchanged. A stage
    is committed by a marker file in ``finished/`` that names its output directory, so no data is
    renamed and partial output from an interrupted write is never read.

    Raises:
        ValueError: If ``output_dir`` was initialized with a different corpus directory or stages.
    """
    spark = documents.sparkSession
    checkpoint_dir = HadoopDirectory(spark, output_dir)
    paths = []
    plan = json.dumps(
        {"corpus": corpus_dir.rstrip("/"), "stages": [name for name, _ in stages]}
    )
    if not checkpoint_dir.exists(_PLAN_FILE):
        checkpoint_dir.publish_text(_PLAN_FILE, plan)
    if (saved_plan := checkpoint_dir.read_text(_PLAN_FILE)) != plan:
        raise ValueError(f"{output_dir} belongs to another run: {saved_plan}")
    with releasing_shuffles(spark):
        for stage_number, (name, stage) in enumerate(stages, 1):
            marker = f"finished/{stage_number}-{name}"
            if not checkpoint_dir.exists(marker):
                attempt_dir = f"{stage_number}-{name}-{uuid4().hex}"
                write_new(
                    stage(spark, documents, corpus_dir),
                    checkpoint_dir.path(attempt_dir),
                )
                checkpoint_dir.publish_text(marker, attempt_dir)
            paths.append(checkpoint_dir.path(checkpoint_dir.read_text(marker)))
            documents = spark.read.parquet(paths[-1])
    return paths
