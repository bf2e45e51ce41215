"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.sources.files import HadoopDirectory, write_new

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the application's own part of ``spark.checkpoint.dir``."""
    return f"{_get_app_scratch_dir(spark)}/{label}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    temp_dir = _ManagedTempDir(spark, label)
    temp_dir.create("")
    temp_dir.remove_on_exit()
    return temp_dir.root


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet files that are deleted on application exit, and read it back.

    Downstream steps get column pruning, filter pushdown and accurate sizes for join planning.
    """
    spark = rows.sparkSession
    temp_dir = _ManagedTempDir(spark)
    materialized_df = _write_and_read_back(rows, temp_dir.root, spark)
    temp_dir.remove_on_exit()
    return materialized_df


@contextmanager
def temporary(
    rows: DataFrame, spark: SparkSession, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, reading it back in ``spark``."""
    temp_dir = _ManagedTempDir(spark)
    try:
        yield _write_and_read_back(rows, temp_dir.root, spark, compression)
    finally:
        temp_dir.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the ``with`` block, have Spark delete a write's shuffle files as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a multi-pass job would retain the
    shuffle files of every pass at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, keeping partitions and row order."""
    _get_app_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


class _ManagedTempDir(HadoopDirectory):
    """A uniquely named directory owned by this application, and the only kind it ever deletes."""

    def __init__(self, spark: SparkSession, label: str = "table") -> None:
        super().__init__(spark, new_scratch_path(spark, label))

    def remove(self) -> None:
        """Recursively delete the directory now."""
        self._system.delete(self._locate(""), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._system.deleteOnExit(self._locate(""))


def _write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession, compression: str | None = None
) -> DataFrame:
    write_new(rows, path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or _create_fallback_dir(spark)
        )
    return sc.getCheckpointDir()


def _create_fallback_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.mkdtemp(prefix="lotkeeper-")
