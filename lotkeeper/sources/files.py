"""File utilities for any Hadoop-compatible file system."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.session import MAX_CONCURRENT_WRITERS_KEY, SPARK_CONF


class _ConcurrentWriterContext:
    """Enables concurrent output writers, so a task need not first sort its rows by partition.

    Spark exposes this only as a session config, so it is set temporarily on sessions that have no
    value of their own. Writes can overlap, so they are reference-counted and the config is unset
    when the last one finishes.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._writes = 0
        self._borrowers: list[SparkSession] = []

    @contextmanager
    def writing(self, spark: SparkSession) -> Iterator[None]:
        """Keep the config set for the duration of the ``with`` block."""
        with self._lock:
            if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None:
                spark.conf.set(
                    MAX_CONCURRENT_WRITERS_KEY, SPARK_CONF[MAX_CONCURRENT_WRITERS_KEY]
                )
                self._borrowers.append(spark)
            self._writes += 1
        try:
            yield
        finally:
            with self._lock:
                self._writes -= 1
                while self._borrowers and not self._writes:
                    self._borrowers.pop().conf.unset(MAX_CONCURRENT_WRITERS_KEY)


_CONCURRENT_WRITER_CONTEXT = _ConcurrentWriterContext()


def write_new(
    rows: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> None:
    """Write Parquet to a new path, omitting the ``_SUCCESS`` marker since no reader checks it."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    with (
        _CONCURRENT_WRITER_CONTEXT.writing(rows.sparkSession)
        if partition_by
        else nullcontext()
    ):
        writer.parquet(
            path, partitionBy=list(partition_by) or None, compression=compression
        )


class HadoopDirectory:
    """A directory on HDFS, an object store or local disk, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the given file or subdirectory exists."""
        return self._system.exists(self._locate(name))

    def create(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._locate(subdir))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or ``[]`` if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._system.listStatus(self._locate(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/_draft-{uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subdirectory to its final name, which must not exist."""
        self.create(name.rpartition("/")[0])
        if self.exists(name) or not self._system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(self.path(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
