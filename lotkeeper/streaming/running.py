"""Helpers for writing streams to a warehouse and running backfills."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper.sources.deliveries import stream_in_batches, stream_feeds_in_batches
from lotkeeper.sources.warehouse import Change, Warehouse
from lotkeeper.tables import Table

# Takes a warehouse and one streaming DataFrame per input feed.
StreamJob = Callable[..., DataStreamWriter]
BatchHandler = Callable[[Change, DataFrame], None]


def foreach_batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: Callable[[Warehouse, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that runs an idempotent batch job on every micro-batch.

    State is stored in the warehouse, so hot product keys are split as in any batch job and nothing
    expires. The job skips rows it has already processed, making retries and redeliveries safe.
    """
    return _build_stream_writer(
        warehouse, name, stream_df, lambda batch_df, _: job(warehouse, batch_df)
    )


def foreach_update_writer(
    warehouse: Warehouse, name: str, stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that commits a stateful stream's updates exactly once per micro-batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            # Evaluating the batch updates Spark's state store, so do it once, even on a retry.
            materialized_df = txn.hold(batch_df)
            if txn.before.mark(name) != batch_id:
                handler(txn, materialized_df)
                txn.set_mark(name, batch_id)

    return _build_stream_writer(warehouse, name, stream_df, commit_batch).outputMode(
        "update"
    )


def foreach_append_writer(
    warehouse: Warehouse, name: str, table: Table, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that runs ``handler`` exactly once on the rows appended to a table.

    The source is the commit log, so files from aborted or in-progress transactions are never read.
    """
    last_checked_version = 0

    def process_commits(commits_df: DataFrame, _: int) -> None:
        nonlocal last_checked_version
        snapshot = warehouse.snapshot(commits_df.agg(F.max("version")).first()[0])
        with warehouse.change() as txn:
            appended_df = snapshot.appended_since(
                table, max(last_checked_version, txn.before.mark(name) or 0)
            )
            if appended_df is not None:
                handler(txn, appended_df)
                txn.set_mark(name, snapshot.version)
        last_checked_version = snapshot.version

    return _build_stream_writer(warehouse, name, warehouse.commits(), process_commits)


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streaming queries on all currently available input and wait for them to terminate."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def backfill(
    warehouse: Warehouse,
    job: StreamJob,
    folder: str,
    feed: Table,
    arrival: str | None = None,
    batches: int | None = None,
) -> None:
    """Stream an exported feed through a job in batches, ordered by ``arrival`` if given.

    The job restarts from its checkpoint for each batch; an interrupted backfill resumes likewise.
    """
    spool_path = warehouse.folder.path(f"spool/{job.__name__}")
    for stream_df in stream_in_batches(
        warehouse.spark, folder, feed, spool_path, arrival, batches
    ):
        run_available_now(job(warehouse, stream_df))


def backfill_feeds(
    warehouse: Warehouse, job: StreamJob, folder: str, *feeds: Table
) -> None:
    """Backfill a job that reads multiple feeds, interleaving them in time order."""
    spool_path = warehouse.folder.path(f"spool/{job.__name__}")
    for stream_dfs in stream_feeds_in_batches(
        warehouse.spark, folder, feeds, spool_path
    ):
        run_available_now(job(warehouse, *stream_dfs))


def _build_stream_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    checkpoint_path = warehouse.folder.path(f"checkpoints/{name}")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(sink)
