"""Read feeds as streams of Parquet files."""

import math
from collections.abc import Iterator, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from lotkeeper.functions.calendar import timestamp_lit, seconds_between
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.operators.skew import estimate_size_bytes
from lotkeeper.sources.exports import to_ddl, get_export_path, read_table
from lotkeeper.sources.files import HadoopDirectory, write_new
from lotkeeper.tables import TIME, Table

# Session config key for the size of each backlog batch, in bytes of input files.
MAX_BATCH_BYTES_KEY = "spark.lotkeeper.maxBatchBytes"
_DEFAULT_MAX_BATCH_BYTES = 64 * 2**30
# Commit even a small backlog in several batches, so an interruption does not lose all progress.
_MIN_BATCHES = 3


def read_feed_stream(
    spark: SparkSession, path: str, feed: Table, max_files: int | None = None
) -> DataFrame:
    """Stream the files that appear under a path, oldest first, with the feed's declared schema."""
    reader = spark.readStream.schema(to_ddl(feed.columns)).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def stream_in_batches(
    spark: SparkSession,
    export_dir: str,
    feed: Table,
    staging_dir: str,
    order_col: str | None,
    num_batches: int | None = None,
) -> Iterator[DataFrame]:
    """Stream an exported feed in batches to catch up on a backlog.

    Each iteration yields the same stream with more files available; process them all before
    advancing. After an interruption, calling this again with the same ``staging_dir`` resumes with
    the remaining batches.

    Args:
        staging_dir: The directory in which batches are staged.
        order_col: The column that defines the required arrival order. If ``None``, an export with
            enough files is streamed in place, without staging.
        num_batches: The number of batches; by default estimated from the backlog size. Rows with
            the same ``order_col`` value always go in the same batch.
    """
    df = read_table(spark, export_dir, feed)
    num_batches = num_batches or _estimate_batch_count(df)
    num_files = len(df.inputFiles())
    if order_col is None and num_files >= max(num_batches, 2):
        yield read_feed_stream(
            spark,
            get_export_path(export_dir, feed),
            feed,
            math.ceil(num_files / num_batches),
        )
        return
    for inbox_path in _stage_batches(
        df, order_col or feed.id, num_batches, staging_dir
    ):
        yield read_feed_stream(spark, inbox_path, feed)


def stream_feeds_in_batches(
    spark: SparkSession, export_dir: str, feeds: Sequence[Table], staging_dir: str
) -> Iterator[list[DataFrame]]:
    """Stream several feeds like ``stream_in_batches``, in time order with shared batch boundaries."""
    df = union_by_name(
        *(
            read_table(spark, export_dir, feed).selectExpr(
                "*", f"'{feed.name}' AS feed", f"{feed.time} AS arrival"
            )
            for feed in feeds
        )
    )
    for inbox_path in _stage_batches(
        df, "arrival", _estimate_batch_count(df), staging_dir, "feed"
    ):
        yield [
            read_feed_stream(spark, f"{inbox_path}/*/feed={feed.name}", feed)
            for feed in feeds
        ]


def _estimate_batch_count(df: DataFrame) -> int:
    max_batch_bytes = int(
        df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY, str(_DEFAULT_MAX_BATCH_BYTES))
    )
    return max(_MIN_BATCHES, math.ceil(estimate_size_bytes(df) / max_batch_bytes))


def _stage_batches(
    df: DataFrame,
    order_col: str,
    num_batches: int,
    staging_dir: str,
    *partition_cols: str,
) -> Iterator[str]:
    """Stage rows in batches, then move each batch into the inbox and yield the inbox path.

    If a previous run left an inbox, its path is yielded once before any further batch is moved.
    """
    staging = HadoopDirectory(df.sparkSession, staging_dir)
    if not staging.exists("split"):
        batched_df = df.withColumn(
            "piece", _assign_batch_number(df, order_col, num_batches)
        )
        temp_name = f"_draft-{uuid4().hex}"
        write_new(batched_df, staging.path(temp_name), "piece", *partition_cols)
        staging.publish(temp_name, "split")
    if staging.exists("inbox"):
        yield staging.path("inbox")
    for batch_number in sorted(
        int(name.removeprefix("piece=")) for name in staging.names("split")
    ):
        staging.publish(f"split/piece={batch_number}", f"inbox/{batch_number}")
        yield staging.path("inbox")


def _assign_batch_number(df: DataFrame, order_col: str, num_batches: int) -> Column:
    """Return each row's batch number, using approximate quantiles to balance batch sizes."""
    sort_key = col(order_col)
    if dict(df.dtypes)[order_col] == TIME:
        sort_key = seconds_between(timestamp_lit(date.min), sort_key)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(sort_key, quantiles, accuracy=100 * num_batches)
        ).first()[0]
        or []
    )

    def binary_search(low: int, high: int) -> Column:
        if low >= high:
            return lit(low)
        mid = (low + high) // 2
        return when(
            sort_key > upper_bounds[mid], binary_search(mid + 1, high)
        ).otherwise(binary_search(low, mid))

    return binary_search(0, len(upper_bounds) - 1)
