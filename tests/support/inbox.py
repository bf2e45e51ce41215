"""Helpers for running streaming jobs on test input."""

from pathlib import Path

import pyarrow.parquet as pq

from lotkeeper.sources.deliveries import read_feed_stream
from lotkeeper.streaming.running import run_available_now
from tests.support.rows import to_arrow_table


def run_stream_job(warehouse, job, feed, rows=None):
    """Write ``rows``, if given, to the feed's inbox, then run the job from its checkpoint."""
    inbox_dir = Path(warehouse.folder.root).with_name(f"inbox-{feed.name}")
    inbox_dir.mkdir(exist_ok=True)
    if rows is not None:
        pq.write_table(
            to_arrow_table(feed, rows),
            inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet",
        )
    run_available_now(
        job(warehouse, read_feed_stream(warehouse.spark, str(inbox_dir), feed))
    )
