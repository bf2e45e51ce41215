"""Streaming job for product edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotkeeper.jobs.catalog import update_products
from lotkeeper.sources.warehouse import Warehouse
from lotkeeper.streaming.running import foreach_batch_writer


def merge_edits(warehouse: Warehouse, edits: DataFrame) -> DataStreamWriter:
    """Merge edits into the catalog; late or duplicate edits never overwrite newer ones."""
    return foreach_batch_writer(warehouse, "merge_edits", edits, update_products)
