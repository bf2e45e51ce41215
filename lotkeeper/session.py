"""Build a Spark session with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions (best sellers) even when an aggregation by product follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch aggregates have one group per day or month; avoid the sort-based aggregation fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Write valid and rejected rows concurrently instead of sorting each task's rows by partition.
    MAX_CONCURRENT_WRITERS_KEY: "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("lotkeeper").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
