"""Run tracking for scheduled jobs: one marker and one log row per run, for any entry point."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lotkeeper.functions.calendar import timestamp_array_lit
from lotkeeper.functions.numbers import coalesce_zero
from lotkeeper.operators.keyed import union_by_name
from lotkeeper.rules import Mode
from lotkeeper.sources.exports import conform_to_schema
from lotkeeper.sources.warehouse import Change
from lotkeeper.tables import JOB_RUNS

JOBS = ("scan", "weekly", "purge")


def is_due(job: str, at: date) -> bool:
    """Return whether a job is scheduled at this time; a plain date is treated as midnight."""
    is_scheduled_day = {
        "scan": True,
        "weekly": at.isoweekday() == 7,
        "purge": at.day == 1,
    }[job]
    return is_scheduled_day and _to_datetime(at).time() == time()


def format_run_name(
    job: str, mode: Mode = Mode.INTENDED, at: date | None = None
) -> str:
    """Return a run's name in the log. Unscheduled runs are suffixed with their time of day."""
    base_name = f"{job}_literal" if mode == Mode.LITERAL and job != "scan" else job
    return (
        base_name
        if at is None or is_due(job, at)
        else f"{base_name} at {_to_datetime(at).time()}"
    )


def claim_run(txn: Change, job: str, at: date, mode: Mode = Mode.INTENDED) -> bool:
    """Return whether a run is pending, and mark it complete when this transaction commits."""
    marker = f"{format_run_name(job, mode)} {_to_datetime(at).isoformat()}"
    txn.set_mark(marker)
    return txn.before.mark(marker) is None


def claim_runs(
    txn: Change, job: str, days: Sequence[date], mode: Mode = Mode.INTENDED
) -> list[date]:
    """Call ``claim_run`` for each day on which the job is due, and return the claimed days."""
    return [day for day in days if is_due(job, day) and claim_run(txn, job, day, mode)]


def build_run_log(run_name: str, days: Sequence[date], metrics: DataFrame) -> DataFrame:
    """Build one log row per day with its metrics summed, including days that have no metrics."""
    run_dates = metrics.sparkSession.tvf.explode(timestamp_array_lit(days)).toDF(
        "run_date"
    )
    count_columns = ("rows_added", "products_deleted", "lots_deleted")
    return (
        union_by_name(conform_to_schema(run_dates, JOB_RUNS.columns), metrics)
        .groupBy("run_date")
        .agg(
            lit(run_name).alias("job"),
            *(coalesce_zero(F.sum(column)).alias(column) for column in count_columns),
            F.sum("revenue").alias("revenue"),
        )
    )


def _to_datetime(at: date) -> datetime:
    return at if isinstance(at, datetime) else datetime.combine(at, time())
