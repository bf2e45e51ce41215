"""Date, week and duration helpers.

Timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    expr,
    floor,
    lit,
    substring_index,
    timestamp_seconds,
    to_date,
    trunc,
    unix_seconds,
    weekday,
)

from lotkeeper.rules import Mode
from lotkeeper.tables import TIME


def timestamp_lit(value: date) -> Column:
    """Convert a date or datetime to a timestamp literal; a date maps to midnight.

    Jobs take the current time as an argument and convert it here, so reruns are deterministic.
    """
    return expr(f"CAST('{value.isoformat()}' AS {TIME})")


def timestamp_array_lit(values: Iterable[date]) -> Column:
    """Convert any number of dates or datetimes to an array of ``timestamp_lit`` values."""
    literals = ", ".join(f"'{value.isoformat()}'" for value in values)
    return expr(f"CAST(array({literals}) AS array<{TIME}>)")


def list_days(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def to_calendar_date(time_col: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(time_col)


def month_start(time_col: str | Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_calendar_date(time_col), "month")


def month_label(time_col: str | Column) -> Column:
    """Format a timestamp as ``yyyy-MM``, or ``undated`` if null; cheaper than ``date_format``."""
    return coalesce(
        substring_index(to_calendar_date(time_col).cast("string"), "-", 2),
        lit("undated"),
    )


def months_ago(time_col: str | Column, months: int) -> Column:
    """Return the date ``months`` calendar months earlier, clamped to the end of a shorter month."""
    return add_months(to_calendar_date(time_col), -months)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (end - start).cast("bigint")


def event_time(time_col: str) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks and stream windows need an instant."""
    return timestamp_seconds(
        (col(time_col) - timestamp_lit(date(1970, 1, 1))).cast("decimal(18,6)")
    )


def to_event_date(event_time_col: str) -> Column:
    """Return the UTC date of an ``event_time`` column."""
    return date_from_unix_date(floor(unix_seconds(event_time_col) / 86_400).cast("int"))


def get_week_start(day: date) -> date:
    """Return the Monday on or before a date or datetime."""
    return date(day.year, day.month, day.day) - timedelta(days=day.weekday())


def week_start(time_col: str | Column, mode: Mode = Mode.INTENDED) -> Column:
    """Return the first day of a timestamp's week: Monday, or Sunday in literal mode."""
    day = to_calendar_date(time_col)
    return date_sub(day, dayofweek(day) - 1 if mode == Mode.LITERAL else weekday(day))


def week_end(start: str | Column) -> Column:
    """Return the last day of the week that begins on ``start``."""
    return date_add(start, 6)


def is_in_report_week(time_col: str, mode: Mode = Mode.INTENDED) -> Column:
    """Check whether a timestamp is in any report week. Literal-mode weeks end at Saturday 00:00."""
    if mode == Mode.LITERAL:
        return col(time_col) <= week_end(week_start(time_col, mode)).cast(TIME)
    return col(time_col).isNotNull()


def is_in_time_range(
    time_col: str, start: date | None = None, end: date | None = None
) -> Column:
    """Check whether a timestamp is in the range ``[start, end)``; both bounds are optional."""
    condition = col(time_col).isNotNull()
    if start is not None:
        condition &= col(time_col) >= timestamp_lit(start)
    if end is not None:
        condition &= col(time_col) < timestamp_lit(end)
    return condition
