"""Date and time arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

Several Spark functions (``date_trunc``, ``date_format``, ``timestampdiff``) convert wall-clock
values through the session time zone, which shifts times that fall in a daylight saving gap. The
expressions here are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ordermill.functions import ColumnOrName, as_column
from ordermill.schemas import TIMESTAMP_NTZ


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal, which allows predicate pushdown."""
    return F.lit(day.isoformat()).cast(TIMESTAMP_NTZ)


def min_date() -> Column:
    """Return 0001-01-01 as a date literal."""
    return start_of_day(date.min).cast("date")


def is_in_dates(day: ColumnOrName, days: Iterable[date]) -> Column:
    """Return whether a date is in ``days``, which are sent as ISO strings to support any year."""
    return as_column(day).isin([d.isoformat() for d in days])


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(F.to_date(moment), "month")


def format_month(month: ColumnOrName) -> Column:
    """Format a date as 'YYYY-MM'."""
    return F.date_format(month, "yyyy-MM")


def month_number(moment: ColumnOrName) -> Column:
    """Return a month index in which consecutive months differ by 1."""
    return F.year(moment) * 12 + F.month(moment)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(moment).cast(TIMESTAMP_NTZ) + F.make_dt_interval(
        hours=F.hour(moment)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return the exact seconds from the Unix epoch to a wall-clock timestamp."""
    return seconds_between(start_of_day(date(1970, 1, 1)), moment)


def to_utc_instant(moment: ColumnOrName) -> Column:
    """Convert a date or wall-clock timestamp to an instant, interpreting it as UTC."""
    return F.timestamp_seconds(epoch_seconds(as_column(moment).cast(TIMESTAMP_NTZ)))


def to_utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to a wall-clock timestamp in UTC."""
    return start_of_day(date(1970, 1, 1)) + F.unix_micros(instant) * F.lit(
        timedelta(microseconds=1)
    )


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format as 'YYYY-MM-DD HH:MM:SS', adding six fractional digits if the fraction is non-zero."""
    text = as_column(moment).cast("string")
    return F.when(
        text.contains("."), F.rpad(text, F.instr(text, ".") + 6, "0")
    ).otherwise(text)


def as_timestamp(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp, date or ISO string column to a timestamp.

    Empty strings become null. Any other unparseable string fails the job regardless of ANSI
    mode, because a silent null would drop the row from every date-based result.
    """
    column = F.col(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, DateType):
        return column.cast(TIMESTAMP_NTZ)
    if not isinstance(data_type, StringType):
        return column
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable date in {col_name}: "), column)
    )
    return F.when(column != "", F.coalesce(column.try_cast(TIMESTAMP_NTZ), parse_error))
