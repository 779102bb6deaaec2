"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    lit,
    month,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_EVENT_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def on_days(days: Iterable[date], date_col: str = "archive_date") -> Column:
    """Build a predicate matching ``days``. The range check comes first so Parquet statistics can skip data."""
    days = sorted(set(days))
    if not days:
        return lit(False)
    in_range = col(date_col).between(days[0], days[-1])
    is_contiguous = (days[-1] - days[0]).days + 1 == len(days)
    return in_range if is_contiguous else in_range & col(date_col).isin(days)


def between_days(start_date: date | None, end_date: date | None) -> Column:
    """Build an inclusive range predicate on ``archive_date``. ``None`` leaves that end unbounded."""
    day = col("archive_date")
    return (day >= start_date if start_date else lit(True)) & (
        day <= end_date if end_date else lit(True)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def parse_event_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z``, ``+HH:MM`` or ``-HH:MM``; return null for any other format.

    The UTC offset is applied manually because Spark's parsers only support offsets of up to 18 hours.
    """
    local_time = concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")
    minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    sign = substring(text, 20, 1)
    offset = (
        when(sign == "Z", 0).when(sign == "+", minutes * 60).otherwise(minutes * -60)
    )
    return when(
        text.rlike(_EVENT_TIME_PATTERN),
        timestamp_seconds(unix_seconds(local_time) - offset),
    )


def day_key(day: Column | str) -> Column:
    """The zero-padded folder key of a day, like ``year=2025/month=12/day=03``."""
    return format_string(
        "year=%04d/month=%02d/day=%02d", year(day), month(day), dayofmonth(day)
    )
