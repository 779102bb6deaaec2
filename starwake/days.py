"""Date utilities. Date lists grow with the time span, not the data volume, so jobs can hold them on the driver."""

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from starwake.rules import HORIZON_DAYS, LOOKBACK_DAYS


class NotEnoughData(ValueError):
    """Raised when the input lacks the dates or rows that a job requires."""


def add_days(day: date, days: int) -> date:
    """Return ``day`` shifted by ``days`` days, which may be negative."""
    return day + timedelta(days=days)


def day_after_latest(days: Iterable[date]) -> date:
    """Return the day after the latest of ``days``, which is the as-of date of a table containing them."""
    latest = max(days, default=None)
    if latest is None:
        raise NotEnoughData("the table has no rows")
    return add_days(latest, 1)


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        add_days(start_date, offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> list[date]:
    """Return the sorted, distinct dates from ``before`` days before to ``after`` days after each of ``days``."""
    return sorted(
        {add_days(day, offset) for day in days for offset in range(-before, after + 1)}
    )


def day_folder(day: date) -> str:
    """The zero-padded folders of a day, like ``year=2025/month=12/day=03``."""
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def parse_partition_date(path: str) -> date:
    """Parse the date from a ``year=/month=/day=`` partition path."""
    return date(
        *map(int, re.search(r"year=(\d+)/month=(\d+)/day=(\d+)", path).groups())
    )


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each ``archive_date`` in ``df``."""
    return dict(df.groupBy("archive_date").count().collect())


def collect_distinct_days(df: DataFrame, date_col: str = "archive_date") -> list[date]:
    """Collect the distinct dates in ``date_col`` as a sorted list."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect())


class Calendar:
    """A table's date coverage, used to determine which dates are eligible for features and labels."""

    def __init__(self, days: Iterable[date]):
        self._present = frozenset(days)
        self.days = sorted(self._present)

    def history_days(self, day: date) -> int:
        """Count the dates present in the lookback window before ``day``."""
        return sum(
            add_days(day, -offset) in self._present
            for offset in range(1, LOOKBACK_DAYS + 1)
        )

    def future_days(self, day: date, horizon: int = HORIZON_DAYS) -> int:
        """Count the dates present in the label horizon after ``day``."""
        return sum(
            add_days(day, offset) in self._present for offset in range(1, horizon + 1)
        )

    def with_history(self) -> list[date]:
        """Return the dates with lookback data for features. On other dates, every baseline would be zero."""
        return [day for day in self.days if self.history_days(day)]

    def eligible(self, horizon: int = HORIZON_DAYS) -> list[date]:
        """Return training dates with history, excluding the first ``LOOKBACK_DAYS`` and last ``horizon`` present."""
        candidate_days = self.days[LOOKBACK_DAYS : max(len(self.days) - horizon, 0)]
        return [day for day in candidate_days if self.history_days(day)]
