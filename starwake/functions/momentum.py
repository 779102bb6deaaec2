"""Baselines, growth ratios and labels over a sparse daily panel: one row per entity and active day."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, date_sub, lit, unix_date

from starwake.rules import LabelRule


def entity_day_window(
    entity_col: str = "repo_id", date_col: str = "archive_date"
) -> WindowSpec:
    """Return a window partitioned by entity and ordered by epoch day, for range frames over calendar days.

    Each entity has at most one row per day, so partition size is bounded by the number of dates.
    """
    return Window.partitionBy(entity_col).orderBy(unix_date(date_col))


def trailing_mean(column: str, window: WindowSpec, days: int) -> Column:
    """Return the mean over the previous ``days`` days, or 0 if there are no rows. Missing days are excluded."""
    return coalesce(avg(column).over(window.rangeBetween(-days, -1)), lit(0.0))


def forward_sum(column: str, window: WindowSpec, days: int) -> Column:
    """Return the sum over the next ``days`` days. Missing days count as 0."""
    return coalesce(F.sum(column).over(window.rangeBetween(1, days)), lit(0))


def preceding_days(num_days: int, date_col: str = "archive_date") -> Column:
    """Return the ``num_days`` dates before a row's date. The row's stars count towards those dates' labels."""
    return array(*(date_sub(date_col, offset) for offset in range(1, num_days + 1)))


def smoothed_ratio(count_col: str, baseline_col: str) -> Column:
    """Return ``count_col / (baseline_col + 1)``. Adding 1 avoids dividing by a zero baseline."""
    return col(count_col) / (col(baseline_col) + 1.0)


def activity_score() -> Column:
    """Return daily development activity as the sum of pushes, pull requests and issues."""
    return col("pushes") + col("prs") + col("issues")


def viral_label(future_col: str, rule: LabelRule) -> Column:
    """Return 1 if the future gain meets the absolute viral threshold, else 0."""
    return (col(future_col) >= rule.viral_minimum).cast("int")


def trending_label(future_col: str, baseline_col: str, rule: LabelRule) -> Column:
    """Return 1 if the future gain meets both the minimum and the required multiple of the daily baseline, else 0."""
    gain = col(future_col)
    return (
        (gain >= rule.trending_minimum)
        & (gain >= rule.trending_factor * col(baseline_col))
    ).cast("int")
