"""Aggregate events into the gold table: one row of counts per repository and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from starwake import schemas
from starwake.rules import COUNTED_TYPES, COUNT_COLUMNS, ROW_KEY


def _aggregate_by_repo_day(
    df: DataFrame, hour_col: str, seq_col: str, agg_exprs: list[Column]
) -> DataFrame:
    name_struct = struct(
        col(hour_col).alias("name_hour"), col(seq_col).alias("name_seq"), "repo_name"
    )
    earliest_name = F.min(when(col("repo_name").isNotNull(), name_struct)).alias(
        "first"
    )
    return (
        df.groupBy(*ROW_KEY)
        .agg(earliest_name, *agg_exprs)
        .select(*ROW_KEY, *COUNT_COLUMNS, "first.*")
    )


def mergeable_counts(events_df: DataFrame) -> DataFrame:
    """Return ``daily_counts`` plus the arrival hour and sequence number of each repository name."""
    counts = [
        count_if(col("event_type") == event_type).alias(name)
        for name, event_type in COUNTED_TYPES.items()
    ]
    return _aggregate_by_repo_day(
        events_df.filter(col("repo_id").isNotNull()),
        "archive_hour",
        "event_seq",
        counts,
    )


def daily_counts(events_df: DataFrame) -> DataFrame:
    """Count each repository's events by type and archive date, keeping its first non-null name of that day.

    Duplicates are counted; events with a null ``repo_id`` are dropped. Partial aggregation runs before the shuffle,
    so even a repository with a third of all events shuffles only one row per task and day.
    """
    return mergeable_counts(events_df).select(*schemas.GOLD.names)


def merge_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Sum two ``mergeable_counts`` tables. A name with no arrival time, from a batch build, takes precedence."""
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return _aggregate_by_repo_day(
        stored.unionByName(arrived), "name_hour", "name_seq", sums
    )
