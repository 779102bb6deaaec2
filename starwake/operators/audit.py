"""Data quality checks for issues that daily counts mask, and reconciliation between tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from starwake.days import Calendar, day_range, collect_distinct_days, count_rows_per_day
from starwake.functions.dates import day_key, on_days, utc_day
from starwake.functions.momentum import preceding_days
from starwake.operators.counts import daily_counts
from starwake.rules import COUNTED_TYPES, COUNT_COLUMNS, FEATURES, ROW_KEY, LabelRule
from starwake.session import create_small_dataframe

_NULL_COUNT_COLUMNS = {
    "null_repo": "repo_id",
    "null_name": "repo_name",
    "null_actor": "actor_id",
    "null_time": "created_at",
}


def get_source_events(
    events_df: DataFrame, day: date | None = None, repo_id: int | None = None
) -> DataFrame:
    """Return the source events for one gold row. Defaults to the latest day and that day's most active repository."""
    if day is None:
        day = events_df.agg(F.max("archive_date")).first()[0]
    day_events_df = events_df.filter(col("archive_date") == lit(day))
    if repo_id is None:
        counts_df = (
            day_events_df.filter(col("repo_id").isNotNull()).groupBy("repo_id").count()
        )
        top_repo = counts_df.orderBy(desc("count"), "repo_id").first()
        repo_id = top_repo.repo_id if top_repo else None
    return day_events_df.filter(col("repo_id") == lit(repo_id))


def event_quality_report(events_df: DataFrame) -> DataFrame:
    """Return daily counts of null fields, events dated before or after their archive date, and duplicates."""
    event_date = utc_day("created_at")
    daily_df = events_df.groupBy("archive_date").agg(
        count("*").alias("event_count"),
        *(
            count_if(col(column).isNull()).alias(name)
            for name, column in _NULL_COUNT_COLUMNS.items()
        ),
        count_if(event_date < col("archive_date")).alias("late_events"),
        count_if(event_date > col("archive_date")).alias("early_events"),
    )
    # Duplicates are a day's events minus those first seen that day. This avoids sorting each group of duplicates.
    first_seen_df = (
        events_df.groupBy(
            "event_type", "repo_id", "repo_name", "actor_id", "created_at"
        )
        .agg(F.min("archive_date").alias("archive_date"))
        .groupBy("archive_date")
        .agg(count("*").alias("new_events"))
    )
    duplicate_count = col("event_count") - coalesce("new_events", lit(0))
    return daily_df.join(first_seen_df, "archive_date", "left").select(
        *daily_df.columns, duplicate_count.alias("repeated_events")
    )


def viral_label_support(
    events_df: DataFrame, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Return each repository and day labelled viral, and whether the label holds after deduplicating stars by actor.

    Stars with a null actor cannot be deduplicated, so each counts as a distinct stargazer.
    """
    repo_events_df = events_df.filter(col("repo_id").isNotNull())
    per_actor_df = (
        repo_events_df.filter(col("event_type") == COUNTED_TYPES["stars"])
        .select(
            "repo_id",
            "actor_id",
            explode(preceding_days(rule.horizon_days)).alias("archive_date"),
        )
        .groupBy(*ROW_KEY, "actor_id")
        .count()
    )
    support_df = per_actor_df.groupBy(*ROW_KEY).agg(
        F.sum("count").alias("future_stars"),
        F.sum(when(isnull("actor_id"), col("count")).otherwise(1)).alias(
            "future_stargazers"
        ),
    )
    viral_df = support_df.filter(col("future_stars") >= rule.viral_minimum)
    labelled_df = viral_df.join(
        repo_events_df.select(*ROW_KEY).distinct(), list(ROW_KEY)
    )
    return labelled_df.withColumn(
        "still_viral", col("future_stargazers") >= rule.viral_minimum
    )


def calendar_report(gold_df: DataFrame) -> DataFrame:
    """Report row count, available history and future days, and training eligibility for each day in gold's range."""
    row_counts = count_rows_per_day(gold_df)
    calendar = Calendar(row_counts)
    day_numbers = {day: number for number, day in enumerate(calendar.days, 1)}
    eligible_days = set(calendar.eligible())
    all_days = day_range(calendar.days[0], calendar.days[-1]) if row_counts else []
    report_df = create_small_dataframe(
        gold_df.sparkSession,
        [
            (
                day,
                row_counts.get(day, 0),
                day_numbers.get(day),
                calendar.history_days(day),
                calendar.future_days(day),
                day in eligible_days,
            )
            for day in all_days
        ],
        "archive_date date, repos long, day_number int, history_days int, future_days int, eligible boolean",
    )
    return report_df.select(
        "archive_date",
        "repos",
        day_key("archive_date").alias("day_key"),
        *report_df.columns[2:],
    )


def _diff_tables(
    old_df: DataFrame, new_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the row keys where two tables differ, with each side's values as a struct (null for a missing row)."""
    joined_df = old_df.select(*ROW_KEY, struct(*value_cols).alias("old")).join(
        new_df.select(*ROW_KEY, struct(*value_cols).alias("new")), list(ROW_KEY), "full"
    )
    return joined_df.filter(~col("old").eqNullSafe(col("new")))


def reconcile(gold_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return rows where gold differs from counts recomputed from silver, for days present in both tables."""
    day_filter = on_days(
        set(collect_distinct_days(gold_df)) & set(collect_distinct_days(silver_df))
    )
    diff_df = _diff_tables(
        gold_df.filter(day_filter),
        daily_counts(silver_df.filter(day_filter)),
        ["repo_name", *COUNT_COLUMNS],
    )
    stored, recomputed = col("old"), col("new")
    diff_type = (
        when(recomputed.isNull(), "only_gold")
        .when(stored.isNull(), "only_silver")
        .otherwise("different")
    )
    return diff_df.select(
        *ROW_KEY,
        diff_type.alias("kind"),
        stored["repo_name"].alias("gold_name"),
        recomputed["repo_name"].alias("silver_name"),
        *(
            (zeroifnull(recomputed[name]) - zeroifnull(stored[name])).alias(
                f"{name}_diff"
            )
            for name in COUNT_COLUMNS
        ),
    )


def diff_features(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two feature tables, with the new values."""
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return _diff_tables(old_df, new_df, ["repo_name", *FEATURES]).select(
        *ROW_KEY, change_type.alias("change"), "new.*"
    )
