"""Gaps-and-islands queries over repository history: runs of the same name and runs of viral days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    unix_date,
)

from starwake.operators.joins import semi_join
from starwake.operators.ordering import PARTITION_ID_COLUMN, range_partition
from starwake.rules import ROW_KEY
from starwake.session import checkpoint

_ARRIVAL_ORDER = ("archive_date", "archive_hour", "event_seq")


def _name_observations(events: DataFrame) -> DataFrame:
    """Return named events with an ``event_count``, collapsing each single-name day (the usual case) into one row."""
    named_events = events.select("repo_id", "repo_name", *_ARRIVAL_ORDER).filter(
        "repo_id is not null and repo_name is not null"
    )
    name_counts = named_events.groupBy(*ROW_KEY, "repo_name").count()
    daily_df = checkpoint(
        name_counts.groupBy(*ROW_KEY).agg(
            (count("*") > 1).alias("renamed"),
            F.min("repo_name").alias("repo_name"),
            F.sum("count").alias("event_count"),
        )
    )
    rename_day_events = semi_join(
        named_events,
        daily_df.filter("renamed").select(*ROW_KEY),
        spread_by=["event_seq"],
    )
    single_name_days = daily_df.filter("not renamed").drop("renamed")
    return single_name_days.unionByName(
        rename_day_events.withColumn("event_count", lit(1)), allowMissingColumns=True
    )


def name_runs(events: DataFrame) -> DataFrame:
    """Return one row per run of a repository's consecutive events with the same name, numbered in arrival order.

    To avoid sorting a repository's full history in one task, name changes are counted within evenly sized range
    partitions. Only the first and last name of each partition are compared across partitions.
    """
    partition_window = Window.partitionBy(PARTITION_ID_COLUMN, "repo_id").orderBy(
        *_ARRIVAL_ORDER
    )
    run_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("event_count").alias("event_count"),
    ]
    partial_runs = checkpoint(
        range_partition(_name_observations(events), ["repo_id", *_ARRIVAL_ORDER])
        .withColumn(
            "changed", col("repo_name") != lag("repo_name").over(partition_window)
        )
        .withColumn(
            "changes",
            count_if("changed").over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {"first_date": col("archive_date"), "last_date": col("archive_date")}
        )
        .groupBy(PARTITION_ID_COLUMN, "repo_id", "changes", "repo_name")
        .agg(*run_aggs)
    )
    partition_boundaries = partial_runs.groupBy(PARTITION_ID_COLUMN, "repo_id").agg(
        min_by("repo_name", "changes").alias("first_name"),
        max_by("repo_name", "changes").alias("last_name"),
        F.max("changes").alias("inner_changes"),
    )
    repo_window = Window.partitionBy("repo_id").orderBy(PARTITION_ID_COLUMN)
    starts_new_run = ~col("first_name").eqNullSafe(lag("last_name").over(repo_window))
    run_offsets = partition_boundaries.withColumn(
        "new_runs", starts_new_run.cast("long") + col("inner_changes")
    ).select(
        PARTITION_ID_COLUMN,
        "repo_id",
        (F.sum("new_runs").over(repo_window) - col("inner_changes")).alias("first_run"),
        F.sum("new_runs").over(Window.partitionBy("repo_id")).alias("last_run"),
    )
    return (
        partial_runs.join(run_offsets, [PARTITION_ID_COLUMN, "repo_id"])
        .withColumn("run_number", col("first_run") + col("changes"))
        .groupBy("repo_id", "run_number", "repo_name")
        .agg(
            *run_aggs, bool_or(col("run_number") == col("last_run")).alias("is_current")
        )
    )


def viral_runs(labelled_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive calendar days on which a repository is labelled viral."""
    # The date minus the row number is constant across consecutive days, so it identifies the run.
    row_number = F.row_number().over(
        Window.partitionBy("repo_id").orderBy("archive_date")
    )
    viral_days = labelled_df.filter(col("viral") == 1).withColumn(
        "episode", unix_date("archive_date") - row_number
    )
    episodes = viral_days.groupBy("repo_id", "episode").agg(
        F.min("archive_date").alias("start_date"),
        F.max("archive_date").alias("end_date"),
        count("*").cast("int").alias("day_count"),
        F.sum("stars").alias("stars"),
        F.max("star_velocity").alias("peak_velocity"),
        count_if(col("trending") == 1).cast("int").alias("hot_days"),
    )
    return episodes.drop("episode")
