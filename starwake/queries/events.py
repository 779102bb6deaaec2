"""Queries over silver events."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators import sketches
from starwake.operators.audit import (
    event_quality_report,
    get_source_events,
    viral_label_support,
)
from starwake.operators.counts import daily_counts
from starwake.operators.runs import name_runs
from starwake.queries import common_sql
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars, forks, pushes, pull requests and issues per repository and day, without storing the result."""
    return daily_counts(read_table(spark, data_dir, "repo_events"))


DAILY_METRICS_SQL = common_sql.daily_counts("repo_events")


def repo_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's events for the repository with the most events that day."""
    events_df = get_source_events(read_table(spark, data_dir, "repo_events"))
    return events_df.select("event_seq", *events_df.drop("event_seq").columns)


REPO_DAY_EVENTS_SQL = """
WITH latest AS (SELECT * FROM repo_events WHERE archive_date = (SELECT max(archive_date) FROM repo_events))
SELECT event_seq, event_type, repo_id, repo_name, actor_id, timezone('UTC', created_at) AS created_at,
       archive_date, archive_hour
FROM latest
WHERE repo_id = (SELECT repo_id FROM latest WHERE repo_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and late, early and duplicate events per day, which the daily counts silently drop or include."""
    return event_quality_report(read_table(spark, data_dir, "repo_events"))


EVENT_QUALITY_AUDIT_SQL = """
SELECT archive_date, count(*) AS event_count, count(*) - count(repo_id) AS null_repo,
       count(*) - count(repo_name) AS null_name, count(*) - count(actor_id) AS null_actor,
       count(*) - count(created_at) AS null_time, count(*) FILTER (own_day < archive_date) AS late_events,
       count(*) FILTER (own_day > archive_date) AS early_events, count(*) FILTER (sighting > 1) AS repeated_events
FROM (
    SELECT *, timezone('UTC', created_at)::DATE AS own_day, row_number() OVER (
        PARTITION BY event_type, repo_id, repo_name, actor_id, created_at
        ORDER BY archive_date, archive_hour, event_seq) AS sighting
    FROM repo_events)
GROUP BY archive_date
"""


def viral_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each viral label still holds after deduplicating stars by actor."""
    return viral_label_support(read_table(spark, data_dir, "repo_events"))


VIRAL_LABEL_AUDIT_SQL = """
SELECT d.*, count(*) AS future_stars, count(DISTINCT actor_id) + count(*) - count(actor_id) AS future_stargazers,
       future_stargazers >= 20 AS still_viral
FROM (SELECT DISTINCT repo_id, archive_date FROM repo_events) d
JOIN repo_events s ON s.repo_id = d.repo_id AND s.archive_date - d.archive_date BETWEEN 1 AND 2
WHERE s.event_type = 'WatchEvent' GROUP BY d.repo_id, d.archive_date HAVING count(*) >= 20
"""


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's chronological name history, so that stale names and links can be resolved."""
    return name_runs(read_table(spark, data_dir, "repo_events"))


REPO_NAME_HISTORY_SQL = """
WITH marked AS (
    SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER arrival AS opens, row_number() OVER arrival AS place
    FROM repo_events WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    WINDOW arrival AS (PARTITION BY repo_id ORDER BY archive_date, archive_hour, event_seq))
SELECT repo_id, run_number, repo_name, min(archive_date) AS first_date, max(archive_date) AS last_date,
       count(*) AS event_count, run_number = max(run_number) OVER (PARTITION BY repo_id) AS is_current
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY repo_id ORDER BY place)::BIGINT AS run_number FROM marked)
GROUP BY repo_id, run_number, repo_name
"""


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct repositories and actors per day and trailing week, using only the stored daily sketches."""
    lake = Lake.scratch(spark)
    lake.reach.replace(
        sketches.build_daily_reach_sketches(read_table(spark, data_dir, "repo_events")),
        regroup=False,
    )
    return sketches.reach(lake.reach.read())


def approx_weekly_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stargazers per repository over the past week, since gold counts include repeat stars."""
    return sketches.count_stargazers(read_table(spark, data_dir, "repo_events"))


def approx_busy_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 repositories and top 20 actors by event count. These heavy hitters inflate feature ranges."""
    return sketches.top_ids_by_event_count(
        read_table(spark, data_dir, "repo_events"),
        {"repo": "repo_id", "actor": "actor_id"},
    )
