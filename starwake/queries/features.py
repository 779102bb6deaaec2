"""Queries that derive momentum features and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import TimestampType

from starwake.functions.dates import utc_day
from starwake.operators.features import (
    compute_entity_trends,
    top_repos_by_star_velocity,
)
from starwake.operators.profiling import label_rule_grid
from starwake.plans.features import build_features, build_training, refresh_days
from starwake.plans.ingest import recompute_gold
from starwake.plans.loading import import_tables
from starwake.queries import common_sql
from starwake.queries.gold import REBUILD_GOLD_SQL
from starwake.session import run_concurrently
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake


def momentum_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top 50 repositories by star velocity (stars relative to baseline) directly from events."""
    return top_repos_by_star_velocity(read_table(spark, data_dir, "repo_events"))


MOMENTUM_TOP_SQL = f"""
WITH gold AS ({common_sql.daily_counts("repo_events")})
SELECT archive_date, row_number() OVER (PARTITION BY archive_date ORDER BY star_velocity DESC, repo_id)::INT AS rank,
       repo_id, repo_name, stars, avg_stars_7d, star_velocity
FROM ({common_sql.features_with_history("gold")}) QUALIFY rank <= 50
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store features for every gold date that has history, and return the stored table."""
    lake = Lake.scratch(spark)
    build_features(lake, read_table(spark, data_dir, "repo_days"))
    return lake.features.read()


FEATURE_TABLE_SQL = common_sql.features_with_history("repo_days")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store labelled features for every eligible date, and return the stored table."""
    lake = Lake.scratch(spark)
    build_training(lake, read_table(spark, data_dir, "repo_days"))
    return lake.training.read()


TRAINING_TABLE_SQL = common_sql.training_rows("repo_days")


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, recompute gold for the dates in silver, then merge and return the resulting feature changes."""
    lake = Lake.scratch(spark)

    def import_and_recompute_gold() -> list:
        import_tables(lake, data_dir, "repo_days")
        return recompute_gold(lake, read_table(spark, data_dir, "repo_events"))

    recomputed_days, _ = run_concurrently(
        spark,
        [
            import_and_recompute_gold,
            lambda: build_features(lake, read_table(spark, data_dir, "repo_days")),
        ],
    )
    return refresh_days(lake, recomputed_days)


REFRESH_FEATURES_SQL = f"""
WITH gold AS ({REBUILD_GOLD_SQL}),
earlier AS ({common_sql.features_with_history("repo_days")}), later AS ({common_sql.features_with_history("gold")}),
touched AS (
    SELECT repo_id, archive_date FROM (FROM earlier EXCEPT FROM later)
    UNION SELECT repo_id, archive_date FROM (FROM later EXCEPT FROM earlier))
SELECT t.*, CASE WHEN e.stars IS NULL THEN 'insert' WHEN l.stars IS NULL THEN 'delete' ELSE 'update' END AS change,
       l.* EXCLUDE (repo_id, archive_date, activity_score)
FROM touched t LEFT JOIN earlier e USING (repo_id, archive_date) LEFT JOIN later l USING (repo_id, archive_date)
"""


def label_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be labelled viral for each combination of horizon and star threshold."""
    return label_rule_grid(read_table(spark, data_dir, "repo_days"))


LABEL_RULE_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT {horizon_days} AS horizon_days, min_stars, count(repo_id) AS row_count,
       count(*) FILTER (gain >= min_stars) AS positives,
       count(DISTINCT repo_id) FILTER (gain >= min_stars) AS positive_repos, positives / nullif(row_count, 0) AS share
FROM (SELECT unnest([5, 10, 20, 50, 100]) AS min_stars) LEFT JOIN (
    SELECT g.repo_id, sum(n.stars) AS gain FROM repo_days g
    LEFT JOIN repo_days n ON n.repo_id = g.repo_id AND n.archive_date - g.archive_date BETWEEN 1 AND {horizon_days}
    WHERE g.archive_date IN ({common_sql.eligible_days("repo_days", horizon_days)})
    GROUP BY g.repo_id, g.archive_date) ON true
GROUP BY min_stars
""" for horizon_days in (1, 2, 3, 7))


def entity_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily view counts, the baseline and the trending label per user from a generic event log."""
    events_df = read_table(spark, data_dir, "events")
    event_date = (
        utc_day("ts")
        if isinstance(events_df.schema["ts"].dataType, TimestampType)
        else to_date("ts")
    )
    trends_df = compute_entity_trends(
        events_df.withColumn("event_date", event_date),
        "user_id",
        "event_date",
        counted_type="view",
    )
    column_mapping = {
        "count": "views",
        "baseline": "avg_views_7d",
        "velocity": "view_velocity",
        "future": "future_views",
    }
    return trends_df.withColumnsRenamed(column_mapping)


ENTITY_MOMENTUM_SQL = """
WITH daily AS (
    SELECT user_id, ts::DATE AS event_date, count(*) FILTER (event_type = 'view') AS views
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
framed AS (
    SELECT d.*, coalesce(sum(o.views) FILTER (o.event_date < d.event_date)
                         / count(*) FILTER (o.event_date < d.event_date), 0) AS avg_views_7d,
           coalesce(sum(o.views) FILTER (o.event_date > d.event_date), 0)::BIGINT AS future_views
    FROM daily d JOIN daily o ON o.user_id = d.user_id AND o.event_date - d.event_date BETWEEN -7 AND 2 GROUP BY ALL)
SELECT user_id, event_date, views, avg_views_7d, views / (avg_views_7d + 1) AS view_velocity, future_views,
       (future_views >= 5 AND future_views >= 3 * avg_views_7d)::INT AS trending
FROM framed
"""
