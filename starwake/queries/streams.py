"""Streaming queries that process all available rows of a table and return the contents of the sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starwake import schemas
from starwake.ml.registry import Registry, save_network
from starwake.queries import common_sql
from starwake.queries.scoring import SCORE_TRAINING_ROWS_SQL
from starwake.rules import FEATURES, ROW_KEY
from starwake.session import new_scratch_path
from starwake.sources.dataset import read_table, stream_table
from starwake.sources.lake import Lake
from starwake.streaming.feeds import Inbox, run_available_now
from starwake.streaming.ingest import gold_stream, silver_stream, star_window_stream
from starwake.streaming.momentum import feature_stream, label_stream
from starwake.streaming.scoring import alert_stream, score_stream


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and filter the raw lines as a stream and return the resulting silver table."""
    lake = Lake.scratch(spark)
    lines_df = stream_table(spark, data_dir, "archive_lines")
    run_available_now(
        silver_stream(lines_df, read_table(spark, data_dir, "archive_hours"), lake)
    )
    silver_df = spark.read.schema(schemas.SILVER).parquet(lake.streamed_silver)
    return silver_df.select(
        col("event_seq").alias("line_id"), *schemas.SILVER.names
    ).drop("event_seq")


STREAM_SILVER_EVENTS_SQL = f"SELECT event_seq AS line_id, * EXCLUDE (event_seq) FROM ({common_sql.COMPLETE_HOUR_EVENTS})"


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event stream into an empty gold table and return the table."""
    lake = Lake.scratch(spark)
    run_available_now(gold_stream(stream_table(spark, data_dir, "repo_events"), lake))
    return lake.gold.read()


STREAM_GOLD_UPSERT_SQL = common_sql.daily_counts("repo_events")


def stream_star_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events and return the 48-hour event-time windows in which a repository gained at least 20 stars."""
    lake = Lake.scratch(spark)
    run_available_now(
        star_window_stream(stream_table(spark, data_dir, "repo_events"), lake)
    )
    return lake.star_windows.read().drop("window_date")


STREAM_STAR_WINDOWS_SQL = """
SELECT repo_id, window_start, window_start + INTERVAL 48 HOUR AS window_end, count(*) AS stars
FROM (
    SELECT repo_id, time_bucket(INTERVAL 12 HOUR, timezone('UTC', created_at))
                    - to_hours(unnest([0, 12, 24, 36])) AS window_start
    FROM repo_events WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 20
"""


def _replay_gold(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[[DataFrame, Lake], DataStreamWriter],
) -> Lake:
    lake = Lake.scratch(spark)
    inbox = Inbox(spark, new_scratch_path(spark))
    for _ in inbox.replay(read_table(spark, data_dir, "repo_days")):
        run_available_now(build_writer(inbox.stream(schemas.GOLD), lake))
    return lake


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gold table in date order and return the features written by the stream."""
    return _replay_gold(spark, data_dir, feature_stream).features.read()


STREAM_FEATURES_SQL = common_sql.features("repo_days")


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gold table in date order and return the labels whose horizon has elapsed."""
    return _replay_gold(spark, data_dir, label_stream).labels.read()


STREAM_LABELS_SQL = f"""
SELECT repo_id, archive_date, avg_stars_7d, future_stars, viral, trending FROM ({common_sql.labels("repo_days")})
WHERE archive_date + 2 <= (SELECT max(archive_date) FROM repo_days)
"""


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature rows as a stream with the latest viral model and return one alert per flagged repository."""
    lake = Lake.scratch(spark)
    network = Registry(read_table(spark, data_dir, "saved_models")).load_latest("viral")
    run_available_now(
        alert_stream(stream_table(spark, data_dir, "training_rows"), lake, network)
    )
    return lake.alerts.read()


STREAM_VIRAL_ALERTS_SQL = f"""
SELECT repo_id, min(archive_date) AS first_date, max(archive_date) AS last_date, count(*) AS flagged_days,
       arg_min(viral_prob, archive_date) AS first_prob, max(viral_prob) AS peak_prob
FROM ({SCORE_TRAINING_ROWS_SQL}) WHERE viral_pred = 1 GROUP BY repo_id
"""


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feature rows through one streaming query while hot-swapping viral model versions, oldest first.

    Days are split evenly across the versions. Each row is returned once, with the version that scored it.
    """
    lake = Lake.scratch(spark)
    registry = Registry(read_table(spark, data_dir, "saved_models"))
    features_df = read_table(spark, data_dir, "training_rows").select(
        *ROW_KEY, *FEATURES
    )
    inbox = Inbox(spark, new_scratch_path(spark))
    versions = registry.versions("viral")
    batches = inbox.replay(features_df, parts=len(versions))
    query = score_stream(inbox.stream(features_df.schema), lake).start()
    try:
        for name, network in zip(versions, registry.load_all(versions)):
            save_network(lake.networks, network, name)
            next(batches, None)
            query.processAllAvailable()
    finally:
        query.stop()
    return lake.live_scores.read()


STREAM_MODEL_SWAP_SQL = f"""
WITH versions AS (
    SELECT list(model_name ORDER BY model_name) AS names FROM saved_models
    WHERE regexp_full_match(model_name, 'viral(_[0-9]{{8}})?')),
days AS (
    SELECT archive_date, names[(row_number() OVER (ORDER BY archive_date) - 1) * len(names) // count(*) OVER () + 1]
           AS in_service
    FROM (SELECT DISTINCT archive_date, (FROM versions) AS names FROM training_rows)),
arrived AS (FROM training_rows JOIN days USING (archive_date))
SELECT repo_id, archive_date, model_name, probability AS viral_prob, (probability >= 0.7)::INT AS viral_pred
FROM ({common_sql.scored("arrived", "model_name = r.in_service")})
"""
