"""Queries over raw archive lines."""

from pyspark.sql import DataFrame, SparkSession

from starwake.operators.events import kept_events, event_type_distribution
from starwake.plans.ingest import quarantine_lines
from starwake.queries import common_sql
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the ingested event types into flat events, including lines from incomplete hours."""
    return kept_events(read_table(spark, data_dir, "archive_lines"))


PARSE_EVENTS_SQL = common_sql.VALID_EVENTS


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that fail ingest validation and return the quarantine table."""
    lake = Lake.scratch(spark)
    quarantine_lines(lake, read_table(spark, data_dir, "archive_lines"))
    return lake.quarantine.read()


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, archive_date, archive_hour, reason, raw_line FROM ({common_sql.VALIDATED_LINES}) WHERE reason IS NOT NULL
"""


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw volume by day and event type, to show how much the event type filter drops."""
    return event_type_distribution(read_table(spark, data_dir, "archive_lines"))


EVENT_TYPE_MIX_SQL = f"""
SELECT archive_date, event_type, {common_sql.EVENT_TYPE_FILTER} AS kept, count(*) AS line_count,
       sum(strlen(raw_line))::BIGINT AS line_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY archive_date) AS day_share
FROM ({common_sql.VALIDATED_LINES}) WHERE event_type IS NOT NULL GROUP BY archive_date, event_type
"""
