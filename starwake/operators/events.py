"""Parse raw archive lines into events. ``kept_events`` and ``faulty_lines`` are stateless, so they support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    octet_length,
    when,
)

from starwake.functions.dates import parse_event_time
from starwake.functions.event_json import (
    holds,
    needs_variant_parse,
    parse_typed_fields,
    parse_variant_fields,
)
from starwake.functions.general import any_of
from starwake.rules import INGESTED_EVENT_TYPES
from starwake.session import checkpoint

# Required JSON keys and their expected types. Null values are allowed.
_REQUIRED = {
    "repo.id": "BIGINT",
    "repo.name": "STRING",
    "actor.id": "BIGINT",
    "created_at": "STRING",
}


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``withColumn`` for an expensive expression. The explode stops Spark from inlining it into downstream filters."""
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``plain``, falling back to ``variants``, and add ``event_type`` (null if not a string)."""
    raw_line = col("raw_line")
    type_field = col("variants.type")
    parsed_df = lines.withColumn("plain", parse_typed_fields(raw_line))
    parsed_df = _with_column_evaluated_once(
        parsed_df, "plain", when(~needs_variant_parse(col("plain")), col("plain"))
    )
    parsed_df = _with_column_evaluated_once(
        parsed_df,
        "variants",
        when(isnull("plain"), parse_variant_fields(lines.sparkSession, raw_line)),
    )
    return parsed_df.withColumn(
        "event_type",
        coalesce(
            "plain.type", when(holds(type_field, "STRING"), type_field.cast("string"))
        ),
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-empty lines, adding a ``kept`` flag and a rejection ``reason`` for malformed lines."""
    is_ingested_type = col("event_type").isin(*INGESTED_EVENT_TYPES)
    required_fields = [
        (col(f"variants.{path}"), data_type) for path, data_type in _REQUIRED.items()
    ]
    reason = (
        when(isnotnull("plain"), None)
        .when(isnull("variants"), "not_object")
        .when(isnull("event_type"), "no_type")
        .when(~is_ingested_type, None)
        .when(any_of(field.isNull() for field, _ in required_fields), "missing_key")
        .when(
            any_of(
                ~holds(field, data_type, "VOID") for field, data_type in required_fields
            ),
            "wrong_type",
        )
    )
    validated_df = _parse_json_lines(lines.filter(col("raw_line") != "")).withColumn(
        "reason", reason
    )
    return validated_df.withColumn("kept", is_ingested_type & col("reason").isNull())


def _extract_field(path: str) -> Column:
    return coalesce(f"plain.{path}", col(f"variants.{path}").try_cast(_REQUIRED[path]))


def kept_events(lines: DataFrame) -> DataFrame:
    """Flatten valid lines of the ingested event types into silver rows, with ``line_id`` as ``event_seq``.

    Lines missing a required key are dropped, but null values are preserved. The archive date and hour come from the
    source file, regardless of the event timestamp. Events are not deduplicated.
    """
    valid_df = _validate_lines(lines).filter("kept")
    return valid_df.select(
        "event_type",
        _extract_field("repo.id").alias("repo_id"),
        _extract_field("repo.name").alias("repo_name"),
        _extract_field("actor.id").alias("actor_id"),
        parse_event_time(_extract_field("created_at")).alias("created_at"),
        "archive_date",
        "archive_hour",
        col("line_id").alias("event_seq"),
    )


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with the first matching reason. Empty lines and non-ingested event types are ignored.

    Reasons are checked in this order: 'not_object', 'no_type', 'missing_key', 'wrong_type'.
    """
    invalid_df = _validate_lines(lines).filter(col("reason").isNotNull())
    return invalid_df.select(
        "line_id", "archive_date", "archive_hour", "reason", "raw_line"
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Count non-empty lines and ingested events per archive hour."""
    by_hour = _validate_lines(lines).groupBy("archive_date", "archive_hour")
    return by_hour.agg(
        count("*").alias("line_count"), count_if("kept").alias("kept_events")
    )


def event_type_distribution(lines: DataFrame) -> DataFrame:
    """Return line count, bytes and share of daily lines per day and event type, flagging the ingested types."""
    typed_df = _parse_json_lines(lines).filter(col("event_type").isNotNull())
    type_counts = typed_df.groupBy("archive_date", "event_type").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("raw_line")).alias("line_bytes"),
    )
    # Event types are free text with unbounded cardinality, so join to the totals instead of using a per-day window.
    type_counts = checkpoint(type_counts)
    daily_totals = type_counts.groupBy("archive_date").agg(
        F.sum("line_count").alias("day_lines")
    )
    return type_counts.join(daily_totals, "archive_date").select(
        "archive_date",
        "event_type",
        col("event_type").isin(*INGESTED_EVENT_TYPES).alias("kept"),
        "line_count",
        "line_bytes",
        (col("line_count") / col("day_lines")).alias("day_share"),
    )
