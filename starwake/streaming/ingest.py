"""Streaming updates to silver, gold and star bursts, with support for out-of-order and arbitrarily late events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from starwake.days import collect_distinct_days
from starwake.functions.dates import utc_day
from starwake.operators.counts import merge_counts, mergeable_counts
from starwake.operators.events import kept_events
from starwake.rules import COUNTED_TYPES, LabelRule
from starwake.session import cached
from starwake.sources.lake import Lake
from starwake.sources.tables import BUCKETS, Batch
from starwake.streaming.feeds import exactly_once_writer


def silver_stream(
    lines_df: DataFrame, hours_df: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Parse raw lines and append accepted events to ``lake.streamed_silver`` exactly once, partitioned by date.

    ``hours_df`` is the source's static file manifest. Lines from unavailable or truncated hourly files are dropped.
    """
    complete_hours_df = hours_df.filter(
        (col("http_status") == 200) & ~col("cut_short")
    ).select("archive_date", "archive_hour")
    # Small enough to broadcast: at most 24 rows per calendar day.
    filtered_lines_df = lines_df.join(
        broadcast(complete_hours_df), complete_hours_df.columns, "left_semi"
    )
    writer = (
        kept_events(filtered_lines_df)
        .writeStream.format("parquet")
        .partitionBy("archive_date")
    )
    return writer.options(
        path=lake.streamed_silver, checkpointLocation=lake.stream_checkpoint("silver")
    )


def gold_stream(
    events: DataFrame, lake: Lake, buckets: int = BUCKETS
) -> DataStreamWriter:
    """Upsert counts from a stream of silver events into gold, rewriting only the affected buckets of each partition.

    The stored counts are the only state, so events can be arbitrarily late without growing a state store.
    An event for an expired date recreates that partition with only its late events, until retention next runs.
    """
    gold_table = lake.mergeable_gold

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(mergeable_counts(batch_df)) as counts_df:
            gold_table.upsert(counts_df, merge_counts, batch=batch, buckets=buckets)

    return exactly_once_writer(events, lake, "gold", gold_table, upsert_batch)


def _week_partition(epoch_seconds: Column) -> Column:
    """Return the week partition for a slot's start time, clamping out-of-range times to the first or last week."""
    epoch_days = floor(epoch_seconds / (7 * 86400)) * 7
    return date_from_unix_date(
        least(greatest(epoch_days, lit(0)), lit(70_000)).cast("int")
    ).alias("week")


def _merge_slot_counts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("repo_id", "slot", "week")
        .agg(F.sum("stars").alias("stars"))
    )


def _upsert_windows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return stored.join(arrived, ["repo_id", "window_start"], "left_anti").unionByName(
        arrived
    )


def star_window_stream(
    events: DataFrame,
    lake: Lake,
    rule: LabelRule = LabelRule(),
    slide_hours: int = 12,
    buckets: int = BUCKETS,
) -> DataStreamWriter:
    """Upsert sliding event-time windows in which a repository met the viral threshold into ``lake.star_windows``.

    Stars are pre-aggregated into slots of ``slide_hours`` in ``lake.star_slots``, and each window affected by a
    micro-batch is recomputed from its slots. Late events are therefore never dropped, and executors hold no state.
    """
    slots_per_window, remainder = divmod(24 * rule.horizon_days, slide_hours)
    if remainder:
        raise ValueError("a window must be a whole number of slides long")
    slots_table = lake.star_slots
    windows_table = lake.star_windows
    slide_seconds = 3600 * slide_hours
    slot = col("slot")
    first_slot = col("first_slot")
    window_start_slots = explode(sequence(slot - slots_per_window + 1, slot)).alias(
        "first_slot"
    )

    def recompute_bursts(counts_df: DataFrame) -> DataFrame:
        required_slots_df = counts_df.select(
            explode(
                sequence(slot - slots_per_window + 1, slot + slots_per_window - 1)
            ).alias("slot")
        )
        stored_df = slots_table.read(
            collect_distinct_days(
                required_slots_df.select(_week_partition(slot * slide_seconds)), "week"
            )
        )
        affected_windows_df = counts_df.select("repo_id", window_start_slots)
        window_slots_df = stored_df.select("repo_id", window_start_slots, "stars").join(
            affected_windows_df, affected_windows_df.columns, "left_semi"
        )
        totals_df = window_slots_df.groupBy(affected_windows_df.columns).agg(
            F.sum("stars").alias("stars")
        )
        start = timestamp_seconds(first_slot * slide_seconds)
        end = timestamp_seconds((first_slot + slots_per_window) * slide_seconds)
        window_columns = {
            "window_start": start,
            "window_end": end,
            "window_date": utc_day(start),
        }
        return (
            totals_df.filter(col("stars") >= rule.viral_minimum)
            .withColumns(window_columns)
            .drop("first_slot")
        )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        slot_counts_df = batch_df.groupBy(
            "repo_id", "slot", _week_partition(slot * slide_seconds)
        ).agg(count("*").alias("stars"))
        with cached(slot_counts_df) as counts_df:
            # If the stream stopped between the two commits, the slots table already contains this micro-batch.
            if not slots_table.holds(batch):
                slots_table.sweep()
                slots_table.upsert(
                    counts_df, _merge_slot_counts, batch=batch, buckets=buckets
                )
            with cached(recompute_bursts(counts_df)) as bursts_df:
                windows_table.upsert(
                    bursts_df, _upsert_windows, batch=batch, buckets=buckets
                )

    star_events_df = events.filter(col("event_type") == COUNTED_TYPES["stars"]).dropna(
        subset=["repo_id", "created_at"]
    )
    star_slots_df = star_events_df.select(
        "repo_id", floor(unix_seconds("created_at") / slide_seconds).alias("slot")
    )
    return exactly_once_writer(
        star_slots_df, lake, "star_windows", windows_table, upsert_batch
    )
