"""Compute features and labels from a gold stream that delivers complete days in date order.

The most recent stored partitions serve as the state. This reuses the batch jobs' JVM window functions and avoids
the need for state timeouts on inactive repositories.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starwake import schemas
from starwake.days import collect_distinct_days, add_days, expand_days
from starwake.operators.features import compute_features, compute_star_labels
from starwake.rules import LOOKBACK_DAYS, LabelRule
from starwake.sources.lake import Lake
from starwake.sources.tables import Batch, DatePartitionedTable
from starwake.streaming.feeds import exactly_once_writer


def _validate_batch_days(
    batch_df: DataFrame, table: DatePartitionedTable
) -> list[date]:
    """Return a micro-batch's dates. Raise on late or split days, which would silently corrupt stored results."""
    days = collect_distinct_days(batch_df)
    stored_days = table.days()
    if days and stored_days and days[0] <= stored_days[-1]:
        raise ValueError(
            f"{days[0]} arrived after {stored_days[-1]}, but days must come whole and in date order"
        )
    return days


def feature_stream(gold: DataFrame, lake: Lake) -> DataStreamWriter:
    """Write each new day's features to ``lake.features``, using its previous seven days for the baselines."""

    def write_features(batch_df: DataFrame, batch: Batch) -> None:
        days = _validate_batch_days(batch_df, lake.features)
        history_df = lake.features.read(expand_days(days, before=LOOKBACK_DAYS)).select(
            *schemas.GOLD.names
        )
        lake.features.replace(
            compute_features(history_df.unionByName(batch_df), days),
            batch=batch,
            regroup=len(days) > 1,
        )

    return exactly_once_writer(
        gold.select(*schemas.GOLD.names),
        lake,
        "features",
        lake.features,
        write_features,
    )


def label_stream(
    gold: DataFrame, lake: Lake, rule: LabelRule = LabelRule()
) -> DataStreamWriter:
    """Write each day's final labels to ``lake.labels`` once, when the stream reaches or passes the end of its horizon."""
    state_table = lake.waiting_days

    def write_matured_labels(batch_df: DataFrame, batch: Batch) -> None:
        if not state_table.holds(batch):
            days = _validate_batch_days(batch_df, state_table)
            if not days:
                return
            state_table.replace(batch_df, batch=batch, regroup=len(days) > 1)
        buffered_days = state_table.days()
        labeled_days = set(lake.labels.days())
        cutoff_day = add_days(buffered_days[-1], -rule.horizon_days)
        days_to_label = [
            day
            for day in buffered_days
            if day <= cutoff_day and day not in labeled_days
        ]
        lake.labels.replace(
            compute_star_labels(state_table.read(), days_to_label, rule),
            batch=batch,
            regroup=len(days_to_label) > 1,
        )
        state_table.drop(
            day for day in buffered_days if day <= add_days(cutoff_day, -LOOKBACK_DAYS)
        )
        state_table.sweep()

    return exactly_once_writer(
        gold.select(*schemas.DAILY_STARS.names),
        lake,
        "labels",
        lake.labels,
        write_matured_labels,
    )
