"""Build the features and training tables from gold."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starwake.days import (
    Calendar,
    NotEnoughData,
    collect_distinct_days,
    add_days,
    expand_days,
)
from starwake.functions.dates import between_days, on_days
from starwake.operators.audit import diff_features
from starwake.operators.features import (
    compute_features,
    label_features,
    compute_labelled_features,
)
from starwake.rules import LABELS, LOOKBACK_DAYS, LabelRule
from starwake.session import checkpoint
from starwake.sources.lake import Lake

log = logging.getLogger(__name__)


def features_between(
    gold: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Compute features for a date range (all days by default), skipping days with no data or no lookback history.

    Raises ``NotEnoughData`` if the only requested day is skipped, since an empty result would hide a failed ingest.
    """
    gold = gold.filter(between_days(first and add_days(first, -LOOKBACK_DAYS), last))
    calendar = Calendar(collect_distinct_days(gold))
    days = [day for day in calendar.with_history() if first is None or day >= first]
    if first is not None and first == last and not days:
        missing_period = (
            f"in the {LOOKBACK_DAYS} days before" if first in calendar.days else "for"
        )
        raise NotEnoughData(f"gold has no rows {missing_period} {first}")
    return compute_features(gold, days)


def build_features(
    lake: Lake, gold: DataFrame, first: date | None = None, last: date | None = None
) -> list[date]:
    """Overwrite the features table with the output of ``features_between``, and return the days written."""
    days = lake.features.overwrite(features_between(gold, first, last))
    log.info("stored features for %d days", len(days))
    return days


def refresh_days(lake: Lake, reprocessed_days: Iterable[date]) -> DataFrame:
    """Incrementally refresh the features table after ``reprocessed_days`` changed in gold, and return the diff.

    Only those days and the seven after each are recomputed, and only changed partitions are rewritten.
    """
    affected_days = expand_days(reprocessed_days, after=LOOKBACK_DAYS)
    days = sorted(set(affected_days) & set(Calendar(lake.gold.days()).with_history()))
    recomputed_df = checkpoint(
        compute_features(lake.gold.read(expand_days(days, before=LOOKBACK_DAYS)), days)
    )
    diff_df = checkpoint(
        diff_features(lake.features.read(affected_days), recomputed_df)
    )
    changed_days = collect_distinct_days(diff_df)
    if changed_days:
        lake.features.replace(recomputed_df.filter(on_days(changed_days)), changed_days)
    log.info(
        "features changed on %d of %d days checked",
        len(changed_days),
        len(affected_days),
    )
    return diff_df


def compute_training_rows(gold: DataFrame, rule: LabelRule = LabelRule()) -> DataFrame:
    """Compute features and labels for the days in ``gold`` that have both lookback and label horizon data."""
    return compute_labelled_features(
        gold, Calendar(collect_distinct_days(gold)).eligible(rule.horizon_days), rule
    )


def build_training(
    lake: Lake,
    gold: DataFrame,
    features: DataFrame | None = None,
    rule: LabelRule = LabelRule(),
) -> dict[str, int]:
    """Overwrite the training table with the eligible days, and return its total, viral and trending row counts.

    Features are computed from ``gold`` unless a precomputed ``features`` table is given.
    """
    if features is None:
        training_df = compute_training_rows(gold, rule)
    else:
        days = Calendar(collect_distinct_days(gold)).eligible(rule.horizon_days)
        horizon_df = gold.filter(on_days(expand_days(days, after=rule.horizon_days)))
        training_df = label_features(features.filter(on_days(days)), horizon_df, rule)
    lake.training.publish(training_df)
    positive_counts = (count_if(col(label) == 1).alias(label) for label in LABELS)
    counts = (
        lake.training.read()
        .agg(count("*").alias("rows"), *positive_counts)
        .first()
        .asDict()
    )
    log.info(
        "stored %(rows)d training rows: %(viral)d viral, %(trending)d trending", counts
    )
    return counts
