"""Momentum features and forward-looking labels for the gold table.

Spark does not push a date filter below a window, so each function first filters gold to the dates its window frames
need, then filters the result to the requested dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, explode

from starwake import schemas
from starwake.days import Calendar, collect_distinct_days, add_days, expand_days
from starwake.functions import momentum
from starwake.functions.dates import between_days, on_days
from starwake.operators.counts import daily_counts
from starwake.operators.ordering import top_n_per_group
from starwake.rules import BASELINES, TOP_LIST_SIZE, LOOKBACK_DAYS, ROW_KEY, LabelRule


def _baseline_columns() -> dict[str, Column]:
    window = momentum.entity_day_window()
    return {
        name: momentum.trailing_mean(count_col, window, LOOKBACK_DAYS)
        for name, count_col in BASELINES.items()
    }


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "star_velocity": momentum.smoothed_ratio("stars", "avg_stars_7d"),
            "fork_ratio": momentum.smoothed_ratio("forks", "stars"),
            "activity_score": momentum.activity_score(),
        }
    )


def _with_labels(df: DataFrame, rule: LabelRule) -> DataFrame:
    return df.withColumns(
        {
            "viral": momentum.viral_label("future_stars", rule),
            "trending": momentum.trending_label("future_stars", "avg_stars_7d", rule),
        }
    )


def compute_features(gold: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the gold rows for ``days`` with seven-day baselines, star velocity, fork ratio and activity score."""
    gold = gold.select(*schemas.GOLD.names)
    if len(days) == 1:
        df = _one_day_with_baselines(gold, days[0])
    else:
        df = (
            gold.filter(on_days(expand_days(days, before=LOOKBACK_DAYS)))
            .withColumns(_baseline_columns())
            .filter(on_days(days))
        )
    return _with_ratios(df).select(*schemas.FEATURE_ROWS.names)


def _one_day_with_baselines(gold: DataFrame, day: date) -> DataFrame:
    # A window would shuffle and sort eight days to return one. Aggregate history to four averages per repository.
    history = gold.filter(
        between_days(add_days(day, -LOOKBACK_DAYS), add_days(day, -1))
    )
    baselines = history.groupBy("repo_id").agg(
        *(avg(count_col).alias(name) for name, count_col in BASELINES.items())
    )
    return (
        gold.filter(on_days([day]))
        .join(baselines, "repo_id", "left")
        .fillna(0.0, list(BASELINES))
    )


def compute_labelled_features(
    gold: DataFrame, days: Sequence[date], rule: LabelRule = LabelRule()
) -> DataFrame:
    """Compute features and both labels for ``days``. Trailing and forward frames share one shuffle and one sort."""
    input_df = gold.filter(on_days(expand_days(days, LOOKBACK_DAYS, rule.horizon_days)))
    future_stars = momentum.forward_sum(
        "stars", momentum.entity_day_window(), rule.horizon_days
    )
    windowed_df = input_df.withColumns(
        _baseline_columns() | {"future_stars": future_stars}
    ).filter(on_days(days))
    return _with_labels(_with_ratios(windowed_df), rule).select(
        *schemas.TRAINING_ROWS.names
    )


def compute_star_labels(
    daily_stars: DataFrame, days: Sequence[date], rule: LabelRule = LabelRule()
) -> DataFrame:
    """Compute both labels, ``avg_stars_7d`` and ``future_stars`` for ``days`` using only daily star counts."""
    window = momentum.entity_day_window()
    windowed_df = daily_stars.filter(
        on_days(expand_days(days, LOOKBACK_DAYS, rule.horizon_days))
    ).withColumns(
        {
            "avg_stars_7d": momentum.trailing_mean("stars", window, LOOKBACK_DAYS),
            "future_stars": momentum.forward_sum("stars", window, rule.horizon_days),
        }
    )
    return _with_labels(windowed_df.filter(on_days(days)), rule).select(
        *schemas.MATURED_LABELS.names
    )


def label_features(
    features: DataFrame, gold: DataFrame, rule: LabelRule = LabelRule()
) -> DataFrame:
    """Add both labels to stored features without recomputing the features. Only gold rows with stars are used."""
    future_stars_df = (
        gold.filter(col("stars") > 0)
        .select(
            "repo_id",
            explode(momentum.preceding_days(rule.horizon_days)).alias("archive_date"),
            "stars",
        )
        .groupBy(*ROW_KEY)
        .agg(F.sum("stars").alias("future_stars"))
    )
    joined_df = features.join(future_stars_df, list(ROW_KEY), "left").fillna(
        0, ["future_stars"]
    )
    return _with_labels(joined_df, rule).drop("future_stars")


def top_repos_by_star_velocity(
    events: DataFrame, length: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top repositories by star velocity (stars relative to their baseline) for each day with history."""
    days = Calendar(
        collect_distinct_days(events.filter(col("repo_id").isNotNull()))
    ).with_history()
    features = compute_features(daily_counts(events), days)
    ranked_df = top_n_per_group(
        features, ["archive_date"], [desc("star_velocity"), "repo_id"], length
    )
    return ranked_df.select(
        "archive_date",
        "rank",
        "repo_id",
        "repo_name",
        "stars",
        "avg_stars_7d",
        "star_velocity",
    )


def compute_entity_trends(
    events: DataFrame,
    entity_col: str,
    date_col: str,
    counted_type: str,
    lookback_days: int = LOOKBACK_DAYS,
    rule: LabelRule = LabelRule(),
) -> DataFrame:
    """Compute daily counts, baselines and trending labels for any log with entity, date and ``event_type`` columns.

    Returns one row per entity and day that has an event of any type, with ``count``, ``baseline``, ``velocity``,
    ``future`` and ``trending``.
    """
    daily_df = (
        events.dropna(subset=[entity_col, date_col])
        .groupBy(entity_col, date_col)
        .agg(count_if(col("event_type") == counted_type).alias("count"))
    )
    window = momentum.entity_day_window(entity_col, date_col)
    windowed_df = daily_df.withColumns(
        {
            "baseline": momentum.trailing_mean("count", window, lookback_days),
            "future": momentum.forward_sum("count", window, rule.horizon_days),
        }
    )
    return windowed_df.select(
        entity_col,
        date_col,
        "count",
        "baseline",
        momentum.smoothed_ratio("count", "baseline").alias("velocity"),
        "future",
        momentum.trending_label("future", "baseline", rule).alias("trending"),
    )
