"""Approximate aggregations using mergeable sketches, which avoid shuffling every id or value."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from starwake.functions.momentum import entity_day_window
from starwake.operators.ordering import top_n
from starwake.rules import COUNTED_TYPES, FEATURES, ROW_KEY
from starwake.session import shuffle_partitions

WEEK_DAYS = 7

# 2^15 registers give a standard error of 0.6%. Low-cardinality sketches stay small and nearly exact.
_HLL_BITS = 15

# Maximum rank error of approximate quantiles, as a fraction of the row count.
_RANK_ERROR = 0.0002


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size rather than data size, since one task merges all partial sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Return one row (a few kilobytes) per day with the event count and HLL sketches of repositories and actors."""
    return events.groupBy("archive_date").agg(
        count("*").alias("event_count"),
        hll_sketch_agg("repo_id", _HLL_BITS).alias("repos"),
        hll_sketch_agg("actor_id", _HLL_BITS).alias("actors"),
    )


def reach(daily_sketches: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Estimate daily and trailing-window distinct repositories and actors from ``build_daily_reach_sketches``."""
    is_current_day = col("age") == 0
    sketch_cols = ("repos", "actors")
    rolling_df = (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("archive_date", "age").alias("archive_date"))
        .agg(
            F.max(when(is_current_day, col("event_count"))).alias("event_count"),
            *(
                F.max(when(is_current_day, _estimate_distinct_count(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                _estimate_distinct_count(hll_union_agg(name)).alias(
                    f"{name}_{window_days}d"
                )
                for name in sketch_cols
            ),
        )
    )
    return rolling_df.filter(col("event_count").isNotNull())


def count_stargazers(events: DataFrame, window_days: int = WEEK_DAYS) -> DataFrame:
    """Return trailing-window stars and approximate distinct stargazers for each repository and day with a star."""
    star_events = events.filter(
        (col("event_type") == COUNTED_TYPES["stars"]) & col("repo_id").isNotNull()
    )
    daily_df = star_events.groupBy(*ROW_KEY).agg(
        count("*").alias("stars"), hll_sketch_agg("actor_id", _HLL_BITS).alias("actors")
    )
    window = entity_day_window().rangeBetween(1 - window_days, 0)
    stars = F.sum("stars").over(window)
    actors = least(
        _estimate_distinct_count(hll_union_agg("actors").over(window)), stars
    )
    return daily_df.select(
        *ROW_KEY,
        stars.alias(f"stars_{window_days}d"),
        actors.alias(f"stargazers_{window_days}d"),
    )


def feature_quantiles(
    df: DataFrame,
    label: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return approximate percentiles of each feature per class. Every estimate is an observed value."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    accuracy = round(1 / _RANK_ERROR)
    quantile_exprs = (
        struct(
            lit(name).alias("feature"),
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(
                "estimate"
            ),
        )
        for name in features
    )
    return (
        _limit_partitions(df)
        .groupBy(label)
        .agg(count("*").alias("row_count"), array(*quantile_exprs).alias("summaries"))
        .select(
            label,
            "row_count",
            lit(list(percentiles)).alias("percentile"),
            inline("summaries"),
        )
        .select(
            "feature", label, "row_count", inline(arrays_zip("percentile", "estimate"))
        )
        .select("feature", label, "percentile", "row_count", "estimate")
    )


def top_ids_by_event_count(
    events: DataFrame, id_cols: Mapping[str, str], limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` ids by event count for each ``kind`` and its column in ``id_cols``.

    Counts are exact. A frequent-items sketch returns too few ids on long-tailed data, and exact counting shuffles
    only one row per id and task, regardless of skew.
    """
    totals = events.agg(*(count(column) for column in id_cols.values())).first()
    rankings = []
    for (kind, column), total in zip(id_cols.items(), totals):
        counts = (
            events.select(column)
            .dropna()
            .groupBy(column)
            .count()
            .toDF("entity_id", "event_estimate")
        )
        ranked = top_n(counts, [desc("event_estimate"), "entity_id"], limit)
        total_events = lit(total).cast("long").alias("total_events")
        rankings.append(
            ranked.select(
                lit(kind).alias("kind"),
                "rank",
                "entity_id",
                "event_estimate",
                total_events,
            )
        )
    return reduce(DataFrame.unionByName, rankings)
