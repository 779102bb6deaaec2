"""Training data profiling: row counts, class balance, feature ranges and alternative label rules."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from starwake.days import Calendar, count_rows_per_day, expand_days
from starwake.functions import momentum
from starwake.functions.dates import on_days
from starwake.operators.ordering import top_n
from starwake.rules import FEATURES, LABELS, ROW_KEY
from starwake.session import create_small_dataframe


def label_profile(df: DataFrame) -> DataFrame:
    """Return a one-row summary of the row count, label prevalence, and zero-star and zero-activity row counts."""
    is_viral = col("viral") == 1
    is_trending = col("trending") == 1
    return df.agg(
        count("*").alias("row_count"),
        count_if(is_viral).alias("viral_rows"),
        count_if(is_trending).alias("trending_rows"),
        count_if(is_viral & is_trending).alias("hot_rows"),
        try_divide(100.0 * count_if(is_viral), count("*")).alias("viral_pct"),
        try_divide(100.0 * count_if(is_trending), count("*")).alias("trending_pct"),
        count_if(col("stars") == 0).alias("zero_star_rows"),
        count_if(col("activity_score") == 0).alias("zero_activity_rows"),
    )


def class_proportions(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return the row count and proportion of each observed class for each binary label."""
    class_stats = [
        struct(
            lit(label).alias("label"),
            lit(value).alias("label_value"),
            count_if(col(label) == value).alias("row_count"),
            try_divide(count_if(col(label) == value), count("*")).alias("share"),
        )
        for label in labels
        for value in (0, 1)
    ]
    return (
        df.agg(array(*class_stats).alias("classes"))
        .select(inline("classes"))
        .filter(col("row_count") > 0)
    )


def first_positives(
    df: DataFrame, labels: Sequence[str] = LABELS, n: int = 20
) -> DataFrame:
    """Return the earliest ``n`` positive rows for each label, with the features expected to explain them."""
    output_cols = [
        *ROW_KEY,
        "repo_name",
        "stars",
        "avg_stars_7d",
        "star_velocity",
        "fork_ratio",
    ]
    per_label_dfs = (
        top_n(
            df.filter(col(label) == 1).select(*output_cols),
            ["archive_date", "repo_id"],
            n,
        ).select(lit(label).alias("label"), "rank", *output_cols)
        for label in labels
    )
    return reduce(DataFrame.unionByName, per_label_dfs)


def range_drift(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare each feature's min and max across two tables and count the new rows outside the old range."""
    feature_cols = {name: col(name).cast("double") for name in features}
    old_ranges = old_df.agg(
        *(array(F.min(column), F.max(column)) for column in feature_cols.values())
    ).first()
    feature_stats = []
    for (name, column), bounds in zip(feature_cols.items(), old_ranges):
        old_min, old_max = (lit(bound).cast("double") for bound in bounds)
        feature_stats.append(
            struct(
                lit(name).alias("feature"),
                old_min.alias("old_min"),
                old_max.alias("old_max"),
                F.min(column).alias("new_min"),
                F.max(column).alias("new_max"),
                count_if(column < old_min).alias("rows_below"),
                count_if(column > old_max).alias("rows_above"),
            )
        )
    return new_df.agg(array(*feature_stats).alias("features")).select(
        inline("features")
    )


def label_rule_grid(
    gold: DataFrame,
    horizons: Sequence[int] = (1, 2, 3, 7),
    minimums: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Count the eligible rows and repositories that would be labelled viral for each horizon and star threshold."""
    rows_per_day = count_rows_per_day(gold)
    eligible_days = {
        horizon: Calendar(rows_per_day).eligible(horizon) for horizon in horizons
    }
    required_days = {
        day
        for horizon, days in eligible_days.items()
        for day in expand_days(days, after=horizon)
    }
    star_gains = array(
        *(
            struct(
                lit(horizon).alias("horizon_days"),
                when(
                    on_days(days),
                    momentum.forward_sum(
                        "stars", momentum.entity_day_window(), horizon
                    ),
                ).alias("gain"),
            )
            for horizon, days in eligible_days.items()
        )
    )
    # The window already partitions by repository, so aggregating per repository first needs no extra shuffle.
    positive_counts = (
        gold.filter(on_days(required_days))
        .select("repo_id", star_gains.alias("gains"))
        .select("repo_id", inline("gains"))
        .filter(col("gain") >= min(minimums))
        .withColumn("min_stars", explode(lit(list(minimums))))
        .filter(col("gain") >= col("min_stars"))
        .groupBy("repo_id", "horizon_days", "min_stars")
        .count()
        .groupBy("horizon_days", "min_stars")
        .agg(F.sum("count").alias("positives"), count("*").alias("positive_repos"))
    )
    row_counts = {
        horizon: sum(rows_per_day[day] for day in days)
        for horizon, days in eligible_days.items()
    }
    grid_df = create_small_dataframe(
        gold.sparkSession,
        [
            (horizon, min_stars, row_counts[horizon])
            for horizon in horizons
            for min_stars in minimums
        ],
        "horizon_days int, min_stars int, row_count long",
    )
    filled_df = grid_df.join(
        positive_counts, ["horizon_days", "min_stars"], "left"
    ).fillna(0, ["positives", "positive_repos"])
    return filled_df.withColumn("share", try_divide("positives", "row_count"))
