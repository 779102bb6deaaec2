"""Ranking evaluation: threshold-independent metrics, calibration and daily top-k metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    isnull,
    lit,
    try_divide,
    when,
)

from starwake.functions.scores import flagged, ratio_or_zero
from starwake.operators.evaluation import unpivot_scores
from starwake.operators.isotonic import with_isotonic_rate
from starwake.operators.ordering import top_n_per_group, with_running_totals
from starwake.rules import FLAG_THRESHOLD, TOP_LIST_SIZE, ROW_KEY
from starwake.session import create_small_dataframe


def _aggregate_by_score(
    df: DataFrame, label: str, scores: Mapping[str, str]
) -> DataFrame:
    """Count rows and positives per model and distinct score, so that tied scores cannot skew later sorts."""
    by_score = unpivot_scores(df, scores, label).groupBy("model", "score")
    return by_score.agg(
        count("*").alias("row_count"), count_if(col(label) == 1).alias("positives")
    )


def ranking_metrics(df: DataFrame, label: str, scores: Mapping[str, str]) -> DataFrame:
    """Compute each model's exact ROC AUC (ties count as half) and exact average precision."""
    score_counts = _aggregate_by_score(df, label, scores)
    running_totals = {"rows_so_far": "row_count", "positives_so_far": "positives"}
    curve_df = with_running_totals(
        score_counts, ["model"], [desc("score")], running_totals
    )
    positives = col("positives")
    negatives = col("row_count") - col("positives")
    terms_df = curve_df.select(
        "model",
        positives,
        negatives.alias("negatives"),
        (negatives * (col("positives_so_far") - positives / 2)).alias("pairs_won"),
        (positives * (col("positives_so_far") / col("rows_so_far"))).alias(
            "precisions"
        ),
    )
    model_defaults = create_small_dataframe(
        df.sparkSession, [(model, 0, 0, 0.0, 0.0) for model in scores], terms_df.schema
    )
    return (
        terms_df.unionByName(model_defaults)
        .groupBy("model")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            try_divide(
                F.sum("pairs_won"),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("roc_auc"),
            try_divide(F.sum("precisions"), F.sum("positives")).alias(
                "average_precision"
            ),
        )
    )


def calibration(df: DataFrame, label: str, scores: Mapping[str, str]) -> DataFrame:
    """Estimate the positive rate for each model and distinct score using isotonic regression.

    Models trained on downsampled negatives overestimate probabilities; ``calibrated`` corrects this bias while
    preserving score order.
    """
    return with_isotonic_rate(_aggregate_by_score(df, label, scores), "calibrated")


def _daily_top_k(
    df: DataFrame,
    scores: Mapping[str, str],
    threshold: float,
    length: int,
    *extra_cols: str
) -> DataFrame:
    candidates = (
        unpivot_scores(df, scores, *ROW_KEY, *extra_cols)
        .filter(flagged("score", threshold))
        .distinct()
    )
    return top_n_per_group(
        candidates, ["model", "archive_date"], [desc("score"), "repo_id"], length
    )


def precision_at_k(
    df: DataFrame,
    label: str,
    scores: Mapping[str, str],
    threshold: float = FLAG_THRESHOLD,
    length: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Compute precision and recall of the top-k repositories for each model and day. Duplicate rows count once."""
    is_positive = col(label) == 1
    top_k_counts = (
        _daily_top_k(df, scores, threshold, length, label)
        .groupBy("model", "archive_date")
        .agg(count("*").alias("listed"), count_if(is_positive).alias("hits"))
    )
    daily_positives = df.groupBy("archive_date").agg(
        count_distinct(when(is_positive, col("repo_id"))).alias("actual")
    )
    report_df = daily_positives.withColumn("model", explode(lit(list(scores)))).join(
        top_k_counts, ["model", "archive_date"], "left"
    )
    return report_df.fillna(0, ["listed", "hits"]).select(
        "model",
        "archive_date",
        "listed",
        "hits",
        "actual",
        ratio_or_zero(col("hits"), col("listed")).alias("precision"),
        ratio_or_zero(col("hits"), col("actual")).alias("recall"),
    )


def top_k_turnover(
    df: DataFrame,
    score_col: str,
    threshold: float = FLAG_THRESHOLD,
    length: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Report which repositories entered, stayed in or left the top k, day over day. Duplicate rows count once."""
    # Emit each entry twice: as the current day's rank and as the next day's previous rank.
    entries = _daily_top_k(df, {score_col: score_col}, threshold, length).withColumn(
        "age", explode(lit([0, 1]))
    )
    ranks = entries.groupBy(
        date_add("archive_date", "age").alias("archive_date"), "repo_id"
    ).agg(
        F.max(when(col("age") == 0, col("rank"))).alias("rank"),
        F.max(when(col("age") == 1, col("rank"))).alias("previous_rank"),
    )
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("rank"), "left")
        .otherwise("stayed")
    )
    scored_days = df.select("archive_date").distinct()
    return ranks.join(scored_days, "archive_date", "left_semi").withColumn(
        "movement", movement
    )
