"""Binary classification metrics. Models are passed as a mapping from model name to prediction or score column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from starwake.functions.scores import flagged, precision_recall_f1, ratio_or_zero
from starwake.rules import FLAG_THRESHOLD
from starwake.session import create_small_dataframe


def unpivot_scores(
    df: DataFrame, score_cols: Mapping[str, str], *id_cols: str
) -> DataFrame:
    """Unpivot one score column per model into rows of ``model`` and ``score``, keeping ``id_cols``."""
    entries = (
        struct(lit(model).alias("model"), col(column).alias("score"))
        for model, column in score_cols.items()
    )
    return df.select(*id_cols, inline(array(*entries)))


def confusion_counts(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each ``model`` and group in a single pass."""
    actual = col(label_col) == 1
    model_counts = (
        struct(
            lit(model).alias("model"),
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & actual).alias("fn"),
            count_if(~predicted & ~actual).alias("tn"),
        )
        for model, predicted in predictions.items()
    )
    return (
        df.groupBy(*by)
        .agg(array(*model_counts).alias("models"))
        .select(*by, inline("models"))
    )


def binary_metrics(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``confusion_counts`` plus row count, predicted and actual positives, and class 1 precision, recall, F1."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    totals = {"row_count": tp + fp + fn + tn, "predicted": tp + fp, "actual": tp + fn}
    return confusion_counts(df, label_col, predictions, by).withColumns(
        totals | precision_recall_f1()
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Expand each ``confusion_counts`` row into five: both classes, accuracy, and the macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    neg_metrics = precision_recall_f1("tn", "fn", "fp")
    pos_metrics = precision_recall_f1()
    null_metric = lit(None).cast("double")
    entries = {
        "0": (neg_metrics, negatives),
        "1": (pos_metrics, positives),
        "accuracy": (
            {
                "precision": null_metric,
                "recall": null_metric,
                "f1": ratio_or_zero(tp + tn, total),
            },
            total,
        ),
        "macro": (
            {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics},
            total,
        ),
        "weighted": (
            {
                name: ratio_or_zero(
                    neg_metrics[name] * negatives + pos_metrics[name] * positives, total
                )
                for name in pos_metrics
            },
            total,
        ),
    }
    report_rows = (
        struct(
            lit(entry).alias("entry"),
            *(value.alias(name) for name, value in metrics.items()),
            support.alias("support"),
        )
        for entry, (metrics, support) in entries.items()
    )
    return counts_df.select(
        *counts_df.drop("tp", "fp", "fn", "tn").columns, inline(array(*report_rows))
    )


def metrics_by_threshold(
    df: DataFrame,
    label_col: str,
    score_cols: Mapping[str, str],
    threshold_pcts: Sequence[int] = range(50, 100),
) -> DataFrame:
    """Compute precision, recall and F1 per model at each whole-percent threshold, marking the top F1 as ``best``.

    Rows are binned once by the highest percent their score reaches, and the bin counts are summed for each threshold.
    """
    score = col("score")
    actual = col(label_col) == 1
    # Floating-point error can put the floor off by one (0.57 * 100 < 57), so correct it against the actual thresholds.
    approx_bin = floor(score * 100)
    score_bin = (
        approx_bin
        + (score >= (approx_bin + 1) / 100).cast("int")
        - (score < approx_bin / 100).cast("int")
    )
    bins_df = (
        unpivot_scores(df, score_cols, label_col)
        .groupBy("model", score_bin.alias("reached"))
        .agg(count_if(actual).alias("positives"), count_if(~actual).alias("negatives"))
    )
    zero_bins_df = create_small_dataframe(
        df.sparkSession, [(model, 0, 0, 0) for model in score_cols], bins_df.schema
    )
    meets_threshold = col("reached") >= col("threshold_pct")
    counts_df = (
        bins_df.unionByName(zero_bins_df)
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .groupBy("model", "threshold_pct")
        .agg(
            F.sum(when(meets_threshold, col("positives")).otherwise(0)).alias("tp"),
            F.sum(when(meets_threshold, col("negatives")).otherwise(0)).alias("fp"),
            F.sum(when(meets_threshold, 0).otherwise(col("positives"))).alias("fn"),
        )
    )
    f1_rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("f1"), "threshold_pct")
    )
    return counts_df.withColumns(precision_recall_f1()).withColumn("best", f1_rank == 1)


def score_summary(
    df: DataFrame,
    score_cols: Mapping[str, str],
    against: str,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Summarise each model's scored and flagged rows, mean probability and disagreements with model ``against``."""
    baseline_flagged = flagged(score_cols[against], threshold)
    model_summaries = (
        struct(
            lit(model).alias("model_name"),
            count("*").alias("repos"),
            count_if(flagged(score_col, threshold)).alias("flagged"),
            avg(score_col).alias("mean_prob"),
            count_if(flagged(score_col, threshold) != baseline_flagged).alias(
                "disagreements"
            ),
        )
        for model, score_col in score_cols.items()
    )
    return df.agg(array(*model_summaries).alias("models")).select(inline("models"))
