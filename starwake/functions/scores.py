"""Expressions for thresholding probabilities and computing metrics from confusion matrix counts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from starwake.rules import FLAG_THRESHOLD


def flagged(probability_col: str, threshold: float = FLAG_THRESHOLD) -> Column:
    """Check whether the probability is at or above the serving threshold."""
    return col(probability_col) >= threshold


def is_predicted_positive(probability_col: str) -> Column:
    """Check whether the predicted class is positive, for model comparison. Exactly 0.5 counts as negative."""
    return col(probability_col) > 0.5


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision_recall_f1(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Compute one class's precision, recall and F1 from its confusion matrix counts, keyed by metric name."""
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
