"""Evaluation queries over the logged scores of two models. Duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame, SparkSession

from starwake.functions.scores import flagged
from starwake.operators import evaluation, ranking
from starwake.queries import common_sql
from starwake.sources.dataset import read_table

_MODELS = {"model1": "prob_model1", "model2": "prob_model2"}

_SCORES_SQL = """(
    SELECT 'model1' AS model, repo_id, archive_date, viral, prob_model1 AS probability FROM scored_rows
    UNION SELECT 'model2', repo_id, archive_date, viral, prob_model2 FROM scored_rows)"""

_RANKED_SQL = f"""(
    SELECT *, row_number() OVER (PARTITION BY model, archive_date ORDER BY probability DESC, repo_id)::INT AS rank,
           rank <= 50 AND probability >= 0.7 AS on_list
    FROM {_SCORES_SQL})"""


def _read_deduplicated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows").distinct()


def _prediction_columns() -> dict[str, Column]:
    return {model_name: flagged(score_col) for model_name, score_col in _MODELS.items()}


def daily_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and actual positives, confusion counts, precision, recall and F1 per model and day."""
    metrics_df = evaluation.binary_metrics(
        _read_deduplicated_scores(spark, data_dir),
        "viral",
        _prediction_columns(),
        by=["archive_date"],
    )
    count_columns = ("predicted", "actual", "tp", "fp", "fn", "tn")
    return metrics_df.select(
        "model", "archive_date", *count_columns, "precision", "recall", "f1"
    )


DAILY_BINARY_METRICS_SQL = f"""
SELECT model, archive_date, tp + fp AS predicted, tp + fn AS actual, tp, fp, fn, tn, {common_sql.CLASSIFICATION_METRICS}
FROM (SELECT model, archive_date, {common_sql.CONFUSION_COUNTS} FROM {_SCORES_SQL} GROUP BY 1, 2)
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.class_report(
        evaluation.confusion_counts(
            _read_deduplicated_scores(spark, data_dir), "viral", _prediction_columns()
        )
    )


CLASSIFICATION_REPORT_SQL = common_sql.class_report(_SCORES_SQL, "model")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every dashboard threshold, and flag the best one by F1."""
    return evaluation.metrics_by_threshold(
        _read_deduplicated_scores(spark, data_dir), "viral", _MODELS
    )


THRESHOLD_SWEEP_SQL = f"""
SELECT *, {common_sql.CLASSIFICATION_METRICS}, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold_pct) = 1 AS best
FROM (
    SELECT model, threshold_pct, count(*) FILTER (probability >= threshold_pct / 100 AND viral = 1) AS tp,
           count(*) FILTER (probability >= threshold_pct / 100 AND viral = 0) AS fp,
           count(*) FILTER (probability < threshold_pct / 100 AND viral = 1) AS fn
    FROM (SELECT *, unnest(range(50, 100))::INT AS threshold_pct FROM {_SCORES_SQL}) GROUP BY 1, 2)
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models on threshold-independent metrics: exact ROC AUC and average precision."""
    return ranking.ranking_metrics(
        _read_deduplicated_scores(spark, data_dir), "viral", _MODELS
    )


RANKING_QUALITY_SQL = f"""
SELECT model, count(*) FILTER (viral = 1) AS positives, count(*) FILTER (viral = 0) AS negatives,
       (sum(mid_rank * viral) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
       avg(viral_share) FILTER (viral = 1) AS average_precision
FROM (
    SELECT *, avg(viral) OVER (PARTITION BY model ORDER BY probability DESC) AS viral_share,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM {_SCORES_SQL} WINDOW rising AS (PARTITION BY model ORDER BY probability))
GROUP BY model
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the logged scores against the observed viral rate."""
    return ranking.calibration(
        _read_deduplicated_scores(spark, data_dir), "viral", _MODELS
    )


def top_list_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each model's daily top-50 list against the viral label."""
    return ranking.precision_at_k(
        read_table(spark, data_dir, "scored_rows"), "viral", _MODELS
    )


TOP_LIST_PRECISION_SQL = f"""
SELECT model, archive_date, count(*) FILTER (on_list) AS listed, count(*) FILTER (on_list AND viral = 1) AS hits,
       count(*) FILTER (viral = 1) AS actual, coalesce(hits / nullif(listed, 0), 0) AS "precision",
       coalesce(hits / nullif(actual, 0), 0) AS recall
FROM {_RANKED_SQL} GROUP BY 1, 2
"""


def top_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which repositories entered, stayed on or left the second model's top-50 list day over day."""
    return ranking.top_k_turnover(
        read_table(spark, data_dir, "scored_rows"), "prob_model2"
    )


TOP_LIST_TURNOVER_SQL = f"""
WITH lists AS (SELECT archive_date, repo_id, rank FROM {_RANKED_SQL} WHERE on_list AND model = 'model2')
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left' ELSE 'stayed' END AS movement
FROM lists FULL JOIN (SELECT archive_date + 1 AS archive_date, repo_id, rank AS previous_rank FROM lists)
USING (archive_date, repo_id)
WHERE archive_date IN (SELECT archive_date FROM scored_rows)
"""
