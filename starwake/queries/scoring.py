"""Batch scoring queries that use saved networks."""

from pyspark.sql import DataFrame, SparkSession

from starwake.days import day_after_latest, collect_distinct_days
from starwake.ml.explain import score_contributions
from starwake.ml.registry import Registry
from starwake.plans import scoring
from starwake.queries import common_sql
from starwake.rules import ROW_KEY
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake

_LATEST_VIRAL_FILTER = f"model_name = {common_sql.latest_model('viral')}"


def _load_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(read_table(spark, data_dir, "saved_models"))


def _publish_latest_day(
    spark: SparkSession, data_dir: str, trending: bool
) -> DataFrame:
    lake = Lake.scratch(spark)
    gold_df = read_table(spark, data_dir, "repo_days")
    scoring.publish_predictions(
        lake,
        gold_df,
        _load_registry(spark, data_dir),
        day_after_latest(collect_distinct_days(gold_df)),
        trending=trending,
    )
    return lake.predictions.read()


def _latest_day_sql(gold_relation: str) -> str:
    return f"(FROM ({common_sql.features(gold_relation)}) WHERE archive_date = (SELECT max(archive_date) FROM {gold_relation}))"


def predictions_sql(gold_relation: str) -> str:
    """Build the DuckDB SQL for the published predictions of the latest day in ``gold_relation``."""
    return f"""
SELECT * EXCLUDE (activity_score, model_name, probability), probability AS viral_prob,
       (probability >= 0.7)::INT AS viral_pred, 'https://github.com/' || repo_name AS github_url
FROM ({common_sql.scored(_latest_day_sql(gold_relation), _LATEST_VIRAL_FILTER)})
"""


def predict_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest gold day with the latest viral model, then publish and return the predictions."""
    return _publish_latest_day(spark, data_dir, trending=False)


PREDICT_DAILY_SQL = predictions_sql("repo_days")


def predict_hot_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish viral and trending scores for the latest gold day, and return the scores and predicted labels."""
    prediction_columns = (
        "viral_prob",
        "trending_prob",
        "viral_pred",
        "trending_pred",
        "hot",
        "total_repos_analyzed",
    )
    return _publish_latest_day(spark, data_dir, trending=True).select(
        *ROW_KEY, "repo_name", *prediction_columns
    )


PREDICT_HOT_REPOS_SQL = f"""
WITH today AS {_latest_day_sql("repo_days")}
SELECT v.repo_id, v.archive_date, v.repo_name, v.probability AS viral_prob, t.probability AS trending_prob,
       (viral_prob >= 0.7)::INT AS viral_pred, (trending_prob >= 0.85)::INT AS trending_pred,
       (least(viral_prob, trending_prob) >= 0.7)::INT AS hot, count(*) OVER () AS total_repos_analyzed
FROM ({common_sql.scored("today", _LATEST_VIRAL_FILTER)}) v
JOIN ({common_sql.scored("today", "model_name = " + common_sql.latest_model("trending"))}) t USING (repo_id)
"""


def score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full training table with the latest viral model."""
    scored_df = scoring.score_with_latest(
        read_table(spark, data_dir, "training_rows"), _load_registry(spark, data_dir)
    )
    return scored_df.select(*ROW_KEY, "model_name", "viral", "viral_prob", "viral_pred")


SCORE_TRAINING_ROWS_SQL = f"""
SELECT repo_id, archive_date, model_name, viral, probability AS viral_prob, (probability >= 0.7)::INT AS viral_pred
FROM ({common_sql.scored("training_rows", _LATEST_VIRAL_FILTER)})
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classification reports for the unversioned and latest viral models on the training table."""
    training_df = read_table(spark, data_dir, "training_rows")
    registry = _load_registry(spark, data_dir)
    return scoring.compare_versions(
        training_df, registry, ["viral", registry.latest("viral")]
    )


_BOTH_VERSIONS_FILTER = f"model_name IN ('viral', {common_sql.latest_model('viral')})"
MODEL_COMPARISON_SQL = common_sql.class_report(
    f"({common_sql.scored('training_rows', _BOTH_VERSIONS_FILTER)})", "model_name"
)


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published repositories for which the unversioned and latest viral models predict different labels."""
    predictions_df = read_table(spark, data_dir, "prediction_rows")
    registry = _load_registry(spark, data_dir)
    disagreements_df = scoring.version_disagreements(
        predictions_df, registry, "viral", registry.latest("viral")
    )
    return disagreements_df.select(
        "repo_id", "repo_name", "prob_model1", "prob_model2", "flagged_by"
    )


MODEL_DISAGREEMENT_SQL = f"""
WITH scores AS ({common_sql.scored("prediction_rows", _BOTH_VERSIONS_FILTER)})
SELECT repo_id, a.repo_name, a.probability AS prob_model1, b.probability AS prob_model2,
       if(prob_model1 >= 0.7, a.model_name, b.model_name) AS flagged_by
FROM scores a JOIN scores b USING (repo_id)
WHERE a.model_name = 'viral' AND b.model_name <> 'viral' AND (prob_model1 >= 0.7) <> (prob_model2 >= 0.7)
"""


def model_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each viral model version's scores on the published snapshot and its disagreements with the latest."""
    return scoring.summarise_versions(
        read_table(spark, data_dir, "prediction_rows"), _load_registry(spark, data_dir)
    )


_ALL_VIRAL_VERSIONS_FILTER = "regexp_full_match(model_name, 'viral(_[0-9]{8})?')"
MODEL_SCORE_SUMMARY_SQL = f"""
WITH scores AS ({common_sql.scored("prediction_rows", _ALL_VIRAL_VERSIONS_FILTER)})
SELECT s.model_name, count(*) AS repos, count(*) FILTER (s.probability >= 0.7) AS flagged,
       avg(s.probability) AS mean_prob,
       count(*) FILTER ((s.probability >= 0.7) <> (newest.probability >= 0.7)) AS disagreements
FROM scores s JOIN (FROM scores WHERE {_LATEST_VIRAL_FILTER}) newest USING (repo_id) GROUP BY 1
"""


def breakout_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest viral model's precision and recall by prior popularity, to check for popularity bias."""
    return scoring.quality_by_popularity(
        read_table(spark, data_dir, "training_rows"), _load_registry(spark, data_dir)
    )


BREAKOUT_RECALL_SQL = f"""
SELECT CASE WHEN avg_stars_7d < 1 THEN 'quiet' WHEN avg_stars_7d < 10 THEN 'noticed' ELSE 'popular' END AS popularity,
       {common_sql.CONFUSION_COUNTS}, {common_sql.CLASSIFICATION_METRICS}
FROM ({common_sql.scored("training_rows", _LATEST_VIRAL_FILTER)}) GROUP BY 1
"""


def model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest viral model's ranking of the training rows with single-feature baselines."""
    return scoring.compare_with_baseline_rankings(
        read_table(spark, data_dir, "training_rows"), _load_registry(spark, data_dir)
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily scoring on the gold table against actual outcomes, using the model version active on each day."""
    return scoring.backtest(
        read_table(spark, data_dir, "repo_days"), _load_registry(spark, data_dir)
    )


BACKTEST_SAVED_MODELS_SQL = f"""
WITH replayed AS (
    SELECT *, (SELECT max(model_name) FROM saved_models
               WHERE {_ALL_VIRAL_VERSIONS_FILTER} AND model_name <= strftime(archive_date, 'viral_%Y%m%d')) AS in_service
    FROM ({common_sql.training_rows("repo_days")}))
SELECT archive_date, model_name, {common_sql.CONFUSION_COUNTS}, {common_sql.CLASSIFICATION_METRICS}
FROM ({common_sql.scored("replayed", "model_name = r.in_service")}) GROUP BY 1, 2
"""


def rank_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all training rows by the latest viral model's score, for error analysis."""
    return scoring.rank_labelled(
        read_table(spark, data_dir, "training_rows"), _load_registry(spark, data_dir)
    )


def explain_viral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature score contributions for each published repository flagged by the latest viral model."""
    network = _load_registry(spark, data_dir).load_latest("viral")
    return score_contributions(read_table(spark, data_dir, "prediction_rows"), network)
