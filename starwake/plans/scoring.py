"""Batch scoring with saved networks: daily predictions and model version comparisons."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from starwake.days import (
    Calendar,
    NotEnoughData,
    collect_distinct_days,
    add_days,
    expand_days,
)
from starwake.functions.display import repo_url
from starwake.functions.general import translate
from starwake.functions.scores import flagged, is_predicted_positive
from starwake.ml.network import predict_with_selected_network
from starwake.ml.registry import Registry
from starwake.operators import evaluation
from starwake.operators.features import compute_labelled_features
from starwake.operators.ordering import with_global_row_number
from starwake.operators.ranking import ranking_metrics
from starwake.plans.features import features_between
from starwake.plans.ingest import ingest_days, ingest_yesterday
from starwake.plans.training import retrain
from starwake.rules import (
    FLAG_THRESHOLD,
    LOOKBACK_DAYS,
    ROW_KEY,
    SEED,
    TRENDING_NETWORK_THRESHOLD,
)
from starwake.session import checkpoint
from starwake.sources.lake import Lake

log = logging.getLogger(__name__)


def publish_predictions(
    lake: Lake,
    gold: DataFrame,
    registry: Registry,
    as_of: date,
    *,
    trending: bool = False,
    threshold: float = FLAG_THRESHOLD,
) -> dict[str, int]:
    """Score the day before ``as_of`` with the latest viral model, and publish in descending probability order.

    With ``trending``, also apply the latest trending model, which feeds the trending and hot lists. Returns the
    scored and flagged row counts. Raises ``NotEnoughData`` if the day has no data or no lookback history. In that
    case, or if the job is interrupted, the previous snapshot is preserved.
    """
    day = add_days(as_of, -1)
    model_name = registry.latest("viral")
    scored = registry.load(model_name).score(
        features_between(gold, day, day).drop("activity_score"), "viral_prob"
    )
    if trending:
        scored = registry.load_latest("trending").score(scored, "trending_prob")
    # Checkpoint to avoid rescoring for the count, range-partition sampling and sort.
    scored = checkpoint(scored)
    is_viral = flagged("viral_prob", threshold)
    counts = (
        scored.agg(count("*").alias("scored"), count_if(is_viral).alias("flagged"))
        .first()
        .asDict()
    )
    scored = scored.withColumns(
        {"viral_pred": is_viral.cast("int"), "github_url": repo_url("repo_name")}
    )
    if trending:
        scored = scored.withColumns(
            {
                "trending_pred": flagged(
                    "trending_prob", TRENDING_NETWORK_THRESHOLD
                ).cast("int"),
                "hot": (is_viral & flagged("trending_prob", threshold)).cast("int"),
                "total_repos_analyzed": lit(counts["scored"]).cast("long"),
            }
        )
    lake.predictions.publish(scored.orderBy(desc("viral_prob"), "repo_id"))
    log.info(
        "%s scored %d repositories for %s and flagged %d",
        model_name,
        counts["scored"],
        day,
        counts["flagged"],
    )
    return counts


def predict_yesterday(
    lake: Lake, as_of: date, trending: bool = False
) -> dict[str, int]:
    """Run ``publish_predictions`` with the lake's gold table and saved models."""
    gold = lake.gold.read(expand_days([add_days(as_of, -1)], before=LOOKBACK_DAYS))
    return publish_predictions(
        lake, gold, Registry(lake.networks.read()), as_of, trending=trending
    )


def run_daily(
    lake: Lake,
    source: str,
    as_of: date,
    trending: bool = False,
    keep_evidence: bool = False,
) -> dict[str, int]:
    """Run the daily pipeline: ingest yesterday's archive files and publish predictions."""
    ingest_yesterday(lake, source, as_of, keep_evidence)
    return predict_yesterday(lake, as_of, trending)


def bootstrap_from_archive(
    lake: Lake, source: str, first: date, as_of: date, seed: int = SEED
) -> dict[str, int]:
    """Backfill from ``first`` through yesterday, retrain, and score yesterday. No existing model is required.

    If yesterday has no data or no lookback history, the job fails before saving a model or expiring gold partitions.
    """
    day = add_days(as_of, -1)
    ingest_days(lake, source, first, day)
    if day not in Calendar(lake.gold.days()).with_history():
        raise NotEnoughData(
            f"{day} cannot be scored, since gold has no rows for it or for the week before"
        )
    retrain(lake, as_of, seed)
    return predict_yesterday(lake, as_of)


def rank_labelled(labelled: DataFrame, registry: Registry) -> DataFrame:
    """Rank labelled rows globally by the latest viral model's score, including predicted and true labels."""
    output_cols = ("repo_name", "stars", "avg_stars_7d", "star_velocity", "viral")
    scored = (
        registry.load_latest("viral")
        .score(labelled, "viral_prob")
        .select(*ROW_KEY, *output_cols, "viral_prob")
    )
    # Checkpoint to avoid rescoring for the range-partition sampling and sort.
    ranked = with_global_row_number(
        checkpoint(scored), [desc("viral_prob"), *ROW_KEY], "rank"
    )
    prediction = is_predicted_positive("viral_prob").cast("int").alias("viral_pred")
    return ranked.select(*ROW_KEY, "rank", *output_cols, prediction, "viral_prob")


def score_with_latest(
    df: DataFrame, registry: Registry, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Add the latest viral model's name, probability and prediction to a DataFrame of features."""
    model = registry.latest("viral")
    scored = registry.load(model).score(df, "viral_prob")
    return scored.withColumns(
        {
            "model_name": lit(model),
            "viral_pred": flagged("viral_prob", threshold).cast("int"),
        }
    )


def _score_with_each(
    df: DataFrame, registry: Registry, model_names: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with ``prob_model1``, ``prob_model2``, etc. added, and a mapping from model name to column."""
    columns = [f"prob_model{index}" for index in range(1, len(model_names) + 1)]
    score_exprs = {
        column: network.probability()
        for column, network in zip(columns, registry.load_all(model_names))
    }
    return df.withColumns(score_exprs), dict(zip(model_names, columns))


def compare_versions(
    labelled: DataFrame,
    registry: Registry,
    model_names: Sequence[str],
    label: str = "viral",
) -> DataFrame:
    """Compute a classification report for each named model in a single scan of the labelled rows."""
    scored, score_cols = _score_with_each(labelled, registry, sorted(set(model_names)))
    counts = evaluation.confusion_counts(
        scored, label, {name: flagged(column) for name, column in score_cols.items()}
    )
    return evaluation.class_report(counts).withColumnRenamed("model", "model_name")


def version_disagreements(
    df: DataFrame, registry: Registry, model_a: str, model_b: str
) -> DataFrame:
    """Return rows where two models disagree, with both probabilities and the name of the model predicting positive."""
    scored, _ = _score_with_each(df, registry, [model_a, model_b])
    flagged_a = flagged("prob_model1")
    flagged_b = flagged("prob_model2")
    return scored.filter(flagged_a != flagged_b).withColumn(
        "flagged_by", when(flagged_a, model_a).otherwise(model_b)
    )


def summarise_versions(
    df: DataFrame, registry: Registry, label: str = "viral"
) -> DataFrame:
    """Summarise the scores of each saved model version for ``label``, and how often it disagrees with the latest."""
    scored, score_cols = _score_with_each(df, registry, registry.versions(label))
    return evaluation.score_summary(scored, score_cols, against=registry.latest(label))


def quality_by_popularity(labelled: DataFrame, registry: Registry) -> DataFrame:
    """Compute the latest viral model's classification metrics per popularity bucket: quiet, noticed and popular.

    A repository that already gets ten stars a day meets the viral rule without any growth. Such rows can inflate
    overall recall and hide that the model misses the breakouts it is meant to detect.
    """
    baseline = col("avg_stars_7d")
    bucket = (
        when(baseline < 1, "quiet").when(baseline < 10, "noticed").otherwise("popular")
    )
    scored = registry.load_latest("viral").score(
        labelled.withColumn("popularity", bucket), "viral_prob"
    )
    metrics = evaluation.binary_metrics(
        scored, "viral", {"latest": flagged("viral_prob")}, by=["popularity"]
    )
    return metrics.select(
        "popularity", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def compare_with_baseline_rankings(
    labelled: DataFrame,
    registry: Registry,
    baseline_cols: Sequence[str] = ("stars", "avg_stars_7d", "star_velocity"),
) -> DataFrame:
    """Compare the latest viral model's ROC AUC and average precision with single-feature baseline rankings."""
    model_name = registry.latest("viral")
    scored = registry.load(model_name).score(labelled, "viral_prob")
    return ranking_metrics(
        scored,
        "viral",
        {model_name: "viral_prob"} | {name: name for name in baseline_cols},
    )


def backtest(gold: DataFrame, registry: Registry) -> DataFrame:
    """Score each eligible day with the viral model deployed on that day, and evaluate against the actual outcomes."""
    days = Calendar(collect_distinct_days(gold)).eligible()
    model_by_day = {day: registry.latest("viral", on=day) for day in days}
    last_day_by_model = {name: day for day, name in model_by_day.items()}
    model_names = list(last_day_by_model)
    # Versions are deployed sequentially, so a row's model index is the number of versions superseded as of its date.
    model_index = sum(
        ((col("archive_date") > day).cast("int") for day in last_day_by_model.values()),
        lit(0),
    )
    scored = compute_labelled_features(gold, days).withColumn(
        "viral_prob",
        predict_with_selected_network(registry.load_all(model_names), model_index),
    )
    metrics = evaluation.binary_metrics(
        scored, "viral", {"in_service": flagged("viral_prob")}, by=["archive_date"]
    )
    model_name = translate("archive_date", model_by_day, "string").alias("model_name")
    return metrics.select(
        "archive_date", model_name, "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )
