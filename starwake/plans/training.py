"""Jobs that train and save models, from a stored training table or, for monthly retraining, from the gold table."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from starwake.days import Calendar, NotEnoughData, collect_distinct_days, add_days
from starwake.functions.dates import between_days
from starwake.functions.scores import flagged, is_predicted_positive
from starwake.ml.classifiers import Classifier, train_boosted_weighted
from starwake.ml.examples import Examples, deal
from starwake.ml.network import Network
from starwake.ml.network_training import train_network
from starwake.ml.registry import Registry, save_network, version_name
from starwake.ml.scaling import UNSCALED
from starwake.operators.evaluation import binary_metrics, class_report, confusion_counts
from starwake.operators.features import compute_labelled_features
from starwake.operators.sampling import sample_and_split
from starwake.plans.ingest import expire_gold
from starwake.rules import (
    FEATURES,
    FLAG_THRESHOLD,
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    RETRAIN_DAYS,
    ROW_KEY,
    SEED,
    TRENDING_BOOSTED_THRESHOLD,
    TRENDING_NETWORK_THRESHOLD,
)
from starwake.session import checkpoint, scratch_table
from starwake.sources.lake import Lake

log = logging.getLogger(__name__)

_NETWORK_THRESHOLDS = {"viral": FLAG_THRESHOLD, "trending": TRENDING_NETWORK_THRESHOLD}


@dataclass(frozen=True)
class Split:
    """All labelled ``rows`` with a ``split`` column, the training ``examples``, and the held-out ``test`` rows."""

    rows: DataFrame
    examples: Examples
    test: DataFrame

    @classmethod
    def of(cls, labelled: DataFrame, label: str, seed: int = SEED) -> "Split":
        """Downsample negatives to 2%, then make an 80/20 train/test split, stratified for the trending label."""
        selected_df = labelled.select(*ROW_KEY, label, *FEATURES)
        shard_rows = partial(deal, seed=seed)
        split_df, sample_df = sample_and_split(
            selected_df,
            label,
            stratified=label == "trending",
            seed=seed,
            lay_out=shard_rows,
        )
        examples = Examples.of_dealt(sample_df.filter("split = 'train'"), label, seed)
        return cls(split_df, examples, sample_df.filter("split = 'test'"))


@dataclass(frozen=True)
class TrainingResult:
    """Training job output: all ``scored`` rows and a classification ``report`` for the 'test' and 'all' populations.

    Negatives are downsampled before the split, so test precision is much higher than it will be in production.
    """

    scored: DataFrame
    report: DataFrame


def fit_production_network(examples: Examples) -> Network:
    """Fit a min-max scaler and a neural network on the training examples only."""
    return train_network(examples, examples.minmax())


def _build_report(scored_df: DataFrame, label: str, threshold: float) -> DataFrame:
    populations = when(col("split") == "test", lit(["test", "all"])).otherwise(
        lit(["all"])
    )
    exploded_df = scored_df.withColumn("population", explode(populations))
    counts_df = confusion_counts(
        exploded_df,
        label,
        {label: flagged(f"{label}_prob", threshold)},
        by=["population"],
    )
    extra_columns = {
        "threshold": lit(threshold),
        "predicted": expr("tp + fp"),
        "actual": expr("tp + fn"),
    }
    report_df = checkpoint(class_report(counts_df.withColumns(extra_columns)))
    for row in report_df.filter(col("entry").isin("0", "1")).collect():
        log.info(
            "%(model)s, %(population)s rows, %(predicted)d predicted and %(actual)d actual positives at %(threshold)s. "
            "Class %(entry)s: precision %(precision).3f, recall %(recall).3f, F1 %(f1).3f",
            row.asDict(),
        )
    return report_df


def _build_training_result(
    model: Classifier, split: Split, threshold: float
) -> TrainingResult:
    label = split.examples.label
    probability_col = f"{label}_prob"
    prediction = flagged(probability_col, threshold).cast("int").alias(f"{label}_pred")
    scored_df = checkpoint(
        model.score(split.rows, probability_col).select(
            *ROW_KEY, label, "split", probability_col, prediction
        )
    )
    return TrainingResult(scored_df, _build_report(scored_df, label, threshold))


def train_and_save_network(
    lake: Lake, labelled: DataFrame, label: str, seed: int = SEED
) -> TrainingResult:
    """Train a network for ``label``, save it as the unversioned model, and score every row with the saved model."""
    split = Split.of(labelled, label, seed)
    save_network(lake.networks, fit_production_network(split.examples), label)
    registry = Registry(lake.networks.read())
    if registry.latest(label) != label:
        log.warning(
            "saved %s, but the dated version %s stays in service",
            label,
            registry.latest(label),
        )
    return _build_training_result(
        registry.load(label), split, _NETWORK_THRESHOLDS[label]
    )


def train_and_save_trending_trees(
    lake: Lake, labelled: DataFrame, seed: int = SEED
) -> TrainingResult:
    """Train boosted trees for the trending label, save them, and score every row."""
    split = Split.of(labelled, "trending", seed)
    model = train_boosted_weighted(split.examples, UNSCALED)
    lake.trending_trees.publish_with(partial(model.save, lake.spark))
    return _build_training_result(model, split, TRENDING_BOOSTED_THRESHOLD)


def _viral_split(gold_df: DataFrame, calendar: Calendar, seed: int) -> Split:
    required_days = LOOKBACK_DAYS + 1 + HORIZON_DAYS
    if len(calendar.days) < required_days:
        raise NotEnoughData(
            f"retraining needs {required_days} days of gold, but there are {len(calendar.days)}"
        )
    if not calendar.eligible():
        raise NotEnoughData(
            "no day of gold has both the history and the future that a training row needs"
        )
    # Materialise these rows: sampling scans them several times, and the source gold data may expire before they are read.
    labelled = scratch_table(
        compute_labelled_features(gold_df, calendar.eligible()).select(
            *ROW_KEY, *FEATURES, "viral"
        )
    )
    return Split.of(labelled, "viral", seed)


def _held_out_metrics(split: Split, networks: dict[str, Network]) -> DataFrame:
    scored_df = split.test.withColumns(
        {name: network.probability() for name, network in networks.items()}
    )
    return binary_metrics(
        scored_df,
        split.examples.label,
        {name: is_predicted_positive(name) for name in networks},
    )


def retrain(lake: Lake, as_of: date, seed: int = SEED) -> DataFrame:
    """Run monthly retraining: train a viral network on all gold data, deploy it, and only then expire old gold data.

    The network is saved both as the ``as_of`` version and as the unversioned model. Returns every labelled row with
    its split, its score and the held-out F1.
    """
    split = _viral_split(lake.gold.read(), Calendar(lake.gold.days()), seed)
    model_name = version_name("viral", as_of)
    save_network(
        lake.networks, fit_production_network(split.examples), model_name, "viral"
    )
    saved_model = Registry(lake.networks.read()).load(model_name)
    f1 = _held_out_metrics(split, {model_name: saved_model}).first().f1
    log.info("saved %s with a held-out F1 of %.4f", model_name, f1)
    expire_gold(lake, as_of)
    scored_df = saved_model.score(split.rows, "viral_prob")
    return scored_df.select(
        *ROW_KEY, "viral", "split", "viral_prob", lit(f1).alias("test_f1")
    )


def retrain_and_promote(
    lake: Lake,
    gold_df: DataFrame,
    as_of: date,
    num_days: int = RETRAIN_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Train a candidate on the ``num_days`` days before ``as_of``, and save it only if it beats the current viral model.

    Both models are compared by F1 on the same held-out rows. On a tie, the current model stays in production.
    """
    recent_df = gold_df.filter(
        between_days(add_days(as_of, -num_days), add_days(as_of, -1))
    )
    current_model = Registry(lake.networks.read()).load_latest("viral")
    split = _viral_split(recent_df, Calendar(collect_distinct_days(recent_df)), seed)
    candidate_model = fit_production_network(split.examples)
    metrics_df = checkpoint(
        _held_out_metrics(
            split, {"candidate": candidate_model, "current": current_model}
        )
    )
    f1_by_model = dict(metrics_df.select("model", "f1").collect())
    best_model_name = (
        "candidate" if f1_by_model["candidate"] > f1_by_model["current"] else "current"
    )
    if best_model_name == "candidate":
        save_network(lake.networks, candidate_model, version_name("viral", as_of))
    log.info(
        "candidate F1 %.4f, current F1 %.4f: the %s model serves",
        f1_by_model["candidate"],
        f1_by_model["current"],
        best_model_name,
    )
    in_service = (col("model") == best_model_name).alias("in_service")
    return metrics_df.select(
        "model",
        col("row_count").alias("test_rows"),
        "tp",
        "fp",
        "fn",
        "tn",
        "f1",
        in_service,
    )
