"""Model selection experiments. No models are persisted or deployed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, floor, lit

from starwake.days import collect_distinct_days, add_days
from starwake.functions.general import translate
from starwake.functions.scores import is_predicted_positive, precision_recall_f1
from starwake.ml.classifiers import TRAINERS, Trainer
from starwake.ml.examples import Examples
from starwake.ml.network import Network, predict_with_selected_network
from starwake.ml.scaling import SCALINGS
from starwake.operators.evaluation import confusion_counts
from starwake.operators.ordering import top_n
from starwake.operators.sampling import downsample
from starwake.plans.training import Split, fit_production_network
from starwake.rules import HORIZON_DAYS, ROW_KEY, SEED
from starwake.session import checkpoint, run_concurrently, create_small_dataframe


def _with_prediction(scored: DataFrame, label: str, *extra_cols: str) -> DataFrame:
    prediction = (
        is_predicted_positive(f"{label}_prob").cast("int").alias(f"{label}_pred")
    )
    return scored.select(
        *ROW_KEY, label, "split", f"{label}_prob", prediction, *extra_cols
    )


def fit_and_score_model(
    labelled: DataFrame, label: str, model: str, scaling: str = "none", seed: int = SEED
) -> DataFrame:
    """Fit a model from ``TRAINERS`` with a scaler from ``SCALINGS`` on the training set, and score every row."""
    split = Split.of(labelled, label, seed)
    fitted_model = TRAINERS[model](
        split.examples, SCALINGS[scaling](split.examples.rows)
    )
    return _with_prediction(fitted_model.score(split.rows, f"{label}_prob"), label)


def score_with_knn(
    labelled: DataFrame, label: str, scaling: str = "none", seed: int = SEED
) -> DataFrame:
    """Score the test set with k-NN. Other rows get a null score, since a training row would be its own neighbour."""
    split = Split.of(labelled, label, seed)
    knn_model = TRAINERS["knn"](split.examples, SCALINGS[scaling](split.examples.rows))
    non_test_df = split.rows.filter(col("split") != "test")
    scored = knn_model.score(split.test, f"{label}_prob").unionByName(
        non_test_df, allowMissingColumns=True
    )
    return _with_prediction(scored, label, "radius")


def leaderboard(
    labelled: DataFrame,
    label: str,
    trainers: Mapping[str, Trainer] = TRAINERS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate every trainer and scaler combination on the same split, and rank them by held-out F1.

    Models are fitted concurrently, since a single fit spends most of its time between short Spark jobs.
    """
    spark = labelled.sparkSession
    split = Split.of(labelled, label, seed)
    scalers = {name: fit(split.examples.rows) for name, fit in SCALINGS.items()}

    def evaluate(model: str, scaling: str) -> tuple:
        scored = trainers[model](split.examples, scalers[scaling]).score(
            split.test, "score"
        )
        return (
            *confusion_counts(
                scored, label, {model: is_predicted_positive("score")}
            ).first(),
            scaling,
        )

    results = run_concurrently(
        spark,
        (
            partial(evaluate, model, scaling)
            for model in trainers
            for scaling in scalers
        ),
    )
    counts = create_small_dataframe(
        spark,
        results,
        "model string, tp long, fp long, fn long, tn long, scaler string",
    )
    metrics = counts.selectExpr(
        "model", "scaler", "tp + fp + fn + tn as test_rows", "tp", "fp", "fn", "tn"
    )
    return top_n(
        metrics.withColumns(precision_recall_f1()),
        [desc("f1"), "model", "scaler"],
        len(results),
    )


def walk_forward_validate(
    labelled: DataFrame, fold_days: int = 7, seed: int = SEED
) -> DataFrame:
    """Score each fold after the first with a viral network trained only on data available before that fold.

    Labels have a two-day horizon, so training data ends two days before the fold starts. ``viral_prob`` is null for
    folds whose training sample is missing a class.
    """
    days = collect_distinct_days(labelled)
    folds = sorted({(day - days[0]).days // fold_days for day in days} - {0})

    def fit_fold(fold: int) -> tuple[int, Network | None]:
        train_df = labelled.filter(
            col("archive_date") <= add_days(days[0], fold * fold_days - HORIZON_DAYS)
        )
        examples = Examples.of(
            checkpoint(downsample(train_df, "viral", seed=seed)), "viral", seed
        )
        return examples.count, (
            fit_production_network(examples)
            if all(examples.class_sizes.values())
            else None
        )

    results = dict(
        zip(
            folds,
            run_concurrently(
                labelled.sparkSession, (partial(fit_fold, fold) for fold in folds)
            ),
        )
    )
    networks = {fold: network for fold, (_, network) in results.items() if network}
    network_index = translate(
        "fold", {fold: index for index, fold in enumerate(networks)}, "int"
    )
    day_offset = datediff("archive_date", lit(min(days, default=None)))
    validation_df = labelled.withColumn(
        "fold", floor(day_offset / fold_days).cast("int")
    ).filter(col("fold") >= 1)
    return validation_df.select(
        *ROW_KEY,
        "fold",
        "viral",
        translate(
            "fold",
            {fold: row_count for fold, (row_count, _) in results.items()},
            "long",
        ).alias("train_rows"),
        predict_with_selected_network(list(networks.values()), network_index).alias(
            "viral_prob"
        ),
    )
