"""Run the training jobs with production settings and evaluate them on holdout data."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from starwake.days import NotEnoughData
from starwake.ml.classifiers import TRAINERS, MllibClassifier
from starwake.ml.registry import Registry, save_network
from starwake.plans import experiments, training
from starwake.queries import training as queries
from starwake.rules import FEATURES, ROW_KEY
from starwake.sources.dataset import read_table
from starwake.sources.lake import Lake
from starwake.sources.tables import Snapshot
from tests.support import (
    Stopped,
    make_constant_network,
    get_data_dir,
    day,
    make_gold_df,
    roc_auc,
    inject_failure,
    tuples,
)

SINGLE_MODEL_JOBS = (
    "fit_logistic",
    "fit_random_forest",
    "fit_boosted_weighted",
    "fit_boosted_balanced",
)


@pytest.fixture(scope="module")
def labelled(spark):
    return read_table(spark, get_data_dir("sf0.1"), "training_rows")


@pytest.fixture(scope="module")
def gold(spark):
    return read_table(spark, get_data_dir("sf0.01"), "repo_days")


def assert_valid_scores(scored_df, labelled, label):
    """Check row count, split sizes, one score per feature vector, and ROC AUC near or above the star-count baseline."""
    rows = scored_df.join(
        labelled.select(*ROW_KEY, *FEATURES), list(ROW_KEY)
    ).toPandas()
    sample = rows[rows.split != "unused"]
    holdout = rows[rows.split != "train"]
    score_col = f"{label}_prob"
    assert len(rows) == labelled.count()
    assert len(sample) == rows[label].sum() + round((rows[label] == 0).sum() / 50)
    assert (sample.split == "test").sum() == math.ceil(len(sample) / 5)
    if label == "trending":
        test_rows = sample[sample.split == "test"]
        assert (
            abs(test_rows.trending.sum() - len(test_rows) * sample.trending.mean())
            <= 0.5
        )
    assert (
        rows[score_col].between(0, 1).all()
        and rows.groupby(list(FEATURES))[score_col].nunique().max() == 1
    )
    assert (
        roc_auc(holdout[label], holdout[score_col])
        > roc_auc(holdout[label], holdout.stars) - 0.05
    )
    return rows


@pytest.mark.parametrize(("label", "threshold"), [("viral", 0.7), ("trending", 0.85)])
def test_training_saves_network_and_returns_report(lake, labelled, label, threshold):
    result = training.train_and_save_network(lake, labelled, label)
    rows = assert_valid_scores(result.scored, labelled, label)
    assert (rows[f"{label}_pred"] == (rows[f"{label}_prob"] >= threshold)).all()

    saved_model = lake.networks.read().first()
    train_rows = rows[rows.split == "train"]
    assert (saved_model.model_name, len(saved_model.hidden_bias)) == (label, 100)
    assert saved_model.feature_max == pytest.approx(
        train_rows[list(FEATURES)].max().tolist()
    )
    assert tuples(
        result.report.where("entry = '1'"), "population", "predicted", "actual"
    ) == [
        (name, subset[f"{label}_pred"].sum(), subset[label].sum())
        for name, subset in (("all", rows), ("test", rows[rows.split == "test"]))
    ]


@pytest.fixture(scope="module")
def full_fits(spark, labelled):
    """Run the slow fits concurrently, as each mostly waits between short jobs; return the futures and model lake."""
    lake = Lake.scratch(spark)
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(getattr(queries, name), spark, get_data_dir("sf0.1"))
            for name in SINGLE_MODEL_JOBS
        }
        futures["trending_trees"] = pool.submit(
            training.train_and_save_trending_trees, lake, labelled
        )
    return futures, lake


def test_reloaded_trending_trees_produce_identical_scores(spark, labelled, full_fits):
    futures, lake = full_fits
    scored_df = futures["trending_trees"].result().scored
    rows = assert_valid_scores(scored_df, labelled, "trending")
    assert (rows.trending_pred == (rows.trending_prob >= 0.99)).all()
    assert (
        rows.trending_prob.between(0.985, 0.99).any()
        and rows.trending_prob.between(0.99, 0.995).any()
    )
    reloaded = MllibClassifier.load(spark, lake.trending_trees.folder())
    assert reloaded.model.getNumTrees == 100
    assert tuples(reloaded.score(labelled, "again"), *ROW_KEY, "again") == tuples(
        scored_df, *ROW_KEY, "trending_prob"
    )


@pytest.mark.parametrize("name", SINGLE_MODEL_JOBS)
def test_single_model_jobs_produce_valid_scores(labelled, full_fits, name):
    futures, _ = full_fits
    rows = assert_valid_scores(futures[name].result(), labelled, "viral")
    assert (rows.viral_pred == (rows.viral_prob > 0.5)).all()


@pytest.mark.parametrize(
    "query", [queries.viral_leaderboard, queries.trending_leaderboard]
)
def test_leaderboard_compares_all_model_scaler_pairs_on_same_split(
    spark, monkeypatch, query
):
    # Small ensembles are enough to check the leaderboard logic; the tests above fit the full ensembles.
    ensembles = ("random_forest", "boosted_weighted", "boosted_balanced")
    for name, trainer in TRAINERS.items():
        monkeypatch.setitem(
            TRAINERS,
            name,
            Mock(wraps=partial(trainer, trees=4) if name in ensembles else trainer),
        )
    leaderboard = query(spark, get_data_dir("sf0.1")).toPandas()
    fit_calls = [
        (name, *call.args)
        for name, trainer in TRAINERS.items()
        for call in trainer.call_args_list
    ]
    assert (
        len(fit_calls) == len({(name, scaler) for name, _, scaler in fit_calls}) == 18
    )
    assert {f"{examples.label}_leaderboard" for _, examples, _ in fit_calls} == {
        query.__name__
    }
    ranked = leaderboard.sort_values(
        ["f1", "model", "scaler"], ascending=[False, True, True]
    )
    assert (
        ranked["rank"].tolist() == list(range(1, 19))
        and not leaderboard.duplicated(["model", "scaler"]).any()
    )
    (test_size,), (positive_count,) = set(leaderboard.test_rows), set(
        leaderboard.tp + leaderboard.fn
    )
    # Trending is harder to predict: most pairs beat the all-positive baseline, whereas all of them do for viral.
    f1 = (
        leaderboard.f1.min()
        if query is queries.viral_leaderboard
        else leaderboard.f1.median()
    )
    assert f1 > 2 * positive_count / (test_size + positive_count)


def test_retraining_saves_version_before_expiring_gold_partitions(lake, gold):
    lake.gold.replace(gold)
    save_network(lake.networks, make_constant_network(0.1), "viral", "viral_20251101")
    original_dates = lake.gold.days()
    with inject_failure(Snapshot, "publish"), pytest.raises(Stopped):
        training.retrain(lake, as_of=day(32))
    assert lake.gold.days() == original_dates

    rows = training.retrain(lake, as_of=day(32)).toPandas()
    test_rows = rows[rows.split == "test"]
    y_pred = test_rows.viral_prob > 0.5
    assert set(rows.test_f1) == {
        2
        * (y_pred & (test_rows.viral == 1)).sum()
        / (y_pred.sum() + test_rows.viral.sum())
    }
    assert rows.test_f1[0] > 0.7
    biases = dict(tuples(lake.networks.read(), "model_name", "output_bias"))
    assert biases["viral"] == biases["viral_20260101"] != biases["viral_20251101"]
    assert lake.gold.days() == [date for date in original_dates if date >= day(24)]


@pytest.mark.parametrize(
    ("days", "problem"),
    [(range(9), "needs 10 days"), ([*range(7), 20, 21, 22], "no day of gold")],
)
def test_retraining_requires_sufficient_gold_history(spark, lake, days, problem):
    lake.gold.replace(make_gold_df(spark, {1: dict.fromkeys(days, 1)}))
    with pytest.raises(NotEnoughData, match=problem):
        training.retrain(lake, as_of=day(32))


def test_candidate_is_promoted_only_if_strictly_better(lake, gold):
    save_network(lake.networks, make_constant_network(0.9), "viral")
    comparison_df = training.retrain_and_promote(lake, gold, as_of=day(32))
    assert tuples(comparison_df, "model", "in_service") == [
        ("candidate", True),
        ("current", False),
    ]
    assert Registry(lake.networks.read()).versions("viral") == [
        "viral",
        "viral_20260101",
    ]

    version = lake.networks.version
    rerun_df = training.retrain_and_promote(lake, gold, as_of=day(32))
    assert tuples(rerun_df, "model", "in_service") == [
        ("candidate", False),
        ("current", True),
    ]
    assert (
        rerun_df.select("f1", "test_rows").distinct().count(),
        lake.networks.version,
    ) == (1, version)


def test_walk_forward_trains_only_on_labels_known_before_each_fold(labelled):
    start_date = labelled.agg(F.min("archive_date")).first()[0]
    day_offset = datediff("archive_date", lit(start_date))
    # With no positives before the seventh day, the second week's training set has only one class.
    df = labelled.withColumns(
        {"age": day_offset, "viral": when(day_offset < 6, 0).otherwise(col("viral"))}
    )
    rows = df.select(*ROW_KEY, "age", "viral", "stars").toPandas()
    result = experiments.walk_forward_validate(df).toPandas().merge(rows)
    assert (
        len(result) == (rows.age >= 7).sum() and (result.fold == result.age // 7).all()
    )
    for fold, fold_rows in result.groupby("fold"):
        history = rows[rows.age <= 7 * fold - 2]
        assert set(fold_rows.train_rows) == {
            history.viral.sum() + round((history.viral == 0).sum() / 50)
        }
    last_fold = result[result.fold == 2]
    assert result[result.fold == 1].viral_prob.isna().all()
    assert (
        roc_auc(last_fold.viral, last_fold.viral_prob)
        > roc_auc(last_fold.viral, last_fold.stars) - 0.05
    )
