"""Tests for model training on synthetic samples that span multiple shards."""

from collections import Counter
from functools import partial
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql.functions import col, lit

from starwake.ml import branches
from starwake.ml.classifiers import (
    MllibClassifier,
    train_boosted_balanced,
    train_boosted_weighted,
    train_forest,
    train_mllib,
)
from starwake.ml.examples import Examples
from starwake.ml.forest import train_random_forest
from starwake.ml.scaling import UNSCALED, fit_standard
from starwake.operators import joins
from starwake.plans import experiments
from starwake.rules import FEATURES
from tests.support import roc_auc, make_training_df
from tests.test_models import make_classification_data, collect_scores


@pytest.fixture
def no_gathered_forest(monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        Mock(side_effect=AssertionError("all nodes in one process")),
    )


@pytest.fixture
def fixed_plans(spark):
    """Disable automatic broadcast joins and AQE so small tables join like large ones, with a static plan."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def compute_reference_leaf_probabilities(
    node_id, bins, bootstrap_counts, class_weights, query_bins
):
    """Fit a reference tree recursively; return ``query_bins`` scores and the root's score (None unless it is a leaf)."""

    def compute_impurity(mask):
        negative, positive = bootstrap_counts[:, mask].sum(axis=1) * class_weights
        return negative * positive / (negative + positive or 1)

    totals = bootstrap_counts.sum(axis=1) * class_weights
    all_rows_mask = np.ones(len(bins), bool)
    leaf_result = (
        np.full(len(query_bins), totals[1] / totals.sum()),
        totals[1] / totals.sum(),
    )
    (candidate_features,) = branches.sample_split_features(7, np.array([node_id]))
    split_impurity, feature, threshold = min(
        (
            round(
                compute_impurity(bins[:, feature] <= threshold)
                + compute_impurity(bins[:, feature] > threshold),
                9,
            ),
            feature,
            threshold,
        )
        for feature in candidate_features
        for threshold in np.unique(bins[:, feature])
    )
    if (
        split_impurity >= round(compute_impurity(all_rows_mask), 9)
        or node_id >= 2**branches.MAX_DEPTH
    ):
        return leaf_result
    (left_probs, left_leaf_prob), (right_probs, right_leaf_prob) = (
        compute_reference_leaf_probabilities(
            2 * node_id + side,
            bins[mask],
            bootstrap_counts[:, mask],
            class_weights,
            query_bins,
        )
        for side, mask in enumerate(
            [bins[:, feature] <= threshold, bins[:, feature] > threshold]
        )
    )
    if None not in (left_leaf_prob, right_leaf_prob) and (left_leaf_prob > 0.5) == (
        right_leaf_prob > 0.5
    ):
        return leaf_result
    return np.where(query_bins[:, feature] <= threshold, left_probs, right_probs), None


@pytest.mark.parametrize("root", [1, 2**28 - 1])
def test_subtree_matches_recursive_reference(root):
    rng = np.random.default_rng(0)
    class_weights = (0.75, 1.5)
    bins = rng.integers(branches.BINS, size=(600, len(FEATURES)))
    bootstrap_counts = rng.poisson(1, (2, 300))
    bootstrap_counts[0] += ~bootstrap_counts.any(axis=0)
    cell_ids = bins @ branches.BINS ** np.arange(len(FEATURES))
    subtree = branches.Subtree(
        branches.grow_subtree(
            root, np.vstack([cell_ids[:300], bootstrap_counts]), 7, class_weights
        )
    )
    assert subtree.shares(cell_ids) == pytest.approx(
        compute_reference_leaf_probabilities(
            root, bins[:300], bootstrap_counts, class_weights, bins
        )[0]
    )


def test_forest_scores_are_independent_of_subtree_partitioning(spark):
    train_df, test_df = (
        make_training_df(spark, *make_classification_data(1200, seed))
        for seed in (1, 2)
    )
    baseline_forest = train_random_forest(Examples.of(train_df, "viral"), UNSCALED, 4)
    partitioned_forest = train_random_forest(
        Examples.of(train_df, "viral", shard_rows=400), UNSCALED, 4, branch_cells=100
    )
    assert (
        baseline_forest.branches.count() == 4
        and partitioned_forest.branches.count() > 20
    )
    assert any(
        branches.LEAF in trunk.tests.values() for trunk in partitioned_forest.trunks
    )
    assert (
        collect_scores(baseline_forest, test_df)
        == collect_scores(partitioned_forest, test_df)
    ).all()


def test_sharded_forest_matches_single_shard_within_seed_variation(spark):
    matrix, labels = make_classification_data(600, 2)
    make_examples = partial(
        Examples.of, make_training_df(spark, *make_classification_data(1200, 1))
    )
    test_df = make_training_df(spark, matrix)
    baseline_scores, reseeded_scores, sharded_scores = (
        collect_scores(
            train_forest(make_examples("viral", **options), UNSCALED), test_df
        )
        for options in ({}, {"seed": 1}, {"shard_rows": 400})
    )
    assert (
        np.abs(sharded_scores - baseline_scores).mean()
        < 1.25 * np.abs(reseeded_scores - baseline_scores).mean()
    )
    assert roc_auc(labels, sharded_scores) > roc_auc(labels, baseline_scores) - 0.01


@pytest.mark.parametrize("label", [0, 1])
def test_sharded_forest_fits_single_class_of_identical_rows(
    spark, no_gathered_forest, label
):
    train_df = make_training_df(spark, np.ones((30, len(FEATURES))), np.full(30, label))
    forest = train_forest(
        Examples.of(train_df, "viral", shard_rows=10), UNSCALED, trees=3
    )
    assert set(
        collect_scores(
            forest, make_training_df(spark, make_classification_data(20, 0)[0])
        )
    ) == {label}
    assert forest.score(train_df.limit(0), "score").count() == 0


def test_forest_scoring_does_not_shuffle_rows_with_hot_keys(
    spark, monkeypatch, fixed_plans
):
    forest = train_random_forest(
        Examples.of(
            make_training_df(spark, *make_classification_data(1200, 1)), "viral"
        ),
        UNSCALED,
        4,
    )
    skewed_df = make_training_df(
        spark,
        make_classification_data(300, 2)[0].repeat([2000] * 3 + [1] * 297, axis=0),
    )
    expected = forest.score(skewed_df, "score").collect()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)
    scored_df = forest.score(skewed_df, "score")
    assert sorted(scored_df.collect()) == sorted(expected)
    assert (
        0
        < count_shuffled_rows(scored_df._jdf.queryExecution().executedPlan())
        <= 297 + 300
    )


@pytest.mark.parametrize("broadcast_rows", [0, 5, 100])
def test_lookup_join_with_counts_preserves_duplicate_null_and_unmatched_keys(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.createDataFrame(
        [(key,) for key in [None, 1, 77] * 10 + [2, 2, 3, 88]], "id long"
    )
    lookup_df = spark.range(10).withColumn("double", col("id") * 2)
    for left_df in (df, df.limit(0)):
        joined_df = joins.lookup_join_with_counts(
            left_df, lookup_df, "id", left_df.groupBy("id").count()
        )
        assert Counter(joined_df.collect()) == Counter(
            left_df.join(lookup_df, "id", "left").collect()
        )


def test_mllib_fit_receives_all_rows_in_fewer_partitions_than_shards(spark):
    matrix, labels = make_classification_data(1200, 1)
    examples = Examples.of(
        make_training_df(spark, matrix, labels), "viral", shard_rows=100
    )
    estimator = Mock()
    train_mllib(estimator, examples, UNSCALED, lit(1.0))
    fit_input_df, _ = estimator.fit.call_args.args
    assert (examples.shards, fit_input_df.rdd.getNumPartitions()) == (12, 4)
    assert sorted(
        [*row.features, row.label] for row in fit_input_df.collect()
    ) == sorted(np.c_[matrix, labels].tolist())


@pytest.mark.parametrize(
    ("trainer", "leaf_rows"),
    [(train_boosted_weighted, 1), (train_boosted_balanced, 20)],
)
def test_boosting_aggregates_duplicate_rows_without_changing_scores(
    spark, trainer, leaf_rows
):
    # Repeat each row a different number of times; otherwise rounding error would break ties between equally good splits.
    matrix, labels = (
        array.repeat(np.arange(1, 121), axis=0)
        for array in make_classification_data(120, 1)
    )
    matrix[:, :3], matrix[:, 3:] = matrix[:, :3] // 4, 1
    train_df = make_training_df(spark, matrix, labels)
    baseline_model = trainer(Examples.of(train_df, "viral"), UNSCALED, trees=3)
    with patch.object(
        GBTClassifier, "fit", autospec=True, side_effect=GBTClassifier.fit
    ) as fit_spy:
        aggregated_model = trainer(
            Examples.of(train_df, "viral", shard_rows=500), UNSCALED, trees=3
        )
    _, row_counts = np.unique(np.c_[matrix, labels], axis=0, return_counts=True)
    assert (
        fit_spy.call_args.args[1].count()
        == np.minimum(row_counts, leaf_rows).sum()
        < len(matrix)
    )
    assert collect_scores(aggregated_model, train_df) == pytest.approx(
        collect_scores(baseline_model, train_df), abs=1e-9
    )


def test_large_sample_boosted_model_is_saved_with_its_bins(spark, tmp_path):
    examples = Examples.of(
        make_training_df(spark, *make_classification_data(1200, 1)),
        "viral",
        shard_rows=200,
    )
    model = train_boosted_weighted(examples, fit_standard(examples.rows), trees=3)
    model.save(spark, str(tmp_path / "trees"))
    matrix, labels = make_classification_data(600, 2)
    test_df = make_training_df(spark, matrix)
    scores = collect_scores(
        MllibClassifier.load(spark, str(tmp_path / "trees")), test_df
    )
    assert (scores == collect_scores(model, test_df)).all() and roc_auc(
        labels, scores
    ) > 0.9


def test_boosting_fits_large_sample_of_identical_rows(spark):
    train_df = make_training_df(spark, np.ones((30, len(FEATURES))), np.ones(30, int))
    model = train_boosted_weighted(
        Examples.of(train_df, "viral", shard_rows=5), UNSCALED, trees=2
    )
    assert collect_scores(model, train_df).min() > 0.5


def test_large_sample_experiment_scores_all_rows_with_distributed_forest(
    spark, no_gathered_forest
):
    matrix, labels = make_classification_data(50_000, 1)
    scored_pdf = experiments.fit_and_score_model(
        make_training_df(spark, matrix, 1 - labels), "viral", "random_forest"
    ).toPandas()
    assert (
        sorted(scored_pdf.repo_id) == list(range(len(matrix)))
        and scored_pdf.viral_prob.between(0, 1).all()
    )
    holdout_pdf = scored_pdf[scored_pdf.split != "train"]
    assert (
        roc_auc(holdout_pdf.viral.to_numpy(), holdout_pdf.viral_prob.to_numpy()) > 0.9
    )


def test_large_sample_leaderboard_fits_boosting_on_aggregated_rows_for_each_scaler(
    spark,
):
    matrix = np.ones((140_000, len(FEATURES)))
    matrix[:, 0] = np.arange(len(matrix)) % 20
    df = make_training_df(spark, matrix, (matrix[:, 0] > 0).astype(int))
    with patch.object(
        GBTClassifier, "fit", autospec=True, side_effect=GBTClassifier.fit
    ) as fit_spy:
        leaderboard_df = experiments.leaderboard(
            df, "viral", {"boosted": partial(train_boosted_weighted, trees=1)}
        )
    assert [call.args[1].count() for call in fit_spy.call_args_list] == [20] * 3
    assert [row.f1 for row in leaderboard_df.collect()] == [1.0] * 3
