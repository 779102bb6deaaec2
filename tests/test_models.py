"""Tests for scalers, neural networks, the model registry and classifiers using synthetic data."""

from functools import partial
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif, spark_partition_id

from starwake.days import NotEnoughData
from starwake.ml import classifiers, network_training
from starwake.ml.examples import Examples
from starwake.ml.explain import fit_logistic_coefficients
from starwake.ml.network import predict_with_selected_network
from starwake.ml.network_training import NetworkSettings, train_network
from starwake.ml.registry import Registry, save_network
from starwake.ml.scaling import UNSCALED, Scaler, fit_minmax, fit_standard
from starwake.plans.training import Split
from starwake.rules import FEATURES
from starwake.session import create_small_dataframe
from tests.support import (
    day,
    get_physical_plan,
    make_random_network,
    roc_auc,
    make_training_df,
    tuples,
)


def make_single_column_df(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def make_classification_data(num_rows, seed):
    """Generate count features and binary labels that are a noisy function of the first two features."""
    rng = np.random.default_rng(seed)
    matrix = np.floor(rng.exponential(6, (num_rows, len(FEATURES))))
    return matrix, (
        matrix[:, 0] - matrix[:, 1] + rng.normal(0, 1, num_rows) > 5
    ).astype(int)


def collect_scores(model, df):
    return np.array(
        [score for _, score in tuples(model.score(df, "score"), "repo_id", "score")]
    )


def test_scalers_use_training_statistics_without_clipping(spark):
    train_df = make_single_column_df(spark, 1.0, 2.0, 3.0)
    test_df = make_single_column_df(spark, 0.0, 5.0)
    assert tuples(fit_minmax(train_df, ["x"]).apply(test_df)) == [(-0.5,), (2.0,)]
    assert np.ravel(
        tuples(fit_standard(train_df, ["x"]).apply(test_df))
    ) == pytest.approx(np.array([-2, 3]) * 1.5**0.5)


@pytest.mark.parametrize("fit", [fit_minmax, fit_standard])
def test_scaler_only_shifts_constant_column_and_rejects_empty_input(
    spark, tmp_path, fit
):
    scaler = fit(make_single_column_df(spark, *[0.1] * 7).repartition(3), ["x"])
    assert tuples(scaler.apply(make_single_column_df(spark, 0.1, 2.1))) == [
        (0.0,),
        (2.0,),
    ]
    scaler.save(spark, str(tmp_path / "scaler"))
    assert Scaler.load(spark, str(tmp_path / "scaler")) == scaler
    with pytest.raises(NotEnoughData):
        fit(make_single_column_df(spark), ["x"])


def test_network_scores_match_reference_forward_pass_with_extreme_inputs(spark):
    network = make_random_network(0)
    matrix = make_classification_data(1500, 0)[0]
    matrix[:2] *= [[1e12], [-1e12]]
    matrix[700:] = matrix[699]
    scales = np.where(network.scaler.spreads, network.scaler.spreads, 1)
    weights, bias, output_weights, output_bias = network.layers
    logits = (
        np.maximum((matrix - network.scaler.offsets) / scales @ weights + bias, 0)
        @ output_weights
        + output_bias
    )
    scores = collect_scores(network, make_training_df(spark, matrix))
    assert scores == pytest.approx(np.exp(-np.logaddexp(0, -logits)), rel=1e-10)
    assert len(set(scores[699:])) == 1


def test_per_row_network_selection_evaluates_udf_once(spark):
    networks = [make_random_network(1), make_random_network(2)]
    df = make_training_df(spark, make_classification_data(3, 0)[0])
    scored_df = df.withColumn(
        "score", predict_with_selected_network(networks, nullif("repo_id", lit(2)))
    )
    expected = [
        (0, collect_scores(networks[0], df)[0]),
        (1, collect_scores(networks[1], df)[1]),
        (2, None),
    ]
    assert tuples(scored_df, "repo_id", "score") == expected
    assert (
        get_physical_plan(scored_df.where("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_registry_loads_latest_version_unchanged(spark, lake):
    save_network(
        lake.networks,
        make_random_network(0),
        "viral",
        "trending",
        "viral_old",
        "viral_202512",
        "viral_20251216",
    )
    save_network(
        lake.networks, make_random_network(1), "viral_20251216", "viral_20251201"
    )
    registry = Registry(lake.networks.read())
    df = make_training_df(spark, make_classification_data(20, 0)[0])
    assert registry.versions("viral") == ["viral", "viral_20251201", "viral_20251216"]
    assert [registry.latest("viral", day(n)) for n in (0, 15, 16)] == registry.versions(
        "viral"
    )
    assert registry.latest("trending") == "trending"
    expected_scores = collect_scores(make_random_network(1), df)
    assert collect_scores(registry.load_latest("viral"), df) == pytest.approx(
        expected_scores, rel=1e-12
    )
    with pytest.raises(LookupError, match="no hot model"):
        registry.latest("hot")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 3))
    labels = rng.integers(0, 2, 30)
    weights = rng.normal(size=5 * 4 + 1)
    loss = partial(network_training._mean_loss, points=points, labels=labels)
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert network_training._gradient(weights, points, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


@pytest.mark.parametrize("name", classifiers.TRAINERS)
def test_classifier_achieves_high_auc_on_holdout_data(spark, name):
    examples = Examples.of(
        make_training_df(spark, *make_classification_data(1200, 1)), "viral"
    )
    # Full-size ensembles are covered by the training job tests.
    trainer_kwargs = {"trees": 8} if name.startswith(("boosted", "random")) else {}
    model = classifiers.TRAINERS[name](
        examples, fit_standard(examples.rows), **trainer_kwargs
    )
    matrix, labels = make_classification_data(600, 2)
    scores = collect_scores(model, make_training_df(spark, matrix))
    assert 0 <= scores.min() and scores.max() <= 1
    assert roc_auc(labels, scores) > 0.9


def test_forest_leaf_count_is_not_capped(spark):
    rng = np.random.default_rng(0)
    noise_df = make_training_df(
        spark, rng.random((12_000, len(FEATURES))), rng.integers(0, 2, 12_000)
    )
    assert (
        classifiers.train_forest(
            Examples.of(noise_df, "viral"), UNSCALED, trees=1
        ).model.totalNumNodes
        > 3000
    )


def test_network_weights_are_independent_of_parallelism(spark, monkeypatch):
    train_df = make_training_df(spark, *make_classification_data(30_000, 1))
    weights = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        examples = Examples.of(train_df.repartition(cores // 2), "viral")
        weights.append(
            train_network(
                examples, examples.minmax(), NetworkSettings(max_iterations=2)
            ).layers[0]
        )
    assert examples.shards > 1 and examples.minmax() == fit_minmax(train_df)
    assert (weights[0] == weights[1]).all()


def test_split_partitions_examples_with_single_checkpoint(spark):
    df = make_training_df(
        spark,
        make_classification_data(50_000, 1)[0],
        (np.arange(50_000) % 5 > 0).astype(int),
    )
    with patch.object(
        type(df), "checkpoint", autospec=True, side_effect=type(df).checkpoint
    ) as checkpoint_spy:
        split = Split.of(df, "viral")
    expected = Examples.of(split.rows.where("split = 'train'"), "viral")
    assert (
        checkpoint_spy.call_count,
        split.examples.shards,
        split.examples.class_sizes,
    ) == (1, 2, expected.class_sizes)
    layouts = [
        examples.rows.select(spark_partition_id(), "repo_id").toArrow()
        for examples in (split.examples, expected)
    ]
    assert layouts[0] == layouts[1]


def test_minmax_scaled_network_is_robust_to_extreme_outlier(spark):
    matrix, labels = make_classification_data(1200, 1)
    matrix[0, :2], labels[0] = (1e8, 1e7), 1
    examples = Examples.of(make_training_df(spark, matrix, labels), "viral")
    test_matrix, test_labels = make_classification_data(600, 2)
    network = train_network(examples, fit_minmax(examples.rows))
    assert (
        roc_auc(
            test_labels, collect_scores(network, make_training_df(spark, test_matrix))
        )
        > 0.97
    )


def test_network_weights_are_independent_of_input_partitioning(spark):
    train_df = make_training_df(spark, *make_classification_data(300, 1))
    settings = NetworkSettings(hidden_units=4, max_iterations=5)
    baseline_network, repartitioned_network = (
        train_network(Examples.of(df, "viral"), UNSCALED, settings)
        for df in (train_df, train_df.repartition(5))
    )
    assert baseline_network.layers.hidden_weights == pytest.approx(
        repartitioned_network.layers.hidden_weights, rel=1e-9
    )


@pytest.mark.parametrize("name", ["logistic", "random_forest", "mlp"])
def test_classifier_fits_single_class_and_rejects_empty_input(spark, name):
    train_df = make_training_df(spark, make_classification_data(30, 0)[0])
    assert (
        collect_scores(
            classifiers.TRAINERS[name](Examples.of(train_df, "viral"), UNSCALED),
            train_df,
        ).max()
        < 0.1
    )
    with pytest.raises(NotEnoughData):
        classifiers.TRAINERS[name](Examples.of(train_df.limit(0), "viral"), UNSCALED)


def test_logistic_coefficients_reach_newton_method_optimum(spark):
    matrix, labels = (
        np.concatenate([array, array[:300]])
        for array in make_classification_data(1000, 3)
    )
    matrix[:, 4] = 2.5
    stddevs = matrix.std(axis=0)
    x = np.column_stack(
        [
            (matrix - matrix.mean(axis=0)) / np.where(stddevs, stddevs, 1),
            np.ones(len(matrix)),
        ]
    )
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.r_[np.ones(10), 0]
    newton_coefs = np.zeros(11)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ newton_coefs))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(penalty)
        newton_coefs -= np.linalg.solve(
            hessian, x.T @ (weights * (p - labels)) + penalty * newton_coefs
        )

    def compute_objective(coefs):
        return (
            weights @ (np.logaddexp(0, x @ coefs) - labels * (x @ coefs))
            + penalty @ coefs**2 / 2
        )

    coefs_pdf = (
        fit_logistic_coefficients(make_training_df(spark, matrix, labels), "viral")
        .toPandas()
        .set_index("term")
    )
    fitted_objective = compute_objective(
        coefs_pdf.coefficient[[*FEATURES, "intercept"]].to_numpy()
    )
    assert coefs_pdf.objective.to_numpy() == pytest.approx(fitted_objective, rel=1e-9)
    assert fitted_objective == pytest.approx(compute_objective(newton_coefs), rel=1e-6)
    assert (
        fit_logistic_coefficients(make_training_df(spark, matrix), "viral").count() == 0
    )
