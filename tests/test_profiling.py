import math

import numpy as np
import pytest

from starwake import schemas
from starwake.operators import profiling
from starwake.operators.collinearity import correlations, variance_inflation_factors
from starwake.queries.profiling import feature_vif
from starwake.rules import FEATURES
from starwake.session import create_small_dataframe
from starwake.sources.dataset import read_table
from tests.support import get_data_dir, frame, make_gold_df, tuples


def make_numeric_df(spark, **columns):
    rows = zip(*(map(float, values) for values in columns.values()))
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(3)


def test_profiling_handles_empty_training_table(spark):
    empty_df = frame(spark, schemas.TRAINING_ROWS, [])
    assert tuples(profiling.label_profile(empty_df)) == [(0, 0, 0, 0, None, None, 0, 0)]
    assert (
        tuples(profiling.class_proportions(empty_df))
        == tuples(profiling.first_positives(empty_df))
        == []
    )
    assert {row.correlation for row in correlations(empty_df, FEATURES).collect()} == {
        None
    }
    assert tuples(variance_inflation_factors(empty_df)) == [
        (name, None, rank) for rank, name in enumerate(sorted(FEATURES), 1)
    ]


def test_class_proportions_omit_empty_classes(spark):
    proportions_df = profiling.class_proportions(
        frame(spark, schemas.TRAINING_ROWS, [{}, {}, {}, {"trending": 1}])
    )
    assert tuples(proportions_df) == [
        ("trending", 0, 3, 0.75),
        ("trending", 1, 1, 0.25),
        ("viral", 0, 4, 1.0),
    ]


def test_range_drift_counts_rows_strictly_outside_baseline_range(spark):
    baseline_df = make_numeric_df(spark, x=[1, 3])
    current_df = make_numeric_df(spark, x=[0, 1, 3, 4, 5])
    empty_df = make_numeric_df(spark, x=[])
    assert tuples(profiling.range_drift(baseline_df, current_df, ["x"])) == [
        ("x", 1, 3, 0, 5, 1, 2)
    ]
    assert tuples(profiling.range_drift(empty_df, current_df, ["x"])) == [
        ("x", None, None, 0, 5, 0, 0)
    ]
    assert tuples(profiling.range_drift(baseline_df, empty_df, ["x"])) == [
        ("x", 1, 3, None, None, 0, 0)
    ]


def test_label_rule_grid_includes_combinations_without_rows(spark):
    gold_df = make_gold_df(spark, {1: dict.fromkeys(range(1, 11), 5), 2: {8: 0, 10: 7}})
    assert tuples(
        profiling.label_rule_grid(gold_df, horizons=(1, 2, 3), minimums=(5, 10))
    ) == [
        (1, 5, 3, 2, 1, 2 / 3),
        (1, 10, 3, 0, 0, 0.0),
        (2, 5, 2, 2, 2, 1.0),
        (2, 10, 2, 1, 1, 0.5),
        (3, 5, 0, 0, 0, None),
        (3, 10, 0, 0, 0, None),
    ]


def test_correlation_is_null_for_constant_column_and_stable_with_large_offset(spark):
    df = make_numeric_df(
        spark, x=np.add([1, 2, 3, 4], 1e15), y=[2, 1, 4, 3], c=[0.1] * 4
    )
    matrix = {
        (a, b): value for a, b, value in correlations(df, ["x", "y", "c"]).collect()
    }
    assert matrix["x", "y"] == matrix["y", "x"] == pytest.approx(0.6, abs=1e-14)
    assert (matrix["x", "x"], matrix["x", "c"], matrix["c", "c"]) == (1.0, None, None)


def test_vif_matches_known_values_with_and_without_centring(spark):
    df = make_numeric_df(spark, y=[2, 1, 4, 3], x=[1, 2, 3, 4])
    for centred, expected_vif in (
        (False, pytest.approx(225 / 29)),
        (True, pytest.approx(1.5625)),
    ):
        assert tuples(variance_inflation_factors(df, ["y", "x"], centred)) == [
            ("x", expected_vif, 1),
            ("y", expected_vif, 2),
        ]


def test_vif_detects_collinear_features_on_very_different_scales(spark):
    big, tiny, independent = np.random.default_rng(0).random((3, 500)) * [
        [1e4],
        [1e-2],
        [1],
    ]
    df = make_numeric_df(
        spark,
        big=big,
        tiny=tiny,
        total=big + tiny,
        free=independent,
        zero=0 * independent,
    )
    report = tuples(
        variance_inflation_factors(df, df.columns), "rank", "feature", "vif"
    )
    assert report[0][1] == "free" and 1 < report[0][2] < 5
    assert report[1:] == [
        (2, "big", math.inf),
        (3, "tiny", math.inf),
        (4, "total", math.inf),
        (5, "zero", None),
    ]


def test_vif_matches_per_feature_regressions(spark):
    data_dir = get_data_dir("sf0.01")
    matrix = (
        read_table(spark, data_dir, "training_rows")
        .select(*FEATURES)
        .toPandas()
        .to_numpy(float)
    )
    expected = {
        name: (matrix[:, i] ** 2).sum()
        / np.linalg.lstsq(np.delete(matrix, i, axis=1), matrix[:, i])[1][0]
        for i, name in enumerate(FEATURES)
    }
    assert dict(
        tuples(feature_vif(spark, data_dir), "feature", "vif")
    ) == pytest.approx(expected, rel=1e-10)
