import numpy as np
import pytest
from pytest import approx

from starwake import schemas
from starwake.functions.scores import flagged
from starwake.operators import evaluation, ranking
from tests.support import day, frame, tuples

MODEL_SCORE_COLUMNS = {"a": "prob_model1", "b": "prob_model2"}


def make_score_log_df(spark, labels, scores_a, scores_b=None):
    rows = [
        {
            "repo_id": repo_id,
            "viral": int(label),
            "prob_model1": float(a),
            "prob_model2": float(b),
        }
        for repo_id, (label, a, b) in enumerate(
            zip(labels, scores_a, scores_a if scores_b is None else scores_b)
        )
    ]
    return frame(spark, schemas.SCORE_LOG, rows, archive_date=day(1))


def make_noisy_scores(size=1500):
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(size) < 0.4, 0.25, rng.integers(0, 201, size) / 200)
    return (rng.random(size) < scores**2).astype(int), scores


def test_classification_report_matches_hand_computed_values(spark):
    score_log_df = make_score_log_df(spark, [1, 1, 1, 0], [0.9, 0.7, 0.6, 0.2])
    report_df = evaluation.class_report(
        evaluation.confusion_counts(
            score_log_df, "viral", {"a": flagged("prob_model1")}
        )
    )
    assert {row.entry: row[2:] for row in report_df.collect()} == {
        "0": approx((1 / 2, 1, 2 / 3, 1)),
        "1": approx((1, 2 / 3, 4 / 5, 3)),
        "accuracy": (None, None, 3 / 4, 4),
        "macro": approx((3 / 4, 5 / 6, 11 / 15, 4)),
        "weighted": approx((7 / 8, 3 / 4, 23 / 30, 4)),
    }


def test_undefined_metrics_default_to_zero(spark):
    metrics_df = evaluation.binary_metrics(
        make_score_log_df(spark, [0], [0.1]), "viral", {"a": flagged("prob_model1")}
    )
    assert tuples(
        metrics_df, "tn", "predicted", "actual", "precision", "recall", "f1"
    ) == [(1, 0, 0, 0.0, 0.0, 0.0)]


def test_reports_include_every_model_for_empty_score_log(spark):
    empty_df = make_score_log_df(spark, [], [])
    assert (
        evaluation.class_report(
            evaluation.confusion_counts(
                empty_df, "viral", {"a": flagged("prob_model1")}
            )
        ).count()
        == 5
    )
    sweep_df = evaluation.metrics_by_threshold(empty_df, "viral", MODEL_SCORE_COLUMNS)
    assert (sweep_df.count(), tuples(sweep_df.where("best"), "threshold_pct")) == (
        100,
        [(50,), (50,)],
    )
    assert tuples(ranking.ranking_metrics(empty_df, "viral", MODEL_SCORE_COLUMNS)) == [
        ("a", 0, 0, None, None),
        ("b", 0, 0, None, None),
    ]
    assert ranking.calibration(empty_df, "viral", MODEL_SCORE_COLUMNS).count() == 0


def test_flags_score_at_threshold_but_not_next_lower_double(spark):
    thresholds = np.arange(50, 101) / 100
    sweep_df = evaluation.metrics_by_threshold(
        make_score_log_df(spark, [1] * 51, thresholds, np.nextafter(thresholds, 0)),
        "viral",
        MODEL_SCORE_COLUMNS,
    )
    assert tuples(sweep_df, "model", "threshold_pct", "tp") == [
        (model, percent, upper_bound - percent)
        for model, upper_bound in (("a", 101), ("b", 100))
        for percent in range(50, 100)
    ]


def test_ranking_metrics_match_numpy_reference(spark, many_partitions):
    labels, scores = make_noisy_scores()
    margins = scores[labels == 1, None] - scores[labels == 0]
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    row = ranking.ranking_metrics(
        make_score_log_df(spark, labels, scores), "viral", MODEL_SCORE_COLUMNS
    ).first()
    assert row[1:] == approx(
        (*margins.shape, (np.sign(margins).mean() + 1) / 2, np.mean(precisions)),
        rel=1e-12,
    )


@pytest.mark.parametrize(("label", "expected"), [(0, (None, None)), (1, (None, 1.0))])
def test_ranking_metrics_with_one_class(spark, label, expected):
    assert (
        ranking.ranking_metrics(
            make_score_log_df(spark, [label] * 2, [0.1, 0.2]),
            "viral",
            MODEL_SCORE_COLUMNS,
        ).first()[3:]
        == expected
    )


def test_isotonic_calibration_matches_minimax_formula(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("starwake.operators.isotonic._SLICES_PER_MERGE", 3)
    labels, scores = make_noisy_scores()
    calibration_pdf = ranking.calibration(
        make_score_log_df(spark, labels, scores, 1 - scores),
        "viral",
        MODEL_SCORE_COLUMNS,
    ).toPandas()
    for _, curve in calibration_pdf.sort_values("score").groupby("model"):
        cum_rows, cum_positives = (
            np.concatenate([[0], curve[name].cumsum()])
            for name in ("row_count", "positives")
        )
        expected = [
            (
                (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
                / (cum_rows[i + 1 :] - cum_rows[: i + 1, None])
            )
            .min(axis=1)
            .max()
            for i in range(len(curve))
        ]
        assert curve.calibrated.tolist() == approx(expected, abs=1e-12)


def test_top_k_deduplicates_rows_and_treats_missing_day_as_empty(spark):
    entries = [
        (1, 1, 0.9, 1),
        (1, 1, 0.9, 1),
        (1, 2, 0.8, 0),
        (1, 3, 0.8, 1),
        (2, 3, 0.7, 0),
        (2, 2, 0.9, 1),
    ]
    entries += [(4, 2, 0.9, 0), (5, 2, 0.1, 1)]
    rows = [
        {"archive_date": day(n), "repo_id": repo_id, "prob_model1": p, "viral": y}
        for n, repo_id, p, y in entries
    ]
    score_log_df = frame(spark, schemas.SCORE_LOG, rows)
    assert tuples(
        ranking.precision_at_k(
            score_log_df, "viral", {"a": "prob_model1"}, length=2
        ).drop("model")
    ) == [
        (day(1), 2, 1, 2, 0.5, 0.5),
        (day(2), 2, 1, 1, 0.5, 1.0),
        (day(4), 1, 0, 0, 0.0, 0.0),
        (day(5), 0, 0, 1, 0.0, 0.0),
    ]
    assert tuples(ranking.top_k_turnover(score_log_df, "prob_model1", length=2)) == [
        (day(1), 1, 1, None, "entered"),
        (day(1), 2, 2, None, "entered"),
        (day(2), 1, None, 1, "left"),
        (day(2), 2, 1, 2, "stayed"),
        (day(2), 3, 2, None, "entered"),
        (day(4), 2, 1, None, "entered"),
        (day(5), 2, None, 1, "left"),
    ]
