"""Check the expected properties of queries that use sampling, approximation or model training."""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from starwake.ml.classifiers import train_boosted_weighted
from starwake.ml.registry import Registry
from starwake.queries import evaluation, events, preparation, scoring, training
from starwake.rules import FEATURES, ROW_KEY
from starwake.sources.dataset import read_table
from tests.support import get_data_dir, roc_auc, make_training_df, run_sql, tuples

KEY_COLUMNS = list(ROW_KEY)


@pytest.fixture
def run(spark):
    return lambda query: query(spark, get_data_dir("sf0.01")).toPandas()


def table(name):
    return pd.read_parquet(f"{get_data_dir('sf0.01')}/{name}.parquet")


def join_with_training_rows(result):
    rows = result.merge(table("training_rows"), validate="one_to_one")
    assert len(rows) == len(result) == len(table("training_rows"))
    return rows


def test_downsample_negatives(run):
    rows = join_with_training_rows(run(preparation.downsample_negatives))
    assert rows[rows.viral == 1].kept.all() and rows[
        rows.viral == 0
    ].kept.sum() == round((rows.viral == 0).sum() / 50)


def test_shuffle_rows(run):
    rows = join_with_training_rows(run(preparation.shuffle_rows)).sort_values(
        KEY_COLUMNS
    )
    assert sorted(rows.position) == list(range(1, len(rows) + 1))
    assert abs(np.corrcoef(rows.position, range(len(rows)))[0, 1]) < 0.05


@pytest.mark.parametrize(
    "query", [preparation.train_test_split, preparation.stratified_split]
)
def test_splits(run, query):
    rows = join_with_training_rows(run(query))
    test_rows = rows[rows.split == "test"]
    assert set(rows.split) == {"train", "test"} and len(test_rows) == math.ceil(
        len(rows) / 5
    )
    if query is preparation.stratified_split:
        assert (
            abs(test_rows.trending.sum() - len(test_rows) * rows.trending.mean()) <= 0.5
        )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [
        (training.train_viral_mlp, "viral", 0.7),
        (training.train_trending_mlp, "trending", 0.85),
        (training.train_trending_boosted, "trending", 0.99),
    ],
)
def test_saved_models_score_every_row(run, monkeypatch, query, label, threshold):
    # A small ensemble is enough here; the training job tests fit the full ensemble.
    monkeypatch.setattr(
        "starwake.plans.training.train_boosted_weighted",
        partial(train_boosted_weighted, trees=5),
    )
    rows = join_with_training_rows(run(query))
    sample = rows[rows.split != "unused"]
    holdout = rows[rows.split != "train"]
    assert len(sample) == rows[label].sum() + round((rows[label] == 0).sum() / 50)
    assert (rows[f"{label}_pred"] == (rows[f"{label}_prob"] >= threshold)).all()
    assert (
        roc_auc(holdout[label], holdout[f"{label}_prob"])
        > roc_auc(holdout[label], holdout.stars) - 0.2
    )


def test_retrain_viral(run):
    rows = run(training.retrain_viral)
    test_rows = rows[rows.split == "test"]
    y_pred = test_rows.viral_prob > 0.5
    assert not rows.duplicated(KEY_COLUMNS).any() and len(test_rows) == math.ceil(
        (rows.split != "unused").sum() / 5
    )
    assert set(rows.test_f1) == {
        2
        * (y_pred & (test_rows.viral == 1)).sum()
        / (y_pred.sum() + test_rows.viral.sum())
    }


def test_retrain_if_better(run):
    rows = run(training.retrain_if_better).set_index("model")
    assert (
        set(rows.tp + rows.fp + rows.fn + rows.tn) == set(rows.test_rows)
        and rows.in_service.sum() == 1
    )
    assert rows.in_service["candidate"] == (rows.f1["candidate"] > rows.f1["current"])


def test_walk_forward_retrain(run):
    rows = run(training.walk_forward_retrain)
    dates = pd.to_datetime(table("training_rows").archive_date)
    assert (
        len(rows) == ((dates - dates.min()).dt.days >= 7).sum()
        and rows.viral_prob.between(0, 1).all()
    )
    assert (
        rows.fold == (pd.to_datetime(rows.archive_date) - dates.min()).dt.days // 7
    ).all()


def test_logistic_coefficients(run):
    terms = run(training.logistic_coefficients).set_index("term")
    rows = table("training_rows")
    x = rows[list(FEATURES)]
    coefs = terms.coefficient[list(FEATURES)]
    logits = (x - x.mean()) / x.std(ddof=0) @ coefs + terms.coefficient["intercept"]
    weights = len(rows) / (2 * rows.viral.map(rows.viral.value_counts()))
    objective = (
        weights @ (np.logaddexp(0, logits) - rows.viral * logits) + coefs @ coefs / 2
    )
    assert (
        terms.objective.tolist() == pytest.approx([objective] * 11)
        and objective < len(rows) * math.log(2) / 2
    )


def test_calibrate_scores(run):
    score_log = table("scored_rows").drop_duplicates()
    for model, curve in (
        run(evaluation.calibrate_scores).sort_values("score").groupby("model")
    ):
        assert curve.score.tolist() == sorted(
            set(score_log[f"prob_{model}"])
        ) and curve.row_count.sum() == len(score_log)
        assert curve.calibrated.is_monotonic_increasing
        assert curve.calibrated @ curve.row_count == pytest.approx(
            score_log.viral.sum()
        )


def test_approx_busy_repos(run):
    for kind, top_ids in (
        run(events.approx_busy_repos).sort_values("rank").groupby("kind")
    ):
        sql = f"SELECT {kind}_id AS id, count(*) AS n FROM repo_events WHERE id NOTNULL GROUP BY id ORDER BY -n, id"
        exact = run_sql(get_data_dir("sf0.01"), sql).to_pandas()
        assert (
            top_ids[["entity_id", "event_estimate"]].values.tolist()
            == exact.head(20).values.tolist()
        )
        assert set(top_ids.total_events) == {exact.n.sum()}


def test_approx_weekly_stargazers(run):
    sql = """
    WITH stars AS (FROM repo_events WHERE event_type = 'WatchEvent')
    SELECT d.repo_id, d.archive_date, count(*) AS stars_7d, count(DISTINCT actor_id) AS actors
    FROM (SELECT DISTINCT repo_id, archive_date FROM stars) d
    JOIN stars s ON s.repo_id = d.repo_id AND d.archive_date - s.archive_date BETWEEN 0 AND 6 GROUP BY ALL
    """
    estimates = run(events.approx_weekly_stargazers)
    exact = run_sql(get_data_dir("sf0.01"), sql).to_pandas()
    rows = estimates.merge(exact)
    assert len(rows) == len(estimates) == len(exact)
    assert (
        (rows.stargazers_7d - rows.actors).abs() <= np.maximum(0.05 * rows.actors, 1)
    ).all()


def test_rank_labelled_rows(run):
    rows = join_with_training_rows(run(scoring.rank_labelled_rows))
    rows = rows.sort_values(["viral_prob", *KEY_COLUMNS], ascending=[False, True, True])
    assert (
        rows["rank"].tolist() == list(range(1, len(rows) + 1))
        and (rows.viral_pred == (rows.viral_prob > 0.5)).all()
    )
    assert len(
        rows.merge(run(scoring.score_training_rows), on=[*KEY_COLUMNS, "viral_prob"])
    ) == len(rows)


def test_explain_viral_scores(spark, run):
    rows = run(scoring.explain_viral_scores)
    inputs = table("prediction_rows").set_index("repo_id")[list(FEATURES)]
    network = Registry(
        read_table(spark, get_data_dir("sf0.01"), "saved_models")
    ).load_latest("viral")

    def predict(matrix):
        return np.array(
            tuples(
                network.score(make_training_df(spark, np.array(matrix)), "p"),
                "repo_id",
                "p",
            )
        )[:, 1]

    assert sorted(rows.repo_id) == sorted(
        inputs.index[predict(inputs) >= 0.7].repeat(10)
    )
    repo_rows = rows[rows.repo_id == rows.repo_id[rows.viral_prob.idxmin()]]
    subsets = [
        frozenset(subset)
        for size in range(11)
        for subset in combinations(FEATURES, size)
    ]
    values = inputs.loc[repo_rows.repo_id.iloc[0]].to_dict()
    means = inputs.mean().to_dict()
    probs = dict(
        zip(
            subsets,
            predict(
                [
                    [(values if name in s else means)[name] for name in FEATURES]
                    for s in subsets
                ]
            ),
        )
    )
    for term in repo_rows.itertuples():
        subsets_without = [s for s in subsets if term.feature not in s]
        shapley = sum(
            (probs[s | {term.feature}] - probs[s]) / (10 * math.comb(9, len(s)))
            for s in subsets_without
        )
        expected = (
            values[term.feature],
            shapley,
            probs[subsets[0]],
            probs[subsets[-1]],
        )
        assert (
            term.feature_value,
            term.contribution,
            term.base_prob,
            term.viral_prob,
        ) == pytest.approx(expected)
