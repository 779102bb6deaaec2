import pytest

from starwake.days import NotEnoughData
from starwake.ml.registry import Registry, save_network
from starwake.operators.features import compute_features
from starwake.plans import scoring
from starwake.queries.scoring import model_lift, score_training_rows
from starwake.sources.dataset import read_table
from starwake.sources.tables import Snapshot
from tests.support import (
    Stopped,
    make_constant_network,
    get_data_dir,
    day,
    make_event_line,
    make_gold_df,
    make_random_network,
    roc_auc,
    inject_failure,
    tuples,
    write_hourly_archive,
)


def test_predictions_are_stored_in_descending_probability_order(
    spark, lake, many_partitions
):
    lake.gold.replace(
        make_gold_df(spark, {repo: {1: 1, 2: repo % 40, 3: 0} for repo in range(300)})
    )
    save_network(lake.networks, make_random_network(0), "viral")
    counts = scoring.predict_yesterday(lake, as_of=day(3))
    files = sorted(lake.predictions.read().inputFiles())
    stored_rows = [row for file in files for row in spark.read.parquet(file).collect()]
    assert len(files) > 1 and stored_rows == sorted(
        stored_rows, key=lambda row: (-row.viral_prob, row.repo_id)
    )
    assert counts == {
        "scored": 300,
        "flagged": sum(row.viral_prob >= 0.7 for row in stored_rows),
    }
    assert {row.archive_date for row in stored_rows} == {day(2)}


def test_hot_flag_uses_both_scores_and_ignores_trending_pred(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {1: 1, 2: 1}}))
    save_network(lake.networks, make_constant_network(0.1), "viral")
    save_network(
        lake.networks, make_constant_network(0.8), "viral_20251101", "trending"
    )
    scoring.predict_yesterday(lake, as_of=day(3), trending=True)
    columns = (
        "viral_pred",
        "trending_pred",
        "hot",
        "total_repos_analyzed",
        "github_url",
    )
    assert tuples(lake.predictions.read(), *columns) == [
        (1, 0, 1, 1, "https://github.com/owner/r1")
    ]


def test_daily_job_preserves_previous_snapshot_on_failure(spark, lake, tmp_path):
    source = tmp_path / "source"
    lake.gold.replace(make_gold_df(spark, {1: {1: 3}}))
    save_network(lake.networks, make_constant_network(0.9), "viral")
    write_hourly_archive(source, day(2), 0, [make_event_line()] * 8)
    write_hourly_archive(source, day(3), 0, [make_event_line(repo=2)])

    def read_predictions():
        return tuples(
            lake.predictions.read(), "repo_id", "archive_date", "star_velocity"
        )

    scoring.run_daily(lake, str(source), as_of=day(3))
    with inject_failure(Snapshot, "_commit"), pytest.raises(Stopped):
        scoring.run_daily(lake, str(source), as_of=day(4))
    with pytest.raises(NotEnoughData):
        scoring.run_daily(lake, str(source), as_of=day(5))
    assert read_predictions() == [(1, day(2), 2.0)]
    scoring.run_daily(lake, str(source), as_of=day(4))
    assert read_predictions() == [(2, day(3), 1.0)]


def test_backtest_switches_model_version_on_its_save_date(spark, lake):
    save_network(lake.networks, make_constant_network(0.1), "viral", "viral_20260101")
    save_network(lake.networks, make_constant_network(0.9), "viral_20251209")
    registry = Registry(lake.networks.read())
    gold_df = make_gold_df(spark, {1: dict.fromkeys(range(1, 12), 10)})
    assert tuples(
        scoring.backtest(gold_df, registry), "archive_date", "model_name", "tp", "fn"
    ) == [
        (day(8), "viral", 0, 1),
        (day(9), "viral_20251209", 1, 0),
    ]
    assert scoring.backtest(gold_df.limit(3), registry).count() == 0


def test_model_lift_reports_roc_auc_for_model_and_baselines(spark):
    data_dir = get_data_dir("sf0.01")
    rows = (
        score_training_rows(spark, data_dir)
        .toPandas()
        .merge(read_table(spark, data_dir, "training_rows").toPandas())
    )
    columns = {rows.model_name[0]: "viral_prob"} | {
        name: name for name in ("stars", "avg_stars_7d", "star_velocity")
    }
    expected = {
        name: roc_auc(rows.viral, rows[column]) for name, column in columns.items()
    }
    assert dict(
        tuples(model_lift(spark, data_dir), "model", "roc_auc")
    ) == pytest.approx(expected, rel=1e-12)


def test_single_model_version_has_no_disagreements(spark, lake):
    save_network(lake.networks, make_constant_network(0.9), "viral")
    registry = Registry(lake.networks.read())
    df = compute_features(make_gold_df(spark, {1: {1: 1}}), [day(1)])
    assert (
        scoring.version_disagreements(
            df, registry, "viral", registry.latest("viral")
        ).count()
        == 0
    )
    assert tuples(scoring.summarise_versions(df.limit(0), registry)) == [
        ("viral", 0, 0, None, 0)
    ]
