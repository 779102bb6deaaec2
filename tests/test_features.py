import pytest
from pyspark.sql.functions import col, lit

from starwake import schemas
from starwake.days import Calendar, NotEnoughData
from starwake.operators.features import (
    compute_entity_trends,
    top_repos_by_star_velocity,
    compute_features,
    label_features,
    compute_labelled_features,
)
from starwake.plans.features import (
    build_features,
    build_training,
    features_between,
    refresh_days,
)
from starwake.rules import LabelRule
from starwake.session import create_small_dataframe
from starwake.sources.dataset import read_table
from tests.support import (
    get_data_dir,
    day,
    make_events_df,
    frame,
    make_gold_df,
    get_physical_plan,
    tuples,
)

STARS = {
    1: {0: 100, 1: 2, 7: 4, 8: 8, 9: 12, 10: 8, 11: 99},
    2: {8: 5, 10: 5},
    3: {7: 10, 8: 0, 9: 29},
    4: {6: 0, 7: 6, 8: 1, 9: 9},
    5: {8: 1, 9: 4, 11: 50},
    6: {7: 7, 9: 30},
}


def test_window_frames_span_calendar_days_and_thresholds_are_inclusive(spark):
    labelled_df = compute_labelled_features(make_gold_df(spark, STARS), [day(8)])
    assert tuples(
        labelled_df, "repo_id", "avg_stars_7d", "star_velocity", "viral", "trending"
    ) == [
        (1, 3.0, 2.0, 1, 1),
        (2, 0.0, 5.0, 0, 1),
        (3, 10.0, 0.0, 1, 0),
        (4, 3.0, 0.25, 0, 1),
        (5, 0.0, 1.0, 0, 0),
    ]


def test_label_rule_is_configurable(spark):
    labelled_df = compute_labelled_features(
        make_gold_df(spark, STARS),
        [day(8)],
        LabelRule(horizon_days=3, viral_minimum=54),
    )
    assert tuples(labelled_df.filter("viral = 1"), "repo_id") == [(1,), (5,)]


def test_computes_all_features_with_null_repo_name(spark):
    rows = [
        {"archive_date": day(1), "forks": 1, "pushes": 4},
        {"archive_date": day(2)},
        {
            "archive_date": day(3),
            "stars": 8,
            "forks": 3,
            "pushes": 1,
            "prs": 2,
            "issues": 3,
        },
    ]
    features_df = compute_features(frame(spark, schemas.GOLD, rows), [day(3)])
    assert tuples(features_df) == [
        (0, day(3), None, 8, 3, 1, 2, 3, 0.0, 0.5, 2.0, 8.0, 1 / 3, 6)
    ]


def test_single_day_features_match_same_day_in_full_range(spark):
    gold_df = read_table(spark, get_data_dir("sf0.001"), "repo_days")
    single_day_rows = tuples(features_between(gold_df, day(15), day(15)))
    assert single_day_rows and single_day_rows == tuples(
        features_between(gold_df).filter(col("archive_date") == day(15))
    )


@pytest.mark.parametrize(
    ("number", "problem"), [(5, "no rows for"), (20, "in the 7 days before")]
)
def test_single_day_features_require_data_and_history(spark, number, problem):
    with pytest.raises(NotEnoughData, match=problem):
        features_between(
            make_gold_df(spark, {1: {4: 1, 12: 1, 20: 1}}), day(number), day(number)
        )


@pytest.mark.parametrize(
    ("present", "eligible"),
    [
        (range(1, 11), [8]),
        (range(1, 10), []),
        ([1], []),
        ([*range(1, 8), 20, 21, 22, 23], [21]),
    ],
)
def test_eligible_days_are_selected_by_position_and_require_history(present, eligible):
    assert Calendar(map(day, present)).eligible() == list(map(day, eligible))


def test_build_features_overwrites_table(spark, lake):
    gold_df = make_gold_df(spark, STARS)
    build_features(lake, gold_df)
    assert (
        build_features(lake, gold_df, day(3), day(7))
        == lake.features.days()
        == [day(6), day(7)]
    )


def test_stored_and_recomputed_features_get_same_labels(spark, lake):
    gold_df = read_table(spark, get_data_dir("sf0.001"), "repo_days")
    counts = build_training(lake, gold_df)
    expected_rows = tuples(lake.training.read())
    build_features(lake, gold_df)
    assert build_training(lake, gold_df, lake.features.read()) == counts
    assert tuples(lake.training.read()) == expected_rows
    viral_count, trending_count = (
        sum(row[index] for row in expected_rows) for index in (-2, -1)
    )
    assert counts == {
        "rows": len(expected_rows),
        "viral": viral_count,
        "trending": trending_count,
    }


def test_labelling_uses_stored_baseline_without_recomputing(spark):
    gold_df = make_gold_df(spark, {1: {8: 0, 9: 6}})
    stored_features_df = compute_features(gold_df, [day(8)]).withColumn(
        "avg_stars_7d", lit(2.5)
    )
    assert tuples(
        label_features(stored_features_df, gold_df), "avg_stars_7d", "trending"
    ) == [(2.5, 0)]


def test_refresh_merges_changes_and_rewrites_only_affected_partitions(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {3: 1, 4: 1, 11: 1, 12: 1}, 2: {4: 1}}))
    build_features(lake, lake.gold.read())
    unaffected_files = lake.features.read([day(12)]).inputFiles()
    replaced_days = lake.gold.replace(make_gold_df(spark, {1: {4: 5}, 3: {2: 1}}))

    assert tuples(
        refresh_days(lake, replaced_days),
        "repo_id",
        "archive_date",
        "change",
        "stars",
        "avg_stars_7d",
    ) == [
        (1, day(3), "insert", 1, 0.0),
        (1, day(4), "update", 5, 1.0),
        (1, day(11), "update", 1, 5.0),
        (2, day(4), "delete", None, None),
    ]
    assert tuples(lake.features.read()) == tuples(features_between(lake.gold.read()))
    assert lake.features.read([day(12)]).inputFiles() == unaffected_files
    version = lake.features.version
    assert (refresh_days(lake, replaced_days).count(), lake.features.version) == (
        0,
        version,
    )


def test_top_repos_break_ties_by_id_and_require_history_with_non_null_repo_id(spark):
    events = [{"repo_id": None}] + [{"repo_id": 1, "archive_date": day(2)}] * 3
    events += [{"repo_id": repo_id, "archive_date": day(3)} for repo_id in (1, 1, 9, 5)]
    top_repos_df = top_repos_by_star_velocity(make_events_df(spark, events), length=2)
    assert tuples(top_repos_df, "archive_date", "rank", "repo_id") == [
        (day(3), 1, 5),
        (day(3), 2, 9),
    ]


def test_entity_trends_support_custom_entity_event_type_and_windows(spark):
    valid_rows = (
        [("x", day(1), "sale")] * 2
        + [("x", day(3), None)]
        + [("x", day(6), "sale")] * 5
    )
    null_key_rows = [(None, day(1), "sale"), ("x", None, "sale")]
    events_df = create_small_dataframe(
        spark, valid_rows + null_key_rows, "shop string, d date, event_type string"
    )
    assert tuples(
        compute_entity_trends(
            events_df,
            "shop",
            "d",
            "sale",
            lookback_days=1,
            rule=LabelRule(horizon_days=3),
        )
    ) == [
        ("x", day(1), 2, 0.0, 2.0, 0, 0),
        ("x", day(3), 0, 0.0, 0.0, 5, 1),
        ("x", day(6), 5, 0.0, 5.0, 0, 0),
    ]


def test_labelled_features_use_one_shuffle_and_scan_only_required_dates(spark):
    plan = get_physical_plan(
        compute_labelled_features(
            read_table(spark, get_data_dir("sf0.001"), "repo_days"), [day(10), day(11)]
        )
    )
    assert [
        plan.count(node) for node in ("Exchange", "Sort [", "Window [", "Python")
    ] == [1, 1, 1, 0]
    scan_filter = next(
        node for node in reversed(plan.splitlines()) if "Filter (" in node
    )
    assert f">= {day(3)}" in scan_filter and f"<= {day(13)}" in scan_filter
