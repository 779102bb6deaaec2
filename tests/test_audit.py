import random
from datetime import UTC, datetime
from itertools import groupby

import pytest

from starwake import schemas
from starwake.operators import joins
from starwake.operators.audit import (
    calendar_report,
    event_quality_report,
    get_source_events,
    reconcile,
    viral_label_support,
)
from starwake.operators.runs import name_runs, viral_runs
from tests.support import day, make_events_df, frame, make_gold_df, tuples


def test_source_events_default_to_most_active_repo_on_latest_day(spark):
    latest_rows = [
        {"archive_date": day(2), "repo_id": repo_id}
        for repo_id in (None, None, None, 8, 8, 5, 5)
    ]
    events_df = make_events_df(spark, [{}, *latest_rows])
    assert tuples(get_source_events(events_df), "event_seq") == [(6,), (7,)]
    assert tuples(get_source_events(events_df, day(1), 1), "event_seq") == [(0,)]
    assert (
        get_source_events(make_events_df(spark, latest_rows[:3])).count()
        == get_source_events(make_events_df(spark, [])).count()
        == 0
    )


def test_quality_report_counts_cross_day_duplicates_and_late_events_in_utc(spark):
    midnight = datetime(2025, 12, 2, tzinfo=UTC)
    events = [
        {"archive_date": day(3), "created_at": midnight},
        {"created_at": midnight},
        {"archive_date": day(2), "created_at": midnight, "repo_name": "a/b"},
        {"repo_id": None, "actor_id": None},
        {"repo_id": None, "actor_id": None},
    ]
    assert tuples(event_quality_report(make_events_df(spark, events))) == [
        (day(1), 3, 2, 3, 2, 2, 0, 1, 1),
        (day(2), 1, 0, 0, 0, 0, 0, 0, 0),
        (day(3), 1, 0, 1, 0, 0, 1, 0, 1),
    ]


def test_viral_label_is_unsupported_when_stars_come_from_one_actor(spark):
    star_events = [
        {"repo_id": 1, "actor_id": 5},
        {"repo_id": 2, "actor_id": None},
        {"repo_id": 3, "actor_id": None},
    ]
    events = [{"repo_id": 1}, {"repo_id": 2}] + [
        event | {"archive_date": day(3)} for event in star_events * 20
    ]
    support_df = viral_label_support(make_events_df(spark, events))
    assert tuples(support_df) == [(1, day(1), 20, 1, False), (2, day(1), 20, 20, True)]


def test_calendar_report_includes_missing_days(spark):
    assert tuples(
        calendar_report(make_gold_df(spark, {1: {1: 0, 3: 0}, 2: {3: 0}}))
    ) == [
        (day(1), 1, "year=2025/month=12/day=01", 1, 0, 1, False),
        (day(2), 0, "year=2025/month=12/day=02", None, 1, 1, False),
        (day(3), 2, "year=2025/month=12/day=03", 2, 1, 0, False),
    ]
    assert calendar_report(make_gold_df(spark, {})).count() == 0


def test_reconcile_reports_each_mismatch_type_on_overlapping_days(spark):
    gold_rows = [
        {"repo_id": 1, "stars": 1},
        {"repo_id": 2, "stars": 1},
        {"repo_id": 3},
        {"archive_date": day(9)},
    ]
    silver_rows = [
        {},
        {"repo_id": 2, "repo_name": "a/b"},
        {"repo_id": 4},
        {"archive_date": day(2)},
    ]
    mismatches_df = reconcile(
        frame(spark, schemas.GOLD, gold_rows, archive_date=day(1)),
        make_events_df(spark, silver_rows),
    )
    assert tuples(
        mismatches_df, "repo_id", "kind", "gold_name", "silver_name", "stars_diff"
    ) == [
        (2, "different", None, "a/b", 0),
        (3, "only_gold", None, None, 0),
        (4, "only_silver", None, None, 1),
    ]


@pytest.mark.parametrize("limit", [0, 1000], ids=["salted", "broadcast"])
def test_name_runs_match_python_reference(spark, many_partitions, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    rng = random.Random(3)
    events = [
        {
            "repo_id": rng.choice([1, 1, None, rng.randrange(2, 30)]),
            "repo_name": rng.choices(["a/b", "A/b", "a/b ", None], [30, 2, 1, 2])[0],
            "archive_date": day(rng.choice([1, 2, 5])),
            "archive_hour": rng.randrange(3),
            "event_seq": seq,
        }
        for seq in rng.sample(range(-(2**40), 2**40), 1500)
    ]
    named_events = sorted(
        (
            event["repo_id"],
            event["archive_date"],
            event["archive_hour"],
            event["event_seq"],
            event["repo_name"],
        )
        for event in events
        if event["repo_id"] and event["repo_name"]
    )
    expected = []
    for repo_id, repo_events in groupby(named_events, key=lambda event: event[0]):
        runs = [
            (name, list(run))
            for name, run in groupby(repo_events, key=lambda event: event[-1])
        ]
        for run_number, (name, run) in enumerate(runs, 1):
            expected.append(
                (
                    repo_id,
                    run_number,
                    name,
                    run[0][1],
                    run[-1][1],
                    len(run),
                    run_number == len(runs),
                )
            )
    assert tuples(name_runs(make_events_df(spark, events))) == expected


def test_missing_or_non_viral_day_ends_viral_run(spark):
    viral_by_day = {1: 1, 2: 1, 4: 1, 5: 0, 6: 1}
    rows = [
        {
            "archive_date": day(n),
            "viral": viral,
            "stars": n,
            "star_velocity": 1 / n,
            "trending": n % 2,
        }
        for n, viral in viral_by_day.items()
    ]
    assert tuples(viral_runs(frame(spark, schemas.TRAINING_ROWS, rows))) == [
        (0, day(1), day(2), 2, 3, 1.0, 1),
        (0, day(4), day(4), 1, 4, 1 / 4, 0),
        (0, day(6), day(6), 1, 6, 1 / 6, 0),
    ]
