"""Tests for the ingest jobs using synthetic archive files, one of which is deliberately truncated."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from starwake import schemas
from starwake.operators.counts import daily_counts
from starwake.plans import ingest
from starwake.session import create_small_dataframe
from starwake.sources import bronze
from starwake.sources.lake import Lake
from starwake.sources.tables import Table
from tests.support import (
    Stopped,
    day,
    make_event_line,
    make_events_df,
    make_gold_df,
    get_physical_plan,
    inject_failure,
    tuples,
    write_hourly_archive,
)

EXPECTED_DAY_ONE_ROWS = [
    (1, day(1), "owner/early", 3, 1, 0, 0, 0),
    (2, day(1), None, 0, 0, 0, 0, 0),
]


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    write_hourly_archive(
        source_dir,
        day(1),
        2,
        [
            make_event_line(name=None),
            "{broken",
            "",
            make_event_line(name="owner/early"),
            " ",
        ],
    )
    write_hourly_archive(source_dir, day(1), 3, [])
    write_hourly_archive(
        source_dir, day(1), 5, [make_event_line(repo=666)] * 5000, cut=True
    )
    write_hourly_archive(
        source_dir,
        day(1),
        10,
        [
            make_event_line(name="owner/a-later-name", time="2020-01-01T00:00:00Z"),
            make_event_line(kind="ForkEvent"),
            make_event_line(kind="CreateEvent", repo=2, name=None),
            make_event_line(repo=None),
        ],
    )
    write_hourly_archive(
        source_dir, day(3), 23, [make_event_line(kind="PushEvent", repo=3)]
    )
    return str(source_dir)


def list_staged_files(lake):
    return [
        *Path(lake.root).glob("bronze/**/*.gz"),
        *Path(lake.root).glob("silver/**/*.parquet"),
    ]


def test_daily_counts_use_first_repo_name_by_hour_then_sequence(spark, many_partitions):
    events = [
        {"repo_name": "a/late-hour", "archive_hour": 9},
        {"repo_name": None, "archive_hour": 0, "event_type": "PushEvent"},
        {"repo_name": "z/first", "archive_hour": 1, "event_type": "PullRequestEvent"},
        {"repo_name": "a/second", "archive_hour": 1, "event_type": "IssuesEvent"},
        {
            "repo_name": "a/next-day",
            "archive_date": day(2),
            "event_type": "CreateEvent",
        },
        {"repo_id": None, "repo_name": "no/id"},
    ]
    assert tuples(daily_counts(make_events_df(spark, events).repartition(4))) == [
        (1, day(1), "z/first", 1, 0, 1, 1, 1),
        (1, day(2), "a/next-day", 0, 0, 0, 0, 0),
    ]


def test_daily_counts_partially_aggregate_before_single_shuffle(spark):
    plan = get_physical_plan(daily_counts(make_events_df(spark, [{}, {}])))
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan[plan.index("Exchange") :]
    )


def test_landing_copies_raw_bytes_and_rerun_adds_no_files(lake, source):
    ingest.land_hours(lake, source, day(1), day(1))
    write_hourly_archive(Path(source), day(1), 3, ["ü"])
    report = {
        row.archive_hour: row
        for row in ingest.land_hours(lake, source, day(1), day(1)).collect()
    }
    landed = {hour: row for hour, row in report.items() if row.status == "landed"}
    assert (len(report), sorted(landed)) == (24, [2, 3, 5, 10])
    assert report[3][2:] == ("2025-12-01-3.json.gz", "landed", report[3].bronze_path, 3)
    assert (
        report[3].bronze_path
        == "bronze/year=2025/month=12/day=01/hour=03/events.json.gz"
    )
    assert (report[5].unpacked_bytes, report[0][3:]) == (None, ("failed", None, None))
    bytes_by_path = {
        str(file.relative_to(lake.root)): file.read_bytes()
        for file in Path(lake.root).rglob("*.*")
    }
    assert bytes_by_path == {
        row.bronze_path: Path(source, row.source_name).read_bytes()
        for row in landed.values()
    }


def test_audit_reports_ok_broken_and_missing_hours(lake, source):
    lake.bronze.land(source, [day(1)])
    audit = tuples(ingest.audit_hours(lake, day(1), day(2)))
    assert len(audit) == 48
    assert [row[1:] for row in audit if row[2:] != ("missing", None, None)] == [
        (2, "ok", 4, 2),
        (3, "ok", 0, 0),
        (5, "broken", None, None),
        (10, "ok", 4, 4),
    ]


def test_silver_overwrites_processed_partitions_even_with_empty_input(
    spark, lake, source
):
    lake.bronze.land(source, [day(1), day(3)])
    ingest.bronze_to_silver(lake)
    assert tuples(lake.silver.read().groupBy("archive_date").count()) == [
        (day(1), 6),
        (day(3), 1),
    ]
    write_hourly_archive(Path(source), day(3), 23, [])
    lake.bronze.land(source, [day(3)])
    ingest.bronze_to_silver(lake, [day(3)])
    assert (lake.silver.days(), lake.silver.read([day(3)]).schema) == (
        [day(1)],
        schemas.SILVER,
    )


def test_large_file_is_repartitioned_and_preserves_line_order(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze, "_LARGEST_SHARE_BYTES", 5000)
    write_hourly_archive(
        tmp_path / "source", day(1), 0, [str(number) for number in range(3000)]
    )
    write_hourly_archive(tmp_path / "source", day(1), 1, ["a\rb", "c"])
    lines_df = lake.bronze.read_lines(
        lake.bronze.land(str(tmp_path / "source"), [day(1)])
    )
    rows = tuples(
        lines_df.withColumn("task", spark_partition_id()),
        "archive_hour",
        "line_id",
        "raw_line",
        "task",
    )
    assert [row[2] for row in rows] == [*map(str, range(3000)), "a\rb", "c"]
    assert len({row[3] for row in rows if row[0] == 0}) > 4


def test_daily_ingest_overwrites_only_yesterday_and_clears_staging(spark, lake, source):
    lake.gold.replace(make_gold_df(spark, {9: {1: 9, 2: 9}}))
    for _ in range(2):
        files = ingest.ingest_yesterday(Lake(spark, lake.root), source, as_of=day(2))
        assert tuples(lake.gold.read()) == [
            *EXPECTED_DAY_ONE_ROWS,
            (9, day(2), "owner/r9", 9, 0, 0, 0, 0),
        ]
        assert (list_staged_files(lake), lake.silver.days()) == ([], [])
    assert [file.archive_hour for file in files if file.state == "broken"] == [5]
    assert gzip.decompress(Path(source, "2025-12-01-3.json.gz").read_bytes()) == b""


def test_backfill_clears_days_without_events_and_can_write_quarantine_and_reach(
    spark, lake, source
):
    lake.gold.replace(make_gold_df(spark, {9: {2: 9, 4: 9}}))
    ingest.ingest_days(lake, source, day(1), day(3), keep_evidence=True)
    assert tuples(lake.gold.read(), "archive_date", "repo_id") == [
        (day(1), 1),
        (day(1), 2),
        (day(3), 3),
        (day(4), 9),
    ]
    assert tuples(lake.quarantine.read(), "raw_line", "reason") == [
        (" ", "not_object"),
        ("{broken", "not_object"),
    ]
    assert tuples(lake.reach.read(), "archive_date", "event_count") == [
        (day(1), 6),
        (day(3), 1),
    ]


@pytest.mark.parametrize("commit", [1, 2, 3], ids=["silver", "gold", "dropping silver"])
def test_rerun_after_failure_produces_same_gold(spark, lake, source, commit):
    with inject_failure(Table, "_commit", commit), pytest.raises(Stopped):
        ingest.ingest_yesterday(lake, source, as_of=day(2))
    assert list_staged_files(lake)
    ingest.ingest_yesterday(Lake(spark, lake.root), source, as_of=day(2))
    assert (tuples(lake.gold.read()), lake.silver.days()) == (EXPECTED_DAY_ONE_ROWS, [])
    assert not list(Path(lake.root).glob("bronze/**/*.gz"))


def test_rerun_falls_back_to_landed_files_missing_from_source(
    spark, lake, source, tmp_path
):
    lake.bronze.land(source, [day(1)])
    landed_files = list_staged_files(lake)
    (tmp_path / "emptied").mkdir()
    ingest.ingest_yesterday(
        Lake(spark, lake.root), str(tmp_path / "emptied"), as_of=day(2)
    )
    assert (tuples(lake.gold.read()), list_staged_files(lake)) == (
        EXPECTED_DAY_ONE_ROWS,
        landed_files,
    )


def test_invalid_source_path_preserves_gold_partition(lake, source):
    ingest.ingest_yesterday(lake, source, as_of=day(2))
    with pytest.raises(bronze.SourceUnreachableError, match="does not exist"):
        ingest.ingest_yesterday(lake, f"{source}-typo", as_of=day(2))
    assert tuples(lake.gold.read()) == EXPECTED_DAY_ONE_ROWS


@pytest.mark.parametrize("first_hour", ["timed out", bronze.NO_SUCH_FILE])
def test_source_outage_preserves_gold_partition(lake, source, monkeypatch, first_hour):
    ingest.ingest_yesterday(lake, source, as_of=day(2))
    monkeypatch.setattr(
        bronze,
        "copy_file",
        lambda _, target: first_hour if "hour=00" in target else "timed out",
    )
    with pytest.raises(bronze.SourceUnreachableError, match="timed out"):
        ingest.ingest_yesterday(lake, source, as_of=day(2))
    assert tuples(lake.gold.read()) == EXPECTED_DAY_ONE_ROWS


def test_staging_cleanup_preserves_preexisting_bronze_files(lake, source):
    unrelated_file = Path(lake.root, "bronze/year=2025/month=12/day=01/_note.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    ingest.ingest_days(lake, source, day(1), day(3))
    assert unrelated_file.exists() and lake.bronze.days() == [day(1)]
    assert list_staged_files(lake) == list(Path(lake.root).glob("silver/load=*")) == []


def test_quarantine_clears_partition_when_reprocessed_day_is_valid(spark, lake):
    def make_lines_df(*rows):
        return create_small_dataframe(
            spark,
            [
                (line_id, day(day_number), 0, text)
                for line_id, (day_number, text) in enumerate(rows)
            ],
            schema,
        )

    schema = schemas.ARCHIVE_LINES
    ingest.quarantine_lines(lake, make_lines_df((1, "junk"), (2, "{}")))
    ingest.quarantine_lines(lake, make_lines_df((1, make_event_line())))
    assert tuples(lake.quarantine.read(), "archive_date", "reason") == [
        (day(2), "no_type")
    ]


def test_recompute_gold_skips_days_without_silver_and_clears_days_without_repos(
    spark, lake, caplog
):
    lake.gold.replace(make_gold_df(spark, {9: {1: 9, 2: 9, 3: 9, 4: 9}}))
    silver_df = make_events_df(
        spark, [{}, {"archive_date": day(3), "repo_id": None}, {"archive_date": day(4)}]
    )
    assert ingest.recompute_gold(lake, silver_df, last=day(3)) == [day(1), day(3)]
    assert tuples(lake.gold.read(), "archive_date", "repo_id") == [
        (day(1), 1),
        (day(2), 9),
        (day(4), 9),
    ]
    assert f"no silver for {day(2)};" in caplog.text


def test_recover_gold_rebuilds_uncommitted_day_and_keeps_committed_day(spark, lake):
    lake.gold.replace(make_gold_df(spark, {9: {1: 9}}))
    events = [
        {},
        {"archive_date": day(2)},
        {"archive_date": day(2)},
        {"archive_date": day(3), "repo_id": None},
    ]
    lake.silver.replace(make_events_df(spark, events))
    with inject_failure(Table, "_commit"), pytest.raises(Stopped):
        lake.gold.replace(make_gold_df(spark, {666: {2: 666}}))
    columns = ("archive_date", "action", "repos", "stars", "silver_dropped")
    assert tuples(ingest.recover_gold(lake), *columns) == [
        (day(1), "kept", 1, 9, 1),
        (day(2), "built", 1, 2, 2),
        (day(3), "built", 0, 0, 1),
    ]
    version = lake.gold.version
    assert tuples(ingest.recover_gold(lake), *columns) == [
        (day(1), "kept", 1, 9, 0),
        (day(2), "kept", 1, 2, 0),
    ]
    assert (lake.gold.version, list_staged_files(lake)) == (version, [])


def test_expire_gold_keeps_day_on_retention_boundary(spark, lake):
    lake.gold.replace(make_gold_df(spark, {1: {2: 1, 10: 1, 11: 1, 18: 1}, 2: {10: 1}}))
    assert tuples(ingest.expire_gold_with_report(lake, as_of=day(19))) == [
        (day(2), True, 1, 0),
        (day(10), True, 2, 0),
        (day(11), False, 1, 1),
        (day(18), False, 1, 1),
    ]
    assert ingest.expire_gold(lake, as_of=day(19)) == []
    assert ingest.expire_gold(lake, as_of=day(19), keep_days=1) == [day(11)]


def test_failed_backfill_keeps_committed_batches_and_can_resume(spark, lake, source):
    with inject_failure(Table, "_commit", 5), pytest.raises(Stopped):
        ingest.ingest_days(lake, source, day(1), day(3), days_per_commit=2)
    assert (tuples(lake.gold.read()), lake.bronze.days(), lake.silver.days()) == (
        EXPECTED_DAY_ONE_ROWS,
        [day(3)],
        [day(3)],
    )
    for resume, fetched_days in ((True, 1), (False, 3)):
        files = ingest.ingest_days(
            Lake(spark, lake.root),
            source,
            day(1),
            day(3),
            days_per_commit=2,
            resume=resume,
        )
        assert len(files) == 24 * fetched_days
        assert tuples(lake.gold.read()) == [
            *EXPECTED_DAY_ONE_ROWS,
            (3, day(3), "owner/name", 0, 0, 1, 0, 0),
        ]


def test_later_run_reports_all_orphaned_files_it_cannot_delete(
    spark, lake, source, caplog
):
    lake.gold.replace(make_gold_df(spark, {9: {-20: 9, 2: 9}}))
    with inject_failure(Table, "_commit", 2), pytest.raises(Stopped):
        ingest.ingest_yesterday(lake, source, as_of=day(2))
    reopened_lake = Lake(spark, lake.root)
    ingest.recover_gold(reopened_lake)
    assert ingest.expire_gold(reopened_lake, as_of=day(3)) == [day(-20)]
    stored_files = {
        f"file:{file}"
        for pattern in ("*.parquet", "*.gz")
        for file in Path(lake.root).rglob(pattern)
    }
    orphaned_files = {
        file
        for file in stored_files
        if file.startswith(tuple(reopened_lake.retired_folders()))
    }
    assert stored_files - orphaned_files == {
        file.replace("file://", "file:")
        for file in reopened_lake.gold.read().inputFiles()
    }
    assert all(folder in caplog.text for folder in reopened_lake.retired_folders())
