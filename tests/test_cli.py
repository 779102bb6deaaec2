"""End-to-end tests that run CLI commands in typical workflow order against synthetic archive files."""

import logging

import pytest

from starwake.cli import main
from starwake.session import scratch_table, shared_folder
from starwake.sources.files import Location
from tests.support import (
    get_data_dir,
    day,
    make_event_line,
    make_gold_df,
    tuples,
    write_hourly_archive,
)


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(command: str, status: int = 0) -> str:
        assert main(["--lake", lake.root, *command.split()]) == status
        return capsys.readouterr().out

    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    yield run_command
    logging.getLogger("starwake").setLevel(logging.NOTSET)
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


@pytest.fixture
def source(tmp_path):
    write_hourly_archive(
        tmp_path / "source",
        day(32),
        7,
        [make_event_line(repo=5, name="owner/rocket")] * 300 + [make_event_line()],
    )
    return tmp_path / "source"


def test_end_to_end_import_training_and_ranking(spark, run, lake, source):
    shared_dir = Location(spark, shared_folder(spark))
    existing_scratch_df = scratch_table(spark.range(1))
    initial_scratch_paths = set(shared_dir.find("*"))
    run(f"import repo_days --input {get_data_dir('sf0.001')}")
    run("features")
    run("label --stored-features")
    assert "viral_pct" in run("profile")
    assert "accuracy" in run("train trending")
    run("retrain --as-of 2026-01-01")
    assert lake.gold.days()[0] == day(24) and "archive_date=2025-12-01" in run(
        "retired"
    )
    assert "viral_20260101" in run("compare viral viral_20260101")

    run(f"daily --as-of 2026-01-02 --source {source} --trending")
    assert "owner/rocket" in run("show --sort-by stars")
    assert "github.com/owner/rocket" in run("show --cards")
    assert "owner/rocket" not in run("show --stars 0 50")
    assert "|2 " in run("show --view counts")
    assert "|2026-01-01  |insert|2 " in run("refresh 2026-01-01 2026-01-01")
    assert "star_velocity" in run("explain") and "viral_pred" in run("rank-labelled")
    assert (
        set(shared_dir.find("*")) <= initial_scratch_paths
        and existing_scratch_df.count() == 1
    )


def test_long_report_is_printed_or_saved_without_truncation(spark, run, tmp_path):
    assert run("audit-hours 2026-01-01 2026-01-30").count("missing") == 720
    assert (
        run(f"--save-report {tmp_path}/report audit-hours 2026-01-01 2026-01-30") == ""
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 720


def test_ingestion_stages_run_as_separate_commands(run, lake, source):
    assert "landed" in run(f"land 2026-01-01 2026-01-01 --source {source}")
    assert "|301 " in run("audit-hours 2026-01-01 2026-01-01")
    run("silver 2026-01-01 2026-01-01")
    assert run("events 1").count("WatchEvent") == 1
    assert "built" in run("resume")
    assert tuples(lake.gold.read(), "repo_id", "stars") == [(1, 1), (5, 300)]
    assert "year=2026/month=01/day=01" in run("calendar")
    assert "true" in run("expire --as-of 2026-02-01")


def test_backfill_can_retain_inputs_for_reach_report(run, source):
    run(f"backfill 2026-01-01 2026-01-02 --source {source} --keep-evidence")
    assert "|2026-01-01  |301        |2    |1 " in run("reach")
    with pytest.raises(SystemExit):
        run(f"backfill 2026-01-02 2026-01-01 --source {source}")


def test_imports_gold_from_date_partitioned_directories(spark, run, lake, tmp_path):
    gold_df = make_gold_df(spark, {1: {3: 7}})
    gold_df.drop("archive_date").write.parquet(
        f"{tmp_path}/counts/year=2025/month=12/day=03"
    )
    run(f"import-gold --input {tmp_path}/counts")
    assert tuples(lake.gold.read()) == tuples(gold_df)


def test_stream_processes_delivered_gold_partitions_exactly_once(
    spark, run, lake, tmp_path
):
    lake.gold.replace(make_gold_df(spark, {1: {1: 4, 2: 10}}))
    for day_number in (1, 2, 2):
        run(f"deliver {day(day_number)} {day(day_number)} --output {tmp_path}/inbox")
        run(f"stream features --input {tmp_path}/inbox/from-*")
    assert tuples(lake.features.read(), "archive_date", "star_velocity") == [
        (day(1), 4.0),
        (day(2), 2.0),
    ]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("predict", "no viral model"),
        ("retrain", "needs 10 days"),
        ("show", "nothing has been"),
        ("compare x", "as x"),
    ],
)
def test_missing_input_logs_message_and_exits_nonzero(run, caplog, line, message):
    run(line, status=1)
    assert message in caplog.text
