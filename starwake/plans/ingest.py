"""Ingest hourly archive files into gold, and maintain the gold table.

Every step atomically overwrites whole daily partitions, so an interrupted job is safe to rerun.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from starwake.days import day_range, collect_distinct_days, count_rows_per_day, add_days
from starwake.functions.dates import between_days
from starwake.operators.counts import daily_counts
from starwake.operators.events import faulty_lines, kept_events, line_counts
from starwake.operators.sketches import build_daily_reach_sketches
from starwake.rules import COUNT_COLUMNS, RETENTION_DAYS
from starwake.session import create_small_dataframe
from starwake.sources.bronze import HourFile
from starwake.sources.lake import Lake
from starwake.sources.tables import Batch

log = logging.getLogger(__name__)

DAYS_PER_COMMIT = 14


def land_hours(lake: Lake, source: str, first: date, last: date) -> DataFrame:
    """Copy hourly files from ``source`` to bronze, and report each hour's status as 'landed' or 'failed'."""
    is_landed = col("failure").isNull()
    return lake.bronze.report(lake.bronze.land(source, day_range(first, last))).select(
        "archive_date",
        "archive_hour",
        "source_name",
        when(is_landed, "landed").otherwise("failed").alias("status"),
        *(
            when(is_landed, col(name)).alias(name)
            for name in ("bronze_path", "unpacked_bytes")
        ),
    )


def audit_hours(lake: Lake, first: date, last: date) -> DataFrame:
    """Report each hourly bronze file as 'missing', 'broken' or 'ok', with line and retained event counts if 'ok'."""
    files = lake.bronze.check(day_range(first, last))
    counts = line_counts(lake.bronze.read_lines(files))
    is_readable = col("state") == "ok"
    return (
        lake.bronze.report(files)
        .join(counts, ["archive_date", "archive_hour"], "left")
        .select(
            "archive_date",
            "archive_hour",
            col("state").alias("status"),
            *(
                when(is_readable, zeroifnull(name)).alias(name)
                for name in ("line_count", "kept_events")
            ),
        )
    )


def _write_silver(lake: Lake, files: Sequence[HourFile]) -> None:
    skipped_files = [file for file in files if file.state != "ok"]
    for file in skipped_files:
        log.info(
            "skipping %s: %s",
            file.source_name,
            file.failure or f"its bronze file is {file.state}",
        )
    if skipped_files:
        log.warning(
            "%d of %d hours are missing or broken and were skipped",
            len(skipped_files),
            len(files),
        )
    events = kept_events(lake.bronze.read_lines(files))
    lake.silver.replace(events, {file.archive_date for file in files}, regroup=False)


def bronze_to_silver(lake: Lake, days: Sequence[date] | None = None) -> list[HourFile]:
    """Overwrite silver partitions for ``days`` (all bronze days by default), and return each hourly file's status."""
    files = lake.bronze.check(lake.bronze.days() if days is None else days)
    _write_silver(lake, files)
    return files


def _ingest_batch(
    lake: Lake,
    source: str,
    days: Sequence[date],
    keep_evidence: bool,
    batch_marker: Batch | None,
) -> list[HourFile]:
    files = lake.bronze.land(source, days)
    _write_silver(lake, files)
    if keep_evidence:
        lake.quarantine.replace(faulty_lines(lake.bronze.read_lines(files)), days)
        lake.reach.replace(build_daily_reach_sketches(lake.silver.read(days)), days)
    written = lake.gold.replace(
        daily_counts(lake.silver.read(days)),
        days,
        batch=batch_marker,
        regroup=len(days) > 1,
    )
    log.info(
        "gold has rows for %d of the %d days from %s to %s",
        len(written),
        len(days),
        days[0],
        days[-1],
    )
    lake.bronze.clear(files)
    lake.silver.drop(days)
    return files


def ingest_days(
    lake: Lake,
    source: str,
    first: date,
    last: date,
    keep_evidence: bool = False,
    *,
    days_per_commit: int = DAYS_PER_COMMIT,
    resume: bool = False,
) -> list[HourFile]:
    """Overwrite gold partitions for a date range from the archive, and return each hourly file's status.

    Each batch of ``days_per_commit`` days runs as one plan, and its bronze and silver data is cleared after the gold
    commit. This limits both staged data and work lost on failure to one batch. With ``resume``, batches committed by
    the last run over the same range are skipped.

    Missing or corrupt hourly files are skipped entirely, and a day with no events ends up with no rows. With
    ``keep_evidence``, invalid lines are quarantined and reach sketches are stored too.
    """
    if days_per_commit < 1:
        raise ValueError("a commit needs at least one day")
    days, files = day_range(first, last), []
    for start in range(0, len(days), days_per_commit):
        batch_days = days[start : start + days_per_commit]
        batch_marker = (
            Batch(f"backfill {first} to {last}", batch_days[-1].toordinal())
            if batch_days != days
            else None
        )
        if not (resume and batch_marker and lake.gold.holds(batch_marker)):
            files += _ingest_batch(
                lake, source, batch_days, keep_evidence, batch_marker
            )
    return files


def ingest_yesterday(
    lake: Lake, source: str, as_of: date, keep_evidence: bool = False
) -> list[HourFile]:
    """Run ``ingest_days`` for the day before ``as_of``."""
    return ingest_days(
        lake, source, add_days(as_of, -1), add_days(as_of, -1), keep_evidence
    )


def quarantine_lines(lake: Lake, lines: DataFrame) -> None:
    """Write invalid lines to the quarantine table, overwriting the partition for every day in ``lines``."""
    lake.quarantine.replace(faulty_lines(lines), collect_distinct_days(lines))


def recompute_gold(
    lake: Lake, silver: DataFrame, first: date | None = None, last: date | None = None
) -> list[date]:
    """Overwrite only the gold partitions in the date range that have ``silver`` data, and return their dates."""
    events = silver.filter(between_days(first, last))
    days = collect_distinct_days(events)
    known_days = [day for day in (first, last, *days) if day]
    skipped_days = (
        sorted(set(day_range(min(known_days), max(known_days))) - set(days))
        if known_days
        else []
    )
    if skipped_days:
        log.warning(
            "no silver for %s; gold stays as it is there",
            ", ".join(map(str, skipped_days)),
        )
    if days:
        lake.gold.replace(daily_counts(events), days)
    return days


def _report_orphaned_folders(lake: Lake) -> None:
    """Log orphaned folders from earlier runs, since a run only deletes folders that it created."""
    for folder in lake.retired_folders():
        log.warning("no longer needed, and left for purging: %s", folder)


def recover_gold(lake: Lake) -> DataFrame:
    """Complete an ingest that was interrupted between silver and gold, and report on every day in either table.

    Existing gold partitions are 'kept' unchanged, since commits are atomic. The remaining silver days are 'built'.
    """
    silver_counts = count_rows_per_day(lake.silver.read())
    committed = set(lake.gold.days())
    pending = silver_counts.keys() - committed
    if pending:
        lake.gold.replace(daily_counts(lake.silver.read(pending)))
    lake.silver.drop(silver_counts)
    _report_orphaned_folders(lake)

    actions = create_small_dataframe(
        lake.spark,
        [
            (day, "kept" if day in committed else "built", silver_counts.get(day, 0))
            for day in sorted(committed | pending)
        ],
        "archive_date date, action string, silver_dropped long",
    )
    sum_exprs = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    totals = (
        lake.gold.read()
        .groupBy("archive_date")
        .agg(F.count("*").alias("repos"), *sum_exprs)
    )
    report = actions.join(totals, "archive_date", "left").fillna(0)
    return report.select(
        "archive_date", "action", "repos", *COUNT_COLUMNS, "silver_dropped"
    )


def expire_gold(lake: Lake, as_of: date, keep_days: int = RETENTION_DAYS) -> list[date]:
    """Drop gold partitions more than ``keep_days`` before ``as_of``, and return their dates. No data is read."""
    if keep_days < 0:
        raise ValueError("the number of days to keep cannot be negative")
    expired_days = [
        day for day in lake.gold.days() if day < add_days(as_of, -keep_days)
    ]
    lake.gold.drop(expired_days)
    log.info("expired %d gold days", len(expired_days))
    _report_orphaned_folders(lake)
    return expired_days


def expire_gold_with_report(
    lake: Lake, as_of: date, keep_days: int = RETENTION_DAYS
) -> DataFrame:
    """Run ``expire_gold`` and report daily row counts, read from the table before and after."""
    rows_before = count_rows_per_day(lake.gold.read())
    expired_days = set(expire_gold(lake, as_of, keep_days))
    rows_after = count_rows_per_day(lake.gold.read())
    return create_small_dataframe(
        lake.spark,
        [
            (day, day in expired_days, count, rows_after.get(day, 0))
            for day, count in sorted(rows_before.items())
        ],
        "archive_date date, expired boolean, rows_before long, rows_after long",
    )
