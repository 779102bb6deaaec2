"""Queries that rebuild, validate and apply retention to the gold table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starwake.days import day_after_latest
from starwake.operators.audit import calendar_report, reconcile
from starwake.plans.export import export_parquet, read_parquet_export
from starwake.plans.ingest import (
    expire_gold,
    expire_gold_with_report,
    recover_gold,
    recompute_gold,
)
from starwake.plans.loading import create_scratch_lake
from starwake.queries import common_sql
from starwake.rules import COUNT_COLUMNS
from starwake.session import new_scratch_path
from starwake.sources.dataset import read_table


def rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaggregate every date in silver, overwrite those dates in gold, and return the full gold table."""
    lake = create_scratch_lake(spark, data_dir, "repo_days")
    recompute_gold(lake, read_table(spark, data_dir, "repo_events"))
    return lake.gold.read()


REBUILD_GOLD_SQL = f"""
SELECT {common_sql.GOLD_COLUMNS} FROM repo_days WHERE archive_date NOT IN (SELECT archive_date FROM repo_events)
UNION ALL {common_sql.daily_counts("repo_events")}
"""


def resume_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest: backfill missing gold dates, drop the leftover silver data, and report by day."""
    return recover_gold(
        create_scratch_lake(spark, data_dir, "repo_events", "repo_days")
    )


RESUME_GOLD_BUILD_SQL = f"""
WITH unfinished AS (SELECT * FROM repo_events WHERE archive_date NOT IN (SELECT archive_date FROM repo_days)),
gold AS (SELECT {common_sql.GOLD_COLUMNS} FROM repo_days UNION ALL {common_sql.daily_counts("unfinished")}),
staged AS (SELECT archive_date, count(*) AS events FROM repo_events GROUP BY 1)
SELECT archive_date, if(bool_or(archive_date IN (SELECT archive_date FROM repo_days)), 'kept', 'built') AS action,
       count(repo_id) AS repos, coalesce(sum(stars), 0)::BIGINT AS stars, coalesce(sum(forks), 0)::BIGINT AS forks,
       coalesce(sum(pushes), 0)::BIGINT AS pushes, coalesce(sum(prs), 0)::BIGINT AS prs,
       coalesce(sum(issues), 0)::BIGINT AS issues, coalesce(max(events), 0) AS silver_dropped
FROM (SELECT * FROM gold FULL JOIN staged USING (archive_date)) GROUP BY archive_date
"""


def expire_gold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy as of the day after the latest gold date, and report expired and retained dates."""
    lake = create_scratch_lake(spark, data_dir, "repo_days")
    days = lake.gold.days()
    return expire_gold_with_report(
        lake, as_of=day_after_latest(days) if days else date.max
    )


EXPIRE_GOLD_DAYS_SQL = """
SELECT archive_date, archive_date < max(archive_date) OVER () + 1 - 8 AS expired, count(*) AS rows_before,
       if(expired, 0, rows_before) AS rows_after
FROM repo_days GROUP BY archive_date
"""


def export_plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold and predictions as plain Parquet, expire old gold data, re-export, and read the export back."""
    lake = create_scratch_lake(spark, data_dir, "repo_days", "prediction_rows")
    export_dir = new_scratch_path(spark)
    export_parquet(lake, export_dir)
    if days := lake.gold.days():
        expire_gold(lake, day_after_latest(days))
    export_parquet(lake, export_dir)
    columns = (
        "dataset",
        "repo_id",
        "date",
        "export_path",
        "repo_name",
        *COUNT_COLUMNS,
        "viral_prob",
        "trending_prob",
    )
    return read_parquet_export(spark, export_dir).select(*columns)


EXPORT_PLAIN_TABLES_SQL = f"""
SELECT 'gold' AS dataset, repo_id, archive_date::VARCHAR AS date,
       strftime(archive_date, 'gold/year=%Y/month=%m/day=%d/metrics.parquet') AS export_path, repo_name,
       {", ".join(COUNT_COLUMNS)}, NULL::DOUBLE AS viral_prob, NULL::DOUBLE AS trending_prob
FROM repo_days WHERE archive_date >= (SELECT max(archive_date) + 1 - 8 FROM repo_days)
UNION ALL
SELECT 'predictions', repo_id, archive_date::VARCHAR, 'predictions/latest.parquet', repo_name, {", ".join(COUNT_COLUMNS)},
       viral_prob, trending_prob
FROM prediction_rows
"""


def gold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates are present in gold, which are missing, and which are eligible for retraining."""
    return calendar_report(read_table(spark, data_dir, "repo_days"))


GOLD_CALENDAR_SQL = f"""
WITH present AS (SELECT archive_date, count(*) AS repos FROM repo_days GROUP BY 1),
span AS (SELECT unnest(generate_series(min(archive_date), max(archive_date), INTERVAL 1 DAY))::DATE AS d FROM present)
SELECT d AS archive_date, coalesce(repos, 0) AS repos, strftime(d, 'year=%Y/month=%m/day=%d') AS day_key,
       if(repos > 0, (SELECT count(*) FROM present p WHERE p.archive_date <= d), NULL)::INT AS day_number,
       (SELECT count(*) FROM present p WHERE d - p.archive_date BETWEEN 1 AND 7)::INT AS history_days,
       (SELECT count(*) FROM present p WHERE p.archive_date - d BETWEEN 1 AND 2)::INT AS future_days,
       d IN ({common_sql.eligible_days("repo_days")}) AS eligible
FROM span LEFT JOIN present ON d = present.archive_date
"""


def gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored gold table with silver and return the mismatches by repository and day."""
    return reconcile(
        read_table(spark, data_dir, "repo_days"),
        read_table(spark, data_dir, "repo_events"),
    )


GOLD_RECONCILE_SQL = f"""
SELECT * FROM (
    SELECT repo_id, archive_date,
           CASE WHEN s.stars IS NULL THEN 'only_gold' WHEN g.stars IS NULL THEN 'only_silver' ELSE 'different' END
           AS kind, g.repo_name AS gold_name, s.repo_name AS silver_name,
           coalesce(s.stars, 0) - coalesce(g.stars, 0) AS stars_diff,
           coalesce(s.forks, 0) - coalesce(g.forks, 0) AS forks_diff,
           coalesce(s.pushes, 0) - coalesce(g.pushes, 0) AS pushes_diff,
           coalesce(s.prs, 0) - coalesce(g.prs, 0) AS prs_diff,
           coalesce(s.issues, 0) - coalesce(g.issues, 0) AS issues_diff
    FROM repo_days g FULL JOIN ({common_sql.daily_counts("repo_events")}) s USING (repo_id, archive_date))
WHERE archive_date IN (SELECT archive_date FROM repo_days INTERSECT SELECT archive_date FROM repo_events)
  AND (kind <> 'different' OR gold_name IS DISTINCT FROM silver_name
       OR [stars_diff, forks_diff, pushes_diff, prs_diff, issues_diff] <> [0, 0, 0, 0, 0])
"""
