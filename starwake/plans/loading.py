"""Bootstrap a lake from exported tables."""

import logging
from datetime import date
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date
from pyspark.sql.types import StructType

from starwake import schemas
from starwake.days import day_folder, day_range, parse_partition_date
from starwake.operators.counts import daily_counts
from starwake.session import run_concurrently, create_small_dataframe, temporary_tables
from starwake.sources.dataset import read_table
from starwake.sources.files import Location
from starwake.sources.lake import Lake

log = logging.getLogger(__name__)

# Maps each exported table name to the function that writes it to the lake.
TABLE_IMPORTERS = {
    "repo_events": lambda lake, df: lake.silver.replace(df),
    "repo_days": lambda lake, df: lake.gold.replace(df),
    "training_rows": lambda lake, df: lake.training.publish(df),
    "prediction_rows": lambda lake, df: lake.predictions.publish(df),
    "saved_models": lambda lake, df: lake.networks.publish(df),
}


def import_tables(lake: Lake, data_dir: str, *table_names: str) -> None:
    """Import the named tables from ``data_dir`` into the corresponding lake tables."""
    tasks = (
        partial(TABLE_IMPORTERS[name], lake, read_table(lake.spark, data_dir, name))
        for name in table_names
    )
    run_concurrently(lake.spark, tasks)


def import_gold_folders(lake: Lake, folder: str) -> list[date]:
    """Import daily counts from Parquet partitioned by ``year=/month=/day=`` into gold, and return the days written."""
    data_fields = [field for field in schemas.GOLD if field.name != "archive_date"]
    counts = lake.spark.read.schema(StructType(data_fields)).parquet(folder)
    return lake.gold.replace(
        counts.withColumn("archive_date", make_date("year", "month", "day")),
        regroup=False,
    )


def _aggregate_file_events(events: DataFrame, day: date) -> DataFrame:
    # Some tools store nullable id columns as doubles, with whole-number values and NaN for null.
    sequenced_events = events.select(
        col("event_type").cast("string"),
        col("repo_id").try_cast("long").alias("repo_id"),
        col("repo_name").cast("string"),
        col("_metadata.row_index").alias("event_seq"),
    )
    return daily_counts(
        sequenced_events.withColumns({"archive_date": lit(day), "archive_hour": lit(0)})
    )


def import_silver_folders(
    lake: Lake, folder: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Recount into gold the events that another tool keeps in ``year=/month=/day=/events.parquet``, by default all.

    The path gives the day and the rows' order their arrival. The files are only read. Returns each day's
    ``source_path`` and ``status``: 'recounted', or else 'missing', 'unreadable' or 'no_columns', for which gold stays.
    """
    spark = lake.spark
    root = Location(lake.spark, folder)
    files = {
        parse_partition_date(path): path
        for path in root.find("year=*/month=*/day=*/events.parquet")
    }
    known_days = [
        day
        for day in (first, last, *files)
        if day and (first or day) <= day <= (last or day)
    ]
    days = day_range(min(known_days), max(known_days)) if known_days else []
    counts_by_day = {}
    with temporary_tables(spark) as materialize:

        def aggregate_day(day: date) -> str:
            if day not in files:
                return "missing"
            try:
                events = spark.read.parquet(f"{root.uri}/{files[day]}")
                if not {"event_type", "repo_id", "repo_name"} <= set(events.columns):
                    return "no_columns"
                counts_by_day[day] = materialize(_aggregate_file_events(events, day))
            except (Py4JJavaError, PySparkException) as error:
                if "FAILED_READ_FILE" not in str(error):
                    raise
                return "unreadable"
            return "recounted"

        statuses = dict(
            zip(
                days,
                run_concurrently(spark, (partial(aggregate_day, day) for day in days)),
            )
        )
        if counts_by_day:
            lake.gold.replace(
                reduce(DataFrame.unionByName, counts_by_day.values()),
                counts_by_day,
                regroup=False,
            )
    for day in sorted(statuses.keys() - counts_by_day.keys()):
        log.warning("skipping the silver of %s: %s", day, statuses[day])
    root_name = root.uri.rpartition("/")[2]
    report = [
        (
            day,
            f"{root_name}/{files.get(day, f'{day_folder(day)}/events.parquet')}",
            statuses[day],
        )
        for day in days
    ]
    return create_small_dataframe(
        spark, report, "archive_date date, source_path string, status string"
    )


def create_scratch_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake containing the named tables, for jobs that modify their input."""
    lake = Lake.scratch(spark)
    import_tables(lake, data_dir, *table_names)
    return lake
