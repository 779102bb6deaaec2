"""Bronze layer: the raw hourly gzip archives, stored unmodified.

Spark tasks copy and validate the files before the text reader scans them. Validation runs first because the reader
would return the leading lines of a truncated file, and a partial hour must not be treated as complete.
"""

import math
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    make_date,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake import schemas
from starwake.days import day_folder, parse_partition_date
from starwake.functions.dates import day_key
from starwake.session import create_small_dataframe
from starwake.sources.files import Location, ManagedFiles
from starwake.sources.transfer import NO_SUCH_FILE, check_gzip, copy_file

# Bounds on the uncompressed size above which a file is repartitioned instead of parsed by the task that reads it.
_SMALLEST_SHARE_BYTES = 16 << 20
_LARGEST_SHARE_BYTES = 1 << 30
_TASKS_PER_SHARE = 4


class SourceUnreachableError(OSError):
    """Raised when the source cannot be read, so that an outage is not mistaken for a day with no events."""


class HourFile(NamedTuple):
    """An hourly archive file. ``state`` is 'ok', 'missing' or 'broken'; ``failure`` is the transfer error, if any."""

    archive_date: date
    archive_hour: int
    source_name: str
    bronze_path: str
    state: str
    unpacked_bytes: int | None
    failure: str | None

    @property
    def day_folder(self) -> str:
        """The file's day partition directory, relative to the same root as ``bronze_path``."""
        return self.bronze_path.rsplit("/", 2)[0]


_HOUR_FILE = (
    "archive_date date, archive_hour int, source_name string, bronze_path string, "
    "state string, unpacked_bytes long, failure string"
)


class Bronze:
    """The ``bronze`` directory under ``root``, with one file per year/month/day/hour partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)
        self._own = ManagedFiles(self._root)

    def days(self) -> list[date]:
        """Return the sorted dates that have a partition directory."""
        return [
            parse_partition_date(partition_dir)
            for partition_dir in self._root.find("bronze/year=*/month=*/day=*")
        ]

    def folders(self, days: Container[date]) -> list[str]:
        """Return the existing partition directories for ``days``."""
        return [
            f"{self._root.uri}/bronze/{day_folder(day)}"
            for day in self.days()
            if day in days
        ]

    def land(self, source: str, days: Sequence[date]) -> list[HourFile]:
        """Copy each day's 24 files from a directory or HTTP URL, then validate the files in bronze.

        A failed hour does not stop the others and keeps any copy from an earlier run. Raises ``SourceUnreachableError``
        if the source directory does not exist, or if a failed transfer leaves a day with no readable hour.
        """
        source = str(source).rstrip("/")
        root = self._root.uri
        existing_days = set(self.days())
        if not source.startswith(("http://", "https://")):
            source_dir = Location(self.spark, source)
            if not source_dir.exists():
                raise SourceUnreachableError(
                    f"the source folder {source_dir.uri} does not exist"
                )
            source = source_dir.uri

        def fetch(record: dict) -> str | None:
            return copy_file(
                f"{source}/{record['source_name']}", f"{root}/{record['bronze_path']}"
            )

        files = self._visit(days, fetch)
        readable_days = {file.archive_date for file in files if file.state == "ok"}
        for file in files:
            if file.archive_date not in readable_days and file.failure not in (
                None,
                NO_SUCH_FILE,
            ):
                raise SourceUnreachableError(
                    f"{source} delivered nothing of {file.archive_date}: {file.failure}"
                )
        copied_files = [file for file in files if file.failure is None]
        self._own.paths.update(file.bronze_path for file in copied_files)
        self._own.paths.update(
            file.day_folder
            for file in copied_files
            if file.archive_date not in existing_days
        )
        return files

    def check(self, days: Sequence[date]) -> list[HourFile]:
        """Validate the stored files for ``days`` and return the status of each hour."""
        return self._visit(days, lambda record: None)

    def read_lines(self, files: Iterable[HourFile]) -> DataFrame:
        """Read the non-empty lines of the readable ``files``. ``line_id`` increases with line order within an hour.

        Gzip is not splittable, so files above the per-core size threshold are repartitioned across several tasks.
        """
        readable_files = [
            file for file in files if file.state == "ok" and file.unpacked_bytes
        ]
        bytes_per_core = (
            sum(file.unpacked_bytes for file in readable_files)
            / self.spark.sparkContext.defaultParallelism
        )
        bytes_per_core = min(
            max(bytes_per_core, _SMALLEST_SHARE_BYTES), _LARGEST_SHARE_BYTES
        )
        regular_files = [
            file for file in readable_files if file.unpacked_bytes <= bytes_per_core
        ]
        large_files = [
            file for file in readable_files if file.unpacked_bytes > bytes_per_core
        ]
        scans = [self._scan(regular_files)] if regular_files else []
        if large_files:
            num_partitions = math.ceil(
                _TASKS_PER_SHARE
                * sum(file.unpacked_bytes for file in large_files)
                / bytes_per_core
            )
            scans.append(self._scan(large_files).repartition(num_partitions, "line_id"))
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else create_small_dataframe(self.spark, [], schemas.ARCHIVE_LINES)
        )

    def report(self, files: Iterable[HourFile]) -> DataFrame:
        """Return the status of ``files`` as a DataFrame."""
        return create_small_dataframe(self.spark, files, _HOUR_FILE)

    def clear(self, files: Sequence[HourFile]) -> None:
        """Delete this run's output for ``files``: day partitions it created, otherwise only the files it copied."""
        self._own.remove(
            {file.day_folder for file in files} | {file.bronze_path for file in files}
        )

    def _visit(
        self, days: Sequence[date], fetch: Callable[[dict], str | None]
    ) -> list[HourFile]:
        root = self._root.uri
        output_schema = to_arrow_schema(StructType.fromDDL(_HOUR_FILE))

        def fetch_and_validate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = batch.to_pylist()
                for record in records:
                    record["failure"] = fetch(record)
                    record["state"], record["unpacked_bytes"] = check_gzip(
                        f"{root}/{record['bronze_path']}"
                    )
                yield pa.RecordBatch.from_pylist(records, output_schema)

        if not days:
            return []
        # The driver collects only one small status row per hour, regardless of file size.
        return sorted(
            HourFile(*row)
            for row in self._hours(days)
            .mapInArrow(fetch_and_validate, _HOUR_FILE)
            .collect()
        )

    def _hours(self, days: Sequence[date]) -> DataFrame:
        num_hours = 24 * len(days)
        range_df = self.spark.range(
            num_hours,
            numPartitions=min(num_hours, self.spark.sparkContext.defaultParallelism),
        )
        hours_df = range_df.select(
            lit(list(days))[floor(col("id") / 24).cast("int")].alias("archive_date"),
            (col("id") % 24).cast("int").alias("archive_hour"),
        )
        day = col("archive_date")
        hour = col("archive_hour")
        return hours_df.withColumns(
            {
                "source_name": format_string("%s-%d.json.gz", day.cast("string"), hour),
                "bronze_path": format_string(
                    "bronze/%s/hour=%02d/events.json.gz", day_key(day), hour
                ),
            }
        )

    def _scan(self, files: Sequence[HourFile]) -> DataFrame:
        partition_dirs = sorted(
            {f"{self._root.uri}/{file.day_folder}" for file in files}
        )
        reader = self.spark.read.schema(
            "value string, year int, month int, day int, hour int"
        )
        text_reader = reader.options(
            basePath=f"{self._root.uri}/bronze",
            lineSep="\n",
            pathGlobFilter="events.json.gz",
        )
        # Filter on partition columns only, so that partition pruning skips the files of other hours.
        hour_keys = ", ".join(
            f"{file.archive_date:%Y%m%d}{file.archive_hour:02d}L" for file in files
        )
        lines_df = text_reader.text(partition_dirs).where(
            f"((year * 100L + month) * 100 + day) * 100 + hour in ({hour_keys})"
        )
        return lines_df.where(col("value") != "").select(
            monotonically_increasing_id().alias("line_id"),
            make_date("year", "month", "day").alias("archive_date"),
            col("hour").alias("archive_hour"),
            col("value").alias("raw_line"),
        )
