"""Export gold and predictions as plain Parquet at fixed paths, for tools that cannot read the lake's commits."""

from collections.abc import Iterator
from datetime import date
from itertools import groupby
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract, substring_index

from starwake.days import day_folder
from starwake.rules import COUNT_COLUMNS
from starwake.session import create_small_dataframe, temporary_folder
from starwake.sources.files import Location
from starwake.sources.lake import Lake
from starwake.sources.transfer import copy_file

_PART_FILE_TEMPLATE = "starwake-part-{}.parquet"
_GOLD_DAY_TEMPLATE = "gold/{}/metrics.parquet"
_GOLD_DAY_GLOB = _GOLD_DAY_TEMPLATE.format("year=*/month=*/day=*")
_PREDICTIONS_PATH = "predictions/latest.parquet"


def _copy_all(spark: SparkSession, source_by_target: dict[str, str]) -> None:
    """Copy each source file to its target path on the executors."""

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                if error := copy_file(file["origin"], file["target"]):
                    raise OSError(f"{file['origin']} could not be exported: {error}")
            yield batch

    files_df = create_small_dataframe(
        spark, source_by_target.items(), "target string, origin string"
    )
    files_df.mapInArrow(copy_batches, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _assign_part_paths(folder: str, sources: list[str]) -> dict[str, str]:
    return {
        f"{folder}/{_PART_FILE_TEMPLATE.format(f'{index:06}')}": source
        for index, source in enumerate(sources)
    }


def _write_staging_files(
    df: DataFrame, staging: Location, *partition_cols: str
) -> list[str]:
    df.write.partitionBy(*partition_cols).parquet(staging.uri)
    return [
        f"{staging.uri}/{part}"
        for part in staging.find("*/" * len(partition_cols) + "part-*")
    ]


def export_parquet(lake: Lake, folder: str) -> None:
    """Export gold and predictions under ``folder`` so that a plain Parquet reader sees only the current snapshot.

    Each gold partition is written to ``gold/year=YYYY/month=MM/day=DD/metrics.parquet``, and predictions to
    ``predictions/latest.parquet`` in descending probability order. These paths are directories of numbered part
    files that include a string ``date`` column.

    No files are deleted. Part files with the same name are overwritten one at a time, and stale ones, such as those
    of an expired partition, are overwritten with zero-row files. Rerun the export if it is interrupted.
    """
    spark = lake.spark
    target = Location(lake.spark, folder)
    date_string = col("archive_date").cast("string").alias("date")
    with temporary_folder(spark) as staging:

        def stage_empty_parts(
            df: DataFrame, folder_glob: str, dataset: str
        ) -> dict[str, str]:
            (empty_file,) = _write_staging_files(df.limit(0), staging / f"no-{dataset}")
            return dict.fromkeys(
                target.find(f"{folder_glob}/{_PART_FILE_TEMPLATE.format('*')}"),
                empty_file,
            )

        gold = lake.gold.read().select(
            "repo_id", "repo_name", *COUNT_COLUMNS, date_string, "archive_date"
        )
        parts = stage_empty_parts(gold.drop("archive_date"), _GOLD_DAY_GLOB, "gold")
        for partition_dir, files in groupby(
            _write_staging_files(gold, staging / "gold", "archive_date"), dirname
        ):
            parts |= _assign_part_paths(
                _GOLD_DAY_TEMPLATE.format(
                    day_folder(date.fromisoformat(partition_dir.rpartition("=")[2]))
                ),
                list(files),
            )
        if lake.predictions.version:
            predictions = lake.predictions.read().withColumn("date", date_string)
            prediction_files = _write_staging_files(
                predictions.orderBy(desc("viral_prob"), "repo_id"),
                staging / "predictions",
            )
            parts |= stage_empty_parts(
                predictions, _PREDICTIONS_PATH, "predictions"
            ) | _assign_part_paths(_PREDICTIONS_PATH, prediction_files)
        _copy_all(
            spark, {f"{target.uri}/{part}": source for part, source in parts.items()}
        )


def read_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export directly from its files, adding ``dataset`` and relative ``export_path`` columns."""
    root = Location(spark, folder)
    paths = [
        f"{root.uri}/{path}"
        for pattern in (_GOLD_DAY_GLOB, _PREDICTIONS_PATH)
        for path in root.find(pattern)
    ]
    if not paths:
        raise FileNotFoundError(f"nothing has been exported to {root.uri}")
    path = regexp_extract(
        "_metadata.file_path", r"/((gold(/[^/]+){3}|predictions)/[^/]+)/[^/]+\z", 1
    )
    df = (
        spark.read.option("mergeSchema", True)
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )
    return df.withColumns(
        {"dataset": substring_index(path, "/", 1), "export_path": path}
    )
