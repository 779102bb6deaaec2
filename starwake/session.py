"""Spark session setup and helpers for checkpointing, temporary storage, caching and concurrency."""

import itertools
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwake.sources.files import Location, ManagedFiles

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_lock = threading.Lock()

# Materialises a DataFrame in the shared directory and returns a DataFrame that reads it back.
Store = Callable[[DataFrame], DataFrame]


def build_session(name: str = "starwake") -> SparkSession:
    """Build the session for the CLI. Master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (
                current_dir
                and current_dir.startswith(Location(spark, configured_dir).uri)
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwake-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet. Prefer this to ``checkpoint`` for wide rows that benefit from column pruning."""
    return _written(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a directory from ``new_scratch_path`` and delete it recursively on exit."""
    parent, _, name = new_scratch_path(spark).rpartition("/")
    try:
        yield Location(spark, f"{parent}/{name}")
    finally:
        ManagedFiles(Location(spark, parent), {name}).remove({name})


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``scratch_table`` whose tables are deleted on exit.

    DataFrames used after the block must not depend on these tables. Inside the block, shuffle files are deleted as
    soon as each step is materialised, so their peak disk usage is that of the largest step, not the sum of all steps.
    """
    table_ids = itertools.count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_folder(spark) as temp_dir:
            yield lambda rows: _written(rows, f"{temp_dir.uri}/{next(table_ids)}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables that the application created inside the ``with`` block."""

    def list_scratch_paths() -> set[str]:
        # Spark creates an application-specific subdirectory under the configured checkpoint directory.
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        return (
            set(Location(spark, checkpoint_dir).find("{scratch,rdd}-*"))
            if checkpoint_dir
            else set()
        )

    existing_paths = list_scratch_paths()
    try:
        yield
    finally:
        if created_paths := list_scratch_paths() - existing_paths:
            ManagedFiles(Location(spark, shared_folder(spark)), created_paths).remove(
                created_paths
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids a Python task."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable], at_once: int = 8
) -> list:
    """Run independent steps concurrently so their Spark jobs share the cluster. Return results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
