"""Parquet tables with atomic commits.

Spark writes each change to a new ``load=<id>`` directory. A small versioned manifest under ``_commits`` then lists
the directories that make up the table. As a result, an interrupted job leaves the table unchanged, a job can read
the partitions it is overwriting, and a task retried after executor loss still finds its input. Each table supports
one writer at a time.

A run deletes only the files it wrote. Directories from earlier runs are logically removed by a commit, and
``retired_folders`` lists them for external cleanup.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    format_string,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from starwake.session import create_small_dataframe
from starwake.sources.files import Location, ManagedFiles

# Number of repo_id hash buckets. Upserting one late row rewrites its bucket, so increase this for very large partitions.
BUCKETS = 8

_CURRENT = "current"


class Batch(NamedTuple):
    """Identifies a streaming micro-batch. Recorded in the table's commit so that replays can be detected."""

    stream: str
    number: int


@dataclass
class _CommitState:
    """A commit manifest: the directories of each partition or of the snapshot, and each stream's last batch ID."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.version:012d}.json"

    def live_folders(self) -> set[str]:
        return _with_parent_folders(
            folder for folders in self.folders.values() for folder in folders
        )


class Table:
    """Base class for date-partitioned tables and snapshots. Manages commits and cleanup of unreferenced files."""

    _FOLDER_PATTERN = "load=*"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        day_column: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day_column = day_column
        self._root = Location(spark, path)
        self._own = ManagedFiles(self._root)

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._state().version

    def holds(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._state().batches.get(batch.stream, -1) >= batch.number

    def sweep(self) -> None:
        """Vacuum unreferenced files written by this run. This invalidates DataFrames that read those older versions."""
        state = self._state()
        self._own.remove(
            self._own.paths - state.live_folders() - {f"_commits/{state.file_name}"}
        )

    def retired_folders(self) -> list[str]:
        """List directories not referenced by the latest commit. They are safe to delete while no job is running."""
        referenced = self._state().live_folders()
        return [
            self._uri(folder)
            for folder in self._root.find(self._FOLDER_PATTERN)
            if folder not in referenced
        ]

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        batch: Batch | None = None,
        buckets: int = BUCKETS,
    ) -> None:
        """Rewrite each partition's affected ``repo_id`` buckets with ``merge_fn(existing_df, updates_df)``.

        All other files are unchanged. ``updates_df`` is evaluated twice, so it should be cached.
        """
        base_state = self._state()
        load_dir = self._new_load()
        bucket_suffix = format_string(
            f"-%dof{buckets}", pmod(xxhash64(col("repo_id").cast("long")), lit(buckets))
        )
        partition_expr = (
            col(self.day_column).cast("string") if self.day_column else lit(_CURRENT)
        )
        affected_buckets = dict(
            updates_df.groupBy(partition_expr).agg(collect_set(bucket_suffix)).collect()
        )

        def needs_rewrite(partition: str, folder: str) -> bool:
            # A directory that is unbucketed or uses a different bucket count may contain any repository.
            name = folder.partition("/")[0]
            return partition in affected_buckets and (
                name.endswith(tuple(affected_buckets[partition]))
                or not name.endswith(f"of{buckets}")
            )

        to_rewrite = {
            folder
            for partition, paths in base_state.folders.items()
            for folder in paths
            if needs_rewrite(partition, folder)
        }
        folders = {
            partition: sorted(set(paths) - to_rewrite)
            for partition, paths in base_state.folders.items()
        }
        if affected_buckets:
            merged_df = _conform_to_schema(
                merge_fn(self._read_folders(sorted(to_rewrite)), updates_df),
                self.schema,
            )
            merged_df = merged_df.withColumn(
                "load", concat(lit(load_dir.removeprefix("load=")), bucket_suffix)
            )
            partition_columns = (
                ["load", self.day_column] if self.day_column else ["load"]
            )
            _rebalance(merged_df, *partition_columns).write.partitionBy(
                *partition_columns
            ).mode("append").parquet(self._root.uri)
            new_folders = self._root.find(
                self._FOLDER_PATTERN.replace("load=", load_dir)
            )
            self._own.paths.update(_with_parent_folders(new_folders))
            for folder in new_folders:
                folders.setdefault(
                    folder.rpartition("=")[2] if self.day_column else _CURRENT, []
                ).append(folder)
        self._commit(
            base_state,
            {partition: paths for partition, paths in folders.items() if paths},
            batch,
        )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._root.uri)
        return reader.parquet(*map(self._uri, folders)).select(*self.schema.names)

    def _uri(self, folder: str) -> str:
        return f"{self._root.uri}/{folder}"

    @staticmethod
    def _new_load() -> str:
        # The "w" prefix stops partition discovery from inferring a numeric type for the ID.
        return f"load=w{uuid.uuid4().hex}"

    def _state(self) -> _CommitState:
        commit_file = self._root.last("_commits/*.json")
        return (
            _CommitState(**json.loads(commit_file.read_text()))
            if commit_file
            else _CommitState()
        )

    def _commit(
        self,
        base_state: _CommitState,
        folders: dict[str, list[str]],
        batch: Batch | None = None,
    ) -> None:
        if self.version != base_state.version:
            raise RuntimeError(
                f"another writer changed {self._root.uri} during this write"
            )
        batches = base_state.batches | ({batch.stream: batch.number} if batch else {})
        new_state = _CommitState(
            base_state.version + 1, dict(sorted(folders.items())), batches
        )
        (self._root / "_commits").add_text(
            new_state.file_name, json.dumps(asdict(new_state), indent=1)
        )
        self._own.paths.add(f"_commits/{new_state.file_name}")


class DatePartitionedTable(Table):
    """A date-partitioned table that supports overwriting, appending to and dropping partitions."""

    _FOLDER_PATTERN = "load=*/*=*"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str = "archive_date",
    ):
        super().__init__(spark, path, schema, day_column)

    def days(self) -> list[date]:
        """Return the sorted dates of non-empty partitions, reading only metadata."""
        return [date.fromisoformat(day) for day in self._state().folders]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all) without listing any others. Missing dates are ignored."""
        folders = self._state().folders
        partitions = folders if days is None else sorted(_partition_keys(days))
        return self._read_folders(
            [folder for day in partitions for folder in folders.get(day, ())]
        )

    def replace(
        self,
        df: DataFrame,
        days: Iterable[date] = (),
        *,
        batch: Batch | None = None,
        regroup: bool = True,
    ) -> list[date]:
        """Overwrite every partition present in ``df`` or listed in ``days``, and return the dates written.

        ``regroup`` rebalances by date before writing, so that tasks do not each write a small file to every
        partition. Disable it if the input is already partitioned by date.
        """
        base_state = self._state()
        new_partitions = self._write(df, regroup)
        cleared_days = _partition_keys(days)
        self._commit(
            base_state,
            {
                day: paths
                for day, paths in base_state.folders.items()
                if day not in cleared_days
            }
            | new_partitions,
            batch,
        )
        return [date.fromisoformat(day) for day in new_partitions]

    def overwrite(self, df: DataFrame) -> list[date]:
        """Overwrite the entire table with ``df``."""
        return self.replace(df, self.days())

    def append(self, df: DataFrame, *, batch: Batch | None = None) -> None:
        """Append ``df`` to its partitions. To compact small files after many appends, replace a partition with itself."""
        base_state = self._state()
        updated_partitions = {
            day: base_state.folders.get(day, []) + paths
            for day, paths in self._write(df, regroup=True).items()
        }
        self._commit(base_state, base_state.folders | updated_partitions, batch)

    def drop(self, days: Iterable[date]) -> None:
        """Drop the partitions for ``days`` and delete any of their files written by this run."""
        base_state = self._state()
        dropped_days = _partition_keys(days) & base_state.folders.keys()
        if dropped_days:
            self._commit(
                base_state,
                {
                    day: paths
                    for day, paths in base_state.folders.items()
                    if day not in dropped_days
                },
            )
            dropped_folders = _with_parent_folders(
                folder for day in dropped_days for folder in base_state.folders[day]
            )
            self._own.remove(dropped_folders - self._state().live_folders())

    def _write(self, df: DataFrame, regroup: bool) -> dict[str, list[str]]:
        load_dir = self._new_load()
        df = _conform_to_schema(df, self.schema)
        if regroup:
            df = _rebalance(df, self.day_column)
        df.write.partitionBy(self.day_column).parquet(self._uri(load_dir))
        folders = self._root.find(f"{load_dir}/{self.day_column}=*")
        self._own.paths.update([load_dir, *folders])
        return {
            date.fromisoformat(folder.rpartition("=")[2]).isoformat(): [folder]
            for folder in folders
        }


class Snapshot(Table):
    """A table without date partitions, or a saved model, published as a full snapshot."""

    def folder(self) -> str:
        """Return the directory URI of the current version."""
        folders = self._state().folders
        if not folders:
            raise FileNotFoundError(f"nothing has been published to {self._root.uri}")
        return self._uri(folders[_CURRENT][0])

    def read(self) -> DataFrame:
        """Read the current snapshot. If a schema is declared, an unpublished snapshot reads as empty."""
        if self.schema is None:
            return self.spark.read.parquet(self.folder())
        return self._read_folders(self._state().folders.get(_CURRENT, []))

    def publish(self, df: DataFrame, *, batch: Batch | None = None) -> None:
        """Atomically replace the snapshot. Readers see the previous version until the new one is committed."""
        if self.schema is not None:
            df = _conform_to_schema(df, self.schema)
        self.publish_with(df.write.parquet, batch=batch)

    def publish_with(
        self, write_fn: Callable[[str], None], *, batch: Batch | None = None
    ) -> None:
        """Call ``write_fn`` with a new directory URI and commit its output as the current snapshot."""
        base_state = self._state()
        load_dir = self._new_load()
        write_fn(self._uri(load_dir))
        self._own.paths.add(load_dir)
        self._commit(base_state, {_CURRENT: [load_dir]}, batch)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A file with mismatched types would make the table unreadable."""
    return df.select(*schema.names).to(schema)


def _rebalance(df: DataFrame, *columns: str) -> DataFrame:
    # Only AQE splits skewed partitions. Without it, repartitioning would send each date to a single task.
    aqe_enabled = (
        df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return df.hint("rebalance", *columns) if aqe_enabled else df


def _with_parent_folders(folders: Iterable[str]) -> set[str]:
    return {path for folder in folders for path in (folder, folder.partition("/")[0])}


def _partition_keys(days: Iterable[date]) -> set[str]:
    return {day.isoformat() for day in days}
