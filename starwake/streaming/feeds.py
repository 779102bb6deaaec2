"""Source, sink and trigger helpers for streaming queries."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starwake.days import collect_distinct_days
from starwake.functions.dates import on_days
from starwake.sources.files import Location
from starwake.sources.lake import Lake
from starwake.sources.tables import Batch, Table


def exactly_once_writer(
    stream_df: DataFrame,
    lake: Lake,
    stream_name: str,
    table: Table,
    write_batch: Callable[[DataFrame, Batch], None],
) -> DataStreamWriter:
    """Build an idempotent writer. ``write_batch`` must commit each micro-batch to ``table`` along with its ``Batch``.

    Spark may replay the last micro-batch after a restart. It is skipped if it has already been committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(stream_name, batch_id)
        if not table.holds(batch):
            # Cleanup of files superseded by the previous batch is deferred until now for in-flight readers.
            table.sweep()
            write_batch(batch_df, batch)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", lake.stream_checkpoint(stream_name)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class Inbox:
    """A landing directory that exposes complete days to a stream atomically, even when a day spans many files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)

    def stream(self, schema: StructType) -> DataFrame:
        """Read the published files as a streaming DataFrame."""
        return self._spark.readStream.schema(schema).parquet(
            f"{self._folder.uri}/from-*"
        )

    def deliver(self, df: DataFrame, days: Sequence[date]) -> None:
        """Atomically publish the rows for ``days``. Publishing the same date range again is a no-op."""
        target_dir = f"from-{min(days)}-to-{max(days)}"
        staging_dir = f"draft-{uuid.uuid4().hex}"
        if not (self._folder / target_dir).exists():
            df.filter(on_days(days)).write.parquet((self._folder / staging_dir).uri)
            self._folder.rename_child(staging_dir, target_dir)

    def replay(self, df: DataFrame, parts: int = 3) -> Iterator[list[date]]:
        """Publish ``df`` in order as up to ``parts`` evenly split date ranges, yielding the dates after each write."""
        days = collect_distinct_days(df)
        bounds = [math.ceil(len(days) * i / parts) for i in range(parts + 1)]
        for batch_days in filter(
            None, (days[start:end] for start, end in pairwise(bounds))
        ):
            self.deliver(df, batch_days)
            yield batch_days
