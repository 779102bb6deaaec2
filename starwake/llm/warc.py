"""Web archives stored as seekable Zstandard bundles of WARC records, written and read on the executors.

An archive is a directory. ``bundles/`` holds the ``.warc.zst`` files, and ``index/`` is a Parquet table that maps each
record id to its bundle, its frame, and its offset and length within the decompressed frame. Spark commits the index
last and readers rely only on the index, so they never see orphaned files from failed or retried tasks.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.llm.seekable import BundleWriter, read_frames
from starwake.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from starwake.operators.joins import lookup_join, semi_join
from starwake.session import scratch_table, shuffle_partitions, temporary_tables
from starwake.sources.files import Location

_INDEX_SCHEMA = "record_id string, page_id long, refers_to long, frame int, offset long, length long, bundle string"
_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
_FRAMES_PER_READ = 4


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames roll over at ``frame_bytes`` uncompressed, and bundles at ``bundle_bytes`` on disk or ``bundle_records``.

    Small frames make single records cheap to fetch, and large ones compress better. A record is never split.
    """

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30
    bundle_records: int = 200_000
    level: int = 3


def _group_into_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[list[tuple[dict, bytes]]]:
    frame, size = [], 0
    for entry, record in records:
        frame.append((entry, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    records: Iterable[tuple[dict, bytes]], folder: str, layout: ArchiveLayout
) -> Iterator[list[dict]]:
    """Write records, given as (partial index row, bytes) pairs, and yield the index rows of each finished bundle."""
    frames = _group_into_frames(records, layout.frame_bytes)
    for bundle_index, first_frame in enumerate(frames):
        writer, rows = BundleWriter(folder, layout.level), []
        for frame in chain([first_frame], frames):
            entries, contents = zip(*frame)
            frame_index = writer.add_frame(b"".join(contents))
            for entry, content, offset in zip(
                entries, contents, accumulate(map(len, contents), initial=0)
            ):
                rows.append(
                    entry
                    | {"frame": frame_index, "offset": offset, "length": len(content)}
                )
            if writer.size >= layout.bundle_bytes or len(rows) >= layout.bundle_records:
                break
        bundle_name = writer.finish(
            f"{TaskContext.get().partitionId():05}-{bundle_index:03}-", ".warc.zst"
        )
        yield [row | {"bundle": bundle_name} for row in rows]


class WarcArchive:
    """Reads and writes the archive at ``path``, which must be accessible to executors through ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path).uri

    def write(
        self,
        pages: DataFrame,
        collection: str = "crawl",
        captured_at: datetime = _UNKNOWN_TIME,
        min_revisit_bytes: int = 0,
        layout: ArchiveLayout = ArchiveLayout(),
    ) -> None:
        """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``). The archive must not already exist.

        The payload is the untruncated UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
        deduplicated: the smallest ``page_id`` becomes the response and the others become revisits of it. Rows with a
        duplicate id each get a record under the same record id, and rows with a null id are always responses. A null
        URL is read back as null; spaces and control characters in other URLs are percent-encoded. Other columns are
        ignored, and empty input produces an empty archive.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9.:-]*", collection):
            raise ValueError(f"{collection!r} cannot be part of a record identifier")
        folder = f"{self._folder}/bundles"
        date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

        def serialize_page(page: dict) -> tuple[dict, bytes]:
            entry = {name: page[name] for name in ("page_id", "refers_to")}
            return entry | {
                "record_id": record_id(collection, page["page_id"])
            }, format_record(page, collection, date)

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                serialize_page(page.as_py())
                for batch in batches
                for page in batch.to_struct_array()
            )
            yield from (
                pa.RecordBatch.from_pylist(rows, schema)
                for rows in _write_bundles(records, folder, layout)
            )

        payload = coalesce("html", lit("")).cast("binary").alias("payload")
        hashed = pages.select(
            col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
        )
        hashed = hashed.withColumn("content", sha2("payload", 256))
        with temporary_tables(self._spark) as materialize:
            by_hash = hashed.where(length("payload") >= min_revisit_bytes).groupBy(
                "content"
            )
            duplicates = by_hash.agg(
                F.min("page_id").alias("original"), count("*").alias("count")
            ).where("count > 1")
            joined = lookup_join(
                hashed, materialize(duplicates), ["content"], ["page_id"]
            )
            refers_to = when(col("page_id") != col("original"), col("original")).alias(
                "refers_to"
            )
            index = joined.select("page_id", "url", "payload", refers_to).mapInArrow(
                write_partition, _INDEX_SCHEMA
            )
            index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Read the index: ``record_id``, ``page_id``, ``refers_to``, ``bundle``, ``frame``, ``offset`` and ``length``.

        Offsets and lengths refer to the decompressed frame.
        """
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._folder}/index")

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read, parse and verify the records for the given index ``entries``, or all records by default.

        Only the frames containing them are read, each once, and large bundles are split across tasks.
        """
        folder = f"{self._folder}/bundles"
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle, group in groupby(
                    batch.to_struct_array(), itemgetter("bundle")
                ):
                    frames = list(group)
                    contents = read_frames(
                        f"{folder}/{bundle}",
                        [frame["frame"].as_py() for frame in frames],
                    )
                    for content, frame in zip(contents, frames):
                        records = [
                            content[span["offset"] : span["end"]]
                            for span in frame["spans"].as_py()
                        ]
                        yield pa.RecordBatch.from_pylist(
                            [parse_record(record) for record in records], schema
                        )

        entries = self.index() if entries is None else entries
        split_id = (col("frame") / _FRAMES_PER_READ).cast("int")
        # Index rows are much smaller than the records they point to, so their size must not determine parallelism.
        partitioned = entries.withColumn("stretch", split_id).repartition(
            shuffle_partitions(self._spark), "bundle", "stretch"
        )
        spans = collect_list(
            struct("offset", (col("offset") + col("length")).alias("end"))
        ).alias("spans")
        frame_spans = (
            partitioned.groupBy("bundle", "stretch", "frame")
            .agg(spans)
            .sortWithinPartitions("bundle", "frame")
        )
        return frame_spans.mapInArrow(read_partition, RECORD_SCHEMA)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Fetch the records listed in the ``record_id`` column. Unknown ids are ignored."""
        return self.records(
            self.index().join(record_ids.select("record_id"), "record_id", "left_semi")
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for all records, restoring revisit payloads from their responses."""
        index = self.index()
        responses = index.where(isnull("refers_to"))
        revisits = index.where(isnotnull("refers_to"))
        referenced_ids = scratch_table(
            revisits.select(col("refers_to").alias("page_id")).distinct()
        )
        originals = self.records(semi_join(responses, referenced_ids, ["record_id"]))
        payloads = originals.select(
            col("page_id").alias("refers_to"), "payload_digest", "payload"
        ).distinct()
        restored = (
            self.records(revisits)
            .drop("payload")
            .join(scratch_table(payloads), ["refers_to", "payload_digest"])
        )
        all_records = self.records(responses).unionByName(restored)
        return all_records.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )
