"""Pack documents into fixed-length token sequences, each mixing the sources in configurable proportions."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    length,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from starwake.functions.general import translate
from starwake.llm.batches import split_batches
from starwake.llm.round_robin import RoundRobinSchedule
from starwake.llm.tokenizing import DocumentTokenizer
from starwake.operators.joins import lookup_join
from starwake.operators.ordering import with_running_totals
from starwake.session import scratch_table, shuffle_partitions


@dataclass(frozen=True)
class SourceMixture:
    """The target proportions of the sources in every window.

    Sources listed in ``shares`` get those fractions. The others split the remainder in proportion to their token
    counts raised to ``exponent``: 1 preserves the corpus distribution through the last window, and 0 weights them
    equally. Every queue gets at least roughly one token per window. Listed sources and the ``largest`` others each
    have a dedicated queue. All remaining sources, and documents with a null source, share one final queue.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0
    largest: int = 64

    def __post_init__(self):
        if (
            any(share <= 0 for share in self.shares.values())
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must be positive and add up to 1 at most")

    def weights(
        self, token_counts: Mapping[str | None, int], window: int
    ) -> list[float]:
        """Return the target proportion of each queue, given the token count per queue."""
        raw_weights = {
            source: count**self.exponent
            for source, count in token_counts.items()
            if source not in self.shares
        }
        remainder = 1 - sum(self.shares.get(source, 0) for source in token_counts)
        shares = (
            self.shares.get(source)
            or remainder * raw_weights[source] / sum(raw_weights.values())
            for source in token_counts
        )
        return [max(share, 1 / window) for share in shares]


def _tokenize_with_offsets(docs: DataFrame, tokenizer: DocumentTokenizer) -> DataFrame:
    """Return each document's token ``ids``, bucket (``lot``) and token offset in its source and bucket (``ahead``).

    Documents within a source are ordered by a hash of ``doc_id``. Buckets are contiguous ranges of that hash, which
    spreads a dominant source across all partitions to avoid skew.
    """
    spark = docs.sparkSession
    doc_id_hash = xxhash64("doc_id")
    bucket = shiftright(
        doc_id_hash, 64 - (16 * shuffle_partitions(spark)).bit_length()
    ).alias("lot")
    typed_df = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    )
    encoded_df = typed_df.select(
        "doc_id", "source", bucket, tokenizer.of(spark, col("text")).alias("ids")
    )
    with_counts_df = encoded_df.withColumn(
        "doc_tokens",
        (length("ids") / np.dtype(tokenizer.id_type).itemsize).cast("long"),
    )
    running_window = (
        Window.partitionBy("lot", "source")
        .orderBy(doc_id_hash, "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_counts_df.withColumn(
        "ahead", F.sum("doc_tokens").over(running_window) - col("doc_tokens")
    )


def _count_queue_tokens(
    buckets_df: DataFrame, mixture: SourceMixture
) -> dict[str | None, int]:
    """Return the token count per queue, in round-robin order. The shared queue has the key None."""
    sources_df = (
        buckets_df.groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
        .filter(isnotnull("source"))
    )
    sort_keys = (
        col("source").isin(list(mixture.shares)).desc(),
        desc("tokens"),
        "source",
    )
    token_counts = dict(
        sorted(
            sources_df.orderBy(*sort_keys).head(len(mixture.shares) + mixture.largest)
        )
    )
    remaining_tokens = (buckets_df.agg(F.sum("tokens")).first()[0] or 0) - sum(
        token_counts.values()
    )
    return token_counts | ({None: remaining_tokens} if remaining_tokens else {})


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    window: int = 4096,
    mixture: SourceMixture = SourceMixture(),
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``window`` tokens.

    Deficit round-robin gives each source its share of every sequence to within a few tokens, and any deficit carries
    over to the next sequence. Once a source is exhausted, its share is redistributed to the others. Documents are
    split at share boundaries, so all sequences but the last are full. The result does not depend on how ``docs`` is
    partitioned.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` and ``length`` in the document,
    ``sequence_id`` (0-based), ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers. A
    null or empty text yields only the end token, and a long text spans as many sequences as needed. Duplicate rows
    and rows with a null id are each packed, with ties ordered by their tokens. Other columns are ignored, and empty
    input returns no rows.
    """
    tokenized_df = scratch_table(_tokenize_with_offsets(docs, tokenizer))
    buckets_df = scratch_table(
        tokenized_df.groupBy("source", "lot").agg(F.sum("doc_tokens").alias("tokens"))
    )
    token_counts = _count_queue_tokens(buckets_df, mixture)
    schedule = RoundRobinSchedule(
        list(token_counts.values()), mixture.weights(token_counts, window), window
    )
    id_type = tokenizer.id_type

    queue_ids = {
        source: i for i, source in enumerate(token_counts) if source is not None
    }
    queued_df = buckets_df.withColumn(
        "queue", coalesce(translate("source", queue_ids, "int"), lit(len(queue_ids)))
    )
    bucket_key = struct("source", "lot").alias("lot_key")
    bucket_ends_df = with_running_totals(
        queued_df, ["queue"], ["lot", "source"], {"lot_end": "tokens"}
    )
    bucket_starts_df = scratch_table(
        bucket_ends_df.select(
            bucket_key, "queue", (col("lot_end") - col("tokens")).alias("lot_start")
        )
    )
    with_offsets_df = lookup_join(
        tokenized_df.select("*", bucket_key), bucket_starts_df, ["lot_key"], ["lot"]
    ).select(
        "doc_id",
        "source",
        "doc_tokens",
        "queue",
        (col("lot_start") + col("ahead")).alias("first"),
        "ids",
    )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids"):
            pieces = schedule.pieces(
                *(chunk[name].to_numpy() for name in ("queue", "first", "doc_tokens"))
            )
            doc_indexes, starts = pieces.pop("document"), pieces["start"]
            uint32_buffers = [
                np.frombuffer(ids, id_type).astype("<u4").tobytes()
                for ids in chunk["ids"].to_pylist()
            ]
            byte_ranges = zip(
                doc_indexes.tolist(),
                (4 * starts).tolist(),
                (4 * (starts + pieces["length"])).tolist(),
            )
            ids = pa.array(
                [uint32_buffers[index][begin:end] for index, begin, end in byte_ranges],
                pa.binary(),
            )
            doc_columns = {
                name: chunk[name].take(doc_indexes)
                for name in ("doc_id", "source", "doc_tokens")
            }
            yield pa.record_batch(doc_columns | pieces | {"ids": ids})

    position_schema = "start long, length long, sequence_id long, offset long"
    return with_offsets_df.mapInArrow(
        split_documents,
        f"doc_id long, source string, doc_tokens long, {position_schema}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with piece ``offsets``, ``n_tokens`` and padded ``ids``."""
    sorted_parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_parts, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        col("parts.offset").alias("offsets"),
        "n_tokens",
        padded_ids.alias("ids"),
    )
