"""Detect benchmark contamination in a corpus with a prefix-filtered join on shingle sets.

Each benchmark item is split into sliding windows, and each window is represented as a set of positional shingles. Any
document span that contains enough of a window must contain one of the window's rarest shingles (its prefix), so only
prefixes are joined. Each match aligns the window to one position in the document. The candidate is then bounds-checked
and verified by comparing the actual words.

The corpus is scanned twice, once for shingle frequencies and once for matching, and is never shuffled. The benchmark
stays a DataFrame and can be any size: only fixed-size Bloom filters are broadcast, to prune shingles before the join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
)

from starwake.llm.batches import WordBatch, split_batches
from starwake.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from starwake.llm.columns import DOCUMENT_KEY_TYPE, document_key
from starwake.session import scratch_table, temporary_tables

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PROBES_PER_BATCH = 10_000


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. It matches
    any document span of the same length that has at least a ``containment`` fraction of its shingles (n-grams of
    ``shingle_words`` words) at the same positions; 1 requires an exact match. A document is contaminated when matches
    cover at least a ``hit_share`` fraction of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_share: float = 0.05

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must lie in (0, 1]"
            )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's windows with their ``words``, shingle hashes and minimum matching shingles (``needed``)."""
    containment = Fraction(config.containment).limit_denominator(1_000_000)

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = WordBatch(chunk["text"], _SEPARATORS)
            hashes = words.shingles(config.shingle_words)
            for item_idx, (item_start, item_end) in enumerate(
                pairwise(words.bounds.tolist())
            ):
                if size := min(item_end - item_start, config.window_words):
                    starts, n_shingles = (
                        range(item_start, item_end - size + 1),
                        max(size - config.shingle_words, 0) + 1,
                    )
                    yield pa.record_batch(
                        {
                            "item_id": chunk["item_id"].take([item_idx] * len(starts)),
                            "words": [
                                words.excerpt(start, start + size) for start in starts
                            ],
                            "tokens": [
                                hashes[start : start + n_shingles] for start in starts
                            ],
                            "needed": [math.ceil(containment * n_shingles)]
                            * len(starts),
                        }
                    )

    items = benchmark.select(col("item_id").cast("string"), "text")
    return items.mapInArrow(
        generate_windows,
        "item_id string, words array<binary>, tokens array<long>, needed long",
    ).distinct()


def _count_corpus_shingles(
    texts: DataFrame, tokens: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the occurrences of ``tokens`` in the corpus. The result may include Bloom filter false positives."""
    bloom_filter = broadcast_bloom_filter(tokens)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for hashes in map(WordBatch(chunk["text"], _SEPARATORS).shingles, widths):
                token_counts = np.unique(
                    hashes[probe_bloom_filter(bloom_filter.value, hashes)],
                    return_counts=True,
                )
                yield pa.record_batch(list(token_counts), ["token", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("frequency"))


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Index each distinct window by its rarest shingles, one per row. Any match must contain at least one of them."""
    shingles = (
        windows.drop("item_id")
        .distinct()
        .select("*", posexplode("tokens").alias("place", "token"))
    )
    with_frequency = shingles.join(
        _count_corpus_shingles(texts, shingles.select("token"), widths), "token", "left"
    )
    rank = row_number().over(
        Window.partitionBy("words").orderBy(
            asc_nulls_first("frequency"), "token", "place"
        )
    )
    prefixes = with_frequency.withColumn("rarity", rank).filter(
        "rarity <= size(tokens) - needed + 1"
    )
    return prefixes.select("token", "place", "words", "needed")


def _build_probes(
    texts: DataFrame, tokens: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Return candidate positions of ``tokens`` in each text, with the context within ``radius`` words and its offset.

    Also emits one row per text with a null token to carry its word count.
    """
    bloom_filter = broadcast_bloom_filter(tokens)
    dtypes = {
        "token": pa.int64(),
        "at": pa.int64(),
        "around_at": pa.int64(),
        "around": pa.list_(pa.binary()),
    }

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = WordBatch(chunk["text"], _SEPARATORS)
            docs = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            names = [*docs.column_names, *dtypes]
            yield pa.record_batch(
                [
                    *docs.columns,
                    *(pa.nulls(len(docs), dtype) for dtype in dtypes.values()),
                ],
                names,
            )
            for hashes in map(words.shingles, widths):
                candidates = probe_bloom_filter(bloom_filter.value, hashes)
                for offset in range(0, len(candidates), _PROBES_PER_BATCH):
                    positions = candidates[offset : offset + _PROBES_PER_BATCH]
                    doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
                    starts = words.bounds[doc_idx]
                    ends = words.bounds[doc_idx + 1]
                    low = np.maximum(positions - radius, starts)
                    high = np.minimum(positions + radius + 1, ends)
                    context = pa.array(map(words.excerpt, low, high), dtypes["around"])
                    columns = [
                        *docs.take(doc_idx).columns,
                        hashes[positions],
                        positions - starts,
                        low - starts,
                        context,
                    ]
                    yield pa.record_batch(columns, names)

    return texts.mapInArrow(
        generate_probes,
        f"document {DOCUMENT_KEY_TYPE}, n_words long, token long, at long, around_at long, around array<binary>",
    )


def _find_window_matches(
    probes: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the document, window and ``start`` of each match. Spark can split skewed partitions of this join."""
    size = F.size("words")
    width = config.shingle_words
    long_enough = col("n_words") >= size
    in_bounds = (col("start") >= 0) & (col("start") + size <= col("n_words"))
    offset = (col("start") - col("around_at")).cast("int")
    matched_positions = F.filter(
        sequence(lit(1), greatest(size - width + 1, lit(1))),
        lambda pos: F.slice("words", pos, width)
        == F.slice("around", offset + pos, least(size, lit(width))),
    )
    candidates = probes.join(prefixes, "token").withColumn(
        "start", col("at") - col("place")
    )
    verified = candidates.filter(
        when(long_enough & in_bounds, F.size(matched_positions) >= col("needed"))
    )
    return verified.select("document", "start", "words")


def _measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Compute the ``find_contamination`` result, keyed by ``document`` instead of ``doc_id``."""
    texts = docs.select(document_key(docs).alias("document"), "text")
    with temporary_tables(docs.sparkSession) as store:
        windows = store(_build_benchmark_windows(benchmark, config))
        # An item shorter than a shingle becomes one narrower shingle, so there are at most ``shingle_words`` widths.
        width = least(F.size("words"), lit(config.shingle_words))
        widths = windows.agg(collect_set(width)).first()[0]
        prefixes = store(_build_prefix_index(windows, texts, widths))
        probes = store(
            _build_probes(
                texts, prefixes.select("token"), widths, config.window_words - 1
            )
        )

        matches = _find_window_matches(probes, prefixes, config).join(
            windows.select("words", "item_id"), "words"
        )
        hit_positions = flatten(
            collect_set(sequence("start", col("start") + F.size("words") - 1))
        )
        hits = matches.groupBy("document").agg(
            sort_array(array_distinct(hit_positions)).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        word_counts = probes.filter(isnull("token")).select("document", "n_words")
        ratio = Fraction(config.hit_share).limit_denominator(1_000_000)
        n_hits = array_size("hit_words").cast("long")
        is_contaminated = n_hits * ratio.denominator >= col("n_words") * ratio.numerator
        return scratch_table(
            word_counts.join(hits, "document", "left").select(
                "document",
                "n_words",
                coalesce("hit_words", array().cast("array<long>")).alias("hit_words"),
                coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
                coalesce(is_contaminated, lit(False)).alias("contaminated"),
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure how much each row of ``docs`` (``doc_id``, ``text``) overlaps ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Returns one row per input row
    with ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of matched words), ``item_ids`` (items with a
    matching window, as sorted strings) and ``contaminated``. The ``hit_share`` threshold is inclusive.

    Null and empty texts in either input have no words, and long texts are not truncated. Items with a null id still
    match but are not listed. Duplicate items count once. Duplicate documents and those with a null id each get their
    own row. Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` gives an empty result.
    """
    return (
        _measure_contamination(docs, benchmark, config)
        .select("document.doc_id", "*")
        .drop("document")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove contaminated rows from ``docs``, preserving all columns.

    Each row is evaluated on its own text, so a clean row is kept even if its id is null or shared with a dropped row.
    """
    flagged = scratch_table(
        _measure_contamination(docs, benchmark, config)
        .filter("contaminated")
        .select("document")
    )
    return docs.join(flagged, document_key(docs) == flagged["document"], "left_anti")
