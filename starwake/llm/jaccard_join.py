"""Exact Jaccard self-join over word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. Sets with too many exclusive shingles cannot link to (be similar to) any other. Pruning them drops most of a corpus.
3. The remaining sets are assigned to bounded blocks, each within one size band. Similar sets are at most a band apart.
4. A tile is a pair of blocks. It is generated only if the blocks share one of their members' rarest shingles, as any
   two similar sets must, so the tile count scales with the number of near duplicates, not the corpus size squared.
5. Within a tile, bitmap signatures give an upper bound on each overlap, and the remaining pairs are verified exactly.
6. Each tile emits a spanning forest and link counts, from which the duplicate groups are computed.

Each pair of sets is compared in at most one tile, and a large group of near duplicates spans many tiles. Counting its
links requires all of them. When only the groups are needed, a few tiles first connect these sets into a component
(``family``), and tiles within a component are skipped because they cannot change the grouping.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starwake.llm.batches import WordBatch, split_batches, counts_to_offsets
from starwake.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from starwake.llm.columns import document_key
from starwake.llm.components import connected_components
from starwake.llm.jaccard_tiles import LINK_SCHEMA, compare_tiles
from starwake.operators.joins import lookup_join, semi_join
from starwake.session import Store, scratch_table, shuffle_partitions, temporary_tables

# The prefilter samples this multiple of the largest fraction of exclusive shingles that a linked set can have. It
# affects performance only, never results.
_SIEVE_MARGIN = 2
# The sampled shingles are shuffled in this many sequential slices, so only one slice needs disk space at a time.
_SIEVE_SLICES = 4
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 1 << 17


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch(texts)
    hashes, sets = words.shingles(width), []
    for start, end in pairwise(words.bounds.tolist()):
        ordered = np.sort(hashes[start : min(end, max(end - width, start) + 1)])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _build_sketches(
    texts: DataFrame, width: int, share: Fraction = Fraction(1)
) -> DataFrame:
    """Replace the ``text`` column with the ``digest``, ``n_shingles`` and ``tokens`` of its shingle set.

    The tokens are the shingle hashes that fall in the lowest ``share`` of the hash range.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = _build_shingle_sets(chunk["text"], width)
            samples = [
                shingles[: shingles.searchsorted(max_hash, "right")]
                for shingles in sets
            ]
            sketch_columns = {
                "digest": [
                    xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets
                ],
                "n_shingles": [len(shingles) for shingles in sets],
                "tokens": pa.ListArray.from_arrays(
                    counts_to_offsets([len(tokens) for tokens in samples]),
                    np.concatenate(samples),
                ),
            }
            yield pa.record_batch(
                {name: chunk[name] for name in chunk.column_names if name != "text"}
                | sketch_columns
            )

    sketch_schema = StructType.fromDDL(
        "digest string, n_shingles long, tokens array<long>"
    )
    return texts.mapInArrow(
        sketch_batches, StructType([*texts.drop("text").schema, *sketch_schema])
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per non-empty set, with a ``set_id``, its smallest ``document`` key and a count of ``copies``."""
    grouped = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    deduplicated = grouped.agg(
        F.min("document").alias("document"), count("*").alias("copies")
    )
    return deduplicated.withColumn("set_id", monotonically_increasing_id())


def _min_overlap(share: Fraction) -> Column:
    """Return ``ceil(n_shingles * share)`` using integer arithmetic."""
    return expr(
        f"(n_shingles * {share.numerator} + {share.denominator - 1}) div {share.denominator}"
    )


def _holder() -> Column:
    """Return a compact hash key that all copies of a set share, computed without a shuffle."""
    return xxhash64("digest")


def _count_exclusive_tokens(sketches: DataFrame, store: Store) -> DataFrame:
    """Count the tokens that occur under only one set key (``holder``), returned per key as ``own``."""
    postings = sketches.withColumn("holder", _holder()).select(
        "holder", explode("tokens").alias("token")
    )

    def count_slice(slice_idx: int) -> DataFrame:
        by_token = postings.filter(
            pmod("token", lit(_SIEVE_SLICES)) == slice_idx
        ).groupBy("token")
        exclusive = by_token.agg(
            F.min("holder").alias("holder"), F.max("holder").alias("last")
        ).filter("holder = last")
        return store(exclusive.groupBy("holder").count())

    partial_counts = reduce(DataFrame.union, map(count_slice, range(_SIEVE_SLICES)))
    return partial_counts.groupBy("holder").agg(F.sum("count").alias("own"))


def _flag_linkable_sets(
    sets: DataFrame, exclusive_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add a ``linkable`` flag, which is false for sets with too many exclusive tokens to reach the threshold."""
    joined = sets.withColumn("holder", _holder()).join(
        exclusive_counts, "holder", "left"
    )
    # Sets with colliding hash keys were counted together, so their counts cannot be used for pruning.
    has_collision = count("*").over(Window.partitionBy("holder")) > 1
    max_overlap = col("n_shingles") - zeroifnull("own")
    return joined.withColumn(
        "linkable", has_collision | (max_overlap >= _min_overlap(threshold))
    ).drop("holder", "own")


def _build_rows_and_sets(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and size, and the flagged sets. Tokens dominate disk usage, so they are stored once."""
    with temporary_tables(texts.sparkSession) as temp_store:
        sketches = temp_store(
            _build_sketches(texts, width, (1 - threshold) * _SIEVE_MARGIN)
        )
        rows = store(sketches.drop("tokens"))
        exclusive_counts = _count_exclusive_tokens(sketches, temp_store)
        return rows, store(
            _flag_linkable_sets(
                temp_store(_deduplicate_sets(rows)), exclusive_counts, threshold
            )
        )


def _get_linkable_texts(sets: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """Return ``set_id``, ``copies`` and a representative ``text`` for each linkable set."""
    linkable = store(sets.filter("linkable").select("document", "set_id", "copies"))
    bloom_filter = broadcast_bloom_filter(linkable.select(xxhash64("document")))

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(bloom_filter.value, hashes.to_numpy())] = True
        return pa.array(mask)

    # Without the Bloom filter, the join would shuffle the whole corpus to fetch a small part of it.
    candidates = texts.filter(might_contain(xxhash64("document")))
    linkable_texts = store(
        linkable.join(candidates, "document")
        .dropDuplicates(["document"])
        .drop("document")
    )
    bloom_filter.unpersist()
    return linkable_texts


def _compute_prefixes(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return the candidate sets, each with the ``prefix`` tokens that also occur in another set.

    With shingles ordered rarest first, the first one that two similar sets share is in both prefixes. In the smaller
    set it is also within the first ``head`` prefix tokens, which prunes pairs of texts that only share a template.
    The ``anchor`` is the first of the most frequent shingles in the prefix. Near duplicates usually have the same one.
    """
    postings = sets.select("set_id", explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").count().filter("count > 1")
    shared_tokens = store(
        token_counts.select(
            "token", floor(log2("count")).cast("byte").alias("commonness")
        )
    )
    by_frequency = sort_array(collect_list(struct("commonness", "token"))).alias(
        "ranked"
    )
    # Force a sort-merge join. Based on file size, Spark would broadcast a million shared tokens through the driver.
    with_frequency = postings.join(shared_tokens.hint("merge"), "token")
    ranked = (
        with_frequency.groupBy("set_id")
        .agg(by_frequency)
        .join(sets.drop("tokens"), "set_id")
    )
    length, head = (
        F.size("ranked") - _min_overlap(share) + 1
        for share in (threshold, 2 * threshold / (1 + threshold))
    )
    prefixes = ranked.filter(length > 0).withColumns(
        {"head": head, "ranked": F.slice("ranked", 1, length.cast("int"))}
    )
    anchor_pos = array_position(
        col("ranked.commonness"), array_max("ranked.commonness")
    ).cast("int")
    columns = {
        "prefix": col("ranked.token"),
        "anchor": element_at("ranked.token", anchor_pos),
    }
    return prefixes.withColumns(columns).drop("ranked")


def size_band(size: Column, threshold: float) -> Column:
    """Bucket ``size`` into geometric bands slightly wider than the maximum size ratio of two similar sets."""
    return floor(ln(size) / math.log(1.01 / threshold))


def _assign_blocks(
    sets: DataFrame, threshold: Fraction, block_sets: int, store: Store
) -> DataFrame:
    """Add ``band`` and ``block``, hash-partitioning the sets of each anchor and band into as many blocks as needed.

    ``part`` is the zero-based index among those blocks, and ``parts`` is their count, or null if one block is enough.
    """
    banded = sets.withColumn("band", size_band(col("n_shingles"), float(threshold)))
    load = F.sum(greatest(lit(1 / block_sets), col("n_shingles") / _BLOCK_SHINGLES))
    skewed_keys = store(
        banded.groupBy("anchor", "band")
        .agg(ceil(load).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("digest"), coalesce("parts", lit(1)))
    with_parts = lookup_join(banded, skewed_keys, ["anchor", "band"], ["set_id"])
    return with_parts.withColumn("part", salt).withColumn(
        "block", xxhash64("anchor", "band", "part")
    )


def _find_candidate_pairs(sets: DataFrame, key: str) -> DataFrame:
    """Return pairs of ``key`` values at most one band apart, with each prefix ``token`` that they share.

    ``other`` is the greater value. At least one side must have the token in the head of a prefix.
    """
    exploded = sets.select(
        posexplode("prefix").alias("place", "token"),
        struct(key, "band").alias("one"),
        "head",
    )
    postings = exploded.groupBy("token", "one").agg(
        bool_or(col("place") < col("head")).alias("in_head")
    )
    joined = postings.filter("in_head").join(
        postings.toDF("token", "other", "mutual"), "token"
    )
    pairs = joined.filter(
        f"one.{key} != other.{key} and abs(one.band - other.band) <= 1 and (one < other or not mutual)"
    )
    ordered = pairs.select(
        "token",
        least("one", "other").alias("lower"),
        greatest("one", "other").alias("upper"),
    )
    return ordered.select("token", "lower.*", "upper.*").toDF(
        "token", key, "band", "other", "other_band"
    )


def _intra_block_tiles(sets: DataFrame) -> DataFrame:
    return (
        sets.groupBy("block")
        .count()
        .filter("count > 1")
        .select("block", lit(None).cast("long").alias("other"))
    )


def _candidate_tiles(sets: DataFrame) -> DataFrame:
    """Return the ``(block, other)`` pairs that may contain a link. ``other`` is null for a self-comparison."""
    return (
        _find_candidate_pairs(sets, "block")
        .select("block", "other")
        .distinct()
        .union(_intra_block_tiles(sets))
    )


def _spanning_tiles(skewed: DataFrame) -> DataFrame:
    """Return about one tile per block: a binary tree over the parts of each anchor and band, plus the roots' tiles."""
    parent = xxhash64("anchor", "band", shiftright("part", 1)).alias("other")
    return (
        skewed.filter("part > 0")
        .select("block", parent)
        .distinct()
        .union(_candidate_tiles(skewed.filter("part = 0")))
    )


def _cross_component_tiles(sets: DataFrame) -> DataFrame:
    """Return the ``_candidate_tiles`` that are not within a single component (``family``).

    Candidates are paired at the component level, so intra-component tiles are never generated.
    """
    sides = sets.withColumn("side", coalesce("family", "block"))
    postings = sides.select(
        explode("prefix").alias("token"), "side", "band", "block"
    ).distinct()
    left_keys = ["token", "side", "band"]
    right_keys = ["token", "other", "other_band"]
    pairs = (
        _find_candidate_pairs(sides, "side")
        .join(postings, left_keys)
        .join(postings.toDF(*right_keys, "other_block"), right_keys)
    )
    pairs = pairs.select("block", col("other_block").alias("other")).distinct()
    return pairs.union(_intra_block_tiles(sets.filter(isnull("family"))))


def _build_block_members(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Collect each block's members with their sorted shingles, recomputed for only the few texts that need them."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            packed = pa.array(
                [
                    shingles.astype("<i8").tobytes()
                    for shingles in _build_shingle_sets(chunk["text"], width)
                ]
            )
            yield chunk.drop_columns("text").append_column("shingles", packed)

    members = (
        sets.select("block", "set_id")
        .join(texts, "set_id")
        .select("block", "set_id", "copies", "text")
    )
    shingled = members.mapInArrow(
        shingle_batches, "block long, set_id long, copies long, shingles binary"
    )
    return shingled.groupBy("block").agg(
        collect_list(struct("set_id", "copies", "shingles")).alias("members")
    )


def _compared(tiles: DataFrame, blocks: DataFrame, threshold: Fraction) -> DataFrame:
    cross_block = (
        tiles.dropna()
        .join(blocks.toDF("other", "right"), "other")
        .select("block", "other", "right")
    )
    with_members = cross_block.unionByName(
        tiles.filter(isnull("other")), allowMissingColumns=True
    )
    with_members = with_members.join(blocks.toDF("block", "left"), "block")
    # Tiles are compute-heavy relative to their size in bytes, so balance partitions by tile count rather than by size.
    balanced = with_members.repartition(
        shuffle_partitions(tiles.sparkSession), "block", "other"
    )
    return balanced.select("left", "right").mapInArrow(
        lambda batches: compare_tiles(batches, threshold), LINK_SCHEMA
    )


def _find_large_components(links: DataFrame, min_sets: int, store: Store) -> DataFrame:
    """Return ``set_id`` and ``family`` (a representative set) for components with at least ``min_sets`` sets."""
    members = connected_components(links.select("set_id", "root"), store).toDF(
        "set_id", "family"
    )
    large_components = (
        members.groupBy("family")
        .count()
        .filter(col("count") >= min_sets)
        .select("family")
    )
    return store(semi_join(members, store(large_components), ["set_id"]))


def _find_similarity_links(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    block_sets: int,
    counted: bool,
    store: Store,
) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows connecting all similar sets. Unless ``counted``, ``n_links`` only signals a link."""

    def compute_links(sets: DataFrame, tiles: DataFrame) -> DataFrame:
        return store(
            _compared(
                store(tiles), store(_build_block_members(sets, texts, width)), threshold
            )
        )

    with temporary_tables(texts.sparkSession) as temp_store:
        prefixes = store(
            _compute_prefixes(
                temp_store(_build_sketches(texts, width)), threshold, temp_store
            )
        )
    candidates = store(_assign_blocks(prefixes, threshold, block_sets, store))
    skewed = candidates.filter(isnotnull("parts"))
    if counted or skewed.isEmpty():
        return compute_links(candidates, _candidate_tiles(candidates))
    components = _find_large_components(
        compute_links(skewed, _spanning_tiles(skewed)), block_sets, store
    )
    # Give each component its own blocks. Otherwise a few unrelated sets would force all of its tiles to be compared.
    labeled = prefixes.join(components, "set_id", "left").withColumn(
        "anchor", coalesce("family", "anchor")
    )
    regrouped = store(_assign_blocks(labeled, threshold, block_sets, store))
    component_links = components.select(
        "set_id", col("family").alias("root"), lit(1).alias("n_links")
    )
    return compute_links(regrouped, _cross_component_tiles(regrouped)).union(
        component_links
    )


def _build_duplicate_groups(
    sets: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return ``digest``, the group's ``first`` document and ``n_links`` for each set with exact or near duplicates."""
    components = connected_components(links.select("set_id", "root"), store).toDF(
        "set_id", "component"
    )
    link_counts = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("partners"))
        .join(components, "set_id")
    )
    members = sets.select("set_id", "digest", "document", "copies").join(
        link_counts, "set_id", "left"
    )
    members = store(members.filter("copies > 1 or partners > 0"))
    canonical_docs = (
        members.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("document").alias("first"))
    )
    return lookup_join(
        members, store(canonical_docs), ["component"], ["set_id"]
    ).select(
        "digest",
        coalesce("first", "document").alias("first"),
        (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
    )


def _assign_document_groups(
    docs: DataFrame, width: int, threshold: float, block_sets: int, counted: bool
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, its group's ``first`` key and ``n_links`` if ``counted``."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(document_key(docs).alias("document"), "text")
    with temporary_tables(docs.sparkSession) as store:
        rows, sets = _build_rows_and_sets(texts, width, ratio, store)
        links = _find_similarity_links(
            _get_linkable_texts(sets, texts, store),
            width,
            ratio,
            block_sets,
            counted,
            store,
        )
        with_groups = lookup_join(
            rows,
            store(_build_duplicate_groups(sets, links, store)),
            ["digest"],
            ["document"],
        )
        link_columns = [zeroifnull("n_links").alias("n_links")] if counted else []
        canonical_key = coalesce("first", "document").alias("first")
        return scratch_table(
            with_groups.select("document", "n_shingles", canonical_key, *link_columns)
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = _BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by linking pairs with a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased and compared by 64-bit hash. A shorter text is a single shingle, and long texts are not truncated.
    ``block_sets`` is a soft limit on block size and does not affect which links are found. ``docs`` is scanned twice.

    Counting links compares all distinct near duplicates in a group pairwise. Without ``count_links`` the groups are
    the same, ``n_links`` is omitted, and the cost of a large group of close duplicates is linear in its size.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows it links to). A text that is null or has no words has an empty
    set and no links. The threshold is inclusive. Duplicate rows count as copies. Rows with a null id are linked like
    any other, and a group with only null ids has a null ``component_id``. Other columns are ignored, and an empty
    input gives an empty result.
    """
    groups = _assign_document_groups(
        docs, shingle_words, threshold, block_sets, count_links
    )
    with_ids = groups.withColumns(
        {"document": col("document.doc_id"), "first": col("first.doc_id")}
    )
    return with_ids.withColumnsRenamed({"document": "doc_id", "first": "component_id"})


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``group_near_duplicates`` group, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by the other columns. Dissimilar texts are all
    kept, even if their ids are equal or null. Texts that are null or have no words are also kept, once per id.
    """
    groups = _assign_document_groups(
        docs, shingle_words, threshold, _BLOCK_SETS, counted=False
    )
    canonical_docs = groups.filter(col("document") == col("first")).select("document")
    rows = docs.select(struct("*").alias("row"), document_key(docs).alias("document"))
    dedup_window = Window.partitionBy("document").orderBy(
        col("row").dropFields("text").cast("string")
    )
    ranked = rows.join(canonical_docs, "document", "left_semi").withColumn(
        "turn", row_number().over(dedup_window)
    )
    return ranked.filter("turn = 1").select("row.*")
