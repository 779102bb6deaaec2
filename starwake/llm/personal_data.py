"""Detect personal data (PII) by bootstrapping from well-formed seeds. No Python runs on executors.

Email addresses, IP addresses, card numbers and phone numbers can be recognised by their format. They serve as seeds,
and the words around them become context patterns such as ``me at _``. Patterns and identifiers form a bipartite graph
in which each side scores the other: a pattern is trusted if most identifiers it matches are personal, and an identifier
is accepted if a trusted pattern matches it. Accepted identifiers then support further patterns in the next iteration.

Texts are read once and never shuffled. The graph holds only their identifier-like tokens.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from starwake.llm.columns import bind, prefix_scan, total
from starwake.operators.joins import lookup_join
from starwake.session import Store, scratch_table, temporary_tables

LEARNED_KIND = "identifier"

# A token of at least six characters that contains a digit, '@' or '_', such as a handle or an account number.
_IDENTIFIER_PATTERN = r"(?<![\w.@/+\p{L}-])(?=[A-Za-z./+-]*+[0-9@_])(?=[\w.@/+-]{6})@?\w++(?:[.@/+-]\w++)*+"
_CONTEXT_CHARS = 48

# Decimal sums are order-independent, so partitioning cannot change whether a pattern meets the threshold.
_CONFIDENCE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of bootstrap ``iterations``.

    A pattern's confidence is the mean confidence of the distinct identifiers it matches, smoothed with ``doubt``
    pseudo-counts of confidence 0. A trusted pattern must reach ``min_confidence`` and match at least ``min_support``
    known identifiers. Seeds have confidence 1, and other identifiers take that of their best trusted pattern.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    min_support: int = 3
    doubt: float = 2.0


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return length(_extract_digits(value)).between(12, 19) & (
        total(transform(reversed_digits, luhn_term)) % 10 == 0
    )


# Regex and validator for each seed kind. Lookbehinds and possessive quantifiers keep matching linear and avoid stack
# overflows on very long tokens.
_SEED_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9]){11,}+", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}
SEED_KINDS = tuple(_SEED_DETECTORS)


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build a token's context patterns: the previous word, the previous two words, and one word on each side."""

    def normalize(text: Column) -> Column:
        return regexp_replace(regexp_replace(lower(text), r"\s+", " "), r"\p{N}+", "0")

    word, separator = r"[\p{L}0]++", r"[^\p{L}0]*+"
    unigram, bigram = (
        regexp_substr(normalize(before), lit(rf"(?:{word}{separator}){{{n}}}\z"))
        for n in (1, 2)
    )
    slot = lit("_")
    next_word = regexp_substr(normalize(after), lit(rf"\A{separator}{word}"))
    return array_compact(
        array(
            concat(unigram, slot),
            concat(bigram, slot),
            concat(unigram, slot, next_word),
        )
    )


def _find_valid_matches(
    text: Column, kind: str, pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the leftmost non-overlapping regex matches that pass ``is_valid``, with their offsets and context."""

    def build_mentions(matches: Column, gaps: Column) -> Column:
        end_offsets = prefix_scan(
            transform(matches, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            end_offsets,
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return bind(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_mentions(matches, gaps),
        )

    mentions = bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(mentions, lambda mention: is_valid(mention["value"]))


def _drop_seed_overlaps(mentions: Column) -> Column:
    """Drop non-seed mentions that overlap a seed. All seeds are kept."""

    # Non-seed tokens sort just before their end offset, so the sweep has already seen any seed starting within them.
    def to_sweep_event(mention: Column) -> Column:
        is_seed = mention["kind"] != LEARNED_KIND
        position = when(is_seed, mention["start"]).otherwise(mention["end"] - 0.5)
        seed_end = when(is_seed, mention["end"]).otherwise(0)
        return struct(
            position.alias("at"), seed_end.alias("reach"), mention.alias("mention")
        )

    def null_if_overlapping(mention: Column, max_seed_end: Column) -> Column:
        return when(
            (mention["kind"] != LEARNED_KIND) | (max_seed_end <= mention["start"]),
            mention,
        )

    return bind(
        sort_array(transform(mentions, to_sweep_event)),
        lambda events: array_compact(
            zip_with(
                events["mention"],
                prefix_scan(events["reach"], greatest),
                null_if_overlapping,
            )
        ),
    )


def _extract_mentions(text: Column) -> Column:
    """Extract the seeds and other identifier-like tokens from a text."""

    def run_detectors(search_text: Column) -> Column:
        detectors = _SEED_DETECTORS | {
            LEARNED_KIND: (_IDENTIFIER_PATTERN, lambda value: length(value) >= 6)
        }
        return concat(
            *(
                _find_valid_matches(search_text, kind, *detector)
                for kind, detector in detectors.items()
            )
        )

    return _drop_seed_overlaps(
        bind(when(text.rlike("[0-9@_]"), text).otherwise(""), run_detectors)
    )


def _run_bootstrap_iteration(
    edges_df: DataFrame, known_df: DataFrame, config: BootstrapConfig, store: Store
) -> DataFrame:
    """Score patterns from the known identifiers, then propagate trusted patterns' confidence to their identifiers."""
    confidence = (F.sum("confidence") / (count("*") + config.doubt)).cast(
        _CONFIDENCE_TYPE
    )
    by_pattern = lookup_join(edges_df, known_df, ["value"], ["pattern"]).groupBy(
        "pattern"
    )
    trusted_df = by_pattern.agg(
        confidence.alias("confidence"), count("confidence").alias("support")
    ).filter(
        (col("confidence") >= config.min_confidence)
        & (col("support") >= config.min_support)
    )
    matched_df = (
        lookup_join(edges_df, store(trusted_df), ["pattern"], ["value"])
        .select("value", "confidence")
        .dropna()
    )
    return store(
        matched_df.union(known_df)
        .groupBy("value")
        .agg(F.max("confidence").alias("confidence"))
    )


def _learn_identifiers(
    mentions_df: DataFrame,
    seeds: DataFrame | None,
    config: BootstrapConfig,
    store: Store,
) -> DataFrame:
    """Return the hashed ``value`` and ``confidence`` of the seeds and of all identifiers learned from them."""
    pattern = explode(_build_context_patterns(col("before"), col("after"))).alias(
        "pattern"
    )
    edges_df = store(mentions_df.select("value", pattern).distinct())
    seed_values_df = mentions_df.filter(col("kind") != LEARNED_KIND).select("value")
    if seeds is not None:
        seed_values_df = seed_values_df.union(
            seeds.select(md5(lower("value"))).dropna()
        )
    known_df = store(
        seed_values_df.distinct().withColumn(
            "confidence", lit(1).cast(_CONFIDENCE_TYPE)
        )
    )
    for _ in range(config.iterations):
        previous_df = known_df
        known_df = _run_bootstrap_iteration(edges_df, known_df, config, store)
        if known_df.count() == previous_df.count():
            break
    return known_df


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Find personal data in ``docs`` (``doc_id``, ``text``). ``seeds`` can supply extra identifiers in ``value``.

    Returns ``doc_id`` and ``spans`` for each row. Spans are structs of ``kind``, ``start``, ``end`` (0-based code
    point offsets, end exclusive) and ``confidence``, sorted by start and then in ``SEED_KINDS`` order. Seeds of
    different kinds may overlap. A learned identifier has the kind ``identifier``, is matched case-insensitively
    wherever it occurs, and never overlaps a seed.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows with a null id each
    produce an output row, but duplicates add no weight to a pattern. The confidence threshold is inclusive. Other
    columns are ignored, and empty input returns no rows.
    """
    with temporary_tables(docs.sparkSession) as store:
        row_id = monotonically_increasing_id().alias("row")
        extracted_df = store(
            docs.select(
                "doc_id", _extract_mentions(col("text")).alias("mentions")
            ).select("*", row_id)
        )
        # Hash the values to keep the graph's rows small regardless of token length.
        mentions_df = extracted_df.select("row", inline("mentions")).withColumn(
            "value", md5(lower("value"))
        )
        known_df = _learn_identifiers(mentions_df, seeds, config, store)

        accepted_df = lookup_join(mentions_df, known_df, ["value"], ["row"]).filter(
            isnotnull("confidence")
        )
        kind_rank = array_position(lit([*SEED_KINDS, LEARNED_KIND]), col("kind"))
        span = struct(
            "kind", "start", "end", col("confidence").cast("double").alias("confidence")
        )
        sorted_spans = sort_array(
            collect_list(struct("start", kind_rank, span.alias("span")))
        )["span"]
        spans_df = accepted_df.groupBy("row").agg(sorted_spans.alias("spans"))
        spans = coalesce(
            "spans", array().cast(spans_df.schema["spans"].dataType)
        ).alias("spans")
        return scratch_table(
            extracted_df.join(spans_df, "row", "left").select("doc_id", spans)
        )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``[EMAIL]``. Overlapping spans merge under the first tag."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = array_join(
                F.slice(characters, previous_end + 1, span["start"] - previous_end), ""
            )
            return when(
                span["start"] >= previous_end,
                concat(prefix, lit("["), upper(span["kind"]), lit("]")),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, array_max(max_ends) + 1),
        )

    redacted = bind(
        split(text, ""),
        lambda characters: bind(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
