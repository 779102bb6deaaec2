"""Quality rules that compare each document with reference distributions for its language. No Python runs on executors.

Prose has a stable mix of letters, spaces and punctuation, and uses its language's most common words at stable rates.
Keyword lists and all-caps, symbol-heavy or repetitive text do not. Both references are computed from the whole corpus,
and a document is rejected if its Jensen-Shannon distance from either is too large to be sampling noise at its length.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starwake.llm.columns import bind, total
from starwake.operators.joins import lookup_join
from starwake.operators.ordering import top_n_per_group
from starwake.session import Store, scratch_table, temporary_tables

# The frequent character classes are whitespace and lowercase or caseless letters. The rare classes are uppercase
# letters, digits and prose punctuation. All other characters fall into a final catch-all class.
_FREQUENT_CLASSES = r"\p{Ll}\s\p{Lo}\p{Lm}\p{M}"
_RARE_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""")
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW_WORDS = 5
_MAX_VOCABULARY_WORD_LENGTH = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for the character and word distances, which range from 0 to 1.

    A distance is only computed for texts with at least ``guard_chars`` characters or ``guard_words`` words, against
    references built from at least ``guard_documents`` documents. A language's word histogram has one bin for each of
    its ``common_words`` most frequent words and one for all other words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    guard_chars: int = 50
    guard_words: int = 50
    guard_documents: int = 10
    common_words: int = 24


def _split_words(text: Column) -> Column:
    return array_remove(split(text, r"\s+"), "")


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. A cheap hash check rules out most texts first."""
    ngram_size = lit(_REPEAT_WINDOW_WORDS)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, ngram_size)

    def find_duplicates(entries: Column) -> Column:
        def is_match(entry: Column, other: Column) -> Column:
            return when(
                entry["hash"] == other["hash"],
                get_ngram(entry["start"]) == get_ngram(other["start"]),
            )

        return F.filter(
            entries,
            lambda entry, i: is_match(entry, get(entries, i - 1))
            | is_match(entry, get(entries, i + 1)),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        entries = transform(
            hashes, lambda value, i: struct(value.alias("hash"), (i + 1).alias("start"))
        )
        starts = sort_array(bind(sort_array(entries), find_duplicates)["start"])
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes),
            bind(starts, count_covered_words),
        )

    ngram_count = F.size(words) - ngram_size + 1
    hashes = transform(
        sequence(lit(1), ngram_count), lambda start: xxhash64(get_ngram(start))
    )
    return coalesce(when(ngram_count > 1, bind(hashes, count_from_hashes)), lit(0))


def _word_histogram(words: Column, vocabulary: Column) -> Column:
    """Return the count of each vocabulary word, followed by the count of out-of-vocabulary words."""

    def build_histogram(ranks: Column) -> Column:
        match_count = F.size(ranks)
        counts = transform(
            vocabulary,
            lambda _, i: match_count - F.size(array_remove(ranks, i.cast("long") + 1)),
        )
        return array_append(counts, F.size(words) - match_count)

    return bind(
        array_remove(
            transform(words, lambda word: array_position(vocabulary, word)), 0
        ),
        build_histogram,
    )


def _build_vocabularies(texts_df: DataFrame, vocabulary_size: int) -> DataFrame:
    """Return each language's most frequent words (case-sensitive, not normalized) across all of its texts."""
    words_df = texts_df.filter(isnotnull("lang")).select(
        "lang", explode(_split_words(col("text"))).alias("word")
    )
    counts_df = (
        words_df.filter(octet_length("word") <= _MAX_VOCABULARY_WORD_LENGTH)
        .groupBy("lang", "word")
        .count()
    )
    top_words_df = top_n_per_group(
        counts_df, ["lang"], [desc("count"), "word"], vocabulary_size
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words_df.groupBy("lang").agg(sorted_words.alias("vocabulary"))


def _profile_texts(texts_df: DataFrame) -> DataFrame:
    """Compute each text's base counts and both histograms. Each row must include its language's ``vocabulary``."""
    text = col("text")
    words = col("words")
    rare_chars = col("rare")

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(rare_chars, f"[^{char_class}]+", ""))

    # Stripping the frequent classes first removes nearly all characters, so the per-class passes have little to scan.
    split_df = texts_df.withColumns(
        {
            "words": _split_words(text),
            "rare": regexp_replace(text, f"[{_FREQUENT_CLASSES}]+", ""),
        }
    )
    with_lengths_df = split_df.withColumn("word_chars", length(concat_ws("", words)))
    class_counts = [
        length(text) - col("word_chars"),
        col("word_chars") - length(rare_chars),
    ]
    class_counts += [
        *map(count_chars, _RARE_CLASSES),
        length(rare_chars) - count_chars("".join(_RARE_CLASSES)),
    ]
    metrics = {
        "n_words": F.size(words),
        "word_chars": col("word_chars"),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(words),
    }
    return with_lengths_df.select(
        "doc_id",
        "lang",
        *(value.cast("long").alias(name) for name, value in metrics.items()),
        array(*class_counts).alias("char_histogram"),
        _word_histogram(words, col("vocabulary")).alias("word_histogram"),
    )


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms, or null if either is null or all zeros."""

    def normalize(histogram: Column) -> Column:
        return bind(
            total(histogram),
            lambda size: transform(histogram, lambda count: try_divide(count, size)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(total(terms, "double")) / 2)


def _exceeds_distance_limit(
    distance: Column, histogram: Column, limit: float
) -> Column:
    """Return whether a distance exceeds the limit after allowing for sampling noise.

    A sample of size n from the reference distribution has a mean squared distance of about (bins - 1) / (8 n ln 2).
    Characters within a word are far from independent, so n is the word count for both histograms.
    """
    sampling_noise = try_divide(F.size(histogram) - 1, 8 * math.log(2) * col("n_words"))
    return coalesce(F.pow(distance, 2) > limit**2 + 1.5 * sampling_noise, lit(False))


def _pool_histograms(
    profiles_df: DataFrame, groups: Column, histogram_col: str, rules: QualityRules
) -> DataFrame:
    """Sum the histograms of each group that has enough documents. ``groups`` is an array of each row's group keys."""
    exploded_df = profiles_df.select(
        explode(array_compact(groups)).alias("group"), histogram_col
    )
    by_bin = exploded_df.select("group", posexplode(histogram_col)).groupBy(
        "group", "pos"
    )
    bins_df = by_bin.agg(F.sum("col").alias("count"), F.count("*").alias("documents"))
    ordered_counts = sort_array(collect_list(struct("pos", "count")))["count"]
    return (
        bins_df.filter(col("documents") >= rules.guard_documents)
        .groupBy("group")
        .agg(ordered_counts.alias("usual"))
    )


def _apply_quality_rules(
    profiles_df: DataFrame, reference_df: DataFrame, rules: QualityRules, store: Store
) -> DataFrame:
    """Add each profile's distances from the pooled histograms of ``reference_df``, and the ``kept`` flag."""
    language_key = concat(lit("lang:"), "lang")
    corpus_key = lit("corpus")
    pooled_chars_df = store(
        _pool_histograms(
            reference_df, array(language_key, corpus_key), "char_histogram", rules
        )
    )
    pooled_words_df = store(
        _pool_histograms(reference_df, array(language_key), "word_histogram", rules)
    )
    df = profiles_df.withColumn("group", language_key)
    df = lookup_join(
        df, pooled_chars_df.toDF("group", "usual_chars"), ["group"], ["doc_id"]
    )
    df = lookup_join(
        df, pooled_words_df.toDF("group", "usual_words"), ["group"], ["doc_id"]
    )
    corpus_row = pooled_chars_df.filter(col("group") == corpus_key).first()
    char_reference = coalesce(
        "usual_chars", lit(corpus_row and corpus_row.usual).cast("array<long>")
    )

    char_counts = col("char_histogram")
    word_counts = col("word_histogram")
    distances_df = df.select(
        *profiles_df.columns,
        when(
            total(char_counts) >= rules.guard_chars,
            jensen_shannon_distance(char_counts, char_reference),
        ).alias("char_distance"),
        when(
            total(word_counts) >= rules.guard_words,
            jensen_shannon_distance(word_counts, df.usual_words),
        ).alias("word_distance"),
    )
    is_char_outlier = _exceeds_distance_limit(
        col("char_distance"), char_counts, rules.max_char_distance
    )
    is_word_outlier = _exceeds_distance_limit(
        col("word_distance"), word_counts, rules.max_word_distance
    )
    return distances_df.withColumn(
        "kept", ~(col("base_failed") | is_char_outlier | is_word_outlier)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate whether each row of ``docs`` (``doc_id``, ``text``, ``lang``) is typical prose for its language.

    Words are split on ASCII whitespace. For each row, returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in 5-grams that occur
    more than once), ``base_failed`` (too few words, or too many repeated words), ``kept``, ``char_distance`` and
    ``word_distance``. Reference distributions are computed in two passes. The second excludes documents rejected by
    the first, so low-quality text does not bias the references.

    A null text is treated as empty and fails the base rules, and long texts are not truncated. A distance skipped by
    a ``guard_*`` minimum is null and passes, as does a value exactly at a threshold. Documents with a null or rare
    language are compared only with the corpus-wide character distribution. Ties in word frequency are broken
    alphabetically. Duplicate rows and rows with a null id are each counted and produce an output row. Other columns
    are ignored, and empty input returns no rows.
    """
    texts_df = docs.select("doc_id", "lang", coalesce("text", lit("")).alias("text"))
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    with temporary_tables(docs.sparkSession) as store:
        vocabularies_df = store(_build_vocabularies(texts_df, rules.common_words))
        profiles_df = store(
            _profile_texts(lookup_join(texts_df, vocabularies_df, ["lang"], ["doc_id"]))
        )
        profiles_df = profiles_df.withColumn(
            "base_failed", is_too_short | is_repetitive
        )
        first_pass_df = store(
            _apply_quality_rules(
                profiles_df, profiles_df.filter("not base_failed"), rules, store
            )
        )
        second_pass_df = _apply_quality_rules(
            profiles_df, first_pass_df.filter("kept"), rules, store
        )
        base_columns = profiles_df.drop(
            "lang", "char_histogram", "word_histogram"
        ).columns
        return scratch_table(
            second_pass_df.select(
                *base_columns, "kept", "char_distance", "word_distance"
            )
        )
