"""Corpus-wide deduplication of runs of consecutive lines, using winnowing. No Python runs on executors.

1. Fingerprint each minimal window of lines that qualifies as a run by its smallest line hash. Two copies of a run
   contain the same window, so they are guaranteed to share a fingerprint at the same relative position.
2. Join positions on their fingerprint to keep only the few that have a match.
3. Extend each match line by line in both directions. All positions of a fingerprint are extended together by grouping
   on the extended lines, so a passage shared by a million documents costs a million rows rather than one per pair.
4. Remove all but the earliest occurrence of each extension. Overlapping extensions combine into runs of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starwake.llm.columns import bind, total
from starwake.operators.joins import semi_join
from starwake.session import scratch_table, temporary_tables

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_LINE_NUMBER_BITS = 32


@dataclass(frozen=True)
class RunThreshold:
    """Minimum number of ``lines`` or ``words`` for consecutive non-blank lines to count as a run. Either suffices."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if self.lines < 2 or self.words < 1:
            raise ValueError(
                "matches must reach over two lines; to delete every repeated line, set words to 1"
            )

    def reached_by(self, lines: Column) -> Column:
        """Return whether an array of hashed lines meets the line or word threshold."""
        return (F.size(lines) >= self.lines) | (total(lines["words"]) >= self.words)


def _hash_lines(text: Column, threshold: RunThreshold) -> Column:
    """Return two independent hashes, a word count and the line number for each trimmed, non-blank line.

    Word counts are capped at ``threshold.words``.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        word_count = F.size(split(line, r"\s+", threshold.words)).alias("words")
        hashes = xxhash64(line).alias("hash"), F.hash(line).alias("check")
        return when(
            line != "", struct(*hashes, word_count, line_number.alias("number"))
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    return array_compact(transform(trimmed, hash_line))


def _winnow_lines(lines: Column, threshold: RunThreshold) -> Column:
    """Return the distinct indexes of the lines with the smallest hash in each minimal window (leftmost on ties)."""

    def find_min_hash_index(_: Column, start: Column) -> Column:
        windows = transform(
            sequence(lit(1), lit(threshold.lines)),
            lambda size: F.slice(lines, start + 1, size),
        )
        min_window = get(
            F.filter(windows, lambda window: threshold.reached_by(window)), 0
        )
        return bind(
            min_window["hash"],
            lambda hashes: start + array_position(hashes, array_min(hashes)) - 1,
        )

    return array_distinct(array_compact(transform(lines, find_min_hash_index))).cast(
        "array<int>"
    )


def _build_fingerprints(hashed_df: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return one fingerprint row per selected line.

    ``around`` holds the surrounding lines that a match can extend over, and ``place`` is the line's index among them.
    """
    line_index = col("at")
    context_index = least(line_index, lit(threshold.lines - 1))
    return hashed_df.withColumn("at", explode("selected")).select(
        *_DOCUMENT_KEY_COLUMNS,
        "at",
        col("lines")[line_index]["hash"].alias("fingerprint"),
        F.slice(
            "lines", line_index - context_index + 1, context_index + threshold.lines
        ).alias("around"),
        context_index.alias("place"),
    )


def _extend_matches(matches_df: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return every backward and forward extension of a match that forms a run of at most ``threshold.lines`` lines.

    ``content`` and ``check`` are independent hashes of the run. ``span`` packs its first and last line numbers into
    the high and low halves of a long.
    """
    extents = [
        (before, after)
        for before in range(threshold.lines)
        for after in range(threshold.lines - before)
    ]
    extensions = array(
        *(
            struct(lit(before).alias("back"), lit(after).alias("forth"))
            for before, after in extents
        )
    )
    in_bounds_df = matches_df.select("*", inline(extensions)).filter(
        "back <= place and place + forth < size(around)"
    )
    lines = expr("slice(around, greatest(place - back, 0) + 1, back + forth + 1)")
    first_line = array_min(lines["number"]).cast("long")
    last_line = array_max(lines["number"])
    return in_bounds_df.filter(threshold.reached_by(lines)).select(
        *_DOCUMENT_KEY_COLUMNS,
        xxhash64(lines["hash"]).alias("content"),
        F.hash(lines["check"]).alias("check"),
        (shiftleft(first_line, _LINE_NUMBER_BITS) + last_line).alias("span"),
    )


def _find_duplicate_runs(extended_df: DataFrame) -> DataFrame:
    """Return each document's sorted ``removed_lines``, covering all but the earliest occurrence of each run.

    Only the earliest occurrence is flagged, which avoids joining against an unbounded number of duplicates.
    """
    earliest_df = extended_df.groupBy("content", "check").agg(
        F.min(struct(*_DOCUMENT_KEY_COLUMNS, "span")).alias("run")
    )
    originals_df = earliest_df.select("run.*").withColumnRenamed("span", "original")
    runs_df = extended_df.select(*_DOCUMENT_KEY_COLUMNS, "span").unionByName(
        originals_df, allowMissingColumns=True
    )
    duplicates_df = runs_df.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        array_except(collect_set("span"), collect_set("original")).alias("spans")
    )
    line_numbers = transform(
        "spans",
        lambda span: sequence(
            shiftright(span, _LINE_NUMBER_BITS), span % 2**_LINE_NUMBER_BITS
        ),
    )
    removed_lines = sort_array(array_distinct(flatten(line_numbers))).cast("array<int>")
    return duplicates_df.filter(F.size("spans") > 0).select(
        *_DOCUMENT_KEY_COLUMNS, removed_lines.alias("removed_lines")
    )


def _find_lines_to_remove(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the documents that contain duplicate runs, with the sorted line numbers in ``removed_lines``."""
    text = col("text")
    lines_df = docs.filter(isnotnull("doc_id")).select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        _hash_lines(text, threshold).alias("lines"),
    )
    with temporary_tables(docs.sparkSession) as store:
        fingerprints_df = _build_fingerprints(
            store(
                lines_df.withColumn("selected", _winnow_lines(col("lines"), threshold))
            ),
            threshold,
        )
        repeated_df = store(
            fingerprints_df.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .drop("count")
        )
        extended_df = store(
            _extend_matches(
                semi_join(fingerprints_df, repeated_df, ["doc_id", "at"]), threshold
            )
        )
        return scratch_table(_find_duplicate_runs(extended_df))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indexes = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indexes, lambda i: lines[i]), "\n")

    return bind(split(text, "\n"), join_remaining_lines)


def _clean_documents(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return each cleaned ``row``, as a struct to avoid name collisions, and its ``removed_lines`` (null if none)."""
    text = col("row.text")
    removed_lines = col("removed_lines")
    join_condition = (col("row.doc_id") == col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )
    # Force a sort-merge join: line number arrays compress so well that on-disk size underestimates broadcast size.
    removals_df = _find_lines_to_remove(docs, threshold).hint("merge")
    joined_df = docs.select(struct("*").alias("row")).join(
        removals_df, join_condition, "left"
    )
    cleaned_text = when(removed_lines.isNull(), text).otherwise(
        _remove_lines(text, removed_lines)
    )
    return joined_df.select(
        col("row").withField("text", cleaned_text).alias("row"), removed_lines
    )


def remove_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Deduplicate runs of lines in ``docs`` (``doc_id``, ``text``), keeping the first by id and then line number.

    Lines are split on line feeds and trimmed before comparison. Blank lines neither count toward a run nor break it,
    and are removed only inside a removed run. Duplicates within a document are removed too. The first occurrence of
    a line is always kept, as is a short line that repeats in isolation.

    Returns every row and column, with ``text`` cleaned and a ``removed_lines`` column (0-based line numbers) that
    replaces any existing column of that name. A fully duplicated document is left blank. Null and empty texts and
    rows with a null id pass through unchanged, and long texts are not truncated. Rows with the same id and text count
    as one occurrence and get the same result; other ties on id are broken by a hash of the text. Empty input returns
    no rows.
    """
    removed_lines = coalesce("removed_lines", array().cast("array<int>"))
    return (
        _clean_documents(docs, threshold)
        .select(col("row").withField("removed_lines", removed_lines).alias("row"))
        .select("row.*")
    )


def remove_repeated_runs_and_drop_emptied(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Like ``remove_repeated_runs``, but keep the input schema and drop rows that deduplication leaves blank."""
    return (
        _clean_documents(docs, threshold)
        .filter(isnull("removed_lines") | col("row.text").rlike(r"\S"))
        .select("row.*")
    )
