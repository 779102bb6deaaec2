"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from starwake.llm.batches import chunk_ranges, counts_to_offsets

UNDETERMINED = "und"

# Maximum number of weights (languages x buckets) to collect and broadcast: 128 MB.
MOST_WEIGHTS = 1 << 25

_LONGEST_NGRAM = 3
_LETTER = 1 << 31
_CHUNK_BYTES = 1 << 17


@cache
def _build_symbol_table() -> np.ndarray:
    """Map code points to symbols: letters are lowercased and flagged, marks are unchanged, and the rest map to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] in "LM":
            table[code] = (
                ord(chr(code).lower()[0]) | _LETTER if category[0] == "L" else code
            )
    return table


def _encode_texts(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols and each text's start offset. Padding keeps n-grams from spanning two texts."""
    padded = [(text or "") + " " * (_LONGEST_NGRAM - 1) for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return (
        symbol_table.take(code_points),
        counts_to_offsets([len(text) for text in padded])[:-1],
    )


def _hash_ngrams(symbols: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position. All-blank n-grams hash to bucket 0."""
    hashes = np.zeros_like(symbols)
    for _ in range(_LONGEST_NGRAM):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + symbols) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - bits)).astype(np.intp)
        symbols = symbols * np.uint32(0x85EBCA6B)


def _classify(
    symbols: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    log_priors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (1-based, 0 if undetermined) and score.

    The last row of ``weights`` flags the buckets seen in training.
    """
    weight_sums = np.zeros((len(weights), len(offsets)))
    ngram_counts = np.zeros(len(offsets))
    for buckets in _hash_ngrams(symbols, weights.shape[1].bit_length() - 1):
        # ``buckets`` and ``offsets`` form a text-by-n-gram matrix in compressed sparse row (CSR) format.
        weight_sums += [np.add.reduceat(row.take(buckets), offsets) for row in weights]
        ngram_counts += np.add.reduceat(buckets != 0, offsets, dtype=np.int64)
    # Each character is counted once per n-gram length, so scale down to avoid overstating the evidence.
    log_joint = weight_sums[:-1] / _LONGEST_NGRAM + log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    coverage = np.minimum(weight_sums[-1] / np.maximum(ngram_counts, 1), 1)
    has_letter = np.maximum.reduceat(symbols, offsets) >= _LETTER
    return (
        log_joint.argmax(axis=0) + 1
    ) * has_letter, posterior * coverage * has_letter


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language and log probabilities per language and bucket (0 for buckets unseen in training)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct with the most likely language of the full text (``lang``) and a ``score`` from 0 to 1.

        The score is the language's posterior times the fraction of the text's n-grams seen in training, so it is
        low for an unseen script. Ties resolve to the language that sorts first. Null texts and texts without letters
        get ``und`` with score 0, as does every text if the model has no languages.
        """
        labels = pa.array([UNDETERMINED, *self.languages])
        priors = self.log_priors
        seen_mask = self.log_probabilities.any(axis=0).astype(np.float32)
        model_bc = spark.sparkContext.broadcast(
            (_build_symbol_table(), np.vstack([self.log_probabilities, seen_mask]))
        )

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            symbol_table, weights = model_bc.value
            label_ids = np.zeros(len(texts), int)
            scores = np.zeros(len(texts))
            for rows in chunk_ranges(texts, _CHUNK_BYTES) if len(priors) else ():
                label_ids[rows], scores[rows] = _classify(
                    *_encode_texts(texts[rows], symbol_table), weights, priors
                )
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), pa.array(scores)], ["lang", "score"]
            )

        # Mark the UDF nondeterministic so that filtering on its result does not make Spark score every text twice.
        return predict_language.asNondeterministic()(make_valid_utf8(text))


def _count_ngrams(
    labelled_df: DataFrame, languages: tuple[str, ...], bits: int
) -> np.ndarray:
    """Count n-grams by language and bucket. Tasks compute partial counts, and Spark sums the non-zero cells."""
    symbol_table_bc = labelled_df.sparkSession.sparkContext.broadcast(
        _build_symbol_table()
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(1 << bits, np.int64)
                for rows in chunk_ranges(texts, _CHUNK_BYTES):
                    for buckets in _hash_ngrams(
                        _encode_texts(texts[rows], symbol_table_bc.value)[0], bits
                    ):
                        np.add.at(counts, buckets, 1)
                nonzero_buckets = np.flatnonzero(counts)
                cells = (languages.index(language.as_py()) << bits) + nonzero_buckets
                yield pa.record_batch({"cell": cells, "count": counts[nonzero_buckets]})

    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell long, count long")
    cell_totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << bits))
    counts.flat[cell_totals["cell"].to_numpy()] = cell_totals["count"].to_numpy()
    return counts


def fit_language_model(
    docs: DataFrame, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every row of ``docs`` that has a ``lang`` label.

    N-grams of one to three characters are hashed into ``2 ** bucket_bits`` buckets. Case is ignored, and characters
    other than letters and marks are treated as blanks. The model is limited to ``MOST_WEIGHTS`` weights, or 256
    languages by default; lower ``bucket_bits`` to fit more. Rows with a null text, or a null or ``und`` language, are
    skipped. Duplicate rows are each counted, other columns are ignored, and empty input yields a model with no
    languages.
    """
    labelled_df = (
        docs.select("lang", "text").dropna().filter(col("lang") != UNDETERMINED)
    )
    max_languages = MOST_WEIGHTS >> bucket_bits
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().head(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{bucket_bits} bucket bits leave room for {max_languages} languages; lower bucket_bits"
        )
    counts = _count_ngrams(
        labelled_df.withColumn("text", make_valid_utf8("text")),
        tuple(doc_counts),
        bucket_bits,
    )
    seen_buckets = np.flatnonzero(counts[:, 1:].any(axis=0)) + 1
    smoothed = counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(tuple(doc_counts), np.log(priors), log_probabilities)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns to ``docs``, replacing any existing columns with those names.

    Does not shuffle. See ``LanguageModel.identify`` for how nulls, empty texts and ties are handled.
    """
    scored_df = docs.select(
        struct("*").alias("row"),
        model.identify(docs.sparkSession, col("text")).alias("found"),
    )
    enriched_row = (
        col("row")
        .withField("lang_pred", col("found.lang"))
        .withField("score", col("found.score"))
    )
    return scored_df.select(enriched_row.alias("row")).select("row.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose text scores above ``min_score`` for any of the model's languages.

    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        model.identify(docs.sparkSession, col("text"))["score"] > min_score
    )
