import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starwake.llm.quality import jensen_shannon_distance, evaluate_quality
from starwake.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    to_sorted_tuples,
)


def compute_reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "A\r\n",
        "é😀\v",
        "<#&> ",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        f"p q r s t {generate_text(1, filler_length)} p q r s t"
        for filler_length in (39, 40)
    ] + ["same " * 30_000]
    rows = [*enumerate(texts), *edge_case_documents()]
    results = evaluate_quality(documents(spark, rows)).collect()
    assert to_sorted_tuples(row[:7] for row in results) == to_sorted_tuples(
        (row[0], *compute_reference_counts(row[1])) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_keeps_prose_and_rejects_per_language_outliers(spark):
    clean_docs = [
        (generate_text(seed, 12 + 9 * seed, lang), lang)
        for seed in range(50)
        for lang in ("en", "de")
    ]
    clean_docs += [
        (generate_text(1, 200, "es"), "es"),
        (generate_text(2, 200), None),
        ("A B C D E F G H I J", "en"),
    ]
    words = generate_text(500, 400).split()
    outlier_docs = [
        (" ".join(words).upper(), "en"),
        ("$$$ ".join(words), None),
        (" ".join(word for word in words if len(word) > 4), "en"),
        (" ".join(f"{word} {i}" for i, word in enumerate(words)), "en"),
        (" ".join(words), "de"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean_docs + outlier_docs)]
    results = evaluate_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [True] * len(clean_docs) + [False] * len(
        outlier_docs
    )
    null_distance_flags = [
        (row.char_distance is None, row.word_distance is None)
        for row in (results[0], *results[99:103])
    ]
    assert null_distance_flags == [
        (False, True),
        (False, False),
        (False, True),
        (False, True),
        (True, True),
    ]


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([1, 2, 0], [10, 20, 0]),
        ([3, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    distances_df = create_small_dataframe(
        spark, pairs, "p array<long>, q array<long>"
    ).select(jensen_shannon_distance(col("p"), col("q")))
    assert [row[0] for row in distances_df.collect()] == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
