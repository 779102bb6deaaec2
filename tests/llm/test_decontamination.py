import random
import re

import pytest

from starwake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from starwake.session import create_small_dataframe
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items, config):
    def meets_containment_threshold(window, doc_span):
        shingle_size = min(config.shingle_words, len(window))
        matches = [
            window[start : start + shingle_size]
            == doc_span[start : start + shingle_size]
            for start in range(len(window) - shingle_size + 1)
        ]
        return sum(matches) >= config.containment * len(matches)

    windows = [
        (item_id, words[start : start + config.window_words])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - config.window_words, 0) + 1)
    ]
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    window, words[start : start + len(window)]
                ):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        ), 20 * len(matched_positions) >= len(words) > 0


@pytest.mark.parametrize("overlap", [OverlapConfig(), OverlapConfig(containment=0.7)])
def test_find_contamination_matches_brute_force(spark, overlap):
    long_text = generate_text(1, 25)
    single_window_text = generate_text(2, 13)
    rng = random.Random(4)
    items = [
        (10, long_text),
        (9, long_text),
        (9, long_text),
        (2, single_window_text),
        (3, "Rare É"),
        (4, "zzz"),
        (5, "no " * 20),
    ]
    items += [(None, "p q r s"), (6, None), (7, "?!")]
    texts = [
        long_text,
        long_text.upper().replace(" ", "_-\n"),
        "rare É, zzz",
        "rare é zzzz",
        "no " * 12,
        "no " * 30,
        "p q r s",
    ]
    texts += [
        f"{generate_text(3, num_filler_words)} {single_window_text}"
        for num_filler_words in (247, 248)
    ]
    for i in range(40):
        words = long_text.split()[rng.randrange(12) :][: rng.randint(10, 25)]
        words[rng.randrange(len(words))] += rng.choice(["", "x"])
        texts.append(
            " ".join(
                [generate_text(i + 10, i % 3), *words, generate_text(i + 60, i % 4)]
            )
        )
    rows = [
        *enumerate(texts),
        (0, long_text),
        (1, single_window_text),
        (None, single_window_text),
        *edge_case_documents(),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        overlap,
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force(rows, items, overlap)
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]),
        create_small_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert to_sorted_tuples(result_df.collect()) == [(1, 2, [], [], False)]


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    benchmark_text = generate_text(1, 20)
    clean_rows = [
        (1, generate_text(2, 20)),
        (None, generate_text(3, 20)),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs_df = documents(
        spark, [(1, benchmark_text), (None, benchmark_text), *clean_rows]
    )
    result_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, [(7, benchmark_text)], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows)
