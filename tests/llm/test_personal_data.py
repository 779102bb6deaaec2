"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re

from pyspark.sql.functions import col

from starwake.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    find_personal_data,
    redact,
)
from starwake.session import create_small_dataframe
from tests.llm.corpus import documents, edge_case_documents, to_sorted_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in PII_RULES
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [*"@..-+ _(é😀\n", "a@b.c", "x", "1.2.3.4", "255", "256", "007"]
    fragments += ["0000 0000 0000", "4111111111111111", "+1 (23"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@5.6",
        "999.1.1.1.1",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "1.1.1.1, " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[600]),
        (600, texts[600]),
        (None, "é a@b.c"),
        *edge_case_documents(),
    ]
    results = find_personal_data(documents(spark, rows)).collect()
    seeds = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != LEARNED_KIND])
        for row in results
    ]
    assert to_sorted_tuples(seeds) == to_sorted_tuples(
        (row[0], find_reference_spans(row[1])) for row in rows
    )
    for row, (_, seed_spans) in zip(results, seeds):
        learned_spans = [span for span in row.spans if span.kind == LEARNED_KIND]
        assert not any(
            span.start < end and start < span.end
            for span in learned_spans
            for _, start, end in seed_spans
        )


def test_bootstrapped_patterns_find_unseen_identifiers_iteratively(spark):
    handles = [f"@night_owl{i}" for i in range(12)]
    texts = [f"Reach me at user{i}@mail.test today" for i in range(150)]
    texts += [f"reach me  at {handle} today" for handle in handles]
    texts += [f"My handle: {handle}" for handle in [*handles, "quiet_fox9"]]
    texts += [f"Order number A-{i:06} shipped" for i in range(30)]
    texts += [f"Order number 10.0.0.{i} shipped" for i in range(4)]
    texts += ["Copied from one@mail.test"] * 20
    texts += ["Copied from build_77", "Ask QUIET_FOX9 or KNOWN-123, é 1.2.3.4@5.6!"]
    docs_df = documents(spark, list(enumerate(texts)))

    def get_redacted_texts(iterations):
        spans_df = find_personal_data(
            docs_df,
            create_small_dataframe(spark, [("known-123",)], "value string"),
            BootstrapConfig(iterations),
        )
        return {
            row[0]
            for row in docs_df.join(spans_df, "doc_id")
            .select(redact(col("text"), col("spans")))
            .collect()
        }

    after_one_iteration = get_redacted_texts(1)
    after_two_iterations = get_redacted_texts(2)
    assert after_one_iteration - after_two_iterations == {
        "My handle: quiet_fox9",
        "Ask QUIET_FOX9 or [IDENTIFIER], é [EMAIL]!",
    }
    assert after_two_iterations - set(texts) == {
        "Reach me at [EMAIL] today",
        "reach me  at [IDENTIFIER] today",
        "My handle: [IDENTIFIER]",
        "Order number [IP] shipped",
        "Copied from [EMAIL]",
        "Ask [IDENTIFIER] or [IDENTIFIER], é [EMAIL]!",
    }
    assert after_two_iterations & set(texts) == {
        text for text in texts if "A-" in text or "build" in text
    }


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
