import random

import pytest

from starwake.llm.line_dedup import RunThreshold, remove_repeated_runs
from starwake.operators import joins
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    to_sorted_tuples,
)
from tests.support import get_physical_plan


def brute_force_line_dedup(rows, threshold):
    """Deduplicate lines by comparing every run of lines, of any length, against all earlier runs."""
    seen_runs, removed_by_doc = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows if None not in row[:2]}):
        lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(text.encode().split(b"\n"))
            if line.strip()
        ]
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                line_run = tuple(line for _, line in lines[first : last + 1])
                if line_run in seen_runs and (
                    len(line_run) >= threshold.lines
                    or len(b" ".join(line_run).split()) >= threshold.words
                ):
                    removed_by_doc.setdefault(doc_id, set()).update(
                        range(lines[first][0], lines[last][0] + 1)
                    )
                seen_runs.add(line_run)
    for doc_id, text, *_ in rows:
        removed_lines = removed_by_doc.get(doc_id, ())
        cleaned_text = text and "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in removed_lines
        )
        yield doc_id, cleaned_text, sorted(removed_lines)


@pytest.mark.parametrize(
    ("run", "broadcast_rows"),
    [(RunThreshold(), 1000), (RunThreshold(5, 30), 0), (RunThreshold(2, 1), 1000)],
)
def test_removed_lines_match_brute_force(spark, monkeypatch, run, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    line_pool = [
        "",
        "  ",
        "a",
        "a",
        " a\r",
        "b",
        "b c",
        *(generate_text(size, size) for size in (20, 29, 30, 49, 50)),
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {i}"], k=rng.randint(1, 14)))
        for i in range(120)
    ]
    rows = [
        *enumerate(texts),
        (119, texts[119]),
        (None, texts[0]),
        *edge_case_documents(),
        (9999, generate_text(99, 12_000)),
    ]
    cleaned_df = remove_repeated_runs(documents(spark, rows), run).select(
        "doc_id", "text", "removed_lines"
    )
    assert to_sorted_tuples(cleaned_df.collect()) == to_sorted_tuples(
        brute_force_line_dedup(rows, run)
    )


def test_preserves_first_occurrence_short_repeats_and_other_columns(spark):
    passage = generate_text(1, 51)
    numbered_lines = "\n".join(map(str, range(20_000)))
    rows = [
        (2, f"Home\nmine\n{passage}"),
        (1, f"Home\n{passage}\nend"),
        (3, numbered_lines),
        (4, f"{numbered_lines}\nnew"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_runs(docs_df)
    assert (
        cleaned_df.columns == docs_df.columns
        and "Broadcast" not in get_physical_plan(cleaned_df)
    )
    assert sorted(map(tuple, cleaned_df.select("doc_id", "text", "row").collect())) == [
        (1, f"Home\n{passage}\nend", "extra"),
        (2, "Home\nmine", "extra"),
        (3, numbered_lines, "extra"),
        (4, "new", "extra"),
    ]
