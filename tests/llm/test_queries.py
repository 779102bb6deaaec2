"""Test queries on the exported tables against reference SQL, or plain Python where SQL cannot express them."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starwake.llm import queries
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_quality import compute_reference_counts
from tests.support import assert_matches_sql, get_data_dir


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


def join_with_input(result_df, data_dir, table_name):
    """Pair each result row with its input row by ID, asserting that both sides have the same set of IDs."""
    join_key = result_df.columns[0]
    input_by_id = {
        row[join_key]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }
    rows = result_df.collect()
    assert {row[join_key] for row in rows} == set(input_by_id)
    return [(row, input_by_id[row[join_key]]) for row in rows]


@pytest.mark.parametrize(
    "query", [queries.jaccard_groups, queries.archived_pages, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(
        query(spark, folder), folder, getattr(queries, f"{query.__name__.upper()}_SQL")
    )


def test_url_verdicts(spark, folder):
    for row, page in join_with_input(
        queries.url_verdicts(spark, folder), folder, "pages"
    ):
        assert (row.host, row.path) == re.search(
            "://([^/?#]*)([^?#]*)", page["url"]
        ).groups()
        host_rules = [
            rule
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
        )


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    pieces = join_with_input(queries.packed_pieces(spark, folder), folder, "documents")
    texts = {doc["text"] for _, doc in pieces}
    token_ids = {
        text: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts
    }
    for row, doc in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[doc["text"]][row.start :][: row.length], "<u4")
        )
        assert (
            row.doc_tokens == len(token_ids[doc["text"]])
            and row.offset + row.length <= 4096
        )
    assert (
        max(row.sequence_id for row, _ in pieces)
        == (sum(row.length for row, _ in pieces) - 1) // 4096
    )


def test_predicted_languages(spark, folder):
    rows = join_with_input(
        queries.predicted_languages(spark, folder), folder, "documents"
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row, _ in rows
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in rows if row.held_out])
        >= 0.95
    )


def test_page_texts(spark, folder):
    for row, page in join_with_input(
        queries.page_texts(spark, folder), folder, "pages"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row.url, row.n_chars) == (page["url"], len(row.text))


def test_personal_data_spans(spark, folder):
    for row, doc in join_with_input(
        queries.personal_data_spans(spark, folder), folder, "documents"
    ):
        seed_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(doc["text"])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(seed_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            str(seed_spans).count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert set(seed_spans) <= set(row.spans.split(","))


def test_quality_verdicts(spark, folder):
    rows = join_with_input(queries.quality_verdicts(spark, folder), folder, "documents")
    assert all(row[1:7] == compute_reference_counts(doc["text"]) for row, doc in rows)
    verdict_by_id = {row.doc_id: row.kept for row, _ in rows}
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert (
        np.mean(
            [verdict_by_id[label["doc_id"]] == label["quality"] for label in labels]
        )
        >= 0.95
    )
