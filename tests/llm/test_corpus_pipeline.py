from collections import Counter

import pytest

import corpus_pipeline
from starwake.session import scratch_table, create_small_dataframe
from tests.llm.corpus import documents, edge_case_documents, generate_text

QUESTION = generate_text(700, 30)
PASSAGE = generate_text(701, 60)


@pytest.fixture
def folder(spark, tmp_path):
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    clean_rows = [
        (seed, generate_text(seed, 120, lang), lang, f"site{seed % 3}")
        for seed, lang in enumerate(["en", "de"] * 10)
    ]
    dirty_rows = [
        (30, f"{PASSAGE}\n{generate_text(30, 20)}"),
        (31, f"{generate_text(31, 20)}\n{PASSAGE}"),
        (32, clean_rows[0][1]),
        (33, clean_rows[2][1] + " And the rest."),
        (34, f"{generate_text(34, 100)} {QUESTION}"),
        (35, "12 34 !!"),
        (36, "Привет, мир", None),
    ]
    docs_df = documents(
        spark, [*clean_rows, *dirty_rows, *edge_case_documents()]
    ).selectExpr("*", "cast(null as long) as n_chars")
    removed_ids, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, scratch_table(stage(spark, docs_df, folder))
        removed_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        }
        assert docs_df.dtypes == expected_dtypes
    assert removed_ids == {
        "language_id": {35, 36, 9000, 9001, 9002},
        "line_dedup": {32},
        "jaccard_join": {33, 9010},
        "decontamination": {34},
    }
    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (docs_by_id[31].text, docs_by_id[31].n_chars, docs_by_id[30].text) == (
        generate_text(31, 20),
        len(generate_text(31, 20)),
        dirty_rows[0][1],
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert Counter(
        chunk.doc_id for chunk in chunks if chunk.start == 0
    ) == dict.fromkeys(docs_by_id, 1)
    assert {9010, None} <= set(docs_by_id)


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
