import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from starwake import session
from starwake.llm import jaccard_join
from starwake.llm.batches import WordBatch
from starwake.llm.columns import document_key
from starwake.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from starwake.llm.jaccard_tiles import (
    overlap_upper_bounds,
    count_overlaps,
    compute_signatures,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    edge_case_documents,
    generate_text,
    to_sorted_tuples,
)


def brute_force(rows, width, threshold):
    def get_shingles(text):
        words = ascii_lower(text).encode().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        }

    doc_ids, shingle_sets = zip(*((row[0], get_shingles(row[1])) for row in rows))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= threshold * (len(a) + len(b) - len(a & b))
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels = [(doc_id is None, doc_id) for doc_id in doc_ids]
    for _ in doc_ids:
        labels = [
            min(labels[node] for node in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return to_sorted_tuples(
        zip(
            doc_ids,
            map(len, shingle_sets),
            (component_id for _, component_id in labels),
            map(len, adjacency),
        )
    )


def near_duplicate_documents():
    """Generate clusters of incrementally edited texts, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(5), []
    for seed, size in enumerate([2, 7, 20, 45, 45, 90, 200, 600]):
        variants = [generate_text(seed, size).split()]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 1 + size // 12)] = generate_text(
                rng.random(), rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    shared_passage_texts = [
        f"{generate_text(100 + i, i)}\n{generate_text(50, 60)}" for i in range(16)
    ]
    unique_words = [f"w{i}" for i in range(24)]
    boundary_texts = [" ".join(unique_words[:size]) for size in (24, 23, 20, 19)]
    texts += [
        *shared_passage_texts,
        *boundary_texts,
        texts[40].upper(),
        texts[40].replace(" ", "\t\n"),
        "É",
        "é",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, "0.85", 3), (5, "0.8", 256)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, block_sets):
    rows = [
        *near_duplicate_documents(),
        *edge_case_documents(),
        (-1, generate_text(99, 11_000)),
        (3, generate_text(77, 40)),
        (500, generate_text(77, 41)),
    ]
    rows += [(None, generate_text(77, 42)), (None, generate_text(96, 31))]
    groups_df = group_near_duplicates(
        documents(spark, rows), width, float(threshold), block_sets
    )
    assert to_sorted_tuples(groups_df.collect()) == brute_force(
        rows, width, Fraction(threshold)
    )


def make_near_duplicates(seed, count, max_edits):
    """Yield distinct variants of one text, each with up to ``max_edits`` words replaced."""
    rng = random.Random(seed)
    original = generate_text(seed, 150).split()
    for i in range(count):
        edit_positions = rng.sample(range(len(original)), rng.randint(1, max_edits))
        yield " ".join(
            f"edit{i}" if position in edit_positions else word
            for position, word in enumerate(original)
        )


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles in each comparison pass of the join."""
    counts = []
    original_compare = jaccard_join._compared

    def compare_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    return counts


def test_groups_without_link_counts_match_brute_force(spark, tile_counts):
    sparse_cluster_rows = enumerate(
        [*make_near_duplicates(1, 70, 5), *make_near_duplicates(2, 40, 3)], 1000
    )
    rows = [*near_duplicate_documents(), *sparse_cluster_rows, *edge_case_documents()]
    groups_df = group_near_duplicates(
        documents(spark, rows), block_sets=3, count_links=False
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        row[:3] for row in brute_force(rows, 5, Fraction("0.8"))
    )
    assert len(tile_counts) == 2 and all(tile_counts)


def test_large_near_duplicate_cluster_uses_few_tiles_per_block(spark, tile_counts):
    num_blocks, block_sets = 200, 8
    docs_df = documents(
        spark, list(enumerate(make_near_duplicates(3, num_blocks * block_sets, 1)))
    )
    groups_df = group_near_duplicates(docs_df, block_sets=block_sets, count_links=False)
    assert [
        tuple(row) for row in groups_df.groupBy("component_id").count().collect()
    ] == [(0, num_blocks * block_sets)]
    # Comparing all block pairs would take about 100 tiles per block.
    assert sum(tile_counts) < 10 * num_blocks


def test_texts_sharing_only_a_template_use_at_most_one_tile_per_block(
    spark, tile_counts
):
    num_docs = 400
    block_sets = 8
    template = generate_text(4, 170)
    texts = [
        " ".join([template, *(f"own{doc_id}x{i}" for i in range(30))])
        for doc_id in range(num_docs)
    ]
    groups_df = group_near_duplicates(
        documents(spark, list(enumerate(texts))), block_sets=block_sets
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(
        (doc_id, 196, doc_id, 0) for doc_id in range(num_docs)
    )
    assert sum(tile_counts) <= num_docs / block_sets


def get_linkable_ids(spark, texts):
    docs_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id as document", "text"
    )
    _, sets_df = jaccard_join._build_rows_and_sets(
        docs_df, 4, Fraction("0.85"), session.scratch_table
    )
    return sorted(row.document for row in sets_df.filter("linkable").collect())


def test_prefilter_writes_tokens_once_and_treats_exact_duplicates_as_one_set(
    spark, monkeypatch
):
    written_columns = []
    original_write = session._written
    monkeypatch.setattr(
        session,
        "_written",
        lambda df, path: written_columns.extend(df.columns) or original_write(df, path),
    )
    assert get_linkable_ids(
        spark,
        [
            generate_text(1, 200),
            generate_text(1, 201),
            generate_text(2, 200),
            generate_text(2, 200),
            generate_text(3, 200),
        ],
    ) == [0, 1]
    assert written_columns.count("tokens") == 1


def test_texts_are_filtered_to_linkable_sets_before_join(spark):
    near_duplicates = [(None, generate_text(1, 200)), (1, generate_text(1, 201))]
    docs_df = documents(
        spark,
        near_duplicates
        + [(doc_id, generate_text(doc_id, 200)) for doc_id in range(2, 40)],
    )
    texts_df = docs_df.select(document_key(docs_df).alias("document"), "text")
    _, sets_df = jaccard_join._build_rows_and_sets(
        texts_df, 4, Fraction("0.85"), session.scratch_table
    )
    with patch.object(
        type(texts_df), "join", autospec=True, side_effect=type(texts_df).join
    ) as join_spy:
        linkable_texts_df = jaccard_join._get_linkable_texts(
            sets_df, texts_df, session.scratch_table
        )
    assert sorted(row.text for row in linkable_texts_df.collect()) == sorted(
        text for _, text in near_duplicates
    )
    assert join_spy.call_args.args[1].count() == len(near_duplicates)


def test_prefilter_keeps_sets_with_colliding_short_ids(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_holder", lambda: length("digest"))
    assert get_linkable_ids(spark, [generate_text(1, 200), generate_text(1, 201)]) == [
        0,
        1,
    ]


def test_drops_only_duplicates_when_ids_are_repeated_or_null(spark):
    expected = [
        (1, generate_text(1, 40), "de"),
        (1, generate_text(2, 40), "en"),
        (None, generate_text(3, 40), "en"),
        (None, generate_text(4, 40), "en"),
    ]
    expected += [(5, None, "en"), (6, None, "en")]
    duplicates = [
        (1, generate_text(1, 40), "en"),
        (2, generate_text(2, 41), "en"),
        (None, generate_text(1, 41), "en"),
        expected[2],
        expected[4],
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, [*duplicates, *expected]))
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "lang").collect()
    ) == to_sorted_tuples(expected)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        group_near_duplicates(documents(spark, []), threshold=0)


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=5))
def test_bitmap_bound_never_underestimates_overlap(token_sets):
    token_arrays = [np.array(sorted(tokens)) for tokens in token_sets]
    sizes = np.array([len(tokens) for tokens in token_sets])
    bitmaps = compute_signatures(token_arrays, 64)
    exact_overlaps = count_overlaps(token_arrays[0], token_arrays)
    assert exact_overlaps.tolist() == [
        len(token_sets[0] & other) for other in token_sets
    ]
    assert (
        overlap_upper_bounds(bitmaps[0], sizes[0], bitmaps, sizes) >= exact_overlaps
    ).all()


def test_bitmap_bound_prunes_unrelated_sets():
    token_arrays = list(
        np.sort(np.random.default_rng(0).integers(-(2**63), 2**63, (50, 200)))
    )
    bitmaps = compute_signatures(token_arrays, 448)
    assert (
        overlap_upper_bounds(bitmaps[0], 200, bitmaps[1:], np.full(49, 200)).max() < 140
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aaaaaaAb\x00é \n", max_size=60), min_size=1, max_size=6
    ),
    st.integers(1, 4),
)
def test_shingle_hashes_match_iff_words_match(texts, width):
    tokenized_texts = [ascii_lower(text).encode().split() for text in texts]
    shingles = [
        tuple(words[start : start + width])
        for words in tokenized_texts
        for start in range(len(words))
    ]
    hashes = WordBatch(pa.array(texts, pa.string())).shingles(width).tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )
