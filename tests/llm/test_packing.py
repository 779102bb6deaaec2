import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starwake.llm.packing import SourceMixture, assemble_sequences, pack_documents
from starwake.llm.queries import load_training_tokenizer
from starwake.llm.round_robin import RoundRobinSchedule
from starwake.llm.tokenizing import DocumentTokenizer
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    to_sorted_tuples,
)

ROWS = [
    (i, generate_text(i, 5 + 7 * (i % 20)), "en", "aaabbc"[i % 6]) for i in range(90)
]


def get_tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 16)), min_size=1, max_size=5),
    st.integers(1, 20),
)
def test_schedule_matches_deficit_round_robin_simulation(queues, window_size):
    totals = [30, *(total for total, _ in queues)]
    quanta = [16, *(quantum for _, quantum in queues)]
    remaining = list(totals)
    deficits = [0] * len(totals)
    send_order = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            if remaining[queue] and deficits[queue] >= 16:
                deficits[queue] -= 16
                remaining[queue] -= 1
                send_order.append(queue)
    windows = np.arange(len(send_order) // window_size + 3)
    expected = [
        [send_order[: i * window_size].count(queue) for queue in range(len(totals))]
        for i in windows
    ]
    assert (
        RoundRobinSchedule(totals, quanta, window_size).sent_before(windows).tolist()
        == expected
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(6)
    fragments = [*"aAJsS'.,!-^1 \n\x1c\x85\u2003\u030c\u0338<İΣÉ😀", "re", "The"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts += [row[1] for row in edge_case_documents()] + [
        "a<|endoftext|>b <|ENDOFTEXT|>"
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    doc_tokenizer = DocumentTokenizer(get_tokenizer_path(name), end_id=70_000)
    results = (
        documents(spark, list(enumerate(texts)))
        .select("text", doc_tokenizer.of(spark, col("text")))
        .collect()
    )
    for text, token_ids in results:
        expected = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            70_000,
        ]
        assert np.frombuffer(token_ids, doc_tokenizer.id_type).tolist() == expected


def test_packs_each_token_exactly_once_and_fills_sequences(spark):
    rows = [*ROWS, *edge_case_documents()]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    packed_df = pack_documents(
        documents(spark, rows), load_training_tokenizer(), 256, SourceMixture(largest=2)
    )
    expected_ids = {
        row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        for row in rows
    }
    position_counts = Counter()
    sequences = defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        token_ids = expected_ids[piece.doc_id]
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.start : piece.start + piece.length]
            != []
        )
        assert piece.doc_tokens == len(token_ids)
        position_counts.update(
            (piece.doc_id, piece.start + i) for i in range(piece.length)
        )
        sequences[piece.sequence_id].append(piece)
    assert position_counts == Counter(
        (row[0], i) for row in rows for i in range(len(expected_ids[row[0]]))
    )
    assert list(sequences) == list(range(-(-position_counts.total() // 256)))
    for sequence in assemble_sequences(packed_df, 256, pad_id=1).collect():
        pieces = sequences[sequence.sequence_id]
        assert [*sequence.offsets, sequence.n_tokens] == list(
            accumulate((piece.length for piece in pieces), initial=0)
        )
        assert sequence.n_tokens == min(
            256, position_counts.total() - 256 * sequence.sequence_id
        )
        assert sequence.ids == b"".join(piece.ids for piece in pieces) + b"\1\0\0\0" * (
            256 - sequence.n_tokens
        )


def test_windows_match_target_mixture_regardless_of_partitioning(spark):
    docs_df = documents(spark, ROWS)
    mixture = SourceMixture({"c": 0.505, "absent": 0.2}, exponent=0)
    pieces = pack_documents(docs_df, load_training_tokenizer(), 100, mixture).collect()
    source_exhausted_at = max(
        piece.sequence_id for piece in pieces if piece.source == "c"
    )
    assert source_exhausted_at > 20
    for source, share in {"a": 0.2475, "b": 0.2475, "c": 0.505}.items():
        for num_windows in range(1, source_exhausted_at + 1):
            token_count = sum(
                piece.length
                for piece in pieces
                if piece.source == source and piece.sequence_id < num_windows
            )
            assert abs(token_count - share * 100 * num_windows) < 2
    assert to_sorted_tuples(
        pack_documents(
            docs_df.repartition(3), load_training_tokenizer(), 100, mixture
        ).collect()
    ) == to_sorted_tuples(pieces)


def test_rejects_shares_summing_above_one():
    with pytest.raises(ValueError):
        SourceMixture({"a": 0.7, "b": 0.4})
