"""Tests that packing emits each token once within the token, segment and loss-token limits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetodds.llm.packing import Limits, Piece, pack, pack_sequences, packed_pieces
from fleetodds.operators.staging import create_local_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose


def build_examples(*shapes):
    """Build examples from (token count, loss token count) pairs."""
    return [
        Piece(n, size, np.arange(size), size - loss)
        for n, (size, loss) in enumerate(shapes)
    ]


def get_packed_doc_ids(sequences):
    return [[piece.doc_id for piece in pieces] for pieces in sequences]


def test_selects_example_best_aligned_with_remaining_capacity():
    # With 0.4 of the token budget and 0.9 of the loss-token budget remaining, (4, 1) scores 0.25
    # and (3, 3) scores 0.39.
    limits = Limits(tokens=10, segments=8, loss_tokens=10)
    assert get_packed_doc_ids(
        pack(build_examples((6, 1), (4, 1), (3, 3)), limits, 10)
    ) == [[0, 2], [1]]


def test_enforces_each_limit_and_preserves_order_on_ties():
    examples = build_examples(*[(3, 2)] * 5)
    for limits in (Limits(7, 9, 99), Limits(99, 2, 99), Limits(99, 9, 5)):
        assert get_packed_doc_ids(pack(examples, limits, 10)) == [[0, 1], [2, 3], [4]]


@pytest.mark.parametrize("pool_size", [1, 16, 1000])
@pytest.mark.parametrize("max_padding", [None, 0, 5])
def test_random_examples_round_trip(pool_size, max_padding):
    rng = random.Random(pool_size)
    sizes = [1 + int(rng.lognormvariate(2.5, 1.2)) for _ in range(400)]
    examples = build_examples(*[(size, rng.randint(1, size)) for size in sizes])
    limits = Limits(tokens=64, segments=5, loss_tokens=40, max_padding=max_padding)
    pieces_by_doc = defaultdict(list)
    for pieces in pack(examples, limits, pool_size):
        assert (np.sum([piece.size for piece in pieces], axis=0) <= (64, 5, 40)).all()
        for piece in pieces:
            pieces_by_doc[piece.doc_id].append(piece)
    for example in examples:
        doc_pieces = sorted(
            pieces_by_doc[example.doc_id], key=lambda piece: piece.start
        )
        assert all(piece.ids[0] == piece.start for piece in doc_pieces)
        assert (
            np.concatenate([piece.ids for piece in doc_pieces]).tolist()
            == example.ids.tolist()
        )
        assert sum(piece.loss_tokens for piece in doc_pieces) == example.loss_tokens
        within_limits = len(example.ids) <= 64 and example.loss_tokens <= 40
        assert len(doc_pieces) == 1 or max_padding is not None or not within_limits


def test_splitting_examples_eliminates_padding():
    examples = build_examples(*[(51, 51)] * 100)
    assert len(list(pack(examples, Limits(100, 9, 100), 32))) == 100
    assert len(list(pack(examples, Limits(100, 9, 100, max_padding=0), 32))) == 51


def test_edge_case_rows_round_trip(spark, word_tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)]),
        (None, "no id"),
        (99, "b"),
        (99, "b"),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["prompt", "sequence_id"], F.lit("x"))
    )
    sequences_df = pack_sequences(
        docs_df, word_tokenizer, 2, Limits(96, 4, 96), pad_id=7
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = [
        (n, tokenizer.encode(t or "", add_special_tokens=False).ids + [2])
        for n, t in rows
    ]
    expected = Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *entry)
        for piece in packed_pieces(sequences_df).collect()
        for entry in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert actual == expected
    sequences = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ends = np.cumsum([piece.length for piece in sequence.pieces]).tolist()
        assert [piece.offset for piece in sequence.pieces] + [sequence.n_tokens] == [
            0,
            *ends,
        ]
        padding = np.frombuffer(sequence.input_ids, "<u4")[sequence.n_tokens :].tolist()
        assert padding == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 96 - ends[-1]
        )


def test_excludes_prompts_from_loss_and_avoids_shuffle(spark, word_tokenizer, plan_of):
    # The instructions are synthetic test data.
    rows = [(1, "name one colour", "red"), (2, None, "blue"), (3, "say nothing", None)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id int, question string, text string"
    ).coalesce(1)
    sequences_df = pack_sequences(
        docs_df, word_tokenizer, 2, Limits(16, 4, 3), "question"
    )
    assert "Exchange" not in plan_of(sequences_df)
    shapes = [
        [(p.doc_id, p.length, p.loss_tokens) for p in s.pieces]
        for s in sequences_df.collect()
    ]
    assert shapes == [[(1, 5, 2), (3, 3, 1)], [(2, 2, 2)]]


def test_empty_input_returns_no_rows(spark, word_tokenizer):
    assert (
        packed_pieces(
            pack_sequences(create_documents_df(spark, []), word_tokenizer, 2)
        ).collect()
        == []
    )
