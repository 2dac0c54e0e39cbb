import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_FILE,
    documents,
    encode_with_reference,
    needs_tokenizers,
    words,
)
from wardbook.llm.packing import Piece, pack_best_fit, pack_documents

pytestmark = needs_tokenizers


def packed(lengths, capacity, open_bins):
    pieces = (Piece(None, 0, 0, length, b"") for length in lengths)
    return [
        [piece.length for piece in bin_]
        for bin_ in pack_best_fit(pieces, capacity, open_bins)
    ]


def test_best_fit_picks_tightest_bin_and_closes_fullest_first():
    assert packed([5, 7, 2, 6, 4, 3], capacity=10, open_bins=2) == [
        [7, 2],
        [6, 4],
        [5, 3],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_packing_matches_linear_search(lengths, open_bins):
    open_loads, closed_loads = [], []
    for length in lengths:
        best_load = max((load for load in open_loads if load + length <= 20), default=0)
        if best_load:
            open_loads.remove(best_load)
        elif len(open_loads) == open_bins:
            closed_loads.append(open_loads.pop(open_loads.index(max(open_loads))))
        (closed_loads if best_load + length == 20 else open_loads).append(
            best_load + length
        )
    assert list(map(sum, packed(lengths, 20, open_bins))) == closed_loads + sorted(
        open_loads, reverse=True
    )


def test_sequences_contain_every_token_once_and_are_nearly_full(spark):
    rng, capacity = random.Random(5), 256
    texts = [" ".join(words(rng, int(rng.lognormvariate(3, 1)))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * (capacity - 1),
        "a " * capacity,
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    docs = documents(spark, texts, ids, pieces="clash")
    sequences = pack_documents(docs, WORD_FILE, end_id=1, capacity=capacity).collect()

    expected, actual = Counter(), Counter()
    for doc_id, tokens in zip(ids, encode_with_reference(WORD_FILE, texts)):
        for piece_index, start in enumerate(range(0, len(tokens) + 1, capacity)):
            expected[
                doc_id, piece_index, start, (*tokens, 1)[start : start + capacity]
            ] += 1
    for sequence in sequences:
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual[
                piece.doc_id,
                piece.piece,
                piece.start,
                tuple(tokens[piece.offset : offset]),
            ] += 1
        assert offset == len(tokens) <= capacity
    assert actual == expected

    min_sequences = math.ceil(
        sum(len(sequence.ids) // 4 for sequence in sequences) / capacity
    )
    assert (
        len({sequence.sequence_id for sequence in sequences})
        == len(sequences)
        <= min_sequences + 1
    )


def test_sequence_ids_are_unique_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("wardbook.llm.packing.MIN_TASK_BYTES", 1)
    sequences = pack_documents(
        documents(spark, ["short"] * 30), WORD_FILE, end_id=1
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences) == 3


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), WORD_FILE, end_id=1).collect() == []
