"""Test text metrics against pure-Python references across chunk sizes, and check peak memory."""

import math
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_texts,
    binary,
    make_junk_text,
    make_prose,
    make_unseen_junk_texts,
)
from wardbook.llm import ragged, text_measures, weighted_sampling
from wardbook.llm.quality_classifier import compute_text_statistics

WORD = re.compile("[^ \t-\r]+")
LETTER = re.compile("[a-z\xc0-\u1fff\u3000-\ud7ff]")
CHAR_CLASSES = [string.ascii_uppercase, string.digits, ".?", "!", ",;:", "#*$%&|<>"]


def plain_statistics(text):
    words = WORD.findall(text or "")
    if not words:
        return [0] * 17
    lines = [line for line in text.split("\n") if WORD.search(line)]
    word_chars = "".join(words)
    class_counts = [
        len(LETTER.findall(word_chars)),
        *(sum(map(word_chars.count, char_class)) for char_class in CHAR_CLASSES),
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    word_counts = Counter(words)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return [
        math.log1p(len(words)),
        math.log1p(len(word_chars) / len(words)),
        math.log1p(len(words) / len(lines)),
        *(
            math.sqrt(count / len(word_chars))
            for count in (*class_counts, len(word_chars) - sum(class_counts))
        ),
        len(word_counts) / len(words),
        math.sqrt(sum(word_counts[word] - 1 for word in words)) / len(words),
        sum(word == next_word for word, next_word in zip(words, words[1:]))
        / len(words),
        len(repeated_positions) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(WORD.findall(line)[-1][-1] in ".?!" for line in lines) / len(lines),
    ]


@pytest.mark.parametrize(
    ("piece_bytes", "step"), [(4 << 20, 1 << 17), (1000, 333), (7, 5)]
)
def test_statistics_match_python_reference(monkeypatch, piece_bytes, step):
    monkeypatch.setattr(text_measures, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(text_measures, "STEP", step)
    rng = random.Random(5)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b. ", "a\n", " \n", "c!\r\n"], k=n))
        for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(150),
        *repetitive_texts,
        *make_unseen_junk_texts(),
        make_junk_text(rng),
        make_prose(rng) * 2,
    ]
    texts += ["a b", "c a b", "c a b c", "end." + " " * 40, None]
    expected = np.array(list(map(plain_statistics, texts)))
    assert compute_text_statistics(binary(texts)) == pytest.approx(expected)
    assert np.vstack(
        [compute_text_statistics(binary([text])) for text in texts]
    ) == pytest.approx(expected)


@pytest.mark.parametrize("width", [1, 5])
def test_shingles_are_independent_of_chunk_boundaries(monkeypatch, width):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(150),
        make_prose(random.Random(7)) * 3,
        "a b c d e",
        "a b c d e",
    ]
    _, counts, offsets = baseline = weighted_sampling.compute_shingles(
        binary(texts), width
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        words = [word.lower() for word in WORD.findall(text or "")]
        expected_counts = Counter(
            tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
        )
        assert sorted(counts[start:end]) == sorted(expected_counts.values())
    monkeypatch.setattr(text_measures, "PIECE_BYTES", 50)
    monkeypatch.setattr(weighted_sampling, "STEP", 3)
    assert all(
        map(
            np.array_equal,
            weighted_sampling.compute_shingles(binary(texts), width),
            baseline,
        )
    )


def test_windows_split_long_rows_and_cover_each_element_once():
    offsets = ragged.lengths_to_offsets(np.array([0, 3, 0, 11, 1, 1, 0]))
    row_indices = [
        rows.start + ragged.owners(bounds)
        for rows, bounds in ragged.windows(offsets, 5)
    ]
    assert list(map(len, row_indices)) == [5, 5, 5, 1]
    assert np.concatenate(row_indices).tolist() == ragged.owners(offsets).tolist()


def test_peak_memory_is_small_multiple_of_text_size(monkeypatch):
    monkeypatch.setattr(text_measures, "PIECE_BYTES", 1 << 18)
    column = binary([make_prose(random.Random(1), 2000) * 30])
    tracemalloc.start()
    try:
        compute_text_statistics(column)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * column.nbytes
