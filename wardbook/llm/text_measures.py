"""Vectorized word, line and character metrics for batches of texts.

Words are delimited by ASCII whitespace (space, and tab through carriage return) and lines by line
feeds. Words and lines are compared by their bytes, not by hashes.

Input is processed in chunks, so a very long text needs memory for only one copy plus a few numbers
per word and line. Chunk boundaries do not affect the results.
"""

from __future__ import annotations

import enum
import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from wardbook.llm import ragged

SYMBOLS = "#*$%&|<>"

# Chunk sizes for tokenization (in bytes) and for counting (in bytes or words), respectively.
PIECE_BYTES = 4 << 20
STEP = 1 << 17


class CharKind(enum.IntEnum):
    """Character class inferred from the first UTF-8 byte. Case is distinguished only for ASCII."""

    SPACE = 0
    LETTER = 1
    CAPITAL = 2
    DIGIT = 3
    STOP = 4
    EXCLAMATION = 5
    PAUSE = 6
    SYMBOL = 7
    OTHER = 8
    FURTHER_BYTE = 9


def _build_char_kind_table() -> np.ndarray:
    kinds = np.full(256, CharKind.OTHER, np.uint8)
    kinds[0x80:0xC0] = CharKind.FURTHER_BYTE
    # Exclude lead bytes 0xE2 (general punctuation and symbols) and 0xF0 (mostly emoji).
    kinds[0xC3:0xE2] = kinds[0xE3:0xEE] = CharKind.LETTER
    chars_by_kind = {
        CharKind.SPACE: string.whitespace,
        CharKind.LETTER: string.ascii_lowercase,
        CharKind.CAPITAL: string.ascii_uppercase,
        CharKind.DIGIT: string.digits,
        CharKind.STOP: ".?",
        CharKind.EXCLAMATION: "!",
        CharKind.PAUSE: ",;:",
        CharKind.SYMBOL: SYMBOLS,
    }
    for kind, characters in chars_by_kind.items():
        kinds[list(characters.encode())] = kind
    return kinds


_CHAR_KIND_TABLE = _build_char_kind_table()


def share(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the ratio of two counts, treating 0 / 0 as 0."""
    return part / np.maximum(total, 1)


def _is_word_byte(text: np.ndarray) -> np.ndarray:
    return (text != 0x20) & ((text < 0x09) | (text > 0x0D))


def _split_at_whitespace(text: np.ndarray) -> Iterator[slice]:
    """Yield slices of about ``PIECE_BYTES`` that end at whitespace so that no word is split."""
    start = 0
    for end in range(PIECE_BYTES, len(text), PIECE_BYTES):
        reversed_mask = _is_word_byte(text[end - PIECE_BYTES : end])[::-1]
        if not reversed_mask.all():
            boundary = end - int(reversed_mask.argmin())
            yield slice(start, boundary)
            start = boundary
    yield slice(start, len(text))


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = np.left_shift(left, 32, dtype=np.int64)
    keys |= right
    return keys


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Return the distinct non-negative keys that occur more than once. Sorts ``keys`` in place."""
    keys.sort()
    keys = keys[np.searchsorted(keys, 0) :]
    return keys[ragged.find_true_runs(keys[1:] == keys[:-1])[0]]


def _encode_duplicate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a code to each duplicated pair. Unique pairs and pairs with ``left == -1`` get -1."""
    duplicates = pd.Index(_find_duplicate_keys(_encode_pair_keys(left, right)))
    codes = np.empty(len(left), np.int32)
    for start in range(0, len(codes), STEP):
        chunk = slice(start, start + STEP)
        codes[chunk] = duplicates.get_indexer(
            _encode_pair_keys(left[chunk], right[chunk])
        )
    return codes


class TextMeasures:
    """Lazily computed metrics for a column of UTF-8 texts.

    ``words`` holds all words in order. ``word_offsets`` and ``line_word_offsets`` delimit the words
    of each text and each line, and ``line_offsets`` delimits the lines of each text. An empty text
    has one line with no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        text, offsets = ragged.unpack(texts)
        self._bytes = np.insert(text, offsets[1:], ord("\n"))

        words = []
        lines = [([0], [0], [0])]
        n_words = 0
        last_byte = 0
        for chunk in _split_at_whitespace(self._bytes):
            data = self._bytes[chunk]
            in_word = _is_word_byte(data)
            line_ends = np.flatnonzero(data == ord("\n")) + 1
            starts, ends = ragged.find_true_runs(in_word)
            chunk_words = ragged.pack(
                data[in_word], ragged.lengths_to_offsets(ends - starts)
            )
            words.append(chunk_words.dictionary_encode())
            word_offsets = np.searchsorted(starts, line_ends)
            last_bytes = np.append(last_byte, data[ends - 1])
            lines.append(
                (
                    chunk.start + line_ends,
                    n_words + word_offsets,
                    last_bytes[word_offsets],
                )
            )
            n_words = n_words + len(starts)
            last_byte = last_bytes[-1]

        self.words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
        self._line_bounds, self.line_word_offsets, last_bytes = map(
            np.concatenate, zip(*lines)
        )
        self._last_kinds = _CHAR_KIND_TABLE[last_bytes[1:]]
        self.line_offsets = np.searchsorted(
            self._line_bounds, offsets + np.arange(len(offsets))
        )
        self.word_offsets = self.line_word_offsets[self.line_offsets]

    @cached_property
    def word_codes(self) -> np.ndarray:
        """Integer code of each word, unique per (text, word) and numbered by first appearance."""
        codes = self.words.indices.to_numpy()
        if len(self.word_offsets) == 2:
            return codes
        return pd.factorize(_encode_pair_keys(ragged.owners(self.word_offsets), codes))[
            0
        ]

    @cached_property
    def word_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Term frequencies of each text's distinct words, and the offsets delimiting each text."""
        counts = np.bincount(self.word_codes)
        return counts, np.append(self.word_codes, len(counts))[self.word_offsets]

    @cached_property
    def in_repeated_window(self) -> np.ndarray:
        """Whether each word is part of a trigram that occurs more than once in its text."""
        # Codes are never shared between texts, so a trigram crossing a text boundary cannot repeat.
        codes = self.word_codes
        is_repeat_start = (
            _encode_duplicate_pairs(
                _encode_duplicate_pairs(codes[:-2], codes[1:-1]), codes[2:]
            )
            >= 0
        )
        covered = np.zeros(len(codes), bool)
        for offset in range(3):
            covered[offset : offset + len(is_repeat_start)] |= is_repeat_start
        return covered

    @cached_property
    def lines(self) -> pa.Array:
        """All lines, each with a trailing line feed."""
        return ragged.pack(self._bytes, self._line_bounds)

    @cached_property
    def line_kinds(self) -> np.ndarray:
        """Character counts per line by ``CharKind``, excluding whitespace."""
        counts = np.zeros((len(self.lines), len(CharKind)), np.int64)
        for lines, bounds in ragged.windows(self._line_bounds, STEP):
            kinds = _CHAR_KIND_TABLE.take(self._bytes[bounds[0] : bounds[-1]])
            bins = ragged.owners(bounds) * len(CharKind) + kinds
            counts[lines] += np.bincount(bins, minlength=counts[lines].size).reshape(
                -1, len(CharKind)
            )
        counts[:, [CharKind.SPACE, CharKind.FURTHER_BYTE]] = 0
        return counts

    @cached_property
    def line_has_words(self) -> np.ndarray:
        return np.diff(self.line_word_offsets) > 0

    @cached_property
    def line_is_repeat(self) -> np.ndarray:
        """Whether each line is a non-blank duplicate of an earlier line in the same text."""
        line_codes = self.lines.dictionary_encode().indices.to_numpy()
        is_duplicate = pd.Index(
            _encode_pair_keys(ragged.owners(self.line_offsets), line_codes)
        ).duplicated()
        return is_duplicate & self.line_has_words

    @cached_property
    def line_ends_sentence(self) -> np.ndarray:
        last = self._last_kinds
        return self.line_has_words & (
            (last == CharKind.STOP) | (last == CharKind.EXCLAMATION)
        )
