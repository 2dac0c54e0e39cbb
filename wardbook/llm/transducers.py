"""Compile a byte-level BPE tokenizer into a deterministic transducer that emits token counts.

Two finite-state machines are composed: ``WordSplitter`` implements the tokenizer's split pattern
and special tokens, and ``MergeCounter`` implements its merges. Their product has too many states to
enumerate, so ``CountingTransducer`` compiles each transition into its tables lazily, on first use.
"""

from __future__ import annotations

import bisect
import codecs
import functools
import json
import math

import numpy as np
from tokenizers import Tokenizer

from wardbook.llm.tokenizer import (
    SplitMode,
    load_tokenizer,
    piece_bytes,
    detect_split_mode,
)

# Sentinel input byte that never occurs in valid UTF-8.
END_OF_TEXT = 0xFF

# Control symbols that the splitter emits in addition to word bytes.
WORD_END, SPECIAL_TOKEN = 256, 257

# Suffixes that the byte-level split pattern treats as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The pattern's character classes, each identified by a representative character.
_LETTER = "a"
_NUMBER = "1"
_OTHER = "!"
_SPACE = " "


class WordSplitter:
    """Passes bytes through and marks word boundaries, buffering input that needs lookahead.

    A state holds the bytes of an incomplete character, a possible special token prefix, the
    character class of the current word, and a buffered whitespace character or contraction prefix.
    """

    START = (b"", "", None, "")

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._pattern = tokenizer.pre_tokenizer
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            a != b and a.startswith(b) for a in self._specials for b in self._specials
        ):
            raise ValueError("one special string begins with another")
        self.step = functools.lru_cache(1 << 16)(self._step)

    def _step(self, state: tuple, byte: int) -> tuple[tuple, list[int]]:
        undecoded, pending, word_class, buffer = state
        at_end = byte == END_OF_TEXT
        undecoded += b"" if at_end else bytes([byte])
        decoded, n_consumed = codecs.utf_8_decode(undecoded, "replace", at_end)
        pending += decoded
        emitted: list[int] = []
        while pending:
            if special := next(filter(pending.startswith, self._specials), None):
                emitted += [*self._finish(buffer), SPECIAL_TOKEN]
                pending, word_class, buffer = pending[len(special) :], None, ""
            elif not at_end and any(
                special.startswith(pending) for special in self._specials
            ):
                break
            else:
                word_class, buffer = self._take(word_class, buffer, pending[0], emitted)
                pending = pending[1:]
        if at_end:
            return self.START, emitted + self._finish(buffer)
        return (undecoded[n_consumed:], pending, word_class, buffer), emitted

    def _class_of(self, char: str) -> str:
        """Classify a character via the tokenizer, whose Unicode tables may differ from Python's."""
        for representative in (_LETTER, _NUMBER, _OTHER):
            if len(self._pattern.pre_tokenize_str(representative + char)) == 1:
                return representative
        return _SPACE

    def _take(
        self, word_class: str | None, buffer: str, char: str, emitted: list[int]
    ) -> tuple:
        """Consume a character, emit resolved symbols, and return the new word class and buffer."""
        char_class = self._class_of(char)
        if buffer.startswith("'"):
            return self._take_in_contraction(buffer + char, emitted)
        if buffer and char_class == _SPACE:
            emitted += buffer.encode()
            return None, char
        if buffer == " ":
            emitted += [WORD_END, *f" {char}".encode()]
            return char_class, ""
        if buffer:
            emitted += [WORD_END, *buffer.encode()]
        if char_class != word_class:
            emitted.append(WORD_END)
            if char_class == _SPACE or char == "'":
                return None, char
        emitted += char.encode()
        return char_class, ""

    def _take_in_contraction(self, prefix: str, emitted: list[int]) -> tuple:
        if prefix in _CONTRACTIONS:
            emitted += [*prefix.encode(), WORD_END]
            return None, ""
        if any(contraction.startswith(prefix) for contraction in _CONTRACTIONS):
            return None, prefix
        emitted += b"'"
        state = (_OTHER, "")
        for char in prefix[1:]:
            state = self._take(*state, char, emitted)
        return state

    @staticmethod
    def _finish(buffer: str) -> list[int]:
        return [*buffer[:1].encode(), WORD_END, *buffer[1:].encode(), WORD_END]


class MergeCounter:
    """Counts a word's BPE tokens incrementally, one byte at a time.

    A token sequence is the encoding of its bytes if and only if no merge would apply across the
    boundary of two adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE
    tokenization DFA", 2024). A nondeterministic automaton that picks boundaries and checks this
    condition is determinized by tracking all active candidates at once.

    Tokens are indexed in byte order, so those with a common prefix are contiguous. A candidate
    holds the bytes since a boundary and a bitmask of the tokens they can still match. A state holds
    the last token if the word ended here, and each candidate with the token count before its
    boundary, relative to the current total. One byte can complete a long token, so a transition
    may emit a negative count.
    """

    START = (None, ())

    def __init__(self, tokenizer: Tokenizer, model: dict) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        all_pieces = [*tokenizer.pre_tokenizer.alphabet(), *map("".join, pairs)]
        pieces = sorted(all_pieces, key=piece_bytes)
        indices = {piece: index for index, piece in enumerate(pieces)}
        if (
            len(indices) < len(all_pieces)
            or not indices.keys() <= model["vocab"].keys()
        ):
            raise ValueError("every byte and every merge must give a token of its own")
        self._tokens = [piece_bytes(piece) for piece in pieces]
        # A token whose own bytes do not encode back to it cannot appear in any encoding.
        self._usable = [len(tokenizer.model.tokenize(piece)) == 1 for piece in pieces]

        # In reverse merge order, extensions[t] masks t and its right extensions by later merges.
        extensions = [1] * len(pieces)
        self._made_by: dict[int, tuple[int, int]] = {}
        self._merges_after: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for rank in reversed(range(len(pairs))):
            left, right, merged = (
                indices[piece] for piece in (*pairs[rank], "".join(pairs[rank]))
            )
            if left in self._made_by or right in self._made_by:
                raise ValueError("a merge uses a token that only a later merge makes")
            extensions[left] |= extensions[merged] << merged - left
            self._made_by[merged] = rank, right
            merges = self._merges_after.setdefault((left, self._tokens[right][0]), [])
            merges.append((rank, right, extensions[right]))

        self._span = functools.lru_cache(1 << 16)(self._find_span)
        self._begin = functools.lru_cache(1 << 16)(self._begin_guess)
        self._extend = functools.lru_cache(1 << 16)(self._extend_guess)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        last_token, candidates = state
        outcomes = [
            (self._extend(cand, byte), rel_count) for cand, rel_count in candidates
        ]
        outcomes.append((self._begin(last_token, byte), 0))
        ((last_token, delta),) = [
            (token, rel_count + 1)
            for (token, _), rel_count in outcomes
            if token is not None
        ]
        candidates = tuple(
            (cand, rel_count - delta) for (_, cand), rel_count in outcomes if cand
        )
        return (last_token, candidates), delta

    def _find_span(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index and bitmask of the tokens that begin with ``prefix``."""
        start = bisect.bisect_left(self._tokens, prefix)
        end = bisect.bisect_right(
            self._tokens, prefix, start, key=lambda t: t[: len(prefix)]
        )
        return start, (1 << end - start) - 1

    def _begin_guess(self, last_token: int | None, byte: int) -> tuple:
        """Start a candidate after ``last_token``, excluding tokens with a cross-boundary merge."""
        prefix = bytes([byte])
        start, mask = self._span(prefix)
        parent_rank = math.inf
        while last_token is not None:
            for rank, right, extensions in self._merges_after.get(
                (last_token, byte), ()
            ):
                if rank < parent_rank:
                    mask &= ~(extensions << right - start)
            parent_rank, last_token = self._made_by.get(last_token, (0, None))
        return self._outcome(prefix, start, mask)

    def _extend_guess(self, candidate: tuple[bytes, int], byte: int) -> tuple:
        prefix, mask = candidate
        extended = prefix + bytes([byte])
        start, span_mask = self._span(extended)
        return self._outcome(
            extended, start, mask >> start - self._span(prefix)[0] & span_mask
        )

    def _outcome(self, prefix: bytes, start: int, mask: int) -> tuple:
        """Return the completed token, if any, and the candidate if it can still be extended."""
        completed = None
        if mask & 1 and self._tokens[start] == prefix:
            completed = start if self._usable[start] else None
            mask ^= 1
        return completed, (prefix, mask) if mask else None


def check_compilable(settings: dict) -> None:
    model = settings["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if not is_plain_bpe or detect_split_mode(settings) is not SplitMode.KEEPS_SPACES:
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return table if size <= len(table) else np.pad(table, (0, size // 2))


class CountingTransducer:
    """Composes ``WordSplitter`` and ``MergeCounter`` into tables of next states and token counts.

    Transitions are sparse, so a byte's high nibble selects a lazily allocated row of 16 cells and
    its low nibble selects the cell. Row 0 and state 0 are sentinels for "not compiled yet".
    """

    START = 1

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        check_compilable(settings)
        self._splitter = WordSplitter(tokenizer)
        self._counter = MergeCounter(tokenizer, settings["model"])
        self._clear()

    def __len__(self) -> int:
        return len(self._numbers)

    def forget_all_but(self, state: int) -> int:
        """Reset the tables, retaining ``state``, and return its new id."""
        retained_state = self._states[state]
        self._clear()
        return self._number(retained_state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``chunks`` from its entry state and return the exit states and counts."""
        counts = np.zeros(len(states), np.int64)
        columns = np.ascontiguousarray(chunks.T)
        for symbols, high, low in zip(columns, columns >> 4, columns & 15):
            while True:
                cells = self._rows.take(16 * states + high) + low
                targets = self._targets.take(cells)
                if targets.all():
                    break
                missing = targets == 0
                for state, byte in set(
                    zip(states[missing].tolist(), symbols[missing].tolist())
                ):
                    self._compile(state, byte)
            counts += self._counts.take(cells)
            states = targets
        return states, counts

    def _clear(self) -> None:
        self._states: list[tuple] = [()]
        self._numbers: dict[tuple, int] = {}
        self._rows = np.zeros(64, np.int32)
        self._targets = np.zeros(64, np.int32)
        self._counts = np.zeros(64, np.int16)
        self._n_cells = 16
        self._number((WordSplitter.START, MergeCounter.START))

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._rows = _ensure_capacity(self._rows, 16 * len(self._states))
        return state_id

    def _compile(self, state: int, byte: int) -> None:
        splitter_state, counter_state = self._states[state]
        splitter_state, symbols = self._splitter.step(splitter_state, byte)
        count = 0
        for symbol in symbols:
            if symbol < WORD_END:
                counter_state, delta = self._counter.step(counter_state, symbol)
            else:
                counter_state = MergeCounter.START
                delta = int(symbol == SPECIAL_TOKEN)
            count += delta
        target = self._number((splitter_state, counter_state))

        row = 16 * state + (byte >> 4)
        if not self._rows[row]:
            self._rows[row] = self._n_cells
            self._n_cells += 16
            self._targets = _ensure_capacity(self._targets, self._n_cells)
            self._counts = _ensure_capacity(self._counts, self._n_cells)
        cell = int(self._rows[row]) + (byte & 15)
        self._targets[cell], self._counts[cell] = target, count
