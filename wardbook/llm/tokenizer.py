"""Load ``tokenizers`` definition files and batch-encode texts with them.

The library takes about half a second per megabyte, mostly on repeated words. Texts are therefore
split at context-independent token boundaries, and only uncached fragments are tokenized.
"""

from __future__ import annotations

import enum
import functools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from wardbook.llm import ragged

ID_TYPE = np.dtype("<u4")

# Cache limits per Python worker: about 80 MB of fragments and their token ids.
MAX_REMEMBERED = 600_000
MAX_CACHED_BYTES = 48

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Delimits fragments encoded in one call. It contains a split point, so no fragment can include it.
_SEPARATOR = "\x00 \x01"
_FRAGMENTS_PER_CALL = 256


class SplitMode(enum.Enum):
    """Pre-tokenization modes whose word boundaries this package can detect."""

    KEEPS_SPACES = enum.auto()
    DROPS_SPACES = enum.auto()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read a tokenizer file. Its content is serialized with tasks, so executors need no copy."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_symbol_to_byte() -> dict[int, int]:
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {256 + index: byte for index, byte in enumerate(non_printable)}


_SYMBOL_TO_BYTE = _build_symbol_to_byte()


def piece_bytes(piece: str) -> bytes:
    """Decode a byte-level piece, where code points from U+0100 represent non-printable bytes."""
    return piece.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _is_byte_level(step: dict, use_regex: bool) -> bool:
    is_plain_byte_level = step["type"] == "ByteLevel" and not step["add_prefix_space"]
    return is_plain_byte_level and step.get("use_regex", True) == use_regex


def detect_split_mode(settings: dict) -> SplitMode | None:
    """Return a tokenizer config's split mode, or None if words cannot be encoded independently."""
    for token in settings["added_tokens"]:
        uses_context = any(
            token[key] for key in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if uses_context or re.search(r"[\x00-\x20,.]", token["content"]):
            return None
    normalizer = settings["normalizer"]
    pre_tokenizer = settings["pre_tokenizer"]
    if pre_tokenizer is None or settings["model"].get("dropout"):
        return None
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *splits, last = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if not normalizers and not splits and _is_byte_level(last, use_regex=True):
        return SplitMode.KEEPS_SPACES
    supported = splits == [_WORD_SPLIT] and all(
        step in _WORD_NORMALIZERS for step in normalizers
    )
    return (
        SplitMode.DROPS_SPACES
        if supported and _is_byte_level(last, use_regex=False)
        else None
    )


def _find_fragment_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split before the last space of a run, and between a letter and a comma, period or newline."""
    current_bytes, next_bytes = data[:-1], data[1:]

    def is_followed_by(byte_values: bytes) -> np.ndarray:
        return functools.reduce(
            np.logical_or, (next_bytes == byte for byte in byte_values)
        )

    is_letter = ((current_bytes | 0x20) >= ord("a")) & (
        (current_bytes | 0x20) <= ord("z")
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_bytes == ord(" ")) & ~is_followed_by(
        _WHITESPACE_LEAD_BYTES
    )
    is_boundary[1:-1] |= is_letter & is_followed_by(b",.\n")
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._splitting = detect_split_mode(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}
        if self._splitting:
            self._tokenizer.add_special_tokens(
                [AddedToken(_SEPARATOR, normalized=False)]
            )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for UTF-8 texts, appending ``end_id`` to each if given."""
        ids, offsets = (
            self._by_fragment(texts) if self._splitting else self._by_text(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_fragments(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word or fragment independently and return the token ids and offsets."""
        raw_ids: list[int] = []
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL]
            raw_ids += self._ids(_SEPARATOR.encode().join([*batch, b""]))
        ids = np.array(raw_ids, ID_TYPE)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _ids(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            np.array(self._ids(text), ID_TYPE).tobytes() for text in texts.to_pylist()
        ]
        return ragged.unpack(pa.array(rows, pa.binary()), ID_TYPE)

    def _by_fragment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = ragged.unpack(texts)
        fragment_offsets = _find_fragment_offsets(data, offsets)
        fragments = ragged.pack(data, fragment_offsets).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = ragged.unpack(
            self._look_up(distinct).take(fragments.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(fragment_offsets, offsets)]

    def _look_up(self, fragments: list[bytes]) -> pa.Array:
        """Return the token ids of distinct fragments, encoding only the cache misses."""
        results = list(map(self._remembered.get, fragments))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        encoded = ragged.pack(
            *self.encode_fragments([fragments[index] for index in cache_misses])
        )
        for index, ids in zip(cache_misses, encoded.to_numpy(zero_copy_only=False)):
            results[index] = ids
            if len(fragments[index]) <= MAX_CACHED_BYTES:
                self._remembered[fragments[index]] = ids
        # Frequent fragments tend to appear early, so evict the newest entries first.
        while len(self._remembered) > MAX_REMEMBERED:
            self._remembered.popitem()
        return pa.array(results, pa.binary())


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, cached across tasks. It uses the task's single core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
