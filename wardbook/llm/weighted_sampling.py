"""Word shingles and weighted MinHash signatures for estimating weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from wardbook.llm import ragged
from wardbook.llm.text_measures import STEP, TextMeasures

# Shingles sampled per batch, sized so that their random variates stay in the CPU cache.
_SHINGLES_PER_STEP = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _dictionary_encode_words(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, per-word indices into them, and word counts, padding to ``width``."""
    measures = TextMeasures(texts)
    distinct = measures.words.dictionary.to_numpy(zero_copy_only=False)
    lowercased = (word.decode(errors="replace").lower().encode() for word in distinct)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(distinct)
    )
    n_words = np.diff(measures.word_offsets)
    pad_positions = np.repeat(measures.word_offsets[1:], np.maximum(width - n_words, 0))
    codes = np.insert(
        measures.words.indices.to_numpy(), pad_positions, len(word_hashes)
    )
    return np.append(word_hashes, np.uint64(0)), codes, np.maximum(n_words, width)


def compute_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their counts, and the per-text offsets.

    A shingle is ``width`` consecutive lowercased words. A shorter or empty text produces a single
    padded shingle.
    """
    word_hashes, codes, n_words = _dictionary_encode_words(texts, width)
    offsets = ragged.lengths_to_offsets(n_words - width + 1)
    hashes = np.empty(offsets[-1], np.uint64)
    factors = mix64(np.arange(width, dtype=np.uint64)) | 1
    for rows, bounds in ragged.windows(offsets, STEP):
        starts = bounds[:-1] + np.arange(rows.start, rows.stop) * (width - 1)
        positions = ragged.concat_ranges(starts - starts[0], np.diff(bounds))
        words = word_hashes.take(codes[starts[0] : starts[0] + positions[-1] + width])
        combined = np.zeros(positions[-1] + 1, np.uint64)
        for index, factor in enumerate(factors):
            combined += words[index : index + len(combined)] * factor
        hashes[bounds[0] : bounds[-1]] = mix64(combined[positions])

    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_run_start = np.append(ragged.run_start_mask(hashes), True)
    is_run_start[offsets] = True
    hashes = hashes[is_run_start[:-1]]
    run_offsets = np.flatnonzero(is_run_start)
    return hashes, np.diff(run_offsets), np.searchsorted(run_offsets, offsets)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    The probability that two weighted sets draw the same sample is their weighted Jaccard
    similarity. A shingle's random variates are derived from its hash rather than stored.
    """

    def __init__(self, n_samples: int, seed: int = 0) -> None:
        self._factors = np.random.default_rng(seed).integers(
            1 << 32, size=(5, n_samples, 1), dtype=np.uint32
        )
        self._factors |= 1

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the chosen shingle and its quantized log weight."""
        sample_idx = np.arange(self._factors.shape[1])
        minima = np.full(len(sample_idx), np.inf)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            batch = slice(start, start + _SHINGLES_PER_STEP)
            u1, u2, u3, u4, beta = self._uniform(hashes[batch])
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)

            best = log_a.argmin(axis=1)
            sample = hashes[batch][best] + level[sample_idx, best].astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(log_a[sample_idx, best] < minima, sample, signature)
            minima = np.minimum(minima, log_a[sample_idx, best])
        return signature

    def _uniform(self, hashes: np.ndarray) -> np.ndarray:
        """Return five uniform variates in the open interval (0, 1) per sample and shingle."""
        seeds = mix64(hashes + np.arange(5, dtype=np.uint64)[:, None, None]).astype(
            np.uint32
        )
        variates = (self._factors * seeds >> 8 | 1).view(np.int32).astype(np.float32)
        variates /= 1 << 24
        return variates


def compute_band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band. Keys match only for the same band with the same samples."""
    positional_hashes = mix64(samples + mix64(np.arange(len(samples), dtype=np.uint64)))
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
