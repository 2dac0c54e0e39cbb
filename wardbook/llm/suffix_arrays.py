"""Build per-shard suffix arrays and merge sorted runs of windows across shards."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardbook.llm import ragged

# Text positions per chunk in Kasai's algorithm. The scan is vectorized across chunks.
_CHUNK_BITS = 30


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at each position, including the end of the text."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,)).copy()


def _pack_initial_keys(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into ``bits`` bits. Return keys and symbols per key."""
    byte_to_symbol = np.cumsum(np.bincount(text, minlength=256) > 0)
    base = int(byte_to_symbol[-1]) + 1
    depth = int(bits / math.log2(base + 1))
    symbols = np.append(byte_to_symbol.take(text), np.zeros(depth, np.int64))
    keys = symbols[: len(text)].copy()
    for offset in range(1, depth):
        keys *= base
        keys += symbols[offset : offset + len(text)]
    return keys, depth


def _sort_by_keys(
    keys: np.ndarray, suffixes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packing each pair into one integer is several times faster."""
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    keys <<= bits
    keys |= suffixes
    keys.sort()
    suffixes = keys & (1 << bits) - 1
    keys >>= bits
    return keys, suffixes


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic byte order.

    Uses prefix doubling, based on Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes
    with the same first ``depth`` bytes form a group, ranked by its index in the array. Sorting a
    group by the rank ``depth`` bytes ahead doubles the depth. Singleton groups are already sorted
    and are skipped in later iterations.
    """
    bits = len(text).bit_length()
    keys, depth = _pack_initial_keys(text, 63 - bits)
    order = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + 1, np.int32)
    indices = suffixes = np.arange(len(text))
    while len(indices):
        keys, suffixes = _sort_by_keys(keys, suffixes, bits)
        is_group_start = ragged.run_start_mask(keys)
        group = np.maximum.accumulate(indices * is_group_start)
        order[indices], rank[suffixes] = suffixes, group + 1

        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        indices = indices.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group.take(unsorted) << bits | rank.take(suffixes + depth, mode="clip")
        depth *= 2
    return order


def compute_lcp(
    text: np.ndarray, order: np.ndarray, indices: np.ndarray, limit: int
) -> np.ndarray:
    """Return longest common prefix (LCP) lengths at ``indices``, capped at ``limit`` bytes.

    Each suffix is compared with its predecessor in the suffix array ``order``. Based on Kasai, Lee,
    Arimura, Arikawa and Park (2001): the LCP decreases by at most one from one text position to the
    next, so each comparison resumes where the previous one stopped.
    """
    words = uint64_windows(text)

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        difference = words.take(left, mode="clip") ^ words.take(right, mode="clip")
        return np.bitwise_count(~difference & difference - np.uint64(1)) >> 3

    predecessors = np.full(
        (len(text) // _CHUNK_BITS + 1, _CHUNK_BITS), len(text), np.int32
    )
    predecessors.ravel()[order[1:]] = order[:-1]
    chunk_ids, chunk_steps = np.divmod(order[indices], _CHUNK_BITS)
    chunk_mask = np.bincount(chunk_ids, minlength=len(predecessors)) > 0
    starts = np.flatnonzero(chunk_mask) * _CHUNK_BITS

    lcp = np.empty((_CHUNK_BITS, len(starts)), np.min_scalar_type(limit))
    length = np.zeros(len(starts), np.int64)
    for step, prev in enumerate(predecessors[chunk_mask].T.astype(np.int64, order="C")):
        curr = np.minimum(starts + step, len(text))
        max_length = np.minimum(limit, len(text) - np.maximum(curr, prev))
        length = np.maximum(length - 1, 0)
        length += (n_equal := count_matching_bytes(curr + length, prev + length))
        active = np.flatnonzero((n_equal == 8) & (length < max_length))
        while len(active):
            offset = length.take(active)
            offset += (
                n_equal := count_matching_bytes(
                    curr.take(active) + offset, prev.take(active) + offset
                )
            )
            length[active] = offset
            active = active.compress(
                (n_equal == 8) & (offset < max_length.take(active))
            )
        lcp[step] = length = np.minimum(length, max_length)
    return lcp[chunk_steps, np.cumsum(chunk_mask)[chunk_ids] - 1]


def find_repeated_windows(
    text: np.ndarray, order: np.ndarray, is_window: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the repeated windows and first occurrences among those in ``is_window``."""
    # Prefilter: adjacent suffixes can share a full window only if its last eight bytes match.
    matches_prev = ~ragged.run_start_mask(
        uint64_windows(text[length - 8 :]).take(order, mode="clip")
    )
    candidates = np.flatnonzero(matches_prev)
    matches_prev[candidates] = compute_lcp(text, order, candidates, length) == length
    indices = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
    group_ids = np.cumsum(~matches_prev[indices])
    positions = order[indices]
    is_valid = is_window[positions]
    offsets = ragged.run_offsets(group_ids[is_valid])
    positions = positions[is_valid]

    is_repeated = np.zeros_like(is_window)
    is_first = is_window.copy()
    is_repeated[positions] = np.repeat(np.diff(offsets) > 1, np.diff(offsets))
    is_first[positions] = False
    is_first[np.minimum.reduceat(positions, offsets[:-1])] = True
    return is_repeated, is_first


def find_cross_run_matches(
    text: np.ndarray,
    windows: np.ndarray,
    offsets: np.ndarray,
    group_offsets: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the windows that also occur in another run of the same group.

    ``windows`` holds start positions in ``text``. ``offsets`` splits it into runs, each
    deduplicated and in suffix order, and ``group_offsets`` splits the runs into groups. Runs are
    merged pairwise until one remains per group: each window of the right run is looked up in the
    left run by binary search, then either marked as a match or inserted.
    """
    key_type = np.dtype([("pair", ">u4"), ("window", f"V{length}")])
    window_view = sliding_window_view(text, length).view(f"V{length}")[:, 0]

    def build_keys(indices: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
        keys = np.empty(len(indices), key_type)
        keys["pair"], keys["window"] = pair_ids, window_view[windows[indices]]
        return keys.view(f"S{key_type.itemsize}")

    run_ids = ragged.owners(offsets)
    group_ids = ragged.owners(group_offsets)[run_ids]
    first_run = group_offsets[group_ids]
    n_runs = np.diff(group_offsets)[group_ids]
    local_run_ids = run_ids - first_run
    matched = np.zeros(len(windows), bool)
    merged = np.flatnonzero(n_runs > 1)
    level = 0
    while len(merged):
        is_right = (local_run_ids[merged] >> level & 1).astype(bool)
        pair_ids = first_run[merged] + (local_run_ids[merged] >> level + 1)
        left, right = merged[~is_right], merged[is_right]
        left_keys = build_keys(left, pair_ids[~is_right])
        right_keys = build_keys(right, pair_ids[is_right])
        positions = np.searchsorted(left_keys, right_keys)
        is_equal = left_keys.take(positions, mode="clip") == right_keys
        matched[left[positions[is_equal]]] = matched[right[is_equal]] = True

        merged = np.insert(left, positions[~is_equal], right[~is_equal])
        level += 1
        merged = merged[n_runs[merged] > 1 << level]
    return matched
