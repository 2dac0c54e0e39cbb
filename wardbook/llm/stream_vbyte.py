"""Stream VByte codec: stores 32-bit integers in 1-4 bytes, with lengths in a separate stream.

Based on Lemire, Kurz and Rupp, "Stream VByte: faster byte-oriented integer compression" (2018).
Each control byte stores ``length - 1`` for four integers in two bits each, starting at the least
significant bits. Data bytes are little-endian with high-order zero bytes omitted. Each row is
zero-padded to a multiple of four integers so that it can be decoded independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wardbook.llm import ragged

_LENGTH_TABLE = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1

# For each control byte, which of the 16 bytes of its four integers are stored.
_STORED_BYTE_MASK = (np.arange(4) < _LENGTH_TABLE[:, :, None]).reshape(256, 16)
_STORED_BYTE_COUNT = _LENGTH_TABLE.sum(axis=1).astype(np.uint8)


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each row and return the control bytes and data bytes as binary columns."""
    lengths = np.diff(offsets)
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -lengths % 4), 0
    )
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = np.compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel(), padded.view(np.uint8)
    )

    control_offsets = ragged.lengths_to_offsets((lengths + 3) // 4)
    data_offsets = ragged.lengths_to_offsets(
        ragged.row_sums(_STORED_BYTE_COUNT[control], control_offsets)
    )
    return ragged.pack(control, control_offsets), ragged.pack(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode rows into a flat array. ``lengths`` gives the number of integers in each row."""
    control_bytes, control_offsets = ragged.unpack(control)
    decoded = np.zeros(16 * len(control_bytes), np.uint8)
    decoded[np.flatnonzero(_STORED_BYTE_MASK.take(control_bytes, axis=0))] = (
        ragged.unpack(data)[0]
    )
    padding = ragged.concat_ranges(4 * control_offsets[:-1] + lengths, -lengths % 4)
    return np.delete(decoded.view("<u4"), padding)
