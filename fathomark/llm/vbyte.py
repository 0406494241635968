"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). Values are encoded in groups of
four. Each group has one control byte that stores each value's byte length minus one in two bits,
least significant bits first. The data stream holds each value's low 1-4 bytes, little-endian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fathomark.llm.batches import (
    sizes_to_offsets,
    pack_bytes,
    reduce_segments,
    unpack_bytes,
)

# Lookup tables by control byte: the four lengths, their sum, and which of the 16 bytes are stored.
_LENGTHS = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated lists with lengths `counts` into per-list control and data bytes.

    The last group of each list is zero-padded so that lists can be decoded independently.
    """
    is_value = _non_padding_mask(counts)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    length_codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    )
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = padded.view(np.uint8).compress(_IS_STORED.take(control, axis=0).ravel())
    group_offsets = sizes_to_offsets((counts + 3) // 4)
    data_sizes = reduce_segments(np.add, _GROUP_BYTES.take(control), group_offsets)
    return pack_bytes(control, group_offsets), pack_bytes(
        data, sizes_to_offsets(data_sizes)
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all lists into one flat array."""
    is_stored = _IS_STORED.take(unpack_bytes(control)[0], axis=0).ravel()
    padded = np.zeros(len(is_stored), np.uint8)
    padded[np.flatnonzero(is_stored)] = unpack_bytes(data)[0]
    return padded.view("<u4")[_non_padding_mask(counts)]


def _non_padding_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask over the padded lists that is true for values and false for padding."""
    run_lengths = np.column_stack([counts, -counts % 4]).ravel()
    return np.repeat(np.tile([True, False], len(counts)), run_lengths)
