"""Byte-aligned variable-length integer encoding, with lengths stored in separate control bytes.

Uses the Stream VByte layout (Lemire, Kurz and Rupp, 2018). Each value takes one to four
little-endian data bytes. Each control byte holds the lengths of four values, two bits each, with
the first value in the lowest bits. Decoding is therefore branchless and needs only one table lookup
per control byte.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_EXTRA_BYTES = (np.arange(256)[:, None] >> _SHIFTS) & 3
# For each control byte, a mask of which of the 16 bytes of its four values are stored.
_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control and data bytes, zero-padding to a multiple of four values."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    extra_bytes = sum((groups >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, np.compress(
        _STORED.take(control, axis=0).ravel(), groups.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the control and data bytes and return the first ``count`` values."""
    byte_mask = _STORED.take(control, axis=0).ravel()
    values = np.zeros(len(byte_mask), np.uint8)
    values[np.flatnonzero(byte_mask)] = data
    return values.view("<u4")[:count]
