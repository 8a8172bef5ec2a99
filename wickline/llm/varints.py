"""Unsigned LEB128 varints: seven bits per byte, least significant first, plus a continuation bit."""

import numpy as np
import pyarrow as pa

from wickline.llm.texts import sizes_to_bounds, to_list_array, concat_ranges

PAYLOAD_BITS = 7
CONTINUATION_BIT = 1 << PAYLOAD_BITS


def encode_varints(values: np.ndarray) -> pa.ListArray:
    """Encode each non-negative 64-bit integer as a list of varint bytes."""
    sizes = 1 + np.searchsorted(
        1 << np.arange(PAYLOAD_BITS, 63, PAYLOAD_BITS), values, "right"
    )
    bounds = sizes_to_bounds(sizes)
    shifted = np.repeat(values, sizes) >> PAYLOAD_BITS * concat_ranges(
        np.zeros_like(sizes), sizes
    )
    data = shifted.astype(np.uint8) | CONTINUATION_BIT
    data[bounds[1:] - 1] -= CONTINUATION_BIT
    return to_list_array(data, bounds)


def decode_varints(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints in each segment of `data`; return the values and per-segment bounds."""
    end_indices = np.flatnonzero(data < CONTINUATION_BIT)
    sizes = np.diff(end_indices, prepend=-1)
    values = data[end_indices].astype(np.int64)
    for offset_from_end in range(1, sizes.max(initial=0)):
        incomplete = np.flatnonzero(sizes > offset_from_end)
        values[incomplete] = (
            values[incomplete] << PAYLOAD_BITS
            | data[end_indices[incomplete] - offset_from_end] - CONTINUATION_BIT
        )
    return values, np.searchsorted(end_indices, bounds)
