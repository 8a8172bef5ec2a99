"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum, in this little-endian layout:

    minimum      4 bytes
    width        1 byte    bit width needed for the chosen percentile of the deltas
    exceptions   1 byte    number of deltas that exceed that width
    high bytes   1 byte    size in bytes of each exception's high bits
    planes       16 bytes per bit of width: that bit of all 128 deltas, least significant first
    positions    1 byte per exception
    high parts   the high bits of each exception

A partial final block is padded with its last value. Blocks are variable-length, so an index of
block offsets lets a reader decode any block independently.
"""

import math

import numpy as np

from wickline.llm.texts import sizes_to_bounds

BLOCK_VALUES = 128
PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)


def pack_blocks(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Encode `values` and return the bytes and the block offsets, ending with the total length."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    if not len(values):
        return b"", sizes_to_bounds([])
    blocks = np.pad(values, (0, -len(values) % BLOCK_VALUES), "edge").reshape(
        -1, BLOCK_VALUES
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks.astype(np.uint32) - headers["minimum"][:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.sort(deltas, axis=1)[:, rank])

    high_bits = deltas >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    layout.headers[:] = headers[:, None].view(np.uint8)
    for bit, plane in enumerate(layout.planes):
        plane[:] = np.packbits(
            deltas & np.uint32(1 << bit) != 0, axis=1, bitorder="little"
        )
    layout.positions[layout.listed] = positions
    layout.high_parts[layout.listed] = (
        high_bits[block_indices, positions].astype("<u4")[:, None].view("u1")
    )
    return layout.cells[layout.used].tobytes(), sizes_to_bounds(layout.used.sum(axis=1))


def unpack_blocks(encoded: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode the consecutive blocks delimited by `offsets`. The result includes any padding."""
    if len(offsets) < 2:
        return np.empty(0, np.uint32)
    data = np.frombuffer(encoded, np.uint8)
    headers = data[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    layout = _BlockLayout(headers)
    if not np.array_equal(layout.used.sum(axis=1), np.diff(offsets)):
        raise ValueError("The blocks do not match their index")
    layout.cells[layout.used] = data[offsets[0] : offsets[-1]]

    deltas = np.zeros((len(headers), BLOCK_VALUES), np.uint32)
    for plane in reversed(layout.planes):
        deltas <<= 1
        deltas |= np.unpackbits(plane, axis=1, bitorder="little")
    block_indices = np.nonzero(layout.listed)[0]
    high_parts = layout.high_parts[layout.listed].view("<u4")[:, 0]
    deltas[block_indices, layout.positions[layout.listed]] |= (
        high_parts << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


class _BlockLayout:
    """A padded byte matrix with one row per block; `used` selects the cells that are serialized."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        max_width = int(headers["width"].max())
        self.listed = (
            np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
        )
        high_byte_mask = self.listed[:, :, None] & (
            np.arange(4) < headers["high"][:, None, None]
        )
        section_masks = [
            np.ones((num_blocks, _HEADER_DTYPE.itemsize), bool),
            np.repeat(
                np.arange(max_width) < headers["width"][:, None], PLANE_BYTES, axis=1
            ),
            self.listed,
            high_byte_mask.reshape(num_blocks, -1),
        ]
        self.used = np.hstack(section_masks)
        self.cells = np.zeros(self.used.shape, np.uint8)
        split_indices = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
        self.headers, planes, self.positions, high_parts = np.hsplit(
            self.cells, split_indices
        )
        self.planes = np.hsplit(planes, max_width) if max_width else []
        self.high_parts = high_parts.reshape(num_blocks, -1, 4)
