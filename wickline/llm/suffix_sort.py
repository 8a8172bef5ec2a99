"""Bounded-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from wickline.llm.texts import Texts, run_start_mask


def build_bucket_pointers(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes, omitting those with fewer left in their text.

    Returns the suffix positions in `texts.raw`, ascending, and a pointer to each suffix's bucket in
    the suffix array. Comparing two pointers is equivalent to comparing those `depth` bytes.

    Suffixes are first bucketed by their leading q bytes. Once they are sorted to depth d, the
    pointer of the suffix d positions later ranks the next d bytes, so buckets are refined by
    sorting on the pointers at later offsets without rereading the text. The updated pointers are
    the sort keys of the next refinement, so each round multiplies the sorted depth.
    """
    num_bytes = len(texts.raw)
    remaining_bytes = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(
        num_bytes
    )
    pointer_bits = max(num_bytes.bit_length(), 1)
    sorted_depth = min((64 - pointer_bits) // 8, depth)
    pointers, tied_suffixes = _bucket_by_qgram(texts.raw, sorted_depth, pointer_bits)
    while sorted_depth < depth and len(tied_suffixes):
        next_depth = min(depth, sorted_depth * (63 // pointer_bits))
        offsets = [
            *range(sorted_depth, next_depth - sorted_depth, sorted_depth),
            next_depth - sorted_depth,
        ]
        tied_suffixes = _refine_buckets(
            pointers,
            tied_suffixes[remaining_bytes[tied_suffixes] >= next_depth],
            offsets,
            pointer_bits,
        )
        sorted_depth = next_depth
    positions = np.flatnonzero(remaining_bytes >= depth)
    return positions, pointers[positions]


def _bucket_by_qgram(
    raw: bytes, q: int, pointer_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket suffixes by their first `q` bytes; return the pointers and sorted tied suffixes."""
    qgrams = np.ndarray(len(raw), ">u8", raw + bytes(8), strides=1) >> np.uint64(
        64 - 8 * q
    )
    packed = qgrams << np.uint64(pointer_bits) | np.arange(len(raw), dtype=np.uint64)
    packed.sort()
    suffixes = (packed & np.uint64((1 << pointer_bits) - 1)).view(np.int64)
    is_bucket_start = run_start_mask(packed >> np.uint64(pointer_bits))
    pointers = np.empty(len(raw), np.int32)
    pointers[suffixes] = _run_start_indices(is_bucket_start)
    return pointers, suffixes[_non_singleton_mask(is_bucket_start)]


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, offsets: list[int], pointer_bits: int
) -> np.ndarray:
    """Split the buckets of `suffixes`, updating `pointers` in place; return those still tied."""
    buckets = pointers[suffixes]
    keys = buckets.astype(np.int64)
    for offset in offsets:
        keys <<= pointer_bits
        keys |= pointers[offset:][suffixes]
    order = np.argsort(keys, kind="stable")
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    pointers[suffixes] = (
        buckets
        + _run_start_indices(is_bucket_start)
        - _run_start_indices(run_start_mask(buckets))
    )
    return suffixes[_non_singleton_mask(is_bucket_start)]


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.arange(len(is_run_start), dtype=np.int32) * is_run_start
    )


def _non_singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))
