"""Hashed character n-gram features for the vocabulary of a block of texts."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa

from wickline.llm.texts import (
    Words,
    sizes_to_bounds,
    combine_hashes,
    bounds_to_segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)

_SPACE = ord(" ")


def hash_char_ngrams(
    vocabulary: pa.Array, ngram_sizes: Collection[int], lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all character n-grams, grouped by word, and per-word bounds.

    Words must not contain spaces, because a space is added on each side as a boundary marker.
    """
    padded_words = b"  ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])[
        1:-1
    ]
    text = padded_words.decode(errors="replace")
    code_points = np.frombuffer(
        (text.lower() if lower else text).encode("utf-32-le"), np.uint32
    )
    word_bounds = np.append(
        np.flatnonzero(code_points == _SPACE)[::2], len(code_points)
    )
    remaining_chars = np.repeat(word_bounds[1:], np.diff(word_bounds)) - np.arange(
        len(code_points)
    )

    char_hashes = mix64(
        np.pad(code_points, (0, max(ngram_sizes))).astype(np.uint64) + np.uint64(1)
    )
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    hashes_by_size = []
    for size in range(1, max(ngram_sizes) + 1):
        ngram_hashes = combine_hashes(
            ngram_hashes, char_hashes[size - 1 :][: len(code_points)]
        )
        if size in ngram_sizes:
            hashes_by_size.append(ngram_hashes)
    within_word = remaining_chars[:, None] >= np.array(sorted(ngram_sizes))
    word_lengths = np.diff(word_bounds)
    ngram_counts = sum(np.maximum(word_lengths - size + 1, 0) for size in ngram_sizes)
    return np.stack(hashes_by_size, axis=1)[within_word], sizes_to_bounds(ngram_counts)


def count_features_per_text(
    words: Words, features: np.ndarray, feature_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count feature occurrences per text, given the 32-bit `features` of each vocabulary word.

    Returns each text's distinct features in ascending order, their counts, and per-text bounds.
    """
    sizes = np.diff(feature_bounds)[words.codes]
    text_features = features[concat_ranges(feature_bounds[words.codes], sizes)]
    return count_values_per_segment(text_features, sizes_to_bounds(sizes)[words.bounds])


def count_values_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct 32-bit values, their counts, and the new bounds."""
    keys = bounds_to_segment_ids(bounds) << 32 | values
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    return keys[run_starts] & 0xFFFFFFFF, counts, np.searchsorted(run_starts, bounds)
