"""Blocks of texts as flat NumPy arrays, for vectorised processing of bytes and words in tasks."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
_ASCII_LOWER = bytes(range(256)).lower()
# The golden-ratio and finaliser constants of SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash with the hash of its next element."""
    return prefix_hashes * _GOLDEN_RATIO_64 + next_hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to bounds: each segment's start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` using a 64-bit dtype. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and bounds, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def to_binary_array(raw: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per segment of `raw`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(raw),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block of texts.

    Text i's words are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`. Work that depends only on the
    word itself is done once per vocabulary entry.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> "Words":
        encoded = pc.dictionary_encode(words)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across blocks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash every sliding window of `width` words; return the hashes and per-text bounds.

        A text with at least one but fewer than `width` words gets one window containing them all.
        """
        counts = self.counts
        padded_bounds = sizes_to_bounds(counts + width - 1)
        padded = np.zeros(padded_bounds[-1] + width, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], counts)] = self.vocabulary_hashes[
            self.codes
        ]
        hashes = padded[:-width]
        for offset in range(1, width):
            hashes = combine_hashes(hashes, padded[offset : offset - width])
        sizes = np.maximum(counts - width + 1, counts > 0)
        return mix64(hashes[concat_ranges(padded_bounds[:-1], sizes)]), sizes_to_bounds(
            sizes
        )

    def rows_in(self, lookup_words: pa.ChunkedArray) -> np.ndarray:
        """Return each vocabulary word's row index in `lookup_words`, or -1 if it is missing.

        The hash table is built over the vocabulary only.
        """
        vocabulary = self.vocabulary.cast(lookup_words.type)
        codes = pc.index_in(lookup_words, vocabulary).fill_null(-1).to_numpy()
        matched_rows = np.flatnonzero(codes >= 0)
        row_indices = np.full(len(self.vocabulary), -1)
        row_indices[codes[matched_rows]] = matched_rows
        return row_indices

    def spell_out(self, entries: pa.ListArray) -> pa.ListArray:
        """Map each word to its vocabulary entry's list in `entries` and concatenate per text."""
        values, entry_bounds = flatten_list_array(entries)
        # Arrow copies byte strings several times faster than lists.
        binary_entries = to_binary_array(
            values.tobytes(), entry_bounds * values.itemsize
        )
        gathered = Texts.of(binary_entries.take(self.codes))
        bounds = gathered.bounds[self.bounds] // values.itemsize
        return to_list_array(gathered.data.view(values.dtype), bounds)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text i is `raw[bounds[i]:bounds[i + 1]]`. Nulls become empty."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(b"", np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in `byte_values`."""
        lookup_table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def split(self, separators: bytes = WHITESPACE, lower: bool = False) -> Words:
        """Split the texts into words on runs of `separators`. `lower` lowercases A-Z only."""
        is_word_byte = ~self.among(separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[:-1], is_word_byte[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        word_starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        word_ends = np.flatnonzero(is_word_byte > continues_word[1:])
        word_bytes = self.raw.translate(_ASCII_LOWER if lower else None, separators)
        words = to_binary_array(
            word_bytes, sizes_to_bounds(word_ends - word_starts + 1)
        )
        return Words.of(words, np.searchsorted(word_starts, self.bounds))

    def cuts(self, split_after: np.ndarray) -> np.ndarray:
        """Return sorted split offsets: the text bounds, plus i + 1 where `split_after[i]` is set."""
        is_boundary = np.zeros(len(self.raw) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary)

    def cut(self, split_offsets: np.ndarray) -> Words:
        """Split the texts at `split_offsets` without dropping any bytes."""
        return Words.of(
            to_binary_array(self.raw, split_offsets),
            np.searchsorted(split_offsets, self.bounds),
        )
