"""Benchmark contamination detection using Wu-Manber (1994) multi-pattern search.

The search runs over words rather than characters. A cursor points at the last word of a candidate
match and hashes the block of words ending there. The shift table gives the minimum distance from
that block to the end of any pattern, so most steps skip nearly a whole window. When the shift is
zero, the block's hash bucket holds the patterns ending with it, and those with a matching prefix
hash are verified word by word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    concat_ws,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from wickline.llm.rows import with_result_columns
from wickline.llm.tasks import Columns, make_block_udf
from wickline.llm.texts import (
    Texts,
    sizes_to_bounds,
    combine_hashes,
    to_list_array,
    concat_ranges,
    run_start_mask,
    mix64,
)
from wickline.workspace import materialize_to_parquet

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
BLOCK_WORDS = 3
# Texts are searched in stripes of this many words, with one cursor each, advanced in lockstep.
STRIPE_WORDS = 256
UNKNOWN_WORD_CODE = -1


@dataclass(frozen=True)
class PatternSet:
    """Wu-Manber lookup tables for all patterns of one length.

    Each length is indexed separately so that short items do not slow the search for longer ones.
    """

    patterns: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, windows: np.ndarray, items: np.ndarray) -> "PatternSet":
        """Index `windows`, a matrix of word codes. `items` gives the source item of each row."""
        length = windows.shape[1]
        block_size = _words_per_block(length)
        patterns, inverse = np.unique(windows, axis=0, return_inverse=True)
        shifts = np.full(
            1 << (16 * len(patterns)).bit_length(), length - block_size + 1, np.int16
        )
        for end in range(block_size, length + 1):
            shifts[_hash_to_slots(patterns[:, end - block_size : end], len(shifts))] = (
                length - end
            )
        keys = _bucket_keys(patterns, len(shifts))
        order = np.argsort(keys)
        pattern_items = np.unique(
            np.stack([np.argsort(order)[inverse], items], axis=1), axis=0
        )
        item_bounds = sizes_to_bounds(np.bincount(pattern_items[:, 0]))
        return cls(
            patterns[order], keys[order], shifts, item_bounds, pattern_items[:, 1]
        )

    @property
    def length(self) -> int:
        return self.patterns.shape[1]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match in `words`."""
        starts = self._unskipped_ends(words) - self.length
        windows = words[starts[:, None] + np.arange(self.length)]
        keys = _bucket_keys(windows, len(self.shifts))
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        window_idx = np.repeat(np.arange(len(starts)), sizes)
        pattern_idx = concat_ranges(bucket_starts, sizes)
        is_match = (windows[window_idx] == self.patterns[pattern_idx]).all(axis=1)
        return starts[window_idx[is_match]], pattern_idx[is_match]

    def _unskipped_ends(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        offsets = np.arange(-_words_per_block(self.length), 0)
        cursors = np.arange(self.length, len(words) + 1, STRIPE_WORDS)
        limits = np.minimum(cursors + STRIPE_WORDS, len(words) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_to_slots(words[cursors[:, None] + offsets], len(self.shifts))
            ]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(ends)


@dataclass(frozen=True)
class BenchmarkIndex:
    word_codes: dict[bytes, int]
    item_ids: pa.Array
    pattern_sets: tuple[PatternSet, ...]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "BenchmarkIndex":
        words = Texts.of(items["text"].combine_chunks()).split(SEPARATORS, lower=True)
        lengths = np.minimum(words.counts, window)
        pattern_sets = []
        for length in np.unique(lengths[lengths > 0]):
            item_idx = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_idx] - length + 1
            starts = concat_ranges(words.bounds[item_idx], window_counts)
            windows = words.codes[starts[:, None] + np.arange(length)]
            pattern_sets.append(
                PatternSet.of(windows, np.repeat(item_idx, window_counts))
            )
        word_codes = {
            word: code for code, word in enumerate(words.vocabulary.to_pylist())
        }
        return cls(word_codes, items["item_id"].combine_chunks(), tuple(pattern_sets))

    def find(self, texts: Texts) -> Columns:
        words = texts.split(SEPARATORS, lower=True)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        vocabulary_codes = [
            self.word_codes.get(word, UNKNOWN_WORD_CODE) for word in vocabulary
        ]
        codes = np.array(vocabulary_codes, np.int32)[words.codes]
        hit_mask = np.zeros(len(codes), bool)
        pair_chunks = [np.empty(0, np.int64)]
        for pattern_set in self.pattern_sets:
            starts, pattern_idx = pattern_set.search(codes)
            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + pattern_set.length <= words.bounds[text_idx + 1]
            hit_mask[starts[in_bounds, None] + np.arange(pattern_set.length)] = True
            text_idx, pattern_idx = np.divmod(
                np.unique(text_idx[in_bounds] << 32 | pattern_idx[in_bounds]), 1 << 32
            )
            sizes = (
                pattern_set.item_bounds[pattern_idx + 1]
                - pattern_set.item_bounds[pattern_idx]
            )
            item_idx = pattern_set.items[
                concat_ranges(pattern_set.item_bounds[pattern_idx], sizes)
            ]
            pair_chunks.append(np.repeat(text_idx, sizes) << 32 | item_idx)
        pairs = np.sort(np.concatenate(pair_chunks))
        text_idx, item_idx = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        hits = np.flatnonzero(hit_mask)
        hit_bounds = np.searchsorted(hits, words.bounds)
        hits -= np.repeat(words.bounds[:-1], np.diff(hit_bounds))
        item_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(hits, hit_bounds),
            "item_ids": to_list_array(self.item_ids.take(item_idx), item_bounds),
        }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, index_bytes: int = 4 << 20
) -> DataFrame:
    """Find every match of `window` consecutive words from a `benchmark` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` is matched as a whole, and an item with no words matches nothing. Adds
    `n_words`, `hit_words` (sorted positions of the matched words), `item_ids` (IDs of the matched
    items, as sorted strings) and `contaminated`.

    A null text has no words. Rows with the same `item_id` count as one item. An item with a null ID
    contributes to `hit_words` but is omitted from `item_ids`.

    The benchmark's size is computed up front, and it is broadcast in shards of about `index_bytes`
    of text, with one pass over the documents per shard. The documents are never shuffled.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    num_shards = (items.agg(F.sum(item_bytes)).first()[0] or 0) // index_bytes + 1

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_shards) == shard
        )
        index = spark.sparkContext.broadcast(
            BenchmarkIndex.of(shard_items.toArrow(), window)
        )
        schema = "n_words long, hit_words array<int>, item_ids array<string>"
        return make_block_udf(
            spark, lambda text: index.value.find(Texts.of(text)), schema
        )("text")

    def merge_matches(result: Column) -> dict[str, Column]:
        return {
            name: array_union(name, result[name]) for name in ("hit_words", "item_ids")
        }

    matches = with_result_columns(docs, search_shard(0))
    for shard in range(1, num_shards):
        matches = with_result_columns(
            materialize_to_parquet(matches), search_shard(shard), merge_matches
        )
    return matches.withColumns(
        {
            "hit_words": sort_array("hit_words"),
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "contaminated": size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    matches = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return matches.filter(~col("contaminated")).select("row.*")


def _words_per_block(length: int) -> int:
    return min(BLOCK_WORDS, (length + 1) // 2)


def _hash_to_slots(blocks: np.ndarray, table_size: int) -> np.ndarray:
    """Hash each row of word codes to a table slot. `table_size` must be a power of two."""
    hashes = np.zeros(len(blocks), np.uint64)
    for column in blocks.T:
        hashes = combine_hashes(hashes, column.astype(np.uint64))
    return (mix64(hashes) & np.uint64(table_size - 1)).view(np.int64)


def _bucket_keys(windows: np.ndarray, table_size: int) -> np.ndarray:
    """Pack each window's last-block bucket (high bits) and prefix hash (low bits) into one key."""
    block_size = _words_per_block(windows.shape[1])
    return _hash_to_slots(windows[:, -block_size:], table_size) << 32 | _hash_to_slots(
        windows[:, :-block_size], 1 << 32
    )
