"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for each longer context (method C, with exclusions). Counts are not
updated during scoring, and the predicted language is the one with the shortest code length.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    floor,
    lit,
    log2,
    octet_length,
    posexplode,
    struct,
    when,
)

from wickline.llm.rows import with_result_columns
from wickline.llm.tasks import BLOCK_BYTES, Columns, map_blocks, make_block_udf
from wickline.llm.texts import Texts, run_start_mask, segment_sums
from wickline.workspace import materialize_to_parquet

UNDETERMINED = "und"
# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
START_BYTE = 0xFF


@dataclass(frozen=True)
class TreeLevel:
    """All contexts of one length. A gram packs a context and the next byte into one integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Code lengths for one language. `levels[k]` holds the contexts of k bytes."""

    levels: tuple[TreeLevel, ...]

    @classmethod
    def of(cls, level_counts: list[tuple[np.ndarray, np.ndarray]]) -> "ContextTree":
        """Build the tree from each level's sorted n-grams and their counts.

        After an escape, bytes observed in the longer context are excluded from the shorter one.
        This rescales the remaining probabilities by one factor, which is included in the escape
        cost.
        """
        levels, prev_level = [], None
        for length, (grams, counts) in enumerate(level_counts):
            is_context_start = run_start_mask(grams >> 8)
            bounds = np.append(np.flatnonzero(is_context_start), len(grams))
            num_symbols = np.diff(bounds)
            totals = segment_sums(counts, bounds) + num_symbols
            gram_totals = np.repeat(totals, num_symbols)
            if prev_level is None:
                scale = 1 / np.maximum(256 - num_symbols, 1)
            else:
                prev_grams, prev_counts, prev_totals = prev_level
                suffix_idx = np.searchsorted(prev_grams, grams & _byte_mask(length))
                suffix_totals = prev_totals[suffix_idx[is_context_start]]
                scale = suffix_totals / (
                    suffix_totals - segment_sums(prev_counts[suffix_idx], bounds)
                )
            escape_bits = -np.log2(num_symbols / totals * scale)
            levels.append(
                TreeLevel(
                    grams,
                    np.log2(gram_totals / counts),
                    grams[is_context_start] >> 8,
                    escape_bits,
                )
            )
            prev_level = grams, counts, gram_totals
        return cls(tuple(levels))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & _byte_mask(length + 1)
            has_gram, indices = _search_sorted_keys(level.grams, suffixes)
            bits[pending[has_gram]] += level.gram_bits[indices]
            pending = pending[~has_gram]
            has_context, indices = _search_sorted_keys(
                level.contexts, suffixes[~has_gram] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        totals = np.zeros((len(texts), len(self.trees)))
        for grams, bounds in _iter_gram_blocks(texts, self.order):
            codes, unique_grams = pd.factorize(grams, sort=True)
            for lang_idx, tree in enumerate(self.trees.values()):
                totals[:, lang_idx] += segment_sums(
                    tree.bits(unique_grams)[codes], bounds
                )
        return totals


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int | None = None
) -> LanguageModel:
    """Train on contexts of up to `order` bytes, using all rows with a `lang` and non-empty `text`.

    By default every n-gram is kept, so code lengths are exact and the model grows with the number
    of distinct n-grams. Set `max_grams` to limit memory use: languages above the limit have their
    rarest n-grams pruned, which changes code lengths and can flip borderline predictions.
    """
    if not 0 <= order <= 6 or (max_grams is not None and max_grams < 256 * (order + 1)):
        raise ValueError("order must be 0 to 6, and max_grams at least 256 per level")
    labelled = docs.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    partial_counts = map_blocks(
        labelled,
        partial(_count_grams, order=order),
        "lang string, gram long, n long",
        1 << 23,
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = array(
        *(col("gram").bitwiseAND(_byte_mask(size + 1)) for size in range(order + 1))
    )
    counts = materialize_to_parquet(
        max_order_counts.select(
            "lang", "n", posexplode(suffixes).alias("level", "gram")
        )
        .groupBy("lang", "level", "gram")
        .agg(F.sum("n").alias("n"))
    )
    if max_grams is not None:
        counts = _prune_rare_grams(counts, max_grams)
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    trees = {
        lang: _build_context_tree(counts.where(col("lang") == lang), order)
        for lang in languages
    }
    # Arrow would otherwise retain the memory used by the counts for the rest of the application.
    pa.default_memory_pool().release_unused()
    return LanguageModel(order, trees)


def _build_context_tree(counts: DataFrame, order: int) -> ContextTree:
    """Collect one language's `counts` to the driver and build its context tree."""
    table = counts.select("level", "gram", "n").toArrow().sort_by("gram")
    levels, grams, freqs = (column.to_numpy() for column in table.columns)
    return ContextTree.of(
        [(grams[levels == k], freqs[levels == k]) for k in range(order + 1)]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior `score`, and its `bits_per_byte`.

    Texts that are null or contain no letters get `und`, a score of 0 and null `bits_per_byte`, as
    do all texts if the model has no languages. Ties are broken alphabetically.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_block_udf(
        docs.sparkSession,
        lambda text: _predict_language(broadcast_model.value, Texts.of(text)),
        "lang string, score double, bits double",
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        has_prediction = col("text").rlike(r"\p{L}") & result["lang"].isNotNull()
        return {
            "lang_pred": when(has_prediction, result["lang"]).otherwise(UNDETERMINED),
            "score": when(has_prediction, result["score"]).otherwise(0.0),
            "bits_per_byte": when(
                has_prediction, result["bits"] / octet_length("text")
            ),
        }

    return with_result_columns(docs, predict_udf("text"), build_output_columns)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language meets both thresholds.

    Rows with an undetermined language are dropped. `max_bits_per_byte` rejects text in scripts
    absent from the training data, which costs far more than its raw 8 bits per byte.
    """
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return predictions.where(is_confident).select("row.*")


def _predict_language(model: LanguageModel, texts: Texts) -> Columns:
    if not model.trees:
        return dict.fromkeys(["lang", "score", "bits"], pa.nulls(len(texts)))
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    return {
        "lang": pa.array(list(model.trees)).take(bits.argmin(axis=1)),
        "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits": min_bits,
    }


def _iter_gram_blocks(texts: Texts, order: int):
    """Yield (n-grams, text bounds within the block) for each block of bytes.

    Each n-gram is one byte together with the `order` bytes before it.
    """
    byte_windows = np.ndarray(
        len(texts.raw), ">i8", bytes(7) + texts.raw + bytes(1), strides=1
    )
    for start in range(0, len(texts.raw), BLOCK_BYTES):
        grams = byte_windows[start : start + BLOCK_BYTES] & _byte_mask(order + 1)
        bounds = texts.bounds - start
        for offset in range(order):
            positions = bounds[:-1] + offset
            in_bounds = (positions >= 0) & (
                positions < np.minimum(bounds[1:], len(grams))
            )
            padding = int.from_bytes(
                bytes([START_BYTE] * (order - offset)) + bytes(offset + 1)
            )
            grams[positions[in_bounds]] |= padding
        yield grams, np.clip(bounds, 0, len(grams))


def _count_grams(batch: pa.RecordBatch, order: int) -> Columns:
    langs = []
    grams = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for lang in pc.unique(batch["lang"]).to_pylist():
        texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
        for block, _ in _iter_gram_blocks(texts, order):
            unique_grams, block_counts = pc.value_counts(block).flatten()
            langs += [lang] * len(unique_grams)
            grams.append(unique_grams.to_numpy())
            counts.append(block_counts.to_numpy())
    return {"lang": langs, "gram": np.concatenate(grams), "n": np.concatenate(counts)}


def _prune_rare_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Drop n-grams below a per-language count threshold.

    An n-gram's suffixes are at least as frequent as the n-gram, so the result is still a valid tree.
    """
    binned = counts.withColumn("grade", floor(log2("n") * 4))
    histogram = binned.groupBy("lang", "grade").count().toArrow().to_pandas()
    thresholds = []
    for lang, bins in histogram.sort_values("grade", ascending=False).groupby("lang"):
        num_kept_bins = sum(total <= max_grams for total in accumulate(bins["count"]))
        thresholds += [
            lit(lang),
            lit(int(bins["grade"].iloc[max(num_kept_bins, 1) - 1])),
        ]
    return (
        binned.where(col("grade") >= create_map(*thresholds)[col("lang")])
        if thresholds
        else binned
    )


def _byte_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and their indices in `keys`."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]
