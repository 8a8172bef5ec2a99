"""Quality filtering: count-based heuristics, then a calibrated classifier on hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import IntegerType, StructType

from wickline.llm.rows import sample_labelled_docs, with_result_columns
from wickline.llm.subwords import (
    hash_char_ngrams,
    count_values_per_segment,
    count_features_per_text,
)
from wickline.llm.tasks import Columns, map_blocks, make_block_udf
from wickline.llm.texts import (
    WHITESPACE,
    Texts,
    Words,
    to_list_array,
    bounds_to_segment_ids,
    concat_ranges,
    mix64,
    segment_sums,
)
from wickline.workspace import materialize_to_parquet

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
WORD_NGRAM_SIZES = (1, 2)
CHARACTER_NGRAM_SIZES = (2, 3)
BLOCK_BYTES = 1 << 20
# One fold of the labelled rows is held out from training and used for calibration.
CALIBRATION_FOLDS = 5
TRAINING_ROWS_PER_TASK = 1500
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Training uses at most `max_rows` labelled rows, sampled by id hash. Each n-gram type is hashed
    into its own range of `buckets` features.
    """

    max_rows: int = 10_000
    buckets: int = 1 << 14
    regularisation: float = 1e-5
    iterations: int = 25


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier whose margin (features dot `weights`) is calibrated by Platt scaling."""

    buckets: int
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: Words) -> np.ndarray:
        indices, values, bounds = _extract_features(words, self.buckets)
        return segment_sums(self.weights[indices] * values, bounds)

    def probabilities(self, words: Words) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(words) + self.offset)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit and calibrate a logistic regression on the documents labelled in `labels.quality`.

    Only texts that pass the base rules are used, since the rest are rejected regardless of score.
    Null and conflicting labels are ignored. If the training set lacks either class, the model
    predicts the smoothed positive rate for every text, which is 0.5 if there are no examples.
    """
    labelled_df = _with_quality_metrics(
        sample_labelled_docs(docs, labels, "quality", settings.max_rows), None
    )
    sample_df = materialize_to_parquet(
        labelled_df.where("NOT base_failed").select("doc_id", "text", "label")
    )
    is_holdout = pmod(F.hash("doc_id"), CALIBRATION_FOLDS) == 0
    label_counts = {
        (holdout, label): n
        for holdout, label, n in sample_df.groupBy(is_holdout, "label")
        .count()
        .collect()
    }
    n_features = settings.buckets * (len(WORD_NGRAM_SIZES) + 1)
    if (False, 0) not in label_counts or (False, 1) not in label_counts:
        n_neg, n_pos = (
            sum(n for (_, label), n in label_counts.items() if label == target)
            for target in (0, 1)
        )
        return QualityModel(
            settings.buckets,
            np.zeros(n_features),
            offset=np.log((n_pos + 1) / (n_neg + 1)),
        )

    def vectorize(batch: pa.RecordBatch) -> Columns:
        indices, values, bounds = _extract_features(
            Texts.of(batch["text"]).split(), settings.buckets
        )
        vector_fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), n_features, np.int32),
            "indices": to_list_array(indices, bounds),
            "values": to_list_array(values, bounds),
        }
        return {
            "label": batch["label"],
            "features": pa.record_batch(vector_fields).to_struct_array(),
        }

    n_partitions = (
        label_counts[False, 0] + label_counts[False, 1]
    ) // TRAINING_ROWS_PER_TASK + 1
    schema = StructType().add("label", IntegerType()).add("features", VectorUDT())
    train_df = map_blocks(
        sample_df.where(~is_holdout).repartition(n_partitions),
        vectorize,
        schema,
        BLOCK_BYTES,
    )
    lr_model = LogisticRegression(
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        standardization=False,
    ).fit(train_df)
    model = QualityModel(
        settings.buckets, lr_model.coefficients.toArray(), offset=lr_model.intercept
    )
    if (True, 0) not in label_counts or (True, 1) not in label_counts:
        return model

    def compute_margins(batch: pa.RecordBatch) -> Columns:
        return {
            "label": batch["label"],
            "margin": model.margins(Texts.of(batch["text"]).split()),
        }

    scored_df = map_blocks(
        sample_df.where(is_holdout),
        compute_margins,
        "label int, margin double",
        BLOCK_BYTES,
    )
    holdout_table = scored_df.toArrow().sort_by("margin")
    slope, offset = fit_platt_scaling(
        holdout_table["margin"].to_numpy(), holdout_table["label"].to_numpy()
    )
    return QualityModel(settings.buckets, model.weights, slope, offset)


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add per-document counts, `base_failed`, `quality_score` and the `kept` flag.

    Words are split on ASCII whitespace. The counts cover the full text: `n_words`, `word_chars`
    (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words in five-word windows that occur more than once in the text).
    A text fails the base rules if it has under 10 words or over 20% repeated words. It is kept if
    it passes them and scores at least `min_score`. A null text is treated as empty, so it has zero
    counts and fails.
    """
    is_kept = ~col("base_failed") & (col("quality_score") >= min_score)
    return _with_quality_metrics(docs, model).withColumn("kept", is_kept)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to the labels using Platt's soft targets and return its slope and offset."""
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
    for _ in range(50):
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min(
            (params - step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=log_loss,
        )
    return float(params[0]), float(params[1])


def _with_quality_metrics(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add the counts, `base_failed` and `quality_score`, splitting each text into words once."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        words = texts.split()
        scores = (
            broadcast_model.value.probabilities(words)
            if broadcast_model.value
            else pa.nulls(len(texts))
        )
        return {**_compute_counts(texts, words), "quality_score": scores}

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "quality_score double"
    )
    metrics_udf = make_block_udf(
        docs.sparkSession, compute_metrics, schema, BLOCK_BYTES
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return with_result_columns(docs, metrics_udf("text")).withColumn(
        "base_failed", base_failed
    )


def _extract_features(
    words: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square-rooted n-gram counts in CSR format, L2-normalised per n-gram type."""

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )

    ngrams, ngram_bounds = hash_char_ngrams(words.vocabulary, CHARACTER_NGRAM_SIZES)
    counts_by_type = [
        count_features_per_text(words, hash_to_bucket(mix64(ngrams)), ngram_bounds)
    ]
    for size in WORD_NGRAM_SIZES:
        hashes, hash_bounds = words.windows(size)
        counts_by_type.append(
            count_values_per_segment(hash_to_bucket(hashes), hash_bounds)
        )

    row_bounds = sum(bounds for _, _, bounds in counts_by_type)
    indices = np.empty(row_bounds[-1], np.int32)
    values = np.empty(row_bounds[-1])
    write_offsets = row_bounds[:-1].copy()
    for type_idx, (bucket_ids, counts, bounds) in enumerate(counts_by_type):
        sizes = np.diff(bounds)
        positions = concat_ranges(write_offsets, sizes)
        indices[positions] = bucket_ids + type_idx * n_buckets
        values[positions] = np.sqrt(
            counts / np.repeat(segment_sums(counts, bounds), sizes)
        )
        write_offsets += sizes
    return indices, values, row_bounds


def _compute_counts(texts: Texts, words: Words) -> Columns:
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            ~texts.among(WHITESPACE + _CONTINUATION_BYTES), texts.bounds
        ),
        "n_symbols": segment_sums(texts.among(SYMBOLS), texts.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = texts.split(b"\n")
    distinct_lines = Texts.of(lines.vocabulary)
    has_word = (
        segment_sums(~distinct_lines.among(WHITESPACE), distinct_lines.bounds) > 0
    )
    line_codes, counts, bounds = count_values_per_segment(lines.codes, lines.bounds)
    return segment_sums((counts - 1) * has_word[line_codes], bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, bounds = words.windows(REPEAT_WINDOW)
    text_idx = bounds_to_segment_ids(bounds)
    repeated_idx = np.flatnonzero(
        pd.Series(hashes + text_idx.view(np.uint64)).duplicated(keep=False)
    )
    starts = repeated_idx + (words.bounds - bounds)[text_idx[repeated_idx]]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_covered, words.bounds)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
