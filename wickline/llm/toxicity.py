"""Toxicity scoring with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams, so a misspelt insult shares most
of its embeddings with the spelling seen in training. Uninformative subwords share one
out-of-vocabulary (OOV) embedding; with one each, the model would overfit to rare training words.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from wickline.llm.rows import sample_labelled_docs, with_result_columns
from wickline.llm.subwords import hash_char_ngrams, count_features_per_text
from wickline.llm.tasks import Columns, map_blocks, make_block_udf
from wickline.llm.texts import (
    Texts,
    Words,
    flatten_list_array,
    to_list_array,
    bounds_to_segment_ids,
    segment_sums,
)
from wickline.workspace import materialize_to_parquet

NGRAM_SIZES = (3, 4, 5, 6)
BLOCK_BYTES = 1 << 20
# The row of the embedding table that all uninformative subwords share.
OOV_INDEX = 0
# A subword's toxic-to-clean document rate ratio must exceed this. In a large sample, even common
# subwords differ significantly between the classes, if only because the texts differ in length.
MIN_RATE_RATIO = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the toxicity model.

    Training uses at most `rows_per_class` rows per label, sampled by id hash. Subwords are ranked
    by their association with toxic texts. The top `min_subwords` always get their own embedding,
    as do further ones, up to `max_subwords` in total, whose G statistic is at least `min_evidence`.
    """

    rows_per_class: int = 8000
    min_subwords: int = 320
    max_subwords: int = 4096
    min_evidence: float = 20.0
    max_dilution: float = 4.0
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Row i + 1 of `embeddings` corresponds to `subwords[i]`; `output` and `bias` produce two logits.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        indices, weights, bounds = _build_embedding_bags(texts, self.subwords)
        mean_embeddings = segment_sums(
            self.embeddings[indices] * weights[:, None], bounds
        )
        return _softmax(mean_embeddings @ self.output + self.bias)[:, 1]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Jointly train the embeddings and classifier on the documents in `labels` (doc_id, toxic).

    Null and conflicting labels are ignored. If only one class is present, the model always predicts
    that class. With no labelled documents, all scores are below 0.5.
    """
    sample = materialize_to_parquet(
        sample_labelled_docs(
            docs, labels, "toxic", settings.rows_per_class, per_label=True
        )
    )
    subwords = _select_informative_subwords(sample, settings)

    def featurize(batch: pa.RecordBatch) -> Columns:
        indices, weights, bounds = _build_embedding_bags(
            Texts.of(batch["text"]), subwords
        )
        bag_columns = {
            "rows": to_list_array(indices, bounds),
            "shares": to_list_array(weights, bounds),
        }
        return {"doc_id": batch["doc_id"], "label": batch["label"], **bag_columns}

    schema = "doc_id long, label int, rows array<int>, shares array<double>"
    examples = (
        map_blocks(sample, featurize, schema, BLOCK_BYTES).toArrow().sort_by("doc_id")
    )
    return _fit_model(subwords, examples, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted`, 1 or 0.

    Texts that are null or have no words score the same as texts with no informative subwords.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_block_udf(
        docs.sparkSession,
        lambda text: {"score": broadcast_model.value.scores(Texts.of(text))},
        "score double",
        BLOCK_BYTES,
    )

    def to_prediction_columns(result: Column) -> dict[str, Column]:
        return {
            "score": result["score"],
            "predicted": (result["score"] >= threshold).cast("int"),
        }

    return with_result_columns(docs, score_udf("text"), to_prediction_columns)


def _hash_subwords(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    words = texts.split(lower=True)
    hashes, bounds = hash_char_ngrams(words.vocabulary, NGRAM_SIZES, lower=True)
    return words, hashes.view(np.int64), bounds


def _build_embedding_bags(
    texts: Texts, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's embedding indices, their relative frequencies, and per-text bounds."""
    words, hashes, hash_bounds = _hash_subwords(texts)
    indices = pd.Index(subwords).get_indexer(hashes) + 1
    in_vocab = np.flatnonzero(indices != OOV_INDEX)
    indices, counts, bounds = count_features_per_text(
        words, indices[in_vocab], np.searchsorted(in_vocab, hash_bounds)
    )
    subword_totals = segment_sums(np.diff(hash_bounds)[words.codes], words.bounds)
    weights = counts / subword_totals[bounds_to_segment_ids(bounds)]
    return (
        np.insert(indices, bounds[:-1], OOV_INDEX),
        np.insert(weights, bounds[:-1], 1 - segment_sums(weights, bounds)),
        bounds + np.arange(len(bounds)),
    )


def _count_subword_doc_freqs(batch: pa.RecordBatch) -> Columns:
    """Count each subword's document frequency in the toxic and clean texts of a block."""
    words, hashes, hash_bounds = _hash_subwords(Texts.of(batch["text"]))
    codes, distinct_hashes = pd.factorize(hashes)
    doc_codes, _, bounds = count_features_per_text(words, codes, hash_bounds)
    toxic_freqs = np.bincount(
        doc_codes, batch["label"].to_numpy()[bounds_to_segment_ids(bounds)]
    ).astype(np.int64)
    return {
        "subword": distinct_hashes,
        "toxic": toxic_freqs,
        "clean": np.bincount(doc_codes) - toxic_freqs,
    }


def _select_informative_subwords(
    sample: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    block_freqs = map_blocks(
        sample,
        _count_subword_doc_freqs,
        "subword long, toxic long, clean long",
        BLOCK_BYTES,
    )
    doc_freqs = block_freqs.groupBy("subword").agg(
        F.sum("toxic").alias("t"), F.sum("clean").alias("c")
    )
    toxic_freq = col("t")
    clean_freq = col("c")
    num_docs = class_sizes[0] + class_sizes[1]

    def g_test_term(observed: Column, row_total: Column, class_size: int) -> Column:
        expected = row_total * (class_size / num_docs)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    num_absent = num_docs - toxic_freq - clean_freq
    g_statistic = (
        g_test_term(toxic_freq, toxic_freq + clean_freq, class_sizes[1])
        + g_test_term(clean_freq, toxic_freq + clean_freq, class_sizes[0])
        + g_test_term(class_sizes[1] - toxic_freq, num_absent, class_sizes[1])
        + g_test_term(class_sizes[0] - clean_freq, num_absent, class_sizes[0])
    )
    exceeds_rate_ratio = (
        toxic_freq * class_sizes[0] > MIN_RATE_RATIO * clean_freq * class_sizes[1]
    )
    candidates = doc_freqs.where(exceeds_rate_ratio).withColumn("evidence", g_statistic)
    top_rows = (
        candidates.orderBy(desc("evidence"), "subword")
        .limit(settings.max_subwords)
        .collect()
    )
    num_significant = sum(row.evidence >= settings.min_evidence for row in top_rows)
    return np.array(
        [
            row.subword
            for row in top_rows[: max(num_significant, settings.min_subwords)]
        ],
        np.int64,
    )


def _fit_model(
    subwords: np.ndarray, examples: pa.Table, settings: ToxicitySettings
) -> ToxicityModel:
    """Minimise the cross-entropy loss with full-batch Adam.

    A toxic text stays toxic when harmless words are added, so each step augments the toxic examples
    by shifting a random fraction of their weight to the OOV embedding. This makes the model
    sensitive to a few insults, or to fragments of them.
    """
    indices, bounds = flatten_list_array(examples["rows"].combine_chunks())
    base_weights, _ = flatten_list_array(examples["shares"].combine_chunks())
    example_ids = bounds_to_segment_ids(bounds)
    targets = np.eye(2)[examples["label"].to_numpy()]
    rng = np.random.default_rng(settings.seed)
    embeddings = rng.normal(0, 0.01, (len(subwords) + 1, settings.dimensions))
    output = rng.normal(0, 1, (settings.dimensions, 2))
    bias = np.log(targets.sum(axis=0) + [2, 1])
    parameters = embeddings, output, bias
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, settings.steps + 1):
        weight_scale = (
            settings.max_dilution ** -(rng.random(len(targets)) * targets[:, 1])
        )[example_ids]
        weights = base_weights * weight_scale + (1 - weight_scale) * (
            indices == OOV_INDEX
        )
        # Mean pooling is linear, so embeddings can be projected before pooling and errors summed
        # before backpropagation. The two softmax error columns sum to zero, so only one is needed.
        margins = (embeddings @ output) @ [-1, 1]
        logits = (
            segment_sums(margins[indices] * weights, bounds)[:, None] * [0, 1] + bias
        )
        errors = (_softmax(logits) - targets) / max(len(targets), 1)
        subword_errors = np.bincount(
            indices, errors[:, 1][example_ids] * weights, len(embeddings)
        )[:, None] * [-1, 1]
        gradients = (
            subword_errors @ output.T,
            embeddings.T @ subword_errors,
            errors.sum(axis=0),
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
            param -= learning_rate * first_moment / (1 - 0.9**step) / gradient_rms
    return ToxicityModel(subwords, embeddings, output, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
