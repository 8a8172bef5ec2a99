"""Corpus operators exposed as `(spark, folder)` queries, using their production settings.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each as `<table>.parquet`. Every query returns one
row per row of its input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from wickline.llm.decontamination import find_contamination
from wickline.llm.html_extraction import extract_main_text
from wickline.llm.language_id import identify_language, train_language_model
from wickline.llm.line_dedup import remove_repeated_lines
from wickline.llm.near_dedup import near_duplicate_groups
from wickline.llm.piece_model import PieceModel
from wickline.llm.quality import assess_quality, train_quality_model
from wickline.llm.repeated_spans import remove_repeated_spans
from wickline.llm.sentence_pieces import encode_pieces
from wickline.llm.token_files import read_token_files, write_token_files
from wickline.llm.tokenizer_files import read_tokenizer, resolve_tokenizer_path
from wickline.llm.toxicity import score_toxicity, train_toxicity_model
from wickline.workspace import create_scratch_folder

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_piece_model(spark: SparkSession) -> PieceModel:
    return PieceModel.of(read_tokenizer(spark, resolve_tokenizer_path(PIECE_TOKENIZER)))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarise the result for each document."""
    cleaned_df = remove_repeated_spans(read_table(spark, folder, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third (`held_out`) from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(1, 3))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    cleaned_df = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth (`held_out`) from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a scratch folder as packed token ids, then read back a summary."""
    output_dir = create_scratch_folder(spark)
    docs = read_table(spark, folder, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), EOS_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_with_round_trip(
        read_table(spark, folder, "documents"), load_piece_model(spark)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and quality classifier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def encode_with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode documents as (doc_id, ids, n_tokens, round_trip), treating null text as empty."""
    encoded_df = encode_pieces(docs.select("doc_id", "text"), model)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "ids", n_tokens, "round_trip")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of the id string, modulo `n_folds`, is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
