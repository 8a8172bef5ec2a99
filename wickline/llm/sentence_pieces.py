"""SentencePiece encoding, using a relational lattice, and decoding.

Each distinct word in the corpus is segmented once (see `piece_lattice`). Joining every word
occurrence to its ids would shuffle several times the corpus size, so the most frequent words, which
are also the hot keys, are broadcast and only the rare words are joined. Documents enter that join
encoded as word frequency ranks, which are much smaller than their text.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    flatten,
    floor,
    lit,
    log2,
    octet_length,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from wickline.llm.piece_lattice import (
    BY_MERGE_ORDER,
    BY_SCORE,
    SurvivorRule,
    segment_words,
)
from wickline.llm.piece_model import PieceModel
from wickline.llm.rows import (
    ROW_KEY_TYPE,
    row_key,
    unique_column_name,
    with_lookup,
    with_result_columns,
)
from wickline.llm.tasks import Columns, map_blocks, make_block_udf
from wickline.llm.texts import (
    Texts,
    Words,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    bounds_to_segment_ids,
    run_start_mask,
)
from wickline.llm.varints import decode_varints, encode_varints
from wickline.workspace import materialize_to_parquet

# Larger blocks contain more duplicate words, and each distinct word is looked up once per block.
BLOCK_BYTES = 1 << 22
RANK_BLOCK_BYTES = 1 << 19
BLOCK_IDS = 1 << 19
END_OF_WORD = -1
# Sentinel rank for words missing from the frequent-word table, whose ranks start at 1.
RARE_RANK = 0


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    rule: SurvivorRule | None = None,
    broadcast_bytes: int = 24 << 20,
) -> DataFrame:
    """Add `ids`, the token ids the SentencePiece library would give each text, and `round_trip`.

    `round_trip` indicates whether the ids decode to the original text, compared by 128-bit hash.
    Normalisation can make it false. A null text is treated as empty and has no ids. Duplicate rows
    get the same ids.

    `rule` overrides the default for the model type. `broadcast_bytes` limits the size of the
    frequent-word table and does not affect the result.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    texts_df = docs.select(row_key().alias("key"), "text")

    block_counts_df = map_blocks(
        docs.select("text"),
        lambda batch: _count_words(broadcast_model.value, batch),
        "word binary, n long",
        BLOCK_BYTES,
    )
    word_counts_df = block_counts_df.groupBy(
        col("word").cast("string").alias("word")
    ).agg(F.sum("n").alias("n"))
    rule = rule or (BY_MERGE_ORDER if model.is_bpe else BY_SCORE)
    lexicon_df = materialize_to_parquet(
        segment_words(materialize_to_parquet(word_counts_df), model, rule)
    )
    is_frequent = _frequent_word_filter(lexicon_df, broadcast_bytes)
    lookup_cols = col("word").cast("binary").alias("word"), "ids"
    broadcast_words = spark.sparkContext.broadcast(
        _collect_ranked_words(lexicon_df.filter(is_frequent).select(*lookup_cols, "n"))
    )

    rare_words_df = map_blocks(
        texts_df,
        lambda batch: _extract_rare_words(
            broadcast_model.value, broadcast_words.value, batch
        ),
        f"key {ROW_KEY_TYPE}, position int, word binary",
        BLOCK_BYTES,
    )
    occurrence = struct("position", array_append("ids", END_OF_WORD).alias("ids"))
    rare_ids_df = materialize_to_parquet(
        rare_words_df.join(
            lexicon_df.filter(~is_frequent).select(*lookup_cols).hint("shuffle_hash"),
            "word",
        )
        .groupBy("key")
        .agg(flatten(sort_array(collect_set(occurrence))["ids"]).alias("ids"))
    )
    rank_udf = make_block_udf(
        spark,
        lambda text: _rank_words(broadcast_model.value, broadcast_words.value, text),
        "ranks binary, digest binary",
        BLOCK_BYTES,
    )
    expand_udf = make_block_udf(
        spark,
        lambda *columns: _expand_ranks_to_ids(
            broadcast_model.value, broadcast_words.value, *columns
        ),
        "ids array<int>, round_trip boolean",
        RANK_BLOCK_BYTES,
    )
    ranked_col = unique_column_name(docs, "_ranked")

    def add_token_ids(df: DataFrame, entry: Column) -> DataFrame:
        return with_result_columns(
            df, expand_udf(f"{ranked_col}.ranks", f"{ranked_col}.digest", entry["ids"])
        )

    return with_lookup(
        docs.withColumn(ranked_col, rank_udf("text")),
        row_key(),
        rare_ids_df,
        add_token_ids,
    ).drop(ranked_col)


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the `ids` column into `decoded`, stripping the leading space added by encoding.

    Null or empty arrays decode to an empty string. Control ids are skipped, null and out-of-range
    ids are treated as the unknown piece, and invalid UTF-8 is replaced. As in the SentencePiece
    library, U+2581 decodes to a space.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_block_udf(
        df.sparkSession,
        lambda ids: {"decoded": broadcast_model.value.decode(ids)},
        "decoded string",
        BLOCK_IDS,
    )
    return with_result_columns(df, decode_udf("ids"))


def _count_words(model: PieceModel, batch: pa.RecordBatch) -> Columns:
    words = model.words(batch["text"])
    return {"word": words.vocabulary, "n": np.bincount(words.codes)}


def _frequent_word_filter(lexicon_df: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words whose entries fit in `max_bytes`."""
    frequency_bucket = floor(log2("n") * 4)
    entry_bytes = octet_length("word") + 4 * F.size("ids") + 8
    bucket_sizes = sorted(
        lexicon_df.groupBy(frequency_bucket).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= max_bytes
    ]
    return frequency_bucket >= selected_buckets[-1] if selected_buckets else lit(False)


def _collect_ranked_words(frequent_df: DataFrame) -> pa.Table:
    """Collect (word, ids) for words matching `_frequent_word_filter`, most frequent first."""
    return (
        frequent_df.toArrow()
        .sort_by([("n", "descending")])
        .drop_columns("n")
        .combine_chunks()
    )


def _extract_rare_words(
    model: PieceModel, frequent_words: pa.Table, batch: pa.RecordBatch
) -> Columns:
    words = model.words(batch["text"])
    rare_idx = np.flatnonzero((words.rows_in(frequent_words["word"]) < 0)[words.codes])
    text_idx = np.searchsorted(words.bounds, rare_idx, "right") - 1
    return {
        "key": batch["key"].take(text_idx),
        "position": rare_idx - words.bounds[text_idx],
        "word": words.vocabulary.take(words.codes[rare_idx]),
    }


def _rank_words(model: PieceModel, frequent_words: pa.Table, text: pa.Array) -> Columns:
    words = model.words(text)
    data, bounds = flatten_list_array(
        words.spell_out(encode_varints(words.rows_in(frequent_words["word"]) + 1))
    )
    return {
        "ranks": to_binary_array(data.tobytes(), bounds),
        "digest": _hash_texts(text),
    }


def _expand_ranks_to_ids(
    model: PieceModel,
    frequent_words: pa.Table,
    packed_ranks: pa.Array,
    digests: pa.Array,
    rare_ids: pa.Array,
) -> Columns:
    """Expand varint-encoded word ranks into token ids and check the round trip.

    `rare_ids` holds the ids of each text's rare words in order, with `END_OF_WORD` after each word.
    """
    flat_ids, _ = flatten_list_array(rare_ids)
    word_ends = np.flatnonzero(flat_ids == END_OF_WORD)
    rare_entries = to_list_array(
        np.delete(flat_ids, word_ends),
        np.append(0, word_ends - np.arange(len(word_ends))),
    )
    entries = pa.chunked_array(
        [*frequent_words["ids"].cast(rare_entries.type).chunks, rare_entries]
    )
    varints = Texts.of(packed_ranks)
    ranks, bounds = decode_varints(varints.data, varints.bounds)
    entry_idx = ranks - 1
    entry_idx[ranks == RARE_RANK] = len(frequent_words) + np.arange(len(rare_entries))
    words = Words.of(pa.array(entry_idx), bounds)
    ids = words.spell_out(entries.take(words.vocabulary).combine_chunks())
    if model.first_byte_id is None:
        ids = _collapse_unknown_runs(ids, model.unknown_id)
    return {"ids": ids, "round_trip": pc.equal(_hash_texts(model.decode(ids)), digests)}


def _hash_texts(texts: pa.Array) -> pa.Array:
    values = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return pa.array(map(xxh3_128_digest, values), pa.binary())


def _collapse_unknown_runs(id_lists: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse each run of consecutive unknown ids into a single id."""
    ids, bounds = flatten_list_array(id_lists)
    keep_idx = np.flatnonzero(
        (ids != unknown_id)
        | run_start_mask(ids)
        | run_start_mask(bounds_to_segment_ids(bounds))
    )
    return to_list_array(ids[keep_idx], np.searchsorted(keep_idx, bounds))
