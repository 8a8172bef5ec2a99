"""Storage of a corpus as one stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split into shards, one file each, and each shard into segments of whole documents. A
segment is one record holding its packed blocks (see `packed_blocks`), their start offsets, and its
document ids and lengths. Records are stored as uncompressed Parquet under `segments`, so Spark can
commit them to any file system and failed tasks leave no partial output. The `shards` table, which
is written last, holds each shard's start offset in the stream.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from wickline.llm.byte_pairs import CachedEncoder, process_encoder
from wickline.llm.packed_blocks import BLOCK_VALUES, pack_blocks, unpack_blocks
from wickline.llm.tasks import Columns, blocks, map_batches
from wickline.llm.texts import Texts, sizes_to_bounds, flatten_list_array, to_list_array
from wickline.llm.tokenizer_files import read_tokenizer

SEGMENT_TEXT_BYTES = 1 << 22
SEGMENT_SCHEMA = (
    "shard int, offset long, size long, doc_ids array<long>, doc_sizes array<long>, "
    "block_starts array<long>, blocks binary"
)
SHARD_SCHEMA = "shard int, shard_start long"
# Segments are megabytes each, and both writer and reader hold a whole row group in memory.
_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append `end_id`, and write the ids in `doc_id` order to `output_dir`.

    `output_dir` must be new, and `tokenizer_path` points to a `tokenizers` JSON file. A null or
    empty text is encoded as just `end_id`. Null `doc_id`s sort first, ties are broken by text hash,
    and duplicate rows are kept. Empty input produces an empty stream.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_tokenizer(spark, tokenizer_path).decode()
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = process_encoder(broadcast_tokenizer.value)
        offset = 0
        for batch in batches:
            for row_slice in blocks(batch["text"], SEGMENT_TEXT_BYTES):
                segment = _encode_segment(batch[row_slice], encoder, end_id, percentile)
                yield {**segment, "offset": [offset]}
                offset += segment["size"][0]

    keyed_docs = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = map_batches(
        sorted_docs.withColumn("shard", spark_partition_id()),
        encode_partition,
        SEGMENT_SCHEMA,
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(f"{output_dir}/segments")

    # Safe to collect: one row per shuffle partition.
    shard_sizes = sorted(
        _read_segments(spark, output_dir).groupBy("shard").agg(F.sum("size")).collect()
    )
    shard_starts = accumulate((size for _, size in shard_sizes), initial=0)
    shards = [
        {"shard": shard, "shard_start": start}
        for (shard, _), start in zip(shard_sizes, shard_starts)
    ]
    arrow_schema = pa.schema([("shard", pa.int32()), ("shard_start", pa.int64())])
    spark.createDataFrame(pa.Table.from_pylist(shards, arrow_schema)).coalesce(
        1
    ).write.parquet(f"{output_dir}/shards")


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode each document into a row (doc_id, start, n_tokens, ids_crc32), plus ids if `with_ids`.

    `start` is the document's offset in the stream. The checksum is computed over the ids as
    little-endian unsigned 32-bit integers.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for segment in batch.to_struct_array():
                ids = unpack_blocks(
                    segment["blocks"].as_buffer(),
                    segment["block_starts"].values.to_numpy(),
                )
                bounds = sizes_to_bounds(segment["doc_sizes"].values.to_numpy())
                ids = ids[: bounds[-1]].astype("<u4", copy=False)
                yield {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": [
                        zlib.crc32(ids[start:stop])
                        for start, stop in pairwise(bounds.tolist())
                    ],
                    "ids": to_list_array(ids, bounds),
                }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        _read_segments_with_offsets(spark, input_dir),
        decode_documents,
        schema + ", ids array<long>" * with_ids,
    )


def read_token_range(
    spark: SparkSession, input_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range `[start, stop)` as rows (start, ids), decoding only required blocks."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for segment in batch.to_struct_array():
                segment_start = segment["start"].as_py()
                local_start = max(start - segment_start, 0)
                local_stop = min(stop - segment_start, segment["size"].as_py())
                block_starts = segment["block_starts"].values.to_numpy()
                block_bounds = block_starts[
                    local_start // BLOCK_VALUES : (local_stop - 1) // BLOCK_VALUES + 2
                ]
                ids = unpack_blocks(segment["blocks"].as_buffer(), block_bounds)[
                    local_start % BLOCK_VALUES :
                ]
                yield {
                    "start": [segment_start + local_start],
                    "ids": [ids[: local_stop - local_start].astype(np.int64)],
                }

    overlaps_range = greatest("start", lit(start)) < least(
        expr("start + size"), lit(stop)
    )
    shards = _read_shards(spark, input_dir).collect()
    first_shard = max(
        (row.shard for row in shards if row.shard_start <= start), default=0
    )
    last_shard = max(
        (row.shard for row in shards if row.shard_start < stop), default=-1
    )
    overlapping_segments = _read_segments_with_offsets(spark, input_dir).filter(
        col("shard").between(first_shard, last_shard) & overlaps_range
    )
    return map_batches(
        overlapping_segments, decode_range, "start long, ids array<long>"
    )


def _encode_segment(
    batch: pa.RecordBatch, encoder: CachedEncoder, end_id: int, percentile: float
) -> Columns:
    ids, bounds = flatten_list_array(encoder.encode(Texts.of(batch["text"])))
    stream = np.insert(ids, bounds[1:], end_id)
    packed, block_starts = pack_blocks(stream, percentile)
    return {
        "shard": batch["shard"][:1],
        "size": [len(stream)],
        "doc_ids": to_list_array(batch["doc_id"], np.array([0, len(batch)])),
        "doc_sizes": [np.diff(bounds) + 1],
        "block_starts": [block_starts],
        "blocks": [packed],
    }


def _read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{input_dir}/segments")


def _read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{input_dir}/shards")


def _read_segments_with_offsets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the segments and add their `start` offset in the stream.

    The shard table has one row per output file, so it is small enough to broadcast.
    """
    segments = _read_segments(spark, input_dir).join(
        broadcast(_read_shards(spark, input_dir)), "shard"
    )
    return segments.withColumn("start", col("shard_start") + col("offset"))
