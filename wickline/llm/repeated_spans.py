"""Removal of long repeated byte strings, using suffix arrays built over shards of the corpus.

Building one suffix array for the whole corpus would shuffle many times the corpus size. Instead,
every window of `min_length` bytes is partitioned by its anchor (minimizer), the q-gram inside it
with the smallest hash. Identical windows have identical anchors, so each anchor's suffixes can be
sorted independently, and an anchor that occurs only once needs no sorting. Adjacent windows usually
share an anchor, so they are shuffled together as one snippet, and duplicate snippets are shuffled
once, with an occurrence count.

A skewed anchor with too many distinct snippets, such as one inside a common passage, is handled
recursively as a smaller instance of the same problem. Its snippets are repartitioned by longer
anchors, and finally by whole windows, where each anchor has exactly one distinct snippet.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    first,
    inline,
    length,
    lit,
    struct,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from wickline.llm.rows import let, row_key, join_group_aggregates, with_lookup
from wickline.llm.suffix_sort import build_bucket_pointers
from wickline.llm.tasks import Columns, map_blocks, map_groups
from wickline.llm.texts import Texts, run_start_mask, mix64
from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import top_n_per_group
from wickline.workspace import materialize_to_parquet

# Anchor lengths as fractions of the window. Longer anchors repeat less but produce more snippets.
ANCHOR_FRACTIONS = (0.16, 0.92, 1.0)
# Small enough for each step's arrays to fit in the CPU cache.
SHARD_BYTES = 1 << 16


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, max_snippets: int = 512
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    Adds `spans`, the maximal removed byte ranges as (start, stop), and `kept_bytes`, the remaining
    UTF-8 bytes, which may contain truncated characters. All occurrences are removed, including the
    first. Occurrences may overlap and may be in the same document, but never cross documents.

    Null text is treated as empty and has no spans. Each row is a separate document, so duplicate
    rows count as repeated text. `max_snippets` limits the number of snippets sorted per anchor and
    does not affect the result. Anchors and distinct snippets are identified by two 64-bit hashes.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts_df = docs.select(
        row_key().alias("key"),
        col("text").cast("binary").alias("text"),
        lit(1).alias("copies"),
    )
    anchor_lengths = sorted(
        {max(1, int(fraction * min_length)) for fraction in ANCHOR_FRACTIONS}
    )
    spans_df = _find_repeated_spans(texts_df, min_length, anchor_lengths, max_snippets)

    def add_output_columns(df: DataFrame, entry: Column) -> DataFrame:
        doc_spans = coalesce(
            entry["spans"], array().cast(spans_df.schema["spans"].dataType)
        )
        text = coalesce(col("text"), lit("")).cast("binary")
        kept_bytes = let(text, partial(_remove_spans, spans=doc_spans))
        return df.withColumns({"spans": doc_spans, "kept_bytes": kept_bytes})

    return with_lookup(docs, row_key(), spans_df, add_output_columns)


def _find_repeated_spans(
    texts_df: DataFrame, window: int, anchor_lengths: Sequence[int], max_snippets: int
) -> DataFrame:
    """Return merged spans of repeated windows in `texts_df` (key, text, copies) as (key, spans)."""
    key_type = texts_df.schema["key"].dataType.simpleString()
    locations_df = materialize_to_parquet(
        map_blocks(
            texts_df,
            partial(_locate_snippets, window=window, q=anchor_lengths[0]),
            f"key {key_type}, copies long, start int, size int, anchor long, digest long",
        )
    )
    snippets_df = materialize_to_parquet(
        _find_shared_snippets(texts_df, locations_df, max_snippets)
    )
    repeats_df = map_groups(
        snippets_df.filter("NOT crowded").drop("crowded"),
        "anchor",
        partial(_find_repeats_in_shard, window=window),
        "anchor long, digest long, first int, last int",
        SHARD_BYTES,
    )
    skewed_df = snippets_df.filter("crowded")
    if not skewed_df.isEmpty():
        rekeyed_df = skewed_df.select(
            struct("anchor", "digest").alias("key"), "text", "copies"
        )
        skewed_spans_df = _find_repeated_spans(
            rekeyed_df, window, anchor_lengths[1:], max_snippets
        )
        repeats_df = repeats_df.union(skewed_spans_df.select("key.*", inline("spans")))
    span = expr("struct(start + first AS start, start + last AS stop)")
    spans_df = locations_df.join(
        never_broadcast(repeats_df), ["anchor", "digest"]
    ).select("key", span.alias("span"))
    return materialize_to_parquet(_merge_spans(spans_df))


def _locate_snippets(batch: pa.RecordBatch, window: int, q: int) -> Columns:
    """Return the location and hashes of each snippet, a run of windows that share an anchor."""
    texts = Texts.of(batch["text"])
    change_points, anchor_offsets = _find_anchor_changes(texts.raw, window, q)
    ends = texts.bounds[1:]
    splits = np.sort(
        np.concatenate([change_points, texts.bounds, np.maximum(ends - window + 1, 0)])
    )
    splits = splits[run_start_mask(splits)]
    row_idx = np.searchsorted(texts.bounds, splits[:-1], "right") - 1
    valid = splits[:-1] + window <= ends[row_idx]
    row_idx = row_idx[valid]
    starts = splits[:-1][valid]
    sizes = np.diff(splits)[valid] + window - 1
    anchor_starts = anchor_offsets[np.searchsorted(change_points, starts, "right") - 1]
    return {
        "key": batch["key"].take(row_idx),
        "copies": batch["copies"].take(row_idx),
        "start": starts - texts.bounds[row_idx],
        "size": sizes,
        "anchor": _hash_slices(texts.raw, anchor_starts, anchor_starts + q),
        "digest": _hash_slices(texts.raw, starts, starts + sizes),
    }


def _find_anchor_changes(
    data: bytes, window: int, q: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, and the offsets of the new anchors."""
    anchors = np.empty(max(len(data) - window + 1, 0), np.int32)
    for start in range(0, len(anchors), SHARD_BYTES):
        chunk = data[start : start + SHARD_BYTES + window - 1]
        ranks = _q_gram_ranks(chunk, q) << np.uint64(32)
        ranks |= np.arange(start, start + len(ranks), dtype=np.uint64)
        anchors[start : start + SHARD_BYTES] = _sliding_min(
            ranks, window - q + 1
        ).astype(np.int32)
    change_points = np.flatnonzero(run_start_mask(anchors))
    return change_points, anchors[change_points]


def _q_gram_ranks(data: bytes, q: int) -> np.ndarray:
    """Return a pseudorandom rank for each q-gram.

    Any deterministic function of the q-gram is valid, so at most its first eight bytes are hashed.
    """
    prefixes = np.ndarray(len(data) - q + 1, "<u8", data + bytes(8), strides=1)
    return mix64(prefixes << np.uint64(8 * max(8 - q, 0)))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = (data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts)).view(
        np.int64
    )


def _find_shared_snippets(
    texts_df: DataFrame, locations_df: DataFrame, max_snippets: int
) -> DataFrame:
    """Return the bytes and occurrence count of each distinct snippet whose anchor is repeated."""
    snippets_df = locations_df.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        # Aggregate each field separately; a struct-valued aggregate would force a sort.
        struct(
            *(first(f"key.{name}").alias(name) for name in _key_fields(locations_df))
        ).alias("key"),
        first("start").alias("start"),
        first("size").alias("size"),
    )
    shared_anchors_df = (
        snippets_df.groupBy("anchor")
        .agg(
            F.sum("copies").alias("total"), (count("*") > max_snippets).alias("crowded")
        )
        .filter("total > 1")
    )
    request = struct("anchor", "digest", "copies", "crowded", "start", "size")
    requests_df = (
        join_group_aggregates(snippets_df, shared_anchors_df, "anchor")
        .groupBy("key")
        .agg(collect_list(request).alias("requests"))
    )
    # Duplicate rows share a key, so deduplicate before the join to extract each snippet only once.
    deduped_df = top_n_per_group(texts_df, ["key"], ["copies"], 1, "copy").select(
        "key", "text"
    )
    return map_blocks(
        deduped_df.join(never_broadcast(requests_df), "key").drop("key"),
        _extract_snippets,
        "anchor long, digest long, copies long, crowded boolean, text binary",
    )


def _key_fields(df: DataFrame) -> list[str]:
    return df.schema["key"].dataType.names


def _extract_snippets(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    requests = batch["requests"]
    fields = pa.RecordBatch.from_struct_array(requests.flatten())
    starts = (
        np.repeat(texts.bounds[:-1], requests.value_lengths())
        + fields["start"].to_numpy()
    )
    stops = starts + fields["size"].to_numpy()
    snippets = [
        texts.raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return {**dict(zip(fields.schema.names, fields.columns)), "text": snippets}


def _find_repeats_in_shard(batch: pa.RecordBatch, window: int) -> Columns:
    """Sort a shard's suffixes and return the byte ranges of repeated windows in each snippet.

    A window is repeated if its bucket has at least two occurrences, weighted by `copies`.
    """
    texts = Texts.of(batch["text"])
    positions, buckets = build_bucket_pointers(texts, window)
    row_idx = np.repeat(np.arange(len(texts)), np.diff(texts.bounds) - window + 1)
    is_repeated = np.bincount(buckets, batch["copies"].to_numpy()[row_idx])[buckets] > 1
    positions = positions[is_repeated]
    row_idx = row_idx[is_repeated]
    is_run_start = run_start_mask(
        positions - np.arange(len(positions))
    ) | run_start_mask(row_idx)
    row_idx = row_idx[is_run_start]
    return {
        "anchor": batch["anchor"].take(row_idx),
        "digest": batch["digest"].take(row_idx),
        "first": positions[is_run_start] - texts.bounds[row_idx],
        "last": positions[np.roll(is_run_start, -1)] + window - texts.bounds[row_idx],
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Collect the spans for each key and merge those that overlap or are adjacent.

    The number of spans per key is bounded by the length of its text. With starts and stops sorted
    independently, a gap occurs exactly where a start exceeds the previous stop.
    """
    grouped_df = spans.groupBy("key").agg(collect_set("span").alias("spans"))
    endpoints_df = grouped_df.selectExpr(
        "key", "arrays_zip(sort_array(spans.start), sort_array(spans.stop)) AS ends"
    )
    return endpoints_df.selectExpr(
        "key",
        """zip_with(
            filter(ends, (e, i) -> i = 0 OR e.`0` > ends[i - 1].`1`),
            filter(ends, (e, i) -> i = size(ends) - 1 OR ends[i + 1].`0` > e.`1`),
            (opening, closing) -> struct(opening.`0` AS start, closing.`1` AS stop)
        ) AS spans""",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` outside `spans`, which must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(text)))
    segments = zip_with(
        starts, stops, lambda lo, hi: text.substr(lo + 1, hi - lo).cast("string")
    )
    return concat_ws("", segments).cast("binary")
