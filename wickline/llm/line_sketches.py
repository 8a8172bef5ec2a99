"""Locality-sensitive bucket keys that match similar lines regardless of how many words differ.

A line's sketch holds its smallest character n-gram hashes in sorted order (a bottom-k sketch), and
each run of consecutive hashes forms a bucket key. Two lines with n-gram Jaccard similarity J share
a run of length r with probability about J ** r. The collision probability therefore depends on the
fraction of the line that was edited, and does not rely on word boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    encode,
    expr,
    length,
    lit,
    sequence,
    sort_array,
    transform,
)

from wickline.llm.rows import let

SKETCH_GRAMS = 96
# (characters per n-gram, n-grams per run). Together they are large enough to avoid chance matches.
COARSE_SKETCH_PARAMS = 8, 3
FINE_SKETCH_PARAMS = 5, 4
# Lines up to this length have few coarse n-grams, so they also get a fine sketch.
FINE_LENGTH = 160
# After sorting, the low hash bits suffice as n-gram ids, since each key combines three or four.
_GRAM_ID_BITS = 16
_GRAM_IDS_PER_LONG = 4


def compute_line_sketches(lines: DataFrame) -> DataFrame:
    """Return one row (line, run, grams, names) per sketch of the input `lines` (line, text).

    `run` is the run length, `grams` is the number of n-grams in the sketch, and `names` holds their
    ids, in order, bit-packed into longs.
    """
    packed_long_sql = " | ".join(
        f"shiftleft(nvl(get(hashes, at + {slot}), 0) & {(1 << _GRAM_ID_BITS) - 1}L, "
        f"{slot * _GRAM_ID_BITS})"
        for slot in range(_GRAM_IDS_PER_LONG)
    )
    gram_ids_sql = f"transform(sequence(0, size(hashes) - 1, {_GRAM_IDS_PER_LONG}), at -> {packed_long_sql})"

    def build_sketches(df: DataFrame, gram_size: int, run_length: int) -> DataFrame:
        def hash_grams(utf16_bytes: Column) -> Column:
            starts = sequence(lit(1), length(utf16_bytes) - (2 * gram_size - 1), lit(2))
            return transform(
                starts,
                lambda start: F.hash(utf16_bytes.substr(start, lit(2 * gram_size))),
            )

        # Pad so that every character appears in equally many n-grams. UTF-16 slices need no scan.
        padding = lit("\n" * (gram_size - 1))
        gram_hashes = let(
            encode(concat(padding, "text", padding), "UTF-16BE"), hash_grams
        )
        bottom_k = F.slice(sort_array(array_distinct(gram_hashes)), 1, SKETCH_GRAMS)
        return df.select("line", bottom_k.alias("hashes")).selectExpr(
            "line",
            f"{run_length} AS run",
            "size(hashes) AS grams",
            f"{gram_ids_sql} AS names",
        )

    short_lines = lines.filter(length("text") <= FINE_LENGTH)
    return build_sketches(lines, *COARSE_SKETCH_PARAMS).union(
        build_sketches(short_lines, *FINE_SKETCH_PARAMS)
    )


def sketch_entries(sketches: DataFrame) -> DataFrame:
    """Return (line, bucket) for each run of n-grams in the output of `compute_line_sketches`."""
    long_index = f"int(at div {_GRAM_IDS_PER_LONG})"
    bit_offset = f"at % {_GRAM_IDS_PER_LONG} * {_GRAM_ID_BITS}"
    # Shift in two steps, because shifting a long by 64 is a no-op.
    next_long_bits = f"shiftleft(shiftleft(nvl(get(names, {long_index} + 1), 0L), 1), 63 - {bit_offset})"
    aligned_ids = (
        f"shiftrightunsigned(names[{long_index}], {bit_offset}) | {next_long_bits}"
    )
    bucket_key = f"xxhash64(shiftleft({aligned_ids}, 64 - run * {_GRAM_ID_BITS}))"
    run_starts = sketches.withColumn("at", expr("explode(sequence(0, grams - run))"))
    return run_starts.selectExpr("line", f"{bucket_key} AS bucket")
