"""Exact similarity join for lines that are too short for SimHash or sketches to be reliable.

A line that allows k edits is split into k + 1 segments. In any similar line, some segment i
(zero-based) is unchanged, with at most i edits before it and k - i after it, so only a few
positions need to be probed (Li, Deng, Wang and Feng, 2011). Each edit also removes at most two
character bigrams, so a bigram bitmap prunes most candidates that merely share a segment.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length

from wickline.llm.edit_similarity import max_edits_sql
from wickline.llm.rows import in_slice
from wickline.operators.joins import never_broadcast
from wickline.workspace import materialize_to_parquet, stored_step

SHORT_LINE_LENGTH = 48
# Salt the join key to spread lines that share a segment over this many tasks.
NUM_SALTS = 4
# The exploded probe rows are larger than the text itself, so each pass joins only some lengths.
PASSES = 4
_BIGRAM_BITMAP_LONGS = 4


@stored_step
def short_line_links(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return all similar pairs (a, b) among `lines` (line, text) of up to `SHORT_LINE_LENGTH`."""
    short_lines = materialize_to_parquet(
        _with_bigram_bitmap(lines.filter(length("text") <= SHORT_LINE_LENGTH))
    ).repartition("line")
    pairs_per_pass = (
        materialize_to_parquet(
            _find_similar_pairs(short_lines, min_similarity, pass_index).distinct()
        )
        for pass_index in range(PASSES)
    )
    return reduce(DataFrame.union, pairs_per_pass)


def _with_bigram_bitmap(lines: DataFrame) -> DataFrame:
    """Add a bitmap of hashed character bigrams as the long columns `pairs0`, `pairs1`, etc."""
    bigram_hashes_sql = (
        "transform(sequence(1, length(text)), at -> hash(substring(text, at, 2)))"
    )
    bitmap_exprs = (
        f"aggregate(filter(bits, bit -> pmod(bit >> 6, {_BIGRAM_BITMAP_LONGS}) = {n}), 0L, "
        f"(seen, bit) -> seen | shiftleft(1L, bit & 63)) AS pairs{n}"
        for n in range(_BIGRAM_BITMAP_LONGS)
    )
    return lines.withColumn("bits", expr(bigram_hashes_sql)).selectExpr(
        "line", "text", *bitmap_exprs
    )


def _find_similar_pairs(
    short_lines: DataFrame, min_similarity: float, pass_index: int
) -> DataFrame:
    """Return the similar pairs whose longer line has a length assigned to pass `pass_index`."""

    def alias_columns(alias: str) -> list[str]:
        return [
            f"text AS {alias}",
            *(f"pairs{n} AS {alias}{n}" for n in range(_BIGRAM_BITMAP_LONGS)),
        ]

    def missing_bits_sql(left: str, right: str) -> str:
        return " + ".join(
            f"bit_count({left}{n} & ~{right}{n})" for n in range(_BIGRAM_BITMAP_LONGS)
        )

    def explode_segments(longer_length_sql: str, shift_sql: str) -> DataFrame:
        start, stop = (
            f"({index}) * longer div (allowed + 1)" for index in ("i", "i + 1")
        )
        segment_sql = (
            f"substring(text, int({start}) + shift + 1, int({stop} - {start}))"
        )
        return (
            short_lines.withColumn("longer", expr(longer_length_sql))
            .filter(in_slice(col("longer") % PASSES, pass_index))
            .withColumn("allowed", expr(max_edits_sql("longer", min_similarity)))
            .withColumn("gap", expr("longer - length(text)"))
            .filter("gap <= allowed")
            .withColumn("i", expr("explode(sequence(0, allowed))"))
            .withColumn("shift", expr(shift_sql))
            .withColumn("segment", expr(f"xxhash64(longer, i, {segment_sql})"))
        )

    index_segments = explode_segments("length(text)", "0").selectExpr(
        "segment",
        f"explode(sequence(0, {NUM_SALTS - 1})) AS salt",
        "line AS a",
        *alias_columns("one"),
    )
    probe_segments = explode_segments(
        f"explode(sequence(length(text), {SHORT_LINE_LENGTH}))",
        "explode(sequence(greatest(-i, i - allowed - gap), least(i, allowed - i - gap)))",
    ).selectExpr(
        "segment",
        f"int(pmod(line, {NUM_SALTS})) AS salt",
        "line AS b",
        *alias_columns("other"),
        "allowed",
    )
    candidates = probe_segments.join(
        never_broadcast(index_segments), ["segment", "salt"]
    )
    bigram_filter_sql = f"greatest({missing_bits_sql('one', 'other')}, {missing_bits_sql('other', 'one')}) <= 2 * allowed"
    distance_sql = (
        f"if(a != b AND {bigram_filter_sql}, levenshtein(one, other, allowed), -1)"
    )
    return candidates.filter(f"{distance_sql} >= 0").select("a", "b")
