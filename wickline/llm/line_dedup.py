"""Exact and near-duplicate line removal using only DataFrame operations.

Each line gets a four-block SimHash, where every word contributes a length-weighted vote to the bits
of a single block. With these sparse hyperplanes, the pigeonhole principle applies to words as well
as bits: replacing a word changes at most two blocks, so the other two still match. With dense
hyperplanes, the same edit would flip about one bit in seven for a ten-word line and change every
block.

Lines that differ in more words are matched by character n-gram sketches (see `line_sketches`).
Sketches also cover lines with low-weight blocks. Short lines additionally go through an exact
similarity join.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
    zip_with,
)

from wickline.llm.components import connected_components, with_component_root
from wickline.llm.edit_similarity import max_edits_sql, is_similar, prefilter_pairs
from wickline.llm.line_sketches import compute_line_sketches, sketch_entries
from wickline.llm.rows import in_slice, let, row_key, join_group_aggregates, with_lookup
from wickline.llm.short_lines import short_line_links
from wickline.operators.joins import broadcast_if_small, never_broadcast
from wickline.workspace import materialize_to_parquet, stored_step

NUM_BLOCKS = 4
# Blocks are 20 bits. Vote counts and both SimHash halves are packed into longs, one lane per block.
HALF_BLOCK_BITS = 10
LANE_BITS = 16
# These limits keep each lane's count below 2 ** COUNT_BITS. Lines with more words are split into
# sections, each with its own SimHash.
COUNT_BITS = 14
MAX_WORD_WEIGHT = 15
SECTION_WORDS = 1024
# Shorter words get zero weight: they are so frequent that all long lines would hash alike.
MIN_WORD_WEIGHT = 4
# Maximum number of rows from one bucket to send to a single task.
PART_ROWS = 256
# A line's bucket keys are larger than its text, so buckets are shuffled in multiple passes.
PASSES = 12
# Skew detection samples one in `PROBE_STEP` lines. A bucket with at least `CROWD` of them is skewed.
PROBE_STEP = 128
CROWD = 4
# Each verification pass is sized to a quarter of the total line text, or this many characters if
# that is larger.
PASS_CHARS = 1 << 25


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    min_block_weight: int = 20,
    with_counts: bool = True,
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping one occurrence from each group of similar lines.

    Text is split on `\\n`, and lines are lowercased and stripped of punctuation for comparison. Two
    lines are linked if their normalised forms are equal, or if they are a candidate pair and
    `is_similar` confirms an edit similarity of at least `min_similarity`. Candidates share a sketch
    key, or two SimHash blocks whose words total at least `min_block_weight` bytes. Candidate
    generation is probabilistic and tuned for word changes down to a similarity of 0.8; it can miss
    pairs, especially those with typos in most words. For lines of up to 48 characters, every
    similar pair is linked. The first occurrence by (doc_id, line number) in each connected
    component is kept.

    Adds `n_lines` and `n_removed_lines` if `with_counts` is set. Lines without words are always
    kept. Null text stays null and counts as zero lines; text with all its lines removed becomes
    empty. Null ids sort first. Rows with the same id and text are treated as one document and get
    the same result. Exact duplicates are identified by a 64-bit hash.
    """
    texts = docs.select(row_key().alias("key"), "text")
    removals = _find_lines_to_remove(texts, min_similarity, min_block_weight)

    def apply_removals(rows: DataFrame, removal: Column) -> DataFrame:
        text = col("text")
        line_numbers = removal["numbers"]
        num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
        columns = {
            "text": when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            )
        }
        if with_counts:
            columns["n_lines"] = coalesce(num_newlines + 1, lit(0)).cast("long")
            columns["n_removed_lines"] = coalesce(
                array_size(line_numbers), lit(0)
            ).cast("long")
        return rows.withColumns(columns)

    return with_lookup(docs, row_key(), removals, apply_removals)


@stored_step
def _find_lines_to_remove(
    texts: DataFrame, min_similarity: float, min_block_weight: int
) -> DataFrame:
    """Return the line `numbers` to remove for each document `key` that has any."""
    fingerprints = materialize_to_parquet(_compute_fingerprints(texts))
    # Drop nulls after the write; filtering before it would normalise each line several times.
    lines = materialize_to_parquet(
        _explode_lines(texts).select("line", "text").distinct()
    ).na.drop()
    members = _get_bucket_members(fingerprints, lines, min_block_weight)
    short_line_edges = short_line_links(lines, min_similarity)
    components = _cluster_similar_lines(
        members, lines, short_line_edges, min_similarity
    )
    occurrences = fingerprints.filter("section = 0").select("line", "key", "number")
    clustered = with_component_root(occurrences, "line", components)
    position = struct("key", "number")
    component_stats = clustered.groupBy("root").agg(
        F.min(position).alias("first"), count("*").alias("size")
    )
    return (
        join_group_aggregates(clustered, component_stats.filter("size > 1"), "root")
        .filter(position != col("first"))
        .groupBy("key")
        .agg(collect_list("number").alias("numbers"))
    )


def _normalised(rows: DataFrame, name: str) -> DataFrame:
    """Lowercase column `name`, strip its punctuation, and collapse and trim its whitespace."""
    cleaned = regexp_replace(lower(name), r"\p{P}", "")
    has_extra_whitespace = reduce(
        or_, (col(name).contains(sep) for sep in ("  ", "\t", "\r"))
    )
    collapsed = when(
        has_extra_whitespace, regexp_replace(name, "[ \t\r]+", " ")
    ).otherwise(col(name))
    return rows.withColumn(name, cleaned).withColumn(name, trim(collapsed))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each line's position (id, digest, number), normalised `text` and hash `line`."""
    lines = texts.select(
        "key.*", posexplode_outer(split("text", "\n")).alias("number", "text")
    )
    line_hash = when(col("text") != "", xxhash64("text"))
    return _normalised(lines, "text").withColumn("line", line_hash)


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    """Return each line's position (key, number), identifying hash `line` and SimHash."""
    lines = _explode_lines(texts)
    line_cols = ["id", "digest", "number", "line"]
    words = lines.select(
        *line_cols, posexplode_outer(split("text", " ")).alias("position", "word")
    )
    word_bytes = "octet_length(word)"
    # Keep the first word even if it has zero weight, so that every line produces a row.
    hashed_words = words.filter(
        f"{word_bytes} >= if(position = 0, 1, {MIN_WORD_WEIGHT})"
    ).selectExpr(
        *line_cols,
        f"int(position div {SECTION_WORDS}) AS section",
        "xxhash64(word) AS bits",
        f"if({word_bytes} < {MIN_WORD_WEIGHT}, 0L, least({word_bytes}, {MAX_WORD_WEIGHT})) AS weight",
    )
    votes = hashed_words.withColumn(
        "vote",
        expr(f"shiftleft(weight, int(pmod(bits >> 32, {NUM_BLOCKS})) * {LANE_BITS})"),
    )
    # Shifting a bit into the sign position and back sign-extends it to an all-ones or all-zeros mask.
    bit_vote_exprs = [
        f"sum(vote & shiftright(shiftleft(bits, {63 - bit}), 63)) AS ayes{bit}"
        for bit in range(2 * HALF_BLOCK_BITS)
    ]
    vote_totals = votes.groupBy(*line_cols, "section").agg(
        F.sum("vote").alias("weights"), *map(expr, bit_vote_exprs)
    )
    # Adding the `lift` bias carries into bit COUNT_BITS only in lanes where 1-bits have the majority.
    count_mask = _lane_literal((1 << COUNT_BITS) - 1)
    with_bias = vote_totals.withColumn(
        "lift", expr(f"{count_mask} - (shiftright(weights, 1) & {count_mask})")
    )

    def simhash_half_sql(first_bit: int) -> str:
        biased_sums = (
            f"ayes{first_bit + bit} + lift" for bit in range(HALF_BLOCK_BITS)
        )
        return " | ".join(
            f"shiftright(({biased_sum}) & {_lane_literal(1 << COUNT_BITS)}, {bit})"
            for bit, biased_sum in enumerate(biased_sums)
        )

    simhash_exprs = (
        f"{simhash_half_sql(0)} AS low",
        f"{simhash_half_sql(HALF_BLOCK_BITS)} AS high",
    )
    return with_bias.selectExpr(
        "struct(id, digest) AS key",
        *line_cols[2:],
        "section",
        "weights",
        *simhash_exprs,
    )


def _lane_literal(value: int, blocks: Iterable[int] = range(NUM_BLOCKS)) -> str:
    return f"{sum(value << block * LANE_BITS for block in blocks)}L"


def _block_entries(fingerprints: DataFrame, min_block_weight: int) -> DataFrame:
    """Return (line, bucket) for each pair of blocks with enough weight to distinguish lines."""
    lane_mask = (1 << COUNT_BITS + 1) - 1

    def bucket_key_sql(blocks: tuple[int, int]) -> str:
        weight = " + ".join(
            f"(shiftright(weights, {block * LANE_BITS}) & {lane_mask})"
            for block in blocks
        )
        mask = _lane_literal(lane_mask, blocks)
        key = f"xxhash64({mask}, low & {mask}, high & {mask})"
        return f"if({weight} >= {min_block_weight}, {key}, NULL)"

    bucket_keys = ", ".join(map(bucket_key_sql, combinations(range(NUM_BLOCKS), 2)))
    simhashes = materialize_to_parquet(
        fingerprints.select("line", "weights", "low", "high").distinct()
    )
    return simhashes.selectExpr(
        "line", f"explode(array({bucket_keys})) AS bucket"
    ).na.drop()


@stored_step
def _get_bucket_members(
    fingerprints: DataFrame, lines: DataFrame, min_block_weight: int
) -> DataFrame:
    """Return (bucket, line, leader) for each bucket key shared by multiple distinct lines.

    Each bucket is shuffled to a single task, except for skewed buckets, whose leader is aggregated
    separately and joined back. Which buckets are classified as skewed does not affect the result.
    """
    block_entries = _block_entries(fingerprints, min_block_weight)
    entries = sketch_entries(
        materialize_to_parquet(compute_line_sketches(lines))
    ).union(block_entries)
    sample_counts = (
        entries.filter(f"pmod(line, {PROBE_STEP}) = 0").groupBy("bucket").count()
    )
    skewed_buckets = materialize_to_parquet(
        sample_counts.filter(f"count >= {CROWD}").select("bucket")
    )
    member_dfs = []
    if not skewed_buckets.isEmpty():
        skewed_buckets = broadcast_if_small(skewed_buckets)
        skewed_entries = materialize_to_parquet(
            entries.join(skewed_buckets, "bucket", "left_semi")
        )
        member_dfs.append(
            join_group_aggregates(
                skewed_entries, _get_bucket_leaders(skewed_entries), "bucket"
            )
        )
        entries = entries.join(skewed_buckets, "bucket", "left_anti")
    bucket_window = Window.partitionBy("bucket")
    min_max_cols = {
        "leader": F.min("line").over(bucket_window),
        "last": F.max("line").over(bucket_window),
    }
    for pass_idx in range(PASSES):
        pass_entries = entries.filter(
            in_slice(pmod("bucket", lit(PASSES)), pass_idx)
        ).withColumns(min_max_cols)
        member_dfs.append(
            materialize_to_parquet(pass_entries.filter("leader != last").drop("last"))
        )
    return reduce(DataFrame.unionByName, member_dfs)


def _get_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Return (bucket, leader) for buckets with multiple lines. The leader is the minimum line hash."""
    return (
        entries.groupBy("bucket")
        .agg(F.min("line").alias("leader"), F.max("line").alias("last"))
        .filter("leader != last")
        .drop("last")
    )


def _cluster_similar_lines(
    members: DataFrame, lines: DataFrame, known_edges: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the connected components of `known_edges` and the similar lines within each bucket.

    To avoid an all-pairs comparison, each line is first compared with its bucket's leader, which
    connects a cluster of any size. Only lines outside the bucket's largest component are then
    compared with the other members.
    """
    leader_pairs = members.filter("line != leader").selectExpr(
        "leader AS a", "line AS b"
    )
    components = connected_components(
        _verify_pairs(leader_pairs, lines, min_similarity).union(known_edges)
    )
    cross_pairs = _cross_group_pairs(with_component_root(members, "line", components))
    new_edges = _verify_pairs(cross_pairs, lines, min_similarity)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(new_edges.union(components))
    )


@stored_step
def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the similar `pairs` (a, b), filtering on length before joining in the texts."""

    def join_both_sides(
        rows: DataFrame, a_lookup: DataFrame, b_lookup: DataFrame
    ) -> DataFrame:
        with_a = rows.join(never_broadcast(a_lookup.toDF("a", "one")), "a")
        return with_a.join(never_broadcast(b_lookup.toDF("b", "other")), "b")

    lengths = materialize_to_parquet(
        lines.select("line", length("text").alias("chars"))
    )
    candidates = materialize_to_parquet(
        join_both_sides(pairs.distinct(), lengths, lengths)
        .filter(
            f"abs(one - other) <= {max_edits_sql('greatest(one, other)', min_similarity)}"
        )
        .selectExpr("a", "b", "bigint(one) + other AS chars")
    )
    pair_chars, line_chars = (
        df.agg(F.sum("chars")).first()[0] for df in (candidates, lengths)
    )
    if not pair_chars:
        return candidates.select("a", "b")
    num_passes = 1 + pair_chars // max(line_chars // 4, PASS_CHARS)
    assigned_pairs = candidates.selectExpr(
        "a", "b", f"int(pmod(xxhash64(a, b), {num_passes})) AS share"
    )
    # Shuffle each text only for the passes and join sides that need it.
    usages = assigned_pairs.selectExpr(
        "stack(2, a, 2 * share, b, 2 * share + 1) AS (line, use)"
    )
    usages_by_line = usages.groupBy("line").agg(collect_set("use").alias("uses"))
    texts = materialize_to_parquet(
        lines.join(usages_by_line.hint("shuffle_hash"), "line")
    )

    def get_texts(usage_id: int) -> DataFrame:
        return texts.filter(arrays_overlap("uses", lit([usage_id]))).select(
            "line", "text"
        )

    def verify_pass(pass_idx: int) -> DataFrame:
        pass_pairs = assigned_pairs.filter(in_slice(col("share"), pass_idx)).drop(
            "share"
        )
        with_texts = join_both_sides(
            pass_pairs, get_texts(2 * pass_idx), get_texts(2 * pass_idx + 1)
        )
        prefiltered = prefilter_pairs(with_texts, min_similarity).repartition("a", "b")
        # As a filter, this expensive predicate would be pushed into the join, before the repartition.
        matches = when(is_similar("one", "other", min_similarity), array("b"))
        return materialize_to_parquet(
            prefiltered.select("a", explode(matches).alias("b"))
        )

    return reduce(DataFrame.union, map(verify_pass, range(num_passes)))


@stored_step
def _cross_group_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs (a, b) of non-leader lines in the same bucket but different components."""
    non_leaders = members.filter("line != leader").select("bucket", "line", "root")
    bucket_stats = (
        non_leaders.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            ceil(F.sum("count") / PART_ROWS).alias("parts"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    with_stats = materialize_to_parquet(
        join_group_aggregates(non_leaders, bucket_stats, "bucket")
    )
    replicated = with_stats.filter("root != main").selectExpr(
        "bucket",
        "line AS outsider",
        "root AS own_root",
        "explode(sequence(0, parts - 1)) AS part",
    )
    salted = with_stats.withColumn("part", pmod("line", "parts"))
    pairs = replicated.join(never_broadcast(salted), ["bucket", "part"]).filter(
        "own_root != root"
    )
    ordered_pair_exprs = "least(outsider, line) AS a", "greatest(outsider, line) AS b"
    return pairs.selectExpr(*ordered_pair_exprs).distinct()


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at `line_numbers` from `text`, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        sorted_numbers = sort_array(line_numbers)
        lower_bounds = array_prepend(sorted_numbers, -1)
        upper_bounds = array_append(sorted_numbers, size(lines))
        segments = zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
        )
        return array_join(flatten(segments), "\n")

    return let(split(text, "\n"), join_remaining_lines)
