"""Exact edit similarity check that tries cheap bounds before the quadratic Levenshtein distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

PIECE_LENGTH = 1024
ANCHOR_LENGTH = 24
# Up to this length, computing the distance directly costs no more than an edit script heuristic.
DIRECT_LENGTH = 256
# Levenshtein exits early on dissimilar lines, so for those the same holds up to this length.
DIRECT_DISSIMILAR_LENGTH = 8192
# Lines are likely similar if at least two evenly spaced substrings of one occur in the other.
NUM_PROBES = 6
PROBE_LENGTH = 16
# Each section of a line is split into tiles (non-overlapping q-grams), using whichever tile length
# gives the higher lower bound on the edit count.
SECTION_LENGTH = 12
TILE_LENGTHS = (3, 4)
# In longer lines, so many tiles match by chance that the lower bound is too weak to be useful.
TILED_LENGTH = 2048

# The cost of any edit script is an upper bound on the edit distance. Given the word arrays `a` and
# `b` of two lines, this script substitutes the words that differ at the same position.
_REPLACING_COST = """
aggregate(
    zip_with(words.a, words.b, (x, y) -> if(x = y, 0, greatest(length(x), length(y)) + 1)),
    0,
    (total, cost) -> total + cost
)
"""
# This script aligns the two lines greedily. On a mismatch, it looks one word ahead for a deletion
# or insertion, and otherwise skips a word on the side with more words remaining.
_EDIT_SCRIPT_COST_SQL = """
aggregate(
    sequence(1, size(words.a) + size(words.b)),
    struct(0 AS i, 0 AS j, 0 AS cost),
    (at, step) -> CASE
        WHEN at.i >= size(words.a) AND at.j >= size(words.b) THEN at
        WHEN get(words.a, at.i) = get(words.b, at.j) THEN
            struct(at.i + 1 AS i, at.j + 1 AS j, at.cost AS cost)
        WHEN get(words.a, at.i + 1) = get(words.b, at.j + 1) THEN {replace}
        WHEN get(words.a, at.i + 1) = get(words.b, at.j) THEN {delete}
        WHEN get(words.a, at.i) = get(words.b, at.j + 1) THEN {insert}
        WHEN size(words.a) - at.i > size(words.b) - at.j THEN {delete}
        WHEN size(words.a) - at.i < size(words.b) - at.j THEN {insert}
        ELSE {replace}
    END,
    at -> at.cost
)
""".format(
    replace="""struct(at.i + 1 AS i, at.j + 1 AS j,
        at.cost + greatest(length(words.a[at.i]), length(words.b[at.j])) AS cost)""",
    delete="struct(at.i + 1 AS i, at.j AS j, at.cost + length(words.a[at.i]) + 1 AS cost)",
    insert="struct(at.i AS i, at.j + 1 AS j, at.cost + length(words.b[at.j]) + 1 AS cost)",
)


def max_edits_sql(max_length: str, min_similarity: float) -> str:
    """Return SQL for the edit budget of a pair whose longer line has length `max_length`."""
    return f"int({max_length} * {1 - min_similarity:.9f})"


def prefilter_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Drop most pairs whose `one` and `other` lines are dissimilar, with no false negatives.

    `pairs` must be distinct. `one` is split into tiles. An unedited tile must occur in `other`,
    shifted by no more than the edit budget allows, so the number of missing tiles is a lower bound
    on the edit distance.
    """
    max_length = "greatest(length(one), length(other))"
    # Pad so that each tile's search window starts at the tile's own position.
    padding = (
        r"binary(repeat('\n', int((allowed + length(one) - length(other)) div 2)))"
    )
    max_offset = f"if({max_length} <= {TILED_LENGTH}, length(one), 0)"
    # Exploded rows benefit from codegen, which is many times faster than a higher-order function.
    sections = (
        pairs.withColumn("allowed", expr(max_edits_sql(max_length, min_similarity)))
        .withColumn("tiles", expr(_last_bytes("one")))
        .withColumn("places", expr(f"concat({padding}, {_last_bytes('other')})"))
        .withColumn("at", expr(f"explode(sequence(0, {max_offset}, {SECTION_LENGTH}))"))
    )

    def count_missing_sql(tile_length: int) -> str:
        return " + ".join(
            f"int(NOT contains(string(substring(places, at + {start}, allowed + {tile_length})), "
            f"string(substring(tiles, at + {start}, {tile_length}))))"
            for start in range(1, SECTION_LENGTH + 1, tile_length)
        )

    min_edits = expr(
        f"sum(greatest({', '.join(map(count_missing_sql, TILE_LENGTHS))})) AS edits"
    )
    lower_bounds = sections.groupBy(*pairs.columns, "allowed").agg(min_edits)
    return lower_bounds.filter("edits <= allowed").select(*pairs.columns)


def _last_bytes(line: str) -> str:
    """Return SQL for the last UTF-8 byte of each character.

    Unlike a string, a binary value can be sliced without scanning it.
    """
    prefix_pattern = r"r'[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])'"
    stripped = (
        f"regexp_replace(decode(binary({line}), 'ISO-8859-1'), {prefix_pattern}, '')"
    )
    is_ascii = f"length({line}) = octet_length({line})"
    return f"if({is_ascii}, binary({line}), encode({stripped}, 'ISO-8859-1'))"


def is_similar(left: str, right: str, min_similarity: float) -> Column:
    """Check whether two columns have an edit similarity of at least `min_similarity`.

    Similarity is 1 - Levenshtein distance / length of the longer line. The quadratic distance is
    computed directly for short lines, and for medium-length lines that fail the substring probes.
    For other lines, it is computed only if no word-level edit script fits the edit budget.

    Lines longer than `PIECE_LENGTH` are first split into pieces, either at matching anchors or
    evenly, and the sum of the per-piece distances gives another upper bound. If those bounds also
    exceed the budget and character counts do not rule the pair out, the full distance is computed.
    """
    max_length = f"greatest(length({left}), length({right}))"
    words = f"""struct(
        split({left}, ' ') AS a,
        split({right}, ' ') AS b,
        int(ceil({max_length} / {PIECE_LENGTH})) AS pieces,
        {max_edits_sql(max_length, min_similarity)} AS allowed
    )"""

    def piece_sql(line: str) -> str:
        size = f"int(ceil(length({line}) / words.pieces))"
        return f"substring({line}, at * {size} + 1, {size})"

    # `levenshtein` returns -1 above its threshold, which `pmod` maps to an over-budget cost.
    distance = (
        f"levenshtein({piece_sql(left)}, {piece_sql(right)}, words.allowed - cost)"
    )
    piecewise_cost = f"""aggregate(
        sequence(0, words.pieces - 1),
        0,
        (cost, at) -> cost + if(cost > words.allowed, 0, pmod({distance}, words.allowed + 2))
    )"""
    # Anchored variant: split `right` where the first characters of the next `left` piece occur.
    next_offset = f"(at + 1) * {PIECE_LENGTH}"
    anchor_pos = f"locate(substring({left}, {next_offset} + 1, {ANCHOR_LENGTH}), {right}, done.stop + 1)"
    last_index = f"int((length({left}) - 1) div {PIECE_LENGTH})"
    stop = f"if(at = done.last, length({right}) + 1, {anchor_pos})"
    piece_pair = f"""transform(array({stop}), stop -> struct(
        substring({left}, at * {PIECE_LENGTH} + 1, {PIECE_LENGTH}) AS x,
        substring({right}, done.stop + 1, if(stop = 0, {PIECE_LENGTH}, stop - 1 - done.stop)) AS y
    ))"""
    piece_cost = "pmod(levenshtein(part.x, part.y, words.allowed - done.cost), words.allowed + 2)"
    anchored_cost = f"""aggregate(
        sequence(0, {last_index}),
        struct(0 AS stop, 0 AS cost, {last_index} AS last),
        (done, at) -> if(done.cost > words.allowed, done, transform({piece_pair}, part -> struct(
            done.stop + length(part.y) AS stop,
            done.cost + if(part.x = part.y, 0, {piece_cost}) AS cost,
            done.last AS last
        ))[0]),
        done -> done.cost
    )"""
    # Lower bound: each excess occurrence of a character in `left` over `right` requires one edit.
    excess_chars = f"""aggregate(
        array_distinct(regexp_extract_all({left}, '(?s).', 0)),
        0L,
        (cost, letter) -> cost + greatest(
            0,
            octet_length({left}) - octet_length(replace({left}, letter))
                - octet_length({right}) + octet_length(replace({right}, letter))
        ) div octet_length(letter)
    )"""
    staged_check = f"""CASE
        WHEN abs(length({left}) - length({right})) > words.allowed THEN false
        WHEN {_REPLACING_COST} <= words.allowed OR {_EDIT_SCRIPT_COST_SQL} <= words.allowed THEN true
        WHEN words.pieces = 1 THEN levenshtein({left}, {right}, words.allowed) >= 0
        WHEN {excess_chars} > words.allowed THEN false
        WHEN {anchored_cost} <= words.allowed OR {piecewise_cost} <= words.allowed THEN true
        ELSE levenshtein({left}, {right}, words.allowed) >= 0
    END"""
    probe_hits = " + ".join(
        f"int(contains({right}, substring({left}, int({start}) + 1, {PROBE_LENGTH})))"
        for start in (
            f"length({left}) div {NUM_PROBES} * {probe}" for probe in range(NUM_PROBES)
        )
    )
    use_direct = f"{max_length} <= {DIRECT_LENGTH} OR ({max_length} <= {DIRECT_DISSIMILAR_LENGTH} AND {probe_hits} < 2)"
    direct_check = f"levenshtein({left}, {right}, {max_edits_sql(max_length, min_similarity)}) >= 0"
    return expr(
        f"if({use_direct}, {direct_check}, exists(array({words}), words -> {staged_check}))"
    )
