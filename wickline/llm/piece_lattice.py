"""Subword segmentation using joins and higher-order functions."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    expr,
    inline_outer,
    lag,
    octet_length,
    sort_array,
    struct,
)

from wickline.llm.piece_model import PieceModel
from wickline.llm.rows import with_result_columns
from wickline.llm.tasks import Columns, make_block_udf

# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
# Number of alphabetically adjacent words processed sequentially in a single fold.
RUN_WORDS = 32
# The SQL fold is quadratic in word length, so longer words use a UDF with backpointers instead.
LONG_WORD_BYTES = 1024


class Survivor(NamedTuple):
    """The last piece on the best (survivor) path to a position. `size` acts as the backpointer."""

    size: int
    mark: float
    id: int | None


class SurvivorRule(NamedTuple):
    """Viterbi update rule that decides when an `edge` replaces the survivor at its end position.

    `wins` is the SQL predicate for that decision, and `mark` is the SQL expression for the new
    survivor's path metric. In them, `best[k]` is the survivor k characters before the edge's end,
    and `{before}` is the survivor at its start. `columns` lists the piece table columns they read.

    `displaces(edge, best)` and `leaves(edge, prev)` are the Python equivalents used for long words,
    whose survivors are stored in a list with the most recent last.
    """

    columns: tuple[str, ...]
    wins: str
    mark: str
    displaces: Callable[[dict, list[Survivor]], bool]
    leaves: Callable[[dict, Survivor], float]


BY_SCORE = SurvivorRule(
    ("score",),
    wins="best[edge.size].mark + edge.score >= best[0].mark",
    mark="{before}.mark + edge.score",
    displaces=lambda edge, best: best[-1 - edge["size"]].mark + edge["score"]
    >= best[-1].mark,
    leaves=lambda edge, prev: prev.mark + edge["score"],
)
BY_MERGE_ORDER = SurvivorRule(
    ("right_size", "place", "after_from", "after_to"),
    wins="""best[0].size = edge.right_size
        AND best[edge.right_size].mark >= edge.after_from
        AND best[edge.right_size].mark < edge.after_to""",
    mark="double(edge.place)",
    displaces=lambda edge, best: (
        best[-1].size == edge["right_size"]
        and edge["after_from"] <= best[-1 - edge["right_size"]].mark < edge["after_to"]
    ),
    leaves=lambda edge, prev: edge["place"],
)


def segment_words(words: DataFrame, model: PieceModel, rule: SurvivorRule) -> DataFrame:
    """Add the piece `ids` of the best path through the lattice of each distinct, non-empty `word`.

    `word` must be the first column.

    All substrings up to the maximum piece length are joined to the piece table, whose size is fixed
    by the model. The matches form a word's lattice edges, and the Viterbi recurrence is evaluated
    as a fold over them.

    `BY_SCORE` keeps the path with the highest total score at each position, as in a unigram model;
    ties go to the longer last piece. With `BY_MERGE_ORDER`, the survivor is the BPE segmentation of
    the prefix ending at that position, which also extends an earlier survivor.

    A survivor depends only on the preceding characters, so each word reuses the survivors for the
    prefix it shares with the previous word and only needs edges for the remaining suffix.

    Words longer than `LONG_WORD_BYTES` use the same recurrence without prefix reuse, in linear time.
    """
    is_long = octet_length("word") > LONG_WORD_BYTES
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)
    segment_udf = make_block_udf(
        words.sparkSession,
        lambda batch: _segment_word_batch(broadcast_model.value, rule, batch),
        "ids array<int>",
    )
    segmented_long_words = with_result_columns(
        words.filter(is_long), segment_udf("word")
    )
    return _segment_words_in_sql(words.filter(~is_long), model, rule).unionByName(
        segmented_long_words
    )


def _segment_word_batch(
    model: PieceModel, rule: SurvivorRule, words: pa.Array
) -> Columns:
    edges_by_piece = {
        row["piece"]: row | {"size": len(row["piece"])}
        for row in model.pieces.to_pylist()
    }
    max_piece_len = max(map(len, edges_by_piece))
    min_score = min(edge["score"] for edge in edges_by_piece.values())
    unknown_edge = {"id": None, "score": min_score - UNKNOWN_PENALTY, "place": -1}

    def segment_word(word: str) -> list[int]:
        best = [Survivor(0, 0.0, None)]
        for end, char in enumerate(word, 1):
            edge = edges_by_piece.get(char, unknown_edge)
            best.append(Survivor(1, rule.leaves(edge, best[-1]), edge["id"]))
            for size in range(2, min(end, max_piece_len) + 1):
                edge = edges_by_piece.get(word[end - size : end])
                if edge and rule.displaces(edge, best):
                    best[end] = Survivor(
                        size, rule.leaves(edge, best[end - size]), edge["id"]
                    )
        ids, end = [], len(word)
        while end:
            if best[end].id is not None:
                ids.append(best[end].id)
            elif model.first_byte_id is None:
                ids.append(model.unknown_id)
            else:
                ids += [
                    model.first_byte_id + byte
                    for byte in reversed(word[end - 1].encode())
                ]
            end -= best[end].size
        return ids[::-1]

    word_list = words.cast(pa.large_string()).to_pylist()
    return {"ids": pa.array(map(segment_word, word_list), pa.list_(pa.int32()))}


def _segment_words_in_sql(
    words: DataFrame, model: PieceModel, rule: SurvivorRule
) -> DataFrame:
    sorted_words = words.repartitionByRange("word").sortWithinPartitions("word")
    runs = sorted_words.withColumn(
        "run", expr(f"monotonically_increasing_id() div {RUN_WORDS}")
    )
    # Each word explodes into dozens of rows, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prev_word = lag("word", default="").over(Window.partitionBy("run").orderBy("word"))
    max_piece_len = max(map(len, model.pieces["piece"].to_pylist()))
    substrings = (
        runs.repartition(num_partitions, "run")
        .withColumn("previous", prev_word)
        .withColumn("stop", expr("explode(sequence(1, length(word)))"))
        .filter("NOT startswith(previous, substring(word, 1, stop))")
        .withColumn("size", expr(f"explode(sequence(1, least(stop, {max_piece_len})))"))
        .withColumn("piece", expr("substring(word, stop - size + 1, size)"))
    )
    pieces = words.sparkSession.createDataFrame(model.pieces)
    edges = (
        substrings.join(broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR size = 1")
        .na.fill({"score": min(model.pieces["score"].to_pylist()) - UNKNOWN_PENALTY})
    )
    edge_struct = struct("stop", "size", "id", *rule.columns)
    lattices = (
        edges.groupBy("run", *words.columns)
        .agg(sort_array(collect_list(edge_struct)).alias("edges"))
        .groupBy("run")
        .agg(
            sort_array(collect_list(struct(*words.columns, "edges"))).alias("lattices")
        )
    )
    best_paths = lattices.withColumn("ids", expr(_viterbi_sql(model, rule)))
    input_cols = (col("lattices")[name].alias(name) for name in words.columns)
    return best_paths.select(*input_cols, "ids").select(
        inline_outer(arrays_zip(*words.columns, "ids"))
    )


def _viterbi_sql(model: PieceModel, rule: SurvivorRule) -> str:
    """Build the SQL expression that returns the best path's piece ids for each of `lattices`.

    A word's survivors form a stack with the most recent on top. Edges are sorted by end position
    and then by size, so the single-character edge initialises each position and longer edges may
    then replace it.
    """

    def survivor_sql(prev: str) -> str:
        return f"""array(struct(
            edge.size AS size,
            {rule.mark.format(before=prev)} AS mark,
            concat({prev}.ids, {_edge_ids_sql(model)}) AS ids
        ))"""

    word_fold_sql = f"""aggregate(
        lattice.edges,
        slice(state.best, -lattice.edges[0].stop, lattice.edges[0].stop),
        (best, edge) -> CASE
            WHEN edge.size = 1 THEN concat({survivor_sql("best[0]")}, best)
            WHEN {rule.wins} THEN concat({survivor_sql("best[edge.size]")}, slice(best, 2, edge.stop))
            ELSE best
        END,
        best -> struct(best AS best, concat(state.paths, array(best[0].ids)) AS paths)
    )"""
    initial_state = """struct(
        array(struct(0 AS size, 0D AS mark, CAST(array() AS array<int>) AS ids)) AS best,
        array_repeat(array(0), 0) AS paths
    )"""
    return f"aggregate(lattices, {initial_state}, (state, lattice) -> {word_fold_sql}, state -> state.paths)"


def _edge_ids_sql(model: PieceModel) -> str:
    """Build the SQL expression for an edge's piece ids.

    Out-of-vocabulary characters use byte fallback if the model supports it, or else the unknown id.
    """
    if model.first_byte_id is None:
        return f"array(coalesce(edge.id, {model.unknown_id}))"
    char = "substring(lattice.word, edge.stop, 1)"
    byte_id = f"{model.first_byte_id} + int(conv(substring(hex({char}), 2 * i - 1, 2), 16, 10))"
    fallback_ids = f"transform(sequence(1, octet_length({char})), i -> {byte_id})"
    return f"if(edge.id IS NULL, {fallback_ids}, array(edge.id))"
