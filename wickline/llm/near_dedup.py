"""Near-duplicate detection with the chosen-path similarity join (Christiani, Pagh and Sivertsen).

Each tree node picks two MinHash permutations and routes every set to the children keyed by its two
minwise tokens. Two sets with Jaccard similarity s collide in a child with probability s, so at 0.75
they share at least one path, to any depth, with probability 8/9. Independent trees raise recall to
the target. Small nodes are searched exhaustively: sketches select the candidates, which are then
verified on their full shingle sets.

A cluster of near duplicates never splits. These dense nodes are first linked in chunks, at linear
cost. Only the sets still outside a node's largest component are then compared with all other sets
in the node.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wickline.llm.components import connected_components, with_component_root
from wickline.llm.rows import ROW_KEY_TYPE, row_key, join_group_aggregates
from wickline.llm.shingles import (
    SIGNATURE_SIZE,
    ShingleSets,
    count_sketch_matches,
    iter_linked_groups,
)
from wickline.llm.tasks import Columns, map_blocks, map_groups
from wickline.llm.texts import Texts, to_binary_array, run_start_mask
from wickline.operators.joins import never_broadcast
from wickline.operators.ordering import top_n_per_group
from wickline.workspace import materialize_to_parquet, stored_step

BRANCHING_FACTOR = 2
TOKEN_BYTES = 4
# Branching only saves comparisons while a child keeps less than this fraction of its parent's sets.
DENSE_FRACTION = BRANCHING_FACTOR**-0.5
# Number of shingles per unit of weight that a set adds to its node's size.
SHINGLES_PER_WEIGHT = 512
# Maximum number of dense nodes a set participates in per linking pass.
LINKING_NODES = 2


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the similarity join.

    `recall` is the probability of finding a pair whose similarity is exactly `threshold`. The
    false-negative budget is split evenly between the trees and the sketch comparison.
    Nodes with up to `leaf_size` sets are considered small: comparing their sketches in one task
    costs about as much as another shuffle.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    recall: float = 0.9999
    leaf_size: int = 2048

    def __post_init__(self):
        if not 1 / BRANCHING_FACTOR < self.threshold < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "threshold must lie between 1/2 and 1, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        miss_prob_per_tree = ((1 - self.threshold) / self.threshold) ** BRANCHING_FACTOR
        return math.ceil(math.log((1 - self.recall) / 2) / math.log(miss_prob_per_tree))

    @property
    def min_equal_tokens(self) -> int:
        n, p = SIGNATURE_SIZE, float(self.threshold)
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(prob <= (1 - self.recall) / 2 for prob in binomial_cdf)


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id, kept) for every row of `docs`.

    Each text is represented by its set of distinct shingles of whitespace-separated words, with A-Z
    lowercased. A text with too few words has a single shingle. A text that is null or has no words
    has no shingles and matches nothing. Every match is verified on the full sets of 64-bit shingle
    hashes.

    `component_id` is the smallest id in the row's connected component. `kept` is true when it equals
    the row's own id, so both copies of a duplicated row are kept. `component_id` is null only if
    the component has no non-null id.
    """
    groups = _assign_groups(docs, settings)
    is_kept = col("key.id").eqNullSafe(col("first.id"))
    return groups.select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of `near_duplicate_groups`."""
    keys_to_keep = _assign_groups(docs, settings).filter("key = first").select("key")
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    unique_docs = top_n_per_group(keyed_docs, ["key"], [lit(0)], 1, "copy")
    return unique_docs.join(never_broadcast(keys_to_keep), "key", "semi").select(
        "row.*"
    )


@stored_step
def _assign_groups(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's `key` and `n_shingles`, along with the `first` key of its group."""
    texts = docs.select(row_key().alias("key"), "text")
    summaries = _summarise_texts(texts, settings)
    sets = summaries.filter("set IS NOT NULL")
    with_roots = with_component_root(
        sets.select("set", "content", "key"),
        "set",
        _similarity_join(sets, texts, settings),
    )
    first_keys = with_roots.groupBy("root").agg(
        min_by("key", struct(*_key_order())).alias("first")
    )
    content_groups = join_group_aggregates(
        with_roots.select("content", "root"), first_keys, "root"
    )
    doc_groups = summaries.filter("set IS NULL").join(
        never_broadcast(content_groups), "content", "left"
    )
    return doc_groups.select(
        "key", "n_shingles", coalesce("first", "key").alias("first")
    )


@stored_step
def _summarise_texts(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row (key, n_shingles, content) per text, plus one per distinct shingle set.

    Only the per-set rows have a `set` id, `signature` and `sketch`, which make up most of the bytes.
    """
    summaries = materialize_to_parquet(
        map_blocks(
            texts,
            partial(_summarise_batch, width=settings.shingle_words),
            f"key {ROW_KEY_TYPE}, n_shingles long, content binary, signature binary, sketch binary",
        )
    )
    # Deduplicate identical sets before the join. Set ids are stable because they are materialized.
    unique_sets = top_n_per_group(
        summaries.filter("n_shingles > 0"), ["content"], _key_order(), 1, "copy"
    )
    sets = unique_sets.drop("copy").withColumn("set", monotonically_increasing_id())
    return sets.unionByName(
        summaries.drop("signature", "sketch"), allowMissingColumns=True
    )


def _key_order() -> list[Column]:
    return [col("key.id").isNull(), col("key")]


def _summarise_batch(batch: pa.RecordBatch, width: int) -> Columns:
    sets = ShingleSets.of(Texts.of(batch["text"]), width)
    row_offsets = np.arange(len(batch) + 1) * SIGNATURE_SIZE
    return {
        "key": batch["key"],
        "n_shingles": sets.sizes,
        "content": [
            xxh3_128_digest(sets.hashes[start:end])
            for start, end in pairwise(sets.bounds.tolist())
        ],
        "signature": to_binary_array(
            sets.signatures.tobytes(), row_offsets * TOKEN_BYTES
        ),
        "sketch": to_binary_array(sets.sketches.tobytes(), row_offsets),
    }


def _similarity_join(
    sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the connected components (node, root) of sets that meet the similarity threshold."""
    leaf_size = settings.leaf_size
    weight = least(ceil(col("n_shingles") / SHINGLES_PER_WEIGHT), lit(leaf_size))
    root_assignments = sets.select(
        "set",
        "signature",
        col("set").alias("root"),
        weight.alias("weight"),
        explode(sequence(lit(1), lit(settings.trees).cast("long"))).alias("node"),
        lit(None).cast("long").alias("outsiders"),
    )
    signatures = never_broadcast(sets.select("set", "signature"))
    sketches = never_broadcast(sets.select("set", col("sketch").alias("text")))
    assignments = _split_nodes(
        _assign_child_nodes(root_assignments), signatures, leaf_size
    )
    clusters = _find_candidate_clusters(
        _assign_tiles(assignments, leaf_size, exhaustive=False), sketches, settings
    )

    # Rescan the corpus once to fetch every text that this or any later pass may need.
    required_sets = (
        clusters.select("set")
        .union(assignments.filter("NOT small").select("set"))
        .distinct()
    )
    required_keys = never_broadcast(
        sets.join(never_broadcast(required_sets), "set").select("key", "set")
    )
    unique_texts = top_n_per_group(texts, ["key"], [lit(0)], 1, "copy")
    full_texts = never_broadcast(
        materialize_to_parquet(
            unique_texts.join(required_keys, "key").select("set", "text")
        )
    )

    def find_edges(clusters: DataFrame) -> DataFrame:
        members = clusters.join(full_texts, "set")
        return map_groups(
            members,
            "cluster",
            partial(_verify_clusters, settings=settings),
            "a long, b long",
        )

    components = connected_components(find_edges(clusters))
    num_unlinked = _count_dense_outsiders(assignments)
    while num_unlinked:
        dense_assignments = assignments.filter("NOT small").select(
            "node", "set", "weight", "parent_outsiders"
        )
        assignments = _split_nodes(
            with_component_root(dense_assignments, "set", components),
            signatures,
            leaf_size,
        )
        if assignments.isEmpty():
            break
        prev_unlinked = num_unlinked
        num_unlinked = _count_dense_outsiders(assignments)
        stalled = 2 * num_unlinked > prev_unlinked
        clusters = _find_candidate_clusters(
            _assign_tiles(assignments, leaf_size, exhaustive=stalled),
            sketches,
            settings,
        )
        edges = materialize_to_parquet(find_edges(clusters))
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
        if stalled:
            break
    return components


def _assign_child_nodes(assignments: DataFrame) -> DataFrame:
    """Assign each set to one child node per MinHash permutation selected by its current node."""

    def child_node_id(branch: int) -> Column:
        permutation_idx = pmod(xxhash64("node", lit(branch)), SIGNATURE_SIZE).cast(
            "int"
        )
        token = col("signature").substr(
            permutation_idx * TOKEN_BYTES + 1, lit(TOKEN_BYTES)
        )
        return xxhash64("node", lit(branch), token)

    return assignments.select(
        explode(array(*map(child_node_id, range(BRANCHING_FACTOR)))).alias("node"),
        "set",
        "root",
        "weight",
        col("outsiders").alias("parent_outsiders"),
    )


def _split_nodes(
    assignments: DataFrame, signatures: DataFrame, leaf_size: int
) -> DataFrame:
    """Split nodes until each is `small` or dense, dropping those with only one component.

    `main` is a node's largest component by weight, and `outsiders` is the total weight of its
    remaining sets.
    """
    levels = []
    while True:
        component_weights = assignments.groupBy("node", "root").agg(
            F.sum("weight").alias("weight")
        )
        node_stats = component_weights.groupBy("node").agg(
            max_by("root", "weight").alias("main"),
            F.max("weight").alias("insiders"),
            (F.sum("weight") - F.max("weight")).alias("outsiders"),
        )
        mixed_nodes = node_stats.filter("outsiders > 0").withColumn(
            "small", col("outsiders") <= leaf_size
        )
        level = materialize_to_parquet(
            join_group_aggregates(assignments, mixed_nodes, "node")
        )
        is_dense = col("outsiders") >= col("parent_outsiders") * DENSE_FRACTION
        is_terminal = col("small") | coalesce(is_dense, lit(False))
        levels.append(level.filter(is_terminal))
        if level.filter(~is_terminal).count() == 0:
            return reduce(DataFrame.unionByName, levels)
        assignments = _assign_child_nodes(
            level.filter(~is_terminal).join(signatures, "set")
        )


def _count_dense_outsiders(assignments: DataFrame) -> int:
    return assignments.filter("NOT small AND root != main").count()


def _assign_tiles(
    assignments: DataFrame, leaf_size: int, exhaustive: bool
) -> DataFrame:
    """Distribute each node's sets into tiles (tile, set, root) of up to about 2 * `leaf_size`.

    In small nodes, or in all nodes if `exhaustive` is set, each set outside the main component
    shares a tile with every other set. Otherwise, dense nodes are only split into chunks, each
    including one set from the main component.
    """
    is_exhaustive = col("small") | lit(exhaustive)
    num_other_parts = ceil(col("outsiders") / leaf_size)
    num_main_parts = ceil(col("insiders") / leaf_size)
    salt = xxhash64("node", "set", "outsiders")
    in_main = col("root") == col("main")
    part = when(in_main, num_other_parts + pmod(salt, num_main_parts)).otherwise(
        pmod(salt, num_other_parts)
    )
    partner_parts = sequence(
        lit(0),
        when(in_main, num_other_parts).otherwise(num_other_parts + num_main_parts) - 1,
    )
    tile_id = xxhash64("node", least(part, "partner"), greatest(part, "partner"))
    replicated = assignments.filter(is_exhaustive).withColumn(
        "partner", explode(partner_parts)
    )

    dense_assignments = top_n_per_group(
        assignments.filter(~is_exhaustive), ["set"], ["node"], LINKING_NODES, "turn"
    )
    chunks = dense_assignments.withColumn(
        "tile", xxhash64("node", pmod(salt, num_other_parts + num_main_parts))
    )
    chunks_with_main = chunks.selectExpr(
        "tile", "stack(2, set, root, main, main) AS (set, root)"
    )
    return replicated.select(tile_id.alias("tile"), "set", "root").union(
        chunks_with_main.distinct()
    )


def _find_candidate_clusters(
    tiles: DataFrame, sketches: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct clusters (cluster, set, root) of sets with similar sketches in a tile."""
    members = tiles.join(sketches, "set")
    screen_fn = partial(_screen_by_sketch, min_equal=settings.min_equal_tokens)
    clusters = map_groups(
        members, "tile", screen_fn, "set array<long>, root array<long>"
    ).distinct()
    with_ids = clusters.select(
        xxhash64("set").alias("cluster"), arrays_zip("set", "root").alias("all")
    )
    return materialize_to_parquet(with_ids.select("cluster", inline("all")))


def _screen_by_sketch(batch: pa.RecordBatch, min_equal: int) -> Columns:
    sketches = Texts.of(batch["text"]).data.reshape(-1, SIGNATURE_SIZE)
    set_ids = batch["set"].to_numpy()
    roots = batch["root"].to_numpy()

    def find_candidates(query_idx: int, other_indices: np.ndarray) -> np.ndarray:
        other_indices = other_indices[roots[other_indices] != roots[query_idx]]
        return other_indices[
            count_sketch_matches(sketches, query_idx, other_indices) >= min_equal
        ]

    tiles = (
        tile[np.argsort(set_ids[tile])] for tile in _group_indices_by_run(batch["tile"])
    )
    clusters = [
        indices
        for tile in tiles
        for indices in iter_linked_groups(tile, set_ids, find_candidates)
    ]
    return {
        "set": [set_ids[indices] for indices in clusters],
        "root": [roots[indices] for indices in clusters],
    }


def _verify_clusters(batch: pa.RecordBatch, settings: JoinSettings) -> Columns:
    """Verify candidates on their full shingle sets and link matching roots to the smallest one."""
    full_sets = ShingleSets.of(Texts.of(batch["text"]), settings.shingle_words)
    threshold = Fraction(settings.threshold).limit_denominator()
    min_equal = settings.min_equal_tokens
    roots = batch["root"].to_numpy()

    def find_matches(query_idx: int, other_indices: np.ndarray) -> np.ndarray:
        candidates = other_indices[
            count_sketch_matches(full_sets.sketches, query_idx, other_indices)
            >= min_equal
        ]
        return candidates[full_sets.similar(query_idx, candidates, threshold)]

    min_roots = roots.copy()
    for cluster in _group_indices_by_run(batch["cluster"]):
        for indices in iter_linked_groups(cluster, roots, find_matches):
            min_roots[indices] = roots[indices].min()
    changed = min_roots != roots
    return {"a": roots[changed], "b": min_roots[changed]}


def _group_indices_by_run(keys: pa.Array) -> list[np.ndarray]:
    return np.split(
        np.arange(len(keys)), np.flatnonzero(run_start_mask(keys.to_numpy()))[1:]
    )
