"""Word shingle sets, MinHash signatures and similarity checks within small candidate groups."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from wickline.llm.texts import (
    Texts,
    sizes_to_bounds,
    concat_ranges,
    run_start_mask,
    mix64,
    segment_sums,
)

SIGNATURE_SIZE = 128
_PERMUTATIONS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text.

    Text i's hashes are `hashes[bounds[i]:bounds[i + 1]]`.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        hashes, bounds = texts.split(lower=True).windows(width)
        for start, stop in pairwise(bounds.tolist()):
            hashes[start:stop].sort()
        is_distinct = run_start_mask(hashes)
        is_distinct[bounds[bounds < len(hashes)]] = True
        return cls(
            hashes[is_distinct], sizes_to_bounds(segment_sums(is_distinct, bounds))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def signatures(self) -> np.ndarray:
        """MinHash signatures over `SIGNATURE_SIZE` permutations; all zeros for an empty set."""
        minhashes = np.zeros((len(self.sizes), SIGNATURE_SIZE), np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        if len(non_empty):
            hashes32 = self.hashes.astype(np.uint32)
            starts = self.bounds[non_empty]
            minima = [
                np.minimum.reduceat(hashes32 * factor, starts)
                for factor in _PERMUTATIONS
            ]
            minhashes[non_empty] = np.stack(minima, axis=1)
        return minhashes

    @cached_property
    def sketches(self) -> np.ndarray:
        """The low byte of each MinHash value, which is enough to estimate similarity."""
        return self.signatures.astype(np.uint8)

    def similar(
        self, query: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of `candidates` with Jaccard similarity to `query` >= `threshold`."""
        query_hashes = self.hashes[self.bounds[query] : self.bounds[query + 1]]
        sizes = self.bounds[candidates + 1] - self.bounds[candidates]
        candidate_hashes = self.hashes[concat_ranges(self.bounds[candidates], sizes)]
        in_query = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        overlap = segment_sums(in_query, sizes_to_bounds(sizes))
        return (
            overlap * threshold.denominator
            >= (len(query_hashes) + sizes - overlap) * threshold.numerator
        )


def count_sketch_matches(
    sketches: np.ndarray, query: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the positions at which each candidate's sketch equals the sketch of `query`."""
    return np.bitwise_count(
        (sketches[candidates] == sketches[query]).view(np.uint64)
    ).sum(axis=1)


def iter_linked_groups(
    members: np.ndarray,
    groups: np.ndarray,
    find_neighbours: Callable[[int, np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Yield the connected components of the graph defined by `find_neighbours(query, candidates)`.

    Each component preserves the order of `members`. Members with the same value in `groups` are
    already known to be connected, and components consisting of a single such group are skipped.
    Every pair that could change the components is compared, but each member is visited only once,
    so a cluster of n near-duplicates costs n comparisons.
    """
    while len(members) > 1:
        member_groups = groups[members]
        visited = member_groups == member_groups[0]
        frontier = members[visited].tolist()
        has_merged = False
        while frontier and not visited.all():
            neighbours = find_neighbours(frontier.pop(), members[~visited])
            if len(neighbours):
                newly_visited = np.isin(member_groups, groups[neighbours], kind="sort")
                frontier += members[newly_visited].tolist()
                visited = visited | newly_visited
                has_merged = True
        if has_merged:
            yield members[visited]
        members = members[~visited]
