"""Task-local steps of the set similarity join: Voronoi partitioning by pivots and matching within small regions.

Jaccard distance obeys the triangle inequality. If ``x`` is nearest to pivot ``p`` and lies within
``r`` of a set that is nearest to pivot ``q``, then ``d(x, q) - d(x, p) <= 2 r``. The sets in that
window are replicated to ``q``'s region. Replication between two regions goes in one direction only, and
two replicas from the same split are never compared, so every matching pair is found exactly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewatch.llm.text import concat_ranges, slice_by_size

NUM_PIVOTS = 16

# Accept a split only if its squared subregion sizes sum to less than this fraction of the parent's squared size.
MAX_SPLIT_COST_RATIO = 0.9

# Regions with at most this many sets are not split further.
LEAF_SETS = 64

_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class Sets:
    """Non-empty integer sets, stored contiguously in ``elements``."""

    sizes: np.ndarray
    elements: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ChunkedArray) -> "Sets":
        return cls(
            pc.list_value_length(lists).to_numpy().astype(np.int64),
            pc.list_flatten(lists).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> "Sets":
        starts = np.cumsum(self.sizes) - self.sizes
        return Sets(
            self.sizes[rows],
            self.elements[concat_ranges(starts[rows], self.sizes[rows])],
        )

    def overlaps(self, others: "Sets") -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the intersection sizes with all ``others``, for one block of these sets at a time.

        Elements that are frequent in ``others`` are counted with a matrix product, the rest with an inverted index.
        """
        encoded = pa.array(others.elements).dictionary_encode()
        other_codes = encoded.indices.to_numpy()
        other_rows = np.repeat(np.arange(len(others)), others.sizes)
        counts = np.bincount(other_codes, minlength=len(encoded.dictionary) + 1)
        postings = other_rows[np.argsort(other_codes)]
        posting_starts = np.cumsum(counts) - counts
        is_frequent = counts > max(8, len(others) // 8)
        columns = np.cumsum(is_frequent) - 1

        def build_indicators(
            rows: np.ndarray, codes: np.ndarray, n_rows: int
        ) -> np.ndarray:
            matrix = np.zeros((n_rows, columns[-1] + 1), np.float32)
            matrix[rows[is_frequent[codes]], columns[codes[is_frequent[codes]]]] = 1
            return matrix

        other_indicators = build_indicators(other_rows, other_codes, len(others)).T
        offsets = np.append(0, np.cumsum(self.sizes))
        probe_codes = (
            pc.index_in(self.elements, encoded.dictionary)
            .fill_null(len(encoded.dictionary))
            .to_numpy()
        )
        n_postings = np.where(is_frequent, 0, counts)[probe_codes]
        for block in slice_by_size(
            np.add.reduceat(n_postings, offsets[:-1]) + sum(other_indicators.shape),
            _BLOCK_CELLS,
        ):
            span, n_rows = (
                slice(offsets[block.start], offsets[block.stop]),
                block.stop - block.start,
            )
            rows = np.repeat(np.arange(n_rows), self.sizes[block])
            flat_indices = (
                np.repeat(rows * len(others), n_postings[span])
                + postings[
                    concat_ranges(posting_starts[probe_codes[span]], n_postings[span])
                ]
            )
            rare_overlaps = np.bincount(
                flat_indices, minlength=n_rows * len(others)
            ).reshape(n_rows, -1)
            yield block, rare_overlaps + (
                build_indicators(rows, probe_codes[span], n_rows) @ other_indicators
            ).astype(np.int64)


def within(sets: Sets, others: Sets, radius: Fraction) -> np.ndarray:
    """Return an exact pairwise mask of Jaccard distance <= ``radius``. ``others`` should hold only a few sets."""
    intersection_sizes = np.concatenate(
        [overlap for _, overlap in sets.overlaps(others)]
    )
    union_sizes = sets.sizes[:, None] + others.sizes - intersection_sizes
    return (
        union_sizes - intersection_sizes
    ) * radius.denominator <= union_sizes * radius.numerator


def drop_similar_pivots(pivots: Sets, threshold: Fraction) -> Sets:
    """Drop pivots that match an earlier one, since a boundary between them would only replicate their neighbours."""
    return pivots.take(
        np.flatnonzero(~np.tril(within(pivots, pivots, 1 - threshold), -1).any(axis=1))
    )


def core_mask(
    sets: Sets, pivots: Sets, threshold: Fraction, mutual: bool
) -> np.ndarray:
    """Return a mask of sets known to be connected, centred on the pivot with the most neighbouring pivots.

    The core contains the sets that match that pivot or a pivot that matches it. With ``mutual``, the core must
    be a clique, so the pivots within ``2 r`` instead vote on the elements of a centroid. Sets within ``r / 2``
    of any one set are within ``r`` of each other, so a poor centroid only makes the core smaller.
    """
    is_neighbour = within(pivots, pivots, (1 - threshold) * (2 if mutual else 1))
    cluster = pivots.take(
        np.flatnonzero(is_neighbour[is_neighbour.sum(axis=1).argmax()])
    )
    if not mutual:
        return within(sets, cluster, 1 - threshold).any(axis=1)
    elements, counts = np.unique(cluster.elements, return_counts=True)
    centroid = elements[counts >= min(counts.max(), len(cluster) // 2 + 1)]
    return within(sets, Sets(np.array([len(centroid)]), centroid), (1 - threshold) / 2)[
        :, 0
    ]


def assign(
    sets: Sets, pivots: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a membership mask of its primary region and those it is replicated to."""
    intersection_sizes = np.concatenate(
        [overlap for _, overlap in sets.overlaps(pivots)]
    )
    distances = 1 - intersection_sizes / (
        sets.sizes[:, None] + pivots.sizes - intersection_sizes
    )
    nearest = distances.argmin(axis=1)[:, None]
    regions = np.arange(len(pivots))
    in_window = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * float(1 - threshold) + 1e-9
    )
    return nearest[:, 0], (regions == nearest) | in_window & (
        ((nearest + regions) % 2 == 0) == (nearest < regions)
    )


def link_region(
    sets: Sets, visits: np.ndarray, copy_counts: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per set, the smallest index in its connected component and the total ``copy_counts`` of its matches.

    ``visits`` is a bitmask with one bit per earlier split, which is 1 if that split added the set as a replica.
    Matches are aggregated block by block, so a dense region never materialises all of its pairs.
    """
    roots = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    for indices, leaf, replica_bits in _split_into_leaves(
        np.arange(len(sets)), sets, visits, threshold
    ):
        for block, intersection_sizes in leaf.overlaps(leaf):
            union_sizes = leaf.sizes[block, None] + leaf.sizes - intersection_sizes
            is_match = (
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ) & (replica_bits[block, None] & replica_bits == 0)
            is_match &= indices[block, None] != indices
            match_counts[indices[block]] += is_match @ copy_counts[indices]
            left, right = np.nonzero(
                is_match & (roots[indices[block], None] != roots[indices])
            )
            _union_components(roots, indices[block][left], indices[right])
    return roots, match_counts


def _split_into_leaves(
    indices: np.ndarray, sets: Sets, visits: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, Sets, np.ndarray]]:
    """Recursively split a region while doing so reduces the number of comparisons."""
    if len(sets) > LEAF_SETS and visits.max() < 1 << 62:
        pivots = np.random.default_rng(len(sets)).choice(
            len(sets), NUM_PIVOTS, replace=False
        )
        nearest, membership = assign(sets, sets.take(pivots), threshold)
        if (membership.sum(axis=0) ** 2).sum() < MAX_SPLIT_COST_RATIO * len(sets) ** 2:
            for region in np.unique(nearest):
                rows = np.flatnonzero(membership[:, region])
                yield from _split_into_leaves(
                    indices[rows],
                    sets.take(rows),
                    2 * visits[rows] + (nearest[rows] != region),
                    threshold,
                )
            return
    yield indices, sets, visits


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each edge's endpoints in place, keeping the smallest root (union-find)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
