"""A k-d tree for spatial partitioning and nearest-neighbour search within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_POINTS = 1024
DISTANCES_PER_BLOCK = 1 << 18

# Squared distances that agree to this many significant bits are treated as ties.
TIE_BITS = 40

# Bounds are widened by this factor, so that rounding error never excludes a true neighbour.
MARGIN = 1 + 1e-6


class Split(NamedTuple):
    """A split on ``axis``: the left child ends at ``left_end`` and the right begins at ``right_start``."""

    axis: int
    left_end: float
    right_start: float
    left: int


class KdTree(NamedTuple):
    """A k-d tree whose root, node 0, spans the bounding box from ``least`` to ``greatest``.

    A split's right child is node ``left + 1``. Nodes absent from ``splits`` are leaves.
    """

    splits: dict[int, Split]
    least: np.ndarray
    greatest: np.ndarray

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to leaves, yielding each non-empty leaf with its points' row indices."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if rows.size and node not in self.splits:
                yield node, rows
            elif rows.size:
                axis, left_end, right_start, left = self.splits[node]
                values = points[rows, axis]
                on_left = values - left_end <= right_start - values
                stack += [(left, rows[on_left]), (left + 1, rows[~on_left])]

    def within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the row indices of the points whose squared distance to it is within their bound.

        The caller may tighten ``bounds`` between leaves.
        """
        stack = [
            (
                0,
                np.arange(len(points)),
                squared_box_distances(points, self.least, self.greatest),
                {},
            )
        ]
        while stack:
            node, rows, distances, limits = stack.pop()
            in_range = distances <= bounds[rows] * MARGIN
            rows = rows[in_range]
            distances = distances[in_range]
            if rows.size and node not in self.splits:
                yield node, rows
            elif rows.size:
                axis, left_end, right_start, left = self.splits[node]
                start, end = limits.get(axis, (self.least[axis], self.greatest[axis]))
                values = points[rows, axis]
                parent_axis_distances = (values - values.clip(start, end)) ** 2
                for child, interval in (
                    (left, (start, left_end)),
                    (left + 1, (right_start, end)),
                ):
                    delta = (
                        values - values.clip(*interval)
                    ) ** 2 - parent_axis_distances
                    stack.append(
                        (child, rows, distances + delta, {**limits, axis: interval})
                    )


# A tree, and the row indices of the points in each of its leaves.
type Index = tuple[KdTree, dict[int, np.ndarray]]


def squared_box_distances(
    points: np.ndarray, least: np.ndarray, greatest: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to the bounding box from ``least`` to ``greatest``."""
    offsets = points - points.clip(least, greatest)
    return np.einsum("ij,ij->i", offsets, offsets)


def build_kdtree(
    points: np.ndarray, max_leaf_size: int, least: int, is_sample: bool
) -> Index:
    """Return a tree with ``least`` to ``max_leaf_size`` points per leaf where possible, and each leaf's row indices.

    A tree built from a sample has no gaps between leaves, since unseen points may lie between the sampled ones.
    """
    splits, leaves = {}, {}
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        split = _best_split(points, rows, least) if len(rows) > max_leaf_size else None
        if split is None:
            leaves[node] = rows
            continue
        axis, left_end, right_start = split
        left = 2 * len(splits) + 1
        on_left = points[rows, axis] <= left_end
        splits[node] = Split(
            axis,
            *(
                [(left_end + right_start) / 2] * 2
                if is_sample
                else (left_end, right_start)
            ),
            left,
        )
        stack += [(left, rows[on_left]), (left + 1, rows[~on_left])]
    infinity = np.full(points.shape[1], np.inf)
    corners = (
        (-infinity, infinity) if is_sample else (points.min(axis=0), points.max(axis=0))
    )
    return KdTree(splits, *corners), leaves


def _best_split(
    points: np.ndarray, rows: np.ndarray, least: int
) -> tuple[int, float, float] | None:
    """Find the split that keeps points farthest from the opposite child, so that searches can prune it.

    One-hot indicators separate cleanly, so they often outscore higher-variance axes. Unbalanced splits are penalised.
    """
    sorted_values = np.sort(points[rows[:: 1 + len(rows) // 256]], axis=0)
    n_left = np.arange(1, len(sorted_values))[:, None]
    n_right = len(sorted_values) - n_left
    sum_left = sorted_values.cumsum(axis=0)[:-1]
    left_gaps = n_left * sorted_values[1:] - sum_left
    right_gaps = sorted_values.sum(axis=0) - sum_left - n_right * sorted_values[:-1]
    scores = (left_gaps * n_right + right_gaps * n_left) * np.sqrt(
        np.minimum(n_left, n_right)
    )
    scores[sorted_values[1:] == sorted_values[:-1]] = -np.inf
    for axis in np.argsort(-scores.max(axis=0), kind="stable"):
        values = points[rows, axis]
        threshold = sorted_values[scores[:, axis].argmax(), axis]
        if least <= (values <= threshold).sum() <= len(rows) - least:
            return int(axis), float(threshold), float(values[values > threshold].min())
    return None


def index_points(known: np.ndarray, k: int) -> Index:
    """Build the k-d tree index used by :func:`nearest_points`."""
    return build_kdtree(known, LEAF_POINTS, k, is_sample=False)


def nearest_points(
    known: np.ndarray,
    queries: np.ndarray,
    bounds: np.ndarray,
    k: int,
    index: Index | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest neighbours in ``known`` within each query's squared distance bound.

    Returns query indices, ``known`` indices and squared distances, ordered by query and distance,
    with ties going to earlier rows. Single-precision matrix products only select candidates, whose
    distances are then computed exactly. Searches over the same points can reuse one ``index``.
    """
    tree, leaves = index or index_points(known, k)
    bounds = bounds.copy()
    unbounded = np.flatnonzero(np.isinf(bounds))
    if len(known) >= k:
        for leaf, query_rows in tree.homes(queries[unbounded]):
            for rows, approx, error in _approx_distances(
                known[leaves[leaf]], queries, unbounded[query_rows]
            ):
                bounds[rows] = np.partition(approx, k - 1, axis=1)[:, k - 1] + error

    candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    upper_bounds = np.full((len(queries), k), np.inf)
    for leaf, query_rows in tree.within(queries, bounds):
        leaf_points = known[leaves[leaf]]
        in_range = (
            squared_box_distances(
                queries[query_rows], leaf_points.min(axis=0), leaf_points.max(axis=0)
            )
            <= bounds[query_rows] * MARGIN
        )
        for block in _approx_distances(leaf_points, queries, query_rows[in_range]):
            query, point, lower_bounds = _candidate_pairs(*block, bounds, upper_bounds)
            candidates.append((query, leaves[leaf][point], lower_bounds))

    query, point, lower_bounds = map(np.concatenate, zip(*candidates))
    still_in_range = lower_bounds <= bounds[query] * MARGIN
    query = query[still_in_range]
    point = point[still_in_range]
    squared_distances = _exact_distances(queries, query, known, point)
    order = np.lexsort((point, squared_distances, query))
    query = query[order]
    point = point[order]
    squared_distances = squared_distances[order]
    top_k = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top_k], point[top_k], squared_distances[top_k]


def _candidate_pairs(
    rows: np.ndarray,
    approx: np.ndarray,
    error: np.ndarray,
    bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's (query, point) pairs that may be in range, with lower bounds on their squared distances.

    ``upper_bounds`` bounds the squared distances to each query's nearest points so far and is used to
    tighten ``bounds``. Both are updated in place.
    """
    k = upper_bounds.shape[1]
    has_candidates = approx.min(axis=1) <= bounds[rows] * MARGIN + error
    rows = rows[has_candidates]
    approx = approx[has_candidates]
    error = error[has_candidates]
    matches = np.flatnonzero(
        approx <= (bounds[rows] * MARGIN + error).astype(np.float32)[:, None]
    )
    (query, point), distances = (
        np.divmod(matches, approx.shape[1]),
        approx.ravel()[matches],
    )
    counts = np.bincount(query, minlength=len(rows))
    nearest = np.full((len(rows), 2 * k), np.inf)
    position = np.arange(len(matches)) - (counts.cumsum() - counts)[query]
    nearest[query, position % (2 * k)] = distances
    if (overflow_rows := np.flatnonzero(counts > 2 * k)).size:
        nearest[overflow_rows] = np.partition(approx[overflow_rows], k - 1, axis=1)[
            :, : 2 * k
        ]
    upper_bounds[rows] = np.sort(
        np.hstack([upper_bounds[rows], nearest + error[:, None]])
    )[:, :k]
    bounds[rows] = np.minimum(bounds[rows], upper_bounds[rows, -1])
    lower_bounds = distances - error[query]
    in_range = lower_bounds <= bounds[rows[query]] * MARGIN
    return rows[query[in_range]], point[in_range], lower_bounds[in_range]


def _approx_distances(
    box: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query indices, approximate squared distances to a leaf's points, and per-query error bounds."""
    varying_axes = (box != box[0]).any(axis=0)
    center = np.where(varying_axes, box.mean(axis=0), box[0])
    points = box - center
    query_points = queries[rows] - center
    point_norms = np.einsum("ij,ij->i", points, points)
    query_norms = np.einsum("ij,ij->i", query_points, query_points)
    right = np.column_stack(
        [-2 * points[:, varying_axes], point_norms, np.ones(len(points))]
    ).astype(np.float32)
    left = np.column_stack(
        [query_points[:, varying_axes], np.ones(len(query_points)), query_norms]
    ).astype(np.float32)
    error = (
        2
        * (left.shape[1] + 2)
        * np.finfo(np.float32).eps
        * (query_norms + point_norms.max())
        + 1e-30
    )
    block_size = max(1, DISTANCES_PER_BLOCK // len(box))
    for start in range(0, len(rows), block_size):
        block = slice(start, start + block_size)
        yield rows[block], left[block] @ right.T, error[block]


def _exact_distances(
    queries: np.ndarray, query: np.ndarray, known: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute each pair's squared distance, rounded to ``TIE_BITS`` so that floating-point error does not break ties."""
    squared_distances = np.empty(len(query))
    block_size = max(1, DISTANCES_PER_BLOCK // known.shape[1])
    for start in range(0, len(query), block_size):
        block = slice(start, start + block_size)
        offsets = queries[query[block]] - known[point[block]]
        squared_distances[block] = np.einsum("ij,ij->i", offsets, offsets)
    mantissa, exponent = np.frexp(squared_distances)
    return np.ldexp(np.rint(np.ldexp(mantissa, TIE_BITS)), exponent - TIE_BITS)
