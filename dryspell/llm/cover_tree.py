"""Cover trees over normalized vectors, with dual-tree traversal (Beygelzimer, Kakade and Langford, 2006).

Distances are Euclidean between unit vectors, so cosine similarity c corresponds to distance sqrt(2 - 2c).
"""

import math
from collections.abc import Iterator

import numpy as np

# Safety margin for distance bounds, far larger than any floating-point rounding error.
DISTANCE_TOLERANCE = 1e-6

_LEAF_SIZE = 16
_MIN_RADIUS = 1e-4
_ROWS_PER_BATCH = 128


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all [start, stop) ranges."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class CoverTree:
    """Cover tree over non-zero vectors, permuted by `order` so that each node spans the range [`start`, `stop`).

    A node's first vector is its centre, and all of its vectors lie within `radius` of it. Its children cover it at
    half its level's radius, their centres are separated by more than that, and the first child inherits the centre.
    Node 0 is the root. A singleton node is its own child.
    """

    def __init__(self, vectors: np.ndarray):
        points = normalize_vectors(vectors)
        self.order = np.arange(len(points))
        ranges = [(0, len(points))]
        radii = []
        children = []
        for node, (start, stop) in enumerate(ranges):
            if stop - start == 1:
                radii.append(0.0)
                children.append((node, node + 1))
                continue
            members = self.order[start:stop]
            radii.append(
                float(cosine_to_distance((points[members] @ points[members[0]]).min()))
            )
            centres = _assign_child_centres(points[members], radii[-1])
            sort_order = np.argsort(centres, kind="stable")
            self.order[start:stop] = members[sort_order]
            bounds = (
                start
                + np.flatnonzero(np.diff(centres[sort_order], prepend=-1, append=-1))
            ).tolist()
            children.append((len(ranges), len(ranges) + len(bounds) - 1))
            ranges += zip(bounds, bounds[1:])
        self.points, self.vectors, self.radius = (
            points[self.order],
            _rescale_vectors(vectors)[self.order],
            np.array(radii),
        )
        self.start, self.stop = np.array(ranges).T
        self._children = np.array(children).T

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return expand_ranges(*self._children[:, nodes])

    def is_single(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes] == 1


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of left and right nodes whose vector pairs all have cosine similarity >= `threshold`.

    Each matching vector pair belongs to exactly one node pair. A node pair is pruned if its covering radii rule out
    any match, yielded without descending if they guarantee a match, and otherwise expanded into its children.
    """
    max_dist = cosine_to_distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        centres = right.points[right.start[right_nodes]]
        radii = right.radius[right_nodes]
        for batch in np.split(
            left_nodes, range(_ROWS_PER_BATCH, len(left_nodes), _ROWS_PER_BATCH)
        ):
            cosines = left.points[left.start[batch]] @ centres.T
            rows, cols = np.nonzero(
                2 - 2 * cosines
                <= np.square(
                    left.radius[batch, None] + max_dist + DISTANCE_TOLERANCE + radii
                )
            )
            left_ids = batch[rows]
            right_ids = right_nodes[cols]
            is_match = (
                cosine_to_distance(cosines[rows, cols])
                + left.radius[left_ids]
                + right.radius[right_ids]
                <= max_dist - DISTANCE_TOLERANCE
            )
            is_singleton_pair = left.is_single(left_ids) & right.is_single(right_ids)
            for i in np.flatnonzero(is_singleton_pair & ~is_match):
                left_vec = left.vectors[left.start[left_ids[i]]]
                right_vec = right.vectors[right.start[right_ids[i]]]
                is_match[i] = _cosine_similarity(left_vec, right_vec) >= threshold
            yield left_ids[is_match], right_ids[is_match]

            should_expand = ~is_match & ~is_singleton_pair
            parents, group_starts = np.unique(
                left_ids[should_expand], return_index=True
            )
            for node, candidates in zip(
                parents[:, None], np.split(right_ids[should_expand], group_starts[1:])
            ):
                stack.append((left.children(node), right.children(candidates)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Compute cosine similarity for borderline pairs, using `fsum` so the result is independent of batching."""
    return math.fsum(left * right) / math.sqrt(
        math.fsum(left * left) * math.fsum(right * right)
    )


def _assign_child_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's centre at the first level below `radius` that has multiple centres."""
    if len(points) <= _LEAF_SIZE or radius < _MIN_RADIUS:
        return np.arange(len(points))
    level_radius = 2.0 ** math.floor(math.log2(radius))
    while not (centres := _greedy_cover(points, level_radius)).any():
        level_radius /= 2
    return centres


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign centres greedily: each uncovered point becomes the centre of all uncovered points within `radius`."""
    centres = np.arange(len(points))
    uncovered = np.arange(len(points))
    while len(uncovered):
        within_radius = (
            points[uncovered[:_ROWS_PER_BATCH]] @ points[uncovered].T
            >= 1 - radius**2 / 2
        )
        is_unassigned = np.ones(len(uncovered), bool)
        for candidate in np.flatnonzero(within_radius.sum(axis=1) > 1):
            if is_unassigned[candidate]:
                centres[uncovered[within_radius[candidate] & is_unassigned]] = (
                    uncovered[candidate]
                )
                is_unassigned &= ~within_radius[candidate]
        is_unassigned[:_ROWS_PER_BATCH] = False
        uncovered = uncovered[is_unassigned]
    return centres
