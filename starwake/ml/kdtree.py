"""A k-d tree for nearest-neighbour search, used to partition the space into cells for Spark and to search each cell."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_POINTS_PER_LEAF = 64
_QUERIES_PER_STEP = 1024


class Cut(NamedTuple):
    """An internal node: points with ``point[axis] <= at`` go to ``low``. Leaves are represented by integer IDs."""

    axis: int
    at: float
    low: "Cut | int"
    high: "Cut | int"


def build_tree(points: np.ndarray, leaf_size: int, min_leaf_size: int = 1) -> Cut | int:
    """Recursively bisect ``points`` on the highest-variance axis until at most ``leaf_size`` remain or no split exists."""
    num_leaves = 0

    def build_node(subset: np.ndarray) -> Cut | int:
        nonlocal num_leaves
        if len(subset) > max(leaf_size, 2 * min_leaf_size):
            # Count features have many ties, which a split cannot separate. Use unbalanced splits only as a fallback.
            for min_child_size in (
                max(len(subset) // 10, min_leaf_size),
                min_leaf_size,
            ):
                for axis in np.argsort(-subset.std(axis=0)):
                    values = np.sort(subset[:, axis])
                    candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
                    candidates = candidates[
                        (candidates >= min_child_size)
                        & (candidates <= len(subset) - min_child_size)
                    ]
                    if len(candidates):
                        split_index = candidates[
                            np.argmin(np.abs(candidates - len(subset) / 2))
                        ]
                        threshold = min(
                            (values[split_index - 1] + values[split_index]) / 2,
                            np.nextafter(values[split_index], -np.inf),
                        )
                        is_low = subset[:, axis] <= threshold
                        return Cut(
                            int(axis),
                            float(threshold),
                            build_node(subset[is_low]),
                            build_node(subset[~is_low]),
                        )
        num_leaves += 1
        return num_leaves - 1

    return build_node(points)


def find_leaves_within_radius(
    tree: Cut | int, points: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points whose search radius reaches its region."""

    def descend(
        node: Cut | int, indices: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if not len(indices):
            return
        if isinstance(node, int):
            yield node, indices
            return
        signed_distances = points[indices, node.axis] - node.at
        for child, axis_offsets in (
            (node.low, signed_distances),
            (node.high, -signed_distances),
        ):
            child_offsets = offsets.copy()
            child_offsets[:, node.axis] = np.maximum(
                offsets[:, node.axis], axis_offsets
            )
            within_radius = (
                np.sqrt(np.einsum("ni,ni->n", child_offsets, child_offsets))
                <= radii[indices]
            )
            yield from descend(
                child, indices[within_radius], child_offsets[within_radius]
            )

    return descend(tree, np.arange(len(points)), np.zeros(points.shape))


def group_by_leaf(
    tree: Cut | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf with the indices of the points it contains."""
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
        else:
            is_low = points[indices, node.axis] <= node.at
            stack += [(node.low, indices[is_low]), (node.high, indices[~is_low])]


def assign_leaves(tree: Cut | int, points: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf that contains each point."""
    leaves = np.empty(len(points), np.int32)
    for leaf, indices in group_by_leaf(tree, points):
        leaves[indices] = leaf
    return leaves


def find_nearest(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points, nearest first.

    Points outside a query's radius may be omitted. Missing neighbours have an infinite distance.
    """
    tree = build_tree(points, _POINTS_PER_LEAF, k)
    indices_by_leaf = dict(group_by_leaf(tree, points))
    query_leaves = assign_leaves(tree, queries)
    distances = np.full((len(queries), k), np.inf)
    neighbour_indices = np.zeros((len(queries), k), int)

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        # Correlated features leave most of a leaf's region empty, so its points' bounding box prunes many queries.
        leaf_points = points[indices_by_leaf[leaf]]
        box_offsets = queries[query_indices]
        box_offsets = box_offsets - box_offsets.clip(
            leaf_points.min(axis=0), leaf_points.max(axis=0)
        )
        query_indices = query_indices[
            np.sqrt(np.einsum("ni,ni->n", box_offsets, box_offsets))
            <= distances[query_indices, -1]
        ]
        for start in range(0, len(query_indices), _QUERIES_PER_STEP):
            batch = query_indices[start : start + _QUERIES_PER_STEP]
            offsets = queries[batch, None, :] - leaf_points
            candidate_distances = np.sqrt(np.einsum("qpi,qpi->qp", offsets, offsets))
            has_closer = (candidate_distances < distances[batch, -1:]).any(axis=1)
            batch = batch[has_closer]
            candidate_distances = np.hstack(
                [distances[batch], candidate_distances[has_closer]]
            )
            candidate_indices = np.hstack(
                [
                    neighbour_indices[batch],
                    np.tile(indices_by_leaf[leaf], (len(batch), 1)),
                ]
            )
            top_k = np.argsort(candidate_distances, axis=1, kind="stable")[:, :k]
            distances[batch] = np.take_along_axis(candidate_distances, top_k, 1)
            neighbour_indices[batch] = np.take_along_axis(candidate_indices, top_k, 1)
            search_radii[batch] = np.minimum(search_radii[batch], distances[batch, -1])

    search_radii = radii.copy()
    for leaf, query_indices in group_by_leaf(tree, queries):
        search_leaf(leaf, query_indices)
    for leaf, query_indices in find_leaves_within_radius(tree, queries, search_radii):
        search_leaf(leaf, query_indices[query_leaves[query_indices] != leaf])
    return distances, neighbour_indices
