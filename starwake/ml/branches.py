"""Per-task random forest routines: histograms, split selection, and training or evaluating a bounded-size subtree.

A cell is an integer that packs one bin index per feature. A bootstrap sample has one column per cell: the cell and its
negative and positive draw counts for a tree. Node ``n`` has children ``2n`` and ``2n + 1``, and its split (the ``test``
field) is encoded as ``feature * BINS + bin``: higher bins go to the right child.
"""

import math
from itertools import combinations

import numpy as np

from starwake.rules import FEATURES

BIN_BITS = 5
BINS = 1 << BIN_BITS
MAX_DEPTH = 30
LEAF = -1

# A subtree's nodes are sorted by ID (``number``). ``share`` is the node's weighted fraction of positives.
NODE_DTYPE = np.dtype([("number", "<u4"), ("test", "<i2"), ("share", "<f8")])

_FEATURES_PER_SPLIT = math.ceil(math.sqrt(len(FEATURES)))
_FEATURE_SUBSETS = np.array(
    list(combinations(range(len(FEATURES)), _FEATURES_PER_SPLIT))
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sample_split_features(tree_seed: int, node_ids: np.ndarray) -> np.ndarray:
    """Sample one row of candidate split features per node. Sampling is hash-based, so it is identical across tasks."""
    hashes = node_ids.astype(np.uint64) + np.uint64(tree_seed)
    for _ in range(3):
        hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
    return _FEATURE_SUBSETS[(hashes >> 32) % len(_FEATURE_SUBSETS)]


def goes_right(cells: np.ndarray, splits: np.ndarray | int) -> np.ndarray:
    """Return a mask of the cells that their split routes to the right child."""
    return (cells >> (splits >> BIN_BITS) * BIN_BITS) & (BINS - 1) > splits & (BINS - 1)


def build_histogram(
    sample: np.ndarray, node_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty slots, sorted by node, feature and bin, and rows of their negative, positive and cell counts.

    ``node_indices`` maps each cell to its node's row in ``features``.
    """
    bins = (sample[0] >> (features.T * BIN_BITS).take(node_indices, axis=1)) & (
        BINS - 1
    )
    slots = (
        bins
        + node_indices * (_FEATURES_PER_SPLIT * BINS)
        + np.arange(_FEATURES_PER_SPLIT)[:, None] * BINS
    ).ravel()
    cell_counts = np.bincount(slots)
    occupied = np.flatnonzero(cell_counts > 0)
    class_counts = [
        np.bincount(slots, np.tile(draws.astype(float), _FEATURES_PER_SPLIT))[occupied]
        for draws in sample[1:]
    ]
    return occupied, np.stack([*class_counts, cell_counts[occupied]])


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(values, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(values))


def find_best_splits(
    slots: np.ndarray,
    counts: np.ndarray,
    features: np.ndarray,
    weights: tuple[float, float],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, best splits and child counts of the nodes whose Gini impurity can be reduced."""
    starts, lengths = _find_runs(slots >> BIN_BITS)
    cumulative = counts.cumsum(axis=1)
    left = cumulative - (cumulative[:, starts] - counts[:, starts]).repeat(
        lengths, axis=1
    )
    right = cumulative[:, starts + lengths - 1].repeat(lengths, axis=1) - cumulative
    weight_products = (left[0] * weights[0] + left[1] * weights[1]) * (
        right[0] * weights[0] + right[1] * weights[1]
    )
    # For binary labels, this equals the impurity decrease up to a constant factor per node.
    gains = (left[0] * right[1] - left[1] * right[0]) ** 2 / np.where(
        weight_products > 0, weight_products, 1
    )
    node_indices = slots // (_FEATURES_PER_SPLIT * BINS)
    starts, lengths = _find_runs(node_indices)
    best = np.flatnonzero(
        (gains == np.maximum.reduceat(gains, starts).repeat(lengths)) & (gains > 0)
    )
    best = best[_find_runs(node_indices[best])[0]]
    splits = features.ravel()[slots[best] >> BIN_BITS] * BINS + slots[best] % BINS
    return (
        node_indices[best],
        splits,
        np.stack([left[:, best], right[:, best]], axis=2).reshape(len(counts), -1),
    )


def grow_subtree(
    root_id: int, sample: np.ndarray, tree_seed: int, weights: tuple[float, float]
) -> np.ndarray:
    """Grow the subtree at ``root_id`` level by level until no split reduces impurity or ``MAX_DEPTH`` is reached."""
    node_ids = np.array([root_id])
    counts = sample[1:].sum(axis=1, keepdims=True)
    node_indices = np.zeros(sample.shape[1], int)
    levels = []
    while len(node_ids):
        level = np.empty(len(node_ids), NODE_DTYPE)
        level["number"], level["test"] = node_ids, LEAF
        level["share"] = (
            counts[1] * weights[1] / (counts[0] * weights[0] + counts[1] * weights[1])
        )
        levels.append(level)
        splittable = np.flatnonzero(
            (counts[0] > 0) & (counts[1] > 0) & (node_ids < 1 << MAX_DEPTH)
        )
        if not len(splittable):
            break
        sample, node_indices = _select_node_cells(sample, node_indices, splittable)
        features = sample_split_features(tree_seed, node_ids[splittable])
        split_nodes, splits, counts = find_best_splits(
            *build_histogram(sample, node_indices, features), features, weights
        )
        level["test"][splittable[split_nodes]] = splits
        sample, node_indices = _select_node_cells(sample, node_indices, split_nodes)
        node_indices = 2 * node_indices + goes_right(sample[0], splits[node_indices])
        node_ids = (2 * node_ids[splittable[split_nodes], None] + [0, 1]).ravel()
    return _prune_levels(levels)


def _select_node_cells(
    sample: np.ndarray, node_indices: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells in the ``selected`` nodes, with their node indices remapped to positions in ``selected``."""
    index_map = np.full(node_indices.max() + 1, -1)
    index_map[selected] = np.arange(len(selected))
    node_indices = index_map[node_indices]
    mask = node_indices >= 0
    return (
        (sample, node_indices)
        if mask.all()
        else (sample.compress(mask, axis=1), node_indices[mask])
    )


def _prune_levels(levels: list[np.ndarray]) -> np.ndarray:
    """Merge sibling leaves that predict the same class, as MLlib does, and concatenate the levels into a subtree."""
    for depth in reversed(range(1, len(levels))):
        parents = levels[depth - 1]
        siblings = levels[depth].reshape(-1, 2)
        prunable = (siblings["test"] == LEAF).all(axis=1) & np.equal(
            *(siblings["share"] > 0.5).T
        )
        parents["test"][np.flatnonzero(parents["test"] != LEAF)[prunable]] = LEAF
        levels[depth] = siblings[~prunable].ravel()
    return np.concatenate(levels)


class Subtree:
    """A subtree from ``grow_subtree``, indexed for prediction."""

    def __init__(self, nodes: np.ndarray):
        node_ids = nodes["number"].astype(np.int64)
        self._left = node_ids.searchsorted(2 * node_ids)
        self._tests = nodes["test"].astype(np.int64)
        self._shares = nodes["share"].copy()

    def shares(self, cells: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of the leaf that each cell reaches."""
        node_indices = np.zeros(len(cells), int)
        active = np.arange(len(cells))
        while len(active := active[self._tests[node_indices[active]] != LEAF]):
            current_nodes = node_indices[active]
            node_indices[active] = self._left[current_nodes] + goes_right(
                cells[active], self._tests[current_nodes]
            )
        return self._shares[node_indices]
