"""A distributed random forest of fully grown trees, stored on the executors.

Model size grows with the sample. MLlib sends a histogram per partition and node, which is quadratic in the sample size,
then collects all nodes on the driver and ships them to each scoring task. This module applies the same rules as follows:

1. Features are binned, and rows with identical bins are aggregated into one cell with per-class counts. Each tree
   bootstraps these counts with Poisson draws, which is equivalent to sampling the rows individually.
2. Only the top trees, the few nodes with too many cells for one task, are split using histograms aggregated by Spark.
3. The cells at each terminal node of a top tree are shuffled to one task, which grows a subtree stored in a DataFrame.
4. To score, each distinct cell is routed to one subtree per tree, and the mean vote is joined back to the rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if

from starwake.ml.bins import fit_bins, with_cell
from starwake.ml.branches import (
    LEAF,
    MAX_DEPTH,
    NODE_DTYPE,
    Subtree,
    find_best_splits,
    goes_right,
    grow_subtree,
    build_histogram,
    sample_split_features,
)
from starwake.ml.examples import Examples
from starwake.ml.scaling import Scaler
from starwake.operators.joins import lookup_join_with_counts
from starwake.operators.sampling import balanced_class_weights
from starwake.session import checkpoint, shuffle_partitions

# Maximum number of cells from which one task grows a subtree. Affects memory and speed, but not results.
MAX_SUBTREE_CELLS = 250_000

# Approximate block size for sampling and routing cells. Like the seed, it affects the fitted model.
_CELLS_PER_BLOCK = 25_000

# A top tree's terminal node is a leaf, a subtree root or, during training, a node with too many cells for a subtree.
_BRANCH, _CROWDED = LEAF - 1, LEAF - 2


@dataclass(frozen=True)
class _TopTree:
    """The upper levels of one tree. ``tests`` maps each node to its encoded split or terminal node type."""

    seed: int
    tests: dict[int, int]

    def by_tip(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty terminal node with the indices of the cells routed to it."""
        stack = [(1, np.arange(len(cells)))]
        while stack:
            node, indices = stack.pop()
            if self.tests[node] > LEAF:
                is_right = goes_right(cells[indices], self.tests[node])
                stack += [
                    (2 * node, indices[~is_right]),
                    (2 * node + 1, indices[is_right]),
                ]
            elif len(indices):
                yield node, indices


def _partition_into_blocks(cells_df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``cells_df`` with one block per partition, identically on any cluster, along with the cell count."""
    cells_df = checkpoint(cells_df)
    count = cells_df.count()
    return (
        checkpoint(
            cells_df.repartition(
                count // _CELLS_PER_BLOCK + 1, "cell"
            ).sortWithinPartitions("cell")
        ),
        count,
    )


def _read_block(batches: Iterable[pa.RecordBatch], num_columns: int) -> np.ndarray:
    arrays = (
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
    return np.hstack([np.empty((num_columns, 0), np.int64), *arrays])


def _to_record_batch(**values: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _unpack_array(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _draw_bootstrap_samples(
    batches: Iterable[pa.RecordBatch], top_trees: list[_TopTree]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield one block's bootstrap samples by tree and terminal node. The draws are identical on every pass."""
    block = _read_block(batches, 3)
    for tree, top_tree in enumerate(top_trees):
        draws = np.random.default_rng(
            [top_tree.seed, TaskContext.get().partitionId()]
        ).poisson(block[1:])
        sample = np.vstack([block[0], draws]).compress(draws.any(axis=0), axis=1)
        for node, indices in top_tree.by_tip(sample[0]):
            yield tree, node, sample.take(indices, axis=1)


def _split_large_nodes(
    blocks_df: DataFrame,
    top_trees: list[_TopTree],
    weights: tuple[float, float],
    branch_cells: int,
) -> None:
    """Extend all top trees by one level in a single pass. Only the selected splits are collected on the driver."""
    count_cols = ["negatives", "positives", "cells"]

    def build_partial_histograms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree, node, sample in _draw_bootstrap_samples(batches, top_trees):
            if top_trees[tree].tests[node] == _CROWDED:
                features = sample_split_features(top_trees[tree].seed, np.array([node]))
                slots, counts = build_histogram(
                    sample, np.zeros(sample.shape[1], int), features
                )
                keys = np.full(len(slots), tree), np.full(len(slots), node), slots
                yield pa.record_batch(
                    [*keys, *counts], ["tree", "node", "slot", *count_cols]
                )

    def select_split(histogram: pa.Table) -> pa.Table:
        tree, node, histogram = (
            histogram["tree"][0].as_py(),
            histogram["node"][0].as_py(),
            histogram.sort_by("slot"),
        )
        features = sample_split_features(top_trees[tree].seed, np.array([node]))
        counts = np.stack([histogram[name].to_numpy() for name in count_cols])
        _, splits, child_counts = find_best_splits(
            histogram["slot"].to_numpy(), counts, features, weights
        )
        if not len(splits):
            return pa.table({"tree": [tree], "node": [node], "test": [LEAF]})
        oversized_type = _CROWDED if 2 * node < 1 << MAX_DEPTH else LEAF
        child_types = np.where(child_counts[2] > branch_cells, oversized_type, _BRANCH)
        return pa.table(
            {
                "tree": [tree] * 3,
                "node": [node, 2 * node, 2 * node + 1],
                "test": np.append(splits, child_types),
            }
        )

    partials_df = blocks_df.mapInArrow(
        build_partial_histograms,
        "tree long, node long, slot long, "
        + ", ".join(f"{n} double" for n in count_cols),
    )
    histograms_df = partials_df.groupBy("tree", "node", "slot").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    splits_df = histograms_df.groupBy("tree", "node").applyInArrow(
        select_split, "tree long, node long, test long"
    )
    for tree, node, split in splits_df.collect():
        top_trees[tree].tests[node] = split


def _repartition_by_subtree(df: DataFrame) -> DataFrame:
    # Subtrees are compute-heavy relative to their byte size, so spread them evenly rather than partitioning by size.
    return df.repartition(shuffle_partitions(df.sparkSession), "tree", "node")


def _train_subtrees(
    blocks_df: DataFrame, top_trees: list[_TopTree], weights: tuple[float, float]
) -> DataFrame:
    """Train a subtree for each ``tree`` and terminal ``node``, serialised in the ``branch`` column."""

    def route_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, sample in _draw_bootstrap_samples(batches, top_trees):
            if top_trees[tree].tests[node] == LEAF:
                # A leaf can hold any number of cells, but only needs their class totals.
                sample = np.append(0, sample[1:].sum(axis=1))
            yield _to_record_batch(
                tree=tree, node=node, bag=sample.T.astype("<i8").tobytes()
            )

    def train_subtree(samples: pa.Table) -> pa.Table:
        tree = samples["tree"][0].as_py()
        node = samples["node"][0].as_py()
        subtree = grow_subtree(
            node,
            _unpack_array(samples["bag"], "<i8").reshape(-1, 3).T.copy(),
            top_trees[tree].seed,
            weights,
        )
        return pa.table(
            _to_record_batch(tree=tree, node=node, branch=subtree.tobytes())
        )

    samples_df = _repartition_by_subtree(
        blocks_df.mapInArrow(route_samples, "tree long, node long, bag binary")
    )
    return samples_df.groupBy("tree", "node").applyInArrow(
        train_subtree, "tree long, node long, branch binary"
    )


def _predict_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each block's cells with their subtree. Each subtree row must precede the rows routed to it."""
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            if row["branch"]:
                subtree = Subtree(np.frombuffer(row["branch"], NODE_DTYPE))
            else:
                probs = subtree.shares(np.frombuffer(row["cells"], "<i8")).tobytes()
                yield _to_record_batch(
                    block=row["block"],
                    tree=row["tree"],
                    cells=row["cells"],
                    shares=probs,
                )


def _average_votes(votes: pa.Table) -> pa.Table:
    # Sort first so that floating-point sums are reproducible across runs.
    votes = votes.sort_by("tree")
    cells = pa.array(_unpack_array(votes["cells"], "<i8")).dictionary_encode()
    cell_indices = cells.indices.to_numpy()
    totals = np.bincount(cell_indices, _unpack_array(votes["shares"], "<f8"))
    return pa.table(
        {"cell": cells.dictionary, "mean_vote": totals / np.bincount(cell_indices)}
    )


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted random forest with the scaler used to train it. ``branches`` holds the checkpointed subtrees."""

    scaler: Scaler
    binning: Bucketizer
    trunks: list[_TopTree]
    branches: DataFrame

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``, averaging the leaf probabilities across trees."""
        top_trees = self.trunks

        def route_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (cells,), block_id = (
                _read_block(batches, 1).astype("<i8"),
                TaskContext.get().partitionId(),
            )
            for tree, top_tree in enumerate(top_trees):
                for node, indices in top_tree.by_tip(cells):
                    yield _to_record_batch(
                        tree=tree,
                        node=node,
                        block=block_id,
                        cells=cells[indices].tobytes(),
                    )

        binned_df = with_cell(df, self.scaler, self.binning)
        blocks_df, _ = _partition_into_blocks(binned_df.groupBy("cell").count())
        routed_df = blocks_df.select("cell").mapInArrow(
            route_cells, "tree long, node long, block long, cells binary"
        )
        colocated_df = _repartition_by_subtree(
            self.branches.unionByName(routed_df, allowMissingColumns=True)
        )
        colocated_df = colocated_df.sortWithinPartitions(
            "tree", "node", asc_nulls_first("block")
        )
        votes_df = colocated_df.mapInArrow(
            _predict_subtrees, "block long, tree long, cells binary, shares binary"
        )
        scores_df = checkpoint(
            votes_df.groupBy("block").applyInArrow(
                _average_votes, "cell long, mean_vote double"
            )
        )
        return lookup_join_with_counts(binned_df, scores_df, "cell", blocks_df).select(
            *df.columns, col("mean_vote").alias(output_col)
        )


def train_random_forest(
    examples: Examples,
    scaler: Scaler,
    trees: int,
    branch_cells: int = MAX_SUBTREE_CELLS,
) -> Forest:
    """Fit ``trees`` trees using Gini impurity and balanced class weights, each on its own bootstrap of all examples."""
    examples.require_rows()
    weights = balanced_class_weights(examples.class_sizes)
    binning = fit_bins(examples, scaler, weights)
    class_counts = (
        count_if(col(examples.label) == value).alias(f"class_{value}")
        for value in (0, 1)
    )
    blocks_df, num_cells = _partition_into_blocks(
        with_cell(examples.rows, scaler, binning).groupBy("cell").agg(*class_counts)
    )
    seeds = (
        np.random.default_rng(examples.seed % 2**64)
        .integers(2**63, size=trees)
        .tolist()
    )
    top_trees = [
        _TopTree(seed, {1: _CROWDED if num_cells > branch_cells else _BRANCH})
        for seed in seeds
    ]
    while any(_CROWDED in top_tree.tests.values() for top_tree in top_trees):
        _split_large_nodes(blocks_df, top_trees, weights, branch_cells)
    return Forest(
        scaler,
        binning,
        top_trees,
        checkpoint(_train_subtrees(blocks_df, top_trees, weights)),
    )
