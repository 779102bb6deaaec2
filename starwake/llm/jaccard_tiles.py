"""Per-tile comparison for the Jaccard join. A tile is a pair of bounded blocks of shingle sets."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from starwake.llm.batches import counts_to_offsets

# A linked set, the smallest set id in its component within the tile, and the number of documents it links to there.
LINK_SCHEMA = "set_id long, root long, n_links long"


class _Block:
    def __init__(self, members: pa.StructArray):
        self.ids = members.field("set_id").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.sets = [
            np.frombuffer(packed, "<i8")
            for packed in members.field("shingles").to_pylist()
        ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])


def compute_signatures(sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Return each set's bitmap signature as a row of 64-bit words. Each shingle flips the bit selected by its hash."""
    bit_offsets = np.repeat(
        np.arange(len(sets)) * n_bits, [len(shingles) for shingles in sets]
    )
    flip_counts = np.bincount(
        bit_offsets + np.concatenate(sets) % n_bits, minlength=len(sets) * n_bits
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sets), -1)


def overlap_upper_bounds(
    signature: np.ndarray, size: int, signatures: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between one set and each of the sets described by ``signatures``.

    Each bit that differs between two signatures implies a shingle that is in only one of the two sets.
    """
    hamming_distances = np.bitwise_count(signatures ^ signature).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))


def count_overlaps(shingles: np.ndarray, other_sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted array ``shingles`` with each of ``other_sets``."""
    flattened = np.concatenate(other_sets)
    is_shared = (
        shingles.take(np.searchsorted(shingles, flattened), mode="clip") == flattened
    )
    return np.add.reduceat(
        is_shared,
        counts_to_offsets([len(other) for other in other_sets])[:-1],
        dtype=np.int64,
    )


def _compute_link_matrix(
    left: _Block, right: _Block, threshold: Fraction
) -> np.ndarray:
    """Return the adjacency matrix of ``left`` (rows) and ``right`` (columns). Pairs within one block appear once."""

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlaps * threshold.denominator
            >= (size_sums - overlaps) * threshold.numerator
        )

    n_bits = 64 * (1 + int(max(left.sizes.max(), right.sizes.max())) // 32)
    right_signatures = compute_signatures(right.sets, n_bits)
    left_signatures = (
        right_signatures if left is right else compute_signatures(left.sets, n_bits)
    )
    link_matrix = np.zeros((len(left.sets), len(right.sets)), bool)
    for row, (shingles, signature, size) in enumerate(
        zip(left.sets, left_signatures, left.sizes)
    ):
        mask = meets_threshold(
            overlap_upper_bounds(signature, size, right_signatures, right.sizes),
            size + right.sizes,
        )
        if left is right:
            mask[row:] = False
        if len(candidates := np.flatnonzero(mask)):
            overlaps = count_overlaps(
                shingles, [right.sets[column] for column in candidates.tolist()]
            )
            link_matrix[row, candidates] = meets_threshold(
                overlaps, size + right.sizes[candidates]
            )
    return link_matrix


def _summarize_links(
    left: _Block, right: _Block, link_matrix: np.ndarray
) -> np.ndarray:
    """Reduce a tile to the three ``LINK_SCHEMA`` columns, with one row per linked set on each side, not per pair."""
    ids, nodes = np.unique(np.concatenate([left.ids, right.ids]), return_inverse=True)
    rows, columns = np.nonzero(link_matrix)
    src = nodes[rows]
    dst = nodes[len(left.ids) + columns]
    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        np.minimum.at(root, dst, root[src])
        root = root[root]
    n_links = np.concatenate([link_matrix @ right.copies, left.copies @ link_matrix])
    return np.stack([ids[nodes], ids[root[nodes]], n_links])[:, n_links > 0]


def compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each tile's ``left`` and ``right`` blocks and yield ``LINK_SCHEMA`` rows.

    A null ``right`` means that the block is compared with itself.
    """
    for batch in batches:
        summaries = [np.empty((3, 0), np.int64)]
        for left_members, right_members in zip(batch["left"], batch["right"]):
            left = _Block(left_members.values)
            right = _Block(right_members.values) if right_members.is_valid else left
            summaries.append(
                _summarize_links(
                    left, right, _compute_link_matrix(left, right, threshold)
                )
            )
        yield pa.record_batch(
            list(np.concatenate(summaries, axis=1)), ["set_id", "root", "n_links"]
        )
