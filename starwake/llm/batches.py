"""NumPy helpers for processing Arrow batches of text on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 1 << 19
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_ranges(values: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``chunk_bytes`` bytes, each exceeding that by at most one string."""
    if len(values):
        end_offsets = np.cumsum(
            pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        split_points = (
            np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        ).tolist()
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *split_points, len(values)])
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks so that arrays derived from ``column`` stay small regardless of batch size."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_ranges(batch[column]))


def counts_to_offsets(counts) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """A batch of texts tokenized into ASCII-lowercased words, indexed across the batch. Null texts have no words.

    Texts are split on any of the ASCII ``separators``. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        self._starts, self._ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(
            self._starts, counts_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)
        self._hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))

        def hash_block(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts]
                << (8 * np.maximum(starts + 8 - ends, 0)).view(np.uint64)
            )

        lengths = self._ends - self._starts
        hashes = hash_block(self._starts, self._ends) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_group_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[group_idx]
        np.add.at(
            hashes,
            word_idx,
            mix64(
                hash_block(
                    self._starts[word_idx] + 8 * block_idx + 8, self._ends[word_idx]
                )
                + block_idx.view(np.uint64)
            ),
        )
        return mix64(hashes)

    def shingles(self, width: int) -> np.ndarray:
        """Return a signed 64-bit hash of the ``width``-word shingle at each word, truncated at the end of its text."""
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self._hashes)
        )
        hashes = self._hashes.copy()
        for step in range(1, min(width, len(hashes))):
            np.copyto(
                hashes[:-step],
                hashes[:-step] * _HASH_MULTIPLIER + self._hashes[step:],
                where=remaining[:-step] > step,
            )
        return mix64(hashes).view(np.int64)

    def excerpt(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        return (
            self._data[self._starts[start] : self._ends[stop - 1]].split()
            if stop > start
            else []
        )
