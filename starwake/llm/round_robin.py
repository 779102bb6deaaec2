"""Deficit round-robin over token queues, with random access to any point in the schedule.

In every cycle each queue, in order, adds its quantum to its deficit and sends a token if the deficit has reached one.
Empty queues are skipped, so their share goes to the others. After ``c`` cycles a queue has therefore sent
``min(total, floor(c * quantum))`` tokens, and the fractional remainder is its deficit. This closed form lets any task
compute the deficits carried over from earlier windows and partitions without waiting for them.
"""

from collections.abc import Sequence

import numpy as np

from starwake.llm.batches import expand_group_indices


class RoundRobinSchedule:
    """Weighted schedule filling windows of ``window`` tokens from queues of ``totals`` tokens. Weights must be > 0."""

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self._totals = np.array(totals, np.int64)
        self._window = window
        self._quanta = np.array(weights, float) / max(weights, default=1)
        self._cycles = int(np.max(self._totals / self._quanta, initial=0)) + 2
        if self._cycles >= 2**52:
            raise ValueError("the weights are too far apart to be scheduled exactly")

    def _sent_after(self, cycles: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._totals, (cycles[:, None] * self._quanta).astype(np.int64)
        )

    def sent_before(self, windows: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue (columns) has sent at the start of each of ``windows`` (rows)."""
        starts = windows * self._window
        low = np.zeros(len(windows), np.int64)
        high = np.full(len(windows), self._cycles + 1)
        while (high - low > 1).any():
            mid = (low + high) // 2
            finished = self._sent_after(mid).sum(axis=1) <= starts
            low = np.where(finished, mid, low)
            high = np.where(finished, high, mid)
        sent = self._sent_after(low)
        # The window starts partway through the next cycle, so add the tokens of the queues that have already sent.
        pending = self._sent_after(low + 1) - sent
        return sent + np.clip(
            (starts - sent.sum(axis=1))[:, None] - (pending.cumsum(axis=1) - pending),
            0,
            pending,
        )

    def pieces(
        self, queues: np.ndarray, doc_starts: np.ndarray, doc_lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Split documents at window boundaries, given each one's queue, start offset in that queue and token count.

        Returns, per piece, the ``document`` index, the ``start`` and ``length`` within that document, and the
        ``sequence_id`` and ``offset`` it is packed at. Each queue's tokens are contiguous within a window.
        """
        quanta = self._quanta[queues]
        first_window = (
            self._sent_after(np.maximum(np.floor(doc_starts / quanta) - 1, 0)).sum(
                axis=1
            )
            // self._window
        )
        last_window = (
            self._sent_after(np.ceil((doc_starts + doc_lengths) / quanta) + 1).sum(
                axis=1
            )
            // self._window
        )
        doc_index, step = expand_group_indices(last_window - first_window + 1)
        windows = first_window[doc_index] + step
        queue = queues[doc_index]
        doc_start = doc_starts[doc_index]

        boundaries = np.union1d(windows, windows + 1)
        sent = self.sent_before(boundaries)
        row = np.searchsorted(boundaries, windows)
        sent_by_earlier_queues = sent.cumsum(axis=1) - sent
        start = np.maximum(sent[row, queue], doc_start)
        end = np.minimum(sent[row + 1, queue], doc_start + doc_lengths[doc_index])
        queue_offset = (
            sent_by_earlier_queues[row + 1, queue] - sent_by_earlier_queues[row, queue]
        )
        columns = {
            "document": doc_index,
            "start": start - doc_start,
            "length": end - start,
            "sequence_id": windows,
            "offset": queue_offset + start - sent[row, queue],
        }
        return {name: values[end > start] for name, values in columns.items()}
