"""A run-length compressed Burrows-Wheeler index (r-index) over one shard of texts.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020). The suffix array is only needed during construction: the index
stores a few integers per run of equal symbols, and duplicate texts add almost no runs.
"""

from collections.abc import Iterator

import numpy as np

from motewatch.llm.blocks import TextBlock, counts_to_bounds, bounds_to_group_ids


class RunIndex:
    """An index over a block's texts, each followed by its own terminator.

    Positions include the terminators, so position ``p`` in text ``i`` is block byte ``p - i``.
    """

    def __init__(self, block: TextBlock) -> None:
        self.terminators = block.bounds[1:] + np.arange(len(block))
        self._text_lengths = np.diff(block.bounds)
        symbols = np.insert(block.data.astype(np.int16) + 1, block.bounds[1:], 0)
        suffix_array = _build_suffix_array(symbols, self.terminators)
        bwt = symbols[suffix_array - 1]

        self._run_starts = np.flatnonzero(np.diff(bwt, prepend=-1) != 0)
        run_lengths = np.diff(self._run_starts, append=len(bwt))
        run_symbols = bwt[self._run_starts]
        first_samples = suffix_array[self._run_starts]
        last_samples = suffix_array[self._run_starts + run_lengths - 1]

        # The LF mapping shifts each run as a whole to its position among the sorted runs.
        by_symbol = np.argsort(run_symbols, kind="stable")
        self._row_shift = np.empty_like(by_symbol)
        self._row_shift[by_symbol] = counts_to_bounds(run_lengths[by_symbol])[:-1]
        self._row_shift -= self._run_starts

        # Once mapped, a run starts after the previous run's last row, or after the last terminator.
        runs = by_symbol[run_symbols[by_symbol] > 0]
        predecessors = np.append(self.terminators[-1], last_samples[runs] - 1)[:-1]
        self._match_place, self._match_length = np.zeros((2, len(by_symbol)), np.int64)
        self._match_place[runs] = predecessors
        self._match_length[runs] = self._common_lengths(
            block, first_samples[runs] - 1, predecessors
        )

    @property
    def run_count(self) -> int:
        return len(self._run_starts)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all texts backwards through the index, one byte of each per step.

        Each step yields suffix positions, the positions of their lexicographic predecessors, and
        their longest common prefix (LCP) lengths, which no smaller suffix exceeds. Inside a run the
        previous match grows by one byte. At the start of a run it is reset from the samples.
        """
        row = np.argsort(-self._text_lengths, kind="stable")
        steps = np.arange(self._text_lengths.max())
        active_counts = np.searchsorted(-self._text_lengths[row], -steps)
        position = self.terminators[row]
        match = self.terminators[row - 1]
        length = np.zeros_like(row)
        for count in active_counts:
            row = row[:count]
            run = np.searchsorted(self._run_starts, row, "right") - 1
            is_run_start = row == self._run_starts[run]
            row = row + self._row_shift[run]
            position = position[:count] - 1
            match = np.where(is_run_start, self._match_place[run], match[:count] - 1)
            length = np.where(is_run_start, self._match_length[run], length[:count] + 1)
            yield position, match, length

    def _common_lengths(
        self, block: TextBlock, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length for each pair of positions, comparing eight bytes at a time."""
        text_ids = bounds_to_group_ids(counts_to_bounds(self._text_lengths + 1))
        left_ids = text_ids[left]
        right_ids = text_ids[right]
        max_lcp = np.minimum(
            self.terminators[left_ids] - left, self.terminators[right_ids] - right
        )
        left = left - left_ids
        right = right - right_ids
        octets = block.octets()
        lcp = np.zeros_like(max_lcp)
        pending = np.arange(len(max_lcp))
        while len(pending):
            offset = lcp[pending]
            difference = (
                octets[left[pending] + offset] ^ octets[right[pending] + offset]
            )
            offset += np.bitwise_count(~difference & (difference - 1)) >> 3
            lcp[pending] = offset
            pending = pending[(difference == 0) & (offset < max_lcp[pending])]
        return np.minimum(lcp, max_lcp)


def _build_suffix_array(symbols: np.ndarray, terminators: np.ndarray) -> np.ndarray:
    """Build the suffix array by generalised prefix doubling. Terminators sort first, in text order.

    Each round sorts by as many ranks from the previous round as fit in one integer (at least two).
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    rank = symbols.astype(np.int32) + len(terminators)
    rank[terminators] = np.arange(len(terminators))
    keys, order = np.empty((2, size), np.int64)
    sorted_ranks = np.zeros(size, np.int32)
    max_rank = int(rank.max())
    prefix_length = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys[:] = rank
        for offset in range(
            prefix_length, prefix_length * max(ranks_per_key, 2), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= rank[offset:]
        if ranks_per_key >= 2:
            # Sorting keys with the position packed in is several times faster than argsort.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            np.bitwise_and(keys, (1 << position_bits) - 1, out=order)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        np.not_equal(keys[1:], keys[:-1], out=sorted_ranks[1:])
        max_rank = int(np.cumsum(sorted_ranks, out=sorted_ranks)[-1])
        if max_rank == size - 1:
            return order
        rank[order], prefix_length = sorted_ranks, prefix_length * max(ranks_per_key, 2)
