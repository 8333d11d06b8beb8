"""A run-length compressed Burrows-Wheeler transform (BWT) index over a size-limited shard of short byte strings.

Like the r-index (Gagie, Navarro and Prezza, 2018), it stores the BWT runs and samples the suffix array only
at run boundaries. Duplicate strings lengthen existing runs without adding new ones, so a string with a
million copies is sorted once and uses the memory of a single copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Two ranks and a position must fit into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end of ``data``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array using generalized prefix doubling. The last symbol must be unique."""
    size, prefix_len = len(symbols), 1
    start_bits = size.bit_length()
    starts = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - start_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[: max(0, size - offset)] |= ranks[offset:]
        keys <<= start_bits
        keys |= starts
        keys.sort()
        order = (keys & ((1 << start_bits) - 1)).view(np.int64)
        keys >>= start_bits
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_len *= ranks_per_key


class RunIndex:
    """Run-length BWT index over ``copies[i]`` copies of ``texts[i]``, each terminated by its own sentinel."""

    def __init__(self, texts: Sequence[bytes], copies: Sequence[int]):
        data = b"\0".join(texts) + b"\0"
        if len(data) > MAX_SYMBOLS:
            raise ValueError(f"A shard holds at most {MAX_SYMBOLS} bytes")
        self._lengths = np.fromiter(map(len, texts), np.int64)
        self._ends = np.cumsum(self._lengths + 1) - 1
        self.starts = self._ends - self._lengths
        self._end_rows = np.cumsum(copies) - copies

        symbols = np.frombuffer(data, np.uint8).astype(np.uint16) + 1
        symbols[self._ends] = 0
        with_unique_sentinels = symbols.astype(np.int64) + len(texts)
        with_unique_sentinels[self._ends] = np.arange(len(texts))
        order = suffix_array(with_unique_sentinels)

        bwt = symbols[order - 1]
        tails = np.flatnonzero(np.append(bwt[1:] != bwt[:-1], True))
        run_ends = np.cumsum(np.repeat(copies, self._lengths + 1)[order])[tails]
        run_lengths = np.diff(run_ends, prepend=0)
        self._first_rows = run_ends - run_lengths
        self._last_rows = run_ends - 1
        head_samples = order[np.append(0, tails[:-1] + 1)]
        tail_samples = order[tails]

        # LF-mapping (one byte backwards) moves each run as a block to its position among the runs sorted by symbol.
        run_symbols = bwt[tails]
        lf_order = np.argsort(run_symbols, kind="stable")
        self._shifts = np.empty_like(run_ends)
        self._shifts[lf_order] = np.cumsum(run_lengths[lf_order]) - run_ends[lf_order]

        # In that order, each run's tail is next to the following head; their samples give the longest common prefix.
        same_symbol = run_symbols[lf_order[:-1]] == run_symbols[lf_order[1:]]
        prev_runs = lf_order[:-1][same_symbol]
        next_runs = lf_order[1:][same_symbol]
        self._head_matches, self._tail_matches = np.zeros((2, len(tails)), np.int32)
        lcp = self._common_lengths(
            data, tail_samples[prev_runs], head_samples[next_runs]
        )
        self._head_matches[next_runs] = self._tail_matches[prev_runs] = lcp + 1

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._shifts)

    def _common_lengths(
        self, data: bytes, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of positions, comparing eight bytes at a time."""
        words = sliding_uint64(data).copy()
        remaining_bytes = np.repeat(self._ends, self._lengths + 1) - np.arange(
            len(data)
        )
        limits = np.minimum(remaining_bytes[left], remaining_bytes[right])
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff = words[left + offset] ^ words[right + offset]
            lcp[active] = offset + (np.bitwise_count(~diff & (diff - 1)) >> 3).astype(
                np.int64
            )
            offset += 8
            matching = np.flatnonzero(diff == 0)
            matching = matching[limits[active[matching]] > offset]
            active = active[matching]
            left = left[matching]
            right = right[matching]
        return np.minimum(lcp, limits)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring starting there that also occurs elsewhere.

        The result is indexed by ``starts[i]`` plus the byte offset. All texts are traversed backwards through the
        index together, one byte per step. Each tracks its LCP with the previous and next BWT rows, which is
        incremented inside a run and reset from the samples at a run boundary.
        """
        longest_first = np.argsort(-self._lengths, kind="stable")
        rows = self._end_rows[longest_first]
        positions = self._ends[longest_first]
        prev_lcp = next_lcp = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self._ends[-1] + 1, np.int32)
        for num_active in np.searchsorted(
            -self._lengths[longest_first], -np.arange(self._lengths.max())
        ):
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            runs = self._last_rows.searchsorted(rows)
            prev_lcp = np.where(
                rows == self._first_rows[runs],
                self._head_matches[runs],
                prev_lcp[:num_active] + 1,
            )
            next_lcp = np.where(
                rows == self._last_rows[runs],
                self._tail_matches[runs],
                next_lcp[:num_active] + 1,
            )
            match_lengths[positions] = np.maximum(prev_lcp, next_lcp)
            rows = rows + self._shifts[runs]
        return match_lengths
