"""Group equal fixed-length substrings using a suffix array and the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values of adjacent suffixes are computed in increasing order by
breadth-first backward search over suffix array intervals (Beller, Gog, Ohlebusch and Schnattinger,
2013). The search stops at the target length. Adjacent suffixes with no LCP value by then share a
prefix of at least that length.
"""

from __future__ import annotations

import numpy as np

from platerun.llm.arrays import run_start_mask, expand_ranges

_SYMBOL_BITS = 9


def compute_substring_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return an equivalence class id for each position.

    Positions share an id if their next ``length`` bytes are in bounds and identical.
    """
    # Reserve zero for the end sentinel so that it sorts before every byte.
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffix_array - 1], length)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_array] = np.cumsum(lcp < length) - 1
    return class_ids[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols.

    A full sort is unnecessary: patterns up to that length can't distinguish the remaining ties.
    """
    num_symbols = len(symbols)
    position_bits = num_symbols.bit_length()
    positions = np.arange(num_symbols)
    ranks = symbols.astype(np.int64)
    rank_bits = _SYMBOL_BITS
    prefix_length = 1
    while True:
        keys = ranks << rank_bits
        keys[: max(num_symbols - prefix_length, 0)] |= ranks[prefix_length:]
        ranks = keys
        rank_bits = 2 * rank_bits
        prefix_length = 2 * prefix_length
        if 2 * rank_bits + position_bits < 64 and prefix_length < depth:
            continue
        if rank_bits + position_bits < 64:
            # Sorting packed (key, position) integers is several times faster than an argsort.
            packed = np.sort(keys << position_bits | positions)
            suffix_array = packed & (1 << position_bits) - 1
            sorted_keys = packed >> position_bits
        else:
            suffix_array = np.argsort(keys)
            sorted_keys = keys[suffix_array]
        is_new_key = run_start_mask(sorted_keys)
        if prefix_length >= depth or is_new_key.all():
            return suffix_array
        ranks[suffix_array], rank_bits = np.cumsum(is_new_key), position_bits


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The suffix just after the interval of a string of ``depth + 1`` symbols has an LCP of at most
    ``depth``, and exactly ``depth`` if no shorter string's interval ended there. Only intervals
    that set a new LCP value are extended, so their count is bounded by the number of suffixes.
    """
    num_suffixes = len(bwt)
    index = _RunLengthIndex(bwt)
    lcp = np.full(num_suffixes + 1, max_lcp, np.int32)
    lcp[[0, num_suffixes]] = -1
    starts = np.array([0])
    ends = np.array([num_suffixes])
    for depth in range(max_lcp):
        starts, ends = index.extend(starts, ends)
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp[:-1]


class _RunLengthIndex:
    """Run-length encoded BWT index. Each run of equal symbols maps to consecutive suffixes."""

    def __init__(self, bwt: np.ndarray) -> None:
        is_run_start = run_start_mask(bwt)
        self._run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._bounds = np.append(np.flatnonzero(is_run_start), len(bwt))
        symbols = bwt[self._bounds[:-1]]
        lengths = np.diff(self._bounds)
        sorted_runs = np.argsort(symbols, kind="stable")
        # LF mapping: a position plus its run's shift locates the suffix that is one symbol longer.
        self._shift = np.empty(len(symbols), np.int64)
        self._shift[sorted_runs] = (
            np.cumsum(lengths[sorted_runs]) - self._bounds[1:][sorted_runs]
        )
        is_same_symbol = ~run_start_mask(symbols[sorted_runs])[1:]
        prev_runs = sorted_runs[:-1][is_same_symbol]
        next_runs = sorted_runs[1:][is_same_symbol]
        self._previous_alike = np.full(len(symbols), -1, np.int32)
        self._next_alike = np.full(len(symbols), len(symbols), np.int32)
        self._previous_alike[next_runs], self._next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all one-symbol backward extensions of disjoint suffix array intervals."""
        first_runs = self._run_of[starts]
        last_runs = self._run_of[ends - 1]
        run_counts = last_runs - first_runs + 1
        runs = expand_ranges(first_runs, run_counts)
        interval_ids = np.repeat(np.arange(len(starts)), run_counts)
        start_indices = np.flatnonzero(
            self._previous_alike[runs] < first_runs[interval_ids]
        )
        end_indices = np.flatnonzero(self._next_alike[runs] > last_runs[interval_ids])
        start_runs = runs[start_indices]
        end_runs = runs[end_indices]
        new_starts = np.maximum(
            self._bounds[start_runs], starts[interval_ids[start_indices]]
        )
        new_ends = np.minimum(
            self._bounds[end_runs + 1], ends[interval_ids[end_indices]]
        )
        # The new intervals are also disjoint, so sorting pairs each start with its end.
        return np.sort(new_starts + self._shift[start_runs]), np.sort(
            new_ends + self._shift[end_runs]
        )
