"""Vectorized binary search over an in-memory suffix array, run within a single task."""

import numpy as np


def narrow_suffix_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    depth: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each ``[low, high)`` range of ``suffix_array`` to the suffixes with the target symbol at ``depth``."""

    def lower_bound(keys: np.ndarray, start: np.ndarray) -> np.ndarray:
        start, end = start.copy(), high.copy()
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) // 2
            is_less = symbols[suffix_array[middle] + depth[active]] < keys[active]
            start[active[is_less]], end[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
            active = active[start[active] < end[active]]
        return start

    low = lower_bound(targets, low)
    return low, lower_bound(targets + 1, low)


def extend_matches(
    text: np.ndarray,
    text_starts: np.ndarray,
    queries: np.ndarray,
    query_starts: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and first position of the longest match in ``text`` for each of ``query_starts``.

    The starts must list every position on either side where a window of ``width`` symbols also occurs on the other
    side, and neither array may end in such a window. Any longer match lies within the runs these windows cover,
    so only those runs are searched.

    Substrings of length 1, 2, 4, ... are ranked by prefix doubling and compared by rank, longest first. A match of
    any length therefore takes a logarithmic number of steps, and its occurrences are never enumerated.
    """
    text_positions, text_runs, max_text_run = _extract_covered_runs(
        text, text_starts, width, separator=-1
    )
    query_positions, query_runs, max_query_run = _extract_covered_runs(
        queries, query_starts, width, separator=-2
    )
    ranks = _prefix_doubling_ranks(
        np.concatenate((text_runs, query_runs)), min(max_text_run, max_query_run)
    )
    suffix_array = np.argsort(ranks[-1][: len(text_positions)])
    query_offsets = len(text_positions) + np.searchsorted(query_positions, query_starts)
    _, unique_idx, inverse = np.unique(
        ranks[-1][query_offsets], return_index=True, return_inverse=True
    )
    query_offsets = query_offsets[unique_idx]

    depth = np.zeros_like(query_offsets)
    low = np.zeros_like(query_offsets)
    high = np.full_like(query_offsets, len(suffix_array))
    for level in reversed(range(len(ranks) - 1)):
        start, end = narrow_suffix_ranges(
            ranks[level],
            suffix_array,
            ranks[level][query_offsets + depth],
            depth,
            low,
            high,
        )
        found = start < end
        low[found], high[found] = start[found], end[found]
        depth[found] += 1 << level
    return (
        depth[inverse],
        text_positions[_range_minimum(suffix_array, low, high)][inverse],
    )


def _extract_covered_runs(
    symbols: np.ndarray, starts: np.ndarray, width: int, separator: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the positions and symbols the windows cover, with a separator after each run, and the max run length."""
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(symbols))
        for positions in (starts, starts + width)
    )
    covered = np.cumsum(start_counts - end_counts) > 0
    positions = np.flatnonzero(covered | np.roll(covered, 1))
    run_ends = np.flatnonzero(~covered[positions])
    return (
        positions,
        np.where(covered, symbols, separator)[positions],
        int(np.diff(run_ends, prepend=-1).max()) - 1,
    )


def _prefix_doubling_ranks(symbols: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Rank the substring at each position for lengths 1, 2, 4, ... up to the first length above ``max_length``."""
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    for level in range(max_length.bit_length()):
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[: -(1 << level)] += ranks[-1][1 << level :] + 1
        ranks.append(np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32))
    return ranks


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each ``[low, high)`` range, using a sparse table built one level at a time."""
    minima, sizes = np.zeros_like(low), high - low
    for level in range(int(sizes.max()).bit_length()):
        at_level, length = sizes >> level == 1, 1 << level
        minima[at_level] = np.minimum(
            values[low[at_level]], values[high[at_level] - length]
        )
        values = np.minimum(values[:-length], values[length:])
    return minima
