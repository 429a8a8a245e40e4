"""In-memory suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), run within a single task."""

import numpy as np

from grantmill.llm.arrays import run_start_mask


def sort_suffixes(
    symbols: np.ndarray, depth: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of positive ``symbols`` by their first ``depth`` symbols, or fully if ``depth`` is None.

    Returns the suffix array and each suffix's *bucket pointer*: the index in the suffix array at which its
    bucket of tied suffixes starts.

    Suffixes are initially bucketed by the longest leading q-gram that fits in one machine word. Once a bucket's
    suffixes share a prefix of ``sorted_depth`` symbols, the pointers of the suffixes ``sorted_depth`` positions
    later sort them by that many more. All unresolved buckets are refined together, and the updated pointers are
    the sort keys for the next pass. Singleton buckets are skipped in later passes.
    """
    n = len(symbols)
    depth = n if depth is None else depth
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    sorted_depth = min(63 // bits_per_symbol, depth)
    keys = np.zeros(n, np.int64)
    for offset in range(sorted_depth):
        keys <<= bits_per_symbol
        keys[: max(n - offset, 0)] |= symbols[offset:]

    suffix_array = np.empty(n, np.int64)
    pointers = np.full(n + 1, -1)
    slots = suffixes = np.arange(n)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        suffix_array[slots] = suffixes
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        if sorted_depth >= depth:
            break
        tied = np.flatnonzero(~(is_bucket_start & np.append(is_bucket_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (n + 1) + pointers[np.minimum(suffixes + offset, n)]
        sorted_depth += offset
    return suffix_array, pointers[:n]
