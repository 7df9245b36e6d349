"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all partitions at each recursion level."""

import numpy as np

from milkshed.llm.texts import sizes_to_offsets, expand_ranges

WORD_BYTES = 8


def multikey_quicksort(
    strings: np.ndarray, group_sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes, comparing ``WORD_BYTES`` at a time. With ``group_sizes``, sort within each contiguous group.

    Each partition is split three ways on one word of a pivot, and only the equal part advances to the next word,
    so a common prefix is never compared twice. Returns the sort order and, for each sorted row, the length in
    words of its longest common prefix (LCP) with the previous row (-1 for the first row of a group).
    """
    n_rows = len(strings)
    width = strings.shape[1] // WORD_BYTES
    words = np.ascontiguousarray(strings).view(">u8").astype(np.uint64).ravel()
    sizes = (
        np.array([n_rows] if n_rows else [], np.int64)
        if group_sizes is None
        else group_sizes
    )
    starts, depths = sizes_to_offsets(sizes)[:-1], np.zeros(len(sizes), np.int64)
    order = np.empty(n_rows, np.int64)
    lcp = np.full(n_rows, width)
    lcp[starts] = -1
    rows, keys, rng = np.arange(n_rows), words[::width], np.random.default_rng(0)

    while len(rows):
        offsets = sizes_to_offsets(sizes)[:-1]
        a, b, c = (
            keys.take(offsets + (sizes * fraction).astype(np.int64))
            for fraction in rng.random(3)
        )
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )
        less, greater = keys < pivots, keys > pivots
        n_less, n_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in (less, greater)
        )
        equal_starts = starts + n_less
        greater_starts = starts + sizes - n_greater
        for boundaries, is_split in (
            (equal_starts, n_less > 0),
            (greater_starts, n_greater > 0),
        ):
            lcp[boundaries.compress(is_split)] = depths.compress(is_split)

        permutation = np.concatenate(
            [np.flatnonzero(mask) for mask in (less, greater, less == greater)]
        )
        rows, keys = rows.take(permutation), keys.take(permutation)
        n_equal = sizes - n_less - n_greater
        next_depths = depths + 1
        equal_slice = slice(len(rows) - n_equal.sum(), None)
        keys[equal_slice] = words.take(
            rows[equal_slice] * width + np.repeat(next_depths, n_equal), mode="clip"
        )
        sizes, starts = np.concatenate([n_less, n_greater, n_equal]), np.concatenate(
            [starts, greater_starts, equal_starts]
        )
        depths = np.concatenate([depths, depths, next_depths])

        unsorted = (sizes > 1) & (depths < width)
        active_rows = np.repeat(unsorted, sizes)
        finished = ~unsorted & (sizes > 0)
        order[expand_ranges(starts.compress(finished), sizes.compress(finished))] = (
            rows.compress(~active_rows)
        )
        rows, keys = rows.compress(active_rows), keys.compress(active_rows)
        sizes, starts, depths = (
            values.compress(unsorted) for values in (sizes, starts, depths)
        )
    return order, lcp
