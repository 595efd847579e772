"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across a task's groups.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. Remaining
ties share a long common prefix, where quicksort would keep comparing equal bytes. They are sorted
with a blind trie instead, whose nodes store only the position of the first mismatch.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    bounds_from_mask,
    bounds_from_sizes,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    run_bounds,
)

_SHALLOW_BYTES = 16


def sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, group_bounds: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the `suffixes` of `text` by their first `depth` bytes within each group.

    `group_bounds` are offsets into `suffixes`, and each suffix must be at least `depth` bytes long.
    Return the sort permutation and the bounds of its runs of suffixes whose first `depth` bytes are
    equal.
    """
    order = np.arange(len(suffixes))
    is_range_start = np.zeros(len(suffixes), bool)
    is_range_start[group_bounds[:-1]] = True
    shallow_depth = min(_SHALLOW_BYTES, depth // 8 * 8)
    _multikey_quicksort(
        sliding_uint64(text, ">").astype(np.uint64),
        suffixes,
        order,
        is_range_start,
        shallow_depth,
    )
    if shallow_depth < depth:
        _blind_tries(
            sliding_window_view(text[shallow_depth:], depth - shallow_depth),
            suffixes,
            order,
            is_range_start,
        )
    return order, bounds_from_mask(is_range_start)


def _multikey_quicksort(
    keys: np.ndarray,
    suffixes: np.ndarray,
    order: np.ndarray,
    is_range_start: np.ndarray,
    max_depth: int,
) -> None:
    """Three-way partition each range on an 8-byte pivot; ties advance to the next 8 bytes."""
    rng = np.random.default_rng(0)
    starts, sizes = _get_tied_ranges(is_range_start)
    depths = np.zeros_like(starts)
    while (is_unsorted := (sizes > 1) & (depths < max_depth)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = parent_indices(sizes)
        sort_keys = keys[suffixes[order[positions]] + depths[range_ids]]
        pivots = sort_keys[bounds_from_sizes(sizes)[:-1] + rng.integers(sizes)][
            range_ids
        ]
        partition_ids = 3 * range_ids + (sort_keys >= pivots) + (sort_keys > pivots)
        starts, sizes, unique_partition_ids = _partition_suffixes(
            order, is_range_start, positions, partition_ids
        )
        parents, sides = np.divmod(unique_partition_ids, 3)
        depths = depths[parents] + 8 * (sides == 1)


def _blind_tries(
    tail_windows: np.ndarray,
    suffixes: np.ndarray,
    order: np.ndarray,
    is_range_start: np.ndarray,
) -> None:
    """Sort tied ranges by building their blind tries top-down, one level of all tries at a time.

    A node skips to the first byte at which its suffixes differ and has a child for each value of
    that byte. Children are stored in order, so the leaves end up sorted.
    """
    starts, sizes = _get_tied_ranges(is_range_start)
    while (is_tied := sizes > 1).any():
        starts, sizes = starts[is_tied], sizes[is_tied]
        positions = concat_ranges(starts, sizes)
        node_ids = parent_indices(sizes)
        node_starts = bounds_from_sizes(sizes)[:-1]
        tails = tail_windows[suffixes[order[positions]]]
        mismatches = tails != tails[node_starts][node_ids]
        first_mismatch = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), tails.shape[1]
        )
        prefix_lengths = np.minimum.reduceat(first_mismatch, node_starts)[node_ids]
        branching_rows = np.flatnonzero(prefix_lengths < tails.shape[1])
        child_ids = (
            256 * node_ids[branching_rows]
            + tails[branching_rows, prefix_lengths[branching_rows]]
        )
        starts, sizes, _ = _partition_suffixes(
            order, is_range_start, positions[branching_rows], child_ids
        )


def _get_tied_ranges(is_range_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = bounds_from_mask(is_range_start)
    return bounds[:-1], np.diff(bounds)


def _partition_suffixes(
    order: np.ndarray,
    is_range_start: np.ndarray,
    positions: np.ndarray,
    partition_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition the suffixes at `positions` in place; return each partition's start, size and id."""
    sort_indices = np.argsort(partition_ids, kind="stable")
    order[positions] = order[positions[sort_indices]]
    bounds = run_bounds(partition_ids[sort_indices])
    starts = positions[bounds[:-1]]
    is_range_start[starts] = True
    return starts, np.diff(bounds), partition_ids[sort_indices[bounds[:-1]]]
