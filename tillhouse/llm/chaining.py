"""Colinear chaining of exact matches between two texts, and word-level alignment along a chain."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Chaining penalty per word skipped in either text. A matched word scores 1.
GAP_COST = 0.25
# Alignment penalty per edit. An aligned word scores 1, so two in three words must match.
EDIT_COST = 3
# X-drop thresholds: the maximum drop below the best score, past a chain's ends and in its gaps.
_X_DROP_AT_ENDS = 8
_X_DROP_IN_GAPS = 24


class Match(NamedTuple):
    """An exact match of `length` words, at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """The word span from `start` to `end`, aligned to the source with `edits` edits."""

    start: int
    end: int
    edits: int


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries over values that never decrease."""

    def __init__(self, size: int, initial):
        self._tree = [initial] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        """Set the entry at the zero-based `index` to `value`, unless it is already greater."""
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def of_first(self, count: int):
        """Return the maximum of the first `count` entries."""
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def chains(matches: Iterable[Match]) -> list[list[Match]]:
    """Partition the matches into colinear chains, highest-scoring chain first.

    The gap cost separates into one term for the preceding match and one for the following match.
    In a sweep over the text, the best predecessor is therefore a prefix maximum over source end
    positions, so n matches take O(n log n) time (Abouelhoda and Ohlebusch, 2005).
    """
    matches = sorted(matches)
    ends = [match.start + match.length for match in matches]
    source_ends = [match.source_start + match.length for match in matches]
    sorted_source_ends = sorted(source_ends)
    prefix_max = PrefixMaximum(len(sorted_source_ends), (-math.inf, -1))
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    scores, predecessors = [], []
    for match in matches:
        while ends[pending[-1]] <= match.start:
            i = pending.pop()
            priority = scores[i] + GAP_COST * (ends[i] + source_ends[i])
            prefix_max.raise_to(
                bisect_left(sorted_source_ends, source_ends[i]), (priority, i)
            )
        priority, i = prefix_max.of_first(
            bisect_right(sorted_source_ends, match.source_start)
        )
        gain = priority - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(i if gain > 0 else None)

    result, unused = [], set(range(len(matches)))
    for i in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            result.append(chain[::-1])
    return result


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match], reach: int
) -> Iterator[Alignment]:
    """Align the words between consecutive matches, extending up to `reach` words past both ends.

    The chain is split at any gap whose words are too dissimilar to align.
    """
    start = end = source_end = edits = None
    for match in chain:
        match_ends = match.start + match.length, match.source_start + match.length
        if start is not None:
            forward = words[end : match_ends[0]], source[source_end : match_ends[1]]
            consumed, source_consumed, extra_edits = extend(*forward, _X_DROP_IN_GAPS)
            edits += extra_edits
            if (end + consumed, source_end + source_consumed) != match_ends:
                yield Alignment(start, end + consumed, edits)
                start = None
        end, source_end = match_ends
        if start is None:
            backward = words[max(match.start - reach, 0) : end][::-1]
            source_backward = source[max(match.source_start - reach, 0) : source_end][
                ::-1
            ]
            consumed, _, edits = extend(backward, source_backward, _X_DROP_AT_ENDS)
            start = end - consumed
    forward = words[end : end + reach], source[source_end : source_end + reach]
    consumed, _, extra_edits = extend(*forward, _X_DROP_AT_ENDS)
    yield Alignment(start, end + consumed, edits + extra_edits)


def extend(query: Sequence, target: Sequence, drop: int) -> tuple[int, int, int]:
    """Return the lengths of the best-aligned prefixes and their edit count (X-drop extension).

    For each additional edit, every diagonal is extended while the words match. A diagonal is pruned
    once it falls more than `drop` below the best score.
    """
    best, best_score = (0, 0, 0), 0
    query_length = len(query)
    target_length = len(target)
    wavefront, edits = {0: 0}, 0
    while wavefront:
        next_wavefront = {}
        for diagonal, i in wavefront.items():
            j = i - diagonal
            while i < query_length and j < target_length and query[i] == target[j]:
                i, j = i + 1, j + 1
            score = min(i, j) - EDIT_COST * edits
            if score > best_score:
                best, best_score = (i, j, edits), score
            if score >= best_score - drop and i < query_length and j < target_length:
                for shift, next_i in ((-1, i), (0, i + 1), (1, i + 1)):
                    if next_wavefront.get(diagonal + shift, -1) < next_i:
                        next_wavefront[diagonal + shift] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return best
