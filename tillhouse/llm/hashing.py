"""Hashing of words, word n-grams and byte n-grams, and minimizer sampling."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    bounds_from_sizes,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
)

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Start and end byte offsets of words in a batch of texts, and each text's word bounds."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Runs(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    For each run, `rows` holds the text index, `firsts` the position of the first window, `counts`
    the number of windows, and `anchors` the position of the minimizer.
    """

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64, so that every output bit depends on every input bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split each text on ASCII whitespace and return the word offsets."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    mid_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    return Words(
        starts,
        np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """Hash each word in full, reading eight bytes at a time."""
    blocks = sliding_uint64(data)
    lengths = words.ends - words.starts
    head = blocks[words.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix(head + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    n_bytes = np.minimum(lengths[word_idx] - offsets, 8)
    tail = (
        blocks[words.starts[word_idx] + offsets] & _LEADING_BYTE_MASKS[n_bytes]
    ) + mix(offsets)
    hashes[long_words] += np.add.reduceat(
        mix(tail), bounds_from_sizes(n_tail_blocks)[:-1]
    )
    return hashes


def gram_hashes(tokens: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of `size` tokens spaced `step` apart."""
    hashes = np.zeros(max(len(tokens) - (size - 1) * step, 0), np.uint64)
    for offset in range(0, size * step, step):
        hashes ^= hashes >> 29
        hashes += tokens[offset : offset + len(hashes)]
        hashes *= _GOLDEN_GAMMA
    return hashes


def minimizer_runs(
    hashes: np.ndarray, bounds: np.ndarray, gram_size: int, window_size: int
) -> Runs:
    """Group each text's windows into runs by minimizer, the leftmost n-gram with the smallest hash.

    Identical windows have the same minimizer regardless of position (Roberts et al., 2004).
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = gram_size
    while covered < window_size:
        step = min(covered - gram_size + 1, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    is_run_start = run_start_mask(minima)
    is_run_start[bounds[bounds < len(minima)]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, starts, "right") - 1
    max_counts = bounds[rows + 1] - window_size + 1 - starts
    counts = np.minimum(np.diff(starts, append=len(minima)), max_counts)
    anchors = (minima[starts] & _LOW_32_MASK).astype(np.int64)
    return Runs(*(column[counts > 0] for column in (rows, starts, counts, anchors)))
