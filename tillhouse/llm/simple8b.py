"""Simple-8b: integers packed into 64-bit words (Anh and Moffat, 2010).

Each word's top 4 bits select the layout of its 60-bit payload. Two selectors are escape codes:

- `WIDE` stores only the top 4 bits of the next value, which is negative or wider than 60 bits;
- `RUN` stores a 32-bit value, with its run length in the higher bits.

Words never cross block boundaries, so decoding can start at any block.
"""

import numpy as np

from tillhouse.llm.arrays import bounds_from_sizes, concat_ranges, run_bounds

WIDE, RUN = 0, 1
# Values per word, indexed by selector. The 60 payload bits are split evenly among them.
COUNTS = np.array([0, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int32)

_PAYLOAD_BITS = 60
_RUN_VALUE_BITS = 32


def pack(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the packed words and the word offset of each block."""
    values = values.astype(np.int64).view(np.uint64)
    selectors, counts = _choose_selectors(values, block_size)
    word_starts = _word_starts(counts, block_size)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = values[starts] & _mask(_PAYLOAD_BITS)
        if selector == RUN:
            payload |= counts[starts].astype(np.uint64) << _RUN_VALUE_BITS
        for i in range(1, COUNTS[selector]):
            payload |= values[starts + i] << i * _bits_per_value(selector)
        words[word_indices] |= payload
    wide_indices = np.flatnonzero(values[word_starts] >> _PAYLOAD_BITS)
    words = np.insert(
        words, wide_indices, values[word_starts[wide_indices]] >> _PAYLOAD_BITS
    )
    word_starts = np.insert(word_starts, wide_indices, word_starts[wide_indices])
    return words, np.searchsorted(word_starts, np.arange(0, len(values), block_size))


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks. Words with the same selector are decoded together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    payloads = words & _mask(_PAYLOAD_BITS)
    run_lengths = (payloads >> _RUN_VALUE_BITS).view(np.int64)
    counts = np.where(selectors == RUN, run_lengths, COUNTS[selectors])
    bounds = bounds_from_sizes(counts)
    values = np.empty(bounds[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors))[::-1]:
        word_indices = np.flatnonzero(selectors == selector)
        starts = bounds[word_indices]
        payload = payloads[word_indices]
        for i in range(COUNTS[selector]):
            values[starts + i] = (payload >> i * _bits_per_value(selector)) & _mask(
                _bits_per_value(selector)
            )
        if selector == RUN:
            run_values = np.repeat(
                payload & _mask(_RUN_VALUE_BITS), counts[word_indices]
            )
            values[concat_ranges(starts, counts[word_indices])] = run_values
        elif selector == WIDE:
            values[starts] |= payload << _PAYLOAD_BITS
    return values.view(np.int64)


def _choose_selectors(
    values: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selector and value count of the densest word that could start at each position."""
    sentinel_width = np.uint8(64)
    # One row per block, padded with widths that no selector fits. Rounding can only overstate a width.
    widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    widths = np.pad(
        widths, (0, -len(values) % block_size), constant_values=sentinel_width
    ).reshape(-1, block_size)
    max_widths = np.pad(
        widths, ((0, 0), (0, _PAYLOAD_BITS)), constant_values=sentinel_width
    )
    selectors = np.full(widths.shape, len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, RUN, -1):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-n_extra], max_widths[:, n_extra:])
        selectors -= max_widths[:, :block_size] <= _bits_per_value(selector)
    selectors = selectors.ravel()[: len(values)]
    counts = COUNTS[selectors]

    repeat_indices = np.flatnonzero(values[1:] == values[:-1])
    repeat_indices = repeat_indices[
        ((repeat_indices + 1) % block_size > 0)
        & (values[repeat_indices] >> _RUN_VALUE_BITS == 0)
    ]
    bounds = run_bounds(repeat_indices - np.arange(len(repeat_indices)))
    run_lengths = (
        np.repeat(repeat_indices[bounds[1:] - 1] + 2, np.diff(bounds)) - repeat_indices
    )
    use_rle = run_lengths > counts[repeat_indices]
    selectors[repeat_indices[use_rle]], counts[repeat_indices[use_rle]] = (
        RUN,
        run_lengths[use_rle],
    )
    return selectors, counts


def _word_starts(counts: np.ndarray, block_size: int) -> np.ndarray:
    """Find each word's start. It depends on the previous word, so vectorize across blocks."""
    is_word_start = np.zeros(len(counts), bool)
    positions = np.arange(0, len(counts), block_size)
    while len(positions):
        is_word_start[positions] = True
        positions += counts[positions]
        positions = positions[positions < len(counts)]
        positions = positions[~is_word_start[positions]]
    return np.flatnonzero(is_word_start)


def _bits_per_value(selector: int) -> int:
    return _PAYLOAD_BITS // int(COUNTS[selector])


def _mask(n_bits: int) -> np.uint64:
    return np.uint64((1 << n_bits) - 1)
