"""MinHash signatures of word shingles, LSH candidate pruning and exact shingle overlap."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays as A
from tillhouse.llm.hashing import find_words, gram_hashes, mix, word_hashes

SIGNATURE_DTYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are similar if their sets of `shingle`-word shingles have a Jaccard similarity of at
    least `threshold`. A pair becomes a candidate if all `rows` values match in any of the `bands`,
    and is pruned once its probability of being similar falls below `tolerance`. With the defaults,
    the false negative rate for a pair exactly at the threshold is about 1e-8.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 48
    rows: int = 5
    tolerance: float = 1e-9

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.bands < 64):
            raise ValueError(
                "the threshold must be in (0, 1], and there can be 1 to 63 bands"
            )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one row of MinHash values per text, with each value truncated to 16 bits."""
        data, bounds = A.flatten_bytes(texts)
        words = find_words(data, bounds)
        padded, starts, counts = self._shingled(word_hashes(data, words), words.bounds)
        shingles = (gram_hashes(padded, self.shingle)[starts] >> 32).astype(
            np.uint32
        ) | 1
        offsets = A.bounds_from_sizes(counts)[:-1]
        permutations = mix(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(shingles * factor, offsets) for factor in permutations
        ]
        return mix(np.stack(min_hashes, axis=1)).astype(SIGNATURE_DTYPE)

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one hash per LSH band of each signature."""
        return signatures.reshape(-1, self.bands, self.rows) @ mix(np.arange(self.rows))

    def plausible(
        self, signature: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the `candidates` (row indices in `signatures`) that may be similar to `signature`.

        Values are compared incrementally, and unlikely candidates are pruned after each step
        (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
        """
        matches = np.zeros(len(candidates), np.int64)
        for step_slice, min_matches in self._steps:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, step_slice] == signature[step_slice]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and a bitset of those shared with other texts.

        Shingles are dictionary-encoded from their words, so there are no hash collisions.
        """
        data, bounds = A.flatten_bytes(texts)
        words = find_words(data, bounds)
        word_offsets = np.concatenate(
            [[0], np.column_stack([words.starts, words.ends]).ravel()]
        )
        word_ids = _dictionary_encode(A.to_binary_array(data, word_offsets))[1::2] + 1
        padded, starts, counts = self._shingled(word_ids, words.bounds)
        shingle_words = sliding_window_view(padded, self.shingle)[starts]
        shingle_offsets = np.arange(len(starts) + 1) * shingle_words[0].nbytes
        shingle_ids = _dictionary_encode(
            A.to_binary_array(shingle_words.ravel(), shingle_offsets)
        )
        packed_pairs = np.sort(A.parent_indices(counts) << 32 | shingle_ids)
        text_idx, shingle_ids = np.divmod(
            packed_pairs[A.run_start_mask(packed_pairs)], 1 << 32
        )
        is_shared = np.bincount(shingle_ids) > 1
        block_idx, bit_idx = np.divmod(np.cumsum(is_shared)[shingle_ids], 64)
        bitsets = np.zeros((len(counts), block_idx.max() + 1), np.uint64)
        np.add.at(
            bitsets,
            (text_idx, block_idx),
            is_shared[shingle_ids] << bit_idx.astype(np.uint64),
        )
        return np.bincount(text_idx), bitsets

    @cached_property
    def _steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step.

        With a uniform prior and m matches in n values, the posterior probability that the
        similarity is at least t equals P(X <= m), where X ~ Binomial(n + 1, t).
        """
        n_hashes = self.bands * self.rows
        p = self.threshold
        steps = []
        for start in range(0, n_hashes, _VALUES_PER_STEP):
            n = min(start + _VALUES_PER_STEP, n_hashes)
            pmf = (comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n))
            min_matches = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
            steps.append((slice(start, n), min_matches))
        return steps

    def _shingled(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Zero-pad short texts and return (padded words, shingle starts, shingles per text)."""
        sizes = np.diff(bounds)
        padded_bounds = A.bounds_from_sizes(np.maximum(sizes, self.shingle))
        padded = np.zeros(padded_bounds[-1], words.dtype)
        padded[A.concat_ranges(padded_bounds[:-1], sizes)] = words
        counts = np.diff(padded_bounds) - self.shingle + 1
        return padded, A.concat_ranges(padded_bounds[:-1], counts), counts


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()
