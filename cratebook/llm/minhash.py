"""Shingle sets and their MinHash LSH band keys.

One-permutation hashing partitions a set's hashes into bins and keeps the minimum of each. Optimal
densification (Shrivastava, ICML 2017) fills an empty bin from the first non-empty one in a random
probe sequence that is specific to that bin and shared by all sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratebook.llm.words import splitmix64, split_words

NUM_BANDS = 48
# Allowed probability that two sets exactly at the threshold share no band. Limits the band size.
FALSE_NEGATIVE_RATE = 2e-5
_MAX_BINS_PER_BAND = 16


def hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Only ASCII letters are lowercased. A text with fewer words yields a single shingle of all its
    words, and a text without words yields an empty array.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.codes]
    # `ngram_hashes[n][i]` is the hash of the n + 1 words starting at position i.
    ngram_hashes = [splitmix64(word_hashes)]
    for shift in range(1, shingle_size):
        ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1] + word_hashes[shift:]))
    bounds = words.bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        ngram_idx = max(0, min(shingle_size, end - start) - 1)
        shingles = np.sort(ngram_hashes[ngram_idx][start : end - ngram_idx])
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class OnePermutationHasher:
    """Builds signatures sized so that `NUM_BANDS` bands find sets at the similarity `threshold`."""

    def __init__(self, threshold: float):
        band_sizes = range(1, _MAX_BINS_PER_BAND + 1)
        valid_sizes = [
            r
            for r in band_sizes
            if (1 - threshold**r) ** NUM_BANDS <= FALSE_NEGATIVE_RATE
        ]
        num_bins = NUM_BANDS * max(valid_sizes, default=1)
        self._bins = np.arange(num_bins)
        self._floors = np.array(
            [(i << 64) // num_bins for i in range(num_bins)], np.uint64
        )
        self._salts = splitmix64(self._floors + np.uint64(1))
        # Each bin probes itself first. `_turns[j, i]` is the rank of bin j in bin i's probe order.
        sort_keys = splitmix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        self._probes = sort_keys.argsort(axis=1)
        self._turns = np.ascontiguousarray(self._probes.argsort(axis=1).T, np.int16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified signature of a sorted, non-empty shingle set."""
        bin_starts = np.searchsorted(shingles, self._floors)
        is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
        source_bins = self._probes[self._bins, self._turns[is_filled].min(axis=0)]
        return shingles[bin_starts[source_bins]]

    def band_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of `NUM_BANDS` bucket keys for each sorted, non-empty shingle set."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        salted = splitmix64(
            signatures.reshape(len(shingle_sets), len(self._bins)) ^ self._salts
        )
        return (
            salted.reshape(len(shingle_sets), NUM_BANDS, len(self._bins) // NUM_BANDS)
            .sum(axis=2)
            .view(np.int64)
        )
