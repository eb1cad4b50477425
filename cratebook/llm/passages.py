"""Represent texts as bags of passages, with one vector of surface features per passage."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cratebook.llm.words import (
    lengths_to_offsets,
    enumerate_runs,
    flatten_bytes,
    splitmix64,
    split_words,
)

PASSAGE_WORDS = 64

# One class per ASCII byte, then one for UTF-8 continuation bytes and one for lead bytes.
_BYTE_CLASSES = np.concatenate(
    [np.arange(128), np.full(64, 128), np.full(64, 129)]
).astype("u1")
_N_BYTE_CLASSES = 130
_N_WORD_LENGTHS = 20
_N_WORD_BUCKETS = 128
_N_SUMMARIES = 4
N_FEATURES = _N_BYTE_CLASSES + _N_WORD_LENGTHS + _N_WORD_BUCKETS + _N_SUMMARIES


class Bags(NamedTuple):
    """Passage `features` concatenated in text order, with each text's passage count in `sizes`."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags of the texts at `indices`."""
        bag_indices, positions = enumerate_runs(self.sizes[indices])
        return Bags(
            self.features[
                lengths_to_offsets(self.sizes)[indices][bag_indices] + positions
            ],
            self.sizes[indices],
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to `PASSAGE_WORDS` words and featurize them.

    Texts are not truncated, and each yields at least one passage. Features are in [0, 1]: the
    square roots of the relative frequencies of bytes, word lengths and hashed words, followed by
    the passage length and measures of repetition within the passage and of the preceding text.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    bag_sizes = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    text_ids, positions = enumerate_runs(word_counts)
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // word_counts[text_ids]
    )
    num_passages = bag_sizes.sum()
    word_bytes, offsets = flatten_bytes(words.distinct.take(words.codes))
    word_lengths = np.diff(offsets)
    word_hashes = words.hashes()[words.codes]

    def compute_sqrt_frequencies(
        row_indices: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * num_classes + classes, minlength=num_passages * num_classes
        )
        counts = counts.astype(np.float32).reshape(num_passages, num_classes)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    passage_lengths = np.bincount(passage_ids, minlength=num_passages)
    passage_word_keys, term_counts = np.unique(
        passage_ids << 32 | words.codes, return_counts=True
    )
    repetition_stats = [
        passage_lengths - np.bincount(passage_word_keys >> 32, minlength=num_passages),
        np.sqrt(
            np.bincount(
                passage_word_keys >> 32, term_counts * (term_counts - 1.0), num_passages
            )
        ),
        np.bincount(
            passage_ids[_find_repeated_trigrams(word_hashes, text_ids)],
            minlength=num_passages,
        ),
    ]
    features = [
        compute_sqrt_frequencies(
            np.repeat(passage_ids.astype(np.int32), word_lengths),
            _BYTE_CLASSES[word_bytes],
            _N_BYTE_CLASSES,
        ),
        compute_sqrt_frequencies(
            passage_ids, np.minimum(word_lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS
        ),
        compute_sqrt_frequencies(
            passage_ids,
            (word_hashes % _N_WORD_BUCKETS).astype(np.int64),
            _N_WORD_BUCKETS,
        ),
        passage_lengths[:, None] / PASSAGE_WORDS,
        np.column_stack(repetition_stats) / np.maximum(passage_lengths, 1)[:, None],
    ]
    return Bags(np.hstack(features, dtype=np.float32), bag_sizes)


def _find_repeated_trigrams(
    word_hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the start positions of word trigrams that occurred earlier in the same text."""
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    keys = text_ids[starts].astype(np.uint64)
    for offset in range(3):
        keys = splitmix64(keys) + word_hashes[starts + offset]
    return np.delete(starts, np.unique(keys, return_index=True)[1])
