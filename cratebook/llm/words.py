"""Vectorized word tokenization for text batches, without creating a Python object per token."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    For text `i`, `codes[bounds[i] : bounds[i + 1]]` holds the indices of its words in `distinct`.
    """

    distinct: pa.LargeStringArray
    codes: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the source text index for each entry in `codes`."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    data, offsets = flatten_bytes(texts)
    is_space = _is_space(data)
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
    words = pc.ascii_rtrim_whitespace(_split_at_offsets(data, starts))
    return _dictionary_encode(words, np.searchsorted(starts, offsets))


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly into words, keeping each word's leading whitespace.

    Consecutive whitespace is never split, even if it mixes ASCII and non-ASCII characters.
    """
    data, offsets = flatten_bytes(texts)
    is_space = _is_space(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    starts_after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[
        starts_after_multibyte[_WIDE_SPACE_BYTES[data[starts_after_multibyte - 2]]]
    ] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    return _dictionary_encode(
        _split_at_offsets(data, starts), np.searchsorted(starts, offsets)
    )


class WordCache:
    """Cache the result of `compute` for each distinct word, within a budget of `capacity` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 32 << 20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Hashing the batch and probing with the cache needs far less memory than the reverse.
        batch_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        all_words = pa.concat_arrays([self._words, new_words])
        all_values = pa.concat_arrays([self._values, self._compute(new_words)])
        # Frequent words tend to appear early, so evict the newer half when over capacity.
        num_retained = len(all_words) // (
            2 if all_words.nbytes + all_values.nbytes > self._capacity else 1
        )
        self._words, self._values = all_words[:num_retained], all_values[:num_retained]
        return all_values.take(cache_indices)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an array whose element `i` holds the bytes of `items[bounds[i] : bounds[i + 1]]`."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _split_at_offsets(data: np.ndarray, starts: np.ndarray) -> pa.LargeStringArray:
    offsets = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)
