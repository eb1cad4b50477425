"""Document fingerprinting with improved consistent weighted sampling (Ioffe, ICDM 2010).

A text's terms are its lowercased words, weighted by term frequency. Each sample of the fingerprint
selects one term and one quantized level of its weight. Two texts match on a sample with a
probability equal to their generalized Jaccard similarity: the sum over all terms of the minimum
weight, divided by the sum of the maximum.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cratebook.llm.tasks import map_texts, ship_package
from cratebook.llm.words import flatten_bytes, splitmix64, split_words

NUM_SAMPLES = 128


def fingerprint(
    text: Column | str, samples: int = NUM_SAMPLES, seed: int = 0
) -> Column:
    """Return the fingerprint of the full text, with four hexadecimal digits per sample.

    The result depends only on the text (of any length) and the parameters, so duplicate texts get
    the same fingerprint. A null text or one without words gives all zeros; samples of other texts
    are never zero. Ties between terms are broken by hash.
    """

    def compute_hex_fingerprints(texts: pa.Array) -> pa.Array:
        signatures = compute_weighted_minhash(texts, samples, seed).astype(">u2")
        return pa.array([row.tobytes().hex() for row in signatures], pa.string())

    return map_texts(text, compute_hex_fingerprints, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate similarity as the fraction of matching samples in two fingerprints.

    Returns null if either is null or empty, or if they differ in length.
    """
    ship_package(SparkSession.active())

    def compute_similarity(left_arr: pa.Array, right_arr: pa.Array) -> pa.Array:
        left_len, right_len = (
            pc.binary_length(arr).fill_null(0).to_numpy()
            for arr in (left_arr, right_arr)
        )
        comparable = (left_len == right_len) & (left_len > 0) & (left_len % 4 == 0)
        (left_bytes, offsets), (right_bytes, _) = (
            flatten_bytes(arr.filter(comparable)) for arr in (left_arr, right_arr)
        )
        is_match = left_bytes.view(np.uint32) == right_bytes.view(np.uint32)
        match_counts = np.zeros(len(left_len))
        match_counts[comparable] = np.add.reduceat(
            is_match, offsets[:-1] // 4, dtype=np.int64
        )
        return pa.array(match_counts / np.maximum(left_len // 4, 1), mask=~comparable)

    return arrow_udf(compute_similarity, "double")(left, right)


def compute_weighted_minhash(
    texts: pa.Array, samples: int = NUM_SAMPLES, seed: int = 0
) -> np.ndarray:
    """Return a non-zero 16-bit hash of the selected term and level for each text and sample."""
    words = split_words(pc.utf8_lower(texts))
    text_term_keys, term_freqs = np.unique(
        words.text_numbers() << 32 | words.codes, return_counts=True
    )
    nonempty_rows, starts = np.unique(text_term_keys >> 32, return_index=True)
    # A draw depends only on the term and its weight, so compute it once per batch.
    term_freq_keys, inverse_idx = np.unique(
        text_term_keys << 32 | term_freqs, return_inverse=True
    )
    term_hashes = words.hashes()[term_freq_keys >> 32]
    log_weights = np.log(term_freq_keys & 0xFFFFFFFF).astype(np.float32)

    signatures = np.zeros((len(texts), samples), np.uint16)
    salts = splitmix64(
        splitmix64(np.arange(1, samples + 1, dtype=np.uint64)) + np.uint64(seed)
    )
    for sample_idx, salt in enumerate(salts):
        draws = _draw_samples(splitmix64(term_hashes ^ salt), log_weights)
        min_draws = np.minimum.reduceat(draws.take(inverse_idx), starts)
        signatures[nonempty_rows, sample_idx] = np.maximum(
            min_draws.astype(np.uint16), 1
        )
    return signatures


def _draw_samples(bits: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each weighted term's sampling key (high 32 bits) and level hash (low 32 bits)."""
    low = bits.astype(np.uint32)
    high = (bits >> 32).astype(np.uint32)
    # The negative log of a product of two uniform variates follows Gamma(2, 1).
    step = -np.log(_bits_to_uniform(low, 0, 11) * _bits_to_uniform(low, 11, 11))
    scale = -np.log(_bits_to_uniform(high, 0, 16) * _bits_to_uniform(high, 16, 16))
    offset = _bits_to_uniform(low, 22, 10)
    level = np.floor(log_weights / step + offset)
    draws = np.empty((len(bits), 2), "<u4")
    draws[:, 0] = low + level.astype(np.int32).view(np.uint32)
    # Positive floats sort in the same order as their bit patterns.
    draws[:, 1] = (scale * np.exp(step * (offset - level - 1))).view(np.uint32)
    return draws.view("<u8").ravel()


def _bits_to_uniform(bits: np.ndarray, start_bit: int, num_bits: int) -> np.ndarray:
    bit_field = (bits >> start_bit & (1 << num_bits) - 1).view(np.int32)
    return (bit_field.astype(np.float32) + 0.5) * 2.0**-num_bits
