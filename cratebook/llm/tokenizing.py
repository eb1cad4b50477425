"""Tokenize text with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cratebook.llm.tasks import cache_per_worker, ship_package
from cratebook.llm.words import (
    WordCache,
    to_binary_array,
    flatten_bytes,
    split_before_spaces,
)

_WORDS_PER_CALL = 4096
# Fall back to whole-text encoding if encoding this text word by word produces different ids.
_PROBE_TEXT = "Of the  two,\n\n it's 12 345\t(é) New York \u00a0 x\r\nend. "


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id.

    Token ids are little-endian unsigned integers of `id_bytes` bytes: 2 if all ids fit, else 4. The
    tokenizer adds no special tokens, and encodes any that appear in the input as ordinary text.
    """

    definition: Broadcast
    end_id: int
    id_bytes: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Encoding":
        """Load a tokenizer JSON file on the driver and broadcast it to the executors."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            2 if max_id < 1 << 16 else 4,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, with `end_id` appended to each text."""
        encoder = cache_per_worker(
            _Encoder, self.definition.value, f"<u{self.id_bytes}"
        )
        token_ids, offsets = encoder.encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def as_uint32(token_ids: Column | str, id_bytes: int) -> Column:
    """Widen binary `token_ids` from `id_bytes` bytes to four bytes each."""
    ship_package(SparkSession.active())

    def widen(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        return to_binary_array(
            data.view(f"<u{id_bytes}").astype("<u4"), offsets // id_bytes
        )

    return arrow_udf(widen, "binary")(token_ids)


class _Encoder:
    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = np.dtype(id_type)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        probe = pa.array([_PROBE_TEXT])
        self._by_words = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_before_spaces(texts)
        data, offsets = flatten_bytes(self._cache(words.distinct).take(words.codes))
        return data, offsets[words.bounds]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(self._encode_each(texts))

    def _encode_each(self, strings: pa.Array) -> pa.BinaryArray:
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = (
                strings.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(batch) + 1))
            chunks.append(
                to_binary_array(np.array(encoded.ids, self._id_type), offsets)
            )
        return pa.concat_arrays(chunks)
