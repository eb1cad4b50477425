"""Test vectorized word splitting and tokenization against reference implementations."""

import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from cratebook.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from cratebook.llm.tasks import slice_batch
from cratebook.llm.tokenizing import Encoding, vocabulary_path
from cratebook.llm.words import WordCache, split_before_spaces, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_CHARS = (
    "aZ1' s.\t\n\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u205f\u3000\u0301éΣ漢😀"
)
TEXTS_STRATEGY = st.lists(
    st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=10), min_size=1, max_size=6
)


def to_word_lists(words):
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


def encode_to_lists(tokenizer_json, texts):
    ids, offsets = Encoding(SimpleNamespace(value=tokenizer_json), 2, 2).encode(
        pa.array(texts)
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS_STRATEGY)
def test_word_splitting_matches_regex(texts):
    sliced = pa.array(["skipped", *texts, "skipped"])[1:-1]
    assert to_word_lists(split_words(sliced)) == [
        re.findall("[^ \t-\r]+", text) for text in texts
    ]
    assert [
        "".join(words) for words in to_word_lists(split_before_spaces(sliced))
    ] == texts


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, FILE_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(TEXTS_STRATEGY)
    @example(EDGE_CASE_TEXTS[1:])
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert encode_to_lists(tokenizer_json, texts) == expected

    assert_matches_tokenizer()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path(FILE_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("#")
    assert encode_to_lists(tokenizer.to_str(), ["a b c"]) == [
        tokenizer.encode("a b c").ids + [2]
    ]


def test_full_cache_recomputes_words_and_returns_correct_results():
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(to_upper, capacity=400)
    for i in [*range(40), 30]:
        words = ["the", f"w{i}"]
        assert cache(pa.array(words, pa.large_string())).to_pylist() == ["THE", f"W{i}"]
    assert cache_misses.count("the") == 1 and cache_misses.count("w30") == 2


def test_slice_batch_preserves_row_boundaries():
    texts = ["a" * 2_000_000, None, "b" * 9_000_000, "", "c" * 2_000_000]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batch(pa.record_batch({"text": texts}))
    ]
    assert len(slices) == 3 and sum(slices, []) == texts
