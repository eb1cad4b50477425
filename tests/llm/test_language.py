"""Test the lattice against brute-force segmentation, and the classifier on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm import queries
from cratebook.llm.language import (
    filter_by_language_score,
    predict_language,
    read_tiktoken_vocabulary,
    train_language_model,
)
from cratebook.llm.lattice import SPAN_BYTES, Lattice, Vocabulary
from cratebook.llm.tokenizing import vocabulary_path
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

PIECES = [b"a", b"b", b"c", b"ab", b"ba", b"aba", b"abab", b"cab", b"ccccc"]
WORDS = [b"a", b"abab", b"cababa", b"cccccc", b"bcb", b"ababababab"]
SYLLABLES = {"aa": "ka lo mi nu", "bb": "strz öff th wy"}


def enumerate_segmentations(word):
    if not word:
        yield []
    for token_id, token in enumerate(PIECES):
        if word.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(word[len(token) :])
            )


@pytest.fixture(scope="module")
def pieces():
    return read_tiktoken_vocabulary(vocabulary_path(queries.LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark, pieces):
    rng = random.Random(0)
    records = [
        (i, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    edge_cases = [
        (None, "kalo", "aa"),
        (50, None, "aa"),
        (51, "", "bb"),
        (52, "öff", None),
        records[0],
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, records + edge_cases)), pieces
    )


def test_forward_backward_sums_over_all_segmentations():
    probs = np.random.default_rng(0).random((len(PIECES), 2)) / 5
    lattice = Lattice(Vocabulary(PIECES), pa.array(WORDS))
    word_counts = np.arange(1, len(WORDS) + 1)
    likelihoods = np.array(
        [
            sum(probs[path].prod(0) for path in enumerate_segmentations(word))
            for word in WORDS
        ]
    )
    assert np.exp(lattice.log_likelihoods(np.log(probs))) == pytest.approx(likelihoods)

    expected = np.zeros(len(PIECES))
    for word, likelihood, count in zip(WORDS, likelihoods[:, 0], word_counts):
        for path in enumerate_segmentations(word):
            np.add.at(expected, path, count * probs[path, 0].prod() / likelihood)
    assert lattice.expected_counts(np.log(probs[:, 0]), word_counts) == pytest.approx(
        expected
    )


def test_long_words_are_scored_without_truncation():
    lattice = Lattice(Vocabulary(PIECES), pa.array([b"b" * (5 * SPAN_BYTES + 1), b"b"]))
    scores = lattice.log_likelihoods(np.full((len(PIECES), 1), -3.0))
    assert scores.ravel().tolist() == [-3.0 * (5 * SPAN_BYTES + 1), -3.0]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    result = queries.identify_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    match_counts = Counter(
        row.lang_pred == labels[row.doc_id] for row in result if row.held_out
    )
    assert match_counts[True] > 0.97 * match_counts.total()


def test_prediction_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_mixed_text = "kalo mi " * 2_000 + "strzöff thwy " * 400_000
    cases = {
        None: "und",
        "": "und",
        "12 !? 😀": "und",
        "KALO 77": "aa",
        "öff" * 999: "bb",
    }
    df = documents(spark, [*cases, long_mixed_text])
    predictions = [row[0] for row in rows(df.select(predict_language("text", model)))]
    assert [pred.lang_pred for pred in predictions] == [*cases.values(), "bb"]
    assert all(
        pred.score == 0 if pred.lang_pred == "und" else pred.score > 0.9
        for pred in predictions
    )


def test_filter_drops_low_confidence_rows_and_preserves_duplicates_and_columns(
    spark, model
):
    records = [
        (1, "kalo"),
        (1, "kalo"),
        (None, "thwy"),
        (2, None),
        (3, "42"),
        (4, "漢"),
    ]
    df = with_conflicting_columns(documents(spark, records))
    assert_same_rows(filter_by_language_score(df, model, min_score=0.9), rows(df)[:3])


def test_ties_resolve_to_lowest_language_code(spark, pieces):
    same_text_df = documents(spark, [(1, "kalo", "zz"), (2, "kalo", "aa")])
    model = train_language_model(same_text_df, pieces, iterations=1)
    ((prediction,),) = set(rows(same_text_df.select(predict_language("text", model))))
    # The unknown language receives a small share of the posterior probability.
    assert prediction.lang_pred == "aa" and 0.4999 < prediction.score < 0.5


def test_model_trained_without_labels_predicts_undetermined(spark, pieces, model):
    unlabelled_df = documents(spark, ["kalo", "42"])
    empty_model = train_language_model(unlabelled_df, pieces)
    assert (
        rows(unlabelled_df.select(predict_language("text", empty_model)))
        == [(("und", 0.0),)] * 2
    )
    assert rows(filter_by_language_score(unlabelled_df, empty_model), "text") == [
        ("kalo",)
    ]
    assert filter_by_language_score(documents(spark, []), model).isEmpty()
