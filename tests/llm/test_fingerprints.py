"""Test weighted MinHash fingerprints against the exact generalized Jaccard similarity."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from cratebook.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint,
    fingerprint_similarity,
    compute_weighted_minhash,
)
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.records import frame

SAMPLE_TEXT = generate_text(random.Random(0), 3000)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("a", "a a a a"),
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 1000 + "b c", "a " * 900 + "b d"),
        ("a b c", "d e f"),
        (SAMPLE_TEXT, SAMPLE_TEXT[:12_000]),
        (SAMPLE_TEXT, generate_text(random.Random(1), 3000)),
    ],
    ids=["one term", "equal sets", "heavy term", "disjoint", "a part", "another story"],
)
def test_collision_rate_approximates_generalized_jaccard_similarity(first, second):
    first_counts = Counter(first.split())
    second_counts = Counter(second.split())
    signatures = compute_weighted_minhash(pa.array([first, second]), samples=4000)
    expected = (first_counts & second_counts).total() / (
        first_counts | second_counts
    ).total()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.025)


def test_fingerprint_depends_only_on_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        SAMPLE_TEXT,
        SAMPLE_TEXT,
        "early " * 100 + "late " * 1_000_000,
    ]
    df = with_conflicting_columns(documents(spark, texts)).repartition(3)
    fingerprints = dict(rows(df.select("doc_id", fingerprint("text"))))
    for doc_id, text in enumerate(texts):
        signature = compute_weighted_minhash(pa.array([text or ""]))[0]
        assert fingerprints[doc_id] == "".join(f"{sample:04x}" for sample in signature)
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == "0000" * NUM_SAMPLES
    assert len(set(fingerprints.values())) == len(texts) - 3
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_is_fraction_of_exactly_matching_samples(spark):
    cases = {
        ("00010002", "00010002"): 1.0,
        ("00010002", "00011002"): 0.5,
        ("0001", "0002"): 0.0,
        ("0001", "00010002"): None,
        ("0001", None): None,
        ("", ""): None,
    }
    pairs_df = frame(spark, list(cases), "a string, b string").coalesce(1)
    assert [
        score for (score,) in rows(pairs_df.select(fingerprint_similarity("a", "b")))
    ] == list(cases.values())
    assert rows(
        pairs_df.where("b IS NULL").select(fingerprint_similarity("a", "b"))
    ) == [(None,)]
