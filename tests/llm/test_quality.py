"""Check attention gradients numerically and evaluate the classifier on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm import queries
from cratebook.llm.attention import GatedAttention
from cratebook.llm.passages import N_FEATURES, Bags, extract_passage_features
from cratebook.llm.quality import predict_quality, train_quality_model
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.records import frame

LABELS_SCHEMA = "doc_id bigint, quality int"


def collect_quality_scores(df, model):
    return [row[0] for row in rows(df.select(predict_quality("text", model)))]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in GatedAttention.untrained(5, rng)]
    model = GatedAttention(*(rng.normal(0, 0.4, shape) for shape in shapes))
    bags = Bags(rng.random((8, 5)), np.array([3, 1, 4]))
    labels = np.array([1, 0, 0])

    def compute_loss():
        scores = model.forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(model, model.gradients(bags, labels)):
        direction = rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_passage_features_cover_full_text_and_are_batch_independent():
    texts = [*EDGE_CASE_TEXTS[1:], "a b c " * 43, generate_text(random.Random(0), 640)]
    bags = extract_passage_features(pa.array(texts))
    assert bags.sizes.tolist() == [1] * (len(texts) - 2) + [3, 10]
    assert bags.features.shape == (bags.sizes.sum(), N_FEATURES)
    assert ((bags.features >= 0) & (bags.features <= 1)).all()
    unbatched_features = [
        extract_passage_features(pa.array([text])).features for text in texts
    ]
    assert np.array_equal(bags.features, np.vstack(unbatched_features))


def test_predicts_held_out_sample_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    result = queries.score_quality(spark, sample_dir).collect()
    assert len(result) == 1000 and all(
        row.predicted == (row.score >= 0.5) for row in result
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in result
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) > 0.9 * len(predicted) > 10


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    rng = random.Random(0)

    def make_text(num_passages, spam_index):
        styles = [
            "$ WIN !! 7" if i == spam_index else "ka lo mi" for i in range(num_passages)
        ]
        return " ".join(generate_text(rng, 64, style) for style in styles)

    records = [
        (i, make_text(6, None if i % 2 else rng.randrange(6))) for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(120)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (999, 0),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*records, records[0], (None, "x")])
    )
    model = train_quality_model(
        train_df, frame(spark, labels, LABELS_SCHEMA), max_documents=100, steps=300
    )

    test_df = documents(
        spark, [make_text(30, None), make_text(30, 29), *EDGE_CASE_TEXTS]
    )
    clean, spam, *edge_cases = collect_quality_scores(test_df, model)
    assert clean.score > 0.9 and spam.score < 0.1
    assert (spam.passages, spam.key_passage) == (30, 29)
    assert (
        all(0 <= row.score <= 1 for row in edge_cases)
        and edge_cases[0] == edge_cases[1] == edge_cases[2]
    )
    assert (
        collect_quality_scores(documents(spark, ["ka " * 1_280_000]), model)[0].passages
        == 20_000
    )


@pytest.mark.parametrize("texts", [["some text", None], []])
def test_scores_default_to_half_without_labels(spark, texts):
    model = train_quality_model(
        documents(spark, texts), frame(spark, [], LABELS_SCHEMA)
    )
    assert [
        row.score for row in collect_quality_scores(documents(spark, texts), model)
    ] == [0.5] * len(texts)
