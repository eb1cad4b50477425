"""Test source mixing against independently computed per-source target sizes."""

import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from cratebook.llm import queries
from cratebook.llm.mixing import SourceMixture, weights_by_source, round_robin_weights
from cratebook.llm.queries import TRAINING_MIX
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    with_conflicting_columns,
)
from tests.settings import CLUSTER_LIKE_CONF, configured


def count_words(text):
    return len(re.findall("[^ \t-\r]+", text or ""))


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            source: budget * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_meets_targets(allocations):
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_target_sizes(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(
            row.target == pytest.approx(target) and abs(row.copies - sampling_rate) < 1
            for row in source_rows
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2


def test_sample_source_sizes_are_within_half_a_document_of_targets(spark, sample_dir):
    result = queries.mix_sources(spark, sample_dir).collect()
    expected_sizes = [
        (row["doc_id"], count_words(row["text"])) for row in read_rows(sample_dir)
    ]
    assert_same_rows([(row.doc_id, row.size) for row in result], expected_sizes)
    assert all(row.taken == row.size * row.copies for row in result)
    assert_meets_targets(result)


def test_edge_case_mixture_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = [None, "", "B", "a", "é", "\uffff", "😀", *["hot"] * 9]
    texts = [*EDGE_CASE_TEXTS, *("word " * rng.randint(1, 90) for _ in range(600))]
    records = [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    records += [(900, " ", None, "silent"), (901, "a " * 50_000, None, "tome")]
    records += [(None, "no id", None, "B")]
    df = with_conflicting_columns(documents(spark, records))
    allocations = TRAINING_MIX.allocate(df).collect()
    assert_meets_targets(allocations)
    copies_by_id = {row.doc_id: row.copies for row in allocations}
    expected = [row for row in rows(df) for _ in range(copies_by_id[row[0]])]
    with configured(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(TRAINING_MIX.apply(df.repartition(7)), expected)


def test_weighted_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    df = documents(spark, ["word"] * 8000)
    mixture = SourceMixture(
        round_robin_weights(1), volume=0.5, preference=lambda _: col("doc_id") % 2
    )
    samples = [
        {doc_id for (doc_id,) in rows(replace(mixture, seed=seed).apply(df), "doc_id")}
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert len(sample) == 4000
        assert sum(doc_id % 2 for doc_id in sample) / 4000 == pytest.approx(
            0.5 + 0.25 * 0.5, abs=0.02
        )


def test_allocation_with_explicit_source_weights_and_duplicate_rows(spark):
    records = [(i % 10, "word", None, "a") for i in range(30)]
    records += [
        (10, "word " * 6, None, "b"),
        (11, "word " * 12, None, "c"),
        (12, None, None, None),
    ]
    mixture = SourceMixture(weights_by_source({"a": 1, "b": 9}), volume=0.5)
    result = mixture.allocate(documents(spark, records)).collect()
    assert {(row.source, row.target) for row in result} == {
        ("a", 12),
        ("b", 12),
        ("c", 0),
        (None, 0),
    }
    assert sum(row.copies * row.size for row in result) == 24
    assert len({(row.doc_id, row.copies) for row in result}) == 13


def test_empty_input_returns_no_allocations(spark):
    assert TRAINING_MIX.allocate(documents(spark, [])).isEmpty()
