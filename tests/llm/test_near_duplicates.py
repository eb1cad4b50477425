"""Test near-duplicate clustering against brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm import near_duplicates, queries
from cratebook.llm.link_groups import update_components, build_components
from cratebook.llm.minhash import OnePermutationHasher, hash_shingles
from cratebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.records import frame
from tests.settings import CLUSTER_LIKE_CONF, configured


def shingles(text, shingle_size):
    words = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(records, config):
    shingle_sets = {doc_id: shingles(text, config.words) for doc_id, text in records}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in itertools.combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if 100 * overlap >= config.percent * (len(set_a) + len(set_b) - overlap) > 0:
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in records
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_bin_match_rate_approximates_jaccard_similarity_at_any_sparsity(size):
    hasher = OnePermutationHasher(0.8)
    match_rates = []
    for start in range(0, 60 * 2 * size, 2 * size):
        texts = [
            make_number_text(offset, offset + size)
            for offset in (start, start + size // 4)
        ]
        signature_a, signature_b = map(
            hasher.signature, hash_shingles(pa.array(texts), 1)
        )
        match_rates.append((signature_a == signature_b).mean())
    assert (
        np.mean(match_rates) == pytest.approx(0.6, abs=0.015)
        and np.std(match_rates) < 0.06
    )


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    records = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    expected = brute_force_clusters(records, SimilarityConfig(words=2))
    assert_same_rows(queries.group_near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(2, 80), SimilarityConfig(5, 60)], ids=str
)
def test_transitive_borderline_and_boilerplate_cases_match_brute_force(spark, likeness):
    rng = random.Random(0)
    base_text = generate_text(rng, 100)
    boilerplate = generate_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "ONE  two",
        "one\ttwo",
        *[base_text] * 40,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 9)) for _ in range(150)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(6, 30))}" for _ in range(100)
    ]
    texts += [make_number_text(start, start + 46) for start in range(0, 200, 5)]
    texts += [
        make_number_text(1000, 1011),
        make_number_text(1000, 1009),
        make_number_text(2000, 2010),
        make_number_text(2000, 2008),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    records += records[-20:]
    with configured(spark, CLUSTER_LIKE_CONF):
        clusters_df = find_near_duplicates(
            with_conflicting_columns(documents(spark, records)), likeness
        )
        assert_same_rows(clusters_df, brute_force_clusters(records, likeness))


def test_large_clusters_and_boilerplate_require_few_comparisons(spark, monkeypatch):
    verify_edges = near_duplicates._confirmed
    comparison_counts = []

    def count_and_verify(edges_df, *args):
        comparison_counts.append(edges_df.count())
        return verify_edges(edges_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify)
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    boilerplate = generate_text(rng, 150)
    texts = [apply_random_edits(rng, base_text, 4) for _ in range(1000)]
    texts += [f"{boilerplate} {generate_text(rng, 35)}" for _ in range(1000)]
    clusters_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(words=2)
    )
    assert clusters_df.where("kept").count() == 1001 and sum(
        comparison_counts
    ) < 2 * len(texts)


def test_incremental_edges_merge_components_and_add_new_nodes(spark):
    chain = random.Random(0).sample(range(10, 30), 20)
    leaves = range(101, 160)
    initial_edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in leaves),
        (2, 1),
        (1, 2),
        (8, 9),
    ]
    new_edges = [(159, 29), (120, 5), (200, 201), (1, 2), (9, 300)]
    expected = dict.fromkeys(chain, 10) | dict.fromkeys([100, *leaves], 100)
    unchanged = {1: 1, 2: 1, 8: 8, 9: 8}
    with configured(spark, CLUSTER_LIKE_CONF):
        components_df = build_components(
            frame(spark, initial_edges, "src bigint, dst bigint")
        )
        assert_same_rows(components_df, list((expected | unchanged).items()))
        updated_df = update_components(
            components_df, frame(spark, new_edges, "src bigint, dst bigint")
        )
    expected = dict.fromkeys([5, *expected], 5) | {200: 200, 201: 200, 300: 8}
    assert_same_rows(updated_df, list((expected | unchanged).items()))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    base_text = make_number_text(0, 100)
    retained_records = [
        (1, base_text),
        (4, "other"),
        (5, None),
        (6, None),
        (None, base_text),
    ]
    df = with_conflicting_columns(
        documents(
            spark, [*retained_records, *retained_records[:3], (2, f"{base_text} end")]
        )
    )
    assert_same_rows(drop_near_duplicates(df), rows(df)[: len(retained_records)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
