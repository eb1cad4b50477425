"""Test the M-tree and the sharded vector index against brute-force search."""

import math

import numpy as np
import pytest

from cratebook.llm import queries
from cratebook.llm.mtree import MTree
from cratebook.llm.vector_search import VectorIndex, quantize
from tests.comparison import assert_same_rows
from tests.llm.corpus import sql_rows, with_conflicting_columns
from tests.settings import CLUSTER_LIKE_CONF, configured

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(vectors, query_vectors, k):
    """Return the top k (query id, rank, id, score) rows per query, given dicts of vectors by id."""
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return results


def make_clustered_vectors(rng, count):
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(30, size=count)] + rng.normal(0, 20, (count, 8))
    ).astype(np.int64)


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: make_clustered_vectors(rng, 600),
        lambda rng: rng.integers(-1, 2, (600, 3)),
        lambda rng: np.full((600, 4), 7),
        lambda rng: rng.integers(-9, 10, (600, 5)) * 10 ** rng.integers(0, 8, (600, 1)),
        lambda rng: 10**9 + rng.integers(0, 3, (600, 4)),
    ],
    ids=[
        "clusters",
        "ties and zeros",
        "copies",
        "unequal lengths",
        "beyond double precision",
    ],
)
def test_mtree_search_matches_brute_force(draw):
    rng = np.random.default_rng(1)
    vectors = draw(rng)
    ids = rng.permutation(600) - 300
    result = MTree.build(ids, vectors, page_size=8).search(vectors[:25], 7, ids[:25])
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force_top_k(
        vectors_by_id,
        {vec_id: vectors_by_id[vec_id] for vec_id in ids[:25].tolist()},
        7,
    )
    matches = zip(ids[result.queries], result.ids, result.scores)
    assert list(matches) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_radius_and_parent_distance_pruning_each_reduce_computations():
    vectors = make_clustered_vectors(np.random.default_rng(0), 6000)
    tree = MTree.build(np.arange(6000), vectors, page_size=32)
    assert np.bincount(tree.page).max() <= 32
    assert tree.search(vectors[:50], 5).distances_computed < 0.1 * 50 * 6000

    # With the circle split into four pages, each search must visit a page of about 250 entries.
    angles = np.linspace(0, 6.28, 1000)
    circle = (1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(np.int64)
    tree = MTree.build(np.arange(1000), circle, page_size=500)
    large_radius_tree = tree._replace(radius=np.where(tree.child >= 0, 1e9, 0))
    assert (
        large_radius_tree.search(circle[::20], 1).distances_computed < 0.6 * 50 * 1000
    )


def test_sample_embedding_search_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, "embeddings", queries.SEARCH_EMBEDDINGS_SQL)
    assert len(expected) == 50
    assert_same_rows(queries.search_embeddings(spark, sample_dir), expected)


def test_top_k_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    valid_vectors = {
        vec_id: (rng.integers(-64, 64, 4) / 4096).tolist() for vec_id in range(200)
    }
    valid_vectors |= {vec_id: [0.0078125] * 4 for vec_id in range(200, 300)}
    valid_vectors |= {300: [], 301: [1.0], 302: [0.0] * 4, 303: [-0.5] * 6}
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    records = [*valid_vectors.items(), *enumerate(invalid_vectors, 400)]
    records += [(None, [1.0]), (301, [1.0]), (301, [2.0])]
    quantized = {
        vec_id: [math.floor(1024 * x) for x in valid_vectors[vec_id]]
        for vec_id in valid_vectors
    }
    with configured(spark, CLUSTER_LIKE_CONF):
        vectors_df = quantize(
            with_conflicting_columns(spark.createDataFrame(records, SCHEMA))
        )
        index = VectorIndex.build(vectors_df, shard_size=50, page_size=4)
        result_df = index.top_k(vectors_df, 3, block_size=100)
        assert_same_rows(result_df, brute_force_top_k(quantized, quantized, 3))


def test_search_prunes_shards_of_distant_cells(spark, monkeypatch):
    original_search = VectorIndex._search
    visit_counts = []

    def search_spy(index, df, *args):
        visit_counts.append(df.count())
        return original_search(index, df, *args)

    monkeypatch.setattr(VectorIndex, "_search", search_spy)
    vectors_by_id = dict(
        enumerate(make_clustered_vectors(np.random.default_rng(0), 3000).tolist())
    )
    query_vectors = {vec_id: [*vectors_by_id[vec_id], 5] for vec_id in range(40)}
    vectors_df, queries_df = (
        spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
        for vectors in (vectors_by_id, query_vectors)
    )
    index = VectorIndex.build(vectors_df, shard_size=40, page_size=8)
    assert_same_rows(
        index.top_k(queries_df, 3), brute_force_top_k(vectors_by_id, query_vectors, 3)
    )
    assert sum(visit_counts) < 0.25 * len(query_vectors) * index.first_shards[-1]


def test_top_k_with_few_or_no_candidates(spark):
    vectors_df = quantize(spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA))
    result_df = VectorIndex.build(vectors_df).top_k(
        vectors_df.where("vec_id = 1"), 5, skip_own_id=False
    )
    assert_same_rows(result_df, [(1, 1, 1, 1024**2), (1, 2, 2, -(1024**2))])
    empty_df = quantize(spark.createDataFrame([], SCHEMA))
    assert VectorIndex.build(empty_df).top_k(vectors_df, 5).isEmpty()
