"""An M-tree for maximum inner product search over integer vectors.

The tree (Ciaccia, Patella and Zezula, VLDB 1997) requires a metric. An extra coordinate lifts every
vector onto a sphere whose radius is the maximum norm; queries use 0 for that coordinate. Euclidean
distance from the query then decreases as the inner product increases. Distances are only used for
traversal and pruning: scores are exact integers.
"""

from typing import NamedTuple

import numpy as np

from cratebook.llm.words import enumerate_runs

# Pruning bounds are widened by this fraction of the vector norm, well above any rounding error.
_PRUNING_TOLERANCE = 1e-5
NO_SCORE = np.iinfo(np.int64).min + 1


class SearchResults(NamedTuple):
    """Top `ids` and `scores`, their query indices, and the number of distances computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    distances_computed: int


class Sphere(NamedTuple):
    """Routing pivots and the maximum squared norm of the vectors they represent."""

    pivots: np.ndarray
    squared_radius: float

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of and distance to each vector's nearest pivot on the sphere."""
        points, pivots = (
            _lift_to_sphere(x, self.squared_radius) for x in (vectors, self.pivots)
        )
        pivot_idx = _find_nearest_pivots(points, pivots)
        return pivot_idx, np.linalg.norm(points - pivots[pivot_idx], axis=1)

    def may_reach(
        self, queries: np.ndarray, radii: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Check, per query and pivot, if a vector within the radius could meet the minimum score."""
        sq_norm_sums = (_squared_norms(queries) + self.squared_radius)[:, None]
        pivot_dists = _score_to_distance(
            sq_norm_sums, queries.astype(np.float64) @ self.pivots.T
        )
        return pivot_dists - radii <= _score_to_distance(
            sq_norm_sums, min_scores[:, None]
        ) + _PRUNING_TOLERANCE * np.sqrt(sq_norm_sums)


class MTree(NamedTuple):
    """M-tree entries stored as parallel arrays in page order, with the root at page 0.

    A routing entry has a `child` page whose subtree lies within `radius` of its vector. A leaf
    entry has child -1. `parent_distance` is the distance to the parent routing entry.
    """

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load one or more vectors by clustering around sampled pivots, level by level."""
        points = _lift_to_sphere(vectors, _squared_norms(vectors).max())
        rng, entries = np.random.default_rng(0), []
        # Each page holds the points in its subtree and their distances to its routing entry.
        pages = [(np.arange(len(ids)), np.zeros(len(ids)))]
        for page, (members, parent_dists) in enumerate(pages):
            if len(members) <= page_size:
                entries += [
                    (page, *leaf, 0.0, -1) for leaf in zip(members, parent_dists)
                ]
                continue
            for pivot, cluster in _cluster_points(points[members], page_size, rng):
                dists = np.linalg.norm(
                    points[members[cluster]] - points[members[pivot]], axis=1
                )
                entries.append(
                    (page, members[pivot], parent_dists[pivot], dists.max(), len(pages))
                )
                pages.append((members[cluster], dists))
        page, point_idx, parent_distance, radius, child = map(np.array, zip(*entries))
        return cls(
            page, ids[point_idx], vectors[point_idx], parent_distance, radius, child
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None = None,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> SearchResults:
        """Return each query's top `k` entries that meet its minimum score.

        `exclude_ids` gives one id to skip per query, to avoid self-matches. Ties go to the smaller
        id. Each query has its own priority queue of pages and visits the one with the smallest
        lower bound next. Queries advance in lockstep, so each step is vectorized across them.
        """
        num_queries = len(queries)
        squared_radius = _squared_norms(self.vector).max()
        page_offsets = np.searchsorted(self.page, np.arange(self.page[-1] + 2))
        sq_norm_sums = _squared_norms(queries) + squared_radius
        tolerance = _PRUNING_TOLERANCE * np.sqrt(sq_norm_sums)
        queue = np.full((num_queries, len(page_offsets) - 1), np.inf)
        queue[:, 0] = 0
        routing_dists = np.zeros_like(queue)
        top_scores = np.full((num_queries, k), NO_SCORE)
        top_ids = np.zeros((num_queries, k), np.int64)
        distances_computed = 0
        while True:
            thresholds = np.maximum(top_scores[:, -1], min_scores)
            search_radius = _score_to_distance(sq_norm_sums, thresholds) + tolerance
            next_page = queue.argmin(axis=1)
            active = np.flatnonzero(
                queue[np.arange(num_queries), next_page] <= search_radius
            )
            if not len(active):
                found = top_scores > NO_SCORE
                return SearchResults(
                    np.nonzero(found)[0],
                    top_ids[found],
                    top_scores[found],
                    distances_computed,
                )
            queue[active, next_page[active]] = np.inf
            run_ids, positions = enumerate_runs(
                np.diff(page_offsets)[next_page[active]]
            )
            query = active[run_ids]
            entry = page_offsets[next_page[query]] + positions

            # Prune with the triangle inequality on stored distances before computing new ones.
            lower_bound = np.abs(
                routing_dists[query, next_page[query]] - self.parent_distance[entry]
            )
            in_range = lower_bound - self.radius[entry] <= search_radius[query]
            query, entry = query[in_range], entry[in_range]
            score = np.einsum(
                "ij,ij->i", queries.take(query, 0), self.vector.take(entry, 0)
            )
            distance = _score_to_distance(sq_norm_sums[query], score)
            distances_computed += len(score)

            is_routing = self.child[entry] >= 0
            queue_idx = query[is_routing], self.child[entry[is_routing]]
            routing_dists[queue_idx] = distance[is_routing]
            queue[queue_idx] = distance[is_routing] - self.radius[entry[is_routing]]
            is_candidate = ~is_routing & (score >= thresholds[query])
            if exclude_ids is not None:
                is_candidate &= self.vec_id[entry] != exclude_ids[query]
            _merge_top_k(
                top_scores,
                top_ids,
                query[is_candidate],
                score[is_candidate],
                self.vec_id[entry[is_candidate]],
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _lift_to_sphere(vectors: np.ndarray, squared_radius: float) -> np.ndarray:
    extra_coord = np.sqrt(np.maximum(squared_radius - _squared_norms(vectors), 0))
    return np.column_stack([vectors, extra_coord])


def _score_to_distance(sq_norm_sums: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Convert an inner product to the Euclidean distance between a query and a lifted vector.

    `sq_norm_sums` is the sum of their squared norms.
    """
    return np.sqrt(np.maximum(sq_norm_sums - 2.0 * score, 0))


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (_squared_norms(pivots) - 2 * points @ pivots.T).argmin(axis=1)


def _cluster_points(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    """Group points by nearest sampled pivot, splitting evenly if they all share the same one."""
    num_pivots = min(page_size, 2 * len(points) // page_size)
    pivots = rng.choice(len(points), num_pivots, replace=False)
    labels = _find_nearest_pivots(points, points[pivots])
    if (labels == labels[0]).all():
        return [
            (chunk[0], chunk)
            for chunk in np.array_split(np.arange(len(points)), num_pivots)
        ]
    return [
        (pivots[label], np.flatnonzero(labels == label)) for label in np.unique(labels)
    ]


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query: np.ndarray,
    score: np.ndarray,
    vec_id: np.ndarray,
) -> None:
    """Merge new candidates into the sorted rows of `top_scores` and `top_ids` in place."""
    updated_rows = np.unique(query)
    k = top_scores.shape[1]
    query = np.append(np.repeat(updated_rows, k), query)
    score = np.append(top_scores[updated_rows], score)
    vec_id = np.append(top_ids[updated_rows], vec_id)
    order = np.lexsort((vec_id, -score, query))
    top_idx = order[np.searchsorted(query[order], updated_rows)[:, None] + np.arange(k)]
    top_scores[updated_rows], top_ids[updated_rows] = score[top_idx], vec_id[top_idx]
