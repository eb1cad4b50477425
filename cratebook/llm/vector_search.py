"""Exact top-k inner product search over a distributed M-tree stored in a table.

The root page is small enough to send to every task and routes to cells of nearby vectors. Each cell
is hash-partitioned into shards of bounded size, each a subtree with pages stored as table rows. A
query first searches one shard of its best-scoring cell. The k-th score found there is a lower bound
used to skip whole cells and prune the rest. Each task handles one shard and one block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cratebook.llm.mtree import NO_SCORE, MTree, Sphere
from cratebook.llm.tasks import map_batches, materialize_to_storage
from cratebook.llm.words import lengths_to_offsets, enumerate_runs
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.hot_keys import get_shuffle_partitions
from cratebook.scaling.joins import salted_join

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

_VECTORS_SCHEMA = "vec_id long, vector array<long>"
_RESULTS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_ENTRIES_SCHEMA = f"shard long, page long, {_VECTORS_SCHEMA}, parent_distance double, radius double, child long"
# Inner products of vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
_MAX_CELLS = 1024
_BATCH_ROWS = 128


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector` of `floor(scale * x)` for each `x` in `embedding`.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm large enough
    to overflow a 64-bit score. Deduplicates by id, keeping the lexicographically smallest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = filter_not_null(embeddings, "vec_id").select(
        col("vec_id").cast("long"), scaled.alias("vector")
    )
    # Invalid components make the sum null, NaN or infinite, and Spark orders NaN above all numbers.
    valid_df = scaled_df.where(_squared_length() <= _MAX_SQUARED_LENGTH)
    quantized_df = valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x))
    )
    return materialize_to_storage(
        top_n_per_group(quantized_df, ["vec_id"], ["vector"], 1).drop("place")
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree with a `root` pivot, covering radius and shard range for each cell.

    `entries` holds all non-root entries. Cell `i` owns the shards in the half-open range
    `[first_shards[i], first_shards[i + 1])`.
    """

    root: Sphere
    radii: np.ndarray
    first_shards: np.ndarray
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, *, shard_size: int = 8192, page_size: int = 64
    ) -> "VectorIndex":
        """Index all `vectors` (the output of `quantize`) in shards of up to about `shard_size`.

        Sampling is used only to choose the root pivots, of which there are at most 1,024.
        """
        n_vectors, dim, max_squared_norm = vectors.agg(
            count("*"), F.max(F.size("vector")), F.max(_squared_length())
        ).first()
        n_cells = min(n_vectors // shard_size + 1, _MAX_CELLS)
        pivots_df = vectors.orderBy(xxhash64("vec_id")).limit(n_cells)
        root = Sphere(
            _to_matrix(pivots_df.toArrow()["vector"], dim or 0), max_squared_norm or 0.0
        )

        def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, matrix in _iter_vector_batches(batch, dim):
                cells, distances = root.nearest(matrix)
                yield rows.append_column("cell", cells).append_column(
                    "distance", distances
                )

        def build_tree(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            tree = MTree.build(
                rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], dim), page_size
            )
            offsets = np.arange(len(tree.page) + 1) * dim
            vector = pa.ListArray.from_arrays(offsets, tree.vector.ravel())
            shard = pa.repeat(rows["shard"][0], len(tree.page))
            return pa.table({"shard": shard} | tree._asdict() | {"vector": vector})

        assigned_df = materialize_to_storage(
            map_batches(
                vectors, assign_cells, f"{_VECTORS_SCHEMA}, cell long, distance double"
            )
        )
        shard_counts = np.zeros(len(root.pivots), np.int64)
        radii = np.full(len(root.pivots), -np.inf)
        cell_stats_df = assigned_df.groupBy("cell").agg(count("*"), F.max("distance"))
        for cell, size, radius in cell_stats_df.collect():
            shard_counts[cell], radii[cell] = math.ceil(size / shard_size), radius
        sharded_df = assigned_df.withColumn(
            "shard", _assign_shard(lengths_to_offsets(shard_counts))
        )
        entries_df = materialize_to_storage(
            sharded_df.groupBy("shard").applyInArrow(build_tree, _ENTRIES_SCHEMA)
        )
        return cls(root, radii, lengths_to_offsets(shard_counts), entries_df)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        *,
        skip_own_id: bool = True,
        block_size: int = 4096,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

        `queries` must be the output of `quantize`. Ties are broken by ascending `vec_id`, shorter
        vectors are zero-padded, and a query with fewer than `k` candidates returns all of them.
        The result is empty if the index or `queries` is empty.
        """
        initial_probes_df = materialize_to_storage(self._first_visits(queries))
        initial_matches_df = materialize_to_storage(
            self._search(initial_probes_df, k, skip_own_id, block_size)
        )
        kth_score = when(count("*") == k, F.min("score"))
        lower_bounds_df = (
            initial_matches_df.groupBy("query_id")
            .agg(kth_score)
            .toDF("vec_id", "floor")
        )
        bounded_probes_df = initial_probes_df.drop("floor").join(
            lower_bounds_df, "vec_id", "left"
        )
        remaining_matches_df = self._search(
            self._further_visits(bounded_probes_df), k, skip_own_id, block_size
        )
        top_k_df = top_n_per_group(
            initial_matches_df.union(remaining_matches_df),
            ["query_id"],
            [desc("score"), "vec_id"],
            k,
        )
        return top_k_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def _first_visits(self, queries: DataFrame) -> DataFrame:
        nonempty_cells = np.flatnonzero(np.diff(self.first_shards))
        pivots = self.root.pivots[nonempty_cells].astype(np.float64)

        def select_best_cell(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, matrix in (
                _iter_vector_batches(batch, pivots.shape[1])
                if len(nonempty_cells)
                else []
            ):
                yield rows.append_column(
                    "cell", nonempty_cells[(matrix @ pivots.T).argmax(axis=1)]
                )

        assigned_df = map_batches(
            queries, select_best_cell, f"{_VECTORS_SCHEMA}, cell long"
        )
        probe_columns = {
            "shard": _assign_shard(self.first_shards),
            "floor": lit(None).cast("long"),
        }
        return assigned_df.withColumns(probe_columns).drop("cell")

    def _further_visits(self, initial_probes_df: DataFrame) -> DataFrame:
        root, radii = self.root, self.radii

        def select_candidate_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, matrix in _iter_vector_batches(batch, root.pivots.shape[1]):
                is_candidate = root.may_reach(matrix, radii, _floors(rows))
                cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(is_candidate.sum(1)), is_candidate.nonzero()[1]
                )
                yield rows.append_column("cells", cells)

        schema = f"{_VECTORS_SCHEMA}, shard long, floor long, cells array<long>"
        start, end = _cell_shard_range(self.first_shards)
        return (
            materialize_to_storage(
                map_batches(initial_probes_df, select_candidate_cells, schema)
            )
            .withColumnRenamed("shard", "visited")
            .withColumn("cell", explode("cells"))
            .withColumn("shard", explode(sequence(start, end - 1)))
            .where(col("shard") != col("visited"))
            .select(initial_probes_df.columns)
        )

    def _search(
        self, probes_df: DataFrame, k: int, skip_own_id: bool, block_size: int
    ) -> DataFrame:
        """Return the top `k` matches scoring at least `floor` for each (query, shard) pair."""
        dim = self.root.pivots.shape[1]

        def search_shard(entries: pa.Table, queries: pa.Table) -> pa.Table:
            entries, batches = entries.sort_by("page"), []
            columns = {
                name: entries[name].to_numpy()
                for name in MTree._fields
                if name != "vector"
            }
            tree = MTree(vector=_to_matrix(entries["vector"], dim), **columns)
            for rows, matrix in _iter_vector_batches(queries, dim):
                query_ids = rows["vec_id"].to_numpy()
                results = tree.search(
                    matrix, k, query_ids if skip_own_id else None, _floors(rows)
                )
                matches = [query_ids[results.queries], results.ids, results.scores]
                batches.append(pa.record_batch(matches, schema=_RESULTS_SCHEMA))
            return pa.Table.from_batches(batches, _RESULTS_SCHEMA)

        n_blocks = ceil(count("*") / block_size).alias("blocks")
        block_counts_df = materialize_to_storage(
            probes_df.groupBy("shard").agg(n_blocks)
        )
        query_block_id = pmod(F.hash("vec_id"), col("blocks"))
        all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
        queries = salted_join(probes_df, block_counts_df, "shard").withColumn(
            "block", query_block_id
        )
        trees = self.entries.join(block_counts_df, "shard").withColumn(
            "block", all_block_ids
        )
        # Set the partition count explicitly so Spark does not coalesce these small partitions.
        trees, queries = (
            df.repartition(get_shuffle_partitions(df), "shard", "block").groupBy(
                "shard", "block"
            )
            for df in (trees.drop("blocks"), queries.drop("blocks"))
        )
        return trees.cogroup(queries).applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )


def _squared_length() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _cell_shard_range(shard_offsets: np.ndarray) -> tuple[Column, Column]:
    offsets = lit(shard_offsets)
    cell = col("cell").cast("int")
    return offsets[cell], offsets[cell + 1]


def _assign_shard(shard_offsets: np.ndarray) -> Column:
    start, end = _cell_shard_range(shard_offsets)
    return start + pmod(xxhash64("vec_id"), end - start)


def _floors(probes: pa.RecordBatch | pa.Table) -> np.ndarray:
    return probes["floor"].fill_null(NO_SCORE).to_numpy()


def _iter_vector_batches(rows: Rows, dim: int) -> Iterator[tuple[Rows, np.ndarray]]:
    for start in range(0, len(rows), _BATCH_ROWS):
        batch = rows.slice(start, _BATCH_ROWS)
        yield batch, _to_matrix(batch["vector"], dim)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to `dim` components.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[enumerate_runs(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :dim]
