"""Near-duplicate detection with MinHash LSH buckets and star-graph candidate edges.

1. Deduplicate documents with identical shingle sets.
2. Build a star graph per MinHash bucket, centred on its lowest id, so n members produce n - 1 edges
   instead of all pairs. Verify each document's edge to its most frequent centre with exact Jaccard
   similarity.
3. Two members can be similar even if neither is similar to the centre, so re-index the documents of
   buckets that still span multiple components by their rarest shingles. This prefix filter
   (Xiao et al., WWW 2008) has no false negatives and ignores passages common to many documents.
   Verify stars around a growing number of centres until no bucket can contain another edge.

An edge is missed only if its documents share no MinHash bucket; see `minhash.FALSE_NEGATIVE_RATE`.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    mode,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from cratebook.llm.link_groups import update_components, build_components
from cratebook.llm.minhash import NUM_BANDS, OnePermutationHasher, hash_shingles
from cratebook.llm.tasks import (
    map_batches,
    cache_per_worker,
    materialize_to_storage,
    sanitize_text,
)
from cratebook.llm.words import lengths_to_offsets
from cratebook.scaling.groups import top_n_per_group, filter_not_null
from cratebook.scaling.joins import salted_join, salted_many_to_many_join

# Number of centres per bucket side in the first iteration of step 3, and its growth factor.
_FIRST_CENTRES, _CENTRE_GROWTH = 3, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for near duplicates."""

    words: int = 5
    percent: int = 80


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Clustering is transitive, and `component_id` is the lowest id in the connected component. Null
    texts, texts without words and rows with a null id never match and are kept. Duplicate rows
    produce duplicate results; different texts with the same id may merge their components. The
    threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sketches = materialize_to_storage(_compute_sketches(texts, likeness))
    valid_sketches = filter_not_null(sketches, "doc_id").where(col("n_shingles") > 0)
    unique_sketches = materialize_to_storage(
        top_n_per_group(valid_sketches, ["set_digest"], ["doc_id"], 1).drop("place")
    )
    components = _cluster_duplicates(unique_sketches, texts, likeness)

    component_by_digest = unique_sketches.join(components, "doc_id", "left").select(
        "set_digest", coalesce("component", "doc_id").alias("component_id")
    )
    singletons = sketches.where(col("doc_id").isNull() | (col("n_shingles") == 0))
    labelled = salted_join(
        valid_sketches, component_by_digest, "set_digest"
    ).unionByName(singletons.withColumn("component_id", col("doc_id")))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, with all its columns.

    Duplicate ids are resolved by the lowest text hash. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(documents, likeness).where(~col("kept")).select("doc_id")
    )
    rows = filter_not_null(documents, "doc_id").select(
        "doc_id", struct("*").alias("row")
    )
    unique_rows = top_n_per_group(rows, ["doc_id"], [xxhash64("row.text")], 1)
    deduplicated = unique_rows.join(
        materialize_to_storage(duplicate_ids.distinct()), "doc_id", "anti"
    ).select("row.*")
    return deduplicated.union(documents.where(col("doc_id").isNull()))


def _cluster_duplicates(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    star_edges = materialize_to_storage(_build_star_edges(sketches))
    texts = materialize_to_storage(
        texts.join(star_edges.select("doc_id").distinct(), "doc_id", "semi").distinct()
    )
    edges = (
        star_edges.where("is_tried")
        .select("centre", "doc_id")
        .toDF("src", "dst")
        .distinct()
    )
    components = build_components(
        materialize_to_storage(
            _confirmed(materialize_to_storage(edges), texts, likeness)
        )
    )

    unresolved_docs = _find_unresolved_documents(star_edges, components).join(
        texts, "doc_id"
    )
    postings = materialize_to_storage(_build_prefix_index(unresolved_docs, likeness))
    num_centres = _FIRST_CENTRES
    while not (
        postings := materialize_to_storage(_filter_candidate_buckets(postings))
    ).isEmpty():
        centres = materialize_to_storage(_select_centres(postings, num_centres))
        verified_edges = materialize_to_storage(
            _confirmed(
                materialize_to_storage(_build_candidate_edges(centres, postings)),
                texts,
                likeness,
            )
        )
        postings = postings.join(centres, ["shingle", "doc_id"], "anti")
        if not verified_edges.isEmpty():
            components = update_components(components, verified_edges)
            postings = _with_component(postings, components)
        num_centres *= _CENTRE_GROWTH
    return components


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = list(hash_shingles(batch["text"], likeness.words))
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        hasher = cache_per_worker(OnePermutationHasher, likeness.percent / 100)
        band_keys = hasher.band_keys(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    lengths_to_offsets((set_sizes > 0) * NUM_BANDS), band_keys.ravel()
                ),
            }
        )

    schema = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
    return map_batches(texts, sketch_batch, schema)


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Pair each member of a shared bucket with its `centre`; `is_tried` flags edges to verify."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), F.count("*").alias("members"))
        .where(col("members") > 1)
    )
    other_centre = nullif(col("centre"), col("doc_id"))
    most_frequent_centre = mode(other_centre, deterministic=True).over(
        Window.partitionBy("doc_id")
    )
    star_edges = salted_join(members, shared_buckets, "bucket")
    return star_edges.withColumn(
        "is_tried", col("centre").eqNullSafe(most_frequent_centre)
    )


def _confirmed(
    edges: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter `edges` by exact Jaccard similarity. Salting spreads large stars across tasks."""

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            100 * overlap >= likeness.percent * (len(left) + len(right) - overlap) > 0
        )

    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = (
            hash_shingles(batch[column], likeness.words)
            for column in ("src_text", "dst_text")
        )
        yield batch.select(["src", "dst"]).filter(
            list(map(meets_threshold, *shingle_sets))
        )

    # Join the centres last to avoid shuffling their replicated texts.
    pairs = edges
    for endpoint in ("dst", "src"):
        pairs = salted_join(
            pairs, texts.toDF(endpoint, f"{endpoint}_text"), endpoint, sample_from=edges
        )
    return map_batches(pairs, verify_batch, "src long, dst long")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.drop("component").join(components, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _find_unresolved_documents(
    star_edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component` for members of buckets with unchecked cross-component pairs."""
    members = _with_component(star_edges, components)
    is_checked_pair = bool_or(col("is_tried") & (col("members") == 2))
    is_unresolved = (F.min("component") < F.max("component")) & ~is_checked_pair
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    unresolved_docs = salted_join(
        members, buckets, "bucket", how="semi", sample_from=star_edges
    )
    return unresolved_docs.select("doc_id", "component").distinct()


def _build_prefix_index(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index each document by the shingles that could be the rarest it shares with a near duplicate.

    `reach` is the maximum shingle count of a match whose rarest shared shingle is the indexed one.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hash_arrays = [
            hashes.view(np.int64)
            for hashes in hash_shingles(batch["text"], likeness.words)
        ]
        shingles = pa.array(hash_arrays, pa.list_(pa.int64()))
        yield batch.select(["doc_id", "component"]).append_column("shingles", shingles)

    shingle_sets = map_batches(
        documents, shingle_batch, "doc_id long, component long, shingles array<long>"
    )
    shingle_sets = materialize_to_storage(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    postings = shingle_sets.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("size").alias("smallest"),
            (F.min("component") < F.max("component")).alias("is_shared"),
        )
        .where("is_shared")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    percent, size = likeness.percent, col("size")
    max_match_size = (
        call_function("div", max_overlap * (100 + percent), lit(percent)) - size
    )
    return (
        salted_join(postings, cross_component_shingles, "shingle")
        .withColumn("reach", max_match_size)
        .where(
            (col("reach") >= col("smallest")) & (100 * col("reach") >= percent * size)
        )
        .select("shingle", "doc_id", "component", "size", "reach")
    )


def _filter_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Keep shingle buckets that span components and could contain the smaller document of a match.

    `is_first_group` splits each bucket in two, so the centres do not all come from one large
    component.
    """
    postings = postings.drop("is_first_group")
    has_centre = bool_or(col("reach") >= col("size"))
    is_candidate = (F.min("component") < F.max("component")) & has_centre
    buckets = postings.groupBy("shingle").agg(
        when(is_candidate, F.min("component")).alias("first")
    )
    return (
        salted_join(postings, filter_not_null(buckets, "first"), "shingle")
        .withColumn("is_first_group", col("component") == col("first"))
        .drop("first")
    )


def _select_centres(postings: DataFrame, count: int) -> DataFrame:
    """Select the postings with the fewest unshared shingles, as they are most likely to match."""
    size_margin = col("reach") - col("size")
    group_keys = ["shingle", "is_first_group"]
    return top_n_per_group(
        postings.where(size_margin >= 0),
        group_keys,
        [size_margin.desc(), "doc_id"],
        count,
    )


def _build_candidate_edges(centres: DataFrame, postings: DataFrame) -> DataFrame:
    """Build edges from `centres` to bucket members in other components that pass the size filter."""
    centres = centres.select("shingle", struct("*").alias("centre"))
    return (
        salted_many_to_many_join(postings, centres, "shingle")
        .where(col("component") != col("centre.component"))
        .where(
            (col("size") <= col("centre.reach")) & (col("centre.size") <= col("reach"))
        )
        .select(col("centre.doc_id").alias("src"), col("doc_id").alias("dst"))
        .distinct()
    )
