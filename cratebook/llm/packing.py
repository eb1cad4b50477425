"""Pack documents into fixed-length training sequences with little padding.

Spark computes a histogram of chunk lengths, `packing_plan` converts it into sequence layouts, and
each chunk is assigned a slot based on its rank among chunks of the same length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cratebook.llm.packing_plan import Layout, plan_splits, plan_windows
from cratebook.llm.tasks import map_batches, materialize_to_storage, sanitize_text
from cratebook.llm.tokenizing import Encoding
from cratebook.llm.words import to_binary_array, lengths_to_offsets, enumerate_runs
from cratebook.scaling.ordered import OrderedGroups, row_index

CONTEXT_LENGTH = 4096


def pack(
    documents: DataFrame,
    encoding: Encoding,
    *,
    content: Sequence[Column | str] = ("ids",),
    window: int = CONTEXT_LENGTH,
    max_depth: int = 3,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize `documents` once, split them into chunks and assign each chunk to a sequence.

    Returns one row per chunk: `doc_id`, `start`, `length`, the `content` columns, `doc_tokens`,
    `sequence_id` and `offset`. Nulls, duplicate rows, other columns and empty input are handled as
    in `chunk_documents` and `assign_chunks_to_sequences`. If the padding ratio would exceed
    `max_padding`, chunks that pack poorly are split further; a value of 1 disables this. `content`
    is computed from a chunk's binary `ids` before any shuffle, so token ids are only shuffled if
    `content` includes them.
    """
    materialized = _materialize_with_keys(chunk_documents(documents, encoding, window))
    chunks = materialized.select("key", "piece.*")
    splits, layouts = plan_splits(
        _compute_length_histogram(chunks, window), max_padding, max_depth
    )
    subchunks = _split_chunks(chunks, splits, encoding.id_bytes)
    projected = subchunks.select(
        "key", "doc_id", "start", "length", *content, "doc_tokens"
    )
    return projected.join(_compute_placements(subchunks, layouts), "key").drop("key")


def chunk_documents(
    documents: DataFrame, encoding: Encoding, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize `documents` into chunks: `doc_id`, `start`, `length`, `doc_tokens` and binary `ids`.

    Only documents longer than `window` are split, into full-length chunks and a remainder. A null
    or empty text produces one chunk containing only the end token. Duplicate rows each produce
    their own chunks, and a null `doc_id` is preserved. Other columns are ignored, and empty input
    returns no rows.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        token_ids, doc_offsets = encoding.encode(batch["text"])
        doc_lengths = np.diff(doc_offsets)
        doc_indices, chunk_indices = enumerate_runs(-(-doc_lengths // window))
        chunk_lengths = np.minimum(
            window, doc_lengths[doc_indices] - chunk_indices * window
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_indices * window,
                "length": chunk_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(token_ids, lengths_to_offsets(chunk_lengths)),
            }
        )

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, chunk_batch, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH, max_depth: int = 3
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset` within it, replacing those columns if present.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    ordered by the hash of `doc_id` and `start`, so the result does not depend on partitioning.
    `max_depth` is the maximum number of lengths per combination in the least squares problem.
    Raises `ValueError` if a `length` is not between 1 and `window`.
    """
    materialized = _materialize_with_keys(chunks.drop("sequence_id", "offset"))
    keys = materialized.select("key", "piece.doc_id", "piece.start", "piece.length")
    placements = _compute_placements(
        keys, plan_windows(_compute_length_histogram(keys, window), max_depth)
    )
    return materialized.join(placements, "key").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_chunks: DataFrame,
    encoding: Encoding,
    window: int = CONTEXT_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Build one row per `sequence_id`: `ids` padded to `window`, and chunk `doc_ids` and `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(encoding.id_bytes, "little"))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, window * encoding.id_bytes, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _materialize_with_keys(chunks: DataFrame) -> DataFrame:
    """Wrap each row in a `piece` struct with a unique `key`, materialized to be stable on retries."""
    key = monotonically_increasing_id()
    return materialize_to_storage(
        chunks.select(struct("*").alias("piece"), key.alias("key"))
    )


def _split_chunks(
    chunks: DataFrame, splits: dict[int, list[int]], id_bytes: int
) -> DataFrame:
    """Replace each chunk whose length is in `splits` with subchunks of the listed sizes."""
    if not splits:
        return chunks
    split_rows = [
        {"length": length, "skipped": sum(sizes[:index]), "size": size}
        for length, sizes in splits.items()
        for index, size in enumerate(sizes)
    ]
    # Safe to broadcast: with a few rows per length, the context length bounds the table size.
    split_lookup = broadcast(
        chunks.sparkSession.createDataFrame(pa.Table.from_pylist(split_rows))
    )
    offset = coalesce("skipped", lit(0))
    size = coalesce("size", "length")
    ids = col("ids").substr(
        (offset * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
    )
    return chunks.join(split_lookup, "length", "left").select(
        struct("key", offset.alias("skipped")).alias("key"),
        "doc_id",
        (col("start") + offset).alias("start"),
        size.alias("length"),
        "doc_tokens",
        ids.alias("ids"),
    )


def _compute_placements(chunks: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Compute the `sequence_id` and `offset` for each chunk `key`."""
    keys = chunks.select("key", "length", xxhash64("doc_id", "start").alias("draw"))
    ranked = (
        OrderedGroups.whole(keys, ["length", "draw", "key"])
        .add(rank=row_index())
        .rows()
    )
    rank_in_run = col("rank") - col("first_rank")
    repeat_index = call_function("div", rank_in_run, col("windows"))
    return (
        ranked.join(
            broadcast(_build_slot_table(chunks.sparkSession, layouts)), "length"
        )
        .where((rank_in_run >= 0) & (repeat_index < col("repeats")))
        .select(
            "key",
            (col("first_sequence") + rank_in_run % col("windows")).alias("sequence_id"),
            (col("first_offset") + repeat_index * col("length")).alias("offset"),
        )
    )


def _compute_length_histogram(chunks: DataFrame, window: int) -> np.ndarray:
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length between 1 and {window}")
    return histogram


def _build_slot_table(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup table with one row per layout run and the start of its contiguous rank range.

    A plan has a few layouts per length, so the context length bounds the table size.
    """
    runs, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            runs.append((length, sequence_id, offset, layout.windows, repeats))
            offset += length * repeats
        sequence_id += layout.windows
    columns = ["length", "first_sequence", "first_offset", "windows", "repeats"]
    slots = dict(
        zip(columns, np.array(sorted(runs), np.int64).reshape(-1, len(columns)).T)
    )
    slots["first_rank"] = lengths_to_offsets(slots["windows"] * slots["repeats"])[:-1]
    return spark.createDataFrame(pa.table(slots))
