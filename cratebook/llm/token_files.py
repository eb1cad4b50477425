"""Store a tokenized corpus in seekable files with random access to individual documents.

The output folder contains the files and a `manifest` table, committed once all files are complete.
Each task attempt uses unique file names, so orphaned files from a lost executor are never listed.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from cratebook.files import HadoopDirectory
from cratebook.llm.seekable import SeekableFile, write_seekable
from cratebook.llm.tasks import (
    resolve_file_system,
    map_batches,
    ship_package,
    slice_batch,
    materialize_to_storage,
    sanitize_text,
)
from cratebook.llm.tokenizing import Encoding
from cratebook.llm.words import to_binary_array, lengths_to_offsets
from cratebook.scaling.hot_keys import get_shuffle_partitions
from cratebook.scaling.ordered import OrderedGroups, sum_before

_FILES_SCHEMA = "file string, doc_ids array<long>, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Memory overhead per buffered document, excluding its token ids.
_BYTES_PER_DOCUMENT = 256
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    encoding: Encoding,
    output_dir: str,
    *,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize the documents and write them in ascending `doc_id` order, across and within files.

    Each file holds about `file_bytes` before compression. Null or empty text encodes to just the
    end id. Null `doc_id`s sort first, and ties are ordered by text hash. Long documents are never
    split, other columns are ignored, and empty input produces an empty manifest.

    Executors must be able to access `output_dir` through Arrow: a shared mount, HDFS, S3, GCS or
    Azure. Raises `FileExistsError` if it already contains token files.
    """
    spark = documents.sparkSession
    ship_package(spark)
    target = HadoopDirectory(spark, output_dir)
    if target.holds("manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(uri)
        file_system.create_dir(path)
        for file_index, encoded_docs in enumerate(
            _iter_file_contents(batches, encoding, file_bytes)
        ):
            file_name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.zst"
            with file_system.open_output_stream(
                f"{path}/{file_name}", None, buffer_size=1 << 20
            ) as file:
                write_seekable(file, encoded_docs, encoding.id_bytes)
            doc_ids = pa.array(
                [[doc_id for doc_id, _ in encoded_docs]], pa.list_(pa.int64())
            )
            n_tokens = (
                sum(len(token_ids) for _, token_ids in encoded_docs)
                // encoding.id_bytes
            )
            yield pa.record_batch(
                {"file": [file_name], "doc_ids": doc_ids, "n_tokens": [n_tokens]}
            )

    texts_df = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    # Salt with the input partition id to spread exact duplicates, whose order does not matter.
    keyed_df = texts_df.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(texts_df), "doc_id", "tie", "origin"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    files = OrderedGroups.whole(
        materialize_to_storage(sorted_df.mapInArrow(write_partition, _FILES_SCHEMA)),
        ["file"],
    )
    files.add(start=sum_before(col("n_tokens"))).rows().write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and binary `ids`.

    Token ids are returned as 32-bit values. If `doc_ids_df` is given, only the files and frames for
    its `doc_id`s are read; unknown and null ids are ignored. A corrupt frame fails the read.
    """
    uri = HadoopDirectory(spark, input_dir).uri()
    files_df = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{input_dir}/manifest"
    )
    if doc_ids_df is None:
        files_df = files_df.select(
            "file", "start", lit(None).cast("array<int>").alias("frames")
        )
    else:
        files_df = (
            files_df.select(
                "file", "start", posexplode("doc_ids").alias("frame", "doc_id")
            )
            .join(doc_ids_df.select("doc_id").distinct(), "doc_id", "semi")
            .groupBy("file", "start")
            .agg(sort_array(collect_list("frame")).alias("frames"))
        )

    def read_files(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_file_system(uri)
        for row in batch.to_pylist():
            with file_system.open_input_file(f"{path}/{row['file']}") as file:
                yield from _read_document_batches(
                    SeekableFile(file), row["start"], row["frames"]
                )

    return map_batches(
        files_df.repartition(get_shuffle_partitions(files_df), "file"),
        read_files,
        _DOCUMENTS_SCHEMA,
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, file_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    buffer, buffered_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
        encoded = to_binary_array(*encoding.encode(chunk["text"]))
        for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), encoded.to_pylist()):
            buffer.append((doc_id, token_ids))
            buffered_bytes += len(token_ids) + _BYTES_PER_DOCUMENT
            if buffered_bytes >= file_bytes:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _read_document_batches(
    file: SeekableFile, token_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    frame_indices = (
        np.arange(len(file.n_tokens)) if frames is None else np.array(frames)
    )
    starts = token_offset + lengths_to_offsets(file.n_tokens)
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(file.n_tokens[frame_indices]) // _TOKENS_PER_BATCH)
        )
        + 1
    )
    for batch_frames in np.split(frame_indices, split_points):
        token_ids = np.concatenate(
            [file.read(frame) for frame in batch_frames], dtype="<u4"
        )
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(batch_frames),
                "start": starts[batch_frames],
                "n_tokens": file.n_tokens[batch_frames],
                "ids": to_binary_array(
                    token_ids, lengths_to_offsets(file.n_tokens[batch_frames])
                ),
            }
        )
