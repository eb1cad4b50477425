"""Helpers for running vectorized Python in Spark tasks and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from cratebook.files import HadoopDirectory
from cratebook.scaling.workspace import estimate_size_bytes, materialize, new_temp_path
from cratebook.session import unless_set

T = TypeVar("T")

# Target text size per slice. Intermediate arrays need roughly 20 times as much memory.
_SLICE_BYTES = 3 << 20
_MIN_SPLIT_BYTES = 4 << 20
_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Free disk space by deleting upstream shuffle files once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_contexts_with_package = WeakSet()
_worker_cache: dict[Hashable, object] = {}


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over `df` in Arrow batches of a few megabytes of text each."""
    ship_package(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                yield from func(chunk)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to sanitized text as an Arrow UDF, a few megabytes at a time."""
    ship_package(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        chunks = slice_batch(pa.record_batch({"text": texts}))
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return arrow_udf(apply, return_type)(sanitize_text(text))


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a few megabytes of text each. Oversized rows are never split."""
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // _SLICE_BYTES, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def cache_per_worker(factory: Callable[..., T], *args: Hashable) -> T:
    """Return `factory(*args)`, cached across a worker's tasks. Only the latest entry is kept."""
    key = (factory, *args)
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def compact_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes default to zstd and shuffle file cleanup."""
    return unless_set(spark, _WRITE_SETTINGS)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it is computed once and survives executor loss."""
    with compact_writes(df.sparkSession):
        return materialize(df)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Return `df`, rewritten as one file per core if it is too small for reads to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    return (
        materialize_to_storage(df.repartition(n_cores))
        if size_bytes < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Spark-resolved URI to an Arrow file system and path for use in tasks."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent.parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    staging_dir = HadoopDirectory(spark, new_temp_path(spark, "code"))
    archive_name = f"{package_dir.name}-tasks.zip"
    staging_dir.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(f"{staging_dir.uri()}/{archive_name}")
    _contexts_with_package.add(sc)
