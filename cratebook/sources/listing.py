"""Distributed listing of empty files, run on the executors one directory level at a time."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cratebook.files import HadoopDirectory

_WILDCARD = re.compile(r"[*?\[{\\]")
_GLOB_TOKEN = re.compile(r"\\.|\[[^\]]+\]|\{[^{}]*\}|.")


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `modificationTime` of zero-byte files at or under a path or glob.

    Like Spark's readers, this skips names that start with `_` or `.`. Executors must be able to
    access the files through Arrow: on a shared mount, HDFS, S3, GCS or Azure.
    """
    wildcard = _WILDCARD.search(path)
    prefix_end = path.rfind("/", 0, wildcard.start()) + 1 if wildcard else len(path)
    base_uri = (
        HadoopDirectory(spark, path[:prefix_end] or ".")
        .uri()
        .replace("s3a://", "s3://", 1)
    )
    patterns = [
        _glob_to_regex(segment) for segment in path[prefix_end:].split("/") if segment
    ]

    entries = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    for pattern in [*patterns, None]:
        entries = _expand_directories(entries, base_uri, pattern, recursive=False)
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    return _expand_directories(entries, base_uri, None, recursive=True)


def _expand_directories(
    entries: DataFrame, base_uri: str, pattern: str | None, *, recursive: bool
) -> DataFrame:
    """Expand each directory into its empty files and subdirectories.

    If `recursive` is set, expand it into all empty files under it instead. If `pattern` is given,
    names must match it, and files found at an earlier level are dropped.
    """
    not_hidden_regex = r"(?![_.]|.*\._COPYING_$)"
    schema = pa.schema(
        {"path": pa.string(), "modificationTime": pa.timestamp("us", "UTC")}
    )

    def list_directory(
        filesystem: fs.FileSystem, directory: str
    ) -> Iterator[fs.FileInfo]:
        for entry in filesystem.get_file_info(fs.FileSelector(directory)):
            if not re.fullmatch(
                not_hidden_regex + (pattern or ".*"), entry.base_name, re.DOTALL
            ):
                continue
            if recursive and not entry.is_file:
                yield from list_directory(filesystem, entry.path)
            elif not entry.size:
                yield entry

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(base_uri)
        for batch in batches:
            for entry in filesystem.get_file_info(
                [path or root for path in batch["path"].to_pylist()]
            ):
                if entry.is_file and pattern:
                    continue
                file_infos = (
                    [entry]
                    if entry.is_file
                    else list(list_directory(filesystem, entry.path))
                )
                columns = [
                    [info.path for info in file_infos],
                    [info.mtime for info in file_infos],
                ]
                yield pa.record_batch(columns, schema=schema)

    return entries.mapInArrow(expand_batches, "path string, modificationTime timestamp")


def _glob_to_regex(glob: str) -> str:
    def translate_token(match: re.Match) -> str:
        token = match[0]
        if len(token) == 1 or token[0] == "\\":
            return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token[-1]))
        if token[0] == "[":
            return token.replace("[!", "[^", 1)
        return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"

    return _GLOB_TOKEN.sub(translate_token, glob)
