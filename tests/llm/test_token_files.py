"""Round-trip tests for seekable token files."""

import io
import itertools
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from cratebook.llm import queries
from cratebook.llm.seekable import SeekableFile, write_seekable
from cratebook.llm.token_files import read_token_files, write_token_files
from cratebook.llm.tokenizing import Encoding, vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    read_rows,
    with_conflicting_columns,
)
from tests.settings import CLUSTER_LIKE_CONF, configured

FRAMES = [(None, b"\1\0\2\0"), (-5, b"abcdefgh"), (7, b"\2\0" * 500)]


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(spark, vocabulary_path(queries.FILE_TOKENIZER), queries.END_ID)


@pytest.fixture
def content():
    buffer = io.BytesIO()
    write_seekable(buffer, FRAMES, id_bytes=2)
    return buffer.getvalue()


def expected_rows(records):
    token_ids = reference_token_ids(
        queries.FILE_TOKENIZER, [text for _, text in records]
    )
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(records, offsets, token_ids)
    ]


def test_file_is_valid_zstd_with_standard_seekable_footer(content):
    reader = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    assert reader.read() == b"".join(ids for _, ids in FRAMES)
    assert struct.unpack("<IBI", content[-9:]) == (len(FRAMES) + 1, 0x80, 0x8F92EAB1)
    file = SeekableFile(pa.BufferReader(content))
    assert file.doc_ids.to_pylist() == [None, -5, 7] and file.n_tokens.tolist() == [
        2,
        4,
        500,
    ]


def test_corruption_is_detected_and_other_frames_remain_readable(content):
    # Corrupt one frame. The replacement works because zstd stores very short frames uncompressed.
    file = SeekableFile(pa.BufferReader(content.replace(b"abcdefgh", b"abcdefgX")))
    assert [file.read(i).tobytes() for i in (0, 2)] == [FRAMES[0][1], FRAMES[2][1]]
    with pytest.raises(ValueError, match="Frame 1"):
        file.read(1)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableFile(pa.BufferReader(truncated))


def test_sample_round_trip_matches_reference_tokenizer(spark, sample_dir):
    records = sorted((row["doc_id"], row["text"]) for row in read_rows(sample_dir))
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_rows(records)]
    assert_same_rows(queries.write_and_read_tokens(spark, sample_dir), expected)


def test_multi_file_round_trip_and_lookup_by_id_with_edge_cases(
    spark, encoding, tmp_path
):
    records = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), *[(20, "a copy")] * 30]
    records.append((21, "so " * 200_000))
    expected = expected_rows(records)
    output_dir = str(tmp_path / "token files")
    docs_df = with_conflicting_columns(documents(spark, records[::-1])).repartition(3)
    with configured(spark, CLUSTER_LIKE_CONF):
        write_token_files(docs_df, encoding, output_dir, file_bytes=1000)
        assert_same_rows(read_token_files(spark, output_dir), expected)
        lookup_df = documents(spark, [(4,), (4,), (7,), (99,), (None,)])
        result_df = read_token_files(spark, output_dir, lookup_df)
        assert_same_rows(result_df, [row for row in expected if row[0] in (4, 7)])
    assert len(list(tmp_path.glob("*/*.zst"))) > 10
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoding, output_dir)


def test_ignores_orphan_files_from_failed_write(spark, encoding, tmp_path):
    @dataclass(frozen=True)
    class FailingEncoding(Encoding):
        def encode(self, texts):
            if "last" in texts.to_pylist():
                raise RuntimeError("lost on purpose")
            return Encoding.encode(self, texts)

    records = [*[(doc_id, "text") for doc_id in range(99)], (99, "last")]
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        with pytest.raises(Exception, match="lost on purpose"):
            write_token_files(
                documents(spark, records),
                FailingEncoding(**vars(encoding)),
                str(tmp_path),
            )
    assert list(tmp_path.glob("*.zst"))
    write_token_files(documents(spark, records), encoding, str(tmp_path))
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected_rows(records))


def test_empty_input_round_trips(spark, encoding, tmp_path):
    write_token_files(documents(spark, []), encoding, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
