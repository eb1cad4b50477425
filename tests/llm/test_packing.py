"""Test packing plans against length histograms, and packed sequences against tokenizer output."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratebook.llm import queries
from cratebook.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    assign_chunks_to_sequences,
)
from cratebook.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_splits,
    plan_windows,
)
from cratebook.llm.tokenizing import Encoding, vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    read_rows,
    with_conflicting_columns,
)
from tests.records import frame
from tests.settings import CLUSTER_LIKE_CONF, configured

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.load(
        spark, vocabulary_path(queries.PACKING_TOKENIZER), queries.END_ID
    )


def get_sequence_lengths(chunks):
    """Return each sequence's token count, asserting IDs run from 0 and chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_integer_partitions_match_brute_force():
    candidates = [
        itertools.combinations_with_replacement(range(12, 0, -1), n) for n in (1, 2, 3)
    ]
    expected = [parts for parts in itertools.chain(*candidates) if sum(parts) == 12]
    assert sorted(integer_partitions(12, 3, 12)) == sorted(expected)


@pytest.mark.parametrize("seed", range(10))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(20, 15 + 3 * seed))
    target = rng.normal(size=20)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-5).all()
        and np.allclose(neg_gradient * solution, 0)
    )


def test_nnls_finds_perfect_packing_where_greedy_fails():
    # Greedy longest-first would pair the 4s, pad each pair with two tokens and need 1,167 windows.
    assert plan_windows(np.bincount([4] * 1000 + [3] * 2000, minlength=11)) == [
        (1000, ((4, 1), (3, 2)), 0)
    ]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(window=st.sampled_from([1, 7, 64, 301]), data=st.data())
def test_plan_has_exactly_one_slot_per_chunk(window, data):
    chunk_counts = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12))
    )
    slot_counts = Counter()
    for layout in plan_windows(
        np.array([chunk_counts.get(length, 0) for length in range(window + 1)])
    ):
        assert window - sum(length * n for length, n in layout.runs) == layout.free >= 0
        for length, count in layout.runs:
            slot_counts[length] += layout.windows * count
    assert slot_counts == chunk_counts


@pytest.mark.parametrize(
    "lengths", [[2049], [1400], [3000], [830, 2100], range(2049, 4096, 50)], ids=str
)
def test_hard_to_pack_lengths_are_split_to_reduce_padding(lengths):
    histogram = np.bincount(lengths, minlength=4097) * 10**9
    splits, layouts = plan_splits(histogram, 0.01)
    assert all(
        sum(parts) == length and len(parts) <= 4 for length, parts in splits.items()
    )
    assert (
        sum(layout.windows * (4096 - layout.free) for layout in layouts)
        == sum(lengths) * 10**9
    )
    assert sum(lengths) * 10**9 > 0.989 * 4096 * sum(
        layout.windows for layout in layouts
    )
    assert plan_splits(histogram, 1)[0] == {}


def test_duplicates_just_over_half_a_window_are_split_without_token_loss(
    spark, encoding
):
    text = " ".join("abcdefghijklmnopqrstuvwxyz1234567890")
    records = [*enumerate([text] * 200), (7, text), (None, text), (300, None)]
    with configured(spark, CLUSTER_LIKE_CONF):
        df = with_conflicting_columns(documents(spark, records))
        chunks = pack(df, encoding, window=64).collect()
    sequence_lengths = get_sequence_lengths(chunks)
    assert max(sequence_lengths) <= 64 and sum(sequence_lengths) > 0.98 * 64 * len(
        sequence_lengths
    )
    assert all(len(chunk.ids) == 2 * chunk.length for chunk in chunks)
    actual = Counter(
        (chunk.doc_id, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(
            np.frombuffer(chunk.ids, "<u2").tolist(), chunk.start
        )
    )
    reference_ids = reference_token_ids(
        queries.PACKING_TOKENIZER, [text for _, text in records]
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for (doc_id, _), ids in zip(records, reference_ids)
        for indexed_token in enumerate(ids)
    )


def test_sample_documents_are_packed_losslessly_with_low_padding(spark, sample_dir):
    records = read_rows(sample_dir)
    reference_ids = reference_token_ids(
        queries.PACKING_TOKENIZER, [record["text"] for record in records]
    )
    expected = [
        (
            record["doc_id"],
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
            len(ids),
        )
        for record, ids in zip(records, reference_ids)
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    chunks = queries.pack_documents(spark, sample_dir).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    sequence_lengths = get_sequence_lengths(chunks)
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.985 * 4096 * len(
        sequence_lengths
    )


def test_edge_case_documents_round_trip_through_sequences(spark, encoding):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "other"),
        (None, "a " * 15),
        (20, "a " * 31),
    ]
    with configured(spark, CLUSTER_LIKE_CONF):
        chunks_df = chunk_documents(
            with_conflicting_columns(documents(spark, records)), encoding, 16
        )
        sequences = assemble_sequences(
            assign_chunks_to_sequences(chunks_df, 16), encoding, 16, 65535
        ).collect()
    actual = []
    for sequence in sequences:
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u2"), np.cumsum(sequence.lengths)
        )
        assert len(sequence.ids) == 32 and (padding == 65535).all()
        actual += zip(sequence.doc_ids, (chunk.tolist() for chunk in chunks))
    reference_ids = reference_token_ids(
        queries.PACKING_TOKENIZER, [text for _, text in records]
    )
    expected = [
        (doc_id, ids[start : start + 16])
        for (doc_id, _), ids in zip(records, reference_ids)
        for start in range(0, len(ids), 16)
    ]
    assert_same_rows(actual, expected)


def test_assignment_is_independent_of_partitioning_with_skewed_lengths(spark):
    chunks_df = frame(
        spark, [(i, 0, 5 if i % 2 else 1 + i % 31) for i in range(900)], PIECES_SCHEMA
    )
    assignments = assign_chunks_to_sequences(chunks_df, 32).collect()
    assert max(get_sequence_lengths(assignments)) == 32
    with configured(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(
            assign_chunks_to_sequences(chunks_df.repartition(7), 32),
            [tuple(row) for row in assignments],
        )


def test_empty_input_returns_no_chunks(spark, encoding):
    assert assign_chunks_to_sequences(
        chunk_documents(documents(spark, []), encoding)
    ).isEmpty()
    assert pack(documents(spark, []), encoding).isEmpty()


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_chunks_to_sequences(
            frame(spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], PIECES_SCHEMA), 8
        )
