"""Test the effect of each corpus pipeline stage. The texts and the credential are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from cratebook.llm.queries import PACKING_TOKENIZER
from cratebook.llm.tasks import materialize_to_storage
from tests.comparison import assert_same_rows, rows
from tests.llm.corpus import (
    SCHEMA,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.records import make_arrow_table


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(30)} | {
        30: generate_text(rng, 6000)
    }
    secret_texts = {31: "kalo password=hunter22 mi"}
    duplicates = {40: clean_texts[0], 41: f"{clean_texts[1]} nu"}
    texts = clean_texts | secret_texts | duplicates | {50: None, 51: "", 52: "123 456"}
    sources = [None, "web"]
    records = [
        (doc_id, text, "aa", sources[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = with_conflicting_columns(
        documents(spark, [*records, records[5]])
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_storage(stage(spark, docs_df, "unused"))
        outputs.append(docs_df)
    identified_df, deduplicated_df, masked_df, mixed_df, packed_df = outputs
    assert all(df.dtypes == input_df.dtypes for df in outputs[:-1])

    assert_same_rows(
        rows(identified_df, "doc_id"),
        [(doc_id,) for doc_id in [*clean_texts, *secret_texts, *duplicates, 5]],
    )
    assert_same_rows(
        rows(deduplicated_df, "doc_id", "text"),
        list((clean_texts | secret_texts).items()),
    )
    masked_texts = clean_texts | {31: "kalo password=[SECRET] mi"}
    expected = [(doc_id, text, len(text)) for doc_id, text in masked_texts.items()]
    assert_same_rows(rows(masked_df, "doc_id", "text", "n_chars"), expected)

    sampled_ids = [doc_id for (doc_id,) in rows(mixed_df, "doc_id")]
    assert set(Counter(sampled_ids).values()) == {1, 2}
    token_counts = dict(
        zip(
            masked_texts,
            map(
                len, reference_token_ids(PACKING_TOKENIZER, list(masked_texts.values()))
            ),
        )
    )
    packed_counts = Counter()
    for segment in packed_df.collect():
        assert (
            len(segment.ids) == 2 * segment.length
            and segment.offset + segment.length <= 4096
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: repeats * token_counts[doc_id]
        for doc_id, repeats in Counter(sampled_ids).items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(make_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
