"""Document quality classifier that uses attention pooling over all passages of a document."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from cratebook.llm.attention import GatedAttention
from cratebook.llm.passages import N_FEATURES, Bags, extract_passage_features
from cratebook.llm.tasks import map_batches, map_texts, sanitize_text
from cratebook.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    enumerate_runs,
    flatten_bytes,
)
from cratebook.scaling.groups import top_n_per_group


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_passages: int = 50_000,
    steps: int = 800,
    seed: int = 0,
) -> GatedAttention:
    """Train a classifier on the `documents` whose `doc_id` has a 0/1 `quality` in `labels`.

    The model is fitted on the driver, on a sample selected by the hash of `doc_id`: at most
    `max_documents` whole documents and `max_passages` passages in total (about 1 KB each).
    Documents with more than a tenth of `max_passages` are excluded. Nulls and other label values
    are ignored, and duplicate ids count once, with their lowest label. With no labels, every text
    scores 0.5.
    """
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    texts = top_n_per_group(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"], 1
    )
    sample = (
        map_batches(
            texts,
            _featurize_batch,
            "doc_id long, label int, size long, features binary",
        )
        .where(col("size") * 10 <= max_passages)
        .withColumn(
            "passages_so_far", F.sum("size").over(Window.orderBy(*sample_order))
        )
        .where(col("passages_so_far") <= max_passages)
        .toArrow()
        .sort_by("passages_so_far")
    )
    features = flatten_bytes(sample["features"].combine_chunks())[0].view(np.float16)
    bags = Bags(
        features.reshape(-1, N_FEATURES).astype(np.float32), sample["size"].to_numpy()
    )
    return GatedAttention.fit(bags, sample["label"].to_numpy(), steps, seed)


def predict_quality(text: Column | str, model: GatedAttention) -> Column:
    """Score a text and return a struct of `score` (0 to 1), `passages` (count) and `key_passage`.

    `key_passage` is the zero-based index of the first passage with the highest attention weight. A
    null text or one without words is scored as one empty passage. Long texts are not truncated, and
    identical texts get identical scores.
    """
    float64_model = GatedAttention(*(weights.astype(np.float64) for weights in model))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        bags = extract_passage_features(texts)
        result = float64_model.forward(bags)
        text_indices, passage_indices = enumerate_runs(bags.sizes)
        # Round off floating-point noise that depends on the other texts in the batch.
        attention_order = np.lexsort((-result.attention.round(9), text_indices))
        key_passages = passage_indices[
            attention_order[lengths_to_offsets(bags.sizes)[:-1]]
        ]
        fields = [result.scores.round(9), bags.sizes, key_passages]
        return pa.StructArray.from_arrays(fields, ["score", "passages", "key_passage"])

    return map_texts(text, score_batch, "score double, passages long, key_passage long")


def _featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    bags = extract_passage_features(batch["text"])
    flat_features = bags.features.astype(np.float16).ravel()
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "size": bags.sizes,
            "features": to_binary_array(
                flat_features, lengths_to_offsets(bags.sizes * N_FEATURES)
            ),
        }
    )
