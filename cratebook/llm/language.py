"""Language identification with unigram models that marginalize over segmentations.

Each language has its own probabilities for the tokens of a fixed, public vocabulary. The likelihood
of a word is the sum over all its segmentations, computed with the forward algorithm, and that of a
text is the product over its words. The probabilities are trained with expectation maximization
(Kudo, ACL 2018), one Spark job per iteration; the vocabulary itself never changes.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from cratebook.llm.lattice import Lattice, Vocabulary
from cratebook.llm.tasks import (
    map_batches,
    map_texts,
    cache_per_worker,
    materialize_to_storage,
    sanitize_text,
)
from cratebook.llm.words import WordCache, flatten_bytes, split_words
from cratebook.scaling.groups import filter_not_null

UNDETERMINED = "und"
# The model is broadcast to every executor and takes four bytes per (language, token) pair.
MAX_LANGUAGES = 512

_LETTER_PATTERN = r"\p{L}"
# Probability mass spread uniformly over all tokens, so that an unseen token favours no language.
_SMOOTHING = 0.01
# Fixed-point scale for expected counts, so that sums do not depend on aggregation order.
_COUNT_SCALE = 1 << 16
# Approximate size of each lattice batch, in bytes times languages.
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities of each token (row) in each language (column), and language log priors."""

    pieces: tuple[bytes, ...]
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def read_tiktoken_vocabulary(path: str) -> tuple[bytes, ...]:
    """Read a tiktoken rank file, adding all single-byte tokens so any word can be segmented."""
    tokens = [
        base64.b64decode(encoded) for encoded in Path(path).read_bytes().split()[::2]
    ]
    single_bytes = [bytes([value]) for value in range(256)]
    return tuple(filter(None, dict.fromkeys(tokens + single_bytes)))


def train_language_model(
    documents: DataFrame,
    tokens: tuple[bytes, ...],
    *,
    documents_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the `text` of the `documents` with a non-null `lang`.

    Languages with more than `documents_per_language` documents are downsampled to about that many
    by hashing `doc_id`. Priors use the counts before sampling. If no document is labelled, the
    model has no languages.
    """
    labelled_df = filter_not_null(documents, "lang")
    count_rows = (
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(row["lang"] for row in count_rows)
    doc_counts = np.array([row["count"] for row in count_rows], float)
    log_probs = np.full(
        (len(tokens), len(count_rows)), -np.log(len(tokens)), np.float32
    )
    if languages:
        lang_idx = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
        num_docs = lit(doc_counts.tolist())[lang_idx].cast("long")
        sampled_df = labelled_df.where(
            pmod(xxhash64("doc_id"), num_docs) < documents_per_language
        )
        texts_df = sampled_df.select(
            lang_idx.alias("language"), sanitize_text("text").alias("text")
        )
        word_counts_df = materialize_to_storage(_count_words(texts_df))
        tokens_bc = documents.sparkSession.sparkContext.broadcast(tokens)
        for _ in range(iterations):
            log_probs = _run_em_step(word_counts_df, tokens_bc, log_probs)
    return LanguageModel(
        tokens, languages, log_probs, np.log(doc_counts / doc_counts.sum())
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (`lang_pred`) and its posterior (`score`).

    The full text is scored, ignoring case and words without letters. The result is `und` and 0 if
    the text is null or has no letters, or if the model has no languages. Ties go to the language
    name that sorts first. The posterior includes an unknown language with a uniform token
    distribution and the prior of the rarest known language, so out-of-distribution texts score
    near 0.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text,
        lambda texts: cache_per_worker(_Classifier, model_bc.value).classify(texts),
        "lang_pred string, score double",
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the `documents` whose predicted language has a posterior of at least `min_score`.

    If the model has no languages, every text containing a letter is kept. Null and empty texts are
    dropped, duplicate rows are kept or dropped together, and all columns are preserved.
    """
    if not model.languages:
        return documents.where(col("text").rlike(_LETTER_PATTERN))
    pred = predict_language("text", model)
    return documents.where(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = split_words(batch["text"])
        languages = batch["language"].to_numpy()[words.text_numbers()]
        keys = words.codes.astype(np.int64) * MAX_LANGUAGES + languages
        is_word = _has_letter(words.distinct)[words.codes]
        keys, counts = np.unique(keys[is_word], return_counts=True)
        codes, languages = np.divmod(keys, MAX_LANGUAGES)
        normalized = _normalize_words(words.distinct).cast(pa.string()).take(codes)
        yield pa.record_batch(
            {"language": languages, "word": normalized, "repeats": counts}
        )

    partial_counts_df = map_batches(
        texts_df, count_batch, "language long, word string, repeats long"
    )
    return partial_counts_df.groupBy("language", "word").agg(
        F.sum("repeats").alias("repeats")
    )


def _run_em_step(
    words_df: DataFrame, tokens_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    log_probs_bc = words_df.sparkSession.sparkContext.broadcast(log_probs)

    def run_e_step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = cache_per_worker(Vocabulary, tokens_bc.value)
        for lang_idx in batch["language"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["language"], lang_idx))
            model, word_counts = (
                log_probs_bc.value[:, lang_idx].astype(float),
                lang_batch["repeats"].to_numpy(),
            )
            counts = sum(
                Lattice(vocabulary, lang_batch["word"][chunk]).expected_counts(
                    model, word_counts[chunk]
                )
                for chunk in _batch_slices(lang_batch["word"], models=1)
            )
            token_ids = np.flatnonzero(counts)
            scaled_counts = np.rint(counts[token_ids] * _COUNT_SCALE).astype(np.int64)
            yield pa.record_batch(
                {
                    "cell": token_ids * log_probs_bc.value.shape[1] + lang_idx,
                    "n": scaled_counts,
                }
            )

    totals = (
        map_batches(words_df, run_e_step, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(log_probs.shape)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts)).astype(
        np.float32
    )


class _Classifier:
    def __init__(self, model: LanguageModel):
        self._vocabulary = Vocabulary(model.pieces)
        unknown_log_probs = np.full(
            len(model.pieces), -np.log(len(model.pieces)), np.float32
        )
        self._log_probabilities = np.column_stack(
            [model.log_probabilities, unknown_log_probs]
        )
        self._log_priors = np.append(model.log_priors, model.log_priors.min(initial=0))
        self._names = pa.array([UNDETERMINED, *model.languages])
        self._word_scores = WordCache(self._score_words) if model.languages else None

    def classify(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self._word_scores and has_letter.any():
            words = split_words(texts.filter(has_letter))
            word_scores = self._word_scores(words.distinct).flatten().to_numpy()
            log_likelihoods = [
                np.add.reduceat(
                    lang_scores[words.codes], words.bounds[:-1], dtype=np.float64
                )
                for lang_scores in word_scores.reshape(len(words.distinct), -1).T
            ]
            log_joint = np.column_stack(log_likelihoods) + self._log_priors
            label_ids[has_letter] = 1 + log_joint[:, :-1].argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._names.take(label_ids), scores], ["lang_pred", "score"]
        )

    def _score_words(self, words: pa.Array) -> pa.FixedSizeListArray:
        normalized = _normalize_words(words)
        num_models = len(self._log_priors)
        scores = np.zeros((len(words), num_models), np.float32)
        for chunk in _batch_slices(normalized, num_models):
            lattice = Lattice(self._vocabulary, normalized[chunk])
            scores[chunk] = lattice.log_likelihoods(self._log_probabilities)
        scores[~_has_letter(words)] = 0
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_models)


def _has_letter(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and prepend a space, the word-start marker in byte-level vocabularies."""
    return pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _batch_slices(words: pa.Array, models: int) -> list[slice]:
    # Lattice edges use about as much memory as the forward scores of three more models.
    batch_ids = flatten_bytes(words)[1][1:] * (models + 3) // _LATTICE_CELLS
    boundaries = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(words)]
    return [slice(*bounds) for bounds in zip(boundaries, boundaries[1:])]
