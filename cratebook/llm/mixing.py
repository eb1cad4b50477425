"""Mix sources to target weights with Pareto order sampling (Rosén, 1997).

A source whose target is 1.6 times its size contributes one copy of every document, plus a sample
for the remaining 0.6. Each document has its own inclusion probability. Documents are ranked by
random odds divided by their inclusion odds, and selected in rank order until the sample reaches its
target word count. Only built-in Spark functions are used, and no text is shuffled as long as the
sources table is small enough to broadcast.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cratebook.llm.tasks import materialize_to_storage, sanitize_text
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import OrderedGroups, row_index, sum_before

# Maps a source's name and its zero-based index (in code point order of names) to its weight.
Weights = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for preferences, so that sums do not depend on aggregation order.
_PREFERENCE_SCALE = 1000
_STUB_WORDS = 50


def round_robin_weights(*weights: float) -> Weights:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    return lambda _, index: lit([float(w) for w in weights])[
        (index % len(weights)).cast("int")
    ]


def weights_by_source(weights: Mapping[str, float], default: float = 0) -> Weights:
    """Look up weights by source name, using `default` for unlisted and null sources."""

    def get_weight(name: Column, _: Column) -> Column:
        names = lit(list(weights)).cast("array<string>")
        weight_map = map_from_arrays(names, lit([float(w) for w in weights.values()]))
        return coalesce(try_element_at(weight_map, name), lit(float(default)))

    return get_weight


def prefer_full_documents(size: Column) -> Column:
    """Return a preference near 0 for very short documents, approaching 1 at a few hundred words."""
    return 1 - _STUB_WORDS / (size + _STUB_WORDS)


@dataclass(frozen=True)
class SourceMixture:
    """A mixture of `volume` times the total word count, allocated across sources by `weights`.

    Each source is capped at `max_copies` times its word count, and the excess is redistributed to
    the others by weight. A document's `preference`, from 0 to 1 and computed from its size or any
    other column, raises its inclusion probability relative to the rest of its source. Each source's
    output word count is within half a document of its target.

    A null text has size 0, and a source with no words or zero weight contributes nothing. Sampling
    hashes `seed` and `doc_id`, so it is deterministic. Duplicate rows, like any rows tied in rank,
    are sampled together as one document. A null `source` or `doc_id` is treated as a regular value,
    and empty input produces an empty mixture.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 2
    preference: Callable[[Column], Column] = prefer_full_documents
    seed: int = 0

    def allocate(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row."""
        stats_df = materialize_to_storage(self._measured(documents))
        joined_df = salted_join(stats_df, self._plan(stats_df), "source_key")
        return joined_df.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Build the mixture by repeating each row by its `copies` count from `allocate`."""
        stats_df = materialize_to_storage(self._measured(documents))
        rows_df = self._measured(documents, struct("*").alias("row"))
        joined_df = salted_join(
            rows_df, self._plan(stats_df), "source_key", sample_from=stats_df
        )
        return joined_df.select(inline(array_repeat("row", _num_copies())))

    def _measured(self, documents: DataFrame, *extra_cols: Column) -> DataFrame:
        size = regexp_count(sanitize_text("text"), lit(_WORD_PATTERN)).cast("long")
        preference = least(greatest(self.preference(size), lit(0)), lit(1))
        draw = (
            shiftrightunsigned(xxhash64(lit(self.seed), "doc_id"), 12) + 0.5
        ) / 2.0**52
        # The join key is never null, and sorts by source name with nulls last.
        source_key = coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))
        return documents.select(
            "doc_id",
            "source",
            source_key.alias("source_key"),
            size.alias("size"),
            F.round(preference * _PREFERENCE_SCALE).cast("long").alias("preference"),
            draw.alias("draw"),
            *extra_cols,
        )

    def _plan(self, stats_df: DataFrame) -> DataFrame:
        """Compute `target`, `whole` copies, sample `fraction` and `last_rank` cutoff per source."""
        quotas_df = self._quotas(self._sources(stats_df))
        ranks_df = (
            salted_join(stats_df, quotas_df, "source_key")
            .groupBy("source_key", "sample_end", _pareto_rank().alias("rank"))
            .agg(F.sum("size").alias("size"))
        )
        # Use one running sum over all sources so that a large source is never sorted by one task.
        ranking = OrderedGroups.whole(ranks_df, ["source_key", "rank"])
        cutoffs_df = (
            ranking.add(before=sum_before(col("size")))
            .rows()
            .where(col("before") + col("size") / 2 < col("sample_end"))
            .groupBy("source_key")
            .agg(F.max("rank").alias("last_rank"))
        )
        return materialize_to_storage(quotas_df.join(cutoffs_df, "source_key", "left"))

    def _sources(self, stats_df: DataFrame) -> DataFrame:
        mean_preference = try_divide(
            F.sum(col("size") * col("preference")), F.sum("size")
        )
        totals_df = stats_df.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size"),
            mean_preference.alias("usual_preference"),
        )
        ordered = OrderedGroups.whole(totals_df, ["source_key"])
        indexed = ordered.add(
            place=row_index(), words_before=sum_before(col("source_size"))
        )
        weight = self.weights(col("source"), col("place"))
        return materialize_to_storage(
            indexed.rows().withColumn("weight", weight).drop("source", "place")
        )

    def _quotas(self, sources_df: DataFrame) -> DataFrame:
        size = col("source_size")
        target = least(
            col("weight") * self._words_per_weight(sources_df), self.max_copies * size
        )
        rate = coalesce(try_divide(target, size), lit(0.0))
        return sources_df.select(
            "source_key",
            "source_size",
            "usual_preference",
            target.alias("target"),
            floor(rate).cast("int").alias("whole"),
            (rate % 1).alias("fraction"),
            (col("words_before") + (rate % 1) * size).alias("sample_end"),
        )

    def _words_per_weight(self, sources_df: DataFrame) -> float:
        """Compute the word quota per unit of weight, iterating until no more sources are capped."""
        size = col("source_size")
        weight = col("weight")
        quota = 0.0
        while True:
            is_capped = weight * quota >= self.max_copies * size
            capped_words = self.max_copies * F.sum(when(is_capped, size).otherwise(0))
            uncapped_weight = F.sum(when(~is_capped, weight))
            quota_expr = try_divide(
                self.volume * F.sum(size) - capped_words, uncapped_weight
            )
            next_quota = sources_df.agg(quota_expr).first()[0]
            if next_quota is None or next_quota <= quota:
                return quota
            quota = next_quota


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or null if the source needs no sampling.

    Inclusion probabilities lie strictly between 0 and 1, and their size-weighted mean equals the
    source's sample fraction.
    """
    fraction, draw = col("fraction"), col("draw")
    preference_delta = (col("preference") - col("usual_preference")) / _PREFERENCE_SCALE
    inclusion_prob = fraction + fraction * (1 - fraction) * preference_delta
    return try_divide(draw * (1 - inclusion_prob), (1 - draw) * inclusion_prob)


def _num_copies() -> Column:
    return col("whole") + when(_pareto_rank() <= col("last_rank"), 1).otherwise(0)
