"""Entity resolution: match a company across ids, even if its name has also changed.

There are no labelled pairs, so a shared name serves as a positive label. A classifier trained on
the remaining features then finds similar pairs that do not share a name
(positive-unlabelled learning; Elkan and Noto, 2008).
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, least, lit, log, sqrt

from cratebook.graphs.edges import symmetrize_edges
from cratebook.learning.company_pairs import (
    compare_company_pairs,
    extract_shared_features,
)
from cratebook.learning.features import (
    SCORE_DECIMALS,
    feature_vector,
    positive_probability,
)
from cratebook.operators.identity import cluster_company_ids
from cratebook.scaling.workspace import materialize


def match_companies(
    orders: DataFrame, *, threshold: float = 0.3, min_similarity: float = 0.25
) -> DataFrame:
    """Map each company id to a `resolved_id` shared by all ids of the same company.

    Scores every pair with at least `min_similarity` (see `company_pairs`). Ids are clustered
    transitively when the combined name and classifier score reaches `threshold`. `id_count` is the
    cluster size. `learned_score` is the id's highest classifier score among matches where the name
    score alone was insufficient, or null if there are none; review low values manually.
    """
    pairs = compare_company_pairs(extract_shared_features(orders), min_similarity)
    featurized = materialize(
        pairs.select("src", "dst", _name_score(), _build_features())
    )
    name_score = col("name_score")
    match_score = col("match_score")
    matches = _score_pairs(featurized).where(
        1 - (1 - name_score) * (1 - match_score) >= threshold
    )
    edges = materialize(matches.drop("features"))
    learned_scores = (
        symmetrize_edges(edges.where(name_score < threshold))
        .groupBy(col("src").alias("company_id"))
        .agg(F.max(match_score).alias("learned_score"))
    )
    return cluster_company_ids(orders, edges).join(learned_scores, "company_id", "left")


def _name_score() -> Column:
    """Score how strongly a shared name indicates a match, from 0 to 1.

    A high score requires that both ids use the name often, and that either the name is rare or the
    ids also share contacts. Neither holds for a placeholder such as "Cash sale".
    """
    other_id_count = col("fewest_name") - 1
    ambiguity = (1 - 1 / other_id_count) * (
        1 - coalesce("overlap_contact", lit(0.0)) ** 2
    )
    score = least(sqrt(coalesce("overlap_name", lit(0.0))), lit(1.0)) * (1 - ambiguity)
    return F.round(coalesce(score, lit(0.0)), SCORE_DECIMALS).alias("name_score")


def _build_features() -> Column:
    # Name token overlap is excluded because it would leak the label.
    overlaps = [col(f"overlap_{kind}") for kind in ("contact", "city", "owner")]
    rarities = [
        1 / log(f"fewest_{kind}") for kind in ("word", "contact", "city", "owner")
    ]
    return feature_vector(map(sqrt, overlaps + rarities))


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Add `match_score`, which is 0 unless the name-based labels contain both classes."""
    is_name_match = col("name_score") > 0.5
    if pairs.select(is_name_match).distinct().count() < 2:
        return pairs.withColumn("match_score", lit(0.0))
    # Ids with few orders rarely share a name, so the first fit underweights their sparse evidence.
    # The second fit adds the confident matches of the first as positive labels (self-training).
    first_pass = _fit_and_score(pairs, is_name_match)
    return _fit_and_score(first_pass, is_name_match | (col("match_score") > 0.5))


def _fit_and_score(pairs: DataFrame, is_known_match: Column) -> DataFrame:
    examples = pairs.withColumn("label", is_known_match.cast("double"))
    scored = (
        LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples).transform(examples)
    )
    # The model predicts P(labelled); divide by its mean over labelled pairs to estimate P(match).
    label_frequency = (
        scored.where(col("label") == 1).agg(avg(positive_probability())).first()[0]
    )
    score = F.round(
        least(positive_probability() / label_frequency, lit(1.0)), SCORE_DECIMALS
    )
    return scored.select(
        "src", "dst", "name_score", "features", score.alias("match_score")
    )
