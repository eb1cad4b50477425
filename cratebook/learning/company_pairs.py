"""Candidate pair generation and similarity scoring for company ids.

An id's features (the `trait` column) are its names, name tokens, contacts, cities and owners. A
feature's weight is the weight of its kind, times its share of the id's mentions of that kind,
divided by log2 of the number of ids that have it. The similarity of two ids is the sum of the
smaller weight of each shared feature.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from cratebook.functions.names import distinct_owners, name_key, tokenize_name
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.hot_keys import find_hot_keys
from cratebook.scaling.joins import (
    join_with_hot_keys,
    salted_join,
    salted_many_to_many_join,
)
from cratebook.scaling.workspace import materialize

# Cities and owners are downweighted because many unrelated companies share them.
FEATURE_KIND_WEIGHTS = {
    "name": 1.0,
    "word": 1.0,
    "contact": 1.0,
    "city": 0.1,
    "owner": 0.2,
}
# Well above the floating-point error in a sum of weights.
_ROUNDING_TOLERANCE = 1e-9
# Approximate maximum number of features per row; an id uses as many buckets as it needs.
_FEATURES_PER_BUCKET = 128


class SharedFeatures(NamedTuple):
    """Features (`traits`) keyed by a surrogate key `number`, which `ids` maps to `company_id`."""

    traits: DataFrame
    ids: DataFrame


def extract_shared_features(orders: DataFrame) -> SharedFeatures:
    """Extract the features that each id shares with at least one other id.

    Each row has the feature hash (`trait`), its `kind`, `share`, id count (`holders`) and `weight`.
    `holder` is the id and `hub` is the id with the largest share of the feature. Both are structs
    of a feature count (`size`) and a surrogate key (`number`) that preserves company id order.
    """
    contacts = col("contacts")
    values_by_kind = {
        "name": array(name_key("company_name")),
        "word": tokenize_name("company_name"),
        "contact": transform(
            contacts,
            lambda x: concat(x["contact_name"], lit(" "), x["contact_surname"]),
        ),
        "city": contacts["city"],
        "owner": distinct_owners("salesowners"),
    }
    mentions = materialize(
        filter_not_null(orders, "company_id")
        .select(
            "company_id", explode(_map_by_kind(values_by_kind)).alias("kind", "values")
        )
        .select("company_id", "kind", explode("values").alias("value"))
        .where(trim("value") != "")
        .groupBy("company_id", "kind", xxhash64("kind", lower("value")).alias("trait"))
        .agg(count("*").alias("mentions"))
    )
    totals = _map_by_kind(
        {kind: F.sum(_when_kind(kind, col("mentions"))) for kind in values_by_kind}
    )
    profiles = materialize(
        mentions.groupBy("company_id")
        .agg(count("*").alias("size"), totals.alias("totals"))
        .orderBy("company_id")
        .withColumn("number", monotonically_increasing_id())
    )
    shares = salted_join(mentions, profiles, "company_id").select(
        struct("size", "number").alias("holder"),
        "kind",
        "trait",
        (col("mentions") / col("totals")[col("kind")]).alias("share"),
    )
    feature_stats = shares.groupBy("trait").agg(
        count("*").alias("holders"),
        F.max(struct("share", "holder"))["holder"].alias("hub"),
    )
    shared = salted_join(
        shares, feature_stats.where("holders > 1"), "trait", sample_from=mentions
    )
    features = materialize(shared).withColumn("weight", _feature_weight(col("share")))
    return SharedFeatures(features, profiles.select("number", "company_id"))


def compare_company_pairs(shared: SharedFeatures, min_similarity: float) -> DataFrame:
    """Return all id pairs (`src`, `dst`) with at least `min_similarity`, plus some below it.

    Each id is also paired with the hub of each of its features, which keeps a company connected
    however many ids it has. Rows have `similarity` and, per kind, the overlap of shares
    (`overlap_<kind>`) and the id count of the rarest shared feature (`fewest_<kind>`), null if none.
    """
    common = _find_common_features(
        _generate_candidate_pairs(shared.traits, min_similarity),
        _bucket_features(shared),
    )
    overlap = col("overlap")
    return common.groupBy("src", "dst").agg(
        F.sum(_feature_weight(overlap)).alias("similarity"),
        *[
            F.sum(_when_kind(kind, overlap)).alias(f"overlap_{kind}")
            for kind in FEATURE_KIND_WEIGHTS
        ],
        *[
            F.min(_when_kind(kind, col("holders"))).alias(f"fewest_{kind}")
            for kind in FEATURE_KIND_WEIGHTS
        ],
    )


def _generate_candidate_pairs(features: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate pairs as the surrogate keys `smaller` and `larger`, with `larger_size`."""
    prefixes = _apply_prefix_filter(features, min_similarity)
    joined = salted_many_to_many_join(
        prefixes, prefixes.toDF("trait", "other"), "trait"
    )
    smaller = least("holder", "other")
    larger = greatest("holder", "other")
    return materialize(
        joined.select("holder", "other")
        .union(features.select("holder", "hub"))
        .where(col("holder") != col("other"))
        .select(smaller["number"], larger["number"], larger["size"])
        .toDF("smaller", "larger", "larger_size")
        .distinct()
    )


def _bucket_features(shared: SharedFeatures) -> DataFrame:
    """Collect each id's features into one array (`held`) per hash bucket (`bundle`)."""
    bucket = _feature_bucket(col("trait"), col("holder.size")).alias("bundle")
    bucketed = (
        shared.traits.select(
            "holder.number", bucket, "trait", "share", "kind", "holders"
        )
        # Map-side aggregation would build lists of one or two features and only add shuffle bytes.
        .repartition("number", "bundle")
        .groupBy("number", "bundle")
        .agg(collect_list(struct("trait", "share", "kind", "holders")).alias("held"))
    )
    join_keys = shared.traits.select("holder.number")
    return materialize(
        salted_join(bucketed, shared.ids, "number", sample_from=join_keys)
    )


def _find_common_features(candidates: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the `kind`, `holders` and share `overlap` of each feature common to `src` and `dst`.

    `src` is the id with fewer features, so a large company's features are probed but never copied.
    The `src` features are shuffled as arrays to the matching buckets and exploded only afterwards.
    """

    def target_bucket(feature: Column) -> Column:
        return _feature_bucket(feature["trait"], col("larger_size"))

    src_features = buckets.select(
        "number", "company_id", arrays_zip("held.trait", "held.share")
    )
    probes = (
        salted_many_to_many_join(
            candidates, src_features.toDF("smaller", "src", "ours"), "smaller"
        )
        .withColumn("bundle", explode(array_distinct(transform("ours", target_bucket))))
        .withColumn(
            "ours", F.filter("ours", lambda x: target_bucket(x) == col("bundle"))
        )
        .select("larger", "bundle", "src", "ours.trait", "ours.share")
    )
    fields = ("trait", "share", "kind", "holders")
    dst_features = buckets.select(
        col("number").alias("larger"),
        "bundle",
        col("company_id").alias("dst"),
        *[col("held")[name].alias(f"their_{name}") for name in fields],
    )
    hot_keys = find_hot_keys(candidates, ["larger"])
    joined = join_with_hot_keys(probes, dst_features, ["larger", "bundle"], hot_keys)
    src_index = col("here")
    dst_index = col("there")
    return (
        joined.select("*", posexplode("trait").alias("here", "sought"))
        .withColumn("there", array_position("their_trait", col("sought")) - 1)
        .where(dst_index >= 0)
        .select(
            "src",
            "dst",
            col("their_kind")[dst_index].alias("kind"),
            col("their_holders")[dst_index].alias("holders"),
            least(col("share")[src_index], col("their_share")[dst_index]).alias(
                "overlap"
            ),
        )
    )


def _apply_prefix_filter(features: DataFrame, min_similarity: float) -> DataFrame:
    """Drop each id's most frequent features while their total weight is below `min_similarity`.

    Two similar ids both keep their rarest shared feature (Chaudhuri, Ganti and Kaushik, 2006).
    Weights are pre-aggregated by `holders`, which has few distinct values even for a huge company.
    """
    frequency_window = Window.partitionBy("holder").orderBy(desc("holders"))
    limits = materialize(
        features.groupBy("holder", "holders")
        .agg(F.sum(F.sum("weight")).over(frequency_window).alias("weight_from_here"))
        .where(col("weight_from_here") >= min_similarity - _ROUNDING_TOLERANCE)
        .groupBy("holder")
        .agg(F.max("holders").alias("most_holders"))
    )
    prefixes = salted_join(features, limits, "holder").where(
        col("holders") <= col("most_holders")
    )
    return materialize(prefixes.select("trait", "holder"))


def _feature_bucket(feature_hash: Column, feature_count: Column) -> Column:
    return pmod(feature_hash, ceil(feature_count / _FEATURES_PER_BUCKET))


def _feature_weight(share: Column) -> Column:
    kind_weight = _map_by_kind(
        {kind: lit(weight) for kind, weight in FEATURE_KIND_WEIGHTS.items()}
    )[col("kind")]
    return kind_weight * share / log2("holders")


def _map_by_kind(values: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(values)), array(*values.values()))


def _when_kind(kind: str, value: Column) -> Column:
    return when(col("kind") == kind, value)
