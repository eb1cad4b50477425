"""Fuzzy matching of company names at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cratebook.operators.identity import count_company_name_variants
from cratebook.scaling.groups import filter_not_null
from cratebook.scaling.joins import salted_many_to_many_join
from cratebook.scaling.workspace import materialize

# Keys are split into chunks of this many characters when computing hash signatures.
_CHUNK_LENGTH = 512


def find_similar_company_names(orders: DataFrame) -> DataFrame:
    """Find all pairs of name keys at edit distance 1: one insertion, deletion or substitution.

    The result includes each key's order row count. `share_company` indicates whether any company id
    uses both keys, which is strong evidence of a typo.
    """
    name_variants = filter_not_null(count_company_name_variants(orders), "key")
    company_keys = materialize(
        name_variants.groupBy("key", "company_id").agg(F.sum("rows").alias("rows"))
    )
    name_keys = materialize(
        company_keys.groupBy("key")
        .agg(F.sum("rows").alias("rows"), count("company_id").alias("uses"))
        .withColumn("number", monotonically_increasing_id())
    )
    pairs = materialize(_confirmed(_generate_candidate_pairs(name_keys), name_keys))
    return pairs.join(
        _match_pairs_by_company(pairs, company_keys), ["a", "b"], "left"
    ).select(
        col("a.key").alias("key_a"),
        col("b.key").alias("key_b"),
        col("a.rows").alias("rows_a"),
        col("b.rows").alias("rows_b"),
        col("share_company").isNotNull().alias("share_company"),
    )


def _delete_char_at(text: Column, pos: Column) -> Column:
    """Remove the character at 0-based position `pos` from `text`."""
    return concat(F.left(text, pos), substr(text, pos + 2))


def _generate_candidate_pairs(name_keys: DataFrame) -> DataFrame:
    """Return pairs of key ids whose hashes match after deleting the character at position `cut`.

    Two keys differ by a substitution if the same deletion makes them equal, and by an insertion if
    a deletion turns `one` into `other`. Barring hash collisions, every match is therefore a true
    pair, and the number of keys per join key is bounded by the alphabet size. Hashes are shuffled
    instead of the key strings.
    """
    key = col("key")
    start = col("start")
    chunk = col("stretch")

    def hash_context(length: int) -> Column:
        return xxhash64(F.left(key, start), substr(key, start + length + 1))

    # Hash the surrounding text once per chunk rather than per deletion, to keep long keys cheap.
    chunks = name_keys.withColumn(
        "start", explode(sequence(lit(0), F.length(key), lit(_CHUNK_LENGTH)))
    ).withColumn("stretch", substr(key, start + 1, lit(_CHUNK_LENGTH)))
    positions = sequence(lit(0), F.length(chunk) - 1)
    deletion_hashes = transform(
        positions, lambda pos: xxhash64(_delete_char_at(chunk, pos))
    )
    deletion_signatures = (
        chunks.where(chunk != "")
        .select(
            "number",
            start,
            hash_context(_CHUNK_LENGTH).alias("around"),
            deletion_hashes.alias("remainders"),
        )
        .select("*", posexplode_outer("remainders").alias("offset", "remainder"))
        .select(xxhash64("around", "remainder"), start + col("offset"), "number")
        # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
        .hint("merge")
    )
    full_key_hash = xxhash64(
        hash_context(_CHUNK_LENGTH - 1), xxhash64(chunk.substr(1, _CHUNK_LENGTH - 1))
    )
    full_key_signatures = chunks.select(full_key_hash, "number").toDF("digest", "other")

    left, right = (
        deletion_signatures.toDF("digest", "cut", side) for side in ("one", "other")
    )
    substitutions = left.join(right, ["digest", "cut"]).where(col("one") < col("other"))
    candidates = substitutions.unionByName(left.join(full_key_signatures, "digest"))
    return candidates.groupBy("one", "other").agg(F.min("cut").alias("cut"))


def _confirmed(candidates: DataFrame, name_keys: DataFrame) -> DataFrame:
    """Compare candidates' key strings to rule out hash collisions, returning pairs with `a` < `b`."""
    key_lookup = name_keys.select("number", struct("key", "rows", "uses"))
    for side in ("one", "other"):
        candidates = candidates.join(key_lookup.toDF(side, f"{side}_name"), side)
    left = col("one_name")
    right = col("other_name")
    pos = col("cut")
    is_typo = _delete_char_at(left["key"], pos).isin(
        right["key"], _delete_char_at(right["key"], pos)
    )
    return candidates.where(is_typo).select(
        least(left, right).alias("a"), greatest(left, right).alias("b")
    )


def _match_pairs_by_company(pairs: DataFrame, company_keys: DataFrame) -> DataFrame:
    """Find pairs that share a company id, joining on the rarer key first to limit fan-out."""
    company_keys = filter_not_null(company_keys, "company_id").select(
        "key", "company_id"
    )
    a_is_rarer = col("a.uses") <= col("b.uses")
    rare_key = when(a_is_rarer, col("a.key")).otherwise(col("b.key"))
    common_key = when(a_is_rarer, col("b.key")).otherwise(col("a.key"))
    return (
        salted_many_to_many_join(pairs.withColumn("key", rare_key), company_keys, "key")
        .withColumn("key", common_key)
        .join(company_keys, ["key", "company_id"], "semi")
        .select("a", "b", lit(True).alias("share_company"))
        .distinct()
    )
