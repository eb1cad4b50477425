"""Parse and aggregate sales owners, which arrive as a delimited string of names in rank order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    count,
    lower,
    posexplode_outer,
    sort_array,
    split,
    struct,
)

from cratebook.functions.names import split_owners, normalize_person_name
from cratebook.scaling.groups import most_frequent_value, filter_not_null
from cratebook.scaling.workspace import materialize


@dataclass(frozen=True)
class OwnerParsingRule:
    """Options for parsing an owner list. The rules below find the same owners only on clean input."""

    separator: str
    trim: bool
    keep_empty: bool
    rank_by_first_match: bool = False


# Split on commas, trim names and drop empty entries. Prefer this rule for new code.
NORMALIZED_RULE = OwnerParsingRule(",", trim=True, keep_empty=False)
# Legacy payout behavior: the rank is the name's first unpadded position, or 0 if there is none.
PAYOUT_RULE = OwnerParsingRule(
    ", ", trim=True, keep_empty=True, rank_by_first_match=True
)
# Legacy company roster behavior.
ROSTER_RULE = OwnerParsingRule(", ", trim=False, keep_empty=False)
# Legacy performance report behavior: every name after the first keeps its leading space.
VERBATIM_RULE = OwnerParsingRule(",", trim=False, keep_empty=True)


def explode_owners(
    orders: DataFrame, rule: OwnerParsingRule = NORMALIZED_RULE
) -> DataFrame:
    """Explode `salesowners` into one row per entry, with `salesowner` and a 1-based `owner_rank`.

    Empty entries count towards the rank even when they are dropped. A null list produces no rows.
    """
    split_orders = orders.withColumn(
        "salesowners", split("salesowners", rule.separator)
    )
    name = F.trim("piece") if rule.trim else col("piece")
    rank = (
        array_position("salesowners", name)
        if rule.rank_by_first_match
        else col("slot") + 1
    )
    exploded = _pieces(split_orders).withColumns(
        {"salesowner": name, "owner_rank": rank.cast("int")}
    )
    if not rule.keep_empty:
        exploded = exploded.where(col("salesowner") != "")
    return exploded.drop("salesowners", "slot", "piece")


def rank_owners(orders: DataFrame) -> DataFrame:
    """Return cleaned owner entries with `owner_rank` and the name's `first_rank` in the same list."""
    exploded = _pieces(orders.withColumn("salesowners", split_owners("salesowners")))
    return exploded.where(col("piece") != "").select(
        "order_id",
        col("piece").alias("salesowner"),
        (col("slot") + 1).alias("owner_rank"),
        array_position("salesowners", col("piece")).cast("int").alias("first_rank"),
    )


def company_sales_owners(
    orders: DataFrame,
    *,
    by: Sequence[str] = ("company_id", "company_name"),
    rule: OwnerParsingRule = ROSTER_RULE,
    ignore_case: bool = False,
) -> DataFrame:
    """Return each company's distinct owners as a sorted `list_salesowners` string, with `owner_count`.

    Names sort by code point, or by their lowercase form first if `ignore_case` is set. Rows are
    deduplicated in parallel before aggregation, so each task collects only the names it outputs.
    """
    company_owners = explode_owners(orders, rule).select(*by, "salesowner").distinct()
    sort_key = [lower("salesowner"), "salesowner"] if ignore_case else ["salesowner"]
    sorted_names = sort_array(collect_list(struct(*sort_key)))["salesowner"]
    return company_owners.groupBy(*by).agg(
        array_join(sorted_names, ", ").alias("list_salesowners"),
        count("*").alias("owner_count"),
    )


def owner_spellings(orders: DataFrame) -> DataFrame:
    """Return each `salesowner` variant with its `listing_count` and canonical name (`usual_name`).

    Variants that differ only in case, accents or whitespace are treated as the same person. The
    most frequent variant is the canonical name.
    """
    variant_counts = (
        explode_owners(orders)
        .groupBy("salesowner")
        .agg(count("*").alias("listing_count"))
    )
    name_variants = materialize(variant_counts).withColumn(
        "person", normalize_person_name("salesowner")
    )
    canonical_names = name_variants.groupBy("person").agg(
        most_frequent_value(col("salesowner"), col("listing_count")).alias("usual_name")
    )
    return name_variants.join(canonical_names, "person").select(
        "salesowner", "listing_count", "usual_name"
    )


def _pieces(split_orders: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark infers a non-empty filter that evaluates the split again.
    exploded = split_orders.select(
        "*", posexplode_outer("salesowners").alias("slot", "piece")
    )
    return filter_not_null(exploded, "slot")
