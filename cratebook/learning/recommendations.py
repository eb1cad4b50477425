"""Recommend additional sales owners for a company."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from cratebook.graphs.edges import symmetrize_edges
from cratebook.operators.owners import explode_owners
from cratebook.scaling.groups import (
    most_frequent_value,
    top_n_per_group,
    filter_not_null,
)
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import OrderedGroups, row_index
from cratebook.scaling.workspace import materialize


def recommend_owners(orders: DataFrame, cutoff: date, *, count: int = 3) -> DataFrame:
    """Return `count` owners per company who had not served it before `cutoff`, ranked by `place`.

    Candidates are ranked first by co-occurrence with the company's main owner, then by the number
    of companies they serve. For a company with n owners, the top n + `count` of either ranking
    contain enough new candidates, which avoids a cross join of companies and owners.
    """
    company_owners = materialize(
        explode_owners(
            filter_not_null(orders, "company_id").where(col("order_date") < cutoff)
        )
        .groupBy("company_id", "salesowner")
        .agg(F.count("*").alias("listings"))
    )
    companies = company_owners.groupBy("company_id").agg(
        most_frequent_value(col("salesowner"), col("listings")).alias("main_owner"),
        F.count("*").alias("owners"),
        F.sum("listings").alias("all_listings"),
    )
    positions = explode(sequence(lit(0), col("owners") + (count - 1))).alias("position")
    lookup_keys = materialize(companies.select("company_id", "main_owner", positions))
    by_affinity = _rank_colleagues(company_owners, companies)
    colleagues = salted_join(lookup_keys, by_affinity, "main_owner", "position")
    popular = salted_join(lookup_keys, _rank_by_popularity(company_owners), "position")
    candidates = (
        colleagues.withColumn("tier", lit(1))
        .unionByName(popular.withColumn("tier", lit(2)))
        .groupBy("company_id", "salesowner")
        .agg(F.min(struct("tier", "position")).alias("preference"))
        .join(company_owners, ["company_id", "salesowner"], "anti")
    )
    top_candidates = top_n_per_group(candidates, ["company_id"], ["preference"], count)
    return top_candidates.select("company_id", "place", "salesowner")


def _rank_colleagues(company_owners: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank by affinity: each company links its main owner to the others by their listing share."""
    # Decimal sums are exact, so ties in the ranking are broken deterministically.
    share = (col("listings") / col("all_listings")).cast("decimal(8,7)")
    edges = (
        salted_join(company_owners, companies, "company_id")
        .where(col("salesowner") != col("main_owner"))
        .select("main_owner", "salesowner", share)
        .toDF("src", "dst", "share")
    )
    affinity = (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("main_owner"), col("dst").alias("salesowner"))
        .agg(F.sum("share").alias("affinity"))
    )
    ranking = OrderedGroups.by(
        materialize(affinity), ["main_owner"], [-col("affinity"), "salesowner"]
    )
    return ranking.add(position=row_index()).rows().drop("affinity")


def _rank_by_popularity(company_owners: DataFrame) -> DataFrame:
    company_counts = company_owners.groupBy("salesowner").count()
    ranking = OrderedGroups.whole(company_counts, [-col("count"), "salesowner"])
    return ranking.add(position=row_index()).rows().drop("count")
