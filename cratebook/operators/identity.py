"""Entity resolution for company ids. Company names are matched on `name_key`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cratebook.functions.names import name_key
from cratebook.graphs.components import connected_components
from cratebook.operators.owners import NORMALIZED_RULE, company_sales_owners
from cratebook.scaling.groups import most_frequent_value, filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.workspace import materialize


def count_company_name_variants(orders: DataFrame) -> DataFrame:
    """Return each distinct company id and name pair with its name `key` and row count (`rows`).

    The result is materialized because it is small relative to the orders and every caller reads it
    multiple times.
    """
    variant_counts = orders.groupBy("company_id", "company_name").agg(
        count("*").alias("rows")
    )
    return materialize(variant_counts.withColumn("key", name_key("company_name")))


def cluster_company_ids(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each company id in `df` with the minimum id and size of its connected component."""
    company_ids = filter_not_null(df, "company_id").select("company_id").distinct()
    components = connected_components(edges).withColumnRenamed("node", "company_id")
    return company_ids.join(components, "company_id", "left").select(
        "company_id",
        coalesce("component", "company_id").alias("resolved_id"),
        coalesce("component_size", lit(1)).alias("id_count"),
    )


def resolve_companies(orders: DataFrame) -> DataFrame:
    """Map each company id to its `resolved_id`: the minimum id reachable through shared names."""
    name_variants = count_company_name_variants(orders)
    return cluster_company_ids(name_variants, _build_name_edges(name_variants))


def aggregate_owners_by_resolved_company(orders: DataFrame) -> DataFrame:
    """Return one row per resolved company, with its most frequent name and sorted owner list."""
    name_variants = count_company_name_variants(orders)
    # The lookup only needs the few remapped ids, so Spark can often broadcast it.
    remapped_ids = materialize(
        connected_components(_build_name_edges(name_variants))
        .where(col("node") != col("component"))
        .select(col("node").alias("company_id"), "component")
    )

    def with_resolved_id(df: DataFrame) -> DataFrame:
        joined = salted_join(
            filter_not_null(df, "company_id"), remapped_ids, "company_id", how="left"
        )
        return joined.withColumn("resolved_id", coalesce("component", "company_id"))

    valid_name = when(col("key").isNotNull(), col("company_name"))
    canonical_names = (
        with_resolved_id(name_variants)
        .groupBy("resolved_id", valid_name.alias("name"))
        .agg(F.sum("rows").alias("votes"))
        .groupBy("resolved_id")
        .agg(most_frequent_value(col("name"), col("votes")).alias("company_name"))
    )
    owner_lists = company_sales_owners(
        with_resolved_id(orders), by=["resolved_id"], rule=NORMALIZED_RULE
    )
    owners = coalesce("list_salesowners", lit("")).alias("list_salesowners")
    return canonical_names.join(owner_lists, "resolved_id", "left").select(
        "resolved_id", "company_name", owners
    )


def _build_name_edges(name_variants: DataFrame) -> DataFrame:
    """Build edges from each id to the minimum id with the same name key, avoiding all-pairs edges."""
    valid_variants = filter_not_null(name_variants, "company_id", "key")
    min_ids = valid_variants.groupBy("key").agg(F.min("company_id").alias("dst"))
    return salted_join(valid_variants, min_ids, "key").select(
        col("company_id").alias("src"), "dst"
    )
