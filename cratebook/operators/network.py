"""Graph analysis of sales owners who share orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    when,
)

from cratebook.functions.names import distinct_owners, lead_owner
from cratebook.graphs.communities import detect_communities
from cratebook.graphs.edges import symmetrize_edges
from cratebook.graphs.pagerank import pagerank
from cratebook.operators.owners import explode_owners
from cratebook.scaling.groups import most_frequent_value, filter_not_null
from cratebook.scaling.joins import salted_join
from cratebook.scaling.ordered import OrderedGroups, group_size, row_index
from cratebook.scaling.workspace import materialize


def find_co_selling_pairs(orders: DataFrame, *, block_size: int = 64) -> DataFrame:
    """Find owner pairs that share an order id, with their `shared_orders` and Jaccard `overlap`.

    All pairs are returned. To avoid skew from orders with many owners, the owners are split into
    blocks of `block_size` and each block pair is processed separately. Orders with the same owners
    are pre-aggregated before owner pairs are generated.
    """
    order_owners = materialize(
        explode_owners(filter_not_null(orders, "order_id"))
        .select("order_id", "salesowner")
        .distinct()
    )
    pairs = materialize(
        _build_block_pairs(order_owners, block_size)
        .groupBy("lower", "upper")
        .count()
        .select(explode("lower").alias("owner_a"), "upper", "count")
        .select("owner_a", explode("upper").alias("owner_b"), "count")
        .where(col("owner_a") < col("owner_b"))
        .groupBy("owner_a", "owner_b")
        .agg(F.sum("count").alias("shared_orders"))
    )
    joined = pairs
    order_counts = order_owners.groupBy("salesowner").count()
    for side in "ab":
        join_key = f"owner_{side}"
        joined = salted_join(
            joined,
            order_counts.toDF(join_key, f"orders_{side}"),
            join_key,
            sample_from=pairs,
        )
    union_size = col("orders_a") + col("orders_b") - col("shared_orders")
    jaccard = (col("shared_orders") / union_size).alias("overlap")
    return joined.select("owner_a", "owner_b", "shared_orders", jaccard)


def compute_owner_influence(orders: DataFrame, *, damping: float = 0.85) -> DataFrame:
    """Compute each owner's `influence` as PageRank over co-owner-to-lead edges, to within 0.1%."""
    support_edges = materialize(_build_support_edges(orders))
    nodes = support_edges.select(col("src").alias("node")).distinct()
    edges = support_edges.where(col("src") != col("dst"))
    return pagerank(nodes, edges, damping=damping).toDF("salesowner", "influence")


def detect_sales_teams(orders: DataFrame) -> DataFrame:
    """Assign each owner to an informal `team` using community detection.

    Two owners are connected by orders where one is the lead and the other a co-owner. Edge weights
    are normalized by both owners' weighted degrees, so high-volume owners don't merge everyone
    into one team. Each team is named after the member with the highest weighted degree.
    `in_team_share` is the fraction of an owner's edges within the team, weighted by order count.
    It is null for owners who always sell alone, each of whom forms a single-member team.
    """
    support_edges = materialize(_build_support_edges(orders))
    edges = materialize(_build_similarity_edges(support_edges))
    labels = detect_communities(edges)

    labelled_edges = edges
    for side in ("src", "dst"):
        labelled_edges = salted_join(
            labelled_edges, labels.toDF(side, f"{side}_label"), side, sample_from=edges
        )
    in_team_orders = when(
        col("src_label") == col("dst_label"), col("orders")
    ).otherwise(0)
    members = labelled_edges.groupBy(col("src").alias("salesowner"), "src_label").agg(
        F.sum("orders").alias("ties"),
        (F.sum(in_team_orders) / F.sum("orders")).alias("in_team_share"),
    )
    teams = members.groupBy("src_label").agg(
        most_frequent_value(col("salesowner"), col("ties")).alias("team"),
        count("*").alias("team_size"),
    )
    all_owners = support_edges.select(col("src").alias("salesowner")).distinct()
    team_assignments = salted_join(
        members, teams, "src_label", sample_from=labels.toDF("src", "src_label")
    )
    return all_owners.join(team_assignments, "salesowner", "left").select(
        "salesowner",
        coalesce("team", "salesowner").alias("team"),
        coalesce("team_size", lit(1)).alias("team_size"),
        "in_team_share",
    )


def _build_block_pairs(order_owners: DataFrame, block_size: int) -> DataFrame:
    """Split each order's sorted owners into blocks and return all block pairs, including self-pairs."""
    indexed_owners = OrderedGroups.by(order_owners, ["order_id"], ["salesowner"]).add(
        seat=row_index(), seats=group_size()
    )
    block = floor(col("seat") / block_size).alias("block")
    last_block = floor((col("seats") - 1) / block_size).alias("last_block")
    return (
        indexed_owners.rows()
        .groupBy("order_id", block, last_block)
        .agg(sort_array(collect_list("salesowner")).alias("owners"))
        .withColumn("partner", explode(sequence(lit(0), "last_block")))
        .groupBy("order_id", least("block", "partner"), greatest("block", "partner"))
        .agg(F.min("owners").alias("lower"), F.max("owners").alias("upper"))
    )


def _build_support_edges(orders: DataFrame) -> DataFrame:
    """Build edges from owner (`src`) to lead (`dst`), weighted by record count. Includes self-loops."""
    orders_with_lead = orders.select(
        "salesowners", lead_owner("salesowners").alias("dst")
    )
    edges = orders_with_lead.select(
        explode(distinct_owners("salesowners")).alias("src"), "dst"
    )
    return edges.groupBy("src", "dst").agg(count("*").alias("weight"))


def _build_similarity_edges(support_edges: DataFrame) -> DataFrame:
    """Sum both edge directions into `orders`, and cosine-normalize by owner totals into `weight`."""
    symmetric_edges = symmetrize_edges(support_edges.where(col("src") != col("dst")))
    edges = symmetric_edges.groupBy("src", "dst").agg(F.sum("weight").alias("orders"))
    norms = edges.groupBy("src").agg(sqrt(F.sum("orders")))
    for side in ("src", "dst"):
        edges = salted_join(
            edges, norms.toDF(side, f"{side}_scale"), side, sample_from=symmetric_edges
        )
    weight = col("orders") / (col("src_scale") * col("dst_scale"))
    return edges.select("src", "dst", "orders", weight.alias("weight"))
