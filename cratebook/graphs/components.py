"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the lowest hash. On
average this removes a constant fraction of the nodes regardless of topology, so even a long chain
takes a logarithmic number of iterations, each over fewer edges than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cratebook.graphs.edges import symmetrize_edges
from cratebook.scaling.hot_keys import find_hot_keys
from cratebook.scaling.joins import can_broadcast, join_with_hot_keys, salted_join
from cratebook.scaling.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node id in it) and `component_size`.

    Nodes without an edge to another node are omitted.
    """
    edges = materialize(_simplify_edges(edges))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_select_merge_targets(edges, seed=len(mappings))))
        edges = materialize(_simplify_edges(_contract_edges(edges, mappings[-1])))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        root_lookup = roots.select(col("node").alias("into"), col("into").alias("root"))
        roots = salted_join(mapping, root_lookup, "into", how="left").select(
            "node", coalesce("root", "into").alias("into")
        )
    roots = materialize(roots)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return salted_join(roots, components, "into").drop("into")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_src, hashed_dst = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    target = F.min(least(hashed_src, hashed_dst))["node"]
    return (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(target.alias("into"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoints = symmetrize_edges(edges).withColumnRenamed("src", "node")
    hot_keys = None if can_broadcast(mapping) else find_hot_keys(endpoints, ["node"])
    for endpoint in ("src", "dst"):
        joined = join_with_hot_keys(
            edges.withColumnRenamed(endpoint, "node"), mapping, ["node"], hot_keys
        )
        edges = joined.drop("node").withColumnRenamed("into", endpoint)
    return edges
