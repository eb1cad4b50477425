"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007).

Synchronous updates can make neighbouring labels oscillate forever. Conflicting moves are never
applied in the same iteration, so every iteration increases the total intra-community edge weight,
which guarantees convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, max_by, struct, when

from cratebook.scaling.groups import most_frequent_value
from cratebook.scaling.hot_keys import HotKeys, find_hot_keys
from cratebook.scaling.joins import join_with_hot_keys, salted_join
from cratebook.scaling.workspace import materialize


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a community `label` with maximal total edge weight among its neighbours.

    `edges` must contain both directions of each edge with the same positive `weight`. It is read in
    every iteration, so materialize it first. The result is independent of its partitioning.
    """
    hot_keys = find_hot_keys(edges, ["dst"])
    labels = _initialize_labels(edges)
    while True:
        proposals = materialize(_propose_labels(edges, labels, hot_keys))
        moves = proposals.where(col("choice") != col("label"))
        if moves.isEmpty():
            return proposals.select("node", "label")
        next_label = (
            when(col("waits"), col("label")).otherwise(col("choice")).alias("label")
        )
        labels = proposals.join(
            _find_blocked_moves(edges, moves, hot_keys), "node", "left"
        ).select("node", next_label)


def _initialize_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the root reached by repeatedly following the highest-weight edge.

    Pointer jumping doubles the path length each iteration, avoiding slow propagation along chains.
    """
    top_neighbour = most_frequent_value(col("dst"), col("weight"))
    labels = materialize(edges.groupBy("src").agg(top_neighbour).toDF("node", "label"))
    # Every path ends in a two-node cycle; use the smaller node id as the label.
    parent_label = col("onward")
    next_label = when(parent_label == col("node"), least("node", "label")).otherwise(
        parent_label
    )
    while True:
        joined = salted_join(labels, labels.toDF("label", "onward"), "label")
        updated = materialize(
            joined.select("node", next_label.alias("jumped"), "label")
        )
        if updated.where(col("jumped") != col("label")).isEmpty():
            return labels
        labels = updated.select("node", col("jumped").alias("label"))


def _propose_labels(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Add each node's best label (`choice`) and weight gain (`gains`); ties keep its label."""
    # Decimal sums are exact, so ties do not depend on aggregation order.
    weight = col("weight").cast("decimal(24,12)").alias("pull")
    is_current = col("is_present")
    votes = join_with_hot_keys(
        edges, labels.toDF("dst", "label"), ["dst"], hot_keys
    ).select(col("src").alias("node"), "label", weight, lit(False).alias("is_present"))
    return (
        votes.unionByName(labels.withColumns({"pull": lit(0), "is_present": lit(True)}))
        .groupBy("node", "label")
        .agg(F.sum("pull").alias("pull"), F.max(is_current).alias("is_present"))
        .groupBy("node")
        .agg(
            max_by("label", is_current).alias("label"),
            max_by("label", struct("pull", is_current, "label")).alias("choice"),
            (F.max("pull") - max_by("pull", is_current)).alias("gains"),
        )
    )


def _find_blocked_moves(
    edges: DataFrame, moves: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Return the lower-gain node of each pair of neighbours with conflicting moves.

    Two moves conflict when one node would leave the label that the other adopts.
    """
    moves_by_node = moves.select("node", struct("gains", "node", "label", "choice"))
    edges_with_moves = join_with_hot_keys(
        edges, moves_by_node.toDF("dst", "theirs"), ["dst"], hot_keys
    )
    # Edges are symmetric, so `src` and `dst` have the same hot keys.
    neighbour_moves = edges_with_moves.select(col("src").alias("dst"), "theirs")
    move = col("ours")
    neighbour_move = col("theirs")
    has_conflict = (move["choice"] == neighbour_move["label"]) | (
        move["label"] == neighbour_move["choice"]
    )
    return (
        join_with_hot_keys(
            neighbour_moves, moves_by_node.toDF("dst", "ours"), ["dst"], hot_keys
        )
        .where(has_conflict & (move < neighbour_move))
        .select(col("dst").alias("node"), lit(True).alias("waits"))
        .distinct()
    )
