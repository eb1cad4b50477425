"""Connected components of linked documents, computed with the same joins at any data size.

Most edges belong to a star centered on its minimum id, so a single aggregation resolves them. Only
the remaining edges between stars need the iterative `connected_components` algorithm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from cratebook.graphs.components import connected_components
from cratebook.graphs.edges import symmetrize_edges
from cratebook.llm.tasks import materialize_to_storage
from cratebook.scaling.joins import salted_join


def build_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in the (`src`, `dst`) edges with its minimum reachable id as `component`.

    `edges` is read several times, so it should be materialized first.
    """
    min_id = F.min(least("src", "dst")).alias("component")
    components = materialize_to_storage(
        symmetrize_edges(edges).groupBy(col("src").alias("doc_id")).agg(min_id)
    )
    cross_edges = _find_cross_component_edges(edges, components)
    if cross_edges.isEmpty():
        return components
    return materialize_to_storage(
        _relabel_components(
            components, connected_components(cross_edges).select("node", "component")
        )
    )


def update_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge `new_edges` into the output of `build_components` without rereading earlier edges."""
    mapping_df = build_components(_find_cross_component_edges(new_edges, components))
    return materialize_to_storage(
        _relabel_components(components, mapping_df).union(
            mapping_df.join(components, "doc_id", "anti")
        )
    )


def _find_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between components. An unassigned document is its own component."""
    relabelled_edges = edges
    for endpoint in ("src", "dst"):
        lookup_df = components.toDF(endpoint, "component")
        joined_df = salted_join(
            relabelled_edges, lookup_df, endpoint, how="left", sample_from=edges
        )
        relabelled_edges = joined_df.withColumn(
            endpoint, coalesce("component", endpoint)
        ).drop("component")
    return materialize_to_storage(
        relabelled_edges.where(col("src") != col("dst")).distinct()
    )


def _relabel_components(components: DataFrame, mapping_df: DataFrame) -> DataFrame:
    joined_df = salted_join(
        components, mapping_df.toDF("component", "into"), "component", how="left"
    )
    return joined_df.select("doc_id", coalesce("into", "component").alias("component"))
