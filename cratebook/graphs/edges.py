"""Edge list helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan of `edges`."""
    reverse_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(struct("src", "dst"), reverse_edge)), *other_cols)
