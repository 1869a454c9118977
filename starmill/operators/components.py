"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.sources.scratch import materialize, materialize_with_metric


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`, ignoring self-loops.

    Each iteration shortens paths by a factor, so long chains converge quickly. A high-degree node's neighbours
    are never collected in one task, and each iteration is materialized to truncate lineage.
    """
    src_col, dst_col = input_edges.columns
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(*endpoints)
        .distinct()
    )
    while True:
        nodes, unconverged_count = _find_min_neighbours(edges)
        if not unconverged_count:
            return nodes.select("node", "component")
        edges = materialize(_apply_small_star(_apply_large_star(edges, nodes)))


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's minimum neighbour (including itself) and the number of nodes not yet converged to a star."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("component"), F.count("*").alias("degree")
    )
    return materialize_with_metric(
        nodes, F.count_if((F.col("component") < F.col("node")) & (F.col("degree") > 1))
    )


def _apply_large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour."""
    joined_df = lookup(edges, nodes, F.col("low") == F.col("node"), "inner")
    return joined_df.select("high", F.col("component").alias("low"))


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, "high", "inner")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
