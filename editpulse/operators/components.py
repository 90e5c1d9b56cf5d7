"""Connected components by alternating large-star and small-star steps.

The number of iterations grows logarithmically with component size, regardless of diameter
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each iteration is written
to shared storage to truncate lineage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from editpulse.operators.hot_keys import salted_lookup_join, with_group_aggregates
from editpulse.sources.workspace import Workspace


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    `edges` has two non-null integer columns, in either order. Root nodes have no output row.
    """
    endpoints = edges.toDF("one", "other").filter("one != other")
    oriented_edges = endpoints.select(
        greatest(*endpoints.columns), least(*endpoints.columns)
    ).toDF("node", "root")
    current_edges = workspace.save(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = workspace.save(_small_star(_large_star(current_edges)))
        workspace.discard(previous_edges)
    return current_edges


def with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`. An isolated node is its own root."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter("side = 0 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its lower endpoint points to, if any."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    edges_with_min = salted_lookup_join(edges, min_neighbours, ["root"], ["node"])
    return edges_with_min.select(
        "node", coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], ["root"], F.min("root").alias("least")
    )
    child_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges_with_min.select(
        child_node.alias("node"), col("least").alias("root")
    ).distinct()
