"""Connected components, shortest paths and PageRank over multiple graphs, using iterative joins.

Edges have non-null string columns `graph`, `source` and `target`. Nodes are assigned numeric ids
first, so iterations shuffle integers instead of titles. Results are checkpointed to shared storage
at least every few steps, which truncates lineage and makes recovery from executor loss cheap.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from editpulse.operators.components import (
    find_connected_components,
    with_component_roots,
)
from editpulse.operators.hot_keys import salted_lookup_join, with_group_aggregates
from editpulse.session import cached, get_shuffle_partitions
from editpulse.sources.workspace import Workspace

# Target number of outgoing edges per salt bucket (`lane`), so a high-degree node spans many tasks.
EDGES_PER_LANE = 100_000

# Scale the partition count with graph size to limit the nodes each join task holds.
EDGES_PER_TASK = 1_000_000

CHECKPOINT_INTERVAL = 5


def components(edges: DataFrame) -> DataFrame:
    """Return each node with its connected component's minimum node (`root`) and `size`.

    Edges are treated as undirected, and self-loops are ignored.
    """
    workspace = Workspace(edges.sparkSession, "components")
    nodes, links = _index_graph(
        _with_unit_weights(edges.filter("source != target")), workspace
    )
    roots = find_connected_components(links.select("source", "id"), workspace)
    members = with_component_roots(
        nodes.select("graph", "node", "id").toDF("graph", "name", "node"), roots
    )
    aggregates = F.min("name").alias("least"), F.count("*").alias("size")
    labeled_nodes = with_group_aggregates(members, ["root"], ["node"], *aggregates)
    result = labeled_nodes.select("graph", "name", "least", "size").toDF(
        "graph", "node", "root", "size"
    )
    return workspace.finish(result)


def distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest path length (`hops`) from each graph's `origin` to every reachable node.

    `origins` has at most one `node` per `graph`. The breadth-first search expands several hops
    between checkpoints, and only prunes previously visited nodes at each checkpoint.
    """
    workspace = Workspace(edges.sparkSession, "distances")
    origins = workspace.save(origins)
    self_loops = origins.select(
        "graph", col("node").alias("source"), col("node").alias("target")
    )
    nodes, links = _index_graph(
        _with_unit_weights(edges).union(_with_unit_weights(self_loops)), workspace
    )
    origin_nodes = nodes.join(origins, ["graph", "node"])
    visited = workspace.save(origin_nodes.select("id", "lanes", lit(0).alias("hops")))
    with _outgoing_edge_joiner(links.drop("share")) as join_outgoing_edges:
        for depth in count(step=CHECKPOINT_INTERVAL):
            frontier, levels = visited.filter(col("hops") == depth), [visited]
            if frontier.isEmpty():
                break
            for hops in range(depth + 1, depth + CHECKPOINT_INTERVAL + 1):
                frontier = (
                    join_outgoing_edges(frontier).select("id", "lanes").distinct()
                )
                levels.append(frontier.withColumn("hops", lit(hops)))
            visits_by_node = reduce(DataFrame.union, levels).groupBy("id", "lanes")
            visited = workspace.save(visits_by_node.agg(F.min("hops").alias("hops")))
            workspace.discard(levels[0])
    labeled_nodes = visited.join(nodes, "id").join(
        origins.withColumnRenamed("node", "origin"), "graph"
    )
    return workspace.finish(labeled_nodes.select("graph", "node", "origin", "hops"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's PageRank `score` after exactly `iterations`, using the edge `weight`.

    All graphs are ranked together: teleportation and dangling-node mass are distributed uniformly
    over all nodes. A score is therefore a uniform term plus the node's incoming contributions.
    Only the contributions are checkpointed after each iteration, so each iteration needs one join.
    """
    workspace = Workspace(edges.sparkSession, "page-rank")
    nodes, links = _index_graph(edges, workspace)
    num_nodes = max(nodes.count(), 1)
    contributions = workspace.save(
        nodes.select("id", "lanes", lit(0.0).alias("amount")).limit(0)
    )
    with _outgoing_edge_joiner(links, "left") as join_outgoing_edges:
        for _ in range(iterations):
            incoming_sum = F.sum(
                _pagerank_score(contributions, num_nodes, damping) * col("share")
            ).alias("amount")
            previous = contributions
            contributions = workspace.save(
                join_outgoing_edges(previous).groupBy("id", "lanes").agg(incoming_sum)
            )
            workspace.discard(previous)
    score = _pagerank_score(contributions, num_nodes, damping).alias("score")
    return workspace.finish(
        nodes.join(contributions, "id", "left").select("graph", "node", score)
    )


def _pagerank_score(contributions: DataFrame, size: int, damping: float) -> Column:
    """Return a node's damped `amount` plus a uniform share of the remaining probability mass."""
    (total,) = contributions.agg(zeroifnull(F.sum("amount"))).first()
    return damping * zeroifnull("amount") + (1 - damping * total) / size


def _with_unit_weights(edges: DataFrame) -> DataFrame:
    return edges.select("graph", "source", "target", lit(1).alias("weight"))


def _index_graph(edges: DataFrame, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Assign each (`graph`, `node`) an `id` and a salt bucket count (`lanes`), and index the edges.

    Each edge has a `source` id, a salt (`lane`), its `share` of the source's outgoing weight, and
    the target's `id` and `lanes`. This lets a traversal continue without a node lookup.
    """
    edges = workspace.save(edges)
    endpoints = edges.select(
        "*", posexplode(array("source", "target")).alias("end", "node")
    )
    outgoing_weight = when(col("end") == 0, col("weight"))
    node_stats = endpoints.groupBy("graph", "node").agg(
        (floor(F.count(outgoing_weight) / EDGES_PER_LANE) + 1)
        .cast("int")
        .alias("lanes"),
        F.sum(outgoing_weight).alias("total"),
    )
    # Materialize the nodes before assigning ids, so a retried task produces the same ids.
    nodes = workspace.save(
        workspace.save(node_stats).withColumn("id", monotonically_increasing_id())
    )

    def join_endpoint(df: DataFrame, endpoint: str, other_endpoint: str) -> DataFrame:
        attributes = struct("id", "lanes", "total").alias(f"{endpoint}_node")
        lookup_df = nodes.select("graph", col("node").alias(endpoint), attributes)
        return salted_lookup_join(
            df, lookup_df, ["graph", endpoint], [other_endpoint], "inner"
        )

    edges_with_source = workspace.save(join_endpoint(edges, "source", "target"))
    links = join_endpoint(edges_with_source, "target", "source").select(
        col("source_node.id").alias("source"),
        pmod(F.hash("target"), "source_node.lanes").alias("lane"),
        (col("weight") / col("source_node.total")).alias("share"),
        "target_node.id",
        "target_node.lanes",
    )
    return nodes, workspace.save(links)


@contextmanager
def _outgoing_edge_joiner(
    links: DataFrame, how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins nodes (with `id` and `lanes`) to their outgoing edges.

    A `left` join also keeps edges with no matching source node. The edges are partitioned once,
    so each join shuffles only the nodes, and a shuffle hash join avoids sorting.
    """
    join_keys = ["source", "lane"]
    num_partitions = max(
        get_shuffle_partitions(links.sparkSession), links.count() // EDGES_PER_TASK
    )
    with cached(links.repartition(num_partitions, *join_keys)) as partitioned_links:

        def join_outgoing_edges(nodes: DataFrame) -> DataFrame:
            salted_nodes = nodes.withColumn(
                "lane", explode(sequence(lit(0), col("lanes") - 1))
            )
            sources = salted_nodes.withColumnRenamed("id", "source").drop("lanes")
            return partitioned_links.join(sources.hint("shuffle_hash"), join_keys, how)

        # Materialize the cache, or Spark will not know its partitioning and will shuffle it again.
        partitioned_links.count()
        yield join_outgoing_edges
