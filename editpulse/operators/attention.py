"""Editor attention metrics, based on the graph of page-to-page transitions within each domain."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least, struct

from editpulse.functions.times import MINUTE, add_duration
from editpulse.operators import graphs
from editpulse.operators.editors import PAGE_KEYS, filter_attributed_edits
from editpulse.operators.sequences import with_lags

_GRAPH_TO_PAGE_COLUMNS = {"graph": "server_name", "node": "title"}


def _filter_human_edits(edits: DataFrame) -> DataFrame:
    return filter_attributed_edits(edits.filter(~col("bot")))


def moves(edits: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return one edge per page transition.

    A transition occurs when a human's next edit on a domain is to another page, within `max_gap`.
    """
    lagged_edits = with_lags(
        _filter_human_edits(edits),
        keys=["server_name", "user_name"],
        order=["event_time", "edit_id", "title"],
        carry=["title", "event_time"],
    )
    source = col("previous_1.title")
    is_within_gap = col("event_time") <= add_duration("previous_1.event_time", max_gap)
    transitions = lagged_edits.filter((source != col("title")) & is_within_gap)
    return transitions.select("server_name", source, "title", "user_name").toDF(
        "graph", "source", "target", "user_name"
    )


def topic_clusters(edits: DataFrame, min_editors: int = 2) -> DataFrame:
    """Cluster pages into topics, linking pages that at least `min_editors` humans moved between."""
    endpoints = ("source", "target")
    edges = (
        moves(edits)
        .groupBy(
            "graph",
            least(*endpoints).alias("source"),
            greatest(*endpoints).alias("target"),
        )
        .agg(count_distinct("user_name").alias("editors"))
        .filter(col("editors") >= min_editors)
    )
    column_mapping = {
        **_GRAPH_TO_PAGE_COLUMNS,
        "root": "topic_title",
        "size": "topic_pages",
    }
    return graphs.components(edges).withColumnsRenamed(column_mapping)


def attention_rank(edits: DataFrame) -> DataFrame:
    """Score pages by PageRank, weighting each edge by its transition count."""
    edges = (
        moves(edits)
        .groupBy("graph", "source", "target")
        .agg(count("*").alias("weight"))
    )
    return graphs.page_rank(edges).withColumnsRenamed(_GRAPH_TO_PAGE_COLUMNS)


def attention_spread(edits: DataFrame) -> DataFrame:
    """Compute shortest path lengths from each domain's most edited page to all reachable pages."""
    page_counts = _filter_human_edits(edits).groupBy(*PAGE_KEYS).count()
    most_edited = F.min(struct(-col("count"), "title"))["title"]
    origins = page_counts.groupBy("server_name").agg(most_edited).toDF("graph", "node")
    distances = graphs.distances(moves(edits).drop("user_name").distinct(), origins)
    return distances.withColumnsRenamed(
        {**_GRAPH_TO_PAGE_COLUMNS, "origin": "origin_title"}
    )
