"""Queries that cluster and rank pages based on editor transitions between them."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import attention, stories
from editpulse.sources.capture import read_table


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each domain's pages into topics, linked by transitions that several editors made."""
    return attention.topic_clusters(read_table(spark, data_dir, "article_edits"))


def page_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page by its centrality in the editor transition graph, not by its edit count."""
    return attention.attention_rank(read_table(spark, data_dir, "article_edits"))


def attention_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from a domain's top page to each other page in the transition graph."""
    return attention.attention_spread(read_table(spark, data_dir, "article_edits"))


def detect_news_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breaking story's pages across editions, with its start time and origin domain.

    Each row has the story's `story_title`, `story_start`, `origin_domain`, `story_domains` and
    `story_edits`, followed by one page's `server_name`, `title`, `first_edit_at` and `edits`.
    """
    return stories.find_news_stories(read_table(spark, data_dir, "article_edits"))
