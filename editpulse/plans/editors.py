"""Queries on human and bot editor activity."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import editors
from editpulse.sources.capture import read_table


def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active bots and the ten most active humans per domain."""
    return editors.top_editors(read_table(spark, data_dir, "article_edits"))


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each editor's edits, splitting on inactivity gaps longer than 30 minutes."""
    return editors.sessions(read_table(spark, data_dir, "article_edits"))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that appear hot only because of back-and-forth edits by two editors."""
    return editors.edit_wars(read_table(spark, data_dir, "article_edits"))


def bot_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and latency of bot follow-ups per domain.

    A follow-up is a bot edit within ten minutes of a human edit to the same page.
    """
    return editors.bot_follow_up(read_table(spark, data_dir, "article_edits"))


def domain_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure editor overlap between language editions."""
    return editors.domain_overlap(read_table(spark, data_dir, "article_edits"))


def change_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by type, namespace and bot flag to show what the article filter excludes."""
    return editors.change_mix(read_table(spark, data_dir, "change_events"))
