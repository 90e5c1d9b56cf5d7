"""Constants and column expressions for filtering, classifying and aggregating edits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, replace

# Substring shared by all encyclopedia domains.
SITE_FAMILY = "lorepedia.example"

# Feed codes for an edit, a page creation and the article namespace.
EDIT_TYPE = "edit"
CREATION_TYPE = "new"
ARTICLE_NAMESPACE = 0

# Editor type labels used in reports.
BOTS = "Bots"
HUMANS = "Humans"

COUNT_COLUMNS = ("total_edits", "bot_edits", "human_edits")


def is_article_change(
    change_type: str = EDIT_TYPE, site_family: str = SITE_FAMILY
) -> Column:
    """Match article changes of type `change_type` on domains containing `site_family`."""
    return (
        col("server_name").contains(site_family)
        & (col("change_type") == change_type)
        & (col("page_namespace") == ARTICLE_NAMESPACE)
    )


def has_text(column: str) -> Column:
    """Return a predicate matching values that are neither null nor empty."""
    return col(column) != ""


def clean_title(title: Column | str) -> Column:
    """Format a title for display by replacing underscores with spaces."""
    return replace(title, lit("_"), lit(" "))


def edit_count_aggregates(total_alias: str = "total_edits") -> list[Column]:
    """Return total, bot and human edit counts. A null `bot` flag counts in the total only."""
    return [
        count("*").alias(total_alias),
        count_if(col("bot")).alias("bot_edits"),
        count_if(~col("bot")).alias("human_edits"),
    ]


def sum_or_zero(column: Column | str) -> Column:
    """Sum `column`, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Apply `sum_or_zero` to each column, preserving the column names."""
    return [sum_or_zero(column).alias(column) for column in columns]
