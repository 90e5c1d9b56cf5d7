"""Helpers for selecting document ids and texts and joining results back to the input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_column), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `id` and `text` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )


def row_key(id_column: str = "id", text_column: str = "text") -> Column:
    """Build a join key from the id and text hash, which works for null or non-unique ids."""
    digest = xxhash64(text_or_empty(text_column)).alias("digest")
    return struct(col(id_column).alias("id"), digest).alias("row_key")


def select_rows_by_keys(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of `docs` for each `row_key` in `keys`."""
    keyed_docs = docs.select(row_key(id_column, text_column), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    matched_docs = keyed_docs.join(keys.select("row_key"), "row_key", "left_semi")
    return (
        matched_docs.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )
