"""Salted joins for skewed data, where one key may account for a large share of the rows.

Rows are assigned to salt buckets by a hash of `salt_columns`, and each key's lookup row is
replicated only to the buckets that key uses. A rare key needs one row, while a hot key is spread
across many tasks. Adaptive query execution can split a bucket further. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 256
_SALT_COLUMN = "hot_key_lane"


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but spread across tasks.

    Only groups whose aggregates satisfy `having` are kept. `df` is read twice.
    """
    salted_df = _with_salt(df, salt_columns)
    groups = salted_df.groupBy(*keys).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *aggregates
    )
    return _join_on_salted_keys(
        salted_df, groups if having is None else groups.filter(having), keys, "inner"
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to a `lookup_df` of any size that has one row per key. `df` is read twice."""
    salted_df = _with_salt(df, salt_columns)
    salts_by_key = salted_df.groupBy(*keys).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_on_salted_keys(
        salted_df, salts_by_key.join(lookup_df, list(keys)), keys, how
    )


def _with_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*salt_columns), lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _join_on_salted_keys(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
