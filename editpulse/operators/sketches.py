"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    split,
    substr,
    when,
    xxhash64,
)

from editpulse.functions.edits import has_text
from editpulse.functions.times import (
    DAY,
    HOUR,
    floor_to,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators.minutes import BY_MINUTE

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error below 1%.
_HLL_LOG_REGISTERS = 14

# The error of a frequent-items sketch with m counters is at most this factor * row count / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 256

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _hll_sketch(*columns: str) -> Column:
    return hll_sketch_agg(xxhash64(*columns), _HLL_LOG_REGISTERS)


def estimate_distinct_editors(edits: DataFrame) -> DataFrame:
    """Return the exact edit count and approximate distinct editor count per hour and domain."""
    valid_edits = edits.filter(col("event_time").isNotNull() & has_text("user_name"))
    return valid_edits.groupBy(
        floor_to("event_time", HOUR).alias("window_hour"), "server_name"
    ).agg(
        count("*").alias("edits"),
        hll_sketch_estimate(_hll_sketch("user_name")).alias("editors"),
    )


def build_hourly_page_sketches(edits: DataFrame) -> DataFrame:
    """Return one row per hour with the edit count and a HyperLogLog sketch of edited pages."""
    return (
        edits.dropna(subset=["event_time", "server_name", "title"])
        .groupBy(floor_to("event_time", HOUR).alias("window_hour"))
        .agg(
            count("*").alias("edits"),
            _hll_sketch("server_name", "title").alias("pages"),
        )
    )


def estimate_page_reach(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and rolling 24-hour distinct pages from `build_hourly_page_sketches`."""
    hour = time_bucket_index("window_hour", HOUR)
    is_reported_hour = hour == col("day_end")
    return (
        sketches.withColumn("day_end", explode(sequence(hour, hour + DAY // HOUR - 1)))
        .groupBy(time_bucket_start(col("day_end"), HOUR).alias("reported_hour"))
        .agg(
            F.max(when(is_reported_hour, col("edits"))).alias("edits"),
            F.max(when(is_reported_hour, hll_sketch_estimate("pages"))).alias(
                "pages_hour"
            ),
            hll_sketch_estimate(hll_union_agg("pages")).alias("pages_day"),
        )
        .filter(col("edits").isNotNull())
        .withColumnRenamed("reported_hour", "window_hour")
    )


def find_heavy_hitter_pages(
    edits: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find every page with at least `min_share` of all edits, none below `min_share - max_error`.

    Counts are accurate to within `max_error` of all edits. Each task builds one frequent-items
    sketch, and these are merged in two stages so that no single task receives them all.
    """
    # The sketch uses a third more counters than tracked items, so it overestimates by at most 3/4
    # of `max_error`. The remaining quarter is a margin against floating-point ties at the cutoff.
    max_items = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    cutoff = min_share - max_error / 4
    domain = col("server_name")
    page_key = concat(length(domain).cast("string"), lit(":"), domain, "title")
    partial_sketches = (
        edits.dropna(subset=["server_name", "title"])
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", page_key, max_items).alias(
                "sketch"
            ),
            count("*").alias("edits"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an invalid sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
        F.sum("edits").alias("all_edits"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), max_items)
    key_parts = split("item", ":", 2)
    domain_length = key_parts[0].cast("int")
    domain_and_title = key_parts[1]
    return (
        merged.select(inline(estimates), "all_edits")
        .filter(col("count") >= col("all_edits") * cutoff)
        .select(
            left(domain_and_title, domain_length).alias("server_name"),
            substr(domain_and_title, domain_length + 1).alias("page_title"),
            col("count").alias("estimated_edits"),
            "all_edits",
        )
    )


def estimate_delay_quantiles(edits: DataFrame) -> DataFrame:
    """Estimate arrival delay quantiles and count edits over the watermark delay, per domain."""
    delay = seconds_between("event_time", "arrived_at")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        edits.filter(col("event_time").isNotNull())
        .groupBy("server_name")
        .agg(
            count("*").alias("edits"),
            count_if(delay > BY_MINUTE.delay.total_seconds()).alias("over_one_minute"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
