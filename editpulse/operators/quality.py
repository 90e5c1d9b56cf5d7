"""Data quality checks for the feed, the topic, the watermark and the stored tables."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from editpulse.functions.edits import COUNT_COLUMNS, sum_or_zero, sum_columns
from editpulse.functions.json_text import (
    extract_json_fields,
    parse_json_tokens,
    get_field_name_and_kind,
)
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    seconds_between,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators import ingest
from editpulse.operators.minutes import HOT_THRESHOLD
from editpulse.schemas import DOMAIN_MINUTE
from editpulse.sources.workspace import Workspace

CANDIDATE_DELAY_SECONDS = (0, 30, 60, 120, 300, 900, 3600)


def audit_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return feed line counts by hour and outcome, along with the malformed lines.

    Malformed lines are part of the grouping key, so both results come from a single scan.
    """
    malformed_line = when(col("outcome") == ingest.MALFORMED, struct(*lines.columns))
    hour = floor_to("arrived_at", HOUR).alias("arrival_hour")
    groups = ingest.classify_lines(lines).groupBy(
        hour, "outcome", malformed_line.alias("line")
    )
    line_counts = Workspace(lines.sparkSession, "line-tally").save(groups.count())
    counts = line_counts.groupBy("arrival_hour", "outcome").agg(
        F.sum("count").alias("line_count")
    )
    return counts, line_counts.filter(col("outcome") == ingest.MALFORMED).select(
        "line.*"
    )


def profile_feed_fields(lines: DataFrame) -> DataFrame:
    """Return the frequency and first and last arrival time per top-level field and JSON type."""
    events = lines.filter(ingest.is_data_line()).withColumn(
        "tokens", parse_json_tokens(ingest.extract_payload())
    )
    # Append a null sentinel field to each event so the same scan also counts the events.
    fields = explode(array_append(extract_json_fields(col("tokens")), None)).alias(
        "field"
    )
    field_stats = (
        events.filter(col("tokens").isNotNull())
        .select(fields, "arrived_at")
        .groupBy(*get_field_name_and_kind(col("field")))
        .agg(
            count("*").alias("event_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    field_stats = Workspace(lines.sparkSession, "field-tally").save(field_stats)
    is_total = col("field_name").isNull()
    share = (
        col("event_count") / field_stats.filter(is_total).select("event_count").scalar()
    )
    return field_stats.filter(~is_total).select(
        "field_name",
        "json_kind",
        "event_count",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def detect_outages(lines: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Find gaps longer than `tolerance` between consecutive feed lines.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    arrivals are compared. The number of buckets scales with the time range, not the data volume.
    """
    buckets = lines.groupBy(
        time_bucket_index("arrived_at", tolerance).alias("slot")
    ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    start, end = col("gap_start"), col("gap_end")
    gaps = buckets.select(F.lag("last").over(Window.orderBy("slot")), "first")
    whole_minutes = (
        time_bucket_index(end, MINUTE) - time_bucket_index(start, MINUTE) - 1
    )
    return (
        gaps.toDF("gap_start", "gap_end")
        .filter(end > add_duration(start, tolerance))
        .withColumn("gap_seconds", seconds_between(start, end))
        .withColumn("lost_minutes", greatest(whole_minutes, lit(0)))
    )


def topic_health(messages: DataFrame) -> DataFrame:
    """Compute the topic's volume, invalid record counts and top key load per arrival hour."""
    value = col("msg_value")
    readable = col("readable")
    events = ingest.with_event_columns(
        messages, value, ("server_name", "epoch_seconds")
    )
    # Integers that overflow 64 bits also parse as null, so reparse the few null-timestamp events.
    has_null_time = readable & col("epoch_seconds").isNull()
    events = events.withColumn("tokens", parse_json_tokens(when(has_null_time, value)))

    def is_integer_time(field: Column) -> Column:
        name, kind = get_field_name_and_kind(field)
        return (name == ingest.EVENT_FIELDS["epoch_seconds"]) & (kind == "integer")

    has_time_overflow = exists(
        extract_json_fields(col("tokens")), is_integer_time
    ).eqNullSafe(True)
    key_matches = col("msg_key").eqNullSafe(col("server_name").cast("binary"))
    metrics = {
        "message_count": count("*"),
        "value_bytes": F.sum(octet_length(value)),
        "unreadable": count_if(~readable),
        "untimed": count_if(has_null_time & ~has_time_overflow),
        "wrong_key": count_if(readable & ~key_matches),
    }
    groups = events.groupBy(
        floor_to("arrived_at", HOUR).alias("arrival_hour"), "msg_key"
    )
    key_metrics = groups.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return key_metrics.groupBy("arrival_hour").agg(
        *sum_columns(*metrics), F.max("message_count").alias("top_key_messages")
    )


def watermark_loss(
    edits: DataFrame, delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Estimate the late edits dropped at each watermark delay, assuming one-minute micro-batches.

    Edits are pre-aggregated by arrival minute and event-time minute, so all later steps scale
    with the time range, not the data volume.
    """
    batch = time_bucket_index("arrived_at", MINUTE).alias("batch")
    window_end = add_duration(floor_to("event_time", MINUTE), MINUTE).alias(
        "window_end"
    )
    batch_windows = (
        edits.filter(col("event_time").isNotNull())
        .groupBy(batch, window_end)
        .agg(count("*").alias("edits"), F.max("event_time").alias("newest"))
    )
    batch_windows = Workspace(edits.sparkSession, "arrival-cells").save(batch_windows)
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = batch_windows.groupBy("batch").agg(F.max("newest").alias("newest"))
    max_event_times = batches.select(
        "batch", F.max("newest").over(earlier_batches).alias("seen")
    )

    def count_lost_edits(delay: int) -> Column:
        is_late = col("window_end") <= add_duration("seen", -delay * SECOND)
        lost_edits = sum_or_zero(when(is_late, col("edits")))
        return struct(lit(delay).alias("delay_seconds"), lost_edits.alias("lost_edits"))

    losses = array(*map(count_lost_edits, delay_seconds)).alias("losses")
    totals = batch_windows.join(max_event_times, "batch").agg(
        *sum_columns("edits"), losses
    )
    lost_share = try_divide("lost_edits", "edits").alias("lost_share")
    per_delay = totals.select("edits", inline("losses"))
    return per_delay.select("delay_seconds", "edits", "lost_edits", lost_share)


def compute_window_close_lag(edits: DataFrame, delay_minutes: int = 1) -> DataFrame:
    """Compute each one-minute window's earliest emit time and its lag after the window end.

    A window closes on the first arrival of an edit with an event time at least `delay_minutes`
    past its end. The latest windows are still open and get nulls. Sorts only one row per minute.
    """
    minutes = (
        edits.filter(col("event_time").isNotNull())
        .groupBy(time_bucket_index("event_time", MINUTE).alias("minute"))
        .agg(count("*").alias("edits"), F.min("arrived_at").alias("first_arrival"))
    )
    descending_window = Window.orderBy(desc("minute"))
    past_delay_frame = descending_window.rangeBetween(
        Window.unboundedPreceding, -1 - delay_minutes
    )
    close_times = minutes.select(
        time_bucket_start(col("minute"), MINUTE).alias("window_start"),
        "edits",
        F.min("first_arrival").over(past_delay_frame).alias("closed_at"),
    )
    lag = seconds_between(add_duration("window_start", MINUTE), "closed_at")
    return close_times.withColumn("lag_seconds", lag)


def processor_footprint(
    edits: DataFrame, delay_minutes: int = 1, threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """Estimate input rows, open state groups and output rows per one-minute micro-batch.

    A group enters state with its first row and is evicted when its window closes, so state size
    is a running sum of those two events. Only one row per minute is sorted.
    """
    timestamped = edits.filter(col("event_time").isNotNull())
    close_times = compute_window_close_lag(timestamped, delay_minutes).select(
        "window_start", floor_to("closed_at", MINUTE).alias("closes")
    )
    batch = floor_to("arrived_at", MINUTE).alias("arrival_minute")
    workspace = Workspace(edits.sparkSession, "footprint")
    pages = workspace.save(
        timestamped.select(
            "*", batch, floor_to("event_time", MINUTE).alias("window_start")
        )
        .join(workspace.save(close_times), "window_start")
        .filter(col("closes").isNull() | (col("arrival_minute") <= col("closes")))
        .groupBy("window_start", "closes", "server_name", "title")
        .agg(F.min("arrival_minute").alias("opens"), count("*").alias("edits"))
    )
    domains = pages.groupBy("window_start", "closes", "server_name").agg(
        F.min("opens").alias("opens")
    )

    def build_deltas(
        df: DataFrame, minute: Column, **amounts: Column | int
    ) -> DataFrame:
        columns = (lit(amount).alias(name) for name, amount in amounts.items())
        return df.select(minute.alias("arrival_minute"), *columns).dropna(
            subset="arrival_minute"
        )

    is_hot = (col("edits") >= threshold).cast("int")
    deltas = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            build_deltas(timestamped, batch, input_rows=1),
            build_deltas(domains, col("opens"), open_domain_groups=1),
            build_deltas(pages, col("opens"), open_page_groups=1),
            build_deltas(
                domains, col("closes"), open_domain_groups=-1, domain_rows_written=1
            ),
            build_deltas(
                pages, col("closes"), open_page_groups=-1, page_rows_written=is_hot
            ),
        ],
    )
    sums = (sum_or_zero(name).alias(name) for name in deltas.columns[1:])
    window = Window.orderBy("arrival_minute")
    state_sizes = {
        name: F.sum(name).over(window)
        for name in ("open_domain_groups", "open_page_groups")
    }
    return workspace.finish(
        deltas.groupBy("arrival_minute").agg(*sums).withColumns(state_sizes)
    )


def redelivery_impact(edits: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Count redelivered edits and the false hot minutes they cause, per hour and domain."""
    page_minute_keys = (
        "server_name",
        "title",
        floor_to("event_time", MINUTE).alias("minute"),
    )
    delivered_count = col("delivered")
    distinct_count = col("distinct")
    is_hot = delivered_count >= threshold
    return (
        edits.filter(col("event_time").isNotNull())
        .groupBy(*page_minute_keys)
        .agg(
            count("*").alias("delivered"),
            count_distinct("edit_id", "event_time").alias("distinct"),
        )
        .groupBy(floor_to("minute", HOUR).alias("window_hour"), "server_name")
        .agg(
            F.sum(delivered_count).alias("deliveries"),
            F.sum(delivered_count - distinct_count).alias("redeliveries"),
            count_if(is_hot).alias("hot_minutes"),
            count_if(is_hot & (distinct_count < threshold)).alias("false_hot_minutes"),
        )
    )


def compute_threshold_undercount(
    edits: DataFrame, threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """Find hourly page totals undercounted because minutes below `threshold` are not stored."""
    page_keys = ("server_name", col("title").alias("page_title"))
    timestamped = edits.filter(col("event_time").isNotNull())
    minutes = timestamped.groupBy(
        floor_to("event_time", MINUTE).alias("minute"), *page_keys
    ).count()
    minute_edits = col("count")
    hours = minutes.groupBy(
        floor_to("minute", HOUR).alias("window_hour"), "server_name", "page_title"
    ).agg(
        F.sum(minute_edits).alias("true_edits"),
        sum_or_zero(when(minute_edits >= threshold, minute_edits)).alias(
            "reported_edits"
        ),
        sum_or_zero(when(minute_edits < threshold, minute_edits)).alias("missed_edits"),
    )
    return hours.filter((col("true_edits") >= threshold) & (col("missed_edits") > 0))


def find_invalid_domain_minutes(minutes: DataFrame) -> DataFrame:
    """Return distinct domain table rows that fail validation, with their `copies` and `faults`."""
    start = col("window_start")
    end = col("window_end")
    # Cast to decimal so the check itself cannot overflow on extreme counts.
    total, bots, humans = (col(name).cast("decimal(20, 0)") for name in COUNT_COLUMNS)
    null_window = start.isNull() | end.isNull()
    null_count = total.isNull() | bots.isNull() | humans.isNull()
    misaligned_window = (start != floor_to(start, MINUTE)) | (
        end != add_duration(start, MINUTE)
    )
    invalid_count = (total < 1) | (bots < 0) | (humans < 0) | (bots + humans > total)
    rules = {
        "null_window": null_window,
        "bad_window": ~null_window & misaligned_window,
        "null_count": null_count,
        "bad_count": ~null_count & invalid_count,
        "repeated": col("copies") > 1,
    }
    violations = array_compact(
        array(*(when(failed, name) for name, failed in rules.items()))
    )
    deduplicated = minutes.groupBy(*DOMAIN_MINUTE.names).agg(count("*").alias("copies"))
    return deduplicated.filter(greatest(*rules.values())).withColumn(
        "faults", violations
    )


def count_violations_per_hour(
    minutes: DataFrame, invalid_minutes: DataFrame
) -> DataFrame:
    """Count `find_invalid_domain_minutes` violations per hour and rule, with hourly row totals."""
    hour = floor_to("window_start", HOUR)
    # The first occurrence of a row does not count as a duplicate.
    affected_rows = col("copies") - (col("fault") == "repeated").cast("long")
    counts = (
        invalid_minutes.withColumn("fault", explode("faults"))
        .groupBy(hour.alias("window_hour"), "fault")
        .agg(F.sum(affected_rows).alias("faulty_rows"))
    )
    hourly_totals = minutes.groupBy(hour.alias("hour")).agg(
        count("*").alias("hour_rows")
    )
    return counts.join(hourly_totals, col("window_hour").eqNullSafe(col("hour"))).drop(
        "hour"
    )


def find_inconsistent_minutes(
    domain_minutes: DataFrame, page_minutes: DataFrame
) -> DataFrame:
    """Find minutes where a domain's total is missing or below the sum of its page table edits."""
    keys = ("window_start", "server_name")
    pages = page_minutes.select(*keys, zeroifnull("edit_count").alias("page_edits"))
    domains = domain_minutes.select(
        *keys, zeroifnull("total_edits").alias("domain_edits")
    )
    sums = (
        pages.unionByName(domains, allowMissingColumns=True)
        .filter(col("window_start").isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum("page_edits").alias("page_edits"),
            F.sum("domain_edits").alias("domain_edits"),
        )
    )
    page_edits = col("page_edits")
    domain_edits = col("domain_edits")
    problem = when(domain_edits.isNull(), "missing").when(
        page_edits > domain_edits, "exceeds"
    )
    return sums.withColumn("problem", problem).filter(col("problem").isNotNull())
