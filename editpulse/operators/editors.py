"""Editor rankings, sessions and interactions.

The data can be heavily skewed towards a single bot or page. To avoid sorting all edits for a hot
key in one task, these operators first aggregate them or split them into time slices.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from editpulse.functions.edits import (
    BOTS,
    HUMANS,
    has_text,
    is_article_change,
    sum_or_zero,
    sum_columns,
)
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    add_duration,
    time_bucket_index,
)
from editpulse.operators.ranking import build_ranking_order, top_n_per_group
from editpulse.operators.sequences import TIME_SLICE, window_by_keys, with_lags
from editpulse.session import get_shuffle_partitions
from editpulse.sources.workspace import Workspace

PAGE_KEYS = ("server_name", "title")

_DOMAINS_PER_BLOCK = 200


def top_editors(edits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each domain's most active bots and humans, with their edit share per editor type."""
    editor_type = when(col("bot"), BOTS).otherwise(HUMANS).alias("editor")
    valid_edits = edits.filter(has_text("user_name") & col("bot").isNotNull()).select(
        "*", editor_type
    )
    per_user = valid_edits.groupBy("server_name", "editor", "user_name").agg(
        count("*").alias("edits"), count_distinct("title").alias("page_count")
    )
    ranking_order = build_ranking_order("edits", "user_name")
    top_users = top_n_per_group(
        per_user, ["server_name", "editor"], ranking_order, top_n
    )
    totals = (
        valid_edits.groupBy("server_name", "editor")
        .count()
        .toDF("domain", "kind", "all_edits")
    )
    join_condition = equal_null("server_name", "domain") & (
        col("editor") == col("kind")
    )
    share = (col("edits") / col("all_edits")).alias("share")
    return top_users.join(totals, join_condition).select(
        "server_name", "editor", "place", "user_name", "edits", "page_count", share
    )


def sessions(edits: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each editor's edits into sessions, splitting on gaps longer than `max_gap`.

    Edits within a time slice no longer than `max_gap` always belong to the same session. Session
    boundaries are therefore computed from the first and last edit of each slice, then joined back
    to the edits by slice.
    """
    event_time = col("event_time")
    slice_keys = ["user_name", "slice"]
    measures = {"edits": lit(1), "bot_edits": col("bot").cast("int")}
    valid_edits = edits.filter(has_text("user_name") & event_time.isNotNull())
    valid_edits = valid_edits.withColumns(
        {**measures, "slice": time_bucket_index(event_time, min(max_gap, TIME_SLICE))}
    )

    slice_bounds = valid_edits.groupBy(*slice_keys).agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    time_window = Window.partitionBy("user_name").orderBy("first")
    is_same_session = col("first") <= add_duration(
        lag("last").over(time_window), max_gap
    )
    new_session_start = when(is_same_session, None).otherwise(col("first"))
    session_starts = slice_bounds.select(
        *slice_keys, F.max(new_session_start).over(time_window).alias("session_start")
    )

    page_activity = valid_edits.groupBy(*slice_keys, *PAGE_KEYS).agg(
        F.max(event_time).alias("event_time"), *sum_columns(*measures)
    )
    return (
        page_activity.join(session_starts, slice_keys)
        .groupBy("user_name", "session_start")
        .agg(
            F.max(event_time).alias("session_end"),
            *sum_columns(*measures),
            count_distinct(*PAGE_KEYS).alias("page_count"),
        )
    )


def filter_attributed_edits(edits: DataFrame) -> DataFrame:
    """Keep edits that have a page, an event time and an editor."""
    valid_edits = edits.dropna(subset=[*PAGE_KEYS, "event_time"]).filter(
        has_text("user_name")
    )
    return valid_edits.select(*PAGE_KEYS, "user_name", "event_time", "edit_id")


def edit_wars(
    edits: DataFrame, max_gap: timedelta = HOUR, min_comebacks: int = 3
) -> DataFrame:
    """Find pairs of editors who repeatedly alternate edits on a page.

    A comeback is the last of three consecutive edits by editors A, B and A, made within `max_gap`
    of the first. Redelivered edits are deduplicated.
    """
    lagged_edits = with_lags(
        filter_attributed_edits(edits),
        keys=PAGE_KEYS,
        order=["event_time", "edit_id", "user_name"],
        carry=["user_name", "event_time"],
        depth=2,
    )
    user = col("user_name")
    previous_user = col("previous_1.user_name")
    comebacks = lagged_edits.filter(
        (user != previous_user)
        & (user == col("previous_2.user_name"))
        & (col("event_time") <= add_duration("previous_2.event_time", max_gap))
    )
    user_pair = (
        least(user, previous_user).alias("user_a"),
        greatest(user, previous_user).alias("user_b"),
    )
    pair_stats = comebacks.groupBy(*PAGE_KEYS, *user_pair).agg(
        count("*").alias("comebacks"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )
    return pair_stats.filter(col("comebacks") >= min_comebacks)


def bot_follow_up(edits: DataFrame, max_wait: timedelta = 10 * MINUTE) -> DataFrame:
    """Count human edits followed by a bot edit on the same page, with the median wait, per domain.

    With time slices of length `max_wait`, a follow-up falls in the human edit's slice or the next.
    Bot edits are therefore replicated into the previous slice, so that each slice of a page can be
    processed independently.
    """
    slice_index = time_bucket_index("event_time", max_wait)
    slices = when(col("bot"), array(slice_index, slice_index - 1)).otherwise(
        array(slice_index)
    )
    per_timestamp = (
        edits.dropna(subset=[*PAGE_KEYS, "event_time", "bot"])
        .withColumn("slice", explode(slices))
        .groupBy(*PAGE_KEYS, "slice", "event_time")
        .agg(count_if(~col("bot")).alias("humans"), bool_or("bot").alias("has_bot"))
    )
    descending_window = window_by_keys("slice", *PAGE_KEYS).orderBy(desc("event_time"))
    later_edits_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_bot_at = F.min(when(col("has_bot"), col("event_time"))).over(
        later_edits_window
    )
    wait_within_limit = when(col("wait") <= max_wait.total_seconds(), col("wait"))
    wait_histogram = (
        per_timestamp.withColumn("wait", seconds_between("event_time", next_bot_at))
        .filter(col("humans") > 0)
        .groupBy("server_name", wait_within_limit.alias("wait"))
        .agg(*sum_columns("humans"))
    )
    return _summarise_waits(wait_histogram)


def _summarise_waits(wait_histogram: DataFrame) -> DataFrame:
    """Compute edit counts and the exact median wait per domain. A null wait means no follow-up."""
    followed_count = when(col("wait").isNotNull(), col("humans"))
    domain_window = Window.partitionBy("server_name")
    midpoint_offset = 2 * F.sum(followed_count).over(
        domain_window.orderBy("wait")
    ) - F.sum(followed_count).over(domain_window)
    lower_median = F.min(when(col("past_half") >= 0, col("wait")))
    upper_median = F.min(when(col("past_half") > 0, col("wait")))
    return (
        wait_histogram.withColumn("past_half", midpoint_offset)
        .groupBy("server_name")
        .agg(
            F.sum("humans").alias("human_edits"),
            sum_or_zero(followed_count).alias("followed_edits"),
            ((lower_median + upper_median) / 2).alias("median_wait_seconds"),
        )
    )


def domain_overlap(edits: DataFrame) -> DataFrame:
    """Find domain pairs that share at least two human editors, with their Jaccard similarity.

    One account active on every domain would make every pair a candidate, and nearly all would be
    discarded later. Candidate generation therefore excludes each domain's editor who is active on
    the most domains (prefix filtering, as in set-similarity joins). Domains with two shared editors
    still match on another editor, and the excluded editor is looked up only for those pairs.
    """
    human_edits = edits.filter(
        ~col("bot") & has_text("user_name") & col("server_name").isNotNull()
    )
    domain_editors = human_edits.select("server_name", "user_name").distinct()
    domains_per_editor = domain_editors.groupBy("user_name").agg(
        count("*").alias("reach")
    )
    workspace = Workspace(edits.sparkSession, "overlap")
    domain_editors = workspace.save(
        domain_editors.join(domains_per_editor, "user_name")
    )
    editor_count = count("*").alias("editors")
    max_reach_editor = F.max(struct("reach", "user_name"))
    domain_stats = workspace.save(
        domain_editors.groupBy("server_name").agg(
            editor_count, max_reach_editor.alias("widest")
        )
    )
    excluded_editors = domain_stats.select("server_name", "widest.user_name")
    multi_domain_editors = domain_editors.filter(col("reach") > 1)
    prefix_editors = multi_domain_editors.join(
        excluded_editors, ["server_name", "user_name"], "left_anti"
    )

    # Of a pair's two excluded editors, only the one with the lower reach can be in both domains.
    excluded_a = col("widest_a")
    excluded_b = col("widest_b")
    other_domain = when(excluded_a < excluded_b, col("domain_b")).otherwise(
        col("domain_a")
    )
    lookup_keys = {
        "server_name": other_domain,
        "user_name": least(excluded_a, excluded_b)["user_name"],
    }
    candidate_pairs = (
        _count_shared_editors(prefix_editors)
        .join(domain_stats.toDF("domain_a", "editors_a", "widest_a"), "domain_a")
        .join(domain_stats.toDF("domain_b", "editors_b", "widest_b"), "domain_b")
        .withColumns(lookup_keys)
        .join(multi_domain_editors, list(lookup_keys), "left")
    )
    intersection_size = col("links") + col("reach").isNotNull().cast("long")
    union_size = col("editors_a") + col("editors_b") - intersection_size
    return candidate_pairs.filter(intersection_size >= 2).select(
        "domain_a",
        "domain_b",
        "editors_a",
        "editors_b",
        intersection_size.alias("shared_editors"),
        (intersection_size / union_size).alias("jaccard"),
    )


def _count_shared_editors(domain_editors: DataFrame) -> DataFrame:
    """Count shared editors per domain pair, salting the self-join for editors with many domains."""
    num_blocks = ceil(col("reach") / _DOMAINS_PER_BLOCK)
    block_id = pmod(xxhash64("server_name"), num_blocks).alias("block")
    all_block_ids = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    salted = domain_editors.select(
        "user_name", block_id, col("server_name").alias("domain_a")
    )
    replicated = domain_editors.select(
        "user_name", all_block_ids, col("server_name").alias("domain_b")
    )
    # The join's output is much larger than its input, so AQE must not coalesce its partitions.
    return (
        salted.repartition(
            get_shuffle_partitions(domain_editors.sparkSession), "user_name", "block"
        )
        .join(replicated, ["user_name", "block"])
        .filter(col("domain_a") < col("domain_b"))
        .groupBy("domain_a", "domain_b")
        .agg(count("*").alias("links"))
    )


def change_mix(changes: DataFrame) -> DataFrame:
    """Count changes, article edits and distinct editors in a cube of type, namespace and bot flag.

    Changes are pre-aggregated per editor, so the cube expands those totals instead of every row.
    """
    dimensions = ("change_type", "page_namespace", "bot")
    per_user = changes.groupBy(*dimensions, "user_name").agg(
        count("*").alias("change_count"),
        count_if(is_article_change()).alias("kept_count"),
    )
    cube = per_user.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("change_count", "kept_count"),
        count_distinct("user_name").alias("editors"),
    )
    return cube.select(
        "rolled_up", *dimensions, "change_count", "kept_count", "editors"
    )
