"""Breaking news detection from concurrent edit bursts across domains and titles.

A *topic* is a normalized title, ignoring domain, case and underscores. A *burst* (the `flare`
column) is a sudden increase in a topic's edits on several domains. Bursts that start close together
and are linked by editor transitions are treated as one event and form a *story*.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from editpulse.functions.edits import clean_title, has_text, sum_columns
from editpulse.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    seconds_between,
    add_duration,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators.components import (
    find_connected_components,
    with_component_roots,
)
from editpulse.operators.editors import PAGE_KEYS, filter_attributed_edits
from editpulse.operators.sequences import with_lags
from editpulse.sources.workspace import Workspace

_SLOT = 10 * MINUTE


@dataclass(frozen=True)
class StoryRules:
    """Thresholds for detecting bursts and linking them into stories."""

    # A topic spikes if, over the next `rise_span`, it gets at least `min_edits` and `rise_factor`
    # times the share of all edits that it had over the preceding `baseline_span`.
    rise_span: timedelta = 30 * MINUTE
    baseline_span: timedelta = 6 * HOUR
    min_edits: int = 5
    rise_factor: float = 6.0
    # A burst ends once the `afterglow` timeout passes without a spike. It is kept only if it
    # involves at least `min_domains` and `min_editors`.
    afterglow: timedelta = 2 * HOUR
    min_domains: int = 3
    min_editors: int = 5
    # Two bursts are linked if they start within `together`, and at least `min_movers` editors and
    # `min_mover_share` of the smaller burst's editors moved between them within that interval.
    together: timedelta = 20 * MINUTE
    min_movers: int = 2
    min_mover_share: float = 0.1


DEFAULT_RULES = StoryRules()


def find_news_stories(edits: DataFrame, rules: StoryRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per story and page. Each story is named after its most edited page.

    `origin_domain` is the domain with the most edits in the first `rise_span` of the story's
    bursts, so it is robust to one early outlier. Bots are excluded and redeliveries deduplicated.
    """
    workspace = Workspace(edits.sparkSession, "stories")
    non_bot_edits = edits.filter(~col("bot").eqNullSafe(True) & has_text("title"))
    topic = xxhash64(lower(trim(clean_title("title")))).alias("topic")
    slot = time_bucket_index("event_time", _SLOT).alias("slot")
    topic_edits = filter_attributed_edits(non_bot_edits).select("*", topic, slot)
    burst_edits = topic_edits.join(
        _assign_slots_to_bursts(topic_edits, rules, workspace), ["topic", "slot"]
    )
    burst_edits = workspace.save(burst_edits.drop("topic", "slot").distinct())
    starts = workspace.save(_find_burst_starts(burst_edits, rules))
    burst_edits = burst_edits.join(starts, "flare").filter(
        col("event_time") >= col("start")
    )
    bursts = burst_edits.groupBy("flare", "start").agg(
        count_distinct("server_name").alias("domains"),
        count_distinct("user_name").alias("editors"),
    )
    meets_thresholds = (col("domains") >= rules.min_domains) & (
        col("editors") >= rules.min_editors
    )
    bursts = workspace.save(bursts.filter(meets_thresholds).drop("domains"))

    roots = find_connected_components(
        _build_burst_edges(burst_edits, bursts, rules), workspace
    )
    burst_to_story = with_component_roots(
        bursts.select("flare").toDF("node"), roots
    ).toDF("flare", "story")
    is_early = col("event_time") < add_duration("start", rules.rise_span)
    pages = (
        burst_edits.join(burst_to_story, "flare")
        .groupBy("story", *PAGE_KEYS)
        .agg(
            F.min("event_time").alias("first_edit_at"),
            count("*").alias("edits"),
            count_if(is_early).alias("early_edits"),
        )
    )
    return _with_story_metadata(workspace.finish(pages))


def _assign_slots_to_bursts(
    topic_edits: DataFrame, rules: StoryRules, workspace: Workspace
) -> DataFrame:
    """Assign a burst ID (`flare`) to each topic's time slots, dropping slots outside any burst.

    Topic growth is normalized by overall traffic growth; otherwise every popular page would appear
    to spike after an outage. No spike is detected until the baseline holds an average `rise_span`
    of traffic, which excludes late events from before the capture began. The traffic and the
    result are materialized so that Spark knows how small they are when planning their joins.
    """

    def count_lookahead(window: WindowSpec) -> Column:
        return F.sum("count").over(window.rangeBetween(0, rules.rise_span // _SLOT - 1))

    def count_baseline(window: WindowSpec) -> Column:
        baseline_frame = window.rangeBetween(-(rules.baseline_span // _SLOT), -1)
        return zeroifnull(F.sum("count").over(baseline_frame))

    def compute_growth(window: WindowSpec) -> Column:
        return count_lookahead(window) / (count_baseline(window) + 1)

    window = Window.orderBy("slot")
    avg_span_edits = avg("count").over(Window.partitionBy()) * (
        rules.rise_span // _SLOT
    )
    overall_growth = when(
        count_baseline(window) >= avg_span_edits, compute_growth(window)
    )
    traffic = (
        topic_edits.groupBy("slot")
        .count()
        .select("slot", overall_growth.alias("general_growth"))
    )
    window = Window.partitionBy("topic").orderBy("slot")
    has_high_growth = (
        compute_growth(window) >= col("general_growth") * rules.rise_factor
    )
    is_spike = (count_lookahead(window) >= rules.min_edits) & has_high_growth

    slot = col("slot")
    timeout_slots = rules.afterglow // _SLOT
    onset = struct("slot", "baseline")
    previous_spike = F.max("rise").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return workspace.save(
        topic_edits.groupBy("topic", "slot")
        .count()
        .join(workspace.save(traffic), "slot")
        .withColumns({"rise": when(is_spike, slot), "baseline": count_baseline(window)})
        .withColumn(
            "glowing", coalesce(slot - previous_spike <= timeout_slots, lit(False))
        )
        .filter(col("glowing") | col("rise").isNotNull())
        .withColumn("onset", F.max(when(~col("glowing"), onset)).over(window))
        .select(
            "topic", "slot", xxhash64("onset", "topic").alias("flare"), "onset.baseline"
        )
    )


def _find_burst_starts(burst_edits: DataFrame, rules: StoryRules) -> DataFrame:
    """Find each burst's `start`, to the second, using change point detection on its edit rate.

    Spikes are detected up to `rise_span` early, so a burst's first edits may be baseline traffic.
    The start is where the cumulative edit count falls furthest below that expected at a reference
    rate between the topic's baseline and peak rates. Using the logarithmic mean of the two rates
    gives the maximum likelihood change point of a Poisson process.
    """
    span_seconds = rules.rise_span // SECOND
    second = col("second")
    burst_window = Window.partitionBy("flare")
    ordered_window = burst_window.orderBy("second")
    event_second = time_bucket_index("event_time", SECOND).alias("second")
    counts_per_second = burst_edits.groupBy("flare", "baseline", event_second).count()
    prior_count = F.sum("count").over(ordered_window) - col("count")
    lookahead_count = (
        F.sum("count").over(
            ordered_window.rangeBetween(Window.unboundedPreceding, span_seconds - 1)
        )
        - prior_count
    )
    peak = F.max(struct("ahead", "second")).over(burst_window)
    peak_rate = col("peak.ahead") / span_seconds
    baseline_rate = least(
        (col("baseline") + 1) / (rules.baseline_span // SECOND), peak_rate / 2
    )
    reference_rate = (peak_rate - baseline_rate) / log(peak_rate / baseline_rate)
    candidates = (
        counts_per_second.withColumns({"before": prior_count, "ahead": lookahead_count})
        .withColumn("peak", peak)
        .filter(second < col("peak.second") + span_seconds)
        .withColumn("behind", second * reference_rate - col("before"))
    )
    change_point = max_by(second, struct("behind", -second))
    return candidates.groupBy("flare").agg(
        time_bucket_start(change_point, SECOND).alias("start")
    )


def _build_burst_edges(
    burst_edits: DataFrame, bursts: DataFrame, rules: StoryRules
) -> DataFrame:
    """Build edges between bursts from each editor's consecutive edits, avoiding a cross join."""
    transitions = with_lags(
        burst_edits.join(bursts, "flare", "left_semi"),
        keys=["user_name"],
        order=["event_time", "edit_id", "flare"],
        carry=["flare", "event_time"],
    )
    current = col("flare")
    previous = col("previous_1.flare")
    within_max_gap = col("event_time") <= add_duration(
        "previous_1.event_time", rules.together
    )
    start_gap = F.abs(seconds_between("source_start", "target_start"))
    required_editors = least("source_editors", "target_editors") * rules.min_mover_share
    return (
        transitions.filter((current != previous) & within_max_gap)
        .groupBy(
            least(current, previous).alias("source"),
            greatest(current, previous).alias("target"),
        )
        .agg(count_distinct("user_name").alias("movers"))
        .filter(col("movers") >= rules.min_movers)
        .join(bursts.toDF("source", "source_start", "source_editors"), "source")
        .join(bursts.toDF("target", "target_start", "target_editors"), "target")
        .filter(
            (start_gap <= rules.together.total_seconds())
            & (col("movers") >= required_editors)
        )
        .select("source", "target")
    )


def _with_story_metadata(pages: DataFrame) -> DataFrame:
    """Join each story's title, start time, origin domain and size to its pages."""
    domains = pages.groupBy("story", "server_name").agg(
        F.min(struct(-col("edits"), "title")).alias("top_page"),
        F.min("first_edit_at").alias("first_edit_at"),
        *sum_columns("edits", "early_edits"),
    )
    origin = F.min(struct(-col("early_edits"), "first_edit_at", "server_name"))
    stories = domains.groupBy("story").agg(
        clean_title(F.min("top_page")["title"]).alias("story_title"),
        F.min("first_edit_at").alias("story_start"),
        origin["server_name"].alias("origin_domain"),
        count("*").alias("story_domains"),
        F.sum("edits").alias("story_edits"),
    )
    return stories.join(pages, "story").drop("story", "early_edits")
