"""Boundary-case tests for each query, using small inputs and hand-calculated expected results."""

import pytest

from editpulse.plans.catalog import all_queries
from editpulse.plans.defaults import HISTORY_AS_OF
from editpulse.sources.segments import SegmentStore
from tests.captures import (
    AVO,
    BRELO,
    at,
    domain_minute_row,
    edit,
    event_json,
    message,
    page_minute_row,
    write_capture,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

NOW = (HISTORY_AS_OF - at(0)).total_seconds()


@pytest.fixture
def query(spark, tmp_path):
    """Return a helper that writes a capture, runs a query on it and returns the sorted rows."""

    def run_query(name, settings=None, **tables):
        capture = write_capture(tmp_path / "capture", **tables)
        return collect_sorted_rows(
            all_queries()[name](spark, capture, **(settings or {}))
        )

    return run_query


def test_top_editors_ranks_bot_and_human_edits_separately(query):
    edits = [edit(0), edit(None, None), edit(0, user="Bo"), edit(0, "Other", user="Bo")]
    edits += [edit(0, bot=True), edit(0, bot=None), edit(0, user="")]
    assert query("top_editors", article_edits=edits) == [
        (AVO, "Bots", 1, "Ana", 1, 1, 1.0),
        (AVO, "Humans", 1, "Ana", 2, 1, 0.5),
        (AVO, "Humans", 2, "Bo", 2, 2, 0.5),
    ]


def test_editor_session_continues_after_gap_of_exactly_30_minutes(query):
    edits = [
        edit(0),
        edit(0),
        edit(1800, domain=BRELO, bot=True),
        edit(3601, None),
        edit(None),
    ]
    assert query("editor_sessions", article_edits=edits) == [
        ("Ana", at(0), at(1800), 3, 1, 2),
        ("Ana", at(3601), at(3601), 1, 0, 0),
    ]


def test_edit_war_requires_three_back_and_forth_edits_within_one_hour(query):
    def make_alternating_edits(title, last_edit_time):
        times = [0, 10, 20, 20, 30, last_edit_time]
        return [
            edit(time, title, user=user)
            for time, user in zip(times, "BABBAB", strict=True)
        ]

    wars = query(
        "edit_wars",
        article_edits=make_alternating_edits("War", 3620)
        + make_alternating_edits("Truce", 3621),
    )
    assert wars == [(AVO, "War", "A", "B", 3, at(20), at(3620))]


def test_bot_follow_up_must_be_strictly_later_and_within_ten_minutes(query):
    edits = [edit(seconds) for seconds in (-1, 0, 590, 600)] + [edit(600, bot=True)]
    edits += [edit(0, domain=BRELO), edit(5, "Other", BRELO, bot=True)]
    assert query("bot_follow_up", article_edits=edits) == [
        (AVO, 4, 2, 305.0),
        (BRELO, 1, 0, None),
    ]


def test_change_mix_distinguishes_null_bot_flag_from_subtotal(query):
    changes = [(1, AVO, "edit", 0, None, "Page", "Ana", 0, at(0))] * 2
    changes += [(2, "other.example", "edit", 0, True, "Page", None, 0, at(0))]
    rows = query("change_mix", change_events=changes)
    assert len(rows) == 12
    assert rows[:3] + rows[-1:] == [
        (0, "edit", 0, True, 1, 0, 0),
        (0, "edit", 0, None, 2, 2, 1),
        (1, "edit", 0, None, 3, 2, 1),
        (7, None, None, None, 3, 2, 1),
    ]


def test_podium_history_includes_each_minute_in_60_sliding_windows(query):
    rows = query(
        "podium_history",
        page_history=[page_minute_row(0, "B"), page_minute_row(60, "A")],
    )
    assert len(rows) == 120
    assert [(row[0], row[1], row[3]) for row in rows[:3] + rows[-2:]] == [
        (at(60), 1, "B"),
        (at(120), 1, "A"),
        (at(120), 2, "B"),
        (at(3600), 2, "B"),
        (at(3660), 1, "A"),
    ]


def test_rising_pages_compares_two_half_open_hourly_windows(query):
    edits_by_age = {-60: 1, 3600: 8, 3601: 2, 7200: 3, 7201: 50}
    page_rows = [
        page_minute_row(NOW - age, edits=edits) for age, edits in edits_by_age.items()
    ]
    page_rows += [page_minute_row(NOW, "Level"), page_minute_row(NOW - 5000, "Level")]
    assert query("rising_pages", page_history=page_rows) == [(AVO, 1, "Page", 9, 5, 4)]


def test_page_scores_decay_with_one_hour_half_life(query):
    edits_by_age = {-1: 100, 0: 3, 3600: 4, 7200: 8, 60: -5, 120: None}
    page_rows = [
        page_minute_row(NOW - age, edits=edits) for age, edits in edits_by_age.items()
    ]
    scores = query("decayed_page_scores", page_history=page_rows)
    assert_same_rows(scores, [(AVO, "Page", 7.0, 15, at(NOW))])


def test_hot_page_streak_spans_midnight_and_ends_at_single_edit_minute(query):
    edit_counts = [(-60, 2), (0, 1), (30, 1), (60, 5), (120, 1), (180, 2), (240, 2)]
    page_rows = [
        page_minute_row(seconds, edits=edits) for seconds, edits in edit_counts
    ]
    streaks = query("hot_page_streaks", page_history=page_rows)
    assert streaks == [(AVO, "Page", at(-60), at(120), 3, 9, 5)]


def test_cross_domain_topics_normalizes_underscores_and_matches_case_sensitively_per_hour(
    query,
):
    page_rows = [
        page_minute_row(60, "A_b", BRELO),
        page_minute_row(120, "A b", edits=None),
    ]
    page_rows += [
        page_minute_row(0, "a b"),
        page_minute_row(3600, "A b"),
        page_minute_row(0, "A b", None),
    ]
    topics = query("cross_domain_topics", page_history=page_rows)
    assert topics == [(at(0), "A b", 2, 2, at(60), BRELO)]


def test_moving_average_includes_rows_before_reporting_window(query):
    window_start = NOW + 30 - 86_400
    domain_rows = [
        domain_minute_row(window_start - 14 * 60, bots=30),
        domain_minute_row(window_start + 70, humans=None),
    ]
    trend = query("smoothed_edit_trend", domain_history=domain_rows)
    assert (len(trend), trend[-1][0]) == (1440, at(NOW - 30))
    assert trend[:2] == [
        (at(window_start), False, 0, 0, 2.0, 1 / 15),
        (at(window_start + 60), True, 0, 0, 0, 0),
    ]


def test_domain_rank_history_reports_previous_rank_outside_top_five(query):
    domain_rows = [domain_minute_row(0, domain) for domain in [*"abcdef", None]]
    domain_rows += [
        domain_minute_row(3600, None, humans=2),
        domain_minute_row(3600, "new", total=99),
    ]
    assert query("domain_rank_history", domain_history=domain_rows)[4:] == [
        (at(0), 5, "e", 1, None),
        (at(3600), 1, None, 2, 7),
        (at(3600), 2, "new", 1, None),
    ]


def test_domain_rollup_computes_overall_peak_from_per_minute_totals(query):
    domain_rows = [
        domain_minute_row(0, total=3),
        domain_minute_row(30, None, 3),
        domain_minute_row(3600, total=4),
    ]
    assert query("domain_rollup", domain_history=domain_rows)[:4] == [
        ("day_all", at(0), None, 10, 0, 3, 2, 6),
        ("day_domain", at(0), AVO, 7, 0, 2, 2, 4),
        ("day_domain", at(0), None, 3, 0, 1, 1, 3),
        ("hour_all", at(0), None, 6, 0, 2, 1, 6),
    ]


def test_bot_share_aggregates_across_days_and_ignores_unclassified_edits(query):
    domain_rows = [
        domain_minute_row(0, total=9, bots=1),
        domain_minute_row(86_400, bots=2, humans=None),
    ]
    domain_rows += [domain_minute_row(3600, humans=0), domain_minute_row(-60, humans=2)]
    assert query("bot_share_by_hour", domain_history=domain_rows) == [
        (AVO, 0, 3, 1, 0.75, 0.5),
        (AVO, 1, 0, 0, None, 0.5),
        (AVO, 23, 0, 2, 0.0, 0.5),
    ]


def test_feed_outages_ignores_gap_of_exactly_one_minute(query):
    lines = [
        (line_number, None, at(seconds))
        for line_number, seconds in enumerate([0, 60, 60, 120.5, 300])
    ]
    assert query("feed_outages", feed_lines=lines) == [
        (at(60), at(120.5), 60.5, 0),
        (at(120.5), at(300), 179.5, 2),
    ]


def test_topic_health_accepts_oversized_integer_timestamp_but_not_numeric_string(query):
    timestamps = [2**70, "1709600000", 1709600000.0, None]
    messages = [
        message(0, offset, timestamp=timestamp)
        for offset, timestamp in enumerate(timestamps)
    ]
    messages += [(4, None, b"{}", at(0)), (5, None, event_json().encode(), at(0))]
    messages += [(6, b"k", b"{", at(0))]
    total_bytes = sum(len(row[2]) for row in messages)
    assert query("topic_health", topic_messages=messages) == [
        (at(0), 7, total_bytes, 1, 4, 1, 4)
    ]


def test_late_edit_is_dropped_once_prior_batch_watermark_reaches_window_end(query):
    edits = [
        edit(120),
        edit(5, arrived=179),
        edit(59, arrived=180),
        edit(60, arrived=180),
    ]
    losses = query("watermark_loss", article_edits=edits)
    assert losses[:4] == [
        (0, 4, 2, 0.5),
        (30, 4, 1, 0.25),
        (60, 4, 1, 0.25),
        (120, 4, 0, 0.0),
    ]


def test_window_closes_on_first_arrival_with_event_time_at_least_two_minutes_past_start(
    query,
):
    edits = [edit(0), edit(119), edit(120, arrived=500), edit(180, arrived=190)]
    assert query("minute_closing_lag", article_edits=edits) == [
        (at(0), 1, at(190), 130.0),
        (at(60), 1, at(190), 70.0),
        (at(120), 1, None, None),
        (at(180), 1, None, None),
    ]


def test_processor_load_counts_dropped_rows_only_as_input(query):
    edits = [
        edit(0),
        edit(1, "Other"),
        edit(2, arrived=125),
        edit(120),
        edit(3, None, arrived=180),
    ]
    assert query("processor_footprint", article_edits=edits) == [
        (at(0), 2, 1, 2, 0, 0),
        (at(120), 2, 1, 1, 1, 1),
        (at(180), 1, 1, 1, 0, 0),
    ]


def test_redelivery_impact_flags_minutes_that_are_hot_only_due_to_duplicates(query):
    edits = [edit(0, "Echo")] * 3 + [
        edit(0, "Real", edit_id=edit_id) for edit_id in (1, 1, 2)
    ]
    assert query("redelivery_impact", article_edits=edits) == [(at(0), AVO, 6, 3, 2, 1)]


def test_hot_threshold_undercount_reports_single_edit_minutes_as_missed(query):
    edits = [edit(0), edit(59), edit(60), edit(3600), edit(0, None), edit(60, None)]
    assert query(
        "hot_threshold_undercount", article_edits=edits + [edit(0, "Hot")] * 2
    ) == [
        (at(0), AVO, "Page", 3, 2, 1),
        (at(0), AVO, None, 2, 0, 2),
    ]


def test_invalid_domain_rows_are_counted_and_quarantined_with_failed_checks(
    spark, query, tmp_path
):
    duplicate_row = domain_minute_row(30, bots=1)
    null_row = domain_minute_row(None, total=None)
    domain_rows = [domain_minute_row(0, None), duplicate_row, duplicate_row, null_row]
    quarantine_dir = str(tmp_path / "faulty")
    assert query(
        "audit_domain_history",
        {"output_dir": quarantine_dir},
        domain_history=domain_rows,
    ) == [
        (at(0), "bad_count", 2, 3),
        (at(0), "bad_window", 2, 3),
        (at(0), "repeated", 1, 3),
        (None, "null_count", 1, 1),
        (None, "null_window", 1, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(SegmentStore(spark, quarantine_dir).latest())
    ) == [
        (*duplicate_row, 2, ["bad_window", "bad_count", "repeated"]),
        (*null_row, 1, ["null_window", "null_count"]),
    ]


def test_malformed_lines_are_quarantined_unchanged(spark, query, tmp_path):
    texts = [
        f"data: {event_json()}x",
        "data: ",
        f"data:{event_json()}",
        f"data: {event_json()} ",
    ]
    lines = [(n, text, at(0)) for n, text in enumerate(texts)]
    quarantine_dir = str(tmp_path / "faulty")
    report = query(
        "feed_reject_report", {"output_dir": quarantine_dir}, feed_lines=lines
    )
    assert report == [
        (at(0), "kept", 1),
        (at(0), "malformed", 2),
        (at(0), "not_data", 1),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(SegmentStore(spark, quarantine_dir).latest())
        )
        == lines[:2]
    )


def test_reconciliation_allows_page_edits_to_equal_but_not_exceed_domain_total(query):
    domain_rows = [
        domain_minute_row(0, total=2),
        domain_minute_row(0, None, None),
        domain_minute_row(120),
    ]
    page_rows = [
        page_minute_row(0),
        page_minute_row(0, domain=None),
        page_minute_row(60),
        page_minute_row(None),
    ]
    assert query(
        "reconcile_summary_tables", domain_history=domain_rows, page_history=page_rows
    ) == [
        (at(0), None, 2, 0, "exceeds"),
        (at(60), AVO, 2, None, "missing"),
    ]


def test_rolling_window_is_emitted_one_minute_after_window_end(query):
    edits = [edit(0, bot=True), edit(60, domain=None), edit(61, bot=None), edit(180)]
    assert query("stream_rolling_editor_totals", article_edits=edits) == [
        (at(-3540), at(60), 1, 1, 0),
        (at(-3480), at(120), 3, 1, 1),
    ]


def test_stream_processor_counts_edits_before_unix_epoch(query):
    pre_epoch_seconds = -at(0).timestamp() - 60
    rows = query(
        "run_stream_processor",
        topic_messages=[*[message(pre_epoch_seconds)] * 2, message(0)],
    )
    assert [(row[1], row[5]) for row in rows] == [(at(pre_epoch_seconds), 2)] * 2
