"""Tests for dashboard aggregation and ranking, using inputs small enough to verify by hand."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from editpulse import schemas
from editpulse.operators import reports
from editpulse.operators.dashboard import Dashboard
from editpulse.operators.domain_trends import spikes
from editpulse.operators.minutes import domain_minutes, page_minutes
from editpulse.operators.ranking import with_global_row_number
from editpulse.plans import dashboard
from editpulse.session import configured
from tests.captures import (
    AVO,
    BRELO,
    at,
    domain_minute_row,
    edit,
    make_df,
    page_minute_row,
)
from tests.comparing import assert_same_rows, collect_rows, collect_sorted_rows

EDITS = [
    edit(0, "Alpha_Page"),
    edit(30, "Alpha_Page", bot=True),
    edit(59, "Alpha_Page", bot=None),
    edit(60, "Alpha_Page"),
    edit(10, "Beta"),
    edit(70, "Beta"),
    edit(20, "Alpha_Page", BRELO, bot=True),
    edit(20, "Alpha_Page", BRELO, bot=True),
    edit(None, "Gamma", BRELO),
]
DOMAINS = [
    domain_minute_row(0, AVO, 4, 1, 2),
    domain_minute_row(0, BRELO, 2, 2, 0),
    domain_minute_row(60, AVO, 2, 0, 2),
]
PAGES = [
    page_minute_row(0, "Alpha_Page", AVO, 3),
    page_minute_row(0, "Alpha_Page", BRELO, 2),
]


def test_edits_are_counted_per_minute(spark):
    edits = make_df(spark, EDITS, schemas.EDIT)
    assert collect_sorted_rows(domain_minutes(edits)) == DOMAINS
    assert collect_sorted_rows(page_minutes(edits)) == PAGES


EDIT_STRATEGY = st.builds(
    edit,
    st.none() | st.integers(-70, 70),
    st.sampled_from(["A_B", "A B", None]),
    st.sampled_from([AVO, None]),
    st.none() | st.booleans(),
)


@given(rows=st.lists(EDIT_STRATEGY, max_size=80))
@settings(max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate])
def test_minute_counts_match_python_reference(spark, rows):
    minute_rows = [(row[5].replace(second=0), *row[1:4]) for row in rows if row[5]]
    flag_counts = Counter(
        (minute, domain, bot) for minute, domain, bot, _ in minute_rows
    )
    page_counts = Counter(
        (minute, domain, title) for minute, domain, _, title in minute_rows
    )
    totals = Counter(row[:2] for row in minute_rows)

    edits = make_df(spark, rows, schemas.EDIT)
    assert_same_rows(
        domain_minutes(edits).drop("window_end"),
        [
            (*key, count, flag_counts[*key, True], flag_counts[*key, False])
            for key, count in totals.items()
        ],
    )
    hot_pages = [(*key, count) for key, count in page_counts.items() if count >= 2]
    assert_same_rows(page_minutes(edits).drop("window_end"), hot_pages)


@pytest.mark.parametrize(
    ("as_of", "totals", "shares"),
    [
        (-999, (3, 4), [("Bots", 3, 3 / 7), ("Humans", 4, 4 / 7)]),
        (3600, (3, 4), [("Bots", 3, 3 / 7), ("Humans", 4, 4 / 7)]),
        (3601, (0, 2), [("Bots", 0, 0.0), ("Humans", 2, 1.0)]),
        (7200, (0, 0), []),
    ],
)
def test_lookback_window_has_inclusive_start_and_no_upper_bound(
    spark, as_of, totals, shares
):
    actual = reports.editor_totals(
        make_df(spark, DOMAINS, schemas.DOMAIN_MINUTE), at(as_of)
    )
    assert collect_sorted_rows(actual) == [totals]
    assert collect_sorted_rows(reports.editor_share(actual)) == shares


def test_domains_rank_by_bot_plus_human_edits_with_nulls_last(spark):
    rows = [
        domain_minute_row(0, "no bot count", 90, None, 90),
        domain_minute_row(0, "mostly unknown", 500, 1, 0),
        domain_minute_row(0, None, 5, 2, 3),
        domain_minute_row(0, "tied", 5, 0, 5),
        domain_minute_row(0, "Tied", 5, 5, 0),
    ]
    ranked = collect_sorted_rows(
        reports.top_domains(make_df(spark, rows, schemas.DOMAIN_MINUTE), at(0))
    )
    assert [row[1] for row in ranked] == [
        "Tied",
        "tied",
        None,
        "mostly unknown",
        "no bot count",
    ]
    assert ranked[-1] == (5, "no bot count", 0, 90)


def test_titles_are_cleaned_only_after_ranking(spark):
    rows = [page_minute_row(0, title, edits=3) for title in ("A_B", "A B", None)]
    page_minutes_df = make_df(
        spark, [*rows, page_minute_row(0, "C", edits=4)], schemas.PAGE_MINUTE
    )
    leaderboard = reports.domain_leaderboard(
        reports.page_totals(page_minutes_df, at(0)), AVO
    )
    assert collect_rows(leaderboard) == [
        (4, None, 3),
        (3, "A B", 3),
        (2, "A B", 3),
        (1, "C", 4),
    ]


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    names = sorted(map(str, range(500))) + [None]
    df = make_df(
        spark,
        [(name,) for name in reversed(names)],
        schemas.record(name=schemas.STRING),
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_global_row_number(df, [asc_nulls_last("name")])
    assert ranked_df.dtypes == [("name", "string"), ("place", "int")]
    assert collect_sorted_rows(ranked_df) == [
        (name, rank) for rank, name in enumerate(names, 1)
    ]


def test_refresh_overwrites_all_reports_even_with_empty_results(spark, tmp_path):
    saved_dashboard = Dashboard(spark, str(tmp_path))
    summary_dfs = make_df(spark, DOMAINS, schemas.DOMAIN_MINUTE), make_df(
        spark, PAGES, schemas.PAGE_MINUTE
    )
    saved_dashboard.refresh(*summary_dfs, at(3600))
    assert collect_rows(saved_dashboard.report("top_domains")) == [
        (1, AVO, 1, 4),
        (2, BRELO, 2, 0),
    ]
    assert collect_rows(saved_dashboard.report("top_pages"))[0] == (
        1,
        AVO,
        "Alpha_Page",
        3,
    )

    saved_dashboard.refresh(*summary_dfs, at(7200))
    assert collect_rows(saved_dashboard.report("totals")) == [(0, 0)]
    assert collect_rows(saved_dashboard.report("trend")) == [
        (at(0), 3, 2),
        (at(60), 0, 2),
    ]
    assert saved_dashboard.read().count() == 3


def test_rerun_serves_saved_panels_without_source_data(spark, awkward_dir, tmp_path):
    initial_rows = collect_sorted_rows(
        dashboard.serve_saved_dashboard(spark, awkward_dir, str(tmp_path))
    )
    rerun_df = dashboard.serve_saved_dashboard(
        spark, "no such folder", str(tmp_path), domain=AVO
    )
    assert collect_sorted_rows(rerun_df) == [
        row for row in initial_rows if row[0] != "leaderboard" or row[1] == AVO
    ]


def test_refresh_defaults_to_current_time(spark, tmp_path):
    recent_row = domain_minute_row((datetime.now(UTC) - at(60)).total_seconds(), bots=7)
    domain_minutes_df = make_df(spark, [*DOMAINS, recent_row], schemas.DOMAIN_MINUTE)
    saved_dashboard = Dashboard(spark, str(tmp_path))
    saved_dashboard.refresh(
        domain_minutes_df, make_df(spark, PAGES, schemas.PAGE_MINUTE)
    )
    assert collect_rows(saved_dashboard.report("totals")) == [(7, 1)]


def test_spike_threshold_is_exclusive(spark):
    # Thirty minutes of 6 edits and thirty of 0 give a mean and stddev of 3, so the threshold is 15.
    rows = [
        domain_minute_row(-60 * minutes_ago, domain, 6)
        for minutes_ago in range(31, 62)
        for domain in (AVO, BRELO)
    ]
    rows += [domain_minute_row(0, AVO, 15), domain_minute_row(0, BRELO, 16)]
    actual = spikes(make_df(spark, rows, schemas.DOMAIN_MINUTE))
    assert collect_sorted_rows(actual) == [(at(0), BRELO, 16, 3.0, 3.0)]
