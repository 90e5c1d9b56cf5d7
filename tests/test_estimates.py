"""Estimates stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from editpulse import schemas
from editpulse.operators import sketches
from editpulse.plans import estimates
from tests.captures import AVO, edit, make_df, write_capture
from tests.comparing import collect_sorted_rows, run_sql


def check_distinct_editors(spark, folder):
    exact_sql = """
        SELECT date_trunc('hour', event_time), server_name, count(*), count(DISTINCT user_name)
        FROM article_edits WHERE event_time IS NOT NULL AND user_name <> '' GROUP BY ALL"""
    estimated = collect_sorted_rows(estimates.approx_distinct_editors(spark, folder))
    outlier_count = 0
    for (*key, estimate), (*expected_key, exact_count) in zip(
        estimated, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert key == expected_key
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.15 * exact_count, 3
        )
        outlier_count += abs(estimate - exact_count) > max(0.05 * exact_count, 1)
    assert outlier_count <= 0.01 * len(estimated)


def check_page_reach(spark, folder):
    exact_sql = """
        WITH edits AS (
            SELECT date_trunc('hour', event_time) AS hour, (server_name, title) AS page
            FROM article_edits
            WHERE event_time IS NOT NULL AND server_name IS NOT NULL AND title IS NOT NULL
        )
        SELECT hour, count(*), count(DISTINCT page), (
            SELECT count(DISTINCT page) FROM edits AS past
            WHERE past.hour BETWEEN edits.hour - INTERVAL 23 HOUR AND edits.hour
        )
        FROM edits GROUP BY hour"""
    estimated = collect_sorted_rows(estimates.approx_page_reach(spark, folder))
    for row, expected in zip(
        estimated, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_heavy_hitter_bounds(result, exact_counts):
    total = sum(exact_counts.values())
    actual = {
        (domain, title): (edits, reported_total)
        for domain, title, edits, reported_total in result
    }
    assert len(actual) == len(result)
    assert {
        page for page, edits in exact_counts.items() if edits * 1000 >= total
    } <= set(actual)
    for page, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert exact_counts[page] >= 0.0008 * total
        assert abs(estimate - exact_counts[page]) <= 0.0002 * total


def check_heavy_pages(spark, folder):
    exact_sql = """
        SELECT server_name, title, count(*) FROM article_edits
        WHERE server_name IS NOT NULL AND title IS NOT NULL GROUP BY ALL"""
    counts = {
        (domain, title): edits
        for domain, title, edits in collect_sorted_rows(run_sql(folder, exact_sql))
    }
    assert_heavy_hitter_bounds(
        collect_sorted_rows(estimates.approx_heavy_pages(spark, folder)), counts
    )


def check_delay_quantiles(spark, folder):
    exact_sql = """
        SELECT server_name, list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
        FROM article_edits WHERE event_time IS NOT NULL GROUP BY ALL"""
    estimated = collect_sorted_rows(estimates.approx_delay_quantiles(spark, folder))
    for row, (domain, delays) in zip(
        estimated, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        count, quantiles = len(delays), list(row[3:])
        assert row[:3] == (domain, count, sum(delay > 60 for delay in delays))
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


CHECKS = [
    check_distinct_editors,
    check_page_reach,
    check_heavy_pages,
    check_delay_quantiles,
]


@pytest.mark.parametrize("check", CHECKS)
def test_error_bounds_hold_on_every_capture(
    side_by_side, sized_dirs, awkward_dir, empty_dir, check
):
    side_by_side(check, [*sized_dirs, awkward_dir, empty_dir])


@pytest.mark.parametrize("order", ["heavy first", "heavy last", "shuffled"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, order):
    counts = {
        (AVO, f"Heavy {edits}"): edits for edits in (159, 160, 199, 200, 201, 9081)
    }
    counts |= {(AVO, f"Rare {i}"): 1 for i in range(190_000)}
    rows = [
        edit(0, title) for (_, title), edits in counts.items() for _ in range(edits)
    ]
    if order == "heavy last":
        rows.reverse()
    if order == "shuffled":
        random.Random(1).shuffle(rows)
    assert_heavy_hitter_bounds(
        collect_sorted_rows(
            sketches.find_heavy_hitter_pages(make_df(spark, rows, schemas.EDIT))
        ),
        counts,
    )


def test_page_reach_includes_sketches_from_previous_runs(spark, tmp_path):
    morning_dir = write_capture(
        tmp_path / "morning", article_edits=[edit(0, "A"), edit(0, "B")]
    )
    noon_dir = write_capture(
        tmp_path / "noon", article_edits=[edit(43_200, "B"), edit(43_200, "C")]
    )
    estimates.approx_page_reach(spark, morning_dir, str(tmp_path / "sketches"))
    reach_df = estimates.approx_page_reach(spark, noon_dir, str(tmp_path / "sketches"))
    assert [row[1:] for row in collect_sorted_rows(reach_df)] == [(2, 2, 2), (2, 2, 3)]
