"""Tests that news story detection finds synthetic stories and avoids false positives."""

import random

from editpulse import schemas
from editpulse.operators.stories import find_news_stories
from editpulse.plans.attention import detect_news_stories
from tests.captures import at, edit, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

DOMAINS = [f"{name}.lorepedia.example" for name in ("avo", "brelo", "cudi", "dask")]
NOON = 12 * 3600


def make_story_edits(titles, start, origin_domain, bot=False):
    """Generate edits to `titles` on all domains; `origin_domain` starts first and has the most editors."""
    return [
        edit(
            start + lag + 40 * editor_id + 15 * title_index,
            title,
            domain,
            bot,
            f"{titles}{domain}{editor_id}",
        )
        for domain in DOMAINS
        for lag, editor_count in [(0, 9) if domain == origin_domain else (400, 3)]
        for editor_id in range(editor_count)
        for title_index, title in enumerate(titles)
    ]


def make_background_edits():
    """Generate random edits, edge cases and steady all-day traffic to one page on every domain."""
    rng = random.Random(11)
    random_edits = [
        edit(
            rng.randrange(86_400),
            f"Quiet {rng.randrange(900)}",
            rng.choice(DOMAINS),
            user=str(n),
        )
        for n in range(2000)
    ]
    steady_edits = [
        edit(60 * n, "Main_page", DOMAINS[n % 4], user=str(n % 50)) for n in range(1440)
    ]
    edge_cases = [
        edit(None),
        edit(NOON, None),
        edit(NOON, ""),
        edit(0, domain=None),
        edit(0, user=None),
    ]
    return random_edits + steady_edits + edge_cases + [edit(-20_000, arrived=0)]


def summarize_stories(spark, edits):
    titles_by_story = {}
    for row in collect_sorted_rows(
        find_news_stories(make_df(spark, edits, schemas.EDIT))
    ):
        titles_by_story.setdefault(row[:5], set()).add(row[6])
    return titles_by_story


def test_concurrent_stories_are_distinguished_by_editors(spark):
    quake_edits = make_story_edits(["Big_quake", "Tsunami", "Rescue"], NOON, DOMAINS[1])
    cup_final_edits = make_story_edits(["Cup_final", "Striker"], NOON + 60, DOMAINS[2])
    title_variant_edits = [
        edit(NOON + 900, "big quake", DOMAINS[0], bot=None, user="Late reader")
    ]
    assert summarize_stories(
        spark,
        make_background_edits() + quake_edits + cup_final_edits + title_variant_edits,
    ) == {
        ("Big quake", at(NOON), DOMAINS[1], 4, 55): {
            "Big_quake",
            "big quake",
            "Tsunami",
            "Rescue",
        },
        ("Cup final", at(NOON + 60), DOMAINS[2], 4, 36): {"Cup_final", "Striker"},
    }


def test_background_edits_to_story_titles_do_not_shift_or_split_story(spark):
    titles = ["Big_quake", "Tsunami", "Rescue"]
    isolated_edits = [edit(NOON - 1200, "Big_quake", DOMAINS[0], user="Early bird")]
    steady_edits = [
        edit(900 * n + 600, "Tsunami", DOMAINS[3], user=f"Regular {n}")
        for n in range(96)
    ]
    edits = (
        make_background_edits()
        + make_story_edits(titles, NOON + 120, DOMAINS[1])
        + isolated_edits
        + steady_edits
    )
    [(key, detected_titles)] = summarize_stories(spark, edits).items()
    assert (key[1:3], detected_titles) == ((at(NOON + 120), DOMAINS[1]), set(titles))


def test_story_includes_slow_ramp_up_of_previously_inactive_title(spark):
    ramp_up_edits = [
        edit(NOON - 300 * n, "Storm", DOMAINS[0], user=str(n)) for n in range(1, 6)
    ]
    [key] = summarize_stories(
        spark,
        make_background_edits()
        + ramp_up_edits
        + make_story_edits(["Storm"], NOON, DOMAINS[0]),
    )
    assert key[1] == at(NOON - 1500)


def test_late_edits_predating_capture_do_not_create_stories(spark, sized_dirs):
    start_times = {
        row[1]
        for row in collect_sorted_rows(detect_news_stories(spark, sized_dirs[-1]))
    }
    assert len(start_times) > 10 and min(start_times) > at(0)


def test_topic_with_two_spikes_produces_two_stories(spark):
    edits = make_story_edits(["Storm"], NOON - 20_000, DOMAINS[0])
    edits += make_story_edits(["Storm"], NOON + 20_000, DOMAINS[3])
    assert [
        key[1:3] for key in summarize_stories(spark, make_background_edits() + edits)
    ] == [
        (at(NOON - 20_000), DOMAINS[0]),
        (at(NOON + 20_000), DOMAINS[3]),
    ]


def test_ignores_bot_edits_single_domain_spikes_and_duplicates(spark):
    bot_edits = make_story_edits(["Template"], NOON, DOMAINS[0], bot=True)
    single_domain_edits = [
        edit(NOON + n, "Village_fete", user=str(n)) for n in range(200)
    ]
    duplicate_edits = [edit(NOON, "Echo", domain) for domain in DOMAINS] * 50
    assert not summarize_stories(
        spark,
        make_background_edits() + bot_edits + single_domain_edits + duplicate_edits,
    )


def test_story_metrics_match_page_level_aggregates(spark, data_dir):
    pages = detect_news_stories(spark, data_dir).toArrow()
    story_columns = [
        "story_title",
        "origin_domain",
        "story_start",
        "story_domains",
        "story_edits",
    ]
    aggregations = [
        ("first_edit_at", "min"),
        ("server_name", "count_distinct"),
        ("edits", "sum"),
    ]
    stories = pages.group_by(story_columns).aggregate(aggregations)
    assert_same_rows(stories.select([2, 3, 4]), stories.select([5, 6, 7]))
    assert all(
        domain_count >= 3 for domain_count in stories["story_domains"].to_pylist()
    )
