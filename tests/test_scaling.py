"""Query plans scale to large inputs, and skew handling does not change results."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import lag, struct

from editpulse import schemas
from editpulse.operators import editors, ingest, minutes, reports, sequences
from editpulse.operators.sequences import with_lags
from editpulse.plans.catalog import all_queries
from editpulse.plans.sql import equivalent_sql
from editpulse.session import configured
from editpulse.sources.capture import read_table
from editpulse.sources.tables import SummaryTables
from tests.captures import AVO, at, domain_minute_row, edit, make_df
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)

JOINING_QUERIES = [
    "audit_domain_history",
    "domain_editor_overlap",
    "domain_rank_history",
    "top_editors",
    "watermark_loss",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that runs a query and lists the keys of each shuffle in its final plan."""

    def get_shuffle_keys(df):
        df.collect()
        df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        shuffles = re.findall(r"- Exchange hashpartitioning\((.*)\)", final_plan)
        return [set(re.findall(r"(\w+)#", keys)) for keys in shuffles]

    return get_shuffle_keys


def test_report_prunes_earlier_hour_partitions(spark, tmp_path):
    table = SummaryTables.under(spark, str(tmp_path)).domain
    table.replace(
        make_df(
            spark,
            [domain_minute_row(-60), domain_minute_row(600)],
            schemas.DOMAIN_MINUTE,
        )
    )
    (pruned_file,) = tmp_path.glob("*/*/*2024-03-04*/*.parquet")
    pruned_file.write_bytes(b"damaged on purpose for this test")
    assert collect_sorted_rows(reports.editor_totals(table.read(), at(4000))) == [
        (0, 1)
    ]


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(all_queries()["domain_leaderboard"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(window_start", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(server_name", plan)
    assert "window_end" not in plan


@pytest.mark.parametrize(
    "name", ["top_domains_by_editor", "page_podium", "domain_leaderboard"]
)
def test_global_top_n_avoids_full_sort(spark, sample_dir, plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["top_pages_per_domain", "rising_pages", "podium_history", "top_editors"]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(all_queries()[name](spark, sample_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.mark.parametrize("name", JOINING_QUERIES)
def test_queries_use_equi_joins_without_requiring_broadcast(
    spark, awkward_dir, plan_of, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = all_queries()[name](spark, awkward_dir)
        assert not re.search("Broadcast|Cartesian|Python", plan_of(result))
        assert_same_rows(result, run_sql(awkward_dir, equivalent_sql()[name]))


def test_ingest_parses_json_once_without_shuffling(spark, awkward_dir, plan_of):
    plan = plan_of(
        ingest.messages_from_feed(read_table(spark, awkward_dir, "feed_lines"))
    )
    assert "Exchange" not in plan
    assert plan.count("StructField(namespace") == 1


@pytest.mark.parametrize("step", [minutes.distinct_edits, minutes.page_minutes])
def test_edits_are_shuffled_without_window_struct(spark, awkward_dir, capsys, step):
    step(read_table(spark, awkward_dir, "article_edits")).explain()
    _, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "struct(start" not in before_shuffle


@pytest.mark.parametrize("name", ["editor_sessions", "edit_wars", "decode_messages"])
def test_plan_is_lazy_with_same_shuffle_count_for_all_input_sizes(
    spark, sized_dirs, plan_of, name
):
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [
            plan_of(all_queries()[name](spark, capture_dir))
            for capture_dir in sized_dirs
        ]
    assert len({plan.count("Exchange (") for plan in plans}) == 1
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= set(
        jobs_before
    )


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_with_lags_matches_window_lag(spark, data_dir, depth):
    edits = editors.filter_attributed_edits(
        read_table(spark, data_dir, "article_edits")
    )
    order_cols = ["event_time", "edit_id", "user_name"]
    page_window = Window.partitionBy(*editors.PAGE_KEYS).orderBy(*order_cols)
    expected_lags = [
        lag("edit_id", offset).over(page_window) for offset in range(1, depth + 1)
    ]
    actual = with_lags(edits, editors.PAGE_KEYS, order_cols, ["edit_id"], depth)
    lag_cols = [f"previous_{offset}.edit_id" for offset in range(1, depth + 1)]
    assert_same_rows(
        actual.select(*edits.columns, *lag_cols),
        edits.distinct().select("*", *expected_lags),
    )


def make_alternating_edits(title, num_edits):
    return [edit(60 * i, title, user="AB"[i % 2], edit_id=i) for i in range(num_edits)]


def test_edit_wars_shuffles_once_and_splits_only_skewed_keys(spark, shuffles_of):
    rows = [row for page in range(1000) for row in make_alternating_edits(str(page), 5)]
    assert shuffles_of(editors.edit_wars(make_df(spark, rows, schemas.EDIT))) == [
        set(editors.PAGE_KEYS)
    ]

    edit_wars_df = editors.edit_wars(
        make_df(spark, rows + make_alternating_edits("Busy", 1250), schemas.EDIT)
    )
    assert {*editors.PAGE_KEYS, "slice"} in shuffles_of(edit_wars_df)
    expected = [("Busy", 1248), *((str(page), 3) for page in range(1000))]
    assert_same_rows(edit_wars_df.select("title", "comebacks"), expected)


@pytest.mark.parametrize(
    "busy_share", [0, 2, 1000], ids=["all busy", "one busy", "none busy"]
)
def test_with_lags_handles_nulls_duplicate_rows_and_duplicate_ids(
    spark, monkeypatch, busy_share
):
    monkeypatch.setattr(sequences, "_BUSY_SHARE", busy_share)
    rows = [
        edit(seconds, title, domain, user=user, edit_id=edit_id)
        for title, domain, num_copies in [
            (None, None, 9),
            (None, AVO, 2),
            ("", AVO, 1),
            ("A", None, 2),
        ]
        for seconds in (-1, 0, 1, 599, 600, 9000)
        for user, edit_id in [("Ana", 1), ("Bo", 1), (None, 1), ("Ana", None)]
        * num_copies
    ]
    order_cols = ["event_time", "edit_id", "user_name"]
    edits = make_df(spark, rows, schemas.EDIT).select(*editors.PAGE_KEYS, *order_cols)
    page_window = Window.partitionBy(*editors.PAGE_KEYS).orderBy(*order_cols)
    expected_lags = [
        lag(struct(*order_cols), offset).over(page_window) for offset in (1, 2)
    ]
    actual = with_lags(edits, editors.PAGE_KEYS, order_cols, carry=order_cols, depth=2)
    assert Counter(actual.collect()) == Counter(
        edits.distinct().select("*", *expected_lags).collect()
    )


def test_time_bucketed_sessionization_matches_sql(spark, data_dir):
    sessions_df = editors.sessions(read_table(spark, data_dir, "article_edits"))
    assert_same_table(
        sessions_df.toArrow(), run_sql(data_dir, equivalent_sql()["editor_sessions"])
    )


def test_domain_overlap_avoids_pair_explosion_for_editor_on_all_domains(spark):
    # Pairing all 100,000 domains would produce five billion rows.
    domains = [f"{i:06d}" for i in range(100_000)]
    rows = [edit(0, domain=domain, user="Everywhere") for domain in domains]
    rows += [edit(0, domain=domain, user="Traveller") for domain in domains[:450]]
    overlap = editors.domain_overlap(make_df(spark, rows, schemas.EDIT))
    assert collect_sorted_rows(overlap) == [
        (*pair, 2, 2, 2, 1.0) for pair in combinations(domains[:450], 2)
    ]


def test_queries_leave_session_config_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    for name in ("create_summary_tables", "run_stream_processor"):
        all_queries()[name](spark, awkward_dir).count()
    assert spark.conf.getAll == original_conf
