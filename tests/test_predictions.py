"""Models outperform their baselines on held-out data, without target leakage."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from editpulse import schemas
from editpulse.operators import models
from editpulse.plans import predictions
from editpulse.plans.defaults import EDITS_TRAINING_END, HISTORY_TRAINING_END
from editpulse.sources.capture import read_table
from tests.captures import at, domain_minute_row, edit, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

LATER_EDITORS_SQL = """
    SELECT user_name, count(*), sign(count(*) FILTER (bot) - count(*) FILTER (NOT bot))
    FROM article_edits WHERE user_name <> '' AND event_time >= '2024-03-06' GROUP BY ALL"""

HOT_MINUTES_SQL = """
    SELECT *, (lead(minute) OVER page = minute + INTERVAL 1 MINUTE) IS TRUE
    FROM (
        SELECT server_name, page_title, date_trunc('minute', window_start) AS minute,
            coalesce(sum(edit_count), 0)::BIGINT
        FROM page_history
        WHERE server_name IS NOT NULL AND page_title IS NOT NULL AND window_start IS NOT NULL
        GROUP BY ALL
    )
    WINDOW page AS (PARTITION BY server_name, page_title ORDER BY minute)"""

HOURLY_EDITS_SQL = """
    SELECT server_name, date_trunc('hour', window_start), coalesce(sum(total_edits), 0)::BIGINT
    FROM domain_history WHERE server_name IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL"""

HUMAN_HOURS_SQL = """
    SELECT server_name, hour(window_start), sum(human_edits)::BIGINT FROM domain_history
    WHERE server_name IS NOT NULL AND window_start IS NOT NULL AND human_edits > 0 GROUP BY ALL"""


def bot_ranking_quality(spark, folder):
    """Return the ROC AUC of the bot scores for editors with five or more edits."""
    scored = collect_sorted_rows(predictions.learn_bot_editors(spark, folder))
    ground_truth = collect_sorted_rows(run_sql(folder, LATER_EDITORS_SQL))
    assert [row[:2] for row in scored] == [row[:2] for row in ground_truth]
    assert all(0 <= score <= 1 for *_, score in scored)
    scores_and_labels = [
        (row[2], label_row[2])
        for row, label_row in zip(scored, ground_truth)
        if row[1] >= 5
    ]
    bot_scores, human_scores = (
        np.array([score for score, label in scores_and_labels if label == x])
        for x in (1, -1)
    )
    return np.sum(np.sign(bot_scores[:, None] - human_scores) + 1) / max(
        2 * bot_scores.size * human_scores.size, 1
    )


def stays_hot_errors(spark, folder):
    """Return the total squared error of the model and of the training base-rate baseline."""
    predicted = collect_sorted_rows(predictions.predict_page_stays_hot(spark, folder))
    examples = collect_sorted_rows(run_sql(folder, HOT_MINUTES_SQL))
    holdout = [example for example in examples if example[2] >= HISTORY_TRAINING_END]
    train_labels = [
        example[4] for example in examples if example[2] < HISTORY_TRAINING_END
    ]
    assert [row[:4] for row in predicted] == [example[:4] for example in holdout]
    assert all(0 <= row[4] <= 1 for row in predicted)
    base_rate = sum(train_labels) / max(len(train_labels), 1)
    error = sum((row[4] - example[4]) ** 2 for row, example in zip(predicted, holdout))
    return error, sum((base_rate - example[4]) ** 2 for example in holdout)


def forecast_errors(spark, folder):
    """Return the total absolute error of the forecast and of the previous-day baseline."""
    forecast = collect_sorted_rows(predictions.forecast_domain_edits(spark, folder))
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(folder, HOURLY_EDITS_SQL))
    }
    domains = sorted({domain for domain, hour in actual if hour < HISTORY_TRAINING_END})
    hours = [HISTORY_TRAINING_END + timedelta(hours=hour) for hour in range(24)]
    assert [row[:3] for row in forecast] == [
        (domain, hour, actual.get((domain, hour - timedelta(days=1)), 0))
        for domain in domains
        for hour in hours
    ]
    assert all(0 <= row[3] < float("inf") for row in forecast)
    return [
        sum(abs(row[col_idx] - actual.get(row[:2], 0)) for row in forecast)
        for col_idx in (3, 2)
    ]


def rhythm_costs(spark, folder):
    """Return the within-cluster sum of squares of the model and of six-hour peak-time buckets."""
    hourly_edits = {}
    for domain, hour, edits in collect_sorted_rows(run_sql(folder, HUMAN_HOURS_SQL)):
        hourly_edits.setdefault(domain, np.zeros(24))[hour] = edits
    assignments = collect_sorted_rows(predictions.cluster_domain_rhythms(spark, folder))
    assert [row[:3] for row in assignments] == [
        (domain, edits.sum(), edits.argmax())
        for domain, edits in hourly_edits.items()
        if edits.sum() >= 100
    ]
    assert {row[3] for row in assignments} <= {0, 1, 2, 3}
    profiles = np.array(
        [hourly_edits[domain] / edits for domain, edits, *_ in assignments]
    )

    def compute_cost(labels):
        clusters = (profiles[np.array(labels) == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    return compute_cost([row[3] for row in assignments]), compute_cost(
        [row[2] // 6 for row in assignments]
    )


def test_bots_score_above_humans(side_by_side, sized_dirs):
    assert min(side_by_side(bot_ranking_quality, sized_dirs)) >= 0.9


def test_stays_hot_model_beats_base_rate_baseline(side_by_side, sized_dirs):
    for error, baseline in side_by_side(stays_hot_errors, sized_dirs):
        assert error <= 0.95 * baseline


def test_forecast_beats_previous_day_baseline(side_by_side, sized_dirs):
    for error, baseline in side_by_side(forecast_errors, sized_dirs):
        assert error < baseline


def test_clustering_cost_does_not_exceed_peak_time_baseline(side_by_side, sized_dirs):
    for cost, baseline in side_by_side(rhythm_costs, sized_dirs):
        assert cost <= baseline + 1e-12


@pytest.mark.parametrize(
    "measure", [bot_ranking_quality, stays_hot_errors, forecast_errors, rhythm_costs]
)
def test_edge_case_and_empty_tables_produce_valid_rows(
    side_by_side, awkward_dir, empty_dir, measure
):
    side_by_side(measure, [awkward_dir, empty_dir])


def test_holdout_labels_do_not_leak_into_bot_scores(spark, sample_dir):
    edits = read_table(spark, sample_dir, "article_edits")
    flipped = edits.withColumn(
        "bot", col("bot") != (col("event_time") >= EDITS_TRAINING_END)
    )
    assert_same_rows(
        *(models.bot_scores(df, EDITS_TRAINING_END) for df in (edits, flipped))
    )


def test_future_data_does_not_leak_into_stays_hot_predictions(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "page_history")
    is_before_noon = col("window_start") < HISTORY_TRAINING_END + timedelta(hours=12)
    assert_same_rows(
        models.stays_hot(history_df.filter(is_before_noon), HISTORY_TRAINING_END),
        models.stays_hot(history_df, HISTORY_TRAINING_END).filter(is_before_noon),
    )


def test_holdout_data_does_not_leak_into_forecast(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "domain_history")
    train_df = history_df.filter(col("window_start") < HISTORY_TRAINING_END)
    assert_same_rows(
        *(
            models.forecast_day(df, HISTORY_TRAINING_END)
            for df in (history_df, train_df)
        )
    )


def test_forecast_is_robust_to_single_spike(spark):
    constant_rows = [domain_minute_row(-3600 * hour, total=10) for hour in range(1, 73)]
    history_df = make_df(
        spark,
        [*constant_rows, domain_minute_row(-7200, total=5000)],
        schemas.DOMAIN_MINUTE,
    )
    assert {
        row[3] for row in collect_sorted_rows(models.forecast_day(history_df, at(0)))
    } == {10.0}


def test_forecast_trains_on_full_history(spark):
    rows = [
        domain_minute_row(-3600 * n, total=1 if n <= 7 * 24 else 10)
        for n in range(1, 30 * 24)
    ]
    forecast = models.forecast_day(make_df(spark, rows, schemas.DOMAIN_MINUTE), at(0))
    assert {row[3] for row in collect_sorted_rows(forecast)} == {10.0}


def test_four_distinct_overnight_peaks_produce_four_clusters(spark):
    peaks = [
        domain_minute_row(3600 * hour, str(hour), humans=100) for hour in (0, 1, 3, 5)
    ]
    clusters = models.rhythm_clusters(make_df(spark, peaks, schemas.DOMAIN_MINUTE))
    assert sorted(row[3] for row in collect_sorted_rows(clusters)) == [0, 1, 2, 3]


def test_bot_scores_handle_single_class_training_data(spark):
    edits = make_df(
        spark, [edit(-5), edit(5), edit(5, user="New", bot=None)], schemas.EDIT
    )
    (_, _, known_user_score), (_, _, new_user_score) = collect_sorted_rows(
        models.bot_scores(edits, at(0))
    )
    assert 0 < known_user_score < new_user_score < 0.5
