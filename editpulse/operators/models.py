"""Lightweight models that are trained on historical rows and applied to later ones.

Features are computed in Spark and only the model coefficients are collected to the driver.
Predictions are plain column expressions.
"""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    log,
    log1p,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from editpulse.functions.edits import (
    edit_count_aggregates,
    has_text,
    sum_or_zero,
    sum_columns,
)
from editpulse.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    hour_of_day,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from editpulse.operators import page_trends
from editpulse.operators.sequences import window_by_keys
from editpulse.sources.workspace import Workspace

HOURS_PER_DAY = DAY // HOUR

# Approximate distinct counts are sufficient for features, and keep per-editor state small.
_FEATURE_COUNT_ERROR = 0.15

# The optimizer requires an iteration limit, but converges long before reaching this one.
_NO_ITERATION_LIMIT = 2**31 - 1

# Smaller differences in shares and squared distances are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its prediction as a column over the same features.

    Examples with a null label are skipped. If either class is missing, the prediction falls back
    to the Laplace-smoothed positive rate.
    """
    inputs = [feature.cast("double") for feature in features]
    labeled_df = examples.filter(label.isNotNull())
    num_examples, num_positives = labeled_df.agg(count("*"), count_if(label)).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))

    feature_vector = array_to_vector(array(*inputs)).alias("features")
    training_df = labeled_df.select(feature_vector, label.cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=_NO_ITERATION_LIMIT).fit(
        training_df
    )
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = np.around([model.intercept, *model.coefficients], 6).tolist()
    log_odds = sum(
        (value * weight for value, weight in zip(inputs, weights)), lit(intercept)
    )
    return 1 / (1 + exp(-log_odds))


def bot_scores(edits: DataFrame, training_end: datetime) -> DataFrame:
    """Estimate the bot probability of each editor active at or after `training_end`.

    The model is trained on username and activity features of previously labeled editors. Its
    prediction acts as a prior worth one labeled edit, so it determines the score for new editors
    and is outweighed by a long label history. Bot flags from `training_end` on are never used.
    """

    def approx_distinct(*columns: Column | str) -> Column:
        return approx_count_distinct(xxhash64(*columns), _FEATURE_COUNT_ERROR)

    is_scoring_period = col("event_time") >= training_end
    editor_stats = (
        edits.filter(has_text("user_name") & col("event_time").isNotNull())
        .withColumn("bot", when(~is_scoring_period, col("bot")))
        .groupBy("user_name", is_scoring_period.alias("is_later"))
        .agg(
            *edit_count_aggregates("edits"),
            approx_distinct("server_name").alias("domains"),
            approx_distinct("server_name", "title").alias("pages"),
            approx_distinct(time_bucket_index("event_time", MINUTE)).alias("minutes"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias("seconds"),
        )
    )
    editor_stats = Workspace(edits.sparkSession, "editor-habits").save(editor_stats)
    training_df = editor_stats.filter(~col("is_later"))
    scoring_df = editor_stats.filter("is_later")

    user_name = col("user_name")
    edit_count = col("edits")
    bot_edits = col("bot_edits")
    human_edits = col("human_edits")
    features = [
        F.lower(user_name).contains("bot"),
        user_name.rlike(r"(?i)bot\W*$"),
        user_name.rlike(r"\d$"),
        user_name.startswith("~"),
        log(edit_count),
        log1p("domains"),
        col("pages") / edit_count,
        col("minutes") / edit_count,
        log1p(col("seconds") / edit_count),
    ]
    prior = fit_logistic_regression(
        training_df, features, when(bot_edits != human_edits, bot_edits > human_edits)
    )
    score = (zeroifnull(bot_edits) + col("verdict")) / (
        zeroifnull(bot_edits + human_edits) + 1
    )
    return (
        scoring_df.select("user_name", "edits", prior.alias("verdict"))
        .join(
            training_df.select("user_name", "bot_edits", "human_edits"),
            "user_name",
            "left",
        )
        .select("user_name", "edits", score.alias("bot_score"))
    )


def stays_hot(minute_counts: DataFrame, training_end: datetime) -> DataFrame:
    """Predict the probability that a hot page stays hot in the next minute, from `training_end` on.

    Features use no future data. The last minute before `training_end` is excluded from training,
    because its label would leak from the scoring period.
    """
    page_keys = page_trends.PAGE_KEYS
    page_window = window_by_keys(*page_keys).orderBy("minute")
    minute = col("minute")
    edit_count = greatest("edits", lit(0)).cast("double")
    rolling_features = {
        f"hot_in_{lookback}": count("*").over(page_window.rangeBetween(-lookback, -1))
        for lookback in (1, 3, 10, 60)
    }
    rolling_features["recent_edits"] = zeroifnull(
        F.sum(edit_count).over(page_window.rangeBetween(-10, -1))
    )
    label = lead(minute).over(page_window).eqNullSafe(minute + 1)
    examples = page_trends.edits_per_minute(
        minute_counts.dropna(subset=list(page_keys))
    ).withColumns(
        {
            **rolling_features,
            "stayed_hot": label,
            "window_start": time_bucket_start(minute, MINUTE),
        }
    )
    examples = Workspace(minute_counts.sparkSession, "hot-minutes").save(examples)

    start = col("window_start")
    features = [log1p(edit_count), *map(log1p, rolling_features)]
    training_df = examples.filter(start <= training_end - 2 * MINUTE)
    probability = fit_logistic_regression(
        training_df, features, col("stayed_hot")
    ).alias("probability")
    return examples.filter(start >= training_end).select(
        *page_keys, start, "edits", probability
    )


def forecast_day(minute_counts: DataFrame, day_start: datetime) -> DataFrame:
    """Forecast each domain's hourly edits for the 24 hours from `day_start`, using all earlier rows.

    The forecast is the median of the same hour and its two adjacent hours over all earlier days.
    The median is robust to news spikes and minimizes absolute error. Hours with no rows for any
    domain are excluded, as they are outages or predate the data.
    """
    first_hour = (day_start - EPOCH) // HOUR
    hourly_counts = (
        minute_counts.filter(
            (col("window_start") < day_start) & col("server_name").isNotNull()
        )
        .groupBy("server_name", time_bucket_index("window_start", HOUR).alias("hour"))
        .agg(sum_or_zero("total_edits").alias("edits"))
    )
    hourly_counts = Workspace(minute_counts.sparkSession, "hourly-edits").save(
        hourly_counts
    )
    observed_hours = hourly_counts.agg(collect_set("hour")).scalar()
    domain_history = hourly_counts.groupBy("server_name").agg(
        map_from_entries(collect_list(struct("hour", "edits"))).alias("edits_by_hour")
    )

    def get_edit_count(past_hour: Column) -> Column:
        return zeroifnull(try_element_at("edits_by_hour", past_hour))

    target_hour = col("target")
    sample_hours = F.filter(
        "observed", lambda hour: pmod(target_hour - hour + 1, lit(HOURS_PER_DAY)) <= 2
    )
    target_hours = sequence(
        lit(first_hour), lit(first_hour + HOURS_PER_DAY - 1).cast("long")
    )
    return (
        domain_history.withColumn("observed", observed_hours)
        .withColumn("target", explode(target_hours))
        .withColumn("samples", sort_array(transform(sample_hours, get_edit_count)))
        .select(
            "server_name",
            time_bucket_start(target_hour, HOUR).alias("window_hour"),
            get_edit_count(target_hour - HOURS_PER_DAY).alias("previous_day_edits"),
            greatest(_median_of_sorted(col("samples")), lit(0.0)).alias(
                "forecast_edits"
            ),
        )
    )


def _median_of_sorted(values: Column) -> Column:
    lower = shiftright(size(values) - 1, 1)
    upper = shiftright(size(values), 1)
    return get(values, lower) / 2 + get(values, upper) / 2


def rhythm_clusters(
    minute_counts: DataFrame, num_clusters: int = 4, min_edits: int = 100
) -> DataFrame:
    """Cluster domains with k-means on the share of their human edits in each hour of the day.

    Clusters are initialized by bucketing each domain's peak hour, then refined until the centroids
    converge. An empty cluster is reseeded with the profile farthest from its nearest centroid.
    Within-cluster variance never increases, so the algorithm terminates with a deterministic
    result that is no worse than the initial assignment.
    """
    profiles = Workspace(minute_counts.sparkSession, "rhythms").save(
        _build_daily_profiles(minute_counts, min_edits)
    )
    cluster = floor(col("peak_hour") * num_clusters / HOURS_PER_DAY)
    centroids = np.empty((0, 1))
    while True:
        shares = profiles.withColumn("cluster", cluster).select(
            "cluster", posexplode("profile")
        )
        means = sorted(shares.groupBy("cluster", "pos").avg("col").collect())
        updated = np.reshape([mean for *_, mean in means], (-1, HOURS_PER_DAY))
        if 0 < len(updated) < num_clusters:
            updated = np.vstack([updated, *_find_farthest_profile(profiles, updated)])
        if len(updated) == len(centroids) and np.allclose(
            updated, centroids, rtol=0, atol=_ROUNDING_TOLERANCE
        ):
            return profiles.withColumn("cluster_no", cluster.cast("int")).drop(
                "profile"
            )
        distances = _squared_distances(col("profile"), updated)
        cluster = array_position(distances, array_min(distances)) - 1
        centroids = updated


def _find_farthest_profile(
    profiles: DataFrame, centroids: np.ndarray
) -> list[list[float]]:
    """Return the profile farthest from its nearest centroid, or an empty list if all match one."""
    distance = array_min(_squared_distances(col("profile"), centroids))
    farthest = profiles.filter(distance > _ROUNDING_TOLERANCE).orderBy(
        distance.desc(), "server_name"
    )
    return [row.profile for row in farthest.take(1)]


def _build_daily_profiles(minute_counts: DataFrame, min_edits: int) -> DataFrame:
    """Return each domain's human edit count, peak hour, and share of edits by hour of day."""
    human_edits = col("human_edits")
    edits_by_hour = map_from_entries(collect_list(struct("hour", human_edits)))
    all_hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    profile = transform(
        all_hours, lambda hour: zeroifnull(col("by_hour")[hour]) / human_edits
    )
    peak_hour = array_position("profile", array_max("profile")) - 1
    return (
        minute_counts.dropna(subset=["server_name", "window_start"])
        .filter(human_edits > 0)
        .groupBy("server_name", hour_of_day("window_start").alias("hour"))
        .agg(*sum_columns("human_edits"))
        .groupBy("server_name")
        .agg(edits_by_hour.alias("by_hour"), *sum_columns("human_edits"))
        .filter(human_edits >= min_edits)
        .withColumn("profile", profile)
        .withColumn("peak_hour", peak_hour.cast("int"))
        .drop("by_hour")
    )


def _squared_distances(point: Column, centroids: np.ndarray) -> Column:
    """Return the squared Euclidean distance from `point` to each of the `centroids`."""

    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with(point, centroid, lambda a, b: a - b)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(array(*map(lit, centroids)), squared_distance)
