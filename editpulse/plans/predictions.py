"""Machine learning queries: bot detection, forecasting, clustering and hot page prediction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import models
from editpulse.plans.defaults import EDITS_TRAINING_END, HISTORY_TRAINING_END
from editpulse.sources.capture import read_table


def learn_bot_editors(
    spark: SparkSession, data_dir: str, training_end: datetime = EDITS_TRAINING_END
) -> DataFrame:
    """Compute a bot score for each recent editor, to classify those without a bot flag."""
    return models.bot_scores(read_table(spark, data_dir, "article_edits"), training_end)


def forecast_domain_edits(
    spark: SparkSession, data_dir: str, day_start: datetime = HISTORY_TRAINING_END
) -> DataFrame:
    """Forecast one day of hourly edit counts per domain, for comparison with the actual trend."""
    return models.forecast_day(read_table(spark, data_dir, "domain_history"), day_start)


def cluster_domain_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group language editions into four clusters by their hourly human activity profiles."""
    return models.rhythm_clusters(read_table(spark, data_dir, "domain_history"))


def predict_page_stays_hot(
    spark: SparkSession, data_dir: str, training_end: datetime = HISTORY_TRAINING_END
) -> DataFrame:
    """Predict the probability that a hot page is still hot in the next minute."""
    return models.stays_hot(read_table(spark, data_dir, "page_history"), training_end)
