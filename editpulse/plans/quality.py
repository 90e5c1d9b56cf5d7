"""Data quality reports on dropped, missing and invalid records at each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import quality
from editpulse.sources.capture import read_table
from editpulse.sources.segments import save_snapshot
from editpulse.sources.workspace import resolve_output_dir


def feed_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accepted and rejected feed lines by hour and reason, and quarantine malformed ones."""
    counts, malformed_lines = quality.audit_feed_lines(
        read_table(spark, data_dir, "feed_lines")
    )
    save_snapshot(
        malformed_lines, resolve_output_dir(spark, output_dir, "line-quarantine")
    )
    return counts


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's fields and types to detect drift that a fixed schema would hide."""
    return quality.profile_feed_fields(read_table(spark, data_dir, "feed_lines"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages: gaps longer than one minute during which events were lost."""
    return quality.detect_outages(read_table(spark, data_dir, "feed_lines"))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume, unparseable records, missing timestamps, wrong keys and key skew."""
    return quality.topic_health(read_table(spark, data_dir, "topic_messages"))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many edits each candidate watermark delay would drop."""
    return quality.watermark_loss(read_table(spark, data_dir, "article_edits"))


def minute_closing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from each window's end to its finalization, which limits table freshness."""
    return quality.compute_window_close_lag(
        read_table(spark, data_dir, "article_edits")
    )


def processor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate state size and output rows per micro-batch for both streaming aggregations."""
    return quality.processor_footprint(read_table(spark, data_dir, "article_edits"))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting from redelivered edits, to decide if deduplication is worthwhile."""
    return quality.redelivery_impact(read_table(spark, data_dir, "article_edits"))


def hot_threshold_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much page reports undercount because single-edit windows are not stored."""
    return quality.compute_threshold_undercount(
        read_table(spark, data_dir, "article_edits")
    )


def audit_domain_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations in the domain table by hour and type, and quarantine the invalid rows."""
    minutes = read_table(spark, data_dir, "domain_history")
    quarantine_dir = resolve_output_dir(spark, output_dir, "minute-quarantine")
    invalid_minutes = save_snapshot(
        quality.find_invalid_domain_minutes(minutes), quarantine_dir
    )
    return quality.count_violations_per_hour(minutes, invalid_minutes)


def reconcile_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where the two independently written summary tables are inconsistent."""
    domain_minutes = read_table(spark, data_dir, "domain_history")
    return quality.find_inconsistent_minutes(
        domain_minutes, read_table(spark, data_dir, "page_history")
    )
