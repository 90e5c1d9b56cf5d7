"""Ingest job that publishes article edits from the raw feed to the topic."""

from pyspark.sql import DataFrame

from editpulse.functions.edits import SITE_FAMILY
from editpulse.operators.ingest import messages_from_feed
from editpulse.sources.topics import Topic
from editpulse.streaming.runtime import StreamRun


def run_ingest(
    lines: DataFrame, topic: Topic, run: StreamRun, site_family: str = SITE_FAMILY
) -> None:
    """Publish the article edits in a stream of feed lines, resuming from the run's checkpoint."""
    messages = messages_from_feed(lines, site_family)
    run.wait(
        run.start(messages, lambda batch_df, batch: topic.publish(batch_df, batch.key))
    )
