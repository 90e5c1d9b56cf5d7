"""Stream processor: two per-minute aggregations of one topic, each with its own summary table."""

import logging
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators.ingest import decode_edits
from editpulse.operators.minutes import (
    BY_MINUTE,
    Windowing,
    distinct_edits,
    domain_minutes,
    page_minutes,
)
from editpulse.session import cached
from editpulse.streaming.runtime import BatchContext, StreamRun, start_all_or_none

log = logging.getLogger(__name__)

# Key columns of a finalized minute window. Each table uses the subset present in its schema.
_KEY_COLUMNS = ("window_start", "server_name", "page_title")


class MinuteSink(Protocol):
    """A sink for finalized minute windows: a `TimePartitionedTable` or a `WarehouseTable`."""

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""

    def read_alongside(self, rows: DataFrame) -> DataFrame:
        """Return all stream-written rows for the same minutes as `rows`, and possibly others."""

    def outside_rebuilt(self, rows: DataFrame) -> DataFrame:
        """Return the subset of `rows` not already covered by a rebuild."""


def append_once(table: MinuteSink, minutes: DataFrame, batch: BatchContext) -> None:
    """Idempotently append a batch of finalized minute windows, skipping empty batches.

    A window is finalized only once, so a key already written by a stream can only come from an
    earlier attempt at the same batch, even if a merge has since updated its counts. Skipping those
    keys also completes a partially written attempt. Rebuilt hours are already complete, so their
    rows are skipped.
    """
    with cached(minutes):
        # Unlike `isEmpty`, `count` evaluates every partition, and each must commit its state.
        row_count = minutes.count()
        if not row_count:
            return
        log.info("batch %s closed %d rows", batch.key, row_count)
        new_rows = table.outside_rebuilt(minutes)
        if batch.may_be_retry:
            key = struct(
                *(name for name in _KEY_COLUMNS if name in minutes.columns)
            ).alias("key")
            existing_keys = table.read_alongside(minutes).select(key)
            new_rows = (
                new_rows.select("*", key)
                .join(existing_keys, "key", "left_anti")
                .drop("key")
            )
        if new_rows is minutes or not new_rows.isEmpty():
            table.append(new_rows)


def start_appending(
    minutes: DataFrame, table: MinuteSink, run: StreamRun
) -> StreamingQuery:
    """Start a query that appends each minute window to `table` once the watermark passes it."""
    return run.start(minutes, partial(append_once, table))


def start_domain_counts(
    messages: DataFrame,
    table: MinuteSink,
    run: StreamRun,
    windowing: Windowing = BY_MINUTE,
) -> StreamingQuery:
    """Start a query that writes a topic's edit counts per minute and domain to `table`."""
    edits = decode_edits(messages, ("server_name", "bot", "epoch_seconds"))
    return start_appending(
        domain_minutes(edits, windowing), table, run.branch("domain")
    )


def start_page_counts(
    messages: DataFrame,
    table: MinuteSink,
    run: StreamRun,
    windowing: Windowing = BY_MINUTE,
) -> StreamingQuery:
    """Start a query that writes counts to `table` for pages with multiple edits in a minute."""
    edits = decode_edits(messages, ("server_name", "title", "epoch_seconds"))
    return start_appending(page_minutes(edits, windowing), table, run.branch("page"))


def start_distinct_page_counts(
    edits: DataFrame,
    table: MinuteSink,
    run: StreamRun,
    windowing: Windowing = BY_MINUTE,
) -> StreamingQuery:
    """Start per-minute hot page counts over decoded edits, deduplicating redelivered edits.

    All edits in a window are evicted from state in the same batch, so aggregating them needs no
    additional state.
    """

    def count_and_append(finalized_edits: DataFrame, batch: BatchContext) -> None:
        append_once(table, page_minutes(finalized_edits, windowing), batch)

    return run.start(distinct_edits(edits, windowing), count_and_append)


def start_processor(
    messages: DataFrame,
    domain_table: MinuteSink,
    page_table: MinuteSink,
    run: StreamRun,
    windowing: Windowing = BY_MINUTE,
) -> list[StreamingQuery]:
    """Start both aggregations or neither. They are separate queries and recover independently."""
    return start_all_or_none(
        lambda: start_domain_counts(messages, domain_table, run, windowing),
        lambda: start_page_counts(messages, page_table, run, windowing),
    )


def run_processor(
    messages: DataFrame,
    domain_table: MinuteSink,
    page_table: MinuteSink,
    run: StreamRun,
    windowing: Windowing = BY_MINUTE,
) -> None:
    """Run both aggregations concurrently until the run completes or either one stops or fails."""
    run.wait(*start_processor(messages, domain_table, page_table, run, windowing))


def run_processor_on_edits(
    edits: DataFrame, domain_table: MinuteSink, page_table: MinuteSink, run: StreamRun
) -> None:
    """Run both aggregations like `run_processor`, on a stream of already decoded edits."""
    queries = start_all_or_none(
        lambda: start_appending(
            domain_minutes(edits), domain_table, run.branch("domain")
        ),
        lambda: start_appending(page_minutes(edits), page_table, run.branch("page")),
    )
    run.wait(*queries)
