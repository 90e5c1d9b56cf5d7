"""Convert feed lines to topic messages and typed edits. All steps are stateless and shuffle-free."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import VariantType

from editpulse.functions.edits import (
    ARTICLE_NAMESPACE,
    EDIT_TYPE,
    SITE_FAMILY,
    is_article_change,
)
from editpulse.functions.json_text import parse_json_object
from editpulse.functions.times import from_epoch_seconds
from editpulse.schemas import CHANGE, LONG, STRING, record

# Prefix of a payload line in a server-sent events stream.
DATA_PREFIX = "data: "

# Maps each change column to its source field in the feed's JSON.
EVENT_FIELDS = {
    "change_id": "id",
    "server_name": "server_name",
    "change_type": "type",
    "page_namespace": "namespace",
    "bot": "bot",
    "title": "title",
    "user_name": "user",
    "epoch_seconds": "timestamp",
}

CHANGE_COLUMNS = tuple(column for column in EVENT_FIELDS if column != "change_id")
EDIT_COLUMNS = tuple(column for column in CHANGE_COLUMNS if column != "page_namespace")

KEPT = "kept"
MALFORMED = "malformed"

# The domain is read as a variant because a string column would also accept a list of domains.
_ROUTING_FIELDS = record(server_name=VariantType(), type=STRING, namespace=LONG)


def is_data_line() -> Column:
    """Return true for feed lines with an event payload rather than a name, an id or a comment."""
    return col("line_text").startswith(DATA_PREFIX)


def extract_payload() -> Column:
    """Return the text after the prefix of a data line, or null for all other lines."""
    return when(is_data_line(), substr("line_text", lit(len(DATA_PREFIX) + 1)))


def with_event_columns(
    df: DataFrame, payload: Column, columns: tuple[str, ...]
) -> DataFrame:
    """Add `columns` parsed from the JSON `payload`, and a `readable` flag for parse success."""
    schema = record(
        **{EVENT_FIELDS[column]: CHANGE[column].dataType for column in columns}
    )
    event = col("event")
    return df.withColumn("event", parse_json_object(payload, schema)).select(
        *df.columns,
        event.isNotNull().alias("readable"),
        *(event[EVENT_FIELDS[column]].alias(column) for column in columns),
    )


def parse_changes(lines: DataFrame) -> DataFrame:
    """Parse each payload that is a valid JSON object into a typed change, regardless of content."""
    changes = with_event_columns(
        lines.filter(is_data_line()), extract_payload(), CHANGE_COLUMNS
    )
    return changes.filter("readable").select(*CHANGE_COLUMNS)


def classify_lines(lines: DataFrame, site_family: str = SITE_FAMILY) -> DataFrame:
    """Add each line's `server_name` and `outcome`: kept, or the first matching rejection reason."""
    event = col("event")
    domain = event["server_name"]
    server_name = when(schema_of_variant(domain) == "STRING", domain.cast("string"))
    outcome = (
        when(_is_false_or_null(is_data_line()), "not_data")
        .when(event.isNull(), MALFORMED)
        .when(_is_false_or_null(server_name.contains(site_family)), "other_site")
        .when(_is_false_or_null(event["type"] == EDIT_TYPE), "not_edit")
        .when(_is_false_or_null(event["namespace"] == ARTICLE_NAMESPACE), "not_article")
        .otherwise(KEPT)
    )
    parsed = lines.withColumn(
        "event", parse_json_object(extract_payload(), _ROUTING_FIELDS)
    )
    return parsed.select(
        *lines.columns, server_name.alias("server_name"), outcome.alias("outcome")
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def messages_from_feed(lines: DataFrame, site_family: str = SITE_FAMILY) -> DataFrame:
    """Build one message per article edit, keyed by domain, with the raw payload as its value."""
    classified = classify_lines(lines.filter(is_data_line()), site_family)
    return _to_messages(
        classified.filter(col("outcome") == KEPT), "line_id", extract_payload()
    )


def messages_from_changes(
    changes: DataFrame, site_family: str = SITE_FAMILY
) -> DataFrame:
    """Build one message per archived article edit, serialized in the feed's JSON format."""
    event = struct(
        *(col(column).alias(field) for column, field in EVENT_FIELDS.items())
    )
    edits = changes.filter(is_article_change(site_family=site_family))
    return _to_messages(edits, "change_id", to_json(event))


def _to_messages(df: DataFrame, id_column: str, value: Column) -> DataFrame:
    return df.select(
        col(id_column).alias("message_id"),
        col("server_name").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        "arrived_at",
    )


def with_event_time(changes: DataFrame) -> DataFrame:
    """Add an `event_time` timestamp derived from `epoch_seconds`."""
    return changes.withColumn("event_time", from_epoch_seconds(col("epoch_seconds")))


def decode_edits(
    messages: DataFrame, columns: tuple[str, ...] = EDIT_COLUMNS
) -> DataFrame:
    """Decode each message into an edit. Malformed values produce nulls.

    Only the fields for `columns` are converted, and `epoch_seconds` must be among them.
    """
    edits = with_event_columns(messages, col("msg_value"), columns)
    return with_event_time(edits.select("message_id", *columns))
