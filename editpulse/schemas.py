"""Schemas for each pipeline stage, from the raw feed to the per-minute aggregates."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by the nullable `fields`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


FEED_LINE = record(line_id=LONG, line_text=STRING, arrived_at=TIMESTAMP)

MESSAGE = record(
    message_id=LONG, msg_key=BINARY, msg_value=BINARY, arrived_at=TIMESTAMP
)

CHANGE = record(
    change_id=LONG,
    server_name=STRING,
    change_type=STRING,
    page_namespace=LONG,
    bot=BOOLEAN,
    title=STRING,
    user_name=STRING,
    epoch_seconds=LONG,
    arrived_at=TIMESTAMP,
)

EDIT = record(
    edit_id=LONG,
    server_name=STRING,
    bot=BOOLEAN,
    title=STRING,
    user_name=STRING,
    event_time=TIMESTAMP,
    arrived_at=TIMESTAMP,
)

DOMAIN_MINUTE = record(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    server_name=STRING,
    total_edits=LONG,
    bot_edits=LONG,
    human_edits=LONG,
)

PAGE_MINUTE = record(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    server_name=STRING,
    page_title=STRING,
    edit_count=LONG,
)
