"""Builders for small test captures. All rows, including the corrupted ones, are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from editpulse.functions.times import EPOCH
from editpulse.plans.defaults import FEED_AS_OF, HISTORY_AS_OF
from editpulse.sources.capture import TABLE_SCHEMAS

START = datetime(2024, 3, 5, tzinfo=UTC)
AVO = "avo.lorepedia.example"
BRELO = "brelo.lorepedia.example"

DOMAINS = (
    [AVO] * 6
    + [BRELO] * 2
    + [AVO.upper(), f"{AVO} ", "notlorepedia.example.net", "", None]
)
TITLES = ["Hot_page"] * 7 + [
    "Hot page",
    "hot_page",
    "",
    None,
    "É",
    "É",
    'a"b\\c',
    "😀",
    "～",
]
TITLES += ["1:2", " padded ", "x" * 255]
USERS = ["Ana"] * 4 + ["Bo"] * 3 + ["SweepBot", "ana", "~guest-1", "😀", "～", "", None]
FLAGS = [False, False, False, True, None]
COUNTS = [1, 2, 2, 3, 10, 40, 0, -3, None]

# Offsets in seconds at and around window, watermark, session gap and join boundaries.
OFFSETS = [
    0,
    1,
    30,
    59,
    60,
    61,
    119,
    120,
    180,
    300,
    301,
    600,
    601,
    900,
    1800,
    1801,
    3600,
    3601,
]


def at(seconds):
    """Return the timestamp `seconds` after `START`."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def edit(
    seconds, title="Page", domain=AVO, bot=False, user="Ana", edit_id=0, arrived=None
):
    """Build an `article_edits` row. The arrival time defaults to the event time."""
    arrived_at = at((seconds or 0) if arrived is None else arrived)
    return (edit_id, domain, bot, title, user, at(seconds), arrived_at)


def domain_minute_row(seconds, domain=AVO, total=1, bots=0, humans=1):
    """Build a `domain_history` row."""
    return (
        at(seconds),
        at(None if seconds is None else seconds + 60),
        domain,
        total,
        bots,
        humans,
    )


def page_minute_row(seconds, title="Page", domain=AVO, edits=2):
    """Build a `page_history` row."""
    return (
        at(seconds),
        at(None if seconds is None else seconds + 60),
        domain,
        title,
        edits,
    )


def event_json(seconds=0, **fields):
    """Build the JSON payload of an article edit, with `fields` overriding the defaults."""
    defaults = {
        "server_name": AVO,
        "type": "edit",
        "namespace": 0,
        "bot": False,
        "title": "Page",
    }
    return json.dumps(
        {**defaults, "user": "Ana", "timestamp": int(at(seconds).timestamp()), **fields}
    )


def message(seconds, message_id=0, domain=AVO, **fields):
    """Build a `topic_messages` row."""
    value = event_json(seconds, server_name=domain, **fields)
    return (message_id, domain.encode(), value.encode(), at(seconds))


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_capture(folder: Path, **tables) -> str:
    """Write a capture with the given rows; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_capture(folder: Path, seed: int = 7) -> str:
    """Write a dense capture with low-cardinality keys, many ties and nulls, and boundary times."""
    rng = random.Random(seed)
    choice = rng.choice
    last_hour = FEED_AS_OF - timedelta(hours=1, seconds=30)
    base_times = [
        START + timedelta(hours=hours) for hours in (0, 5, 6, 11, 12, 23, 24)
    ] + [last_hour]

    def make_timestamps():
        event_time = choice(base_times) + timedelta(seconds=choice(OFFSETS))
        delay = timedelta(
            seconds=choice([0, 0, 0, 0.25, 60, 61, -60, -61, 3600, 25_000])
        )
        near_epoch = EPOCH + timedelta(seconds=choice(OFFSETS) - 3600)
        return choice([event_time] * 20 + [None, near_epoch]), event_time + delay

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20

    def make_edit():
        key = (choice(DOMAINS), choice(FLAGS), choice(TITLES), choice(USERS))
        return (rng.randrange(500), *key, *make_timestamps())

    def make_change():
        change_id, domain, bot, title, user, event_time, arrived = make_edit()
        seconds = event_time and int(event_time.timestamp())
        seconds = choice(
            [seconds] * 12 + [0, 0, -1, 1709600000000, 2**63 - 1, -(2**63)]
        )
        change_type = choice(["edit"] * 5 + ["new", "new", "log", "Edit", None])
        return (
            change_id,
            domain,
            change_type,
            choice([0] * 6 + [1, None]),
            bot,
            title,
            user,
            seconds,
            arrived,
        )

    def make_payload():
        _, domain, bot, title, user, event_time, arrived = make_edit()
        seconds = event_time and int(event_time.timestamp())
        fields = {
            "meta": {
                "type": "edit",
                "namespace": 0,
                "server_name": AVO,
                "timestamp": 1,
            },
            "server_name": choice([domain] * 20 + [[AVO], 7]),
            "type": choice(["edit"] * 8 + ["new", ["edit"], None]),
            "namespace": choice([0] * 12 + [1, "0", 0.0, False, None]),
            "bot": choice([bot] * 5 + ["true", 1]),
            "title": choice([title] * 20 + [12, True]),
            "user": user,
            "timestamp": choice(
                [seconds] * 15 + [str(seconds), 1709600000.5, {"at": 1}, 2**70]
            ),
        }
        text = json.dumps(dict(rng.sample(list(fields.items()), choice([8, 8, 8, 7]))))
        corrupted = [
            text[:-9],
            f"{text}x",
            text * 2,
            text.replace('"', "'"),
            f"[{text}]",
            "5",
            "",
        ]
        return (
            choice([text] * 40 + [f" {text}\t", "{}", "null", *corrupted]),
            domain,
            arrived,
        )

    def make_feed_line(line_id):
        text, _, arrived = make_payload()
        edge_cases = [
            f"data:{text}",
            f"DATA: {text}",
            f" data: {text}",
            ":ok",
            "",
            None,
        ]
        return (line_id, choice([f"data: {text}"] * 30 + edge_cases), arrived)

    def make_message(message_id):
        text, domain, arrived = make_payload()
        key = choice(
            [None if domain is None else domain.encode()] * 9 + [None, b"\xff"]
        )
        invalid_utf8 = text.encode().replace(b"meta", b"m\xffta")
        return (
            message_id,
            key,
            choice([text.encode()] * 30 + [None, invalid_utf8]),
            arrived,
        )

    def make_window():
        base_time = HISTORY_AS_OF - timedelta(
            hours=choice([1, 1, 1, 2, 24, 25, 49, 73]), seconds=30
        )
        start = base_time + timedelta(seconds=choice(OFFSETS))
        return choice([start] * 30 + [None]), choice(
            [start + timedelta(minutes=1)] * 9 + [start, None]
        )

    def make_domain_minute():
        domain = choice(DOMAINS)
        counts = [0, 1, None] if domain == BRELO else COUNTS
        return (*make_window(), domain, *rng.choices(counts, k=3))

    def make_page_minute():
        return (*make_window(), choice(DOMAINS), choice(TITLES), choice(COUNTS))

    return write_capture(
        folder,
        feed_lines=[make_feed_line(line_id) for line_id in range(3000)],
        topic_messages=[make_message(message_id) for message_id in range(1500)],
        change_events=with_duplicates([make_change() for _ in range(1500)]),
        article_edits=with_duplicates([make_edit() for _ in range(2500)]),
        domain_history=with_duplicates([make_domain_minute() for _ in range(600)]),
        page_history=with_duplicates([make_page_minute() for _ in range(1200)]),
    )
