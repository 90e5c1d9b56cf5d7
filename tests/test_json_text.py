"""JSON validation and typing strictly follow the standard. All corrupted inputs are synthetic."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform

from editpulse.functions.json_text import (
    extract_json_fields,
    parse_json_object,
    parse_json_tokens,
    get_field_name_and_kind,
)
from editpulse.schemas import BINARY, BOOLEAN, LONG, STRING, record
from tests.captures import make_df
from tests.comparing import collect_rows

FIELDS = record(name=STRING, number=LONG, flag=BOOLEAN)
JSON_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    dict: "object",
}
JSON_TYPE_NAMES |= {list: "array", type(None): "null"}

INVALID_JSON_OBJECTS = [
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b'"text"',
    b'[{"name":"a"}]',
    b"{'name':'a'}",
    b'{name:"a"}',
    b'{"name":"a"',
    b'{"name":"a',
    b'{"name":"a\\',
    b'{"name":"a",}',
    b'{"name":"a"}x',
    b'{"name":"a"}]',
    b'{"name":"a"},',
    b'{"name":"a"}{"name":"b"}',
    b'{"name":"a"},{"name":"b"}',
    b'{"name":"a"},{"_seal":"0"}]',
    b'{"name":"a"} // note',
    b'{"name":"tab\there"}',
    b'{"name":"\\q"}',
    b'{"other":"\\q"}',
    b'{"name":"\\q,"number":1}',
    b'{"name":"cut\t,"number":1}',
    b'{"name":"\xff"}',
    b'{"number":01}',
    b'{"number":NaN}',
    b'{"other":[1,}',
    b'\xef\xbb\xbf{"name":"a"}',
]


def parse(spark, texts):
    df = make_df(spark, [(text,) for text in texts], record(text=BINARY))
    parsed = collect_rows(df.select(parse_json_object(col("text"), FIELDS)))
    return [
        fields and tuple(fields[name] for name in FIELDS.names) for (fields,) in parsed
    ]


def kinds(spark, texts):
    df = make_df(spark, [(text,) for text in texts], record(text=BINARY))
    tokens_df = df.select(parse_json_tokens(col("text").cast("string")).alias("tokens"))
    field_types = transform(
        extract_json_fields(col("tokens")),
        lambda x: struct(*get_field_name_and_kind(x)),
    )
    rows = collect_rows(tokens_df.select(field_types))
    return [
        fields and sorted(tuple(field.values()) for field in fields)
        for (fields,) in rows
    ]


@pytest.mark.parametrize("read", [parse, kinds])
def test_rejects_invalid_json_objects(spark, read):
    assert dict(
        zip(INVALID_JSON_OBJECTS, read(spark, INVALID_JSON_OBJECTS))
    ) == dict.fromkeys(INVALID_JSON_OBJECTS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        b" {} \r\n": (None, None, None),
        b'{"name":"\\u00c9\\ud83d\\ude00\\"","number":-1,"flag":true}': (
            'É😀"',
            -1,
            True,
        ),
        b'{"number":"1","flag":"true","name":"a"}': ("a", None, None),
        b'{"number":1.0,"flag":1,"name":"a"}': ("a", None, None),
        b'{"number":9223372036854775808,"flag":false}': (None, None, False),
        b'{"number":{"name":"inner","flag":true},"name":"outer"}': (
            "outer",
            None,
            None,
        ),
        b'{"other":{"name":"inner"},"Name":"capital"}': (None, None, None),
        b'{"name":[1,{"a":true}],"number":2}': ('[1,{"a":true}]', 2, None),
    }
    assert dict(zip(cases, parse(spark, cases))) == cases


def test_type_inference_uses_literal_syntax_and_last_duplicate_key(spark):
    text = (
        b'{"a":1,"big":'
        + b"9" * 50
        + b',"e":1e2,"f":1.0,"s":"1","":"{","a":null,"\'":[]}'
    )
    assert dict(kinds(spark, [text])[0]) == {
        "": "string",
        "'": "array",
        "a": "null",
        "big": "integer",
        "e": "number",
        "f": "number",
        "s": "string",
    }


def test_parses_long_escaped_strings_without_truncation(spark):
    name = '"\\é' * 100_000
    text = json.dumps({"name": name, "number": 1}).encode()
    assert parse(spark, [text]) == [(name, 1, None)]
    assert kinds(spark, [text]) == [[("name", "string"), ("number", "integer")]]


SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=6)
)
NAMES = st.sampled_from([*FIELDS.names, "other"])
VALUES = (
    SCALARS
    | st.lists(SCALARS, max_size=2)
    | st.dictionaries(NAMES, SCALARS, max_size=2)
)


@st.composite
def damaged_objects(draw):
    text = json.dumps(
        draw(st.dictionaries(NAMES, VALUES)), ensure_ascii=draw(st.booleans())
    )
    splice_start = draw(st.integers(0, len(text)))
    splice_end = splice_start + draw(st.integers(0, 2))
    return (
        text[:splice_start]
        + draw(st.text('{}[]",:\\ 1x', max_size=2))
        + text[splice_end:]
    )


@given(texts=st.lists(damaged_objects(), min_size=60, max_size=60))
@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_parsing_matches_standard_library(spark, texts):
    encoded = [text.encode() for text in texts]
    results = zip(texts, parse(spark, encoded), kinds(spark, encoded), strict=True)
    for text, fields, field_types in results:
        try:
            expected = json.loads(text)
        except ValueError:
            expected = None
        if not isinstance(expected, dict):
            assert fields is None and field_types is None, text
            continue
        number = expected.get("number")
        flag = expected.get("flag")
        is_long = type(number) is int and -(2**63) <= number < 2**63
        assert fields[1:] == (
            number if is_long else None,
            flag if type(flag) is bool else None,
        )
        expected_types = [JSON_TYPE_NAMES[type(value)] for value in expected.values()]
        assert sorted(json_type for _, json_type in field_types) == sorted(
            expected_types
        )
