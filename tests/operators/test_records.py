"""Tests for decoding, validating and encoding messages. All invalid payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from loadwatch.functions.times import format_wire_time, parse_wire_time, utc
from loadwatch.operators import records
from loadwatch.operators.schema_drift import member_presence, schema_changes
from loadwatch.schemas import LOAD_RECORD, MESSAGES, ROW_COUNT, TEXT
from tests.support import (
    make_df,
    load,
    make_loads_df,
    make_message,
    collect_sorted_tuples,
)

# Each case is (payload, decoded batch ID, decoded row count, reject reason).
PAYLOAD_CASES = [
    ('{"batch_id":"a","source_record_count":5}', "a", 5, None),
    (
        ' {\n"source_record_count" : 0 , "more":{"batch_id":1}, "batch_id":"a" } ',
        "a",
        0,
        None,
    ),
    (r'{"batch_id":"\"q\\\" 😀\\"}', '"q\\" 😀\\', None, None),
    ('{"batch_id":7,"batch_id":"b","source_record_count":null}', "b", None, None),
    (
        '{"batch_id":"a","source_record_count":"x","source_record_count":2}',
        "a",
        2,
        None,
    ),
    (
        '{"batch_id":"a","source_record_count":2,"source_record_count":"x"}',
        "a",
        None,
        "wrong_type",
    ),
    (
        '{"batch_id":"a","source_record_count":2,"source_record_count":null}',
        "a",
        None,
        None,
    ),
    ('{"batch_id":"a","source_record_count":"5"}', "a", None, "wrong_type"),
    ('{"batch_id":"a","source_record_count":5.0}', "a", None, "wrong_type"),
    ('{"batch_id":"a","source_record_count":5e0}', "a", None, "wrong_type"),
    ('{"batch_id":"a","source_record_count":true}', "a", None, "wrong_type"),
    ('{"batch_id":"a","source_record_count":2147483648}', "a", None, "wrong_type"),
    (
        '{"batch_id":123456789012345678901234}',
        "123456789012345678901234",
        None,
        "wrong_type",
    ),
    ('{"batch_id":1.50}', "1.50", None, "wrong_type"),
    ('{"batch_id":120240101123456.0}', "120240101123456.0", None, "wrong_type"),
    (
        '{"batch_id":12345678901234567890.5}',
        "12345678901234567890.5",
        None,
        "wrong_type",
    ),
    ('{"batch_id": 1e400 ,"source_record_count":-0}', "1e400", 0, "wrong_type"),
    (
        '{"batch_id":["#1.0",-2.50E+3,{"1.0":0}]}',
        '["#1.0",-2.50E+3,{"1.0":0}]',
        None,
        "wrong_type",
    ),
    ('{"other":0.10,"batch_id":"#: 1.50,"}', "#: 1.50,", None, None),
    ('{"deep":' + "[" * 1200 + "]" * 1200 + ',"batch_id":"a"}', "a", None, None),
    ('{"batch_id":"a",1.5:2}', None, None, "malformed"),
    ('{"batch_id":"a","other":01.5}', None, None, "malformed"),
    ('{"batch_id":"a","other":1.}', None, None, "malformed"),
    ('{"batch_id":{"k":["v",1]}}', '{"k":["v",1]}', None, "wrong_type"),
    (
        '{"batch_id":"a","source_record_count":-2147483648}',
        "a",
        -(2**31),
        "negative_count",
    ),
    ('{"batch_id":"","source_record_count":-1}', "", -1, "missing_id"),
    ('{"BATCH_ID":"a"}', None, None, "missing_id"),
    ("{}", None, None, "missing_id"),
    ('{"batch_id":"a","source_record_count":5', None, None, "malformed"),
    ('{"batch_id":"a"} and more', None, None, "malformed"),
    ('{"batch_id":"a"},{"end":""}', None, None, "malformed"),
    ('{"batch_id":"a"}]}', None, None, "malformed"),
    ('{"batch_id":"a",}', None, None, "malformed"),
    ('{"batch_id":"a","other":NaN}', None, None, "malformed"),
    ('[{"batch_id":"a"}]', None, None, "malformed"),
    ("{'batch_id':'a'}", None, None, "malformed"),
    ("null", None, None, "malformed"),
    ('""', None, None, "malformed"),
    (b'{"batch_id":"\xff"}', None, None, "malformed"),
    (" \t\r\n", None, None, "empty"),
    ("", None, None, "empty"),
    (None, None, None, "empty"),
]

LOAD_RECORDS = st.tuples(
    *[
        st.none()
        | (st.text() if field.dataType == TEXT else st.integers(-(2**31), 2**31 - 1))
        for field in LOAD_RECORD
    ]
)


def topic(spark, payloads):
    return make_df(
        spark,
        MESSAGES,
        [make_message(i, payload) for i, payload in enumerate(payloads)],
    )


def test_decoding_keeps_every_message_and_nulls_only_unparseable_fields(spark):
    decoded_df = records.decode_json(topic(spark, [case[0] for case in PAYLOAD_CASES]))
    actual = collect_sorted_tuples(
        decoded_df, "log_offset", "record.batch_id", f"record.{ROW_COUNT}"
    )
    assert [(PAYLOAD_CASES[i][0], *fields) for i, *fields in actual] == [
        case[:3] for case in PAYLOAD_CASES
    ]


def test_validation_returns_first_matching_reject_reason(spark):
    validated_df = records.validate_payload(
        topic(spark, [case[0] for case in PAYLOAD_CASES])
    )
    actual = collect_sorted_tuples(validated_df, "log_offset", "reject_reason")
    assert [(PAYLOAD_CASES[i][0], reason) for i, reason in actual] == [
        case[::3] for case in PAYLOAD_CASES
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(rows=st.lists(LOAD_RECORDS, min_size=10, max_size=20))
def test_json_round_trip_preserves_records(spark, rows):
    original_df = make_df(spark, LOAD_RECORD, rows)
    decoded_df = records.decode_json(records.encode_json(original_df))
    assert collect_sorted_tuples(
        records.flatten_payload(decoded_df)
    ) == collect_sorted_tuples(original_df)


def test_encoding_writes_single_line_json_with_explicit_nulls(spark):
    df = make_df(spark, "a string, b int", [("two\nlines", None)])
    assert collect_sorted_tuples(records.encode_json(df)) == [
        ('{"a":"two\\nlines","b":null}',)
    ]


def test_json_member_types_are_inferred_from_literal_syntax(spark):
    payload = (
        '{"a":1,"A":1.0,"b":1e2,"c":"1","d":[],"e":{},"f":null,"":true,"a":%s}'
        % ("9" * 2000)
    )
    members_df = records.explode_json_members(topic(spark, [payload, "[1]"]))
    assert collect_sorted_tuples(members_df, "member_name", "json_type") == [
        ("", "boolean"),
        ("A", "float"),
        ("a", "integer"),
        ("b", "float"),
        ("c", "string"),
        ("d", "array"),
        ("e", "object"),
        ("f", None),
    ]


def test_schema_changes_ignore_nulls_but_presence_counts_them(spark):
    messages = [
        (False, {"kept": 1, "dropped": 1, "changed": 1}),
        (False, {}),
        (True, {"kept": 2, "dropped": None, "changed": "1", "new": 1.5}),
    ]
    rows = [(is_current, json.dumps(record)) for is_current, record in messages]
    periods_df = make_df(spark, "is_current boolean, payload string", rows)
    assert dict(
        collect_sorted_tuples(schema_changes(periods_df), "member_name", "change_kind")
    ) == {
        "kept": "unchanged",
        "dropped": "removed",
        "changed": "retyped",
        "new": "added",
    }
    assert collect_sorted_tuples(member_presence(periods_df))[1] == (
        "dropped",
        50.0,
        100.0,
    )


def test_parse_wire_time_accepts_only_valid_timestamps_in_exact_format(spark):
    # The last timestamp falls in a daylight saving gap in the test session's time zone.
    valid = ["0001-01-01-00:00:00", "2024-02-29-23:59:59", "2024-09-29-03:00:00"]
    invalid = [
        "2023-02-29-00:00:00",
        "2024-01-01-24:00:00",
        " 2024-01-01-00:00:00",
        "2024-01-01",
        "",
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    round_trips = collect_sorted_tuples(
        df, "text", format_wire_time(parse_wire_time("text"))
    )
    assert dict(round_trips) == {text: text for text in valid} | dict.fromkeys(invalid)


def test_parse_batch_id_extracts_counter_and_timestamp(spark):
    batch_ids = [
        "920240101100003",
        "1020240101100006",
        "20240101100003",
        "920241301100003",
        None,
    ]
    loads_df = make_loads_df(
        spark,
        [load(i, batch_id=batch_id, run_id=5) for i, batch_id in enumerate(batch_ids)],
    )
    keys = collect_sorted_tuples(
        records.parse_batch_id(loads_df),
        "row_id",
        "key_counter",
        "key_time",
        "run_id_matches",
    )
    assert [row[1:] for row in keys] == [
        (9, utc(2024, 1, 1, 10, 0, 3), True),
        (10, utc(2024, 1, 1, 10, 0, 6), False),
        *[(None, None, None)] * 3,
    ]
