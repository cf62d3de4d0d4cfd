"""Tests for message parsing and validation. The malformed payloads are synthetic."""

import math

import pytest

from kerbflow.schema import MESSAGES
from kerbflow.sources.messages import (
    complete_records,
    parse_messages,
    rejected_messages,
)
from kerbflow.sources.tables import read_messages
from tests.building import make_dataframe, make_message, make_payload
from tests.comparing import to_records


def topic(spark, payloads):
    return make_dataframe(
        spark, [make_message(payload) for payload in payloads], MESSAGES
    )


def collect_column(df, column):
    return [row[column] for row in to_records(df.orderBy("topic_offset"))]


def test_payload_must_be_single_valid_json_object(spark):
    payload = make_payload()
    invalid_payloads = [
        *(None, b"", b" ", b"null", b"42", b'"text"', b"[]", b"[" + payload + b"]"),
        *(
            payload[:-1],
            payload + b"}",
            payload + b" x",
            payload + payload,
            payload + b"," + payload,
        ),
        *(
            payload + b"]}",
            payload + b",null]}",
            payload + b",{}]}",
            payload + b'],"more":[1',
        ),
        *(
            b"{'id': 'a'}",
            b'{id: "a"}',
            b'{"id": "a",}',
            b'{"pos": 01}',
            b'{"id": "a" /**/}',
        ),
        *(
            b"\xef\xbb\xbf" + payload,
            payload.replace(b"veh1", b"veh\xe9"),
            b'{"other": "\\x"}',
        ),
    ]
    valid_payloads = [
        b"{}",
        b" \n" + payload + b"\r\n",
        b'{"other": {"deep": [1, {"id": 2}]}}',
    ]
    parsed_df = parse_messages(topic(spark, invalid_payloads + valid_payloads))
    assert collect_column(parsed_df, "readable") == [False] * len(invalid_payloads) + [
        True
    ] * len(valid_payloads)
    assert collect_column(parsed_df, "vehicle_id") == [None] * len(invalid_payloads) + [
        None,
        "veh1",
        None,
    ]


def test_payload_cannot_spoof_or_corrupt_parser_end_marker(spark):
    spoofed_payload = make_payload() + b',{"kerbflow_marker":true}]} junk'
    colliding_payload = make_payload(kerbflow_marker="x", kerbflow_frame=1, refused=[])
    assert collect_column(
        parse_messages(topic(spark, [spoofed_payload, colliding_payload])), "readable"
    ) == [False, True]


def test_invalid_number_nulls_only_its_own_field(spark):
    invalid_speeds = [
        None,
        math.nan,
        -math.inf,
        "Infinity",
        "1e999",
        "",
        "55 km/h",
        True,
        [1],
        {"a": 1},
    ]
    parsed_df = parse_messages(
        topic(spark, [make_payload(speed_kmh=v) for v in [7, " 7e0 ", *invalid_speeds]])
    )
    assert collect_column(parsed_df, "speed_kmh") == [7.0, 7.0] + [None] * len(
        invalid_speeds
    )
    assert set(collect_column(parsed_df, "pos")) == {3.0}
    assert set(collect_column(parsed_df, "latitude")) == {39.752}


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    ids = ["", " veh ", 'a"b\\c', "車両\U0001f68c", "x" * 100_000]
    parsed_df = complete_records(
        topic(spark, [make_payload(id=value) for value in [*ids, 17]])
    )
    assert collect_column(parsed_df, "vehicle_id") == [*ids, "17"]


@pytest.mark.parametrize("fields", [["id"], ["pos"], ["ts"]])
def test_parse_messages_supports_single_field_projection(spark, fields):
    parsed_df = parse_messages(
        topic(spark, [make_payload(ts=5), make_payload(ts="5", pos="3")]), fields
    )
    assert set(collect_column(parsed_df, parsed_df.columns[-1])) in (
        {"veh1"},
        {3.0},
        {5},
    )


def test_rejected_messages_report_first_reason_and_field(spark):
    cases = [
        (None, "empty", None),
        (b"", "empty", None),
        (b" ", "not_object", None),
        (b"{}", "missing_field", "timestamp"),
        (make_payload(latitude="n/a", pos=None), "missing_field", "pos"),
        (make_payload(without="id", Id="veh1"), "missing_field", "id"),
        (make_payload(distance=math.nan, pos="x"), "bad_number", "distance"),
    ]
    rejected_df = rejected_messages(
        topic(spark, [make_payload(), *(case[0] for case in cases)])
    )
    actual = zip(
        *(
            collect_column(rejected_df, column)
            for column in ("payload", "reason", "field_name")
        )
    )
    assert list(actual) == cases


def test_complete_and_rejected_counts_sum_to_total(spark, any_data):
    messages_df = read_messages(spark, any_data)
    counts = (
        complete_records(messages_df).count(),
        rejected_messages(messages_df).count(),
    )
    assert min(counts) > 0 and sum(counts) == messages_df.count()
