"""Tests for the ride line, query line and message formats. All malformed input is synthetic."""

import gzip
import json

import numpy as np
import pytest

from hailgrid.schemas import (
    BINARY,
    INT,
    LONG,
    RIDE,
    RIDE_MESSAGES,
    STRING,
    TIMESTAMP,
    make_schema,
)
from hailgrid.sources import text_files
from hailgrid.sources.messages import rides_from_messages, rides_to_messages
from hailgrid.sources.query_lines import parse_query_lines
from hailgrid.sources.ride_files import parse_ride_lines
from hailgrid.sources.topics import FolderTopic, KafkaTopic, Topic
from tests.support import (
    at,
    make_dropoff,
    epoch_ms,
    make_df,
    make_pickup,
    collect_sorted,
)

VALID_LINE = "007,2,END,2024-01-01 00:00:00,2024-01-01 00:07:30,-74,40.75,-73.5,"


def _create_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], make_schema(line=STRING))


def _replace_field(position: int, text: str) -> str:
    fields = VALID_LINE.split(",")
    return ",".join([*fields[:position], text, *fields[position + 1 :]])


def test_parses_valid_ride_line_into_typed_values(spark):
    expected = [("ok", 7, 2, False, at(0), at(7.5), -74.0, 40.75, -73.5, None)]
    assert (
        collect_sorted(
            parse_ride_lines(_create_lines_df(spark, [VALID_LINE])),
            "verdict",
            *RIDE.names
        )
        == expected
    )


def test_ride_line_verdict_reports_first_failed_check(spark):
    bad_times = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-1-1 00:00:00",
        "2024-01-01",
    ]
    lines_by_verdict = {
        "ok": [
            "1,1,START,,,,,,",
            _replace_field(0, "9" * 18),
            _replace_field(3, "2024-02-29 23:59:59"),
        ],
        "field_count": [
            "",
            VALID_LINE + ",",
            VALID_LINE[:-1],
            VALID_LINE.replace(",", ";"),
            VALID_LINE * 900,
        ],
        "bad_id": [
            "a,b,c,d,e,f,g,h,i",
            *(_replace_field(1, text) for text in ["", "-1", " 1", "9" * 19, "٣"]),
        ],
        "bad_kind": [_replace_field(2, text) for text in ["end", "", "START "]],
        "bad_time": [_replace_field(4, text) for text in bad_times],
        "bad_coordinate": [
            _replace_field(8, text)
            for text in ["NaN", "1e3", "+1", "1.", ".5", "4°", "1\u2028"]
        ],
    }
    expected = sorted(
        (line, verdict) for verdict, lines in lines_by_verdict.items() for line in lines
    )
    parsed_df = parse_ride_lines(
        _create_lines_df(spark, [line for line, _ in expected])
    )
    assert collect_sorted(parsed_df, "line", "verdict") == expected
    assert (
        parsed_df.filter("verdict <> 'ok'")
        .dropna(how="all", subset=RIDE.names)
        .isEmpty()
    )


@pytest.mark.parametrize("spread", [False, True])
def test_reads_each_gzip_line_exactly_once(spark, tmp_path, spread):
    files = {"small 1+2%.gz": ["only"], "large.gz": [str(n) for n in range(2000)]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes(gzip.compress("\r\n".join(lines).encode()))
    expected = sorted((name, line) for name, lines in files.items() for line in lines)
    assert (
        collect_sorted(text_files.read_lines(spark, str(tmp_path), spread)) == expected
    )


def test_query_lines_require_two_finite_decimals(spark):
    valid = [
        "-74, 40.75",
        "-74,40.75",
        " -74 ,\t40.75\t, side door",
        "-7.4e+1, +.4075E2",
        "-74., 40.75",
    ]
    invalid = [
        None,
        "",
        "-74",
        "x, y",
        "NaN, 40",
        "1, Infinity",
        "1e60, 1",
        "1f, 2",
        "0x1p1, 2",
        "1, 2\n",
        ", 1, 2",
    ]
    parsed = collect_sorted(parse_query_lines(_create_lines_df(spark, valid + invalid)))
    expected = dict.fromkeys(valid, (True, -74.0, 40.75)) | dict.fromkeys(
        invalid, (False, None, None)
    )
    assert {row[0]: row[1:] for row in parsed} == expected


def test_ride_message_round_trip_is_lossless(spark):
    points = (
        np.random.default_rng(1)
        .uniform(-180, 180, (300, 2))
        .astype(np.float32)
        .tolist()
    )
    events = [
        make_dropoff(2**63 - 1 - n, n / 4, n, to=point)
        for n, point in enumerate(points)
    ]
    rides_df = make_df(
        spark, [*events, make_pickup(-1, -3e7, origin=(None, None))]
    ).select(*RIDE.names)
    assert collect_sorted(
        rides_from_messages(rides_to_messages(rides_df)), *RIDE.names
    ) == collect_sorted(rides_df)


def test_message_is_plain_json_keyed_by_ride_id(spark):
    ride = make_pickup(12, 0) | {"start_time": at(microseconds=1999)}
    [(key, payload)] = collect_sorted(rides_to_messages(make_df(spark, [ride])))
    assert key == b"12"
    assert json.loads(payload)["start_time"] == epoch_ms() + 1


def test_payload_must_be_single_json_object_matching_schema(spark):
    def make_payload(extra_fields: bytes) -> bytes:
        return b'{"ride_id":1,"taxi_id":2,"is_start":true' + extra_fields + b"}"

    base = make_payload(b"")
    valid = [
        base,
        b" \n" + base + b" ",
        make_payload(b',"x":{"ride_id":"?"},"end_lon":3,"end_time":null,"END_LAT":"n"'),
    ]
    invalid_fields = [
        b'"end_lon":"1"',
        b'"end_lon":NaN',
        b'"end_lon":"NaN"',
        b'"end_lon":""',
        b'"end_time":1.0',
        b"",
    ]
    invalid_fields += [
        b'"end_time":9000000000000000000',
        b'"x":"\xff"',
        b'"x":01',
        b'"end_lat":[1]',
        b'"end_lat":{}',
    ]
    invalid = [
        None,
        b"",
        b"null",
        b"[" + base + b"]",
        base[:-1],
        base + b"x",
        base + base,
        base + b"," + base,
    ]
    invalid += [base + b"]}", *(make_payload(b"," + field) for field in invalid_fields)]
    replacements = [
        (b"1", b'"1"'),
        (b"1", b"1" * 20),
        (b"2", b"null"),
        (b"true", b"1"),
        (b"ride", b"RIDE"),
        (b'"', b"'"),
    ]
    invalid += [base.replace(*replacement) for replacement in replacements]

    decoded_df = rides_from_messages(
        make_df(
            spark,
            [(payload,) for payload in valid + invalid],
            make_schema(payload=BINARY),
        )
    )
    assert dict(collect_sorted(decoded_df, "payload", "is_valid")) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)
    assert (
        decoded_df.filter("NOT is_valid").dropna(how="all", subset=RIDE.names).isEmpty()
    )


def test_parses_topic_uris():
    assert Topic.at("kafka://a:1,b:2") == KafkaTopic("a:1,b:2", "cleansedRides")
    assert Topic.at("kafka://a:1/other") == KafkaTopic("a:1", "other")
    assert Topic.at("hdfs:///rides") == FolderTopic("hdfs:///rides")


def test_kafka_batch_size_is_only_configurable_via_max_messages():
    assert (
        KafkaTopic("a:1").reader_options(max_messages=500)["maxOffsetsPerTrigger"]
        == "500"
    )
    with pytest.raises(ValueError, match="max_messages"):
        KafkaTopic("a:1", options={"maxOffsetsPerTrigger": "5"}).reader_options(None)


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_schema = make_schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    messages_df = KafkaTopic.from_records(
        make_df(spark, [(b"k", b"v", "t", 3, 9, at(1))], kafka_schema)
    )
    assert messages_df.schema == RIDE_MESSAGES
    assert collect_sorted(messages_df) == [(3, 9, at(1), b"k", b"v")]
    assert collect_sorted(KafkaTopic.to_records(messages_df), "key", "value") == [
        (b"k", b"v")
    ]
