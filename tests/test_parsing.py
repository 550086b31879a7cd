import datetime as dt

import pytest

from tripscope.operators import parsing

BASE = '{"trip_id": "trip_001", "region_id": 5, "event_time": "2025-08-17T10:30:00.000Z", "fare": 25.5, "duration": 1800, "distance": 12.5}'

# Message bodies below are made up for the test.
CASES = [
    (None, "empty"),
    ("", "empty"),
    ("   \t", "empty"),
    ("health_check_ping", "malformed_json"),
    ('{"trip_id": "x", "region_id": 4, "event_time": ', "malformed_json"),
    ("{'trip_id': 'x', 'region_id': 3}", "malformed_json"),
    ("[1, 2, 3]", "malformed_json"),
    ("null", "malformed_json"),
    ('{"trip_id": "a", "region_id": 1, "fare": NaN, "event_time": "2025-08-17T10:30:00Z"}', "malformed_json"),
    (BASE[:-1] + ', "driver_id": "driver_1"}', "unknown_field"),
    (BASE[:-1] + ', "Fare": 1}', "unknown_field"),
    (BASE.replace('"fare": 25.5', '"fare": "abc"'), "bad_type"),
    (BASE.replace('"trip_id": "trip_001"', '"trip_id": {"id": 1}'), "bad_type"),
    (BASE.replace('"region_id": 5', '"region_id": 2147483648'), "bad_type"),
    (BASE.replace('"duration": 1800', '"duration": true'), "bad_type"),
    (BASE.replace('"trip_id": "trip_001", ', ""), "missing_required"),
    (BASE.replace('"region_id": 5', '"region_id": null'), "missing_required"),
    ("{}", "missing_required"),
    (BASE.replace('"event_time": "2025-08-17T10:30:00.000Z", ', ""), "bad_event_time"),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17 10:30:00"), "bad_event_time"),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025"), "bad_event_time"),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-02-30T10:30:00Z"), "bad_event_time"),
    (BASE, None),
    (BASE + " trailing text", None),
    (BASE.replace('"region_id": 5', '"region_id": "5"'), None),
    (BASE.replace('"region_id": 5', '"region_id": 5.7'), None),
    (BASE.replace('"trip_id": "trip_001"', '"trip_id": 7'), None),
    (BASE.replace('"trip_id": "trip_001"', '"trip_id": ""'), None),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17T10:30:00+00:00Z"), None),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17T10:30:00+00:00"), None),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17T10:30:00"), None),
    (BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17T12:30:00+02:00"), None),
    (BASE.replace('"fare": 25.5', '"fare": null'), None),
    (BASE.replace('"fare": 25.5', '"fare": -5.0'), None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_offset bigint, msg_value string")
    return {r["msg_offset"]: r for r in parsing.parse_trip_messages(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reject_reason(parsed, index):
    assert parsed[index]["reject_reason"] == CASES[index][1], CASES[index][0]


def test_typed_values(parsed):
    row = parsed[CASES.index((BASE.replace('"region_id": 5', '"region_id": 5.7'), None))]
    assert row["region_id"] == 5
    row = parsed[CASES.index((BASE.replace('"trip_id": "trip_001"', '"trip_id": 7'), None))]
    assert row["trip_id"] == "7"
    row = parsed[CASES.index((BASE.replace("2025-08-17T10:30:00.000Z", "2025-08-17T12:30:00+02:00"), None))]
    assert row["event_time"] == dt.datetime(2025, 8, 17, 10, 30)
    row = parsed[CASES.index((BASE, None))]
    assert (row["trip_id"], row["fare"], row["duration"], row["distance"]) == ("trip_001", 25.5, 1800, 12.5)
    for r in parsed.values():
        if r["reject_reason"] is not None:
            assert r["trip_id"] is None and r["event_time"] is None


def test_duplicate_key_keeps_last(spark):
    body = BASE[:-1] + ', "region_id": 9}'
    df = spark.createDataFrame([(0, body)], "msg_offset bigint, msg_value string")
    row = parsing.parse_trip_messages(df).first()
    assert row["reject_reason"] is None and row["region_id"] == 9


def test_bad_time_can_take_the_current_time(spark):
    bodies = [
        BASE.replace("2025-08-17T10:30:00.000Z", "not a time"),
        BASE.replace('"event_time": "2025-08-17T10:30:00.000Z", ', ""),
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_offset bigint, msg_value string")
    rows = {r["msg_offset"]: r for r in parsing.parse_trip_messages(df, on_bad_time="now").collect()}
    assert rows[0]["reject_reason"] is None and rows[0]["event_time"] > dt.datetime(2026, 1, 1)
    assert rows[1]["reject_reason"] == "bad_event_time"
    with pytest.raises(ValueError):
        parsing.parse_trip_messages(df, on_bad_time="skip")
