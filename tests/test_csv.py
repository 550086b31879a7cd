import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripscope.functions.numbers import shortest_double_text
from tripscope.functions.times import parse_event_time_strict

COLS = "file_name string, line_no bigint, trip_id string, region_id string, event_time string, fare string, duration string, distance string"

# A valid row made up for the test; each case changes some fields of it.
VALID = {"trip_id": "ride-77", "region_id": "64", "event_time": "2026-03-05 21:04:09", "fare": "8.4", "duration": "733", "distance": "2.25"}
PROFILE_CASES = [
    ({}, ""),
    ({"region_id": "1", "fare": "0", "duration": "60", "distance": "0.1"}, ""),
    ({"region_id": "100", "fare": "1000", "duration": "7200", "distance": "200"}, ""),
    ({"region_id": " 5.7 "}, ""),
    ({"trip_id": " ride 78 "}, ""),
    ({"trip_id": None}, "trip_id"),
    ({"trip_id": "\u2003 "}, "trip_id"),
    ({"trip_id": "r" * 51}, "trip_id"),
    ({"region_id": "0"}, "region_id"),
    ({"region_id": "north"}, "region_id"),
    ({"event_time": "2026-03-05T21:04:09+00:00"}, "event_time"),
    ({"event_time": None}, "event_time"),
    ({"fare": "1000.01"}, "fare"),
    ({"fare": "8.4 EUR"}, "fare"),
    ({"duration": "7201"}, "duration"),
    ({"duration": None}, "duration"),
    ({"distance": "0.09", "fare": "-0.5"}, "distance,fare"),
]


def _profile_rows(spark):
    rows = [("f.csv", i, *{**VALID, **change}.values()) for i, (change, _) in enumerate(PROFILE_CASES)]
    return spark.createDataFrame(rows, COLS)


def test_strict_time_formats(spark):
    texts = [
        ("2025-08-17T06:00:00.5Z", dt.datetime(2025, 8, 17, 6, 0, 0, 500000)),
        ("2025-08-17T06:00:00Z", dt.datetime(2025, 8, 17, 6)),
        ("2025-08-17 06:00:00", dt.datetime(2025, 8, 17, 6)),
        ("2025-08-17T06:00:00+00:00", None),
        ("2025-08-17T06:00:00+00:00Z", None),
        ("2025-08-17T06:00:00", None),
        (" 2025-08-17T06:00:00Z", None),
        ("2025-08-17T06:00:00z", None),
        ("2025-02-30T06:00:00Z", None),
        ("2025-08-17T06:00:00.1234567Z", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time_strict(F.col("t"))).collect()]
    assert got == [e for _, e in texts]


def _write(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(header + "\n")
        for line in lines:
            handle.write(line + "\n")


def test_double_text_is_plain_and_exact(spark):
    values = [0.00012345678901234567, -1e-7, 5e-324, 1.7976931348623157e308, 12345678.9, -1e7, 0.0, 30.0, 1.5e16]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in df.select(shortest_double_text(F.col("v"))).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t or "e" in t for t in texts) and texts[5] == "-10000000.0"
