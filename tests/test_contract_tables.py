"""Contract validation on the landed topic against a plain-Python checker."""

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pytest

from tests import plain_model
from tripscope.plans import topic_jobs

REQUIRED = ["trip_id", "region_id", "event_time", "fare", "duration", "distance"]
OPTIONAL = ["pickup_location", "dropoff_location", "driver_id", "vehicle_type", "payment_method"]
TRIP_ID = re.compile(r"^trip_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
DRIVER = re.compile(r"^driver_[0-9]+$")
RFC3339 = re.compile(
    r"^(\d{4})-(0[1-9]|1[0-2])-(\d{2})T([01]\d|2[0-3]):([0-5]\d):([0-5]\d|60)(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$",
    re.IGNORECASE,
)


def _number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _integer(v):
    return _number(v) and Decimal(str(v)) == Decimal(str(v)).to_integral_value()


def _step(v, step):
    try:
        return Decimal(str(v)) % Decimal(step) == 0
    except InvalidOperation:
        return False


def _date_time(v):
    if not isinstance(v, str):
        return False
    m = RFC3339.match(v)
    if not m:
        return False
    try:
        dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return False
    return True


def _location(v):
    return (
        isinstance(v, dict)
        and sorted(v) == ["lat", "lon"]
        and _number(v["lat"]) and -90 <= v["lat"] <= 90
        and _number(v["lon"]) and -180 <= v["lon"] <= 180
    )


RULES = {
    "trip_id": lambda v: isinstance(v, str) and bool(TRIP_ID.match(v)),
    "region_id": lambda v: _integer(v) and 1 <= v <= 100,
    "event_time": _date_time,
    "fare": lambda v: _number(v) and 0 <= v <= 1000 and _step(v, "0.01"),
    "duration": lambda v: _integer(v) and 60 <= v <= 86400,
    "distance": lambda v: _number(v) and Decimal("0.1") <= Decimal(str(v)) <= 500 and _step(v, "0.1"),
    "pickup_location": _location,
    "dropoff_location": _location,
    "driver_id": lambda v: isinstance(v, str) and bool(DRIVER.match(v)),
    "vehicle_type": lambda v: v in ("economy", "premium", "luxury", "shared"),
    "payment_method": lambda v: v in ("cash", "credit_card", "digital_wallet", "corporate"),
}


def violations(value):
    reason, _ = plain_model.parse_message(value)
    if reason in ("empty", "malformed_json"):
        return "_json"
    decoder = json.JSONDecoder(parse_float=Decimal)
    text = value.strip(" \t\n\r")
    body, end = decoder.raw_decode(text)
    if end != len(text):
        return "_json"
    names = set()
    if any(k not in REQUIRED + OPTIONAL for k in body):
        names.add("_extra")
    for name in REQUIRED:
        if name not in body or not RULES[name](body[name]):
            names.add(name)
    for name in OPTIONAL:
        if name in body and not RULES[name](body[name]):
            names.add(name)
    return ",".join(sorted(names))


def test_contract_violations_match(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/trip_messages.parquet").select("topic_partition", "msg_offset", "msg_value").collect()
    messages = {(r[0], r[1]): r[2] for r in rows}
    got = {(r["topic_partition"], r["msg_offset"]): r for r in topic_jobs.contract_validation(spark, folder).collect()}
    assert got.keys() == messages.keys()
    for key, value in messages.items():
        want = violations(value)
        assert got[key]["violations"] == want, value
        assert got[key]["valid"] == (want == "")
    report = {r["violation"]: r["messages"] for r in topic_jobs.contract_violation_report(spark, folder).collect()}
    counts = {}
    for value in messages.values():
        names = violations(value).split(",") if violations(value) else [None]
        for n in names:
            counts[n] = counts.get(n, 0) + 1
    assert report == counts
