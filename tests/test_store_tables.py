"""Store jobs on the landed snapshot against a plain-Python reading of it."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from tripscope.plans import store_jobs

REQUIRED = ["regionId", "windowStart", "windowEnd", "tripCount", "avgFare", "totalDistance", "avgDuration"]
KEY = re.compile(r"^region:-?\d+:window:-?\d+$")
EPOCH = dt.datetime(1970, 1, 1)


def _number(v):
    return isinstance(v, (int, float, Decimal)) and not isinstance(v, bool)


def _decode(text):
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not all(_number(obj.get(k)) for k in REQUIRED):
        return None

    def when(v):
        return EPOCH + dt.timedelta(microseconds=int((Decimal(v) * 1000000).to_integral_value()))

    def opt(name):
        v = obj.get(name)
        return float(v) if _number(v) else None

    return {
        "regionId": int(obj["regionId"]), "windowStart": when(obj["windowStart"]), "windowEnd": when(obj["windowEnd"]),
        "tripCount": int(obj["tripCount"]), "avgFare": float(obj["avgFare"]), "totalDistance": float(obj["totalDistance"]),
        "avgDuration": float(obj["avgDuration"]), "p50Duration": opt("p50Duration"), "p95Duration": opt("p95Duration"),
    }


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/window_store.parquet").collect()
    current = {}
    for r in rows:
        best = current.get(r["store_key"])
        if best is None or (r["written_at"], r["store_value"]) > (best["written_at"], best["store_value"]):
            current[r["store_key"]] = r
    decoded = {k: _decode(r["store_value"]) for k, r in current.items()}
    return folder, current, decoded


def test_decode(spark, snapshot):
    folder, current, decoded = snapshot
    got = {r["store_key"]: r for r in store_jobs.decode_stored_metrics(spark, folder).collect()}
    assert got.keys() == current.keys()
    for key, want in decoded.items():
        assert got[key]["decoded"] == (want is not None)
        if want:
            assert {k: got[key][k] for k in want} == want


def test_latest_and_offsets(spark, snapshot):
    folder, _, decoded = snapshot
    stored = {k: v for k, v in decoded.items() if v and KEY.match(k)}
    best = {}
    for key, v in stored.items():
        region, window = int(key.split(":")[1]), int(key.split(":")[3])
        if region not in best or (window, key) > best[region][0]:
            best[region] = ((window, key), v)
    latest = {r["region"]: r for r in store_jobs.latest_metrics(spark, folder).collect()}
    assert latest.keys() == best.keys()
    for region, (_, v) in best.items():
        assert latest[region]["windowStart"] == v["windowStart"]

    by_region = {}
    for v in stored.values():
        by_region.setdefault(v["regionId"], []).append(v["windowStart"])
    second = {r["regionId"]: r["windowStart"] for r in store_jobs.window_before_latest(spark, folder, offset=1).collect()}
    want = {rid: sorted(ts, reverse=True)[1] for rid, ts in by_region.items() if len(ts) > 1}
    assert second == want

    at = max(v["windowStart"] for v in stored.values())
    top = store_jobs.top_regions(spark, folder, "tripCount", 5).collect()
    ranked = sorted((v for v in stored.values() if v["windowStart"] == at), key=lambda v: (-v["tripCount"], v["regionId"]))[:5]
    assert [r["regionId"] for r in top] == [v["regionId"] for v in ranked]

    as_of = max(v["windowEnd"] for v in stored.values())
    timeline = store_jobs.region_timeline(spark, folder, 7, hours=6).collect()
    expect = sorted(v["windowStart"] for v in stored.values()
                    if v["regionId"] == 7 and as_of - dt.timedelta(hours=6) <= v["windowStart"] < as_of)
    assert [r["windowStart"] for r in timeline] == expect


def test_region_lookup(spark, snapshot):
    folder, current, decoded = snapshot
    keys = [k for k in current if k.startswith("region:7:window:")]

    def number(k):
        tail = k.rsplit(":", 1)[1]
        return int(tail) if re.fullmatch(r"-?\d+", tail) else -1

    key = max(keys, key=lambda k: (number(k), k))
    got = store_jobs.region_latest_lookup(spark, folder, 7).collect()
    assert len(got) == 1 and got[0]["regionId"] == 7
    want = decoded[key]
    if want:
        assert got[0]["windowStart"] == want["windowStart"] and got[0]["tripCount"] == want["tripCount"]
    else:
        assert got[0]["windowStart"] is None


def test_upsert_snapshot(spark, snapshot):
    folder, current, _ = snapshot
    merged = {r["store_key"]: r for r in store_jobs.metrics_store_upsert(spark, folder).collect()}
    fresh = {r["store_key"]: r["store_value"] for r in store_jobs.metric_store_encoding(spark, folder).collect()}
    assert merged.keys() == current.keys() | fresh.keys()
    for key, row in merged.items():
        if key in fresh:
            assert row["from_new"] and row["store_value"] == fresh[key]
        else:
            assert not row["from_new"] and row["store_value"] == current[key]["store_value"]
