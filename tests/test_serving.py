import datetime as dt

import pytest
from tripscope.plans.store_jobs import merge_into_snapshot


def value(region, start, count, fare=10.0, p50="1.0"):
    end = start + 60
    tail = "" if p50 is None else f', "p50Duration": {p50}, "p95Duration": 2.0'
    return (
        f'{{"regionId": {region}, "windowStart": {start}.000000000, "windowEnd": {end}.000000000, '
        f'"tripCount": {count}, "avgFare": {fare}, "totalDistance": 1.0, "avgDuration": 100.0{tail}}}'
    )


T = dt.datetime(2026, 3, 2, 0, 0)
EPOCH = 1772409600  # 2026-03-02T00:00:00Z


@pytest.fixture()
def snapshot(spark):
    rows = [
        (f"region:5:window:{EPOCH}", value(5, EPOCH, 3), T),
        (f"region:5:window:{EPOCH}", value(5, EPOCH, 4), T + dt.timedelta(seconds=1)),
        (f"region:5:window:{EPOCH + 60}", value(5, EPOCH + 60, 1, p50=None), T),
        (f"region:6:window:{EPOCH + 60}", value(6, EPOCH + 60, 9, fare=1.0), T),
        (f"region:7:window:{EPOCH + 60}", value(7, EPOCH + 60, 9, fare=2.0), T),
        (f"region:8:window:{EPOCH + 120}", '{"regionId": 8, "windowStart": ', T),
        ("health:last", "ok", T),
        ("region:12", value(12, EPOCH, 1), T),
    ]
    return spark.createDataFrame(rows, "store_key string, store_value string, written_at timestamp")


def test_snapshot_merge(snapshot, spark):
    fresh = spark.createDataFrame([(f"region:5:window:{EPOCH}", "new"), ("region:9:window:1", "nine")], "store_key string, store_value string")
    merged = {r["store_key"]: r for r in merge_into_snapshot(snapshot, fresh).collect()}
    assert merged[f"region:5:window:{EPOCH}"]["store_value"] == "new" and merged[f"region:5:window:{EPOCH}"]["from_new"]
    assert merged["health:last"]["store_value"] == "ok" and not merged["health:last"]["from_new"]
    assert len(merged) == 8
