"""Topic reports and batch unpacking against plain-Python computations."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from tests import plain_model
from tripscope.plans import topic_jobs


@pytest.fixture(scope="module")
def model(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/trip_messages.parquet").collect()
    messages = {(r["topic_partition"], r["msg_offset"]): r for r in rows}
    parsed = {k: plain_model.parse_message(r["msg_value"]) for k, r in messages.items()}
    trips = {k: t for k, (_, t) in parsed.items() if t}
    return folder, messages, parsed, trips


def test_profile_and_key_reports(spark, model):
    folder, _, _, trips = model
    values = list(trips.values())
    profile = topic_jobs.trip_profile(spark, folder).first()
    fares = [t["fare"] for t in values if t["fare"] is not None]
    durations = [t["duration"] for t in values if t["duration"] is not None]
    assert profile["trips"] == len(values)
    assert profile["first_event"] == min(t["event_time"] for t in values)
    assert (profile["min_fare"], profile["max_fare"]) == (min(fares), max(fares))
    assert profile["mean_fare"] == pytest.approx(sum(fares) / len(fares))
    assert (profile["min_duration"], profile["max_duration"]) == (min(durations), max(durations))
    report = topic_jobs.region_key_report(spark, folder).first()
    regions = [t["region_id"] for t in values]
    assert report["null_region"] == sum(r is None for r in regions)
    assert report["out_of_range"] == sum(r is not None and not 1 <= r <= 100 for r in regions)
    clamp = {r["region_id"]: (r["region_key"], r["trips"]) for r in topic_jobs.region_key_clamp(spark, folder).collect()}
    assert clamp == {r: (plain_model.clamp(r), n) for r, n in Counter(regions).items()}


def test_revenue_and_approx_percentiles(spark, model):
    folder, _, _, trips = model
    daily = defaultdict(list)
    hourly = defaultdict(list)
    for t in trips.values():
        region = plain_model.clamp(t["region_id"])
        daily[(region, t["event_time"].date())].append(t)
        hourly[(region, t["event_time"].replace(minute=0, second=0, microsecond=0))].append(t)
    revenue = {(r["region_id"], r["day"]): r for r in topic_jobs.revenue_by_region(spark, folder).collect()}
    assert revenue.keys() == daily.keys()
    for (region, day), group in daily.items():
        row = revenue[(region, day)]
        total = sum(t["fare"] for t in group if t["fare"] is not None)
        assert row["trips"] == len(group) and row["revenue"] == pytest.approx(total)
        before = daily.get((region, day - dt.timedelta(days=1)))
        if before is None:
            assert row["revenue_change"] is None
        else:
            prev = sum(t["fare"] for t in before if t["fare"] is not None)
            assert row["revenue_change"] == pytest.approx(total - prev)
    approx = {(r["region_id"], r["window_start"]): r for r in topic_jobs.approx_duration_percentiles(spark, folder).collect()}
    assert approx.keys() == hourly.keys()
    for key, group in hourly.items():
        values = sorted(t["duration"] for t in group if t["duration"] is not None)
        row = approx[key]
        assert row["n"] == len(values)
        for p, name in ((0.5, "p50_duration"), (0.95, "p95_duration"), (0.99, "p99_duration")):
            if not values:
                assert row[name] == 0.0
                continue
            target = math.ceil(p * len(values))
            first = values.index(row[name]) + 1
            last = len(values) - values[::-1].index(row[name])
            assert first - 0.01 * len(values) <= target <= last + 0.01 * len(values)


def test_rates_assignment_and_filters(spark, model):
    folder, messages, parsed, trips = model
    per_minute = defaultdict(lambda: [0, 0])
    for key, (reason, _) in parsed.items():
        minute = messages[key]["publish_time"].replace(second=0, microsecond=0, tzinfo=None)
        per_minute[minute][0] += 1
        per_minute[minute][1] += reason is not None
    rate = {r["window_start"]: (r["messages"], r["rejected"]) for r in topic_jobs.dead_letter_rate(spark, folder).collect()}
    assert rate == {k: tuple(v) for k, v in per_minute.items()}
    assigned = {(r["topic_partition"], r["msg_offset"]): r for r in topic_jobs.window_assignment(spark, folder).collect()}
    assert assigned.keys() == trips.keys()
    for key, t in trips.items():
        start = t["event_time"].replace(second=0, microsecond=0)
        assert (assigned[key]["window_start"], assigned[key]["window_end"]) == (start, start + dt.timedelta(minutes=1))
    region = {(r["topic_partition"], r["msg_offset"]) for r in topic_jobs.region_trips(spark, folder, 7).collect()}
    assert region == {k for k, t in trips.items() if t["region_id"] == 7}


def test_dedup_windows(spark, model):
    folder, messages, _, trips = model
    first = {}
    for key in sorted(trips, key=lambda k: (messages[k]["publish_time"], k[0], k[1])):
        first.setdefault(trips[key]["trip_id"], trips[key])
    expected = plain_model.window_metrics(first.values())
    got = {(r["region_id"], r["window_start"]): r for r in topic_jobs.dedup_window_metrics(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key]["trip_count"] == values[0]
        assert tuple(got[key])[4:] == pytest.approx(values[1:])


def test_batch_events(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    batches = spark.read.parquet(f"{folder}/trip_batches.parquet").collect()
    expected = {}
    for b in batches:
        events = json.loads(b["events"])
        for pos, e in enumerate(events):
            when = plain_model.parse_time(e["event_time"]) if isinstance(e.get("event_time"), str) else None
            expected[(b["batch_seq"], pos)] = (b["batch_id"], len(events), e.get("trip_id"), e.get("region_id"), when,
                                               e.get("fare"), e.get("duration"), e.get("distance"))
    names = ["batch_id", "batch_size", "trip_id", "region_id", "event_time", "fare", "duration", "distance"]
    got = {(r["batch_seq"], r["pos"]): tuple(r[n] for n in names) for r in topic_jobs.batch_events(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == want
