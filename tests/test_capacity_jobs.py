"""Planning and recovery jobs on the landed tables, against plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripscope.operators import demand, incidents
from tripscope.plans import  store_jobs, topic_jobs
from tripscope.sources.topic import publish_messages


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return folder, topic_jobs.accepted_trips(spark, folder).collect()


def clamped(region):
    return -1 if region is None else 1 if region == -(2**31) else min(100, max(1, abs(region)))


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def middle(values):
    return sorted(values)[math.ceil(len(values) / 2) - 1]


def test_forecast_follows_growth_or_evens_out_chance(spark):
    start = dt.datetime(2026, 3, 2)
    hours = [start + dt.timedelta(hours=h) for h in range(24 * 8)]
    chance = random.Random(1)
    for days, trips in ((1, lambda h: 100 + 10 * (h - start).days), (7, lambda h: 100 + chance.randint(-9, 9))):
        hourly = spark.createDataFrame([(7, h, trips(h)) for h in hours], "region_id int, hour_start timestamp, trips long")
        assert demand.best_days(hourly, dt.date(2026, 3, 10)) == days
    assert demand.best_days(hourly.limit(0), dt.date(2026, 3, 10)) == 7


def test_incidents_count_their_messages(spark):
    start = dt.datetime(2026, 3, 2, 23, 58)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    chance = random.Random(2)
    states = [("a", "x", at(0), "high", at(15 * i), "firing" if i > 1 else "pending") for i in range(12)]
    states += [("a", "y", at(60), "high", at(60 + 15 * i), "firing") for i in range(40)] + [("b", "x", at(90), "low", at(90), "pending")]
    states += [("b", "x", at(9000), "low", at(9000), "firing")]
    messages = [(at(chance.randint(-600_000, 900_000) / 1000), chance.choice([None, "empty"])) for _ in range(900)] + [(at(30), None), (at(180), "empty")]
    alerts = spark.createDataFrame(states, "alert string, group_labels string, run_start timestamp, severity string, ts timestamp, state string")
    found = incidents.incident_impact(alerts, spark.createDataFrame(messages, "publish_time timestamp, reject_reason string")).collect()
    assert {(r["alert"], r["group_labels"], r["fired_at"], r["ended_at"]) for r in found} == {
        ("a", "x", at(30), at(180)), ("a", "y", at(60), at(660)), ("b", "x", at(9000), at(9015))
    }
    for r in found:
        inside = [reason for when, reason in messages if r["fired_at"] <= when < r["ended_at"]]
        before = [when for when, _ in messages if 2 * r["fired_at"].timestamp() - r["ended_at"].timestamp() <= when.timestamp() < r["fired_at"].timestamp()]
        assert (r["messages"], r["rejected"], r["messages_before"]) == (len(inside), sum(x is not None for x in inside), len(before))


def test_published_messages_keep_their_order_in_each_key(spark, scratch):
    rows = [(str(i % 7), f"m{i}", i) for i in range(700)]
    messages = spark.createDataFrame(rows, "msg_key string, msg_value string, seq long").repartition(6)
    publish_messages(messages, f"{scratch}/topic", order="seq", writers=3)
    by_key = defaultdict(list)
    for r in spark.read.parquet(f"{scratch}/topic").select("msg_key", "seq", F.input_file_name().alias("file")).collect():
        by_key[r["msg_key"]].append((r["file"], r["seq"]))
    assert len(by_key) == 7
    for found in by_key.values():
        assert len({f for f, _ in found}) == 1 and [s for _, s in found] == sorted(s for _, s in found) and len(found) == 100


def test_a_snapshot_is_written_once(spark, data_dir, scratch):
    first = store_jobs.metrics_store_upsert(spark, f"{data_dir}/sf0.001", f"{scratch}/snapshot")
    files = set(first.inputFiles())
    again = store_jobs.metrics_store_upsert(spark, f"{data_dir}/sf0.001", f"{scratch}/snapshot")
    assert set(again.inputFiles()) == files and again.count() == again.select("store_key").distinct().count()
