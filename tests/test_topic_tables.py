"""The topic jobs against a row-by-row model on the small landed tables."""

import pytest
from pyspark.sql import functions as F

from tests import plain_model
from tripscope.plans import topic_jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def landed(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = spark.read.parquet(f"{folder}/trip_messages.parquet").select(
        "topic_partition", "msg_offset", "msg_value", "publish_time"
    ).collect()
    messages = {}
    for r in rows:
        messages[(r["topic_partition"], r["msg_offset"])] = r
    return folder, messages


def test_parse_outcomes_match_model(spark, landed):
    folder, messages = landed
    got = {
        (r["topic_partition"], r["msg_offset"]): r
        for r in topic_jobs.parse_trip_messages(spark, folder).collect()
    }
    assert got.keys() == messages.keys()
    for key, msg in messages.items():
        reason, trip = plain_model.parse_message(msg["msg_value"])
        row = got[key]
        assert row["reject_reason"] == reason, msg["msg_value"]
        if trip:
            assert row["trip_id"] == trip["trip_id"]
            assert row["region_id"] == trip["region_id"]
            assert row["event_time"] == trip["event_time"]
            assert row["duration"] == trip["duration"]
            assert row["fare"] == pytest.approx(trip["fare"]) if trip["fare"] is not None else row["fare"] is None


def test_window_metrics_match_model(spark, landed):
    folder, messages = landed
    trips = [t for _, t in (plain_model.parse_message(m["msg_value"]) for m in messages.values()) if t]
    expected = plain_model.window_metrics(trips)
    got = {(r["region_id"], r["window_start"]): r for r in topic_jobs.window_metrics(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        row = got[key]
        assert row["trip_count"] == values[0]
        assert (row["avg_fare"], row["total_distance"], row["avg_duration"], row["p50_duration"], row["p95_duration"]) == pytest.approx(values[1:])


def test_split_laws(spark, landed):
    folder, messages = landed
    accepted = topic_jobs.accepted_trips(spark, folder)
    rejected = topic_jobs.rejected_messages(spark, folder)
    assert accepted.count() + rejected.count() == len(messages)
    keys = accepted.select("topic_partition", "msg_offset").intersect(rejected.select("topic_partition", "msg_offset"))
    assert keys.count() == 0
    total = topic_jobs.window_metrics(spark, folder).agg(F.sum("trip_count")).first()[0]
    assert total == accepted.count()
    share = topic_jobs.region_distribution(spark, folder).agg(F.sum("share_pct")).first()[0]
    assert share == pytest.approx(100.0)
    counts = topic_jobs.parse_outcome_counts(spark, folder).agg(F.sum("messages")).first()[0]
    assert counts == len(messages)


def test_closed_windows_are_window_metrics_before_cutoff(spark, landed):
    folder, _ = landed
    closed = topic_jobs.closed_window_metrics(spark, folder)
    everything = topic_jobs.window_metrics(spark, folder)
    cutoff = topic_jobs.accepted_trips(spark, folder).agg(F.max("event_time")).first()[0]
    import datetime as dt

    expected = everything.where(F.col("window_end") <= F.lit(cutoff - dt.timedelta(minutes=5)))
    assert closed.exceptAll(expected).count() == 0
    assert expected.exceptAll(closed).count() == 0


def test_rollup_matches_hourly(spark, landed):
    folder, _ = landed
    hourly = {(r[0], r[1]): r for r in topic_jobs.hourly_window_metrics(spark, folder).collect()}
    rolled = {(r[0], r[1]): r for r in topic_jobs.minute_to_hour_rollup(spark, folder).collect()}
    assert hourly.keys() == rolled.keys()
    for key, row in hourly.items():
        assert tuple(rolled[key]) == tuple(row)
