"""Order-dependent topic jobs against a sorted scan in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from tests import plain_model
from tripscope.plans import topic_jobs

WATERMARK_LAG = dt.timedelta(minutes=5, milliseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def accepted(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = topic_jobs.accepted_trips(spark, folder).collect()
    return folder, rows


def _minute_end(when):
    return when.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)


def test_lateness_audit(spark, accepted):
    folder, rows = accepted
    expected, seen = {}, None
    for r in sorted(rows, key=lambda r: (r["publish_time"], r["topic_partition"], r["msg_offset"])):
        mark = None if seen is None else seen - WATERMARK_LAG
        late = mark is not None and r["event_time"] < mark
        lateness = (mark - r["event_time"]) // dt.timedelta(milliseconds=1) if late else 0
        end = _minute_end(r["event_time"])
        drop = mark is not None and end - dt.timedelta(milliseconds=1) <= mark
        expected[(r["topic_partition"], r["msg_offset"])] = (mark, late, lateness, end, drop)
        seen = r["event_time"] if seen is None else max(seen, r["event_time"])
    got = topic_jobs.lateness_audit(spark, folder).collect()
    assert len(got) == len(expected)
    for g in got:
        assert (g["watermark"], g["is_late"], g["lateness_ms"], g["window_end"], g["would_drop"]) == expected[
            (g["topic_partition"], g["msg_offset"])
        ]
    impact = {(r["region_id"], r["window_start"]): r for r in topic_jobs.late_row_window_impact(spark, folder).collect()}
    totals, late, dropped = Counter(), Counter(), Counter()
    for r in rows:
        key = (plain_model.clamp(r["region_id"]), r["event_time"].replace(second=0, microsecond=0))
        mark, is_late, _, _, drop = expected[(r["topic_partition"], r["msg_offset"])]
        totals[key] += 1
        late[key] += is_late
        dropped[key] += drop
    windows = {k for k, v in dropped.items() if v}
    assert set(impact) == windows
    for key in windows:
        row = impact[key]
        assert (row["trip_count"], row["late_trips"], row["dropped_trips"]) == (totals[key], late[key], dropped[key])
        assert row["dropped_share"] == pytest.approx(dropped[key] / totals[key])


def test_gaps(spark, accepted):
    folder, rows = accepted
    ordered = sorted(rows, key=lambda r: (r["event_time"], r["topic_partition"], r["msg_offset"]))
    expected, prev = {}, None
    for r in ordered:
        gap = 0.0 if prev is None else (r["event_time"] - prev).total_seconds()
        expected[(r["topic_partition"], r["msg_offset"])] = gap / 2.0
        prev = r["event_time"]
    got = topic_jobs.interarrival_gaps(spark, folder, speed=2.0).collect()
    assert {(g["topic_partition"], g["msg_offset"]): g["gap_seconds"] for g in got} == pytest.approx(expected)

    times = sorted({r["event_time"] for r in rows})
    limit = dt.timedelta(minutes=5)
    gaps = [(a, b) for a, b in zip(times, times[1:]) if b - a > limit]
    got_gaps = sorted((g["gap_start"], g["gap_end"]) for g in topic_jobs.data_gaps(spark, folder).collect())
    assert got_gaps == gaps


def test_dedupe_keeps_first_arrival(spark, accepted):
    folder, rows = accepted
    first = {}
    for r in sorted(rows, key=lambda r: (r["publish_time"], r["topic_partition"], r["msg_offset"])):
        first.setdefault(r["trip_id"], (r["topic_partition"], r["msg_offset"]))
    got = {g["trip_id"]: (g["topic_partition"], g["msg_offset"]) for g in topic_jobs.dedupe_trips(spark, folder).collect()}
    assert got == first
