import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region
from tripscope.operators import measures, windows
from tripscope.schemas import TRIP

T0 = dt.datetime(2025, 8, 17, 6, 0, 0)


def trips(spark, rows):
    return spark.createDataFrame(
        [(f"trip_{i:03d}", 5, T0 + dt.timedelta(seconds=i), fare, duration, distance) for i, (fare, duration, distance) in enumerate(rows)],
        TRIP,
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], (0, 0.0, 0.0, 0.0, 0.0, 0.0)),
        ([(10.5, 120, 5.5)], (1, 10.5, 5.5, 120.0, 120.0, 120.0)),
        ([(10.0, 100, 5.0), (20.0, 200, 10.0)], (2, 15.0, 15.0, 150.0, 100.0, 200.0)),
        ([(10.0, 100, 5.0), (None, None, None)], (2, 5.0, 5.0, 50.0, 100.0, 100.0)),
        ([(None, None, None)], (1, 0.0, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_summary_measures(spark, rows, expected):
    out = measures.summarize_trips(trips(spark, rows)).collect()
    assert len(out) == 1
    assert tuple(out[0]) == pytest.approx(expected)


def test_percentiles_are_nearest_rank(spark):
    durations = [5, 1, 4, 2, 3, 10, 9, 8, 7, 6]
    out = measures.summarize_trips(trips(spark, [(1.0, d, 1.0) for d in durations])).first()
    assert out["p50_duration"] == 5.0
    assert out["p95_duration"] == 10.0


def test_window_metrics_groups_clamped_region_and_minute(spark):
    rows = [
        ("a", 4, dt.datetime(2025, 8, 17, 6, 0, 5), 20.0, 825, 5.0),
        ("b", -4, dt.datetime(2025, 8, 17, 6, 0, 59, 999999), 17.55, 1326, 5.2),
        ("c", 4, dt.datetime(2025, 8, 17, 6, 1, 0), 1.0, 60, 1.0),
    ]
    df = spark.createDataFrame(rows, TRIP)
    out = {(r["region_id"], r["window_start"]): r for r in measures.window_metrics(df).collect()}
    first = out[(4, dt.datetime(2025, 8, 17, 6, 0))]
    assert first["trip_count"] == 2
    assert first["window_end"] == dt.datetime(2025, 8, 17, 6, 1)
    assert first["avg_fare"] == pytest.approx(18.775)
    assert first["total_distance"] == pytest.approx(10.2)
    assert first["avg_duration"] == pytest.approx(1075.5)
    assert (first["p50_duration"], first["p95_duration"]) == (825.0, 1326.0)
    assert out[(4, dt.datetime(2025, 8, 17, 6, 1))]["trip_count"] == 1


def test_region_clamp(spark):
    raw = [None, 0, -1, -7, 101, 999, -999, -2147483648, 5]
    df = spark.createDataFrame([(r,) for r in raw], "r int")
    got = [row[0] for row in df.select(normalize_region(F.col("r"))).collect()]
    assert got == [-1, 1, 1, 7, 100, 100, 100, 1, 5]


def test_rollup_equals_direct_hourly(spark):
    rows = []
    for i in range(400):
        duration = None if i % 13 == 0 else 60 + (i * 37) % 500
        fare = None if i % 11 == 0 else float(i % 50) + 0.25
        rows.append((f"t{i}", i % 3 - 1, T0 + dt.timedelta(seconds=i * 23), fare, duration, float(i % 7)))
    df = spark.createDataFrame(rows, TRIP)
    direct = {(r[0], r[1]): r for r in measures.window_metrics(df, "1 hour").collect()}
    rolled = {(r[0], r[1]): r for r in windows.rollup_partials(windows.minute_partials(df), "1 hour").collect()}
    assert direct.keys() == rolled.keys()
    for key, row in direct.items():
        assert rolled[key]["window_end"] == row["window_end"]
        assert tuple(rolled[key]) == tuple(row)


def test_p99_column(spark):
    df = trips(spark, [(1.0, d, 1.0) for d in range(1, 201)])
    row = measures.window_metrics(df, "1 hour", percentiles=(0.5, 0.95, 0.99)).first()
    assert (row["p50_duration"], row["p95_duration"], row["p99_duration"]) == (100.0, 190.0, 198.0)


def test_merging_two_partial_states(spark):
    rows = [
        ("trip_001", 5, dt.datetime(2025, 8, 17, 6, 0, 5), 10.0, 100, 5.0),
        ("trip_002", 5, dt.datetime(2025, 8, 17, 6, 30, 5), 20.0, 200, 10.0),
    ]
    partials = windows.minute_partials(spark.createDataFrame(rows, TRIP))
    assert partials.count() == 2
    merged = windows.rollup_partials(partials, "1 hour").first()
    assert tuple(merged)[3:] == (2, 15.0, 15.0, 150.0, 100.0, 200.0)


def test_sums_lose_no_value_and_never_overflow(spark):
    cases = {1: [1e30, 10.0], 2: [9e28, 9e28], 3: [1e-10, 1e-10], 4: [0.1, 0.2], 5: [float("inf"), 1.0]}
    rows = [(k, dt.datetime(2026, 3, 2, 0, 0, 5), v, 60, v) for k, values in cases.items() for v in values]
    trips = spark.createDataFrame(rows, "region_id int, event_time timestamp, fare double, duration int, distance double")
    direct = {r["region_id"]: r for r in measures.window_metrics(trips).collect()}
    merged = {r["region_id"]: r for r in windows.rollup_partials(windows.minute_partials(trips)).collect()}
    for region, values in cases.items():
        for found in (direct[region], merged[region]):
            assert found["avg_fare"] == pytest.approx(sum(values) / 2, rel=1e-15)
            assert found["total_distance"] == pytest.approx(sum(values), rel=1e-15)
