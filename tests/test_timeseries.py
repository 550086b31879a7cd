import datetime as dt

import pytest

from tripscope.operators import alerts, timeseries

T0 = dt.datetime(2026, 3, 5, 0, 0, 0)
SAMPLE = "metric string, labels string, ts timestamp, value double"


def samples(spark, rows):
    return timeseries.prepare_samples(spark.createDataFrame(rows, SAMPLE))


def test_counter_increase_and_rate_with_reset(spark):
    rows = [("req_total", '{"b":"2","a":"1"}', T0 + dt.timedelta(seconds=s), v) for s, v in [(0, 10.0), (15, 25.0), (30, 5.0), (45, 20.0)]]
    rows.append(("req_total", '{"a":"1","b":"2"}', T0 + dt.timedelta(seconds=45), 20.0))
    df = samples(spark, rows)
    inc = timeseries.counter_increase(df, "1 minute").collect()
    assert len(inc) == 1 and inc[0]["increase"] == 35.0 and inc[0]["labels"] == '{"a":"1","b":"2"}'
    rate = timeseries.counter_rate(df, "1 minute").collect()
    assert rate[0]["rate"] == pytest.approx(35 / 60)


def test_counter_deltas_cross_hour_buckets(spark):
    rows = [("c_total", "{}", T0 + dt.timedelta(minutes=50 + 5 * i), float(i * 10)) for i in range(6)]
    deltas = timeseries.counter_deltas(samples(spark, rows)).collect()
    assert sorted(r["delta"] for r in deltas) == [10.0] * 5


def test_histogram_quantile_interpolates(spark):
    buckets = {"0.1": 50.0, "0.5": 90.0, "1.0": 100.0, "+Inf": 100.0}
    rows = []
    for le, count in buckets.items():
        labels = f'{{"le":"{le}","endpoint":"/x"}}'
        rows.append(("lat_bucket", labels, T0, 0.0))
        rows.append(("lat_bucket", labels, T0 + dt.timedelta(seconds=15), count))
    out = timeseries.histogram_quantiles(samples(spark, rows), "lat_bucket", (0.5, 0.95), "5 minutes").first()
    assert out["q0"] == pytest.approx(0.1)
    assert out["q1"] == pytest.approx(0.75)
    assert out["group_labels"] == '{"endpoint":"/x"}'


def test_error_ratio_sums_before_dividing(spark):
    rows = []
    for status, rise in [("200", 90.0), ("500", 10.0)]:
        labels = f'{{"instance":"api","status":"{status}"}}'
        rows += [("http_requests_total", labels, T0, 0.0), ("http_requests_total", labels, T0 + dt.timedelta(seconds=15), rise)]
    out = timeseries.error_ratio(samples(spark, rows)).first()
    assert (out["errors"], out["total"], out["ratio"]) == (10.0, 100.0, pytest.approx(0.1))


def test_latest_values_and_matchers(spark):
    rows = [
        ("up", '{"job":"api","instance":"a"}', T0, 1.0),
        ("up", '{"job":"api","instance":"a"}', T0 + dt.timedelta(seconds=15), 0.0),
        ("up", '{"job":"worker","instance":"b"}', T0 + dt.timedelta(seconds=15), 1.0),
        ("up", '{"job":"apix","instance":"c"}', T0 + dt.timedelta(seconds=15), 1.0),
    ]
    df = samples(spark, rows)
    exact = timeseries.latest_series_values(df, "up", {"job": "api"}).collect()
    assert [(r["labels"], r["value"]) for r in exact] == [('{"instance":"a","job":"api"}', 0.0)]
    regex = timeseries.latest_series_values(df, "up", {"job": ("=~", "api|worker")}).collect()
    assert len(regex) == 2


def test_sum_by_label_keeps_nan(spark):
    rows = [
        ("mem", '{"job":"a","i":"1"}', T0, 1.0),
        ("mem", '{"job":"a","i":"2"}', T0, 2.0),
        ("mem", '{"job":"b","i":"3"}', T0, float("nan")),
        ("mem", '{"i":"4"}', T0, 5.0),
    ]
    out = {r["group_labels"]: r for r in timeseries.sum_by(samples(spark, rows), "mem", ["job"]).collect()}
    assert out['{"job":"a"}']["value"] == 3.0 and out['{"job":"a"}']["series"] == 2
    assert out['{"job":"b"}']["value"] != out['{"job":"b"}']["value"]
    assert out["{}"]["value"] == 5.0


def test_alert_pending_then_firing_then_cleared(spark):
    rows = []
    for s in range(0, 121, 15):
        rows.append(("consumer_lag", '{"instance":"b","topic":"events","partition":"0"}', T0 + dt.timedelta(seconds=s), 1500.0))
    rows.append(("consumer_lag", '{"instance":"b","topic":"events","partition":"0"}', T0 + dt.timedelta(seconds=135), 0.0))
    rows.append(("up", '{"job":"api"}', T0 + dt.timedelta(seconds=600), 1.0))
    rules = spark.createDataFrame(
        [("lag_high", "consumer_lag", '{"topic":"events"}', "value", ">", 1000.0, 120, "warning", "broker", "consumer")],
        "alert string, metric string, matchers string, measure string, op string, threshold double, hold_seconds int, severity string, service string, component string",
    )
    out = alerts.evaluate_alerts(samples(spark, rows), rules).orderBy("ts").collect()
    states = [(int((r["ts"] - T0).total_seconds()), r["state"]) for r in out]
    assert states[0] == (0, "pending")
    assert (120, "firing") in states
    assert all(s < 135 for s, _ in states)
    assert all(state == "pending" for s, state in states if s < 120)
    grouped = alerts.group_alerts(alerts.evaluate_alerts(samples(spark, rows), rules)).first()
    assert grouped["firing_samples"] == 1 and grouped["instances"] == 1
