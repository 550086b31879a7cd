"""Histogram quantiles on the landed samples against a plain-Python computation."""

import json
from collections import defaultdict

import pytest

from tripscope.plans import monitoring_jobs

METRIC = "http_request_duration_seconds_bucket"


def _bound(le):
    return float("inf") if le in ("+Inf", "Inf", "+inf", "inf") else float(le)


def _quantile(buckets, q):
    ordered = sorted(buckets.items())
    total = buckets.get(float("inf"))
    rank = q * total
    finite = [le for le, _ in ordered if le != float("inf")]
    prev_le, prev_c = 0.0, 0.0
    for le, c in ordered:
        if c >= rank:
            if le == float("inf"):
                return max(finite)
            return prev_le + (le - prev_le) * (rank - prev_c) / (c - prev_c)
        prev_le, prev_c = le, c
    return None


@pytest.fixture(scope="module")
def increases(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = spark.read.parquet(f"{folder}/metric_samples.parquet").where(f"metric = '{METRIC}'").collect()
    series = defaultdict(dict)
    for r in rows:
        labels = json.loads(r["labels"])
        series[json.dumps(labels, sort_keys=True, separators=(",", ":"))][r["ts"].replace(tzinfo=None)] = r["value"]
    per = defaultdict(float)
    for key, points in series.items():
        labels = json.loads(key)
        prev = None
        for ts in sorted(points):
            value = points[ts]
            if prev is not None:
                delta = value if value < prev else value - prev
                window = ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)
                per[(key, window)] = per[(key, window)] + delta
            prev = value
    return folder, per


def _grouped(per, keep):
    out = defaultdict(lambda: defaultdict(float))
    for (key, window), c in per.items():
        labels = json.loads(key)
        le = _bound(labels.pop("le"))
        group = {k: v for k, v in labels.items() if keep is None or k in keep}
        out[(json.dumps(group, sort_keys=True, separators=(",", ":")), window)][le] += c
    return {k: v for k, v in out.items() if v.get(float("inf"), 0) > 0}


def test_per_series_group(spark, increases):
    folder, per = increases
    expected = _grouped(per, None)
    got = {(r["group_labels"], r["window_start"], r["q"]): r["value"] for r in monitoring_jobs.histogram_quantile(spark, folder).collect()}
    assert {(g, w) for g, w, _ in got} == set(expected)
    for (group, window), buckets in expected.items():
        for q in (0.5, 0.95, 0.99):
            assert got[(group, window, q)] == pytest.approx(_quantile(buckets, q))


def test_across_instances(spark, increases):
    folder, per = increases
    expected = _grouped(per, {"endpoint"})
    got = {(r["endpoint"], r["window_start"]): r for r in monitoring_jobs.api_latency_quantiles(spark, folder).collect()}
    assert {(json.loads(g)["endpoint"], w) for g, w in expected} == set(got)
    for (group, window), buckets in expected.items():
        row = got[(json.loads(group)["endpoint"], window)]
        assert (row["p50"], row["p95"], row["p99"]) == pytest.approx(
            (_quantile(buckets, 0.5), _quantile(buckets, 0.95), _quantile(buckets, 0.99))
        )
