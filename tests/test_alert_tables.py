"""Alert evaluation on the landed samples against a plain-Python evaluator."""

import datetime as dt
import json
import math
from collections import defaultdict


from tripscope.plans import monitoring_jobs

STEP = dt.timedelta(seconds=15)
LOOKBACK = dt.timedelta(minutes=5)


def _canon(labels):
    return json.dumps(labels, sort_keys=True, separators=(",", ":"))


def _group(labels, names):
    return _canon({k: labels[k] for k in sorted(names) if k in labels})


def _bound(le):
    return math.inf if le in ("+Inf", "Inf") else float(le)


def _p95(buckets):
    total = buckets.get(math.inf)
    if not total or total <= 0:
        return None
    rank = 0.95 * total
    ordered = sorted(buckets.items())
    finite = [le for le, _ in ordered if le != math.inf]
    prev_le, prev_c = 0.0, 0.0
    for le, c in ordered:
        if c >= rank:
            return max(finite) if le == math.inf else prev_le + (le - prev_le) * (rank - prev_c) / (c - prev_c)
        prev_le, prev_c = le, c
    return None


def _holds(value, op, threshold):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return False
    return {">": value > threshold, "<": value < threshold, "==": value == threshold}[op]


def evaluate(samples, rules):
    series = defaultdict(dict)
    for r in samples:
        labels = json.loads(r["labels"])
        series[(r["metric"], _canon(labels))][r["ts"].replace(tzinfo=None)] = r["value"]
    all_ts = [ts for points in series.values() for ts in points]
    first = min(all_ts)
    first = first + (-(first - dt.datetime(1970, 1, 1)) % STEP)
    last = max(all_ts)
    times = []
    t = first
    while t <= last:
        times.append(t)
        t += STEP
    out = []
    for rule in rules:
        matchers = json.loads(rule["matchers"])
        chosen = {}
        for (metric, key), points in series.items():
            labels = json.loads(key)
            if metric == rule["metric"] and all(labels.get(k) == v for k, v in matchers.items()):
                chosen[key] = sorted(points.items())
        deltas = {}
        for key, points in chosen.items():
            deltas[key] = [
                (ts, v if v < prev else v - prev) for (_, prev), (ts, v) in zip(points, points[1:])
            ]
        measure = rule["measure"]
        values = defaultdict(dict)
        for t in times:
            low = t - LOOKBACK
            if measure in ("value", "sum"):
                sums = defaultdict(float)
                for key, points in chosen.items():
                    inside = [(ts, v) for ts, v in points if low < ts <= t]
                    if not inside:
                        continue
                    labels = json.loads(key)
                    group = key if measure == "value" else _group(labels, ["instance"])
                    sums[group] += inside[-1][1]
                for group, v in sums.items():
                    values[group][t] = v
            elif measure == "rate_5m":
                for key, ds in deltas.items():
                    inside = [d for ts, d in ds if low < ts <= t]
                    if inside:
                        values[key][t] = sum(inside) / 300.0
            elif measure == "p95_5m":
                buckets = defaultdict(lambda: defaultdict(float))
                for key, ds in deltas.items():
                    labels = json.loads(key)
                    inside = [d for ts, d in ds if low < ts <= t]
                    if inside:
                        buckets[_group(labels, ["endpoint", "instance"])][_bound(labels["le"])] += sum(inside)
                for group, b in buckets.items():
                    values[group][t] = _p95(b)
            elif measure == "ratio_5xx_5m":
                errors, totals = defaultdict(float), defaultdict(float)
                seen = set()
                for key, ds in deltas.items():
                    labels = json.loads(key)
                    inside = [d for ts, d in ds if low < ts <= t]
                    if not inside:
                        continue
                    group = _group(labels, ["instance"])
                    seen.add(group)
                    totals[group] += sum(inside)
                    if labels.get("status", "").startswith("5"):
                        errors[group] += sum(inside)
                for group in seen:
                    values[group][t] = errors[group] / totals[group] if totals[group] != 0 else None
        for group, by_time in values.items():
            start = None
            prev = None
            for t in times:
                v = by_time.get(t)
                if t in by_time and _holds(v, rule["op"], rule["threshold"]):
                    if prev is None or t - prev != STEP:
                        start = t
                    state = "pending" if (t - start).total_seconds() < rule["hold_seconds"] else "firing"
                    out.append((rule["alert"], group, t, state, start))
                    prev = t
    return out


def test_alerts_match_plain_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    samples = spark.read.parquet(f"{folder}/metric_samples.parquet").collect()
    rules = spark.read.parquet(f"{folder}/alert_rules.parquet").collect()
    expected = sorted(evaluate(samples, rules))
    got = sorted(
        (r["alert"], r["group_labels"], r["ts"], r["state"], r["run_start"])
        for r in monitoring_jobs.alert_evaluation(spark, folder).collect()
    )
    assert got == expected
    assert any(state == "firing" for *_, state, _ in expected)
