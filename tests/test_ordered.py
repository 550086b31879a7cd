import datetime as dt
import random

from pyspark.sql import functions as F

from tripscope.operators import ordered

T0 = dt.datetime(2026, 3, 2)


def frame(spark, n=500, seed=3):
    rng = random.Random(seed)
    rows = [(i, T0 + dt.timedelta(seconds=rng.randint(0, 50)), rng.randint(0, 10**6)) for i in range(n)]
    return rows, spark.createDataFrame(rows, "k int, t timestamp, v int")


def test_previous_matches_sorted_scan(spark):
    rows, df = frame(spark)
    got = {r["k"]: r["prev"] for r in ordered.with_previous(df, ["t", "k"], "v", "prev", buckets=7).collect()}
    expected, prev = {}, None
    for k, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[k] = prev
        prev = v
    assert got == expected


def test_running_max_before_matches_sorted_scan(spark):
    rows, df = frame(spark)
    got = {r["k"]: r["m"] for r in ordered.with_running_max_before(df, ["t", "k"], "v", "m", buckets=5).collect()}
    expected, best = {}, None
    for k, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        expected[k] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_row_number_and_first_n(spark):
    rows, df = frame(spark)
    got = {r["k"]: r["n"] for r in ordered.with_row_number(df, ["t", "k"], "n", buckets=6).collect()}
    expected = {k: i + 1 for i, (k, _, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
    top = ordered.first_n(df, [F.col("t"), F.col("k")], 10, "n").collect()
    assert sorted(r["n"] for r in top) == list(range(1, 11))
    assert {r["k"] for r in top} == {k for k, n in expected.items() if n <= 10}


def test_previous_in_group_spans_buckets(spark):
    rows = [("a", T0 + dt.timedelta(minutes=20 * i), float(i)) for i in range(10)] + [("b", T0, 100.0)]
    df = spark.createDataFrame(rows, "g string, t timestamp, v double")
    got = {(r["g"], r["t"]): r["p"] for r in ordered.with_previous_in_group(df, ["g"], "t", "v", "p").collect()}
    assert got[("a", T0)] is None and got[("b", T0)] is None
    assert all(got[("a", T0 + dt.timedelta(minutes=20 * i))] == float(i - 1) for i in range(1, 10))
