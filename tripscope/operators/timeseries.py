"""Operators over scraped metric samples: series selection, counter increases
and rates with resets, sums by label, histogram quantiles and error ratios.

A series is a metric name plus its label set. Labels arrive as JSON object
text in any key order; they are parsed to a map and rendered canonically
(compact JSON, names ascending), and repeated samples of a series at one scrape
time count once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.times import interval_seconds
from tripscope.operators.ordered import with_previous_in_group
from tripscope.session import max_instant

COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")
LABEL_MAP = T.MapType(T.StringType(), T.StringType())
SERIES = ["metric", "labels"]


def canonical_labels(labels: Column) -> Column:
    """Compact JSON object text of a label map, names ascending."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(labels))))


def prepare_samples(samples: DataFrame) -> DataFrame:
    """Parse label sets, render them canonically and drop repeated samples.

    Output: ``metric``, ``labels`` (canonical text), ``label_map``, ``ts``, ``value``.
    """
    canonical = samples.select(
        "metric",
        canonical_labels(F.from_json("labels", LABEL_MAP)).alias("labels"),
        F.col("ts").cast("timestamp").alias("ts"),
        F.col("value").cast("double").alias("value"),
    )
    # Grouping on the canonical series and time with a fixed-width value buffer
    # plans as a hash aggregate; the label map is read back from the canonical text.
    once = canonical.groupBy("metric", "labels", "ts").agg(F.any_value("value").alias("value"))
    return once.select("metric", F.from_json("labels", LABEL_MAP).alias("label_map"), "labels", "ts", "value")


def is_counter(metric: Column) -> Column:
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | metric.endswith(suffix)
    return cond


def counter_deltas(samples: DataFrame) -> DataFrame:
    """Per counter series, each sample after the first with its ``delta``: the
    rise since the previous sample, or the value itself after a reset."""
    counters = samples.where(is_counter(F.col("metric")))
    prev = with_previous_in_group(counters, SERIES, "ts", "value", "_prev")
    delta = F.when(F.col("value") < F.col("_prev"), F.col("value")).otherwise(F.col("value") - F.col("_prev"))
    return prev.where(F.col("_prev").isNotNull()).withColumn("delta", delta).drop("_prev")


def counter_increase(samples: DataFrame, range_: str = "1 minute") -> DataFrame:
    """Sum of deltas per series and epoch-aligned window of the later sample."""
    deltas = counter_deltas(samples)
    return deltas.groupBy(*SERIES, F.window("ts", range_).getField("start").alias("window_start")).agg(
        F.sum("delta").alias("increase")
    )


def counter_rate(samples: DataFrame, range_: str = "5 minutes", step: str | None = None) -> DataFrame:
    """Per-second rate per series over sliding windows of ``range_`` every ``step``.

    A delta counts in every window holding its later sample.
    """
    deltas = counter_deltas(samples)
    windows = F.window("ts", range_, step or range_)
    return deltas.groupBy(*SERIES, windows.getField("start").alias("window_start")).agg(
        (F.sum("delta") / F.lit(interval_seconds(range_))).alias("rate")
    )


def label(name: str) -> Column:
    return F.col("label_map").getItem(name)


def matches(matchers: Mapping[str, object]) -> Column:
    """Label matchers: a plain string must equal the label value; a pair
    ``("=~", pattern)`` must match the whole value. A missing label is empty text."""
    cond = F.lit(True)
    for name, rule in matchers.items():
        value = F.coalesce(label(name), F.lit(""))
        if isinstance(rule, tuple) and len(rule) == 2 and rule[0] == "=~":
            cond = cond & value.rlike(f"^(?:{rule[1]})$")
        else:
            cond = cond & (value == F.lit(str(rule)))
    return cond


def latest_series_values(
    samples: DataFrame, metric: str, matchers: Mapping[str, object] | None = None, at=None, lookback: str = "5 minutes"
) -> DataFrame:
    """Latest sample in ``(at - lookback, at]`` of each matching series.

    ``at`` defaults to the greatest scrape time of the samples.
    """
    chosen = samples.where(F.col("metric") == F.lit(metric)).where(matches(matchers or {}))
    until = max_instant(samples, "ts") if at is None else F.lit(at).cast("timestamp")
    ranged = chosen.where((F.col("ts") > until - F.expr(f"INTERVAL {lookback}")) & (F.col("ts") <= until))
    latest = F.max_by(F.struct("ts", "value"), "ts")
    return ranged.groupBy(*SERIES).agg(latest.alias("_l")).select(
        "metric", "labels", F.col("_l.ts").alias("ts"), F.col("_l.value").alias("value")
    )


def group_labels(names: Sequence[str]) -> Column:
    """Compact JSON of the chosen labels that are present, names ascending."""
    if not names:
        return F.lit("{}")
    entries = F.array(*[F.struct(F.lit(n).alias("key"), label(n).alias("value")) for n in sorted(names)])
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    return F.to_json(F.map_from_entries(present))


def sum_by(samples: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum of a metric's samples at each scrape time, per combination of ``by`` labels."""
    chosen = samples.where(F.col("metric") == F.lit(metric))
    return chosen.groupBy(
        "metric", group_labels(by).alias("group_labels"), *[label(n).alias(f"_by_{n}") for n in by], "ts"
    ).agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("series")).select(
        "metric", "group_labels", "ts", "value", "series"
    )


def le_value(le: Column) -> Column:
    """Numeric bucket bound; ``+Inf`` sorts last."""
    return F.when(F.lower(le).isin("+inf", "inf"), F.lit(float("inf"))).otherwise(le.try_cast("double"))


def quantile_from_buckets(buckets: Column, q: float) -> Column:
    """Interpolated quantile from an array of ``struct(le, c)`` cumulative counts.

    Sorted by bound, ``+Inf`` last; total is the ``+Inf`` count; the answer is in
    the first bucket whose count reaches ``q * total``: the highest finite bound
    if that is ``+Inf``, else a linear interpolation inside the bucket, from 0
    for the first.
    """
    b = F.array_sort(buckets)
    total = bucket_total(b)
    rank = F.lit(float(q)) * total
    pos = F.array_position(F.transform(b, lambda x: x["c"] >= rank), True)
    finite = F.filter(b, lambda x: x["le"] != F.lit(float("inf")))
    highest_finite = F.array_max(F.transform(finite, lambda x: x["le"]))
    hit = F.element_at(b, pos.cast("int"))
    prev = F.when(pos > 1, F.element_at(b, (pos - 1).cast("int")))
    lower = F.coalesce(prev["le"], F.lit(0.0))
    c_prev = F.coalesce(prev["c"], F.lit(0.0))
    inside = lower + (hit["le"] - lower) * (rank - c_prev) / (hit["c"] - c_prev)
    return F.when(pos > 0, F.when(hit["le"] == F.lit(float("inf")), highest_finite).otherwise(inside))


def bucket_total(buckets: Column) -> Column:
    inf = F.filter(buckets, lambda x: x["le"] == F.lit(float("inf")))
    return F.element_at(F.transform(inf, lambda x: x["c"]), 1)


def histogram_quantiles(
    samples: DataFrame,
    metric: str = "http_request_duration_seconds_bucket",
    qs: Sequence[float] = (0.5, 0.95, 0.99),
    size: str = "5 minutes",
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Quantiles per group and window from summed bucket increases.

    Groups are all labels except ``le`` unless ``by`` names the labels to keep
    (summing across the others first). The bucket array per group and window
    has one entry per bound, so it stays small.
    """
    deltas = counter_deltas(samples.where(F.col("metric") == F.lit(metric)))
    if by is None:
        group = F.to_json(F.map_from_entries(F.array_sort(F.filter(F.map_entries("label_map"), lambda e: e["key"] != F.lit("le")))))
    else:
        group = group_labels(by)
    per_le = deltas.groupBy(
        group.alias("group_labels"),
        F.window("ts", size).getField("start").alias("window_start"),
        le_value(label("le")).alias("le"),
    ).agg(F.sum("delta").alias("c"))
    per_group = per_le.where(F.col("le").isNotNull()).groupBy("group_labels", "window_start").agg(
        F.collect_list(F.struct("le", "c")).alias("buckets")
    )
    per_group = per_group.where(bucket_total(F.col("buckets")) > 0)
    return per_group.select(
        "group_labels",
        "window_start",
        *[quantile_from_buckets(F.col("buckets"), q).alias(f"q{i}") for i, q in enumerate(qs)],
    )


def error_ratio(samples: DataFrame, size: str = "5 minutes", metric: str = "http_requests_total") -> DataFrame:
    """5xx increase over all increase per instance and window; sums before dividing."""
    deltas = counter_deltas(samples.where(F.col("metric") == F.lit(metric)))
    is_5xx = F.coalesce(label("status").startswith("5"), F.lit(False))
    return deltas.groupBy(
        label("instance").alias("instance"), F.window("ts", size).getField("start").alias("window_start")
    ).agg(
        F.sum(F.when(is_5xx, F.col("delta")).otherwise(F.lit(0.0))).alias("errors"),
        F.sum("delta").alias("total"),
    ).withColumn("ratio", F.when(F.col("total") != 0, F.col("errors") / F.col("total")))
