"""Alert rule evaluation over metric samples, and notification grouping.

Rules come from a table: the metric a rule reads, label matchers, the measure
(``value``, ``sum``, ``rate_5m``, ``p95_5m`` or ``ratio_5xx_5m``), a comparison
and threshold, how long the condition must hold, and the labels the alert
carries. Rules are evaluated every 15 seconds from the first to the last scrape.

A counter delta at time ``ts`` falls in the lookback range ``(t - 5 min, t]`` of
the 20 evaluation times ``t = ts, ts + 15 s, ...``, so it is expanded to those
times. A gauge sample only counts until the series' next one, so it is expanded to
the times in between, which is one time for gapless scrapes. Every measure is then
a grouped aggregate per evaluation time. Runs of consecutive true evaluations are found with a
gaps-and-islands scan per rule and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.ordered import with_previous_in_group
from tripscope.session import max_instant, min_instant
from tripscope.operators.timeseries import (
    LABEL_MAP,
    bucket_total,
    group_labels,
    le_value,
    quantile_from_buckets,
)

EVAL_STEP_SECONDS = 15
LOOKBACK_SECONDS = 300
MEASURES = ("value", "sum", "rate_5m", "p95_5m", "ratio_5xx_5m")
RULE_LABELS = ["severity", "service", "component"]


def prepare_rules(rules: DataFrame) -> DataFrame:
    """Rules with their matchers parsed to a label map."""
    return rules.select(
        "alert", F.col("metric").alias("rule_metric"), F.from_json("matchers", LABEL_MAP).alias("matchers"),
        "measure", "op", F.col("threshold").cast("double").alias("threshold"),
        F.col("hold_seconds").cast("int").alias("hold_seconds"), *RULE_LABELS,
    )


def _with_next_sample(df: DataFrame) -> DataFrame:
    """Add ``_until``: when the series' next sample follows, if that is in the same hour.

    The hours keep a long series from being one task's work. The last sample of an hour
    has no ``_until`` and may be repeated beyond the next sample, which then wins as the later one.
    """
    hour = F.date_trunc("hour", "ts")
    return df.withColumn("_until", F.lead("ts").over(Window.partitionBy("alert", "metric", "labels", hour).orderBy("ts")))


def _expand_to_eval_times(df: DataFrame, first: str = "_first", last: str = "_last", until: F.Column | None = None) -> DataFrame:
    """Repeat each row for every evaluation time whose lookback range holds its ``ts``.

    Times from ``until`` on are left out; a null ``until`` leaves out none.
    """
    most = F.lit(LOOKBACK_SECONDS // EVAL_STEP_SECONDS - 1)
    if until is not None:
        apart = F.ceil((F.unix_micros(until) - F.unix_micros("ts")) / (EVAL_STEP_SECONDS * 1000000))
        most = F.greatest(F.lit(0), F.least(most, (apart - 1).cast("int")))
        df = df.withColumn(last, F.least(F.col(last), until - F.expr("INTERVAL 1 MICROSECOND")))
    expanded = df.withColumn("_k", F.explode(F.sequence(F.lit(0), most)))
    grid = F.col("ts") + F.make_dt_interval(secs=F.col("_k") * EVAL_STEP_SECONDS)
    aligned = F.timestamp_seconds(
        F.ceil(F.unix_seconds(grid) / EVAL_STEP_SECONDS) * EVAL_STEP_SECONDS
    )
    expanded = expanded.withColumn("t", aligned)
    return expanded.where(
        (F.col("t") >= F.col(first))
        & (F.col("t") <= F.col(last))
        & (F.col("ts") > F.col("t") - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS"))
        & (F.col("ts") <= F.col("t"))
    ).drop("_k")


def _deltas(matched: DataFrame) -> DataFrame:
    prev = with_previous_in_group(matched, ["alert", "metric", "labels"], "ts", "value", "_prev")
    delta = F.when(F.col("value") < F.col("_prev"), F.col("value")).otherwise(F.col("value") - F.col("_prev"))
    return prev.where(F.col("_prev").isNotNull()).withColumn("delta", delta)


def _measure_values(matched: DataFrame) -> DataFrame:
    """(alert, group_labels, t, measure_value) for every rule kind.

    Two paths cover the five measure kinds. Latest-sample measures: the
    latest sample per series and evaluation time, then summed per group (a
    ``value`` group is one series, a ``sum`` group an instance). Counter
    measures: reset-corrected deltas summed per group, time and bucket bound,
    then per group and time a rate, a 5xx share or a bucket quantile.
    """
    measure = F.col("measure")
    plain_group = F.when(measure == "value", F.col("labels")).otherwise(group_labels(["instance"]))
    gauges = _with_next_sample(matched.where(measure.isin("value", "sum")))
    plain = _expand_to_eval_times(
        gauges.select(
            "alert", "labels", "ts", "value", "_first", "_last", "_until", plain_group.alias("group_labels")
        ),
        until=F.col("_until"),
    )
    latest = plain.groupBy("alert", "group_labels", "labels", "t").agg(F.max_by("value", "ts").alias("v"))
    plain_values = latest.groupBy("alert", "group_labels", "t").agg(F.sum("v").alias("measure_value"))

    counters = matched.where(measure.isin("rate_5m", "p95_5m", "ratio_5xx_5m"))
    counter_group = (
        F.when(measure == "rate_5m", F.col("labels"))
        .when(measure == "p95_5m", group_labels(["endpoint", "instance"]))
        .otherwise(group_labels(["instance"]))
    )
    le = F.when(measure == "p95_5m", le_value(F.col("label_map").getItem("le")))
    is_5xx = F.coalesce(F.col("label_map").getItem("status").startswith("5"), F.lit(False))
    # Group keys are rendered once per delta, before the 20-fold expansion.
    keyed = _deltas(counters).select(
        "alert", "measure", "ts", "_first", "_last", "delta",
        counter_group.alias("group_labels"), le.alias("le"),
        F.when(is_5xx, F.col("delta")).otherwise(F.lit(0.0)).alias("delta_5xx"),
    )
    deltas = _expand_to_eval_times(keyed)
    per_bound = deltas.groupBy("alert", "measure", "group_labels", "t", "le").agg(
        F.sum("delta").alias("c"), F.sum("delta_5xx").alias("e")
    )
    per_group = per_bound.groupBy("alert", "measure", "group_labels", "t").agg(
        F.sum("c").alias("c"),
        F.sum("e").alias("e"),
        F.collect_list(F.when(F.col("le").isNotNull(), F.struct("le", "c"))).alias("b"),
    )
    histogram = F.when(bucket_total(F.col("b")) > 0, quantile_from_buckets(F.col("b"), 0.95))
    counter_value = (
        F.when(measure == "rate_5m", F.col("c") / F.lit(float(LOOKBACK_SECONDS)))
        .when(measure == "ratio_5xx_5m", F.when(F.col("c") != 0, F.col("e") / F.col("c")))
        .otherwise(histogram)
    )
    counter_values = per_group.select("alert", "group_labels", "t", counter_value.alias("measure_value"))
    return plain_values.unionByName(counter_values)


def _holds(value: F.Column, op: F.Column, threshold: F.Column) -> F.Column:
    ok = value.isNotNull() & ~F.isnan(value)
    cmp = (
        F.when(op == ">", value > threshold)
        .when(op == "<", value < threshold)
        .when(op == "==", value == threshold)
        .when(op == ">=", value >= threshold)
        .when(op == "<=", value <= threshold)
        .when(op == "!=", value != threshold)
    )
    return ok & F.coalesce(cmp, F.lit(False))


def evaluate_alerts(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Pending and firing alert instances at every 15-second evaluation time.

    ``samples`` comes from ``prepare_samples``. A rule's condition holding at
    consecutive evaluation times forms a run; within a run the alert is
    pending until it has held for ``hold_seconds``, then firing.
    """
    prepared = prepare_rules(rules)
    first = min_instant(samples, "ts")
    first = F.timestamp_seconds(F.ceil(F.unix_seconds(first) / EVAL_STEP_SECONDS) * EVAL_STEP_SECONDS)
    last = max_instant(samples, "ts")
    matched = samples.join(prepared, F.col("metric") == F.col("rule_metric")).where(
        F.forall(
            F.map_entries(F.coalesce(F.col("matchers"), F.create_map().cast(LABEL_MAP))),
            lambda e: F.coalesce(F.try_element_at(F.col("label_map"), e["key"]) == e["value"], F.lit(False)),
        )
    ).withColumn("_first", first).withColumn("_last", last)
    measures = _measure_values(matched)
    holding = measures.join(prepared, "alert").where(
        _holds(F.col("measure_value"), F.col("op"), F.col("threshold"))
    )
    in_group = Window.partitionBy("alert", "group_labels").orderBy("t")
    step = F.expr(f"INTERVAL {EVAL_STEP_SECONDS} SECONDS")
    starts = holding.withColumn(
        "_new", F.coalesce(F.lag("t").over(in_group) != F.col("t") - step, F.lit(True))
    )
    so_far = in_group.rowsBetween(Window.unboundedPreceding, 0)
    runs = starts.withColumn(
        "run_start", F.last(F.when(F.col("_new"), F.col("t")), ignorenulls=True).over(so_far)
    )
    held = F.unix_seconds("t") - F.unix_seconds("run_start")
    state = F.when(held < F.col("hold_seconds"), F.lit("pending")).otherwise(F.lit("firing"))
    return runs.select(
        "alert", "group_labels", F.col("t").alias("ts"), "measure_value", state.alias("state"), "run_start", *RULE_LABELS
    )


def group_alerts(alerts: DataFrame) -> DataFrame:
    """Firing alerts grouped by alert name and service, as notifications are."""
    firing = alerts.where(F.col("state") == "firing")
    return firing.groupBy("alert", "service").agg(
        F.first("severity").alias("severity"),
        F.count_distinct("group_labels").alias("instances"),
        F.count(F.lit(1)).alias("firing_samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select("alert", "service", "severity", "instances", "firing_samples", "first_ts", "last_ts")
