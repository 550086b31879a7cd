"""Jobs over scraped operational metrics: the dashboards' series and the
alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.times import interval_seconds
from tripscope.operators import alerts, timeseries
from tripscope.session import work_folder
from tripscope.sources.tables import read_table

QUANTILES = (0.5, 0.95, 0.99)


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped samples with canonical label sets, repeated samples removed."""
    return timeseries.prepare_samples(read_table(spark, folder, "metric_samples"))


def latest_series_values(
    spark: SparkSession, folder: str, metric: str = "up", matchers=None, at=None
) -> DataFrame:
    """The latest sample of each matching series within five minutes of ``at``."""
    return timeseries.latest_series_values(samples(spark, folder), metric, matchers or {}, at)


def counter_increase(spark: SparkSession, folder: str, range_: str = "1 minute") -> DataFrame:
    """Reset-corrected counter growth per series and window."""
    return timeseries.counter_increase(samples(spark, folder), range_).select(
        "metric", "labels", "window_start", "increase"
    )


def counter_rate(spark: SparkSession, folder: str, range_: str = "5 minutes", step: str | None = None) -> DataFrame:
    """Per-second counter rate per series over sliding windows."""
    return timeseries.counter_rate(samples(spark, folder), range_, step).select(
        "metric", "labels", "window_start", "rate"
    )


def series_sum_by_label(
    spark: SparkSession, folder: str, metric: str = "jvm_memory_used_bytes", by=("job",)
) -> DataFrame:
    """A metric summed across series at each scrape time, per combination of labels."""
    return timeseries.sum_by(samples(spark, folder), metric, list(by))


def histogram_quantile(
    spark: SparkSession, folder: str, metric: str = "http_request_duration_seconds_bucket", size: str = "5 minutes"
) -> DataFrame:
    """p50, p95 and p99 from latency histogram increases per series group and window."""
    wide = timeseries.histogram_quantiles(samples(spark, folder), metric, QUANTILES, size)
    rows = F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{i}").alias("value")) for i, q in enumerate(QUANTILES)])
    return wide.select("group_labels", "window_start", F.explode(rows).alias("r")).select(
        "group_labels", "window_start", "r.q", "r.value"
    )


def error_ratio(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """Share of 5xx responses among all API responses per instance and window."""
    return timeseries.error_ratio(samples(spark, folder), size).select(
        "instance", "window_start", "errors", "total", "ratio"
    )


def consumer_lag_total(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer lag summed over partitions per broker instance, topic and scrape."""
    lag = samples(spark, folder).where(F.col("metric") == "consumer_lag")
    return lag.groupBy(
        timeseries.label("instance").alias("instance"), timeseries.label("topic").alias("topic"), "ts"
    ).agg(
        F.sum("value").alias("lag"),
        F.count(F.lit(1)).alias("partitions"),
        F.max("value").alias("max_partition_lag"),
    )


def operator_throughput(spark: SparkSession, folder: str, range_: str = "5 minutes") -> DataFrame:
    """Records per second per streaming operator, summed over subtasks and instances."""
    records = samples(spark, folder).where(F.col("metric") == "operator_records_in_total")
    deltas = timeseries.counter_deltas(records)
    per_series = deltas.groupBy(
        "metric", "labels", timeseries.label("operator").alias("operator"),
        F.window("ts", range_).getField("start").alias("window_start"),
    ).agg((F.sum("delta") / F.lit(interval_seconds(range_))).alias("rate"))
    return per_series.groupBy("operator", "window_start").agg(
        F.sum("rate").alias("records_per_second"), F.count(F.lit(1)).alias("series")
    )


def api_latency_quantiles(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """API latency p50, p95 and p99 per endpoint across instances, per five minutes."""
    wide = timeseries.histogram_quantiles(
        samples(spark, folder), "http_request_duration_seconds_bucket", QUANTILES, size, by=["endpoint"]
    )
    endpoint = F.get_json_object("group_labels", "$.endpoint")
    return wide.select(
        endpoint.alias("endpoint"), "window_start",
        F.col("q0").alias("p50"), F.col("q1").alias("p95"), F.col("q2").alias("p99"),
    )


def service_health_overview(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Per job and minute, how many scraped instances were up and how many down."""
    up = samples(spark, folder).where(F.col("metric") == "up")
    latest = up.groupBy(
        timeseries.label("job").alias("job"),
        timeseries.label("instance").alias("instance"),
        F.window("ts", size).getField("start").alias("window_start"),
    ).agg(F.max_by("value", "ts").alias("state"))
    return latest.groupBy("job", "window_start").agg(
        F.count_if(F.col("state") == 1).alias("instances_up"),
        F.count_if(F.col("state") == 0).alias("instances_down"),
    )


def alert_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the rules table over the samples and store the alert states."""
    states = alerts.evaluate_alerts(samples(spark, folder), read_table(spark, folder, "alert_rules"))
    path = work_folder(spark, "alert-states")
    states.write.parquet(path)
    return spark.read.parquet(path)


def alert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Firing alerts grouped by alert and service, as notifications are."""
    return alerts.group_alerts(alert_evaluation(spark, folder))


# DuckDB statements of some dashboard series over the ``metric_samples`` table.
# A series is the metric plus its label map rendered with names ascending;
# repeated samples of a series at one time count once.
_SERIES_SQL = """
SELECT DISTINCT metric,
  to_json(map_from_entries(list_sort(map_entries(json_transform(labels, '"MAP(VARCHAR, VARCHAR)"'))))) AS labels,
  ts AT TIME ZONE 'UTC' AS ts, value
FROM metric_samples
"""

CONSUMER_LAG_TOTALS_SQL = f"""
SELECT json_extract_string(labels, '$.instance') AS instance, json_extract_string(labels, '$.topic') AS topic, ts,
  sum(value) AS lag, count(*) AS partitions, max(value) AS max_partition_lag
FROM ({_SERIES_SQL}) WHERE metric = 'consumer_lag'
GROUP BY ALL
"""

SERVICE_HEALTH_SQL = f"""
SELECT job, window_start, count(*) FILTER (WHERE state = 1) AS instances_up,
  count(*) FILTER (WHERE state = 0) AS instances_down
FROM (
  SELECT json_extract_string(labels, '$.job') AS job, json_extract_string(labels, '$.instance') AS instance,
    time_bucket(INTERVAL 1 minute, ts) AS window_start, arg_max(value, ts) AS state
  FROM ({_SERIES_SQL}) WHERE metric = 'up' GROUP BY ALL
)
GROUP BY ALL
"""

_COUNTER_DELTAS_SQL = f"""
SELECT metric, labels, ts,
  CASE WHEN value < prev THEN value ELSE value - prev END AS delta
FROM (
  SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY ts) AS prev
  FROM ({_SERIES_SQL})
  WHERE metric LIKE '%\\_total' ESCAPE '\\' OR metric LIKE '%\\_count' ESCAPE '\\'
     OR metric LIKE '%\\_sum' ESCAPE '\\' OR metric LIKE '%\\_bucket' ESCAPE '\\'
)
WHERE prev IS NOT NULL
"""

COUNTER_INCREASES_SQL = f"""
SELECT metric, labels, time_bucket(INTERVAL 1 minute, ts) AS window_start, sum(delta) AS increase
FROM ({_COUNTER_DELTAS_SQL}) GROUP BY ALL
"""

ERROR_RATIOS_SQL = f"""
SELECT instance, window_start, errors, total, CASE WHEN total <> 0 THEN errors / total END AS ratio
FROM (
  SELECT json_extract_string(labels, '$.instance') AS instance, time_bucket(INTERVAL 5 minute, ts) AS window_start,
    sum(CASE WHEN starts_with(json_extract_string(labels, '$.status'), '5') THEN delta ELSE 0 END) AS errors,
    sum(delta) AS total
  FROM ({_COUNTER_DELTAS_SQL}) WHERE metric = 'http_requests_total' GROUP BY ALL
)
"""

COUNTER_RATES_SQL = f"""
SELECT metric, labels, time_bucket(INTERVAL 5 minute, ts) AS window_start, sum(delta) / 300.0 AS rate
FROM ({_COUNTER_DELTAS_SQL}) GROUP BY ALL
"""

OPERATOR_THROUGHPUT_SQL = f"""
SELECT operator, window_start, sum(rate) AS records_per_second, count(*) AS series
FROM (
  SELECT json_extract_string(labels, '$.operator') AS operator, labels,
    time_bucket(INTERVAL 5 minute, ts) AS window_start, sum(delta) / 300.0 AS rate
  FROM ({_COUNTER_DELTAS_SQL}) WHERE metric = 'operator_records_in_total' GROUP BY ALL
)
GROUP BY ALL
"""

HEAP_BY_JOB_SQL = f"""
SELECT metric,
  CASE WHEN json_extract_string(labels, '$.job') IS NULL THEN '{{}}'
    ELSE to_json(map(['job'], [json_extract_string(labels, '$.job')])) END AS group_labels,
  ts, sum(value) AS value, count(*) AS series
FROM ({_SERIES_SQL}) WHERE metric = 'jvm_memory_used_bytes'
GROUP BY ALL
"""

LATEST_UP_SQL = f"""
SELECT metric, labels, max(ts) AS ts, arg_max(value, ts) AS value
FROM ({_SERIES_SQL})
WHERE metric = 'up'
  AND ts > (SELECT max(ts AT TIME ZONE 'UTC') FROM metric_samples) - INTERVAL 5 minute
  AND ts <= (SELECT max(ts AT TIME ZONE 'UTC') FROM metric_samples)
GROUP BY ALL
"""
