"""Jobs over the key-value snapshot of window results and the metrics table:
decoding, serving reads, encoding, upserts, backfill and reconciliation."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions import encoding
from tripscope.operators import dead_letters, measures, parsing, serving, windows
from tripscope.plans.topic_jobs import DEFAULT_REGION, parsed_messages, topic_trips
from tripscope.schemas import WINDOW_METRIC_COLUMNS
from tripscope.session import work_folder
from tripscope.sources import store, windows_table

MEASURE_TOLERANCE = 1e-9


def stored_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Current, decodable values of well-formed window keys in the snapshot."""
    return serving.stored_windows(store.current_values(store.read_store(spark, folder)))


def decode_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every key's current value decoded to the typed response row."""
    current = store.current_values(store.read_store(spark, folder))
    return serving.decode_values(current).select("store_key", "decoded", *serving.RESPONSE_COLUMNS)


def store_key_window(spark: SparkSession, folder: str) -> DataFrame:
    """The window start encoded in each store key, or -1."""
    keys = store.read_store(spark, folder).select("store_key").distinct()
    return keys.select("store_key", encoding.window_from_key(F.col("store_key")).alias("window_epoch"))


def region_latest_lookup(spark: SparkSession, folder: str, region: int = DEFAULT_REGION) -> DataFrame:
    """Current decoded metrics of one region's latest window key.

    The key prefix filter reaches the Parquet scan, so only that region's keys
    are read where the snapshot is sorted or partitioned by key.
    """
    prefix = f"region:{int(region)}:window:"
    rows = store.read_store(spark, folder).where(F.col("store_key").startswith(prefix))
    current = store.current_values(rows).withColumn("_window", encoding.window_from_key(F.col("store_key")))
    best = current.agg(F.max_by(F.struct("store_key", "store_value"), F.struct("_window", "store_key")).alias("_b"))
    chosen = best.where(F.col("_b").isNotNull()).select(
        F.col("_b.store_key").alias("store_key"), F.col("_b.store_value").alias("store_value")
    )
    decoded = serving.decode_values(chosen)
    return decoded.select(
        F.lit(int(region)).alias("regionId"), *[c for c in serving.RESPONSE_COLUMNS if c != "regionId"]
    )


def region_stored_windows(spark: SparkSession, folder: str, region: int | None = None) -> DataFrame:
    """Stored windows of one region, or of all regions when ``region`` is None."""
    windows = stored_windows(spark, folder)
    if region is not None:
        windows = windows.where(F.col("store_key").startswith(f"region:{int(region)}:window:"))
    return windows.select("store_key", *serving.RESPONSE_COLUMNS)


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the stored window whose key has the greatest window number."""
    return serving.latest_metrics(stored_windows(spark, folder))


def top_regions(
    spark: SparkSession, folder: str, metric: str = "tripCount", k: int = 10, at=None, size: str | None = None
) -> DataFrame:
    """Top regions of one window by trip count, average fare or total distance."""
    return serving.top_regions(stored_windows(spark, folder), metric, k, at, size)


def region_timeline(
    spark: SparkSession, folder: str, region: int = DEFAULT_REGION, hours: float = 1, as_of=None, size: str | None = None
) -> DataFrame:
    """A region's windows over the last hours before ``as_of``, in time order."""
    return serving.region_timeline(stored_windows(spark, folder), region, hours, as_of, size)


def window_before_latest(spark: SparkSession, folder: str, offset: int = 0) -> DataFrame:
    """Per region, the stored window ``offset`` places before the latest."""
    return serving.window_before_latest(stored_windows(spark, folder), offset)


def retain_metrics(spark: SparkSession, folder: str, ttl: str = "1 hour", as_of=None) -> DataFrame:
    """Stored windows ending within a time-to-live before ``as_of``."""
    return serving.retain_metrics(stored_windows(spark, folder), ttl, as_of)


def encode_metrics(metrics: DataFrame) -> DataFrame:
    """Store key and camelCase JSON value of each window result."""
    return metrics.select(
        encoding.store_key(F.col("region_id"), F.col("window_start")).alias("store_key"),
        encoding.metrics_value(
            F.col("region_id"), F.col("window_start"), F.col("window_end"), F.col("trip_count"),
            F.col("avg_fare"), F.col("total_distance"), F.col("avg_duration"),
            F.col("p50_duration"), F.col("p95_duration"),
        ).alias("store_value"),
    )


def metric_store_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Window results encoded as store keys and camelCase JSON values."""
    trips = topic_trips(spark, folder)
    return encode_metrics(measures.window_metrics(trips, "1 minute"))


def stored_split(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed messages once and return (accepted trips, rejected messages) as stored.

    Only rejected messages keep their raw text.
    """
    accepted = F.col("reject_reason").isNull()
    rows = parsed.withColumns({"accepted": accepted, "raw": F.when(~accepted, F.col("raw"))})
    rows.write.partitionBy("accepted").parquet(path)
    stored = parsed.sparkSession.read.schema(rows.schema).parquet(path)
    return parsing.accepted_trips(stored.where("accepted")), parsing.rejected_messages(stored.where("not accepted"))


def backfill(spark: SparkSession, folder: str, table: str, dead_letter_path: str | None = None) -> None:
    """Recompute every one-minute region window from the whole landed topic.

    Replaces the windows in the metrics table at ``table`` (see ``sources.windows_table``)
    and writes the dead-letter envelopes of rejected messages to a new folder.
    """
    run = work_folder(spark, "backfill")
    trips, rejected = stored_split(parsed_messages(spark, folder), f"{run}/parsed")
    windows.minute_partials(trips).write.parquet(f"{run}/windows")
    windows_table.Writer(spark, table).write(spark.read.parquet(f"{run}/windows"), run)
    dead_letters.dead_letter_envelope(rejected).write.parquet(dead_letter_path or f"{run}/dead_letters")


def trip_metrics_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute all one-minute region windows from the landed topic and store them."""
    table = work_folder(spark, "metrics")
    backfill(spark, folder, table)
    return windows.window_measures(windows_table.read_windows(spark, table)).select(*WINDOW_METRIC_COLUMNS)


def metrics_table_refresh(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Fold newly landed messages into the metrics table, one run per day of arrival.

    A run adds the day's trips, late ones included, to the windows that they belong to and
    leaves all others as they are. Days that the table already holds are skipped, so a
    repeated run changes nothing. Returns the table with the runs that wrote each window.
    """
    run = work_folder(spark, "metrics-refresh")
    table = table or f"{run}/metrics"
    published = F.to_date("publish_time").alias("published")
    topic_trips(spark, folder).select("*", published).write.partitionBy("published").parquet(f"{run}/trips")
    trips = spark.read.parquet(f"{run}/trips")
    writer = windows_table.Writer(spark, table)
    for day in sorted(r[0] for r in trips.select("published").distinct().collect()):
        if not writer.has(str(day)):
            windows.minute_partials(trips.where(F.col("published") == F.lit(day))).write.parquet(f"{run}/fresh/{day}")
            fresh = spark.read.parquet(f"{run}/fresh/{day}")
            windows_table.folded(spark, table, fresh, day).write.parquet(f"{run}/folded/{day}")
            writer.write(spark.read.parquet(f"{run}/folded/{day}"), str(day))
    return windows.window_measures(windows_table.read_windows(spark, table))


def serving_windows(spark: SparkSession, folder: str, size: int = 5, metric: str = "trip_count") -> DataFrame:
    """The serving table of the metrics API: region windows of ``size`` minutes.

    Built from the metrics table that the backfill writes, not from the messages, and stored.
    """
    if size < 1 or size != int(size):
        raise ValueError(f"size must be a whole number of minutes, not {size!r}")
    run = work_folder(spark, "serving")
    backfill(spark, folder, f"{run}/metrics")
    stored = windows_table.read_windows(spark, f"{run}/metrics")
    coarse = windows.rollup_partials(stored, f"{int(size)} minutes")
    windows_table.serving_windows(coarse, metric).write.parquet(f"{run}/serving")
    return spark.read.parquet(f"{run}/serving")


def merge_into_snapshot(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh key/value rows into the snapshot: a fresh row wins, otherwise
    a key keeps its latest stored value; malformed keys are kept as they are."""
    old = stored.select(
        "store_key", "store_value", F.lit(0).alias("_src"), "written_at"
    )
    new = fresh.select("store_key", "store_value", F.lit(1).alias("_src"), F.lit(None).cast("timestamp").alias("written_at"))
    both = old.unionByName(new)
    best = F.max_by(F.struct("store_value", "_src"), F.struct("_src", "written_at", "store_value"))
    return both.groupBy("store_key").agg(best.alias("_b")).select(
        "store_key", F.col("_b.store_value").alias("store_value"), (F.col("_b._src") == 1).alias("from_new")
    )


def metrics_store_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge a recomputation of all one-minute windows into the stored snapshot
    and write the merged table to ``target``, a new folder if not given.

    A snapshot that ``target`` holds already stays as it is, so a retried write of the same
    rows changes nothing; other rows need another target.
    """
    path = target or work_folder(spark, "store-snapshot")
    schema = "store_key string, store_value string, from_new boolean"
    try:
        if not spark.read.schema(schema).parquet(path).isEmpty():
            return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    trips = topic_trips(spark, folder)
    fresh = encode_metrics(measures.window_metrics(trips, "1 minute"))
    merged = merge_into_snapshot(store.read_store(spark, folder), fresh)
    merged.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _close(a: F.Column, b: F.Column) -> F.Column:
    scale = F.greatest(F.abs(a), F.abs(b))
    return (a == b) | (F.abs(a - b) <= F.lit(MEASURE_TOLERANCE) * scale)


def _percentile_close(a: F.Column, b: F.Column) -> F.Column:
    """Percentiles may be missing from stored values; a missing one matches anything."""
    return a.isNull() | b.isNull() | _close(a, b)


def stored_vs_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored windows with a recomputation from the topic."""
    windows = stored_windows(spark, folder)
    stored = windows.groupBy(
        F.col("regionId").alias("region_id"), F.col("windowStart").alias("window_start")
    ).agg(F.max_by(F.struct(*serving.RESPONSE_COLUMNS), "store_key").alias("s"))
    trips = topic_trips(spark, folder)
    recomputed = measures.window_metrics(trips, "1 minute").select(
        "region_id", "window_start", F.struct(*[F.col(c) for c in measures.MEASURE_COLUMNS]).alias("r")
    )
    joined = stored.join(recomputed, ["region_id", "window_start"], "full_outer")
    s, r = F.col("s"), F.col("r")
    same = (
        (s.tripCount == r.trip_count)
        & _close(s.avgFare, r.avg_fare)
        & _close(s.totalDistance, r.total_distance)
        & _close(s.avgDuration, r.avg_duration)
        & _percentile_close(s.p50Duration, r.p50_duration)
        & _percentile_close(s.p95Duration, r.p95_duration)
    )
    status = (
        F.when(r.isNull(), F.lit("only_stored"))
        .when(s.isNull(), F.lit("only_recomputed"))
        .when(F.coalesce(same, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "region_id", "window_start", status.alias("status"),
        s.tripCount.alias("stored_count"), r.trip_count.alias("recomputed_count"),
    )


# DuckDB statement of the store-key job over the ``window_store`` table.
STORE_KEY_WINDOWS_SQL = r"""
SELECT store_key,
  CASE WHEN strpos(store_key, ':') > 0 AND regexp_full_match(regexp_extract(store_key, '[^:]*$'), '-?\d+')
    THEN COALESCE(TRY_CAST(regexp_extract(store_key, '[^:]*$') AS BIGINT), -1) ELSE -1 END AS window_epoch
FROM (SELECT DISTINCT store_key FROM window_store)
"""
