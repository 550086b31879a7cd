"""Window variants of the trip measures: closed windows, exact roll-ups,
approximate percentiles, daily revenue and per-row window bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region
from tripscope.session import cut_lineage, max_instant
from tripscope.operators.measures import MEASURE_COLUMNS, exact_value, inexact_count, stable_sum, trip_measures


def assign_windows(trips: DataFrame, size: str = "1 minute") -> DataFrame:
    """Attach each trip's epoch-aligned window bounds; rows pass through."""
    w = F.window("event_time", size)
    return trips.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def closed_window_metrics(
    trips: DataFrame, size: str = "1 minute", delay: str = "5 minutes"
) -> DataFrame:
    """Windows a watermark of ``max(event_time) - delay`` has closed, each once.

    The greatest event time rides along in the window aggregate, which is
    materialized in the checkpoint folder; the cut-off is then read from that
    much smaller table instead of a second pass over the trips.
    """
    grouped = trips.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.window("event_time", size).alias("window"),
    ).agg(*trip_measures(), F.max("event_time").alias("_max_event"))
    stored = cut_lineage(grouped)
    watermark = max_instant(stored, "_max_event") - F.expr(f"INTERVAL {delay}")
    return stored.where(F.col("window.end") <= watermark).select(
        "region_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *MEASURE_COLUMNS,
    )


PARTIAL_COLUMNS = [
    "region_id",
    "window_start",
    "window_end",
    "trip_count",
    "fare_sum",
    "fare_float_sum",
    "fare_inexact",
    "distance_sum",
    "distance_float_sum",
    "distance_inexact",
    "duration_sum",
    "duration_counts",
]


def _exact(name: str):
    return F.sum(exact_value(name))


def minute_partials(trips: DataFrame, size: str = "1 minute") -> DataFrame:
    """Mergeable partial state per clamped region and window.

    Counts and sums add up across windows. Fares and distances are kept as
    exact decimal sums (plus a floating-point sum for groups holding values
    that the decimal would change), so merged windows equal directly aggregated ones exactly.
    Durations are kept as ``(value, count)`` pairs so exact percentiles can be
    taken after merging; the pair list is bounded by the distinct durations of
    one window.
    """
    keyed = trips.select(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.window("event_time", size).alias("w"),
        "fare",
        "distance",
        "duration",
    )
    per_value = keyed.groupBy("region_id", "w", "duration").agg(
        F.count(F.lit(1)).alias("n"),
        _exact("fare").alias("fare_sum"),
        F.sum("fare").alias("fare_float_sum"),
        inexact_count("fare").alias("fare_inexact"),
        _exact("distance").alias("distance_sum"),
        F.sum("distance").alias("distance_float_sum"),
        inexact_count("distance").alias("distance_inexact"),
    )
    pair = F.when(F.col("duration").isNotNull(), F.struct(F.col("duration").alias("value"), F.col("n").alias("count")))
    merged = per_value.groupBy("region_id", "w").agg(
        F.sum("n").alias("trip_count"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_float_sum").alias("fare_float_sum"),
        F.sum("fare_inexact").alias("fare_inexact"),
        F.sum("distance_sum").alias("distance_sum"),
        F.sum("distance_float_sum").alias("distance_float_sum"),
        F.sum("distance_inexact").alias("distance_inexact"),
        F.sum(F.col("duration").cast("bigint") * F.col("n")).alias("duration_sum"),
        F.collect_list(pair).alias("duration_counts"),
    )
    return merged.select(
        "region_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *PARTIAL_COLUMNS[3:]
    )


def _merged_sum(name: str):
    exact = F.sum(f"{name}_sum").cast("double")
    return F.when(F.sum(f"{name}_inexact") > 0, F.sum(f"{name}_float_sum")).otherwise(exact)


def rollup_partials(partials: DataFrame, size: str = "1 hour", percentiles=(0.5, 0.95)) -> DataFrame:
    """Merge stored partial windows into coarser windows, exactly.

    Sums and counts add; percentiles come from the pooled value counts by
    nearest rank, never from averaging finer percentiles. The rank search is a
    running sum over each coarse window's distinct durations, so its window
    holds distinct values, not trips.
    """
    coarse = partials.withColumn("_w", F.window("window_start", size))
    key = ["region_id", "_w"]
    sums = coarse.groupBy(*key).agg(
        F.sum("trip_count").alias("trip_count"),
        _merged_sum("fare").alias("fare_sum"),
        _merged_sum("distance").alias("distance_sum"),
        F.sum("duration_sum").alias("duration_sum"),
    )
    values = (
        coarse.select(*key, F.explode("duration_counts").alias("p"))
        .groupBy(*key, F.col("p.value").alias("value"))
        .agg(F.sum("p.count").alias("count"))
    )
    ordered = Window.partitionBy(*key).orderBy("value")
    ranked = values.select(
        *key,
        "value",
        F.sum("count").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("count").over(Window.partitionBy(*key)).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("n")), F.col("value")))
        .cast("double")
        .alias(f"p{round(p * 100):d}_duration")
        for p in percentiles
    ]
    pct = ranked.groupBy(*key).agg(*picks)
    count = F.col("trip_count")
    out = sums.join(pct, key, "left")
    return out.select(
        "region_id",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "trip_count",
        F.coalesce(F.try_divide(F.col("fare_sum"), count), F.lit(0.0)).alias("avg_fare"),
        F.coalesce(F.col("distance_sum"), F.lit(0.0)).alias("total_distance"),
        F.coalesce(F.try_divide(F.col("duration_sum"), count).cast("double"), F.lit(0.0)).alias("avg_duration"),
        *[
            F.coalesce(F.col(f"p{round(p * 100):d}_duration"), F.lit(0.0)).alias(f"p{round(p * 100):d}_duration")
            for p in percentiles
        ],
    )


def window_measures(partials: DataFrame, percentiles=(0.5, 0.95)) -> DataFrame:
    """The six measures of each partial window, row by row and without a shuffle."""
    count = F.col("trip_count")
    pairs = F.array_sort("duration_counts")
    many = F.aggregate("duration_counts", F.lit(0).cast("long"), lambda n, x: n + x["count"])

    def percentile(p: float):
        """The value at which the running count reaches the nearest rank."""
        rank = F.ceil(F.lit(p) * F.col("_many"))
        start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("int").alias("found"))
        found = F.aggregate(
            "_pairs", start,
            lambda s, x: F.struct(
                (s["seen"] + x["count"]).alias("seen"),
                F.coalesce(s["found"], F.when(s["seen"] + x["count"] >= rank, x["value"])).alias("found"),
            ),
            lambda s: s["found"],
        )
        return F.coalesce(found.cast("double"), F.lit(0.0)).alias(f"p{round(p * 100):d}_duration")

    def total(name: str):
        exact = F.col(f"{name}_sum").cast("double")
        return F.coalesce(F.when(F.col(f"{name}_inexact") > 0, F.col(f"{name}_float_sum")).otherwise(exact), F.lit(0.0))

    others = [c for c in partials.columns if c not in PARTIAL_COLUMNS]
    return partials.withColumns({"_pairs": pairs, "_many": many}).select(
        "region_id", "window_start", "window_end", "trip_count",
        (total("fare") / count).alias("avg_fare"), total("distance").alias("total_distance"),
        (F.coalesce("duration_sum", F.lit(0)) / count).alias("avg_duration"), *[percentile(p) for p in percentiles], *others,
    )


def approx_duration_percentiles(
    trips: DataFrame, size: str = "1 hour", accuracy: int = 1000
) -> DataFrame:
    """p50, p95 and p99 duration per clamped region and window from a bounded sketch.

    ``percentile_approx`` keeps a summary whose rank error is at most
    ``n / accuracy`` and always returns a value of the group, so memory stays
    bounded for very large windows where exact percentiles would not.
    """
    pct = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    grouped = trips.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.window("event_time", size).alias("w"),
    ).agg(F.count("duration").alias("n"), pct.alias("_p"))
    return grouped.select(
        "region_id",
        F.col("w.start").alias("window_start"),
        "n",
        *[
            F.coalesce(F.col("_p")[i].cast("double"), F.lit(0.0)).alias(name)
            for i, name in enumerate(["p50_duration", "p95_duration", "p99_duration"])
        ],
    )


def revenue_by_region(trips: DataFrame) -> DataFrame:
    """Trips, revenue and revenue change against the previous calendar day, per region and UTC day.

    The day-over-day window runs on the aggregated table, one row per region
    and day.
    """
    daily = trips.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.to_date("event_time").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(stable_sum("fare"), F.lit(0.0)).alias("revenue"),
    )
    by_day = Window.partitionBy("region_id").orderBy("day")
    prev_day = F.lag("day").over(by_day)
    prev_rev = F.lag("revenue").over(by_day)
    return daily.select(
        "region_id",
        "day",
        "trips",
        "revenue",
        F.when(prev_day == F.date_sub(F.col("day"), 1), F.col("revenue") - prev_rev).alias("revenue_change"),
    )
