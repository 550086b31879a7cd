"""Per-row model of the event-time watermark: which trips arrive late and
which would be dropped because their window had already closed.

Arrival order is (publish_time, topic_partition, msg_offset). The watermark a
trip meets is the greatest event time among trips that arrived before it,
minus the delay and one millisecond. The running maximum over arrival order
is a range-bucketed scan (see ``ordered``), so it never runs on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region
from tripscope.operators.ordered import with_previous, with_running_max_before

ARRIVAL_ORDER = ["publish_time", "topic_partition", "msg_offset"]
EVENT_ORDER = ["event_time", "topic_partition", "msg_offset"]


def audit_lateness(
    trips: DataFrame,
    delay: str = "5 minutes",
    size: str = "1 minute",
    arrival: list[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Flag late trips and trips whose window would be closed; filters nothing."""
    order = arrival or ARRIVAL_ORDER
    seen = with_running_max_before(trips, order, "event_time", "_seen_max", buckets)
    watermark = F.col("_seen_max") - F.expr(f"INTERVAL {delay}") - F.expr("INTERVAL 1 millisecond")
    audited = seen.withColumn("watermark", watermark).withColumn(
        "window_end", F.window("event_time", size).getField("end")
    )
    is_late = F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
    lateness = F.when(
        is_late, F.floor((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1000).cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    would_drop = F.coalesce(
        (F.col("window_end") - F.expr("INTERVAL 1 millisecond")) <= F.col("watermark"), F.lit(False)
    )
    return audited.withColumn("is_late", is_late).withColumn("lateness_ms", lateness).withColumn(
        "would_drop", would_drop
    ).drop("_seen_max")


def late_row_window_impact(audited: DataFrame, size: str = "1 minute") -> DataFrame:
    """Per clamped region and window with any would-drop trip: trips, late trips,
    dropped trips and the dropped share."""
    grouped = audited.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.window("event_time", size).getField("start").alias("window_start"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if("is_late").alias("late_trips"),
        F.count_if("would_drop").alias("dropped_trips"),
    )
    return grouped.where(F.col("dropped_trips") > 0).withColumn(
        "dropped_share", F.col("dropped_trips") / F.col("trip_count")
    )


def interarrival_gaps(trips: DataFrame, speed: float = 1.0, buckets: int | None = None) -> DataFrame:
    """Seconds since the previous trip in event-time order, divided by ``speed``;
    0.0 for the first trip."""
    if not speed or speed <= 0:
        raise ValueError("speed must be positive")
    prev = with_previous(trips, EVENT_ORDER, "event_time", "_prev", buckets)
    gap = (F.unix_micros("event_time") - F.unix_micros("_prev")) / F.lit(1e6) / F.lit(float(speed))
    return prev.withColumn("gap_seconds", F.coalesce(gap, F.lit(0.0))).drop("_prev")


def data_gaps(trips: DataFrame, threshold: str = "5 minutes", buckets: int | None = None) -> DataFrame:
    """Consecutive distinct event times further apart than ``threshold``."""
    times = trips.select("event_time").distinct()
    prev = with_previous(times, ["event_time"], "event_time", "gap_start", buckets)
    limit_seconds = F.expr(f"INTERVAL {threshold}")
    return (
        prev.where(F.col("gap_start").isNotNull() & (F.col("event_time") > F.col("gap_start") + limit_seconds))
        .select(
            "gap_start",
            F.col("event_time").alias("gap_end"),
            ((F.unix_micros("event_time") - F.unix_micros("gap_start")) / F.lit(1e6)).alias("gap_seconds"),
        )
    )
