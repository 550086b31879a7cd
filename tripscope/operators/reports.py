"""Reports over trips and parse outcomes: distributions, profiles and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region


def region_distribution(trips: DataFrame) -> DataFrame:
    """Trips per clamped region and each region's percentage share, by region.

    The share divides by a total taken over the aggregated table, which has at
    most one row per region key (101 keys), so the unpartitioned window is tiny.
    """
    per_region = trips.groupBy(normalize_region(F.col("region_id")).alias("region_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return per_region.select(
        "region_id", "trips", (F.lit(100.0) * F.col("trips") / total).alias("share_pct")
    ).orderBy("region_id")


def profile_trips(trips: DataFrame) -> DataFrame:
    """Event-time range and min, max and mean of fare, duration and distance."""
    return trips.agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
        F.avg("fare").alias("mean_fare"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("mean_duration"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.avg("distance").alias("mean_distance"),
    )


def region_key_report(trips: DataFrame) -> DataFrame:
    """Total trips, trips with a null region and trips whose region had to be clamped."""
    region = F.col("region_id")
    return trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(region.isNull()).alias("null_region"),
        F.count_if((region < 1) | (region > 100)).alias("out_of_range"),
    )


def region_key_clamp(trips: DataFrame) -> DataFrame:
    """Each distinct raw region id with the key it is grouped under and its trips."""
    return trips.groupBy("region_id").agg(F.count(F.lit(1)).alias("trips")).select(
        "region_id", normalize_region(F.col("region_id")).alias("region_key"), "trips"
    )


def parse_outcome_counts(parsed: DataFrame) -> DataFrame:
    """Messages per parse outcome; a null reason stands for accepted messages."""
    return parsed.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))


def dead_letter_rate(parsed: DataFrame, size: str = "1 minute", time_col: str = "publish_time") -> DataFrame:
    """Messages, rejects and reject share per arrival period."""
    return (
        parsed.groupBy(F.window(time_col, size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            "messages",
            "rejected",
            (F.col("rejected") / F.col("messages")).alias("reject_share"),
        )
    )


def ingest_report(validated: DataFrame) -> DataFrame:
    """Rows examined, accepted and failed by validation, and the success rate."""
    return validated.agg(
        F.count(F.lit(1)).alias("examined"), F.count_if(F.col("valid")).alias("accepted")
    ).select(
        "examined",
        "accepted",
        (F.col("examined") - F.col("accepted")).alias("failed"),
        F.coalesce(F.try_divide(F.col("accepted"), F.col("examined")), F.lit(0.0)).alias("success_rate"),
    )
