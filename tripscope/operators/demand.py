"""Trip demand by region and hour: the daily pattern, odd hours and a forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region

HOUR = 3600


def hourly_trips(trips: DataFrame) -> DataFrame:
    """``trips`` per clamped region and hour of ``event_time`` (UTC) that has any."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / HOUR) * HOUR)
    return trips.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"), hour.alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("trips"))


def _every_hour(hourly: DataFrame) -> DataFrame:
    """Each region with the 24 hours of the day."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    return hourly.select("region_id").distinct().select("region_id", hours.alias("hour"))


def region_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Per region and hour of the day: all its trips, and the most on a single day."""
    hourly = hourly_trips(trips)
    pattern = hourly.groupBy("region_id", F.hour("hour_start").alias("hour")).agg(
        F.sum("trips").alias("trips"), F.max("trips").alias("peak_trips")
    )
    return _every_hour(hourly).join(pattern, ["region_id", "hour"], "left").na.fill(0, ["trips", "peak_trips"])


def region_anomalies(trips: DataFrame, factor: float = 5) -> DataFrame:
    """Hours in which a region had unusually many or few trips for that hour of the day.

    An hour is compared with the median of the same hour on all days, in units of the
    median distance from it. Hours without a trip of the region count as 0 if any other
    region had one.
    """
    hourly = hourly_trips(trips)
    observed = hourly.select("hour_start").distinct().withColumn("hour", F.hour("hour_start"))
    grid = _every_hour(hourly).join(observed, "hour")
    counts = grid.join(hourly, ["region_id", "hour_start"], "left").na.fill(0, ["trips"])
    group = ["region_id", "hour"]
    middle = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {})"
    typical = counts.groupBy(*group).agg(F.expr(middle.format("trips")).cast("bigint").alias("typical"))
    apart = counts.join(typical, group).withColumn("apart", F.abs(F.col("trips") - F.col("typical")))
    spread = apart.groupBy(*group).agg(F.expr(middle.format("apart")).cast("bigint").alias("spread"))
    limit = F.lit(float(factor)) * F.greatest(F.col("spread"), F.lit(1))
    kind = (
        F.when(F.col("trips") - F.col("typical") > limit, "surge")
        .when(F.col("typical") - F.col("trips") > limit, "drop")
        .otherwise("normal")
    )
    return apart.join(spread, group).select("region_id", "hour_start", "trips", "typical", "spread", kind.alias("kind"))


def demand_model(history: DataFrame, until: dt.date, days: int = 7) -> DataFrame:
    """The expected trips of each region with any history, for each hour of the day.

    The mean of the same hour over the ``days`` calendar days before ``until``, hours
    without trips included. ``history`` comes from ``hourly_trips``; days before its
    first trip don't count.
    """
    recent = F.datediff(F.lit(until), F.to_date("hour_start"))
    longest = history.agg(F.max(recent)).first()[0] or 1
    used = history.where(recent.between(1, days))
    means = used.groupBy("region_id", F.hour("hour_start").alias("hour")).agg(
        (F.sum("trips") / F.lit(float(min(days, longest)))).alias("forecast")
    )
    return _every_hour(history).join(means, ["region_id", "hour"], "left").na.fill(0.0, ["forecast"])


def best_days(history: DataFrame, until: dt.date, choices: tuple[int, ...] = (1, 3, 7), tested: int = 3) -> int:
    """How many days a forecast for ``until`` should average.

    Each choice forecasts the last ``tested`` days of the history from the days before them;
    the least squared error wins. One day repeats the day before, which follows steady
    growth best, and more days even out chance.
    """
    first = history.agg(F.min(F.to_date("hour_start"))).first()[0]
    days = [until - dt.timedelta(days=n) for n in range(1, tested + 1)]
    days = [d for d in days if first is not None and d > first]
    if not days:
        return max(choices)
    errors = None
    for day in days:
        earlier = history.where(F.to_date("hour_start") < F.lit(day))
        actual = history.where(F.to_date("hour_start") == F.lit(day)).select("region_id", F.hour("hour_start").alias("hour"), "trips")
        for choice in choices:
            expected = demand_model(earlier, day, choice).join(actual, ["region_id", "hour"], "left").na.fill(0, ["trips"])
            error = expected.select(F.lit(choice).alias("days"), F.pow(F.col("forecast") - F.col("trips"), 2).alias("error"))
            errors = error if errors is None else errors.unionByName(error)
    found = {r["days"]: r["error"] for r in errors.groupBy("days").agg(F.sum("error").alias("error")).collect()}
    return min(choices, key=lambda c: (found.get(c, 0.0), -c))


def forecast_errors(hourly: DataFrame, forecast: DataFrame) -> DataFrame:
    """The forecast's squared error beside that of repeating the day before; one row."""
    before = hourly.select(
        "region_id", (F.col("hour_start") + F.expr("INTERVAL 24 HOURS")).alias("hour_start"), F.col("trips").alias("before")
    )
    compared = forecast.join(before, ["region_id", "hour_start"], "left").na.fill(0, ["before"])
    return compared.agg(
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("squared_error"),
        F.sum(F.pow(F.col("before") - F.col("actual"), 2)).alias("naive_squared_error"),
    )
