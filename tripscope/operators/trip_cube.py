"""The analysis cube: trips and revenue for every combination of four dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ["day", "region_id", "vehicle_type", "payment_method"]
#: The values that the published trip contract allows.
VEHICLE_TYPES = ("economy", "premium", "luxury", "shared")
PAYMENT_METHODS = ("cash", "credit_card", "digital_wallet", "corporate")
UNKNOWN = "unknown"
_SUMS = ["trips", "revenue", "distance", "duration"]


def with_trip_kinds(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``vehicle_type`` and ``payment_method`` from the message bodies; other values are ``unknown``."""
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    read = messages.withColumn("_kinds", F.from_json(value_col, "vehicle_type string, payment_method string", options))

    def kind(name: str, allowed: tuple[str, ...]) -> Column:
        value = F.col("_kinds").getField(name)
        return F.when(value.isin(*allowed), value).otherwise(UNKNOWN)

    return read.withColumns(
        {"vehicle_type": kind("vehicle_type", VEHICLE_TYPES), "payment_method": kind("payment_method", PAYMENT_METHODS)}
    ).drop("_kinds")


def trip_cube(trips: DataFrame) -> DataFrame:
    """Trips, distinct trips, revenue, distance and duration for each subset of the dimensions.

    A null dimension means all its values; ``trips`` has none with a null. Sums add up from the
    finest cells. So do distinct trips whose id lies in one cell, which nearly all do. Only ids
    that several cells share are counted anew for every subtotal.
    """
    ids = trips.groupBy(*DIMENSIONS, "trip_id").agg(
        F.count("*").alias("trips"),
        *[F.sum(F.col(c).cast("decimal(18,9)")).alias(n) for c, n in (("fare", "revenue"), ("distance", "distance"))],
        F.sum("duration").alias("duration"),
    )
    shared = ids.groupBy("trip_id").agg(F.count("*").alias("cells")).where("cells > 1").select("trip_id", F.lit(1).alias("shared"))
    ids = ids.join(shared, "trip_id", "left")
    once = F.sum(F.when(F.col("shared").isNull(), 1).otherwise(0)).alias("distinct_trips")
    cells = ids.groupBy(*DIMENSIONS).agg(once, *[F.sum(c).alias(c) for c in _SUMS])
    totals = cells.cube(*DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("distinct_trips", *_SUMS)])
    more = ids.where("shared = 1").cube(*DIMENSIONS).agg(F.countDistinct("trip_id").alias("distinct_trips"))
    cube = totals.unionByName(more, allowMissingColumns=True).groupBy(*DIMENSIONS)
    return cube.agg(*[F.sum(c).alias(c) for c in ("trips", "distinct_trips", *_SUMS[1:])]).withColumns(
        {c: F.col(c).cast("double") for c in ("revenue", "distance")}
    )
