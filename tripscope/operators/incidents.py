"""What the trip topic saw while alerts fired.

An incident is one run of an alert that got as far as firing. How many messages a span of
time holds is the difference of two running counts, so overlapping incidents each get their
messages without any being joined to them. Incidents begin and end on the 15-second grid of
the alert evaluation, and messages are counted per slot of that grid first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.operators.alerts import EVAL_STEP_SECONDS

INCIDENT = ["alert", "group_labels", "run_start"]
DAY = 86400


def incidents(alerts: DataFrame) -> DataFrame:
    """One row per run of an alert that fired: when it first fired, and when the run ended."""
    fired = F.min(F.when(F.col("state") == "firing", F.col("ts")))
    runs = alerts.groupBy(*INCIDENT).agg(
        F.first("severity").alias("severity"), fired.alias("fired_at"),
        (F.max("ts") + F.expr(f"INTERVAL {EVAL_STEP_SECONDS} SECONDS")).alias("ended_at"),
    )
    return runs.where(F.col("fired_at").isNotNull())


def counts_before(slots: DataFrame, moments: DataFrame) -> DataFrame:
    """For each distinct ``moment`` (epoch seconds on the grid), how many ``messages`` and
    ``rejected`` ones lie in earlier slots.

    ``slots`` has the counts per ``slot``. Each day is summed up on its own and starts from
    the total of the days before it, of which there is one row each.
    """
    names = ("messages", "rejected")
    marks = moments.distinct().select(F.col("moment").alias("slot"), *[F.lit(0).cast("long").alias(n) for n in names])
    both = slots.select("slot", *names).unionByName(marks).groupBy("slot").agg(*[F.sum(n).alias(n) for n in names])
    dated = both.withColumn("day", F.expr(f"slot div {DAY}"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = dated.groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    start = totals.select("day", *[F.coalesce(F.sum(n).over(earlier_days), F.lit(0)).alias(f"{n}_start") for n in names])
    earlier = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    running = dated.select("day", F.col("slot").alias("moment"), *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(n) for n in names])
    placed = running.join(moments.distinct(), "moment").join(start, "day")
    return placed.select("moment", *[(F.col(n) + F.col(f"{n}_start")).alias(n) for n in names])


def incident_impact(alerts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each incident with the topic's messages and rejects during it, and the messages in the
    equally long time before it. ``parsed`` are the topic's distinct messages with their
    ``reject_reason``."""
    slot = (F.floor(F.unix_micros("publish_time") / (EVAL_STEP_SECONDS * 1000000)) * EVAL_STEP_SECONDS).cast("long")
    slots = parsed.groupBy(slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")
    )
    fired, ended = F.unix_seconds("fired_at"), F.unix_seconds("ended_at")
    found = incidents(alerts).withColumns({"_from": fired, "_to": ended, "_before": 2 * fired - ended})
    edges = ("_before", "_from", "_to")
    moments = found.select(F.explode(F.array(*edges)).alias("moment"))
    counted = counts_before(slots, moments)
    for edge in edges:
        found = found.join(counted.select(F.col("moment").alias(edge), F.struct("messages", "rejected").alias(f"{edge}_count")), edge)
    before, start, end = (F.col(f"{edge}_count") for edge in edges)
    return found.select(
        "alert", "group_labels", "run_start", "severity", "fired_at", "ended_at",
        (end["messages"] - start["messages"]).alias("messages"), (end["rejected"] - start["rejected"]).alias("rejected"),
        (start["messages"] - before["messages"]).alias("messages_before"),
    )
