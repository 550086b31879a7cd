"""The metrics table that jobs rewrite in place: one row per region and one-minute window.

Rows are mergeable partial measures (``operators.windows.minute_partials``), so new trips
are added to a stored window without reading its old ones, and windows of any size get
exact percentiles.

Below the table's folder, ``rows`` holds one folder per write, with a part for each day that
the write touched, and ``log`` says which write holds each day's current rows. A write adds
one file to the log as its last step. Readers follow the log, so they see the table before
a write or after it, never in between, and a write that fails leaves no trace in it. One
job writes at a time.

A day that is written again has all its current rows in the new folder. The folder before
is then no longer read; ``Writer`` removes those that it wrote itself.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.operators.windows import PARTIAL_COLUMNS

KEY = ["region_id", "window_start"]
LOG = "day date, folder string, label string, version long"
_SUMS = ", ".join(f"{x}_sum decimal(38,9), {x}_float_sum double, {x}_inexact long" for x in ("fare", "distance"))
#: ``first_run``, ``last_run`` and ``revisions`` are null where a window was not written by dated runs.
ROWS = (
    f"region_id int, window_start timestamp, window_end timestamp, trip_count long, {_SUMS}, duration_sum long, "
    "duration_counts array<struct<value: int, count: long>>, first_run date, last_run date, revisions long"
)


def _log(spark: SparkSession, path: str) -> DataFrame:
    """The table's log; no rows if nothing was written yet."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def _current(spark: SparkSession, path: str) -> dict:
    """The folder with the current rows of each day: one entry per calendar day."""
    latest = _log(spark, path).where("day is not null").groupBy("day").agg(F.max_by("folder", "version").alias("folder"))
    return {r["day"]: r["folder"] for r in latest.collect()}


def read_windows(spark: SparkSession, path: str, days: set | None = None) -> DataFrame:
    """The table's current rows, of all days or of some."""
    found = [f"{path}/rows/{folder}/day={day}" for day, folder in _current(spark, path).items() if days is None or day in days]
    return spark.read.schema(ROWS).parquet(*found) if found else spark.createDataFrame([], ROWS)


class Writer:
    """Writes to one table. ``labels`` names what was written, so that no run counts twice."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.own: list[str] = []
        self.unread: list[str] = []

    def has(self, label: str) -> bool:
        """Whether a write with this label is in the table."""
        return not _log(self.spark, self.path).where(F.col("label") == label).isEmpty()

    def write(self, rows: DataFrame, label: str) -> None:
        """Put ``rows`` in the place of the stored ones with the same region and window.

        ``rows`` are read several times, so they should come from a stored table.
        """
        day = F.to_date("window_start")
        days = {r[0] for r in rows.select(day.alias("day")).distinct().collect()}
        before = _current(self.spark, self.path)
        folder = uuid.uuid4().hex
        others = read_windows(self.spark, self.path, days).join(rows.select(*KEY), KEY, "left_anti")
        rows = others.unionByName(rows, allowMissingColumns=True)
        if days:
            rows.withColumn("day", day).repartition("day", F.pmod(F.hash("region_id"), F.lit(16))).write.partitionBy("day").parquet(
                f"{self.path}/rows/{folder}"
            )
        last = _log(self.spark, self.path).agg(F.max("version")).first()[0] or 0
        entries = [(d, folder, label, last + 1) for d in days] or [(None, folder, label, last + 1)]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self._clear(before, days)
        self.own.append(folder)

    def _clear(self, before: dict, days: set) -> None:
        """Remove days that this writer wrote itself and that the write before the last replaced.

        Readers that began before the last write still find what they planned to read.
        """
        for place in self.unread:
            system, folder = fs.FileSystem.from_uri(place)
            system.delete_dir(folder)
        self.unread = [f"{self.path}/rows/{before[d]}/day={d}" for d in days if before.get(d) in self.own]


def folded(spark: SparkSession, path: str, fresh: DataFrame, run) -> DataFrame:
    """The windows of ``fresh`` with their stored trips added to the new ones.

    ``fresh`` are the partial measures of trips that the table does not hold yet and ``run``
    the date of the run, which goes into ``first_run`` and ``last_run``; ``revisions``
    counts the runs that wrote a window.
    """
    days = {r[0] for r in fresh.select(F.to_date("window_start")).distinct().collect()}
    stored = read_windows(spark, path, days)
    today = F.lit(run).cast("date")
    sums = [c for c in PARTIAL_COLUMNS if c not in (*KEY, "window_end", "duration_counts")]

    def added(name: str) -> F.Column:
        new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
        both = (new + old).cast(fresh.schema[name].dataType)
        return F.coalesce(both, new, old).alias(name)

    none = F.expr("cast(array() as array<struct<value: int, count: bigint>>)")
    counts = [F.map_from_entries(F.coalesce(F.col(f"{side}.duration_counts"), none)) for side in ("new", "old")]
    pooled = F.map_zip_with(*counts, lambda k, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))
    pairs = F.transform(F.map_entries(pooled), lambda e: F.struct(e["key"].alias("value"), e["value"].alias("count")))
    joined = fresh.alias("new").join(stored.alias("old"), KEY, "left")
    return joined.select(
        *KEY, F.col("new.window_end").alias("window_end"), *[added(c) for c in sums], pairs.alias("duration_counts"),
        F.coalesce("old.first_run", today).alias("first_run"), today.alias("last_run"),
        (F.coalesce("old.revisions", F.lit(0)) + 1).cast("long").alias("revisions"),
    ).select(*PARTIAL_COLUMNS, "first_run", "last_run", "revisions")


def serving_windows(stored: DataFrame, metric: str = "trip_count") -> DataFrame:
    """Number each region's windows back from its latest, and rank the regions of each window.

    Ranks go by ``metric`` (``trip_count``, ``avg_fare`` or ``total_distance``), the greatest
    first, and then by region.
    """
    if metric not in ("trip_count", "avg_fare", "total_distance"):
        raise ValueError(f"metric must be trip_count, avg_fare or total_distance, not {metric!r}")
    back = F.row_number().over(Window.partitionBy("region_id").orderBy(F.desc("window_start"))) - 1
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc(metric), "region_id"))
    return stored.select("*", back.cast("long").alias("windows_back"), rank.cast("int").alias("region_rank"))
