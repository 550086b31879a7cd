"""The six trip measures and the aggregations built from them.

The measures follow the streaming job's accumulator exactly:

* ``trip_count`` counts every row, repeats and rows with null measures included;
* ``avg_fare`` and ``avg_duration`` divide the sum of non-null values by the
  count of *all* rows, so fares ``[10, null]`` average 5.0;
* ``total_distance`` is the sum of non-null distances;
* ``p50_duration`` and ``p95_duration`` are exact nearest-rank percentiles: the
  value of 1-based rank ``ceil(p * n)`` among the ``n`` non-null durations,
  which is what ``percentile_disc`` computes;
* every measure is 0.0, never null, when it has no non-null input.

All measures are plain aggregate expressions, so one ``groupBy().agg()`` does
a map-side partial aggregation and a single shuffle; ``percentile_disc`` keeps a
map of value counts, whose size is bounded by the distinct durations of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.regions import normalize_region

MEASURE_COLUMNS = [
    "trip_count",
    "avg_fare",
    "total_distance",
    "avg_duration",
    "p50_duration",
    "p95_duration",
]


# Fares and distances are summed as exact decimals at this scale, so a sum does
# not depend on the order rows meet in (partitioning, retries, roll-ups).
EXACT_SUM_TYPE = "decimal(38,9)"
# Values below this fit such a sum 100 billion times over.
EXACT_VALUE_LIMIT = 1e18


def _zero_if_null(col: Column) -> Column:
    return F.coalesce(col.cast("double"), F.lit(0.0))


def exact_value(name: str) -> Column:
    """The column as an exact decimal; null where that would change or not fit it."""
    value = F.col(name)
    exact = F.when(F.abs(value) < EXACT_VALUE_LIMIT, value.try_cast(EXACT_SUM_TYPE))
    return F.when(exact.cast("double") == value, exact)


def inexact_count(name: str) -> Column:
    """How many non-null values have no exact decimal: very large or infinite ones, NaN,
    and those with more than nine decimals."""
    return F.count_if(F.col(name).isNotNull() & exact_value(name).isNull())


def stable_sum(name: str) -> Column:
    """Order-independent sum of a double column: summed as an exact decimal and
    returned as a double. A group holding a value that the decimal would change
    keeps the floating-point sum, so no value is lost."""
    exact = F.sum(exact_value(name)).cast("double")
    return F.when(inexact_count(name) > 0, F.sum(name)).otherwise(exact)


def duration_percentile(p: float, duration: str = "duration") -> Column:
    """Exact nearest-rank percentile of the non-null durations; 0.0 if none."""
    return _zero_if_null(F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{duration}`)"))


def trip_measures(percentiles: Sequence[float] = (0.5, 0.95)) -> list[Column]:
    """Aggregate expressions for the six measures (more percentiles on request)."""
    count = F.count(F.lit(1))
    cols = [
        count.alias("trip_count"),
        _zero_if_null(F.try_divide(stable_sum("fare"), count)).alias("avg_fare"),
        _zero_if_null(stable_sum("distance")).alias("total_distance"),
        _zero_if_null(F.try_divide(F.sum(F.col("duration").cast("bigint")), count)).alias("avg_duration"),
    ]
    for p in percentiles:
        cols.append(duration_percentile(p).alias(f"p{round(p * 100):d}_duration"))
    return cols


def summarize_trips(trips: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """The six measures for any grouping; no grouping gives one row, zeros for no input."""
    return trips.groupBy(*by).agg(*trip_measures())


def window_metrics(
    trips: DataFrame,
    size: str = "1 minute",
    time_col: str = "event_time",
    percentiles: Sequence[float] = (0.5, 0.95),
) -> DataFrame:
    """Per clamped region and epoch-aligned, half-open tumbling window.

    One row per region and window holding at least one trip. The same code
    serves a batch table and a watermarked stream. Grouping on region *and*
    window spreads a hot region over many shuffle partitions.
    """
    grouped = trips.groupBy(
        normalize_region(F.col("region_id")).alias("region_id"),
        F.window(time_col, size).alias("window"),
    ).agg(*trip_measures(percentiles))
    names = MEASURE_COLUMNS[:4] + [f"p{round(p * 100):d}_duration" for p in percentiles]
    return grouped.select(
        "region_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *names,
    )


def summary_by_region(trips: DataFrame) -> DataFrame:
    """The six measures per clamped region over the whole input."""
    return summarize_trips(trips, [normalize_region(F.col("region_id")).alias("region_id")])
