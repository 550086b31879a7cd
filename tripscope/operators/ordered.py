"""Scans over one global order without a single-task window.

Operators such as inter-arrival gaps or a running watermark need each row's
predecessor in a total order over the whole table. A ``Window`` with no
partition key would run on one task. Instead the table is range-partitioned on
the (unique) order key, so every bucket holds a balanced slice even when many
rows share one time, and each bucket is scanned on its own. The value a
bucket needs from all earlier buckets (the carry-in) comes from a table with one
row per bucket, which is broadcast back; its size is the bucket count, a
setting, not the data size.

The bucket assignment is materialized with ``checkpoint`` so that a retried
task sees the same range boundaries as the first attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import cut_lineage

BUCKET = "_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_buckets(df: DataFrame, order: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Tag each row with its bucket of the global order and materialize."""
    ranged = df.repartitionByRange(_bucket_count(df, buckets), *order).withColumn(
        BUCKET, F.spark_partition_id()
    )
    return cut_lineage(ranged)


def with_previous(
    df: DataFrame, order: Sequence[str], value: str, out: str, buckets: int | None = None
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row in ``order`` (null for the first)."""
    ranged = range_buckets(df, order, buckets)
    in_bucket = Window.partitionBy(BUCKET).orderBy(*order)
    local = ranged.withColumn(out, F.lag(value).over(in_bucket))
    last = ranged.groupBy(BUCKET).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carry = last.select(BUCKET, F.lag("_last").over(Window.orderBy(BUCKET)).alias("_carry"))
    joined = local.join(F.broadcast(carry), BUCKET, "left")
    first_in_bucket = F.row_number().over(in_bucket) == 1
    return joined.withColumn(
        out, F.when(first_in_bucket, F.col("_carry")).otherwise(F.col(out))
    ).drop("_carry", BUCKET)


def with_running_max_before(
    df: DataFrame, order: Sequence[str], value: str, out: str, buckets: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly earlier in ``order``."""
    ranged = range_buckets(df, order, buckets)
    in_bucket = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(in_bucket))
    bucket_max = ranged.groupBy(BUCKET).agg(F.max(value).alias("_bmax"))
    carry = bucket_max.select(
        BUCKET,
        F.max("_bmax")
        .over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    joined = local.join(F.broadcast(carry), BUCKET, "left")
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop(
        "_local", "_carry", BUCKET
    )


def with_row_number(df: DataFrame, order: Sequence, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over the whole table."""
    ranged = range_buckets(df, order, buckets)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*order)))
    sizes = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    carry = sizes.select(
        BUCKET,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    joined = local.join(F.broadcast(carry), BUCKET, "left")
    return joined.withColumn(out, (F.col("_local") + F.col("_before")).cast("bigint")).drop(
        "_local", "_before", BUCKET
    )


def first_n(df: DataFrame, order: Sequence, n: int | None, out: str) -> DataFrame:
    """The first ``n`` rows in ``order`` (all when ``n`` is None or 0), numbered from 1 in ``out``."""
    ranked = with_row_number(df, order, out)
    return ranked.where(F.col(out) <= F.lit(int(n))) if n else ranked


def with_previous_in_group(
    df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str, bucket: str = "1 hour"
) -> DataFrame:
    """Add ``out``: the ``value`` of the previous row by ``ts`` within each ``keys`` group.

    Rows are sorted within (group, time bucket), so one very long group is
    spread over many tasks. A bucket's first row takes the last value of the
    group's previous non-empty bucket from a carry table with one row per
    group and bucket.
    """
    bucketed = df.withColumn("_tb", F.window(ts, bucket).getField("start"))
    part = [*keys, "_tb"]
    local = bucketed.withColumn(out, F.lag(value).over(Window.partitionBy(*part).orderBy(ts)))
    last = bucketed.groupBy(*part).agg(F.max_by(value, ts).alias("_last"))
    carry = last.select(
        *part, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_tb")).alias("_carry")
    )
    first = F.row_number().over(Window.partitionBy(*part).orderBy(ts)) == 1
    joined = local.join(carry, part, "left")
    return joined.withColumn(out, F.when(first, F.col("_carry")).otherwise(F.col(out))).drop("_carry", "_tb")
