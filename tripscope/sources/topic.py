"""The trip topic as landed: one row per delivered message."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.tables import read_table


def distinct_messages(landed: DataFrame) -> DataFrame:
    """One row per message: a (topic_partition, msg_offset) landed twice is
    the same message, and its copies are identical in every column.

    Deduplicating on all columns plans as a hash aggregate with the columns as
    keys (map-side partial, one shuffle); picking one copy per position would
    need ``first`` over a string, which falls back to a sort-based aggregate.
    """
    return landed.distinct()


def read_landed(spark: SparkSession, folder: str, table: str = "trip_messages") -> DataFrame:
    """The landed trip topic as stored, copies included."""
    return read_table(spark, folder, table).select(
        F.col("topic_partition").cast("int").alias("topic_partition"),
        F.col("msg_offset").cast("bigint").alias("msg_offset"),
        "msg_key",
        "msg_value",
        F.col("publish_time").cast("timestamp").alias("publish_time"),
    )


def read_messages(spark: SparkSession, folder: str, table: str = "trip_messages") -> DataFrame:
    """Distinct messages of the landed trip topic."""
    return distinct_messages(read_landed(spark, folder, table))


def published_positions(spark: SparkSession, path: str) -> DataFrame:
    """Topic positions of the messages in a folder of published messages; none if it is new."""
    schema = "topic_partition int, msg_offset bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_messages(
    messages: DataFrame,
    target: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
    order: str | None = None,
    writers: int | None = None,
) -> None:
    """Write keyed messages (``msg_key``, ``msg_value``) to a topic or a folder.

    ``fmt="kafka"`` sends to topic ``target`` (pass ``kafka.bootstrap.servers``
    and, for leader-only or all-replica acknowledgement, ``kafka.acks``);
    any file format writes the messages under ``target`` (an existing folder is
    an error unless ``mode`` says otherwise).

    With ``order``, one task writes all messages of a key, in ascending order of that
    column, which a keyed topic keeps. ``writers`` is the number of such tasks; a topic
    takes no more than its partitions at once. Without it, rows are written as they come.
    """
    opts = dict(options or {})
    if order:
        spread = messages.repartition(writers, "msg_key") if writers else messages.repartition("msg_key")
        messages = spread.sortWithinPartitions("msg_key", order)
    if fmt == "kafka":
        (
            messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("topic", target)
            .options(**opts)
            .save()
        )
        return
    messages.write.mode(mode).format(fmt).options(**opts).save(target)
