"""The streaming trip pipeline on Structured Streaming.

    topic ─ parse ─ split table ─┬─ rejected → dead-letter envelope → dead-letter sink
                                 └─ trips → 5-minute watermark → (clamped region, 1-minute window)
                                          → six measures → upsert into the metrics table

One query reads the topic from the earliest offset, parses every message once and writes
accepted trips and rejected messages to the split table, both in one committed batch. Two
more queries read the committed files of that table as their stream. Each query has its own
checkpoint, so a restart of any of them resumes from what it has committed, and no message
is parsed, counted or reported twice. (A broker delivers every partition and offset once; a
landed table replayed as a topic must be free of copies.)

Windows are emitted once, in append mode, when the watermark passes their
end; rows behind the watermark whose window is already closed are dropped by
Spark's state eviction. Emitted windows carry the time at which Spark planned their
micro-batch as their version. A batch that is run again after a crash has the same time, so
it repeats the same rows and never hides what another job wrote in between.

Spark keeps one watermark for the whole query (the greatest event time seen
minus the delay), so an idle topic partition does not hold it back and no
idleness setting is needed.

Parse outcomes are counted per micro-batch with ``observe`` and reported in the progress of
the splitting query under ``parse_outcomes``. The ``observe`` node also keeps filters from
being pushed into the parse.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripscope.operators import dead_letters, measures, parsing
from tripscope.schemas import MESSAGE, TRIP
from tripscope.session import use_utc
from tripscope.sources import store

WATERMARK_DELAY = "5 minutes"
WINDOW_SIZE = "1 minute"

#: A parsed message: a typed trip, or the raw text and the reason for its rejection.
SPLIT = T.StructType(
    [f for f in MESSAGE.fields if f.name in ("topic_partition", "msg_offset", "publish_time")]
    + TRIP.fields
    + [T.StructField("raw", T.StringType()), T.StructField("reject_reason", T.StringType())]
)


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded scan of the trip topic from the earliest offset.

    ``fmt="kafka"`` reads a broker (``source`` is the topic) and maps its
    columns to the landed layout; any file format reads a folder of landed
    messages with the fixed message schema.
    """
    use_utc(spark)
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("topic_partition"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("publish_time"),
        )
    reader = spark.readStream.schema(MESSAGE).format(fmt).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(source)


def parse_stream(messages: DataFrame, name: str = "parse_outcomes") -> DataFrame:
    """Parse every message once and count outcomes per micro-batch."""
    return parsing.observe_outcomes(parsing.parse_trip_messages(messages), name)


def trip_metrics(parsed: DataFrame, size: str = WINDOW_SIZE, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Windowed region metrics of accepted trips under an event-time watermark.

    The source delivers each (partition, offset) once. No row-level late filter
    runs before the aggregate: a row is dropped only when its whole window has
    been emitted, so late rows of still-open windows count.
    """
    trips = parsing.accepted_trips(parsed).withWatermark("event_time", delay)
    return measures.window_metrics(trips, size)


def dead_letter_stream(parsed: DataFrame, component: str = dead_letters.DEFAULT_COMPONENT) -> DataFrame:
    """Envelopes of rejected messages; no event-time window or lateness applies,
    so every rejected message gets its envelope however late it arrives."""
    rejected = parsing.rejected_messages(parsed)
    return dead_letters.dead_letter_envelope(rejected, component=component).select(
        "topic_partition", "msg_offset", "reject_reason", "originalMessage", "errorType",
        "timestamp", "processingComponent", "errorReason", "envelope",
    )


@dataclass
class Trigger:
    """How a query runs: until the input is drained (``available_now``) or every ``interval``."""

    available_now: bool = True
    interval: str = "1 second"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def start_metrics_job(
    metrics: DataFrame, table: str, checkpoint: str, trigger: Trigger | None = None, run_id: int = 0
) -> StreamingQuery:
    """Upsert each micro-batch's emitted windows into the metrics table.

    ``run_id`` is stored with the windows that this run emits.
    """
    versioned = metrics.withColumns({"run": F.lit(run_id), "version": F.unix_micros(F.current_timestamp())})

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.append_versions(batch, table)

    writer = (
        versioned.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .queryName(f"trip_metrics_{run_id}")
    )
    return (trigger or Trigger()).apply(writer).start()


def start_file_job(rows: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append rows to a file sink; its commit log makes the output exactly-once."""
    writer = rows.writeStream.outputMode("append").format(fmt).option("path", path).option(
        "checkpointLocation", checkpoint
    )
    return (trigger or Trigger()).apply(writer).start()


def start_split_job(
    messages: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Parse every message of a topic stream once and write the outcome to the split table.

    Accepted trips and rejected messages lie in the same files, so that each micro-batch
    commits both or neither, and no rows are sorted to part them.
    """
    parsed = parse_stream(messages).withColumn("raw", F.when(F.col("reject_reason").isNotNull(), F.col("raw")))
    writer = (
        parsed.select(*SPLIT.names).writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return (trigger or Trigger()).apply(writer).start()


def read_split_stream(spark: SparkSession, path: str) -> DataFrame:
    """The split table as a stream of parsed messages; only committed files are read.

    A micro-batch takes all files that were committed since the last one. A limit could part
    the files of one splitting batch, which hold messages of the same time; the first of them
    would then move the watermark past trips in the others.
    """
    return spark.readStream.schema(SPLIT).parquet(path)


def start_dead_letter_job(
    parsed: DataFrame, dead_letter_path: str, checkpoint: str, trigger: Trigger | None = None,
    sink_fmt: str = "parquet", sink_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Write an envelope for every rejected message of a parsed stream.

    With ``sink_fmt="kafka"``, ``dead_letter_path`` names the dead-letter topic
    and the envelope is sent as both key and value (at least once); any file
    format writes the envelope rows under ``dead_letter_path`` exactly once.
    """
    envelopes = dead_letter_stream(parsed)
    if sink_fmt == "kafka":
        writer = (
            envelopes.select(F.col("envelope").alias("key"), F.col("envelope").alias("value"))
            .writeStream.format("kafka")
            .option("topic", dead_letter_path)
            .option("checkpointLocation", checkpoint)
            .options(**(sink_options or {}))
        )
        return (trigger or Trigger()).apply(writer).start()
    return start_file_job(envelopes, dead_letter_path, checkpoint, trigger, sink_fmt)


@dataclass
class PipelineRun:
    split: StreamingQuery
    metrics: StreamingQuery
    dead_letters: StreamingQuery

    def await_termination(self) -> None:
        for query in (self.split, self.metrics, self.dead_letters):
            query.awaitTermination()

    def outcomes(self) -> dict[str, int]:
        """Messages of this run so far, in all and per parse outcome, from its latest progress reports."""
        total: dict[str, int] = {}
        for progress in self.split.recentProgress:
            observed = progress["observedMetrics"].get("parse_outcomes")
            for name, count in (observed.asDict() if observed else {}).items():
                total[name] = total.get(name, 0) + count
        return total


def run_pipeline(
    spark: SparkSession,
    source: str,
    metrics_table: str,
    dead_letter_path: str,
    checkpoint_root: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    trigger: Trigger | None = None,
    run_id: int = 0,
) -> PipelineRun:
    """Start the three queries of the pipeline, or resume them from their checkpoints.

    The split table lies under ``checkpoint_root``, beside the checkpoints. If the run ends
    when its input is drained, the topic is split first; otherwise the other queries start
    as soon as the split table has its first batch.
    """
    trigger = trigger or Trigger()
    table = f"{checkpoint_root}/messages"
    messages = read_message_stream(spark, source, fmt, options, max_files_per_trigger)
    split = start_split_job(messages, table, f"{checkpoint_root}/split", trigger)
    if trigger.available_now:
        split.awaitTermination()
    while split.isActive and not any(p["numInputRows"] for p in split.recentProgress):
        time.sleep(0.5)
    parsed = read_split_stream(spark, table)
    metrics = start_metrics_job(trip_metrics(parsed), metrics_table, f"{checkpoint_root}/metrics", trigger, run_id)
    letters = start_dead_letter_job(parsed, dead_letter_path, f"{checkpoint_root}/dead_letters", trigger)
    return PipelineRun(split, metrics, letters)


def topic_scan(messages: DataFrame) -> DataFrame:
    """The raw topic, one row per delivered message, nothing parsed or filtered."""
    return messages.select("topic_partition", "msg_offset", "msg_key", "msg_value", "publish_time")


def dedupe_trip_stream(parsed: DataFrame, horizon: str = WATERMARK_DELAY) -> DataFrame:
    """Accepted trips with repeats of a trip id removed.

    A repeat arriving within ``horizon`` of the first copy's arrival is
    dropped; the dedup state expires with a watermark on arrival time. Keying
    the watermark on arrival rather than event time matters: the dedup
    operator discards rows behind its watermark, and a trip that is late by
    event time must still pass.
    """
    trips = parsing.accepted_trips(parsed).withWatermark("publish_time", horizon)
    return trips.dropDuplicatesWithinWatermark(["trip_id"])
