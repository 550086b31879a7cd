"""Dead-letter envelopes for rejected messages and their console preview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constant fields of every envelope, as the streaming job writes them.
ERROR_TYPE = "JSON_PARSING_ERROR"
ERROR_REASON = "Failed to parse JSON to TripEvent"
DEFAULT_COMPONENT = "TripMetricsJob"
PREVIEW_PREFIX = "DLQ: "
PREVIEW_CHARS = 100
PREVIEW_SUFFIX = "..."


def local_iso_text(ts: Column) -> Column:
    """ISO local date-time text in UTC, shortest form: ``2026-03-10T00:00``,
    seconds only when non-zero, and a fraction of 3, 6 or 9 digits only when
    needed."""
    micros = F.unix_micros(ts) - F.unix_seconds(ts) * F.lit(1000000)
    seconds = F.second(ts)
    minute_text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    second_text = F.concat(F.lit(":"), F.lpad(seconds.cast("string"), 2, "0"))
    fraction = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("int").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.when((seconds == 0) & (micros == 0), minute_text).otherwise(
        F.concat(minute_text, second_text, fraction)
    )


def dead_letter_envelope(
    rejected: DataFrame,
    at: dt.datetime | str | None = None,
    component: str = DEFAULT_COMPONENT,
    raw_col: str = "raw",
) -> DataFrame:
    """Wrap each rejected message in the dead-letter envelope.

    ``envelope`` is compact JSON with originalMessage (JSON null for a null
    message), errorType, timestamp, processingComponent and errorReason in
    that order; the five fields are also returned as columns. ``at`` fixes the
    processing time; by default it is the current time.
    """
    at_col = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    fields = [
        F.col(raw_col).alias("originalMessage"),
        F.lit(ERROR_TYPE).alias("errorType"),
        local_iso_text(at_col).alias("timestamp"),
        F.lit(component).alias("processingComponent"),
        F.lit(ERROR_REASON).alias("errorReason"),
    ]
    with_fields = rejected.select("*", *fields)
    names = ["originalMessage", "errorType", "timestamp", "processingComponent", "errorReason"]
    envelope = F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})
    return with_fields.withColumn("envelope", envelope)


def dead_letter_preview(envelopes: DataFrame) -> DataFrame:
    """``DLQ: `` + the first 100 characters of the envelope + ``...`` (always)."""
    return envelopes.withColumn(
        "preview",
        F.concat(F.lit(PREVIEW_PREFIX), F.substring("envelope", 1, PREVIEW_CHARS), F.lit(PREVIEW_SUFFIX)),
    )
