"""The streaming job's lenient message parser and the split it feeds.

A message is accepted when its body is one strict JSON object holding only the
six trip keys with usable types, a trip id, a region id and a readable event
time. Everything else is rejected with the first reason that applies, in this
order: empty, malformed_json, unknown_field, bad_type, missing_required,
bad_event_time.

The body is parsed once, by ``from_json`` with every field typed as a variant,
so the JSON type of each field stays visible (a numeric id, an object id, text
in a number field) while a repeated key keeps its last value. Text after a
complete object is ignored, as the job's JSON reader does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.numbers import NUMERIC_TEXT, truncate_to_int
from tripscope.functions.times import normalize_event_time
from tripscope.schemas import TRIP_FIELDS

REJECT_REASONS = [
    "empty",
    "malformed_json",
    "unknown_field",
    "bad_type",
    "missing_required",
    "bad_event_time",
]

_CORRUPT = "_corrupt_body"
_BODY = T.StructType(
    [T.StructField(name, T.VariantType()) for name in TRIP_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number(jtype: Column) -> Column:
    return jtype.isin(*_NUMBER_TYPES) | jtype.startswith("DECIMAL")


def _is_container(jtype: Column) -> Column:
    return jtype.startswith("OBJECT") | jtype.startswith("ARRAY")


def _present(jtype: Column) -> Column:
    return jtype.isNotNull() & (jtype != F.lit("VOID"))


def parse_trip_messages(
    messages: DataFrame, value_col: str = "msg_value", on_bad_time: str = "reject"
) -> DataFrame:
    """Add ``raw``, the six typed trip columns and ``reject_reason`` to each message.

    Typed columns are null for rejected messages. A numeric trip id becomes its
    text; fractional region ids and durations truncate toward zero; ids are
    not trimmed.

    ``on_bad_time="now"`` accepts a present but unreadable event time and
    stamps the trip with the current time, as the original job did; the
    default rejects it, since a current time can push the watermark past all
    historical data. An absent or null time is rejected either way.

    The work is staged in successive projections so each costly expression
    (the JSON parse, each field's JSON type) is computed once per row. A
    filter on ``reject_reason`` placed directly on this result would be pushed
    into the projection and evaluate the parse a second time; filter above
    ``observe_outcomes`` instead.
    """
    if on_bad_time not in ("reject", "now"):
        raise ValueError("on_bad_time must be 'reject' or 'now'")
    value = F.col(value_col)
    body = F.col("_body")
    staged = messages.withColumn("_body", F.from_json(value, _BODY, _STRICT_JSON)).withColumn(
        "_keys", F.json_object_keys(value)
    )
    # Each field's JSON type (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, VOID for
    # a JSON null, null when absent) and its text.
    staged = staged.select(
        "*",
        *[F.expr(f"schema_of_variant(`_body`.`{n}`)").alias(f"_t_{n}") for n in TRIP_FIELDS],
        *[body.getField(n).cast("string").alias(f"_s_{n}") for n in TRIP_FIELDS],
    )
    jtype = {n: F.col(f"_t_{n}") for n in TRIP_FIELDS}
    text = {n: F.col(f"_s_{n}") for n in TRIP_FIELDS}

    number_cols = []
    number_ok = []
    for n in ("region_id", "fare", "duration", "distance"):
        usable = _is_number(jtype[n]) | ((jtype[n] == F.lit("STRING")) & text[n].rlike(NUMERIC_TEXT))
        number_ok.append(~_present(jtype[n]) | usable)
        number_cols.append(F.when(usable, F.trim(text[n]).try_cast("double")).alias(f"_d_{n}"))
    event_time = normalize_event_time(text["event_time"])
    if on_bad_time == "now":
        event_time = F.when(_present(jtype["event_time"]), F.coalesce(event_time, F.current_timestamp()))
    staged = staged.select(
        "*",
        *number_cols,
        F.array(*number_ok).alias("_numbers_ok"),
        event_time.alias("_event_time"),
    )
    number = {n: F.col(f"_d_{n}") for n in ("region_id", "fare", "duration", "distance")}
    staged = staged.select(
        "*",
        truncate_to_int(number["region_id"]).alias("_region_int"),
        truncate_to_int(number["duration"]).alias("_duration_int"),
    )

    ints_fit = (number["region_id"].isNull() | F.col("_region_int").isNotNull()) & (
        number["duration"].isNull() | F.col("_duration_int").isNotNull()
    )
    id_type = jtype["trip_id"]
    bad_type = (
        _is_container(id_type)
        | (id_type == F.lit("BOOLEAN"))
        | _is_container(jtype["event_time"])
        | ~F.array_min(F.col("_numbers_ok"))
        | ~ints_fit
    )
    allowed = F.array(*[F.lit(n) for n in TRIP_FIELDS])
    reason = (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("empty"))
        .when(
            body.isNull() | body.getField(_CORRUPT).isNotNull() | F.col("_keys").isNull(),
            F.lit("malformed_json"),
        )
        .when(F.size(F.array_except(F.col("_keys"), allowed)) > 0, F.lit("unknown_field"))
        .when(bad_type, F.lit("bad_type"))
        .when(~_present(id_type) | ~_present(jtype["region_id"]), F.lit("missing_required"))
        .when(F.col("_event_time").isNull(), F.lit("bad_event_time"))
    )
    staged = staged.withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return staged.select(
        *messages.columns,
        value.alias("raw"),
        F.when(accepted, text["trip_id"]).alias("trip_id"),
        F.when(accepted, F.col("_region_int")).alias("region_id"),
        F.when(accepted, F.col("_event_time")).alias("event_time"),
        F.when(accepted, number["fare"]).alias("fare"),
        F.when(accepted, F.col("_duration_int")).alias("duration"),
        F.when(accepted, number["distance"]).alias("distance"),
        "reject_reason",
    )


def split_messages(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Send each parsed message to exactly one side: (accepted, rejected)."""
    return (
        parsed.where(F.col("reject_reason").isNull()),
        parsed.where(F.col("reject_reason").isNotNull()),
    )


ACCEPTED_COLUMNS = [
    "topic_partition",
    "msg_offset",
    "publish_time",
    "trip_id",
    "region_id",
    "event_time",
    "fare",
    "duration",
    "distance",
]


def accepted_trips(parsed: DataFrame) -> DataFrame:
    """The typed trips the job accepts, with their message position."""
    return parsed.where(F.col("reject_reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """The rejected messages with their raw text and reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic_partition", "msg_offset", "publish_time", "raw", "reject_reason"
    )


_TIME_BODY = T.StructType(
    [T.StructField("event_time", T.VariantType()), T.StructField(_CORRUPT, T.StringType())]
)


def event_time_normalization(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """For messages whose body is a JSON object with ``event_time`` as a JSON
    string: the text, its UTC instant and epoch milliseconds.

    How many messages carry such a time is observed before the filter, which
    keeps the filter from being pushed into (and re-running) the parse.
    """
    value = F.col(value_col)
    body = F.from_json(value, _TIME_BODY, _STRICT_JSON)
    staged = messages.withColumn("_body", body).withColumn("_keys", F.json_object_keys(value))
    staged = staged.withColumn("_t", F.expr("schema_of_variant(`_body`.`event_time`)"))
    is_object = (
        value.isNotNull()
        & ~value.rlike(r"^\s*$")
        & F.col("_body").isNotNull()
        & F.col("_body").getField(_CORRUPT).isNull()
        & F.col("_keys").isNotNull()
    )
    text = F.col("_body").getField("event_time").cast("string")
    flagged = staged.select(
        *messages.columns,
        F.coalesce(is_object & (F.col("_t") == F.lit("STRING")), F.lit(False)).alias("_has_time"),
        text.alias("time_text"),
        normalize_event_time(text).alias("event_time"),
    ).observe(
        f"event_times_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("messages"),
        F.count_if("_has_time").alias("with_time"),
    )
    return flagged.where(F.col("_has_time")).drop("_has_time").withColumn(
        "event_millis", F.unix_millis("event_time")
    )


def observe_outcomes(parsed: DataFrame, name: str | None = None) -> DataFrame:
    """Count parse outcomes as observed metrics of the query that consumes ``parsed``.

    Besides reporting (batch: ``Observation``; streaming: query progress), the
    observation point stops the accepted/rejected filters from being pushed
    into the parse projection, where they would re-run the JSON parse.
    """
    reason = F.col("reject_reason")
    counts = [F.count(F.lit(1)).alias("messages"), F.count_if(reason.isNull()).alias("accepted")]
    counts += [F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return parsed.observe(name or f"parse_outcomes_{uuid.uuid4().hex[:8]}", *counts)
