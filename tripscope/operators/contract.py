"""Checking topic messages against the published trip contract (a JSON Schema).

Each message gets the distinct names of the fields that break a rule, sorted:
``_json`` when the body is not a strict JSON object, ``_extra`` when it has
keys the contract does not define, otherwise the offending field names.
JSON types must match exactly (text is not a number), enums are case-sensitive
and ``multipleOf`` steps are checked in decimal arithmetic, so 39.63 is a
multiple of 0.01 even though its binary double is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.json_bodies import is_one_json_value

# Rules of the published trip contract.
TRIP_ID_PATTERN = r"^trip_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
DRIVER_ID_PATTERN = r"^driver_[0-9]+$"
VEHICLE_TYPES = ["economy", "premium", "luxury", "shared"]
PAYMENT_METHODS = ["cash", "credit_card", "digital_wallet", "corporate"]
REQUIRED = ["trip_id", "region_id", "event_time", "fare", "duration", "distance"]
OPTIONAL = ["pickup_location", "dropoff_location", "driver_id", "vehicle_type", "payment_method"]
# RFC 3339 date-time: T and Z in either case, an offset required, leap second allowed.
RFC3339 = (
    r"(?i)^\d{4}-(0[1-9]|1[0-2])-\d{2}T([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)

_ALL = REQUIRED + OPTIONAL
_CORRUPT = "_corrupt_body"
_BODY = T.StructType(
    [T.StructField(n, T.VariantType()) for n in _ALL] + [T.StructField(_CORRUPT, T.StringType())]
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBERS = _INTEGERS + ("DOUBLE", "FLOAT")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBERS) | t.startswith("DECIMAL")


def _exact(text: Column) -> Column:
    return text.try_cast("decimal(38,28)")


def _is_integer(t: Column, text: Column) -> Column:
    """JSON Schema integers: integral numbers, including forms like 5.0."""
    dec = _exact(text)
    return t.isin(*_INTEGERS) | ((t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")) & (dec == F.floor(dec)))


def _between(text: Column, low: float, high: float) -> Column:
    value = text.try_cast("double")
    return (value >= F.lit(low)) & (value <= F.lit(high))


def _multiple_of(text: Column, step: str) -> Column:
    dec = _exact(text)
    return dec.isNotNull() & ((dec % F.lit(step).cast("decimal(38,28)")) == 0)


def _location_ok(field: str) -> Column:
    loc = F.col("_body").getField(field)
    keys = F.json_object_keys(loc.cast("string"))
    lat_t = F.expr(f"schema_of_variant(variant_get(`_body`.`{field}`, '$.lat'))")
    lon_t = F.expr(f"schema_of_variant(variant_get(`_body`.`{field}`, '$.lon'))")
    lat = F.expr(f"cast(variant_get(`_body`.`{field}`, '$.lat') as string)")
    lon = F.expr(f"cast(variant_get(`_body`.`{field}`, '$.lon') as string)")
    return (
        F.col(f"_t_{field}").startswith("OBJECT")
        & (F.array_sort(keys) == F.array(F.lit("lat"), F.lit("lon")))
        & _is_number(lat_t)
        & _is_number(lon_t)
        & _between(lat, -90, 90)
        & _between(lon, -180, 180)
    )


def validate_contract(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add ``violations`` (sorted, comma-joined names, empty if none) and ``valid``."""
    value = F.col(value_col)
    staged = messages.withColumn("_body", F.from_json(value, _BODY, _STRICT_JSON)).withColumn(
        "_keys", F.json_object_keys(value)
    )
    staged = staged.select(
        "*",
        *[F.expr(f"schema_of_variant(`_body`.`{n}`)").alias(f"_t_{n}") for n in _ALL],
        *[F.col("_body").getField(n).cast("string").alias(f"_s_{n}") for n in _ALL],
    )
    t = {n: F.col(f"_t_{n}") for n in _ALL}
    s = {n: F.col(f"_s_{n}") for n in _ALL}
    present = {n: t[n].isNotNull() for n in _ALL}
    is_string = {n: t[n] == F.lit("STRING") for n in _ALL}

    rule_ok = {
        "trip_id": is_string["trip_id"] & s["trip_id"].rlike(TRIP_ID_PATTERN),
        "region_id": _is_integer(t["region_id"], s["region_id"]) & _between(s["region_id"], 1, 100),
        "event_time": is_string["event_time"]
        & s["event_time"].rlike(RFC3339)
        & F.try_to_timestamp(F.upper(F.regexp_replace(s["event_time"], r":60(\.\d+)?", ":59"))).isNotNull(),
        "fare": _is_number(t["fare"]) & _between(s["fare"], 0, 1000) & _multiple_of(s["fare"], "0.01"),
        "duration": _is_integer(t["duration"], s["duration"]) & _between(s["duration"], 60, 86400),
        "distance": _is_number(t["distance"])
        & _between(s["distance"], 0.1, 500)
        & _multiple_of(s["distance"], "0.1"),
        "pickup_location": _location_ok("pickup_location"),
        "dropoff_location": _location_ok("dropoff_location"),
        "driver_id": is_string["driver_id"] & s["driver_id"].rlike(DRIVER_ID_PATTERN),
        "vehicle_type": is_string["vehicle_type"] & s["vehicle_type"].isin(*VEHICLE_TYPES),
        "payment_method": is_string["payment_method"] & s["payment_method"].isin(*PAYMENT_METHODS),
    }
    field_flags = []
    for name in _ALL:
        broken = ~F.coalesce(rule_ok[name], F.lit(False))
        if name in REQUIRED:
            field_flags.append(F.when(~present[name] | broken, F.lit(name)))
        else:
            field_flags.append(F.when(present[name] & broken, F.lit(name)))
    extra = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(n) for n in _ALL]))) > 0
    not_object = (
        value.isNull()
        | F.col("_body").isNull()
        | F.col("_body").getField(_CORRUPT).isNotNull()
        | F.col("_keys").isNull()
        | ~is_one_json_value(value)
    )
    names = F.when(not_object, F.array(F.lit("_json"))).otherwise(
        F.array_sort(F.array_compact(F.array(F.when(extra, F.lit("_extra")), *field_flags)))
    )
    staged = staged.withColumn("_violations", names)
    return staged.select(
        *messages.columns,
        (F.size("_violations") == 0).alias("valid"),
        F.array_join("_violations", ",").alias("violations"),
        F.col("_violations").alias("violation_list"),
    )


def violation_report(validated: DataFrame) -> DataFrame:
    """Messages per violation name and their share of all messages, plus a row
    with a null violation counting the valid messages (present even when 0).

    One pass: each message is exploded into its violation names (a valid one
    into a single null), and the first name of each message also counts it
    toward the total. The total is then spread over the small result, one row
    per violation name.
    """
    names = F.when(F.col("valid"), F.array(F.lit(None).cast("string"))).otherwise(F.col("violation_list"))
    exploded = validated.select(F.posexplode(names).alias("pos", "violation"))
    counts = exploded.groupBy("violation").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("pos") == 0).alias("_firsts")
    )
    valid_row = counts.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("violation"),
        F.lit(0).cast("bigint").alias("messages"),
        F.lit(0).cast("bigint").alias("_firsts"),
    )
    merged = counts.unionByName(valid_row).groupBy("violation").agg(
        F.sum("messages").alias("messages"), F.sum("_firsts").alias("_firsts")
    )
    total = F.sum("_firsts").over(Window.partitionBy())
    return merged.select(
        "violation",
        F.col("messages").cast("bigint").alias("messages"),
        F.coalesce(F.try_divide(F.col("messages"), total), F.lit(0.0)).alias("share"),
    )
