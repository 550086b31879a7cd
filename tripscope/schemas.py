"""Fixed schemas of the trip data model."""

from pyspark.sql import types as T

TRIP_FIELDS = ["trip_id", "region_id", "event_time", "fare", "duration", "distance"]

TRIP = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)

# A landed message of the trip topic: its position, key, body and broker time.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
    ]
)

WINDOW_METRICS = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
        T.StructField("total_distance", T.DoubleType()),
        T.StructField("avg_duration", T.DoubleType()),
        T.StructField("p50_duration", T.DoubleType()),
        T.StructField("p95_duration", T.DoubleType()),
    ]
)

WINDOW_METRIC_COLUMNS = [f.name for f in WINDOW_METRICS.fields]

# Raw CSV export rows: the six trip fields as text.
CSV_TRIP_COLUMNS = list(TRIP_FIELDS)
