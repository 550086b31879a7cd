"""Jobs over the landed trip topic: parsing, the split, and trip measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import contract, dead_letters, dedupe, lateness, measures, parsing, reports, validation, windows
from tripscope.operators import batches as batches_op
from tripscope.session import work_folder
from tripscope.sources.tables import read_table
from tripscope.sources.topic import read_landed


PARSED_COLUMNS = [
    "topic_partition", "msg_offset", "publish_time", "raw",
    "trip_id", "region_id", "event_time", "fare", "duration", "distance", "reject_reason",
]


def parsed_messages(spark: SparkSession, folder: str, keep_raw: bool = True) -> DataFrame:
    """Every distinct topic message, parsed into a typed trip or a reject reason.

    Messages are parsed where they are scanned, so the parse runs over all
    input splits in parallel; copies of a landed message parse to identical
    rows and are removed after. Jobs that need only the typed trips drop the
    raw text first, so the shuffle carries the small typed columns instead of
    the message bodies. Parse outcomes are observed before the copies are
    removed; the observation also keeps filters on the outcome from being
    pushed into, and re-running, the parse.
    """
    landed = read_landed(spark, folder)
    parsed = parsing.observe_outcomes(parsing.parse_trip_messages(landed))
    columns = PARSED_COLUMNS if keep_raw else [c for c in PARSED_COLUMNS if c != "raw"]
    return parsed.select(*columns).distinct()


def topic_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips the streaming job accepts from the topic."""
    return parsing.accepted_trips(parsed_messages(spark, folder, keep_raw=False))


def parse_trip_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message with its typed trip or reject reason."""
    return parsed_messages(spark, folder).select(*PARSED_COLUMNS)


def accepted_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trips the streaming job accepts, typed, with their message position."""
    return topic_trips(spark, folder)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages the streaming job rejects, with raw text and reason."""
    return parsing.rejected_messages(parsed_messages(spark, folder))


def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one-minute region windows with the six trip measures."""
    return measures.window_metrics(topic_trips(spark, folder), "1 minute")


def window_metrics_p99(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute region windows with the six measures plus the exact p99 duration."""
    trips = topic_trips(spark, folder)
    return measures.window_metrics(trips, "1 minute", percentiles=(0.5, 0.95, 0.99))


def hourly_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The six trip measures per clamped region and one-hour window."""
    return measures.window_metrics(topic_trips(spark, folder), "1 hour")


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The six trip measures over all accepted trips; one row, zeros for no input."""
    return measures.summarize_trips(topic_trips(spark, folder))


def trip_summary_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The six trip measures per clamped region over the whole input."""
    return measures.summary_by_region(topic_trips(spark, folder))


# Parameters the registered jobs run with.
DEFAULT_REGION = 7
DEFAULT_PREVIEW_TIME = "2026-03-10 00:00:00"


def region_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per clamped region and each region's share, ordered by region."""
    return reports.region_distribution(topic_trips(spark, folder))


def trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time range and min, max and mean of fare, duration and distance."""
    return reports.profile_trips(topic_trips(spark, folder))


def region_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a null region and trips whose region had to be clamped."""
    return reports.region_key_report(topic_trips(spark, folder))


def region_key_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw region id with its grouping key and trip count."""
    return reports.region_key_clamp(topic_trips(spark, folder))


def parse_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per parse outcome; null stands for accepted."""
    return reports.parse_outcome_counts(parsed_messages(spark, folder, keep_raw=False))


def dead_letter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, rejects and reject share per one-minute arrival period."""
    return reports.dead_letter_rate(parsed_messages(spark, folder, keep_raw=False))


def closed_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute region windows a five-minute watermark has closed."""
    return windows.closed_window_metrics(topic_trips(spark, folder), "1 minute", "5 minutes")


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 duration per clamped region and hour."""
    return windows.approx_duration_percentiles(topic_trips(spark, folder), "1 hour")


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips, revenue and revenue change per clamped region."""
    return windows.revenue_by_region(topic_trips(spark, folder))


def window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted trip with the bounds of its one-minute window."""
    return windows.assign_windows(topic_trips(spark, folder), "1 minute").select(
        "topic_partition", "msg_offset", "trip_id", "event_time", "window_start", "window_end"
    )


def region_trips(spark: SparkSession, folder: str, region: int = DEFAULT_REGION) -> DataFrame:
    """Accepted trips sent with one raw region id (no clamping)."""
    return topic_trips(spark, folder).where(F.col("region_id") == F.lit(int(region))).select(
        "topic_partition", "msg_offset", "trip_id", "region_id", "event_time", "fare", "duration", "distance"
    )


def minute_to_hour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store one-minute partial states, then roll them up into exact hours."""
    partials = windows.minute_partials(topic_trips(spark, folder), "1 minute")
    stored = store_partials(partials, work_folder(spark, "minute-partials"))
    return windows.rollup_partials(stored, "1 hour")


def store_partials(partials: DataFrame, path: str) -> DataFrame:
    """Write partial window states as Parquet and read them back."""
    partials.write.parquet(path)
    return partials.sparkSession.read.parquet(path)


def dead_letter_envelopes(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """The dead-letter envelope of every rejected message."""
    env = dead_letters.dead_letter_envelope(
        parsing.rejected_messages(parsed_messages(spark, folder)), at=at
    )
    return env.select(
        "topic_partition", "msg_offset", "reject_reason", "originalMessage", "errorType",
        "timestamp", "processingComponent", "errorReason", "envelope",
    )


def dead_letter_preview(spark: SparkSession, folder: str, at=DEFAULT_PREVIEW_TIME) -> DataFrame:
    """The console preview line of every dead letter, at a fixed processing time."""
    env = dead_letter_envelopes(spark, folder, at=at)
    return dead_letters.dead_letter_preview(env).select("topic_partition", "msg_offset", "preview")


def lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip, the watermark it meets on arrival and whether it is late or dropped."""
    return lateness.audit_lateness(topic_trips(spark, folder)).select(
        "topic_partition", "msg_offset", "event_time", "watermark", "is_late",
        "lateness_ms", "window_end", "would_drop",
    )


def late_row_window_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per region window, how many trips a per-arrival watermark would drop."""
    audited = lateness.audit_lateness(topic_trips(spark, folder))
    return lateness.late_row_window_impact(audited).select(
        "region_id", "window_start", "trip_count", "late_trips", "dropped_trips", "dropped_share"
    )


def interarrival_gaps(spark: SparkSession, folder: str, speed: float = 1.0) -> DataFrame:
    """Seconds since the previous trip in event-time order, divided by ``speed``."""
    return lateness.interarrival_gaps(topic_trips(spark, folder), speed).select(
        "topic_partition", "msg_offset", "event_time", "gap_seconds"
    )


def data_gaps(spark: SparkSession, folder: str, threshold: str = "5 minutes") -> DataFrame:
    """Periods without any accepted trip longer than ``threshold``."""
    return lateness.data_gaps(topic_trips(spark, folder), threshold)


def dedupe_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The first-arriving trip of each trip id."""
    return dedupe.dedupe_trips(topic_trips(spark, folder)).select(
        "trip_id", "topic_partition", "msg_offset", "publish_time", "region_id",
        "event_time", "fare", "duration", "distance",
    )


def dedup_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute region window metrics after removing repeated trips."""
    return measures.window_metrics(dedupe.dedupe_trips(topic_trips(spark, folder)), "1 minute")


def _landed_for_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed messages; jobs parse them where they are scanned and remove copies from their output."""
    return read_landed(spark, folder)


def event_time_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time text of object bodies with its UTC instant and epoch milliseconds."""
    return parsing.event_time_normalization(_landed_for_parsing(spark, folder)).select(
        "topic_partition", "msg_offset", "time_text", "event_time", "event_millis"
    ).distinct()


def strict_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Messages decoded as the producers' strict decoder does."""
    return validation.decode_messages(_landed_for_parsing(spark, folder)).select(
        "topic_partition", "msg_offset", "decoded", "trip_id", "region_id",
        "event_time", "fare", "duration", "distance",
    ).distinct()


def _validated_contract(spark: SparkSession, folder: str) -> DataFrame:
    return contract.validate_contract(_landed_for_parsing(spark, folder)).select(
        "topic_partition", "msg_offset", "valid", "violations", "violation_list"
    ).distinct()


def contract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's violations of the published trip contract."""
    return _validated_contract(spark, folder).select("topic_partition", "msg_offset", "valid", "violations")


def contract_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per contract violation and their share of all messages."""
    return contract.violation_report(_validated_contract(spark, folder))


def batch_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip of each bulk envelope, with position and batch size."""
    batches = read_table(spark, folder, "trip_batches")
    return batches_op.unpack_batches(batches).select(
        "batch_seq", "batch_id", "pos", "batch_size", "trip_id", "region_id",
        "event_time", "fare", "duration", "distance",
    )
