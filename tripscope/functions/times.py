"""Event-time parsing and formatting.

Two parsers exist because the two sides of the pipeline disagree: the streaming
job repairs the suffix forms producers emit and accepts any ISO offset, while
the producers' own decoder accepts exactly three layouts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with optional fraction, then Z, +00:00Z, another offset or no zone.
ISO_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|\+00:00Z|[+-]\d{2}:\d{2})?$"

# The producers' three accepted layouts, all read as UTC.
STRICT_FRACTION_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"
STRICT_SECONDS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
STRICT_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def normalize_event_time(text: Column) -> Column:
    """Parse the streaming job's event-time text to a UTC timestamp.

    ``Z``, ``+00:00Z``, ``+00:00`` and a missing zone all mean UTC; other
    offsets are converted. A space for ``T``, a bare year or an impossible
    date gives null. The shape is checked by regex first because Spark's cast
    alone is more lenient (it reads ``2026`` as a date).
    """
    core = F.regexp_extract(text, ISO_EVENT_TIME, 1)
    zone = F.regexp_extract(text, ISO_EVENT_TIME, 3)
    fixed_zone = F.when(zone.isin("", "Z", "+00:00Z"), F.lit("Z")).otherwise(zone)
    return F.when(
        text.rlike(ISO_EVENT_TIME), F.try_to_timestamp(F.concat(core, fixed_zone))
    ).cast("timestamp")


def parse_event_time_strict(text: Column) -> Column:
    """Parse only the producers' three layouts, read as UTC; anything else is null.

    No white space is trimmed and the ``Z`` must be upper case.
    """
    with_t = F.regexp_replace(text, "Z$", "")
    return (
        F.when(
            text.rlike(STRICT_FRACTION_Z) | text.rlike(STRICT_SECONDS_Z),
            F.try_to_timestamp(F.concat(with_t, F.lit("Z"))),
        )
        .when(text.rlike(STRICT_SPACE), F.try_to_timestamp(F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))))
        .cast("timestamp")
    )


def event_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, fraction truncated."""
    return F.unix_millis(ts)


def iso_utc_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` when the microseconds are not
    zero, then ``Z``: the producers' wire format for event times."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) - F.unix_seconds(ts) * F.lit(1000000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(whole, frac, F.lit("Z"))


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(interval: str) -> float:
    """Seconds in a simple interval text such as ``"5 minutes"`` or ``"1 hour"``."""
    amount, unit = interval.strip().split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_SECONDS:
        raise ValueError(f"unsupported interval unit in {interval!r}")
    return float(amount) * _UNIT_SECONDS[unit]
