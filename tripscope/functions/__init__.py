"""Scalar Column functions: region keys, event times, numbers and encodings."""

from tripscope.functions.regions import normalize_region
from tripscope.functions.times import (
    normalize_event_time,
    parse_event_time_strict,
    event_millis,
    iso_utc_text,
)
from tripscope.functions.numbers import (
    decimal_text_to_double,
    truncate_to_int,
    shortest_double_text,
)

__all__ = [
    "normalize_region",
    "normalize_event_time",
    "parse_event_time_strict",
    "event_millis",
    "iso_utc_text",
    "decimal_text_to_double",
    "truncate_to_int",
    "shortest_double_text",
]
