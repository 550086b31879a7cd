"""A plain-Python statement of the topic parser and trip measures, row by row,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

FIELDS = ["trip_id", "region_id", "event_time", "fare", "duration", "distance"]
WS = re.compile(r"^[ \t\n\x0b\f\r]*$")
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|\+00:00Z|[+-]\d{2}:\d{2})?$")
UTC = dt.timezone.utc


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _pairs(pairs):
    return ("__pairs__", pairs)


def parse_time(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8) or "Z"
    try:
        value = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    if zone not in ("Z", "+00:00Z"):
        sign = 1 if zone[0] == "+" else -1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def parse_message(value):
    """(reject_reason, trip dict or None) for one message body."""
    if value is None or WS.match(value):
        return "empty", None
    decoder = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_no_constants)
    try:
        obj, _ = decoder.raw_decode(value.lstrip(" \t\n\r"))
    except (ValueError, _Bad):
        return "malformed_json", None
    if not (isinstance(obj, tuple) and obj[0] == "__pairs__"):
        return "malformed_json", None
    pairs = obj[1]
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None
    body = dict(pairs)

    def nested(v):
        return isinstance(v, tuple) or isinstance(v, list)

    tid = body.get("trip_id")
    bad = nested(tid) or isinstance(tid, bool) or nested(body.get("event_time"))
    numbers = {}
    for name in ("region_id", "fare", "duration", "distance"):
        v = body.get(name)
        if v is None:
            numbers[name] = None
        elif isinstance(v, bool) or nested(v):
            bad = True
        elif isinstance(v, (int, float)):
            numbers[name] = float(v)
        elif isinstance(v, str) and NUMERIC.match(v):
            numbers[name] = float(v.strip())
        else:
            bad = True
    for name in ("region_id", "duration"):
        v = numbers.get(name)
        if v is not None:
            if not (-2147483649.0 < v < 2147483648.0):
                bad = True
            else:
                numbers[name] = int(v)
    if bad:
        return "bad_type", None
    if tid is None or body.get("region_id") is None:
        return "missing_required", None
    et = body.get("event_time")
    when = parse_time(et) if isinstance(et, str) else None
    if when is None:
        return "bad_event_time", None
    trip_id = tid if isinstance(tid, str) else json.dumps(tid)
    return None, {
        "trip_id": trip_id,
        "region_id": numbers["region_id"],
        "event_time": when,
        "fare": numbers["fare"],
        "duration": numbers["duration"],
        "distance": numbers["distance"],
    }


def clamp(region):
    if region is None:
        return -1
    if region == -2147483648:
        return 1
    return max(1, min(100, abs(region)))


def nearest_rank(values, p):
    if not values:
        return 0.0
    ordered = sorted(values)
    return float(ordered[max(1, math.ceil(p * len(ordered))) - 1])


def measures(group):
    n = len(group)
    fares = [t["fare"] for t in group if t["fare"] is not None]
    dists = [t["distance"] for t in group if t["distance"] is not None]
    durs = [t["duration"] for t in group if t["duration"] is not None]
    return (
        n,
        sum(fares) / n if n else 0.0,
        sum(dists) if dists else 0.0,
        sum(durs) / n if n else 0.0,
        nearest_rank(durs, 0.5),
        nearest_rank(durs, 0.95),
    )


def window_metrics(trips, seconds=60):
    groups = defaultdict(list)
    for t in trips:
        epoch = int(t["event_time"].replace(tzinfo=UTC).timestamp() // seconds * seconds)
        groups[(clamp(t["region_id"]), dt.datetime.fromtimestamp(epoch, UTC).replace(tzinfo=None))].append(t)
    return {key: measures(g) for key, g in groups.items()}


STRICT_TIMES = [
    (re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"), "%Y-%m-%dT%H:%M:%S.%fZ"),
    (re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), "%Y-%m-%dT%H:%M:%SZ"),
    (re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), "%Y-%m-%d %H:%M:%S"),
]


def strict_time(text):
    if not isinstance(text, str):
        return None
    for pattern, layout in STRICT_TIMES:
        if pattern.match(text):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


def _strict_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v.strip())
    return None


def strict_decode(value):
    """The producers' decoder: standard JSON, then the ingest profile; None if not decoded."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    tid = obj.get("trip_id")
    if not isinstance(tid, str) or not 1 <= len(tid) <= 50 or not tid.strip():
        return None
    numbers = {k: _strict_number(obj.get(k)) for k in ("region_id", "fare", "duration", "distance")}
    for k in ("region_id", "duration"):
        v = numbers[k]
        numbers[k] = int(v) if v is not None and v == math.floor(v) and -2**31 <= v < 2**31 else None
    when = strict_time(obj.get("event_time"))
    ok = (
        numbers["region_id"] is not None and 1 <= numbers["region_id"] <= 100
        and when is not None
        and numbers["fare"] is not None and 0 <= numbers["fare"] <= 1000
        and numbers["duration"] is not None and 60 <= numbers["duration"] <= 7200
        and numbers["distance"] is not None and 0.1 <= numbers["distance"] <= 200
    )
    if not ok:
        return None
    return (tid.strip(), numbers["region_id"], when, numbers["fare"], numbers["duration"], numbers["distance"])


def time_text(value):
    """The event_time string of a body the lenient parser reads as an object, else None."""
    if value is None or WS.match(value):
        return None
    decoder = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_no_constants)
    try:
        obj, _ = decoder.raw_decode(value.lstrip(" \t\n\r"))
    except (ValueError, _Bad):
        return None
    if not (isinstance(obj, tuple) and obj[0] == "__pairs__"):
        return None
    text = dict(obj[1]).get("event_time")
    return text if isinstance(text, str) else None
