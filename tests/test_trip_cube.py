"""The analysis cube against plain Python."""

import datetime
import itertools
import json
import math
from collections import defaultdict

from tripscope.operators import trip_cube

KINDS = {"vehicle_type": trip_cube.VEHICLE_TYPES, "payment_method": trip_cube.PAYMENT_METHODS}


def plain_cube(trips):
    """``trips``: the four dimensions, then id, fare, distance and duration."""
    cells = defaultdict(list)
    for t in trips:
        for kept in itertools.product((True, False), repeat=4):
            cells[tuple(v if k else None for v, k in zip(t, kept))].append(t[4:])
    return {
        k: (len(v), len({t[0] for t in v}), *(math.fsum(t[i] for t in v) for i in (1, 2, 3)))
        for k, v in cells.items()
    }


def check(found, want):
    rows = {tuple(r[:4]): tuple(r[4:]) for r in found.collect()}
    assert found.columns == [*trip_cube.DIMENSIONS, "trips", "distinct_trips", "revenue", "distance", "duration"]
    assert rows.keys() == want.keys() and len(rows) == found.count()
    for key, values in want.items():
        assert rows[key][:2] == values[:2]
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(rows[key][2:], values[2:]))


def test_ids_in_several_cells_count_once_in_subtotals(spark):
    schema = "day date, region_id int, vehicle_type string, payment_method string, trip_id string, fare double, distance double, duration int"
    days = [r["d"] for r in spark.sql("select explode(sequence(date'2026-03-01', date'2026-03-03')) as d").collect()]
    trips = [(days[i % 3], i % 2, "shared", "cash", f"t{i % 7}", i / 4, 1.5, 60 + i) for i in range(40)] + [(days[0], 1, "luxury", "cash", "alone", 1.0, 1.0, 60)] * 2
    check(trip_cube.trip_cube(spark.createDataFrame(trips, schema)), plain_cube(trips))
    assert trip_cube.trip_cube(spark.createDataFrame([], schema)).count() == 0


def test_kinds_of_odd_messages(spark):
    """Message bodies made up for the test."""
    bodies = {
        '{"vehicle_type": "luxury", "payment_method": "cash"}': ("luxury", "cash"),
        '{"vehicle_type": "Luxury", "payment_method": 5}': ("unknown", "unknown"),
        '{"vehicle_type": "shared", "vehicle_type": "economy", "payment_method": null}': ("economy", "unknown"),
        '{"vehicle_type": "shared", "vehicle_type": null}': ("unknown", "unknown"),
        "no object": ("unknown", "unknown"),
        None: ("unknown", "unknown"),
    }
    rows = trip_cube.with_trip_kinds(spark.createDataFrame([(b,) for b in bodies], "msg_value string")).collect()
    assert {r["msg_value"]: (r["vehicle_type"], r["payment_method"]) for r in rows} == bodies
