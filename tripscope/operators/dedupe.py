"""Removing repeated trips: trips are equal when their ids are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.operators.lateness import ARRIVAL_ORDER


def dedupe_trips(trips: DataFrame, key: str = "trip_id", order: list[str] | None = None) -> DataFrame:
    """Keep the first-arriving trip of each id, ids compared exactly.

    ``min_by`` is a partial aggregate: every map task keeps one candidate per
    id before the shuffle, so an id repeated across a large share of the input
    still sends only one row per task.
    """
    arrival = order or ARRIVAL_ORDER
    others = [c for c in trips.columns if c != key]
    best = F.min_by(F.struct(*others), F.struct(*arrival))
    return trips.groupBy(key).agg(best.alias("_first")).select(key, "_first.*")
