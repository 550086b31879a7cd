"""The rewritten metrics table: daily runs, repeated runs and windows of other sizes."""

import os

import pytest
from pyspark.sql import functions as F

from tripscope.operators import measures, windows
from tripscope.plans import store_jobs, topic_jobs
from tripscope.schemas import WINDOW_METRIC_COLUMNS
from tripscope.sources import windows_table


def _rows(df, *more):
    return sorted(map(tuple, df.select(*WINDOW_METRIC_COLUMNS, *more).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_runs_give_the_windows_of_all_trips(spark, data_dir, scratch, scale):
    folder, table = f"{data_dir}/{scale}", f"{scratch}/metrics"
    found = store_jobs.metrics_table_refresh(spark, folder, table)
    trips = topic_jobs.accepted_trips(spark, folder)
    day = F.to_date("publish_time")
    runs = windows.assign_windows(trips.withColumn("region_id", measures.normalize_region(F.col("region_id"))))
    runs = runs.groupBy("region_id", "window_start").agg(
        F.min(day).alias("first_run"), F.max(day).alias("last_run"), F.count_distinct(day).alias("revisions")
    )
    want = measures.window_metrics(trips).join(runs, ["region_id", "window_start"])
    history = ("first_run", "last_run", "revisions")
    rows = _rows(found, *history)
    assert rows == _rows(want, *history) and any(r[-1] > 1 for r in rows)

    before = windows_table._log(spark, table).count()
    again = store_jobs.metrics_table_refresh(spark, folder, table)
    assert _rows(again, *history) == rows and windows_table._log(spark, table).count() == before
    # Only the current rows and those before the last run are still on disk.
    kept = sum(len(days) for days in (os.listdir(f"{table}/rows/{f}") for f in os.listdir(f"{table}/rows")))
    assert kept < 3 * found.select(F.to_date("window_start")).distinct().count() + 20


def test_a_failed_write_changes_nothing_for_readers(spark, data_dir, scratch, monkeypatch):
    trips = topic_jobs.accepted_trips(spark, f"{data_dir}/sf0.001")
    windows.minute_partials(trips).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    writer = windows_table.Writer(spark, f"{scratch}/table")
    writer.write(rows.where("region_id <= 50"), "first")
    before = windows_table.read_windows(spark, f"{scratch}/table").count()
    monkeypatch.setattr(spark, "createDataFrame", None)
    with pytest.raises(TypeError):
        writer.write(rows.withColumn("trip_count", F.lit(0).cast("long")), "second")
    monkeypatch.undo()
    stored = windows_table.read_windows(spark, f"{scratch}/table")
    assert stored.count() == before and stored.where("trip_count = 0").count() == 0
    assert writer.has("first") and not writer.has("second")
    writer.write(rows.where("region_id > 40").withColumn("trip_count", F.lit(0).cast("long")), "third")
    stored = windows_table.read_windows(spark, f"{scratch}/table")
    assert stored.count() == rows.count()
    assert stored.where("trip_count = 0").count() == rows.where("region_id > 40").count()


@pytest.mark.parametrize("size", [1, 5])
def test_serving_windows_of_any_size(spark, data_dir, size):
    folder = f"{data_dir}/sf0.001"
    found = store_jobs.serving_windows(spark, folder, size, "total_distance").collect()
    want = measures.window_metrics(topic_jobs.accepted_trips(spark, folder), f"{size} minutes").collect()
    assert sorted(tuple(r)[:9] for r in found) == sorted(map(tuple, want))
    for row in found:
        later = [r for r in want if r["region_id"] == row["region_id"] and r["window_start"] > row["window_start"]]
        ahead = [r for r in want if r["window_start"] == row["window_start"]
                 and (-r["total_distance"], r["region_id"]) < (-row["total_distance"], row["region_id"])]
        assert (row["windows_back"], row["region_rank"]) == (len(later), len(ahead) + 1)


def test_serving_windows_reject_wrong_parameters(spark):
    with pytest.raises(ValueError):
        store_jobs.serving_windows(spark, "", 0)
    with pytest.raises(ValueError):
        windows_table.serving_windows(spark.range(1), "p95_duration")
