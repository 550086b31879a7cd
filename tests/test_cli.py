import os

from tripscope.__main__ import jobs, main


def test_lists_jobs():
    names = jobs()
    assert "window_metrics" in names and "alert_evaluation" in names
    assert "parsed_messages" not in names


def test_runs_a_job(spark, data_dir, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["trip_summary", "--tables", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
