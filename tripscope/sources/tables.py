"""Reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
