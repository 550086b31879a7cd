"""Session settings and the shared work folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All trip and metric times are UTC; pin the session zone so windows and
    date formatting never depend on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local
    session without the setting gets a fresh folder of its own, which is then
    registered as the checkpoint directory.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="tripscope-")
    spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so later stages and
    retries start from stored data instead of recomputing the whole lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def max_instant(df: DataFrame, column: str):
    """The greatest value of a timestamp column as a literal Column (null if none).

    One scalar crosses to the driver, as epoch microseconds, so no time-zone
    conversion happens on the way back.
    """
    from pyspark.sql import functions as F

    micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def min_instant(df: DataFrame, column: str):
    """The least value of a timestamp column as a literal Column (null if none)."""
    from pyspark.sql import functions as F

    micros = df.agg(F.min(F.unix_micros(F.col(column)))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))
