"""Session settings and job output locations.

Every job works in UTC: event text carries no zone and the tables store UTC
instants, so hour, day and week boundaries must not depend on the JVM zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC clock, adaptive execution)."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their tables, dead letters and stream checkpoints below it, so
    the location is visible to every executor and survives executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their "
            "output tables and stream checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lakeforge/{job}/{uuid.uuid4().hex}"


def appended(rows: DataFrame, folder: str | None, job: str) -> DataFrame:
    """Append ``rows`` to the table in ``folder`` and return the whole table.

    Without a folder the table is a new one of this run of ``job``.
    """
    folder = folder or run_dir(rows.sparkSession, job)
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def checkpointed(df):
    """Cut lineage for a DataFrame a job reads several times.

    A reliable checkpoint in the shared folder makes the work above it (a
    deduplicating shuffle, say) run once, and survive executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
