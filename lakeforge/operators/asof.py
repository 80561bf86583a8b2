"""Attach to each fact the version of its key that was valid at the fact's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.sequence import DAY_US, time_bucket


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    order: str,
    value: str,
    name: str | None = None,
    bucket_us: int = DAY_US,
) -> DataFrame:
    """Add ``value`` of the version with the largest ``order`` among those of the
    fact's key with ``version_time`` at or before ``fact_time``.

    A fact before all versions of its key takes the version with the smallest
    ``order``; one whose key is NULL or has no version takes NULL. Facts may
    repeat and all stay; a fact without a time counts as before all versions.

    Facts and versions are merged in time order and the last version is carried
    forward. That happens per key and time bucket, and only one line per bucket
    is carried to later buckets, so a key that holds most facts is spread over
    as many tasks as it has buckets.
    """
    name = name or value
    version = F.struct(F.col(order).alias("order"), F.col(value).alias("value"))
    placed = versions.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), time_bucket(version_time, bucket_us).alias("_bucket"), F.col(version_time).alias("_time"), version.alias("_version")
    )
    merged = facts.select(
        F.col(key).alias("_key"), time_bucket(fact_time, bucket_us).alias("_bucket"), F.col(fact_time).alias("_time"), F.struct("*").alias("_fact")
    ).unionByName(placed, allowMissingColumns=True)

    within = Window.partitionBy("_key", "_bucket").orderBy("_time", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_latest", F.max("_version").over(within)).filter(F.col("_fact").isNotNull())

    buckets = merged.groupBy("_key", "_bucket").agg(F.max("_version").alias("_last"), F.min("_version").alias("_first"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        F.col("_key").alias("_k"),
        F.col("_bucket").alias("_b"),
        F.max("_last").over(earlier).alias("_before"),
        F.min("_first").over(Window.partitionBy("_key")).alias("_first"),
    )
    joined = found.join(carried, F.col("_key").eqNullSafe(F.col("_k")) & F.col("_bucket").eqNullSafe(F.col("_b")), "left")
    return joined.select("_fact.*", F.coalesce(F.greatest("_latest", "_before"), F.col("_first"))["value"].alias(name))
