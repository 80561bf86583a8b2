"""Dense surrogate keys without a single-task global sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering columns, numbered inside
each partition, and shifted by the row counts of the partitions before them
(one small row per partition). The ranged rows are checkpointed first, so
the numbering and the partition counts see the very same partitioning even
if a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_keys(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows start, start + 1, ... in ``order`` (which must be unique)."""
    spark = df.sparkSession
    from lakeforge.session import shared_dir

    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    # One row per partition: the offsets table is bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("long")).drop(
        "_pid", "_rn", "_offset"
    )


def continue_keys(
    new_rows: DataFrame,
    existing: DataFrame,
    natural_key: str,
    key_col: str,
    order: Sequence[Column],
) -> DataFrame:
    """Key the natural keys not yet in ``existing``, from its maximum key plus one.

    Keys already handed out are never reused or changed, so loading the same
    rows again adds nothing.
    """
    fresh = new_rows.join(existing.select(natural_key), natural_key, "left_anti")
    top = existing.agg(F.max(key_col)).first()[0] or 0
    return dense_keys(fresh, order, key_col, start=int(top) + 1)


# Row limit under which a lookup side is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a lookup table (rates, limits, per-group statistics).

    Lookups keyed by a handful of values (event types, columns) would send
    all rows of a key to one task in a shuffle join, so the lookup is
    broadcast after its size has been counted; past ``limit`` rows the plain
    join is kept and adaptive execution splits skewed partitions.
    """
    rows = small.count()
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on, how)
