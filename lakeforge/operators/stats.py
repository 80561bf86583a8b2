"""Distributed statistics: exact quantiles, sample-corrected moments and
helpers for attaching a one-row aggregate to a job.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory. ``exact_quantiles`` instead reduces rows to (value, count) pairs,
range-partitions them across the cluster, numbers them with per-partition
running counts plus the counts of the partitions before, and keeps only the
few rows that hold the wanted order statistics. It is exact (linear
interpolation between order statistics at position p x (n - 1)) and no task
holds more than its own range partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_row(df: DataFrame) -> Row:
    """The one row of a global aggregate (a handful of scalars)."""
    return df.first()


# Distinct values one group may hold for the in-memory percentile aggregate.
IN_MEMORY_DISTINCT_VALUES = 1_000_000


def exact_quantiles(
    df: DataFrame,
    value: Column | str,
    probs: Mapping[str, float],
    groups: Sequence[str] = (),
    partitions: int | None = None,
    in_memory_limit: int = IN_MEMORY_DISTINCT_VALUES,
) -> DataFrame:
    """Per group, the exact quantile of ``value`` at each probability.

    Returns ``groups`` plus one double column per entry of ``probs`` and
    ``n`` (non-NULL values). Groups without values are absent; with no
    groups the result is one row, all NULL when there are no values.

    Rows are first reduced to (group, value, count). When the widest group
    holds at most ``in_memory_limit`` distinct values, Spark's ``percentile``
    aggregate with those counts as frequencies finishes the job (its
    per-group state is bounded by that check); otherwise the range-
    partitioned numbering below is used.
    """
    groups = list(groups)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = (
        df.select(*groups, _col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*groups, "_v")
        .agg(F.count("*").alias("_c"))
    )
    widest = counted.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    if widest <= in_memory_limit:
        return counted.groupBy(*groups).agg(
            F.sum("_c").alias("n"),
            *[F.percentile("_v", F.lit(float(p)), F.col("_c")).alias(name) for name, p in probs.items()],
        )
    from lakeforge.session import shared_dir

    shared_dir(spark)
    # The ranged rows are checkpointed so the partition counts and the
    # numbering below read the very same partitioning, also after a retry.
    ranged = (
        counted.repartitionByRange(n_parts, *groups, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_pid", *groups).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_part.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
        F.sum("_pc").over(whole).alias("_n"),
    )
    within = (
        Window.partitionBy("_pid", *groups)
        .orderBy("_v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum = ranged.withColumn("_cum", F.sum("_c").over(within))
    keyed = offsets.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_off", "_n"
    )
    on = F.col("_pid") == F.col("_o_pid")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    numbered = cum.join(keyed, on).select(*cum.columns, "_off", "_n")
    hi = F.col("_off") + F.col("_cum")
    lo = hi - F.col("_c")
    targets = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                (F.lit(float(p)) * (F.col("_n") - 1)).alias("pos"),
            )
            for name, p in probs.items()
        ]
    )
    spread = numbered.select(
        *groups, "_v", "_n", lo.alias("_lo"), hi.alias("_hi"), F.explode(targets).alias("_t")
    )
    k0 = F.floor("_t.pos")
    k1 = F.ceil("_t.pos")
    holds0 = (F.col("_lo") <= k0) & (k0 < F.col("_hi"))
    holds1 = (F.col("_lo") <= k1) & (k1 < F.col("_hi"))
    picked = (
        spread.filter(holds0 | holds1)
        .groupBy(*groups, "_n", F.col("_t.name").alias("_name"), F.col("_t.pos").alias("_pos"))
        .agg(F.min(F.when(holds0, F.col("_v"))).alias("_v0"), F.min(F.when(holds1, F.col("_v"))).alias("_v1"))
    )
    interpolated = picked.select(
        *groups,
        "_n",
        "_name",
        (F.col("_v0") + (F.col("_pos") - F.floor("_pos")) * (F.col("_v1") - F.col("_v0"))).alias("_q"),
    )
    out = interpolated.groupBy(*groups).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in probs],
    )
    return out


def corrected_moments(prefix: str = "") -> dict[str, Column]:
    """Sample-corrected skewness G1 and excess kurtosis G2 from Spark's
    population moments, as columns over ``<prefix>n``, ``<prefix>g1``,
    ``<prefix>g2`` already aggregated. NULL where undefined."""
    n = F.col(f"{prefix}n").cast("double")
    g1 = F.col(f"{prefix}g1")
    g2 = F.col(f"{prefix}g2")
    skew = F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return {"skewness": skew, "kurtosis": kurt}


def finite_or_null(c: Column) -> Column:
    """NULL for NaN or infinite results of undefined statistics."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def merge_single_rows(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row."""
    cols: list[str] = []
    for r in rows:
        cols.extend(c for c in r.columns if c not in cols)
    combined = rows[0]
    for r in rows[1:]:
        combined = combined.unionByName(r, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in cols])
