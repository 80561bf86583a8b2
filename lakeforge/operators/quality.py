"""Data-quality checks, profiles and anomaly rules as distributed aggregates.

Every check reduces its table with partial aggregates (one row per group or
one row overall) and returns a small long-form DataFrame, so a suite over a
large table costs a scan or two rather than one pass per check.
Statistics that need order statistics use the exact distributed quantiles of
:mod:`lakeforge.operators.stats`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.sequence import DAY_US, with_trailing_sums
from lakeforge.operators.stats import corrected_moments, exact_quantiles, merge_single_rows, single_row
from lakeforge.session import checkpointed

QUARTILES = {"q1": 0.25, "q3": 0.75}


def _as_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form (column_name, value) of numeric columns as doubles, NULLs dropped."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_p")
    ).select("_p.column_name", "_p.value")
    return long.filter(F.col("value").isNotNull())


# ---------------------------------------------------------------------------
# Referential and row checks


def foreign_key_check(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child rows whose key has no parent (NULL matches only a NULL parent key).

    Child keys are counted first (a partial aggregate, so a hot key is one
    row), then matched null-safely against the distinct parent keys.
    """
    child_keys = child.groupBy(F.col(child_col).alias("_k")).agg(F.count("*").alias("_c"))
    parent_keys = parent.select(F.col(parent_col).alias("_pk")).distinct().withColumn("_m", F.lit(True))
    joined = child_keys.join(parent_keys, child_keys["_k"].eqNullSafe(parent_keys["_pk"]), "left")
    child_side = joined.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("invalid_count"),
    )
    parent_side = parent.agg(F.count("*").alias("parent_rows"))
    row = merge_single_rows(child_side, parent_side)
    return row.select(
        F.lit(relation).alias("relation"),
        "child_rows",
        "parent_rows",
        "invalid_count",
        F.coalesce(F.try_divide(100.0 * F.col("invalid_count"), F.col("child_rows")), F.lit(0.0)).alias("invalid_pct"),
        (F.col("invalid_count") == 0).alias("passed"),
    )


def iqr_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Values strictly outside the interquartile fences; share of all rows."""
    q = exact_quantiles(df, column, QUARTILES)
    stats = single_row(q.select("q1", "q3"))
    q1 = stats["q1"] if stats else None
    q3 = stats["q3"] if stats else None
    names = ["q1", "q3", "iqr", "lower_bound", "upper_bound"]
    if q1 is None:
        counts = df.agg(F.lit(0).cast("long").alias("outlier_count"), F.count("*").alias("_rows"))
        bounds = [None] * 5
    else:
        iqr = q3 - q1
        lower, upper = q1 - k * iqr, q3 + k * iqr
        v = F.col(column).cast("double")
        counts = df.agg(F.count_if((v < lower) | (v > upper)).alias("outlier_count"), F.count("*").alias("_rows"))
        bounds = [q1, q3, iqr, lower, upper]
    lit_bounds = [F.lit(b).cast("double").alias(n) for b, n in zip(bounds, names)]
    return counts.select(
        *lit_bounds,
        "outlier_count",
        F.coalesce(F.try_divide(100.0 * F.col("outlier_count"), F.col("_rows")), F.lit(0.0)).alias("outlier_pct"),
    )


def zscore_outliers(df: DataFrame, column: str, z: float = 3.0) -> DataFrame:
    """Values more than ``z`` population deviations from the mean."""
    v = F.col(column).cast("double")
    s = single_row(df.agg(F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"), F.count(v).alias("n")))
    mean, std = s["mean"], s["std"]
    if mean is None:
        return df.sparkSession.createDataFrame(
            [(None, None, 0, 0.0, None)], "mean double, std double, anomaly_count bigint, anomaly_pct double, max_abs_z double"
        )
    absz = F.when(F.lit(std) > 0, F.abs(v - F.lit(mean)) / F.lit(std)) if std else F.lit(None).cast("double")
    counts = df.filter(v.isNotNull()).agg(
        F.count_if(absz > z).alias("anomaly_count"),
        F.count("*").alias("_n"),
        F.max(absz).alias("max_abs_z"),
    )
    return counts.select(
        F.lit(mean).cast("double").alias("mean"),
        F.lit(std).cast("double").alias("std"),
        F.col("anomaly_count").cast("long").alias("anomaly_count"),
        F.coalesce(F.try_divide(100.0 * F.col("anomaly_count"), F.col("_n")), F.lit(0.0)).alias("anomaly_pct"),
        "max_abs_z",
    )


def duplicate_groups(df: DataFrame, keys: Sequence[str], top: int = 5) -> DataFrame:
    """Repeated key combinations: the largest groups and all repeated rows."""
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size")).filter(F.col("group_size") >= 2)
    total = sizes.agg(F.coalesce(F.sum("group_size"), F.lit(0)).cast("long").alias("total_duplicate_rows"))
    no_null = F.lit(True)
    for k in keys:
        no_null = no_null & F.col(k).isNotNull()
    order = [F.col("group_size").desc(), *[F.col(k).asc() for k in keys]]
    listed = sizes.filter(no_null).orderBy(*order).limit(top)
    ranked = listed.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    total_value = single_row(total)["total_duplicate_rows"]
    return ranked.select(
        "rank", *keys, F.col("group_size").cast("long").alias("group_size"),
        F.lit(total_value).cast("long").alias("total_duplicate_rows"),
    )


# ---------------------------------------------------------------------------
# Profiles


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, NULLs and distinct values; table rows and repeats."""
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"_dist{i}"))
    counts = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count("*").alias("_distinct_rows"))
    row = merge_single_rows(counts, distinct_rows)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_null{i}").cast("long").alias("null_count"),
                    F.col(f"_dist{i}").cast("long").alias("distinct_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    exploded = row.select(F.col("_rows").alias("row_count"), "_distinct_rows", per_column.alias("_c"))
    return exploded.select(
        "_c.position",
        "_c.column_name",
        "_c.data_type",
        "_c.null_count",
        F.coalesce(F.try_divide(100.0 * F.col("_c.null_count"), F.col("row_count")), F.lit(0.0)).alias("null_pct"),
        "_c.distinct_count",
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("row_count") - F.col("_distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Descriptive statistics per numeric column with sample corrections."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.var_samp(v).alias(f"var{i}"),
            F.skewness(v).alias(f"g1{i}"),
            F.kurtosis(v).alias(f"g2{i}"),
        ]
    moments = df.agg(*aggs)
    rows = moments.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"std{i}").alias("std"),
                        F.col(f"var{i}").alias("variance"),
                        F.col(f"g1{i}").alias("g1"),
                        F.col(f"g2{i}").alias("g2"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_s")
    ).select("_s.*")
    corr = corrected_moments()
    defined = F.col("variance") > 0
    stats = rows.select(
        "column_name",
        F.col("n").cast("long").alias("count"),
        "min",
        "max",
        "mean",
        "std",
        "variance",
        F.when(defined, corr["skewness"]).alias("skewness"),
        F.when(defined, corr["kurtosis"]).alias("kurtosis"),
    )
    quantiles = exact_quantiles(_as_double(df, columns), "value", {"median": 0.5, **QUARTILES}, ["column_name"])
    joined = stats.join(quantiles.drop("n"), "column_name", "left")
    return joined.select(
        "column_name", "count", "min", "max", "mean", "median", "std", "variance", "skewness", "kurtosis",
        "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
    )


def string_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Length statistics and most common value of each text column.

    The most common value comes from two partial aggregates (the largest
    count per column, then the smallest value with that count), so no task
    holds a column's distinct values.
    """
    columns = list(columns)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_p")
    ).select("_p.column_name", "_p.value")
    values = long.filter(F.col("value").isNotNull())
    lengths = values.groupBy("column_name").agg(
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        F.avg(F.char_length("value")).alias("mean_length"),
    )
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("_c"))
    top = counts.groupBy("column_name").agg(F.max("_c").alias("most_common_count"))
    mode = (
        counts.join(top, "column_name")
        .filter(F.col("_c") == F.col("most_common_count"))
        .groupBy("column_name", "most_common_count")
        .agg(F.min("value").alias("most_common"))
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    out = names.join(lengths, "column_name", "left").join(mode, "column_name", "left")
    return out.select(
        "column_name",
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
        "mean_length",
        "most_common",
        F.coalesce(F.col("most_common_count"), F.lit(0)).cast("long").alias("most_common_count"),
    )


def anomaly_scan(df: DataFrame, columns: Sequence[str], z: float = 3.0, k: float = 1.5) -> DataFrame:
    """Interquartile and z-score hits per numeric column; columns with hits only.

    Statistics for every column come from one aggregate and one quantile
    pass; the hit counts take one more pass over the long form, joined to
    the per-column statistics (one row per column).
    """
    columns = list(columns)
    long = _as_double(df, columns)
    moments = long.groupBy("column_name").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"), F.count("*").alias("_n")
    )
    quart = exact_quantiles(long, "value", QUARTILES, ["column_name"]).drop("n")
    stats = moments.join(quart, "column_name")
    iqr = F.col("q3") - F.col("q1")
    checked = long.join(F.broadcast(stats), "column_name")
    iqr_hit = (F.col("value") < F.col("q1") - k * iqr) | (F.col("value") > F.col("q3") + k * iqr)
    z_hit = (F.col("_std") > 0) & (F.abs(F.col("value") - F.col("_mean")) / F.col("_std") > z)
    hits = checked.groupBy("column_name").agg(
        F.count_if(iqr_hit).alias("iqr"), F.count_if(z_hit).alias("zscore"), F.max("_n").alias("_n")
    )
    long_hits = hits.select(
        "column_name",
        "_n",
        F.explode(
            F.array(
                F.struct(F.lit("iqr").alias("method"), F.col("iqr").alias("anomaly_count")),
                F.struct(F.lit("zscore").alias("method"), F.col("zscore").alias("anomaly_count")),
            )
        ).alias("_h"),
    )
    return long_hits.filter(F.col("_h.anomaly_count") > 0).select(
        "column_name",
        "_h.method",
        F.col("_h.anomaly_count").cast("long").alias("anomaly_count"),
        (100.0 * F.col("_h.anomaly_count") / F.col("_n")).alias("anomaly_pct"),
    )


def distribution_profile(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Percentiles, mode, range, cardinality, entropy and an equal-width histogram."""
    v = F.col(column).cast("double")
    counts = df.select(v.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").agg(F.count("*").alias("c"))
    basic = single_row(
        counts.agg(
            F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("distinct_count"),
            F.max("c").alias("mode_count"),
        )
    )
    spark = df.sparkSession
    schema = (
        "n bigint, p95 double, p99 double, mode double, mode_count bigint, value_range double, distinct_count bigint, "
        "cardinality_ratio double, entropy double, histogram array<bigint>"
    )
    if not basic["n"]:
        return spark.createDataFrame([(0, None, None, None, 0, None, 0, None, None, [0] * bins)], schema)
    n, lo, hi = int(basic["n"]), basic["lo"], basic["hi"]
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    f = F.col("c") / F.lit(float(n))
    summary = counts.agg(
        F.min(F.when(F.col("c") == F.lit(basic["mode_count"]), F.col("v"))).alias("mode"),
        (-F.sum(f * F.log2(f))).alias("entropy"),
        F.array(*[F.coalesce(F.sum(F.when(b == i, F.col("c"))), F.lit(0)).cast("long") for i in range(bins)]).alias(
            "histogram"
        ),
    )
    q = exact_quantiles(df, column, {"p95": 0.95, "p99": 0.99}).drop("n")
    row = merge_single_rows(summary, q)
    return row.select(
        F.lit(n).cast("long").alias("n"),
        "p95",
        "p99",
        "mode",
        F.lit(basic["mode_count"]).cast("long").alias("mode_count"),
        F.lit(hi - lo).cast("double").alias("value_range"),
        F.lit(basic["distinct_count"]).cast("long").alias("distinct_count"),
        F.lit(basic["distinct_count"] / n).cast("double").alias("cardinality_ratio"),
        "entropy",
        "histogram",
    )


# ---------------------------------------------------------------------------
# Validation suites and constraints


def _family_ok(dtype: T.DataType, family: str) -> bool:
    families = {
        "string": (T.StringType, T.VarcharType, T.CharType),
        "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
        "float": (T.FloatType, T.DoubleType, T.DecimalType),
        "decimal": (T.DecimalType,),
        "timestamp": (T.TimestampType, T.TimestampNTZType, T.DateType),
        "boolean": (T.BooleanType,),
    }
    return isinstance(dtype, families[family])


def schema_check(df: DataFrame, expected: Mapping[str, str]) -> tuple[int, int]:
    """(missing or mistyped columns, expected columns) from the DataFrame's schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = sum(1 for c, fam in expected.items() if c not in types or not _family_ok(types[c], fam))
    return bad, len(expected)


def validation_suite(
    df: DataFrame,
    schema: Mapping[str, str],
    completeness: Mapping[str, float],
    uniqueness: Mapping[str, float],
    patterns: Mapping[str, tuple[str, float]],
    ranges: Mapping[str, tuple[float | None, float | None, float]],
    rules: Mapping[str, tuple[Column, float]],
) -> DataFrame:
    """Run every check in one aggregate over ``df``; one row per check.

    ``completeness`` and ``uniqueness`` map a column to its threshold
    (percent); ``patterns`` a column to (regex, threshold) with NULL failing;
    ``ranges`` a column to (min, max, threshold), bounds inclusive and NULL
    passing; ``rules`` a name to (predicate, threshold), NULL failing.
    Metrics are percentages of all rows; an empty table scores 0.
    """
    aggs = [F.count("*").alias("_rows")]
    specs = []
    for i, (c, thr) in enumerate(completeness.items()):
        aggs.append(F.count(c).alias(f"_c{i}"))
        specs.append(("completeness", c, f"_c{i}", thr, True))
    for i, (c, thr) in enumerate(uniqueness.items()):
        aggs.append(F.count_distinct(c).alias(f"_u{i}"))
        specs.append(("uniqueness", c, f"_u{i}", thr, False))
    for i, (c, (pattern, thr)) in enumerate(patterns.items()):
        aggs.append(F.count_if(F.coalesce(F.col(c).cast("string").rlike(pattern), F.lit(False))).alias(f"_p{i}"))
        specs.append(("pattern", c, f"_p{i}", thr, False))
    for i, (c, (lo, hi, thr)) in enumerate(ranges.items()):
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (F.col(c) >= F.lit(lo))
        if hi is not None:
            ok = ok & (F.col(c) <= F.lit(hi))
        aggs.append(F.count_if(F.coalesce(ok, F.col(c).isNull())).alias(f"_r{i}"))
        specs.append(("range", c, f"_r{i}", thr, False))
    for i, (name, (pred, thr)) in enumerate(rules.items()):
        aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_b{i}"))
        specs.append((name, None, f"_b{i}", thr, False))
    counted = df.agg(*aggs)
    bad, _ = schema_check(df, schema)
    rows = F.col("_rows")
    entries = [
        F.struct(
            F.lit("schema").alias("check_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(100.0 if bad == 0 else 0.0).alias("metric"),
            F.lit(100.0).alias("threshold"),
            F.lit(bad).cast("long").alias("failed_count"),
        )
    ]
    for check, c, col, thr, rounded in specs:
        pct = F.coalesce(F.try_divide(100.0 * F.col(col), rows), F.lit(0.0))
        entries.append(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(c).cast("string").alias("column_name"),
                (F.round(pct, 2) if rounded else pct).alias("metric"),
                F.lit(float(thr)).alias("threshold"),
                (rows - F.col(col)).cast("long").alias("failed_count"),
            )
        )
    out = counted.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return out.withColumn("passed", F.col("metric") >= F.col("threshold"))


def run_summary(checks: DataFrame, rows: DataFrame, run_id: Column, table: str, run_time: Column) -> DataFrame:
    """One history row for a suite run: totals and a score of 100 x passed / total."""
    summary = checks.agg(
        F.count("*").alias("total_checks"), F.count_if("passed").alias("passed_checks")
    )
    return merge_single_rows(summary, rows).select(
        run_id.alias("run_id"),
        F.lit(table).alias("table_name"),
        run_time.alias("run_time"),
        F.col("total_checks").cast("long").alias("total_checks"),
        F.col("passed_checks").cast("long").alias("passed_checks"),
        (F.col("total_checks") - F.col("passed_checks")).cast("long").alias("failed_checks"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(F.col("total_checks") == 0, F.lit(100.0))
        .otherwise(100.0 * F.col("passed_checks") / F.col("total_checks"))
        .alias("quality_score"),
    )


def constraint_violations(df: DataFrame, constraints: Mapping[str, Column]) -> DataFrame:
    """Per named constraint (a predicate that is true on a violating row): violations."""
    counted = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"_v{i}") for i, v in enumerate(constraints.values())])
    entries = [
        F.struct(F.lit(name).alias("constraint_name"), F.col(f"_v{i}").cast("long").alias("violations"))
        for i, name in enumerate(constraints)
    ]
    out = counted.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    return out.withColumn("passed", F.col("violations") == 0)


def quality_dimensions(df: DataFrame, valid: Column, conflict: Column) -> DataFrame:
    """Cell and record completeness, accuracy (valid rows) and consistency."""
    cols = df.columns
    non_null_cells = sum((F.col(c).isNotNull().cast("long") for c in cols), F.lit(0).cast("long"))
    complete_row = F.lit(True)
    for c in cols:
        complete_row = complete_row & F.col(c).isNotNull()
    agg = df.agg(
        F.count("*").alias("row_count"),
        F.sum(non_null_cells).alias("_cells"),
        F.count_if(complete_row).alias("_complete"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("_valid"),
        F.count_if(F.coalesce(conflict, F.lit(False))).alias("_conflicts"),
    )
    n = F.col("row_count")
    return agg.select(
        F.col("row_count").cast("long").alias("row_count"),
        F.try_divide(F.col("_cells").cast("double"), n * len(cols)).alias("cell_completeness"),
        F.try_divide(F.col("_complete").cast("double"), n).alias("record_completeness"),
        F.try_divide(F.col("_valid").cast("double"), n).alias("accuracy"),
        (F.lit(1.0) - F.try_divide(F.col("_conflicts").cast("double"), n)).alias("consistency"),
    )


# ---------------------------------------------------------------------------
# Check history


def validation_runs(log: DataFrame) -> DataFrame:
    """One row per validation run of a check history."""
    runs = log.groupBy("run_id").agg(
        F.max("table_name").alias("table_name"),
        F.min("checked_at").alias("run_time"),
        F.max("checked_at").alias("last_checked"),
        F.count("*").alias("total_checks"),
        F.count_if(F.col("passed")).alias("passed_checks"),
        F.max("row_count").alias("row_count"),
    )
    return runs.select(
        "run_id",
        "table_name",
        "run_time",
        "last_checked",
        F.col("total_checks").cast("long").alias("total_checks"),
        F.col("passed_checks").cast("long").alias("passed_checks"),
        (F.col("total_checks") - F.col("passed_checks")).cast("long").alias("failed_checks"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(F.col("total_checks") == 0, F.lit(100.0))
        .otherwise(100.0 * F.col("passed_checks") / F.col("total_checks"))
        .alias("quality_score"),
        (F.col("total_checks") == F.col("passed_checks")).alias("overall_passed"),
    )


def table_gauges(runs: DataFrame) -> DataFrame:
    """Per table: runs by outcome, failed checks, latest score and row count."""
    latest = F.struct("run_time", "run_id")
    return runs.groupBy("table_name").agg(
        F.count_if(F.col("overall_passed")).alias("runs_passed"),
        F.count_if(~F.col("overall_passed")).alias("runs_failed"),
        F.sum("failed_checks").cast("long").alias("failed_checks"),
        F.max_by("quality_score", latest).alias("latest_score"),
        F.max_by("row_count", latest).alias("latest_row_count"),
    )


def run_alerts(log: DataFrame, runs: DataFrame) -> DataFrame:
    """One critical alert per run with a failed check."""
    failed = log.filter(~F.col("passed")).groupBy("run_id").agg(
        F.sort_array(F.collect_set("check_name")).alias("failed_checks"),
        F.count("*").alias("failed_count"),
    )
    joined = failed.join(runs.select("run_id", "table_name", "run_time", "quality_score"), "run_id")
    return joined.select(
        "run_id",
        "table_name",
        "run_time",
        F.lit("critical").alias("severity"),
        "failed_checks",
        F.col("failed_count").cast("long").alias("failed_count"),
        "quality_score",
        F.format_string(
            "Validation of %s failed %d check(s): %s; quality score %.2f",
            F.col("table_name"),
            F.col("failed_count"),
            F.array_join("failed_checks", ", "),
            F.col("quality_score"),
        ).alias("message"),
    )


def dashboard_summary(runs: DataFrame, last_runs: int = 100) -> DataFrame:
    """Per table over the latest ``last_runs`` runs overall."""
    recent = runs.orderBy(F.col("run_time").desc(), F.col("run_id").desc()).limit(last_runs)
    return recent.groupBy("table_name").agg(
        F.max_by("quality_score", F.struct("run_time", "run_id")).alias("latest_score"),
        F.avg("quality_score").alias("avg_score"),
        F.sum("failed_checks").cast("long").alias("total_failures"),
        F.max("last_checked").alias("last_check"),
        F.count("*").alias("runs"),
    )


def severity(score: Column) -> Column:
    return (
        F.when(score < 80, "CRITICAL").when(score < 90, "WARNING").when(score < 95, "INFO").otherwise("PASS")
    )


def score_trend(runs: DataFrame) -> DataFrame:
    """Each run's severity and the table's trailing 7- and 30-day mean score.

    Frames are cut into pieces, so a table holding most of the history is
    spread over many tasks.
    """
    base = runs.select("run_id", "table_name", "run_time", F.col("quality_score").alias("score"))
    framed = with_trailing_sums(
        base, ["table_name"], "run_time", 30 * DAY_US, {"_s30": F.col("score"), "_n30": F.lit(1)}
    )
    framed7 = with_trailing_sums(
        checkpointed(framed), ["table_name"], "run_time", 7 * DAY_US, {"_s7": F.col("score"), "_n7": F.lit(1)}
    ).withColumns(
        {"avg_7d": F.try_divide(F.col("_s7"), F.col("_n7")), "avg_30d": F.try_divide(F.col("_s30"), F.col("_n30"))}
    )
    return framed7.select(
        "run_id", "table_name", "run_time", "score", severity(F.col("score")).alias("status"), "avg_7d", "avg_30d"
    )
