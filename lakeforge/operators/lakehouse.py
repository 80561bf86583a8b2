"""Layered-table operators on plain Parquet: bronze ingestion, latest-version
selection, keyed merges, change tables and time travel, layout rewrites and
file-level statistics.

There is no transaction log. A table's history is an ordinary change table
(one row per change with a sequence number and a time), so time travel is a
filter plus "latest row per key", a diff is a full outer join of two states,
and every rewrite goes to a new location.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions import null_safe_differs
from lakeforge.operators.sequence import top_per_key

MB = 1024 * 1024
GB = 1024 * MB


def with_bronze_audit(df: DataFrame, target: str) -> DataFrame:
    """Ingestion time, ingestion date and the target table's name."""
    return df.withColumns(
        {
            "bronze_ingestion_time": F.current_timestamp(),
            "bronze_ingestion_date": F.current_date(),
            "data_source": F.lit(target),
        }
    )


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the row with the largest ``version``; remaining ties go to the
    row smallest in its column values in table order (NULL first).

    One aggregate of a struct minimum per key, so a key with many versions
    is combined map-side.
    """
    cols = df.columns
    ordered = F.struct((-F.col(version)).alias("_v"), F.struct(*cols).alias("_row"))
    return df.groupBy(key).agg(F.min(ordered).alias("_m")).select("_m._row.*")


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched target rows by the source's and insert the rest.

    NULL keys never match: a source row with a NULL key is inserted, unless
    the target already holds that very row, so merging the same source again
    changes nothing. New source columns are accepted (missing ones are NULL
    on the other side). The source must hold at most one row per key.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    source_keys = source.filter(not_null).select(*keys).distinct()
    kept = target.join(source_keys, keys, "left_anti")
    keyed_source = source.filter(not_null)
    types = {f.name: f.dataType for f in source.schema.fields}
    target_nulls = target.filter(~not_null).select(
        *[F.col(c) if c in target.columns else F.lit(None).cast(types[c]).alias(c) for c in source.columns]
    )
    source_nulls = source.filter(~not_null)
    target_nulls = target_nulls.select(*[F.col(c).alias(f"_t_{c}") for c in source.columns])
    same = None
    for c in source.columns:
        term = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        same = term if same is None else same & term
    new_nulls = source_nulls.join(target_nulls, same, "left_anti")
    return kept.unionByName(keyed_source, allowMissingColumns=True).unionByName(new_nulls, allowMissingColumns=True)


def duplicate_source_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys for which the source holds two or more different rows."""
    return source.distinct().groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)


def with_lineage(df: DataFrame, source: str, target: str) -> DataFrame:
    """Source and target table names and the time the row moved between them."""
    return df.withColumns(
        {
            "lineage_source": F.lit(source),
            "lineage_target": F.lit(target),
            "lineage_timestamp": F.current_timestamp(),
        }
    )


def silver_rows(df: DataFrame, required: Sequence[str], typed: dict[str, Column], derived: dict[str, Column] | None = None) -> DataFrame:
    """Rows that hold a value in every ``required`` column (NaN is one), with typed
    columns, columns ``derived`` from those, and the time and date of processing."""
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in required], F.lit(True))
    stamps = {"processing_time": F.current_timestamp(), "processing_date": F.current_date()}
    return df.filter(present).withColumns(typed).withColumns({**(derived or {}), **stamps})


def parse_landing_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with 'T' or a space, or a bare date at midnight; else NULL."""
    full = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z")
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}\z")
    return (
        F.when(full, F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(date_only, F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    )


def parse_plain_decimal(text: Column) -> Column:
    """Plain decimal text with an optional sign as a double; anything else NULL."""
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"), text.try_cast("double"))


def silver_events(latest: DataFrame) -> DataFrame:
    """Clean latest versions: keys present, typed time and revenue, processing stamps."""
    typed = {
        "event_time": parse_landing_timestamp(F.col("event_timestamp")),
        "revenue_value": parse_plain_decimal(F.col("revenue")),
    }
    return silver_rows(latest, ["event_id", "user_id"], typed)


def gold_metrics(silver: DataFrame, group_cols: Sequence[str], id_col: str = "event_id") -> DataFrame:
    """Per group: rows, rows with an id, distinct ids and total revenue."""
    return silver.groupBy(*group_cols).agg(
        F.count("*").alias("record_count"),
        F.count(id_col).alias("unique_records"),
        F.count_distinct(id_col).alias("distinct_records"),
        F.sum("revenue_value").alias("total_revenue"),
    )


# ---------------------------------------------------------------------------
# Change tables and time travel


def state_at(
    changes: DataFrame,
    key: str = "customer_id",
    order: str = "cdc_lsn",
    before: Column | None = None,
    version: int | None = None,
    time_col: str = "cdc_timestamp",
) -> DataFrame:
    """The table at a version (changes up to it) or else before a time.

    The latest qualifying change per key wins; keys whose latest change is a
    delete are absent. With neither argument every change qualifies.
    """
    if version is not None:
        qualifying = changes.filter(F.col(order) <= F.lit(version))
    elif before is not None:
        qualifying = changes.filter(F.col(time_col) < before)
    else:
        qualifying = changes
    latest = top_per_key(qualifying, [key], [F.col(order).desc()])
    return latest.filter(~F.coalesce(F.col("cdc_operation") == "D", F.lit(False)))


def diff_states(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row-level changes turning ``old`` into ``new``: insert, update, delete.

    Values are the new state's, or the old state's for deletes.
    """
    cols = list(columns)
    o = old.select(key, *cols).alias("o")
    n = new.select(key, *cols).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_o = F.col(f"o.{key}").isNotNull()
    in_n = F.col(f"n.{key}").isNotNull()
    op = (
        F.when(in_n & ~in_o, "insert")
        .when(in_o & ~in_n, "delete")
        .when(null_safe_differs(cols, "o", "n"), "update")
    )
    return joined.select(
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key),
        op.alias("_op"),
        *[F.when(in_n, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols],
    ).filter(F.col("_op").isNotNull())


def version_history(df: DataFrame, version: str, key: str, time_col: str) -> DataFrame:
    """One row per version: latest time, rows, new keys, updated keys and keys so far.

    Distinct (version, key) pairs and each key's first version are partial
    aggregates; the running total runs over one row per version.
    """
    from pyspark.sql import Window

    per_version = df.groupBy(version).agg(F.max(time_col).alias("changed_at"), F.count("*").alias("row_count"))
    pairs = df.select(version, key).filter(F.col(key).isNotNull()).distinct()
    keys_per = pairs.groupBy(version).agg(F.count("*").alias("_keys"))
    firsts = pairs.groupBy(key).agg(F.min(version).alias(version)).groupBy(version).agg(F.count("*").alias("inserts"))
    out = per_version.join(keys_per, version, "left").join(firsts, version, "left").fillna(0, ["_keys", "inserts"])
    running = Window.orderBy(version).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(
        version,
        "changed_at",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("inserts").cast("long").alias("inserts"),
        (F.col("_keys") - F.col("inserts")).cast("long").alias("updates"),
        F.sum("inserts").over(running).cast("long").alias("total_keys"),
    )


def retain_history(changes: DataFrame, cutoff: Column, key: str = "customer_id", order: str = "cdc_lsn") -> DataFrame:
    """Drop history before ``cutoff`` but keep each key's last change before it,
    so reading the table at any time from the cutoff on is unchanged."""
    distinct = changes.distinct()
    recent = distinct.filter((F.col("cdc_timestamp") >= cutoff) | F.col("cdc_timestamp").isNull())
    old = distinct.filter(F.col("cdc_timestamp") < cutoff)
    last_old = top_per_key(old, [key], [F.col(order).desc()])
    return recent.unionByName(last_old)


# ---------------------------------------------------------------------------
# Layout rewrites and statistics


def table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of a stored table's files, as the file system knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def z_order_key(df: DataFrame, text_col: str, time_col: str, bits: int = 16) -> DataFrame:
    """Add ``_z``: the bits of two ``bits``-bit ordinals interleaved.

    The text column's ordinal is its position among the distinct values
    (numbered without a single-task sort, then scaled to the bit range); the
    time's is its offset between the table's first and last time.
    """
    from lakeforge.operators.keys import dense_keys

    top = (1 << bits) - 1
    values = df.select(text_col).distinct()
    ranked = dense_keys(values, [F.col(text_col).asc_nulls_first()], "_rank", start=0)
    count = max(int(ranked.agg(F.count("*").alias("n")).first()["n"]), 1)
    ordinals = ranked.select(
        text_col, (F.col("_rank") * F.lit(top) / F.lit(max(count - 1, 1))).cast("long").alias("_a")
    )
    bounds = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    lo = bounds["lo"]
    span = (bounds["hi"] - lo).total_seconds() * 1_000_000 if lo is not None else 0
    t = F.unix_micros(time_col) - F.unix_micros(F.lit(lo)) if lo is not None else F.lit(0)
    b = (t * F.lit(top) / F.lit(max(span, 1))).cast("long") if span else F.lit(0).cast("long")
    keyed = df.join(ordinals, df[text_col].eqNullSafe(ordinals[text_col]), "left").select(df["*"], "_a").withColumn("_b", b)
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.col("_a").bitwiseAND(F.lit(1 << i)), i))
        z = z.bitwiseOR(F.shiftleft(F.col("_b").bitwiseAND(F.lit(1 << i)), i + 1))
    return keyed.withColumn("_z", F.coalesce(z, F.lit(0))).drop("_a", "_b")


def files_for(size_bytes: int, target_bytes: int) -> int:
    return max(1, math.ceil(size_bytes / target_bytes))


def cluster_partitions(size_bytes: int) -> int:
    """4 range partitions below 10 GB, 32 below 100 GB, else 256."""
    if size_bytes < 10 * GB:
        return 4
    if size_bytes < 100 * GB:
        return 32
    return 256


def file_statistics(df: DataFrame, value: str, time_col: str) -> DataFrame:
    """Per data file: rows, value range and NULLs, time range."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count("*").alias("row_count"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        F.count_if(F.col(value).isNull()).alias("null_amount"),
        F.min(time_col).alias("min_time"),
        F.max(time_col).alias("max_time"),
    )


def files_to_read(files: DataFrame, filters: DataFrame, value: str, day: str, name: str) -> DataFrame:
    """Per filter on a value and a day: the files that may hold matching rows.

    ``files`` is an index of value ranges, a line per file (lo, hi, first_day,
    last_day). It is spread over the days of each file's span, so filters meet
    only the files of their day.
    """
    days = files.select("lo", "hi", F.explode(F.sequence("first_day", "last_day")).alias("_day"))
    within = (F.col(day) == F.col("_day")) & (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    return filters.select(value, day).join(days, within).groupBy(value, day).agg(F.count("*").alias(name))


def value_ranges(table: DataFrame, value: str, time_col: str) -> DataFrame:
    """The range of a column and of days per data file of a stored table."""
    return table.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi"), F.to_date(F.min(time_col)).alias("first_day"), F.to_date(F.max(time_col)).alias("last_day")
    )


def table_statistics(df: DataFrame, time_col: str) -> DataFrame:
    """Bytes, files, lower-median file size, rows and distinct dates of a table."""
    files = df.groupBy(F.col("_metadata.file_path").alias("f")).agg(
        F.max("_metadata.file_size").alias("size"), F.count("*").alias("rows")
    )
    per_file = files.agg(
        F.sum("size").cast("long").alias("size_bytes"),
        F.count("*").cast("long").alias("file_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast("long").alias("median_file_bytes"),
        F.sum("rows").cast("long").alias("row_count"),
    )
    dates = df.agg(F.count_distinct(F.to_date(time_col)).cast("long").alias("distinct_dates"))
    from lakeforge.operators.stats import merge_single_rows

    return merge_single_rows(per_file, dates)


def retention_tiers(changes: DataFrame, as_of: Column) -> DataFrame:
    """Storage tier by age and whether bronze (90 days) and silver (a year) keep a row."""
    age = F.datediff(as_of, F.to_date("updated_at"))
    return changes.distinct().select(
        "cdc_lsn",
        "customer_id",
        "updated_at",
        age.cast("int").alias("age_days"),
        F.when(age < 30, "hot").when(age < 365, "warm").otherwise("cold").alias("tier"),
        (age <= 90).alias("keep_bronze"),
        (age <= 365).alias("keep_silver"),
    )
