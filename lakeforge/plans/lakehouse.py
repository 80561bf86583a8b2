"""Lakehouse jobs: the bronze/silver/gold pipeline over landed extracts,
keyed merges, change feeds and time travel over the customer change table,
retention, and layout rewrites and statistics of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import lakehouse as lh
from lakeforge.session import appended, configure, run_dir
from lakeforge.sources.tables import read_table, table_path

CUSTOMER_VALUES = ("first_name", "last_name", "email", "country", "state", "phone", "lifetime_value")
UPSERT_SPLIT = "2024-03-20 00:00:00"
RECENT_AS_OF = "2024-03-31 12:00:00"
CHANGE_FROM = "2024-01-01 00:00:00"
CHANGE_TO = "2024-04-01 00:00:00"
RESTORE_TO = "2024-01-01 00:00:00"
RETENTION_AS_OF = "2024-04-01 00:00:00"
RETENTION_HOURS = 168
#: Files of each layout that the data-skipping report compares.
SKIPPING_FILES = 64
TARGET_FILE_BYTES = 128 * lh.MB


def _ts(text: str):
    return F.lit(text).cast("timestamp")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _register(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Register a Parquet table, or point an existing name at the location and its new columns."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
        return
    known = spark.table(name).columns
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def _latest_version(spark: SparkSession, path: str) -> int:
    """The highest ``v=N`` folder under ``path`` (0 when there is none)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    versions = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return max((int(v[2:]) for v in versions if v.startswith("v=") and v[2:].isdigit()), default=0)


def run_medallion(spark: SparkSession, landing: DataFrame, root: str, tag: str) -> DataFrame:
    """One pipeline run into the layer tables under ``root``.

    Bronze is appended with audit columns. For the events landed now, the
    latest version in bronze is cleaned and replaces the event in silver; an
    event whose latest version is unfit leaves silver. New columns are
    accepted. Silver is written as a new version folder, so a failed run never
    leaves a half-merged table; gold is overwritten from silver. Running again
    with the same extracts leaves silver and gold unchanged.
    """
    bronze_path, gold_path = f"{root}/bronze", f"{root}/gold"
    lh.with_bronze_audit(landing, "bronze_events").write.mode("append").partitionBy("bronze_ingestion_date").parquet(
        bronze_path
    )
    bronze = spark.read.option("mergeSchema", "true").parquet(bronze_path)
    _register(spark, f"bronze_events_{tag}", bronze_path, bronze)
    landed = landing.filter(F.col("event_id").isNotNull()).select("event_id").distinct()
    versions = bronze.drop("bronze_ingestion_time", "bronze_ingestion_date", "data_source").join(landed, "event_id", "left_semi")
    incoming = lh.silver_events(lh.latest_versions(versions, "event_id", "load_id"))
    version = _latest_version(spark, f"{root}/silver")
    if version:
        previous = spark.read.parquet(f"{root}/silver/v={version}")
        others = previous.join(landed, "event_id", "left_anti")
        incoming = others.unionByName(incoming, allowMissingColumns=True)
    silver_path = f"{root}/silver/v={version + 1}"
    incoming.write.mode("overwrite").parquet(silver_path)
    silver = spark.read.parquet(silver_path)
    _register(spark, f"silver_events_{tag}", silver_path, silver)
    gold = lh.gold_metrics(silver, ["event_type", "user_country"])
    gold.withColumn("gold_creation_time", F.current_timestamp()).write.mode("overwrite").parquet(gold_path)
    _register(spark, f"gold_event_metrics_{tag}", gold_path, spark.read.parquet(gold_path))
    return spark.read.parquet(gold_path).drop("gold_creation_time")


def medallion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the extracts in bronze, merge their latest versions into silver by
    event_id and rebuild the gold metrics per event type and country."""
    landing = _read(spark, tables_dir, "landing_events")
    root = run_dir(spark, "medallion")
    return run_medallion(spark, landing, root, root.rsplit("/", 1)[-1][:12])


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the later extracts (source) into the table built from earlier ones (target)."""
    landing = _read(spark, tables_dir, "landing_events")
    split = _ts(UPSERT_SPLIT)
    target = lh.latest_versions(landing.filter(F.col("extracted_at") < split), "event_id", "load_id")
    source = lh.latest_versions(landing.filter(F.col("extracted_at") >= split), "event_id", "load_id")
    if lh.duplicate_source_keys(source, ["event_id"]).limit(1).count():
        raise ValueError("the source holds two different rows for one event_id")
    merged = lh.merge_by_key(
        target.withColumn("origin", F.lit("target")), source.withColumn("origin", F.lit("source")), ["event_id"]
    )
    out = f"{run_dir(spark, 'upsert')}/table"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def recent_gold_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A view of rows landed since midnight seven days before the as-of time."""
    landing = _read(spark, tables_dir, "landing_events")
    cutoff = F.date_trunc("day", _ts(RECENT_AS_OF) - F.expr("INTERVAL 7 DAYS"))
    landing.filter(F.col("extracted_at") >= cutoff).createOrReplaceTempView("recent_landing_events")
    return spark.table("recent_landing_events")


def change_feed(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """Changes of the customer table between two times, appended to the change table in the folder ``feed``."""
    changes = _read(spark, tables_dir, "customer_updates")
    old = lh.state_at(changes, before=_ts(CHANGE_FROM))
    new = lh.state_at(changes, before=_ts(CHANGE_TO))
    diff = lh.diff_states(old, new, "customer_id", CUSTOMER_VALUES)
    stamped = diff.withColumns({"_version": F.lit(1), "_changed_at": _ts(CHANGE_TO)})
    return appended(stamped, feed, "customer_changes").drop("_version", "_changed_at")


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _read(spark, tables_dir, "landing_events")
    return lh.version_history(landing, "load_id", "event_id", "extracted_at")


def table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = _read(spark, tables_dir, "customer_updates")
    state = lh.state_at(changes, before=_ts(CHANGE_FROM))
    return state.select("customer_id", *CUSTOMER_VALUES, "cdc_lsn", "updated_at")


def restore_version(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """Undo rows taking the current customer table back to its earlier state,
    appended to the change table in the folder ``feed`` as a new version."""
    changes = _read(spark, tables_dir, "customer_updates")
    current = lh.state_at(changes)
    target = lh.state_at(changes, before=_ts(RESTORE_TO))
    undo = lh.diff_states(current, target, "customer_id", CUSTOMER_VALUES)
    stamped = undo.withColumns({"_version": F.lit(2), "_changed_at": F.current_timestamp()})
    return appended(stamped, feed, "customer_restore").drop("_version", "_changed_at")


def history_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = _read(spark, tables_dir, "customer_updates")
    cutoff = _ts(RETENTION_AS_OF) - F.expr(f"INTERVAL {RETENTION_HOURS} HOURS")
    kept = lh.retain_history(changes, cutoff)
    return kept.select("cdc_lsn", "customer_id", "cdc_operation", "cdc_timestamp", "email", "country", "lifetime_value")


def zorder_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite transactions ordered by an interleaved key of merchant and time."""
    txns = _read(spark, tables_dir, "card_transactions")
    files = lh.files_for(lh.table_bytes(spark, table_path(tables_dir, "card_transactions")), TARGET_FILE_BYTES)
    keyed = lh.z_order_key(txns, "merchant_id", "transaction_timestamp")
    out = f"{run_dir(spark, 'zorder')}/table"
    keyed.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def zorder_skipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that a filter on merchant and day must read when transactions lie in
    order of arrival, and when they lie in z-order of merchant and time.

    Both layouts are written with equally many files and indexed by the value
    ranges of those files.
    """
    txns = _read(spark, tables_dir, "card_transactions")
    root = run_dir(spark, "skipping")
    keyed = lh.z_order_key(txns, "merchant_id", "transaction_timestamp")
    order = {"before": ["received_at", "transaction_id"], "after": ["_z", "transaction_timestamp", "transaction_id"]}
    found = None
    for layout, columns in order.items():
        ranged = keyed.repartitionByRange(SKIPPING_FILES, *columns).sortWithinPartitions(*columns)
        ranged.drop("_z").write.parquet(f"{root}/{layout}")
        table = spark.read.parquet(f"{root}/{layout}")
        if found is None:
            day = F.to_date("transaction_timestamp").alias("day")
            found = table.groupBy("merchant_id", day).agg(F.count("*").alias("matching_rows"))
        files = lh.value_ranges(table, "merchant_id", "transaction_timestamp")
        found = found.join(lh.files_to_read(files, found, "merchant_id", "day", f"files_{layout}"), ["merchant_id", "day"])
    return found


def compact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the message table as ceil(bytes / 128 MB) files."""
    messages = _read(spark, tables_dir, "event_messages")
    files = lh.files_for(lh.table_bytes(spark, table_path(tables_dir, "event_messages")), TARGET_FILE_BYTES)
    parts = messages.rdd.getNumPartitions()
    packed = messages.coalesce(files) if parts >= files else messages.repartition(files)
    out = f"{run_dir(spark, 'compact')}/table"
    packed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cluster_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster order lines by customer and sale date, partitions sized by table size."""
    lines = _read(spark, tables_dir, "order_lines")
    n = lh.cluster_partitions(lh.table_bytes(spark, table_path(tables_dir, "order_lines")))
    out = f"{run_dir(spark, 'cluster')}/table"
    lines.repartitionByRange(n, "customer_id", "sale_date").sortWithinPartitions("customer_id", "sale_date").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def file_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lh.file_statistics(_read(spark, tables_dir, "card_transactions"), "amount", "transaction_timestamp")


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lh.table_statistics(_read(spark, tables_dir, "card_transactions"), "transaction_timestamp")


def retention_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier every stored customer change and drop the partitions each layer no
    longer keeps (bronze 90 days, silver a year) from copies made by this run."""
    changes = _read(spark, tables_dir, "customer_updates")
    tiers = lh.retention_tiers(changes, F.lit(RETENTION_AS_OF[:10]).cast("date"))
    root = run_dir(spark, "retention")
    layered = changes.distinct().withColumn("update_date", F.to_date("updated_at"))
    for layer in ("bronze", "silver"):
        layered.write.mode("overwrite").partitionBy("update_date").parquet(f"{root}/{layer}")
    keep = {"bronze": 90, "silver": 365}
    jvm = spark.sparkContext._jvm
    as_of = F.lit(RETENTION_AS_OF[:10]).cast("date")
    for layer, days in keep.items():
        expired = (
            spark.read.parquet(f"{root}/{layer}")
            .select("update_date")
            .distinct()
            .filter(F.datediff(as_of, F.col("update_date")) > days)
            .collect()
        )
        for row in expired:
            part = jvm.org.apache.hadoop.fs.Path(f"{root}/{layer}/update_date={row['update_date']}")
            part.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(part, True)
    return tiers


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, for the test suite.

LATEST_LANDING_SQL = """
WITH latest AS (
  SELECT * FROM landing_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC, event_id NULLS FIRST, user_id NULLS FIRST,
    event_timestamp NULLS FIRST, revenue NULLS FIRST, event_type NULLS FIRST, user_country NULLS FIRST,
    load_id NULLS FIRST, extracted_at NULLS FIRST) = 1
)
"""

MEDALLION_JOB_SQL = LATEST_LANDING_SQL + r"""
, silver AS (
  SELECT *, CASE WHEN regexp_matches(revenue, '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(revenue AS DOUBLE) END AS rv
  FROM latest WHERE event_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT event_type, user_country, count(*) AS record_count, count(event_id) AS unique_records,
  count(DISTINCT event_id) AS distinct_records, sum(rv) AS total_revenue
FROM silver GROUP BY ALL
"""

UPSERT_SQL = """
WITH t AS (
  SELECT * FROM landing_events WHERE extracted_at < TIMESTAMP '2024-03-20 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC, event_id NULLS FIRST, user_id NULLS FIRST,
    event_timestamp NULLS FIRST, revenue NULLS FIRST, event_type NULLS FIRST, user_country NULLS FIRST,
    load_id NULLS FIRST, extracted_at NULLS FIRST) = 1
), s AS (
  SELECT * FROM landing_events WHERE extracted_at >= TIMESTAMP '2024-03-20 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_id DESC, event_id NULLS FIRST, user_id NULLS FIRST,
    event_timestamp NULLS FIRST, revenue NULLS FIRST, event_type NULLS FIRST, user_country NULLS FIRST,
    load_id NULLS FIRST, extracted_at NULLS FIRST) = 1
)
SELECT *, 'target' AS origin FROM t WHERE event_id NOT IN (SELECT event_id FROM s WHERE event_id IS NOT NULL)
  OR event_id IS NULL
UNION ALL
SELECT *, 'source' FROM s
"""

RECENT_GOLD_VIEW_SQL = """
SELECT * FROM landing_events WHERE extracted_at >= TIMESTAMP '2024-03-24 00:00:00'
"""

CUSTOMER_STATE_SQL = """
WITH state_old AS (
  SELECT * FROM customer_updates WHERE cdc_timestamp < TIMESTAMP '{old}'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
), old AS (SELECT * FROM state_old WHERE cdc_operation IS DISTINCT FROM 'D'),
state_new AS (
  SELECT * FROM customer_updates WHERE {new_filter}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
), new AS (SELECT * FROM state_new WHERE cdc_operation IS DISTINCT FROM 'D')
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'insert' WHEN n.customer_id IS NULL THEN 'delete' ELSE 'update' END AS _op,
  CASE WHEN n.customer_id IS NULL THEN o.first_name ELSE n.first_name END AS first_name,
  CASE WHEN n.customer_id IS NULL THEN o.last_name ELSE n.last_name END AS last_name,
  CASE WHEN n.customer_id IS NULL THEN o.email ELSE n.email END AS email,
  CASE WHEN n.customer_id IS NULL THEN o.country ELSE n.country END AS country,
  CASE WHEN n.customer_id IS NULL THEN o.state ELSE n.state END AS state,
  CASE WHEN n.customer_id IS NULL THEN o.phone ELSE n.phone END AS phone,
  CASE WHEN n.customer_id IS NULL THEN o.lifetime_value ELSE n.lifetime_value END AS lifetime_value
FROM old o FULL OUTER JOIN new n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
  OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
  OR o.email IS DISTINCT FROM n.email OR o.country IS DISTINCT FROM n.country OR o.state IS DISTINCT FROM n.state
  OR o.phone IS DISTINCT FROM n.phone OR o.lifetime_value IS DISTINCT FROM n.lifetime_value
"""

CHANGE_FEED_SQL = CUSTOMER_STATE_SQL.format(old="2024-01-01 00:00:00", new_filter="cdc_timestamp < TIMESTAMP '2024-04-01 00:00:00'")

RESTORE_VERSION_SQL = (
    CUSTOMER_STATE_SQL.replace("state_old AS (\n  SELECT * FROM customer_updates WHERE cdc_timestamp < TIMESTAMP '{old}'",
                               "state_old AS (\n  SELECT * FROM customer_updates WHERE true")
    .format(old="", new_filter="cdc_timestamp < TIMESTAMP '2024-01-01 00:00:00'")
)

CHANGE_HISTORY_SQL = """
WITH pairs AS (SELECT DISTINCT load_id, event_id FROM landing_events WHERE event_id IS NOT NULL),
firsts AS (SELECT event_id, min(load_id) AS load_id FROM pairs GROUP BY 1),
v AS (SELECT load_id, max(extracted_at) AS changed_at, count(*) AS row_count FROM landing_events GROUP BY 1),
k AS (SELECT load_id, count(*) AS keys FROM pairs GROUP BY 1),
i AS (SELECT load_id, count(*) AS inserts FROM firsts GROUP BY 1)
SELECT v.load_id, v.changed_at, v.row_count, coalesce(i.inserts, 0) AS inserts,
  coalesce(k.keys, 0) - coalesce(i.inserts, 0) AS updates,
  sum(coalesce(i.inserts, 0)) OVER (ORDER BY v.load_id) AS total_keys
FROM v LEFT JOIN k USING (load_id) LEFT JOIN i USING (load_id)
"""

TABLE_AS_OF_SQL = """
SELECT customer_id, first_name, last_name, email, country, state, phone, lifetime_value, cdc_lsn, updated_at
FROM (
  SELECT * FROM customer_updates WHERE cdc_timestamp < TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
) WHERE cdc_operation IS DISTINCT FROM 'D'
"""

HISTORY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_updates),
cut AS (SELECT TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 168 HOURS AS c)
SELECT cdc_lsn, customer_id, cdc_operation, cdc_timestamp, email, country, lifetime_value FROM d, cut
WHERE cdc_timestamp >= cut.c OR cdc_timestamp IS NULL
UNION ALL
SELECT cdc_lsn, customer_id, cdc_operation, cdc_timestamp, email, country, lifetime_value FROM (
  SELECT d.* FROM d, cut WHERE cdc_timestamp < cut.c
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
)
"""

RETENTION_TIERS_SQL = """
SELECT cdc_lsn, customer_id, updated_at, age::INTEGER AS age_days,
  CASE WHEN age < 30 THEN 'hot' WHEN age < 365 THEN 'warm' ELSE 'cold' END AS tier,
  age <= 90 AS keep_bronze, age <= 365 AS keep_silver
FROM (SELECT DISTINCT *, date_diff('day', CAST(updated_at AS DATE), DATE '2024-04-01') AS age FROM customer_updates)
"""

ZORDER_REWRITE_SQL = "SELECT * FROM card_transactions"
COMPACT_FILES_SQL = "SELECT * FROM event_messages"
CLUSTER_REWRITE_SQL = "SELECT * FROM order_lines"

TABLE_STATISTICS_SQL = """
SELECT count(*) AS row_count, count(DISTINCT CAST(transaction_timestamp AS DATE)) AS distinct_dates FROM card_transactions
"""
