"""Warehouse jobs: the daily incremental load, the full model rebuild,
dimension builds, history merges and sales aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import warehouse as wh
from lakeforge.operators.keys import continue_keys, dense_keys
from lakeforge.session import appended, configure, run_dir
from lakeforge.sources.tables import path_exists, read_table

HISTORY_START = "2024-01-01 00:00:00"
STAGING_CUTOFF = "2024-04-01 00:00:00"
QUERY_LOG_AS_OF = "2024-04-01 00:00:00"


#: Files that a load writes per month of sales at most.
MONTH_FILES = 8


def _month(day: str) -> Column:
    return F.date_format(day, "yyyyMM").cast("int").alias("sale_month")


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables_dir, n) for n in names]


class DailyLoad:
    """The daily warehouse load into one warehouse folder.

    Stage customers and sales, insert customers and orders not loaded yet,
    refresh the date and product dimensions and both sales aggregates, and
    run the load gate. Running the same day twice changes nothing: ids
    already loaded are skipped.

    The sales fact and what is added up from it are partitioned by month of
    sale. A load looks for known orders in the months that it brings, and
    afterwards adds up those months alone.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, load_date: Column | None = None):
        self.spark = configure(spark)
        self.root = warehouse_dir.rstrip("/")
        self.load_date = F.current_date() if load_date is None else load_date

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        p = self.path(table)
        return self.spark.read.parquet(p) if path_exists(self.spark, p) else None

    def stage(self, customer_changes: DataFrame, order_lines: DataFrame) -> None:
        wh.stamp_cdc(customer_changes).write.mode("overwrite").parquet(self.path("stg_customers"))
        order_lines.write.mode("overwrite").parquet(self.path("stg_sales"))

    def load_customers(self) -> None:
        staged = self.spark.read.parquet(self.path("stg_customers"))
        latest = wh.customer_dimension(wh.latest_change(staged))
        existing = self.read("dim_customer")
        if existing is None:
            keyed = dense_keys(latest, [F.col("customer_id")], "customer_key")
        else:
            keyed = continue_keys(latest, existing, "customer_id", "customer_key", [F.col("customer_id")])
        keyed.filter(F.col("customer_id").isNotNull()).write.mode("append").parquet(self.path("dim_customer"))

    def load_products(self, products: DataFrame) -> None:
        """Rebuild the product dimension; a product keeps the key of its first load."""
        ids = products.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
        known = self.read("product_keys")
        if known is None:
            fresh = dense_keys(ids, [F.col("product_id")], "product_key")
        else:
            fresh = continue_keys(ids, known, "product_id", "product_key", [F.col("product_id")])
        fresh.write.mode("append").parquet(self.path("product_keys"))
        keys = self.spark.read.parquet(self.path("product_keys"))
        dim = products.drop("updated_at").join(keys, "product_id")
        dim.write.mode("overwrite").parquet(self.path("dim_product"))

    def staged_months(self) -> list[int]:
        """The months of the staged sales."""
        months = self.spark.read.parquet(self.path("stg_sales")).select(_month("sale_date")).distinct()
        return [r["sale_month"] for r in months.collect()]

    def load_sales(self, months: list[int]) -> None:
        staged = wh.unique_orders(self.spark.read.parquet(self.path("stg_sales")))
        existing = self.read("fact_sales")
        if existing is not None:
            known = existing.filter(F.col("sale_month").isin(months)).select("order_id")
            staged = staged.join(known, "order_id", "left_anti")
        customers = self.spark.read.parquet(self.path("dim_customer")).select("customer_id", "customer_key")
        products = self.read("dim_product")
        fact = wh.sales_amounts(staged).join(customers, "customer_id", "left")
        if products is not None:
            fact = fact.join(products.select("product_id", "product_key"), "product_id", "left")
        else:
            fact = fact.withColumn("product_key", F.lit(None).cast("long"))
        fact = fact.withColumns(
            {"date_key": wh.date_key(F.col("sale_date")), "loaded_on": self.load_date, "sale_month": _month("sale_date")}
        )
        fact.repartition("sale_month", F.pmod(F.xxhash64("order_id"), F.lit(MONTH_FILES))).write.mode("append").partitionBy(
            "sale_month"
        ).parquet(self.path("fact_sales"))

    def refresh_dates(self) -> None:
        fact = self.spark.read.parquet(self.path("fact_sales"))
        dim = wh.date_dimension(fact.select(F.to_date("sale_date").alias("date_value")))
        dim.write.mode("overwrite").parquet(self.path("dim_date"))

    def _replace_months(self, table: str, rows: DataFrame) -> None:
        by_month = rows.repartition("sale_month").write.mode("overwrite").partitionBy("sale_month")
        by_month.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

    def refresh_aggregates(self, months: list[int]) -> None:
        fact = self.spark.read.parquet(self.path("fact_sales")).filter(F.col("sale_month").isin(months))
        customers = self.spark.read.parquet(self.path("dim_customer"))
        self._replace_months("agg_daily_sales", wh.daily_sales(fact, customers).withColumn("sale_month", _month("date_value")))
        self._replace_months("agg_customer_months", wh.customer_totals(fact, "sale_month"))
        totals = self.spark.read.parquet(self.path("agg_customer_months"))
        wh.sales_by_customer(totals, customers).write.mode("overwrite").parquet(self.path("agg_sales_by_customer"))

    def gate(self) -> DataFrame:
        fact = self.spark.read.parquet(self.path("fact_sales"))
        result = wh.load_gate(fact, self.load_date)
        by_day = result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("check_date")
        by_day.parquet(self.path("load_gate"))
        return result

    def run(self, customer_changes: DataFrame, order_lines: DataFrame, products: DataFrame | None = None) -> DataFrame:
        self.stage(customer_changes, order_lines)
        self.load_customers()
        if products is not None:
            self.load_products(products)
        months = self.staged_months()
        self.load_sales(months)
        self.refresh_dates()
        self.refresh_aggregates(months)
        self.gate()
        return self.spark.read.parquet(self.path("agg_daily_sales")).drop("sale_month")


def warehouse_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, lines, products = _tables(spark, tables_dir, "customer_updates", "order_lines", "product_catalog")
    loader = DailyLoad(spark, run_dir(spark, "warehouse"))
    return loader.run(changes, lines, products)


def staged_customers(changes: DataFrame) -> DataFrame:
    """Latest change per customer, without deleted customers."""
    latest = wh.latest_change(changes)
    return latest.filter(
        F.col("deleted_at").isNull() & ~F.coalesce(F.col("cdc_operation") == "D", F.lit(False))
    )


def rebuild_models(
    spark: SparkSession, changes: DataFrame, lines: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Rebuild staging, dimensions and the sales fact from scratch."""
    stg_customers = staged_customers(changes)
    stg_customers.write.mode("overwrite").parquet(f"{out_dir}/stg_customers")
    products.write.mode("overwrite").parquet(f"{out_dir}/stg_products")
    stg_customers = spark.read.parquet(f"{out_dir}/stg_customers")
    stg_products = spark.read.parquet(f"{out_dir}/stg_products")
    fact = wh.rebuilt_fact(wh.unique_orders(lines), stg_customers, stg_products)
    fact.write.mode("overwrite").parquet(f"{out_dir}/fct_sales")
    fact = spark.read.parquet(f"{out_dir}/fct_sales")
    wh.segmented_customers(stg_customers, fact).write.mode("overwrite").parquet(f"{out_dir}/dim_customer")
    wh.derived_product_dimension(stg_products).write.mode("overwrite").parquet(f"{out_dir}/dim_product")
    return fact


def warehouse_model_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild staging, dimensions and the sales fact; returns the fact."""
    changes, lines, products = _tables(spark, tables_dir, "customer_updates", "order_lines", "product_catalog")
    fact = rebuild_models(spark, changes, lines, products, run_dir(spark, "warehouse_models"))
    return fact.select(
        "sales_key", "order_id", "customer_id", "product_id", "customer_found", "product_found", "date_key",
        "quantity", "unit_price", "discount_amount", "tax_amount", "total_amount", "net_amount",
    )


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = _tables(spark, tables_dir, "order_lines")
    return wh.date_dimension(lines.select(F.to_date("sale_date").alias("date_value")))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    (changes,) = _tables(spark, tables_dir, "customer_updates")
    firsts = changes.groupBy("customer_id").agg(F.min("cdc_lsn").alias("first_lsn"))
    return dense_keys(firsts, [F.col("first_lsn"), F.col("customer_id")], "customer_key")


def scd2_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    (changes,) = _tables(spark, tables_dir, "customer_updates")
    applied = changes.distinct().filter(~F.coalesce(F.col("cdc_operation") == "D", F.lit(False)))
    history = wh.scd2_merge(None, applied)
    out = run_dir(spark, "customer_history")
    history.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "customer_id", "email", "country", "state", "effective_date", "end_date", "is_current"
    )


def cdc_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    (changes,) = _tables(spark, tables_dir, "customer_updates")
    target = wh.CdcTarget(spark, run_dir(spark, "customer_cdc"))
    return target.apply(changes)


def scd1_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    (changes,) = _tables(spark, tables_dir, "customer_updates")
    dim = wh.state_before(changes, _ts(HISTORY_START))
    staging = wh.state_before(changes, _ts(STAGING_CUTOFF))
    return wh.scd1_merge(dim, staging, "customer_id", wh.CUSTOMER_COLUMNS)


def conformed_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    (products,) = _tables(spark, tables_dir, "product_catalog")
    return wh.conformed_dimension(products)


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, changes = _tables(spark, tables_dir, "order_lines", "customer_updates")
    fact = wh.sales_amounts(wh.unique_orders(lines))
    customers = wh.latest_change(changes).select("customer_id", "first_name", "last_name")
    return wh.sales_by_customer(wh.customer_totals(fact), customers)


def slowest_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    (log,) = _tables(spark, tables_dir, "query_log")
    return wh.slowest_queries(log, _ts(QUERY_LOG_AS_OF))


def query_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load per query pattern: queries that differ only in their values count together."""
    (log,) = _tables(spark, tables_dir, "query_log")
    return log.groupBy(wh.query_pattern(F.col("query_text")).alias("pattern")).agg(
        F.count("*").alias("runs"),
        F.count_distinct("user_name").alias("users"),
        F.sum("execution_time").alias("total_execution_time"),
        F.max("execution_time").alias("max_execution_time"),
        F.sum("queue_time").alias("total_queue_time"),
        F.sum("rows_scanned").alias("total_rows_scanned"),
    )


def segment_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, changes, products = _tables(spark, tables_dir, "order_lines", "customer_updates", "product_catalog")
    fact = wh.sales_amounts(wh.unique_orders(lines))
    customers = wh.latest_change(changes).select(
        "customer_id", wh.segment(F.col("lifetime_value")).alias("segment")
    )
    return wh.segment_category_sales(fact, customers, products.select("product_id", "category"))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = _tables(spark, tables_dir, "order_lines")
    fact = wh.sales_amounts(wh.unique_orders(lines), discount_default=F.lit(0).cast("decimal(10,2)"))
    return wh.top_customers(fact, 100)


def periodic_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = _tables(spark, tables_dir, "order_lines")
    return wh.monthly_customer_snapshot(wh.sales_amounts(wh.unique_orders(lines)))


def load_audit(spark: SparkSession, tables_dir: str, audit: str | None = None) -> DataFrame:
    """Audit a warehouse load step by step; lines are appended to the table in the folder ``audit``."""
    changes, lines, products = _tables(spark, tables_dir, "customer_updates", "order_lines", "product_catalog")
    return appended(wh.load_audit(spark, run_dir(spark, "audited_load"), changes, lines, products), audit, "load_audit")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, for the test suite.

FACT_SQL = """
WITH fact AS (
  SELECT *, quantity * unit_price AS total_amount, quantity * unit_price - discount_amount AS net_amount
  FROM (SELECT DISTINCT * FROM order_lines)
), latest AS (
  SELECT * FROM customer_updates QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
)
"""

WAREHOUSE_DAILY_LOAD_SQL = FACT_SQL + """
SELECT CAST(sale_date AS DATE) AS date_value, year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
  month(sale_date)::INTEGER AS month, count(*) AS total_sales,
  count(DISTINCT customer_id) FILTER (WHERE customer_id IN (SELECT customer_id FROM latest)) AS unique_customers,
  CAST(sum(net_amount) AS DECIMAL(32, 2)) AS total_revenue, avg(net_amount::DOUBLE) AS avg_order_value
FROM fact GROUP BY 1, 2, 3, 4
"""

WAREHOUSE_MODEL_REBUILD_SQL = FACT_SQL + """
, staged AS (SELECT customer_id FROM latest WHERE deleted_at IS NULL AND cdc_operation IS DISTINCT FROM 'D')
SELECT md5(order_id) AS sales_key, order_id, customer_id, product_id,
  coalesce(customer_id IN (SELECT customer_id FROM staged), false) AS customer_found,
  coalesce(product_id IN (SELECT product_id FROM product_catalog), false) AS product_found,
  strftime(sale_date, '%Y%m%d')::INTEGER AS date_key, quantity, unit_price,
  coalesce(discount_amount, 0) AS discount_amount, coalesce(tax_amount, 0) AS tax_amount,
  total_amount, total_amount - coalesce(discount_amount, 0) AS net_amount
FROM fact
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(sale_date AS DATE)) AS lo, max(CAST(sale_date AS DATE)) AS hi FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_value FROM b)
SELECT strftime(date_value, '%Y%m%d')::INTEGER AS date_key, date_value, year(date_value)::INTEGER AS year,
  quarter(date_value)::INTEGER AS quarter, month(date_value)::INTEGER AS month, day(date_value)::INTEGER AS day,
  weekofyear(date_value)::INTEGER AS week, dayname(date_value) AS day_of_week, dayofweek(date_value) IN (0, 6) AS is_weekend,
  now() AS created_at
FROM d
"""

SURROGATE_KEYS_SQL = """
SELECT customer_id, min(cdc_lsn) AS first_lsn, row_number() OVER (ORDER BY min(cdc_lsn), customer_id) AS customer_key
FROM customer_updates GROUP BY customer_id
"""

SCD2_MERGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_updates WHERE cdc_operation IS DISTINCT FROM 'D'),
p AS (
  SELECT *, lag(cdc_lsn) OVER w AS plsn, lag(email) OVER w AS pemail, lag(country) OVER w AS pcountry,
    lag(state) OVER w AS pstate
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY cdc_lsn)
), v AS (
  SELECT customer_id, email, country, state, updated_at AS effective_date, cdc_lsn FROM p
  WHERE plsn IS NULL OR email IS DISTINCT FROM pemail OR country IS DISTINCT FROM pcountry OR state IS DISTINCT FROM pstate
)
SELECT customer_id, email, country, state, effective_date,
  lead(effective_date) OVER (PARTITION BY customer_id ORDER BY cdc_lsn) AS end_date,
  lead(cdc_lsn) OVER (PARTITION BY customer_id ORDER BY cdc_lsn) IS NULL AS is_current
FROM v
"""

CDC_APPLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM customer_updates),
last AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1),
live AS (
  SELECT * FROM c WHERE coalesce(cdc_operation, 'I') <> 'D'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
), n AS (SELECT customer_id, count(*) AS changes_applied, max(cdc_lsn) AS last_lsn FROM c GROUP BY 1)
SELECT last.customer_id, live.email, live.country, live.state, live.lifetime_value,
  coalesce(last.cdc_operation, 'I') = 'D' AS is_deleted,
  CASE WHEN coalesce(last.cdc_operation, 'I') = 'D' THEN last.deleted_at END AS deleted_at,
  n.changes_applied, n.last_lsn
FROM last LEFT JOIN live USING (customer_id) JOIN n USING (customer_id)
"""

SCD1_MERGE_SQL = """
WITH d AS (
  SELECT * FROM customer_updates WHERE cdc_timestamp < TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
), s AS (
  SELECT * FROM customer_updates WHERE cdc_timestamp < TIMESTAMP '2024-04-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC) = 1
)
SELECT coalesce(s.customer_id, d.customer_id) AS customer_id,
  CASE WHEN s.customer_id IS NOT NULL THEN s.first_name ELSE d.first_name END AS first_name,
  CASE WHEN s.customer_id IS NOT NULL THEN s.last_name ELSE d.last_name END AS last_name,
  CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE d.email END AS email,
  CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE d.country END AS country,
  CASE WHEN s.customer_id IS NOT NULL THEN s.state ELSE d.state END AS state,
  CASE WHEN s.customer_id IS NOT NULL THEN s.phone ELSE d.phone END AS phone,
  CASE WHEN s.customer_id IS NOT NULL THEN s.lifetime_value ELSE d.lifetime_value END AS lifetime_value,
  CASE WHEN d.customer_id IS NULL THEN 'inserted' WHEN s.customer_id IS NULL THEN 'kept'
       WHEN s.first_name IS DISTINCT FROM d.first_name OR s.last_name IS DISTINCT FROM d.last_name
         OR s.email IS DISTINCT FROM d.email OR s.country IS DISTINCT FROM d.country OR s.state IS DISTINCT FROM d.state
         OR s.phone IS DISTINCT FROM d.phone OR s.lifetime_value IS DISTINCT FROM d.lifetime_value THEN 'updated'
       ELSE 'unchanged' END AS action
FROM d FULL OUTER JOIN s ON d.customer_id = s.customer_id
"""

CONFORMED_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY product_id COLLATE "binary") AS product_key, product_id, product_name, category,
  subcategory, price, now() AS created_at, CAST(NULL AS TIMESTAMP) AS deprecated_at
FROM product_catalog WHERE active
"""

SALES_BY_CUSTOMER_SQL = FACT_SQL + """
SELECT f.customer_id, l.first_name, l.last_name, count(DISTINCT f.order_id) AS total_sales,
  CAST(sum(f.net_amount) AS DECIMAL(32, 2)) AS total_revenue, avg(f.net_amount::DOUBLE) AS avg_order_value,
  max(f.created_at) AS last_purchase_date
FROM fact f JOIN latest l ON f.customer_id = l.customer_id
GROUP BY 1, 2, 3
"""

QUERY_PATTERNS_SQL = r"""
WITH a AS (SELECT *, regexp_replace(query_text, '''[^'']*''', '?', 'g') AS t FROM query_log),
-- Digits next to a letter or sign of a name stay: runs of such characters are replaced by themselves.
b AS (SELECT *, list_aggregate(list_transform(regexp_extract_all(t, '[A-Za-z0-9_]+|[^A-Za-z0-9_]+'),
  lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '?' ELSE x END), 'string_agg', '') AS u FROM a),
c AS (SELECT *, trim(regexp_replace(u, '[ \t\r\n]+', ' ', 'g')) AS w FROM b)
SELECT lower(regexp_replace(w, '\?(, ?\?)+', '?', 'g')) AS pattern, count(*) AS runs, count(DISTINCT user_name) AS users,
  sum(execution_time) AS total_execution_time, max(execution_time) AS max_execution_time,
  sum(queue_time) AS total_queue_time, sum(rows_scanned) AS total_rows_scanned
FROM c GROUP BY 1
"""

SLOWEST_QUERIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY execution_time DESC, query_id) AS INTEGER) AS rank, query_id, user_name,
  query_text, execution_time, queue_time, compilation_time, rows_produced, rows_scanned, start_time
FROM query_log
WHERE start_time >= TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 7 DAYS AND start_time < TIMESTAMP '2024-04-01 00:00:00'
  AND execution_time IS NOT NULL
ORDER BY execution_time DESC, query_id LIMIT 100
"""

SEGMENT_CATEGORY_SALES_SQL = FACT_SQL + """
SELECT CAST(f.sale_date AS DATE) AS sale_date,
  CASE WHEN l.lifetime_value > 100000 THEN 'VIP' WHEN l.lifetime_value > 50000 THEN 'PREMIUM' ELSE 'STANDARD' END AS segment,
  p.category, CAST(sum(f.net_amount) AS DECIMAL(32, 2)) AS total_revenue, count(DISTINCT f.order_id) AS order_count,
  sum(f.net_amount)::DOUBLE / count(DISTINCT f.order_id) AS avg_order_value
FROM fact f JOIN latest l ON f.customer_id = l.customer_id JOIN product_catalog p ON f.product_id = p.product_id
GROUP BY 1, 2, 3
"""

TOP_CUSTOMERS_SQL = """
WITH f AS (SELECT *, quantity * unit_price - coalesce(discount_amount, 0) AS net FROM (SELECT DISTINCT * FROM order_lines)),
c AS (
  SELECT customer_id, CAST(sum(net) AS DECIMAL(32, 2)) AS lifetime_value,
    count(DISTINCT CAST(sale_date AS DATE)) AS purchase_days, max(sale_date) AS last_purchase
  FROM f WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(net) > 0
)
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank, *
FROM c ORDER BY lifetime_value DESC, customer_id LIMIT 100
"""

PERIODIC_FACTS_SQL = FACT_SQL + """
SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start, count(*) AS order_count,
  sum(quantity) AS total_quantity, CAST(sum(net_amount) AS DECIMAL(32, 2)) AS net_amount
FROM fact GROUP BY 1, 2
"""

LOAD_AUDIT_SQL = """
WITH dc AS (SELECT DISTINCT * FROM customer_updates), dl AS (SELECT DISTINCT * FROM order_lines)
SELECT 'stage_customers' AS step, 'customer_updates' AS source, 'stg_customers' AS target,
  'drop repeated change rows' AS rule, (SELECT count(*) FROM customer_updates) AS rows_in, (SELECT count(*) FROM dc) AS rows_out,
  (SELECT count(*) FROM customer_updates) - (SELECT count(*) FROM dc) AS rows_rejected
UNION ALL
SELECT 'load_customer_dim', 'stg_customers', 'dim_customer', 'latest change per customer_id', (SELECT count(*) FROM dc), (SELECT count(DISTINCT customer_id) FROM dc),
  (SELECT count(*) FROM dc) - (SELECT count(DISTINCT customer_id) FROM dc)
UNION ALL
SELECT 'stage_sales', 'order_lines', 'stg_sales', 'drop repeated order lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM dl),
  (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM dl)
UNION ALL
SELECT 'load_sales_fact', 'stg_sales', 'fact_sales', 'customer and product must exist', (SELECT count(*) FROM dl),
  (SELECT count(*) FROM dl WHERE customer_id IN (SELECT customer_id FROM customer_updates)
     AND product_id IN (SELECT product_id FROM product_catalog)),
  (SELECT count(*) FROM dl) - (SELECT count(*) FROM dl WHERE customer_id IN (SELECT customer_id FROM customer_updates)
     AND product_id IN (SELECT product_id FROM product_catalog))
"""
