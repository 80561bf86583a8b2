"""Data-quality jobs over the raw tables: the validation run, referential
and constraint checks, profiles, anomaly scans and the check-history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import quality as dq
from lakeforge.operators import timeseries as tsa
from lakeforge.session import appended, checkpointed, configure, run_dir
from lakeforge.sources.tables import read_table

ORDER_NUMERIC = ("quantity", "unit_price", "discount_amount", "tax_amount")
CUSTOMER_TEXT = ("customer_id", "first_name", "last_name", "email", "country", "state", "phone", "cdc_operation")

# A well-formed e-mail address as the customer suite checks it.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def customer_suite(changes: DataFrame) -> DataFrame:
    """The validation suite of the customer change feed."""
    return dq.validation_suite(
        changes,
        schema={"customer_id": "string", "email": "string", "lifetime_value": "decimal", "created_at": "timestamp"},
        completeness={"customer_id": 100.0, "email": 95.0},
        uniqueness={"cdc_lsn": 100.0},
        patterns={"email": (EMAIL_PATTERN, 100.0)},
        ranges={"lifetime_value": (0, 10_000_000, 100.0)},
        rules={"email_must_not_be_null": (F.col("email").isNotNull(), 100.0)},
    )


def quality_run_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Validate the customer change feed, record the run and alert on failure.

    All checks share one scan, which counts the rows as well. The run summary
    is appended to the quality history in ``folder`` and, when a check fails,
    a critical alert row to the alerts table there.
    """
    changes = _read(spark, tables_dir, "customer_updates")
    out = folder or run_dir(spark, "quality_run")
    scanned = Observation()
    run_checks = run_dir(spark, "checks")
    customer_suite(changes.observe(scanned, F.count(F.lit(1)).alias("row_count"))).write.parquet(run_checks)
    checks = spark.read.parquet(run_checks)
    run_time = F.current_timestamp()
    rows = spark.createDataFrame([(scanned.get["row_count"],)], "row_count long")
    summary = checkpointed(dq.run_summary(checks, rows, F.unix_micros(run_time), "customer_updates", run_time))
    summary.write.mode("append").parquet(f"{out}/quality_history")
    alerts = summary.filter(F.col("failed_checks") > 0).select(
        "run_id",
        "table_name",
        "run_time",
        F.lit("critical").alias("severity"),
        "failed_checks",
        "quality_score",
        F.format_string(
            "Validation of %s failed %d of %d checks; quality score %.2f",
            F.col("table_name"), F.col("failed_checks"), F.col("total_checks"), F.col("quality_score"),
        ).alias("message"),
    )
    alerts.write.mode("append").parquet(f"{out}/quality_alerts")
    return checks


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose customer or product has no parent row."""
    lines = _read(spark, tables_dir, "order_lines")
    customers = _read(spark, tables_dir, "customer_updates")
    products = _read(spark, tables_dir, "product_catalog")
    return dq.foreign_key_check(
        lines, "customer_id", customers, "customer_id", "order_lines.customer_id->customer_updates.customer_id"
    ).unionByName(
        dq.foreign_key_check(
            lines, "product_id", products, "product_id", "order_lines.product_id->product_catalog.product_id"
        )
    )


def outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.iqr_outliers(_read(spark, tables_dir, "card_transactions"), "amount")


def outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.zscore_outliers(_read(spark, tables_dir, "order_lines"), "quantity")


def duplicate_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.duplicate_groups(_read(spark, tables_dir, "order_lines"), ["customer_id", "product_id"])


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.table_profile(_read(spark, tables_dir, "customer_updates"))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.numeric_profile(_read(spark, tables_dir, "order_lines"), ORDER_NUMERIC)


def profile_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.string_profile(_read(spark, tables_dir, "customer_updates"), CUSTOMER_TEXT)


def anomaly_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.anomaly_scan(_read(spark, tables_dir, "order_lines"), ORDER_NUMERIC)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared column constraints of the customer feed and their violations."""
    df = _read(spark, tables_dir, "customer_updates")
    return dq.constraint_violations(
        df,
        {
            "customer_id_not_null": F.col("customer_id").isNull(),
            "email_max_length_255": F.char_length("email") > 255,
            "country_length_2": F.char_length("country") != 2,
            "cdc_operation_allowed": ~F.coalesce(F.col("cdc_operation").isin("I", "U", "D"), F.lit(False)),
            "lifetime_value_precision_13_2": F.abs(F.col("lifetime_value")) >= F.lit(10**11),
        },
    )


def profile_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dq.distribution_profile(_read(spark, tables_dir, "card_transactions"), "amount")


def quality_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _read(spark, tables_dir, "order_lines")
    valid = (
        (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & (F.col("discount_amount") <= F.col("quantity") * F.col("unit_price"))
    )
    return dq.quality_dimensions(lines, valid, F.col("created_at") < F.col("sale_date"))


def _runs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    log = _read(spark, tables_dir, "validation_log")
    return log, dq.validation_runs(log)


def quality_score(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Per validation run: checks run, passed and failed and the score,
    appended to the quality history table in the folder ``history``."""
    _, runs = _runs(spark, tables_dir)
    return appended(runs.drop("last_checked"), history, "quality_history")


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, runs = _runs(spark, tables_dir)
    return dq.table_gauges(runs)


def quality_alerts(spark: SparkSession, tables_dir: str, alerts: str | None = None) -> DataFrame:
    """Critical alerts for failed runs, appended to the table in the folder ``alerts``."""
    log, runs = _runs(spark, tables_dir)
    return appended(dq.run_alerts(log, runs), alerts, "quality_alerts")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, runs = _runs(spark, tables_dir)
    return dq.dashboard_summary(runs, 100)


def quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, runs = _runs(spark, tables_dir)
    return dq.score_trend(runs)


def seasonal_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _read(spark, tables_dir, "card_transactions")
    return tsa.seasonal_anomalies(tsa.hourly_counts(txns))


def forecast_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _read(spark, tables_dir, "card_transactions")
    return tsa.forecast_anomalies(txns, "2024-03-01", "2024-03-31")


def mixture_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _read(spark, tables_dir, "card_transactions")
    return tsa.mixture_anomalies(txns)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _read(spark, tables_dir, "card_transactions")
    return tsa.drift_report(txns, "2024-03-16 00:00:00")


def anomaly_multivariate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of transactions an isolation forest isolates fastest (5%)."""
    from lakeforge.operators import iforest

    txns = _read(spark, tables_dir, "card_transactions")
    features = iforest.amount_hour_features(txns)
    scored = iforest.flag_anomalies(features, iforest.fit(features, ["amount", "hour"]), contamination=0.05)
    return scored.agg(
        F.count("*").alias("row_count"), F.count_if("is_anomaly").alias("anomaly_count")
    ).select(
        "row_count",
        "anomaly_count",
        F.coalesce(F.try_divide(100.0 * F.col("anomaly_count"), F.col("row_count")), F.lit(0.0)).alias("anomaly_pct"),
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, for the test suite.

CHECK_FOREIGN_KEY_SQL = """
WITH c AS (
  SELECT 'order_lines.customer_id->customer_updates.customer_id' AS relation,
    (SELECT count(*) FROM order_lines) AS child_rows,
    (SELECT count(*) FROM customer_updates) AS parent_rows,
    (SELECT count(*) FROM order_lines o WHERE NOT EXISTS (
        SELECT 1 FROM customer_updates c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)) AS invalid_count
  UNION ALL
  SELECT 'order_lines.product_id->product_catalog.product_id',
    (SELECT count(*) FROM order_lines),
    (SELECT count(*) FROM product_catalog),
    (SELECT count(*) FROM order_lines o WHERE NOT EXISTS (
        SELECT 1 FROM product_catalog p WHERE p.product_id IS NOT DISTINCT FROM o.product_id))
)
SELECT *, coalesce(100.0 * invalid_count / nullif(child_rows, 0), 0) AS invalid_pct, invalid_count = 0 AS passed FROM c
"""

OUTLIERS_IQR_SQL = """
WITH q AS (
  SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, count(*) AS n FROM card_transactions
), b AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound, n FROM q
), c AS (
  SELECT b.*, (SELECT count(*) FROM card_transactions t WHERE t.amount < b.lower_bound OR t.amount > b.upper_bound)
    AS outlier_count FROM b
)
SELECT q1, q3, iqr, lower_bound, upper_bound, outlier_count,
  coalesce(100.0 * outlier_count / nullif(n, 0), 0) AS outlier_pct FROM c
"""

OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(quantity::DOUBLE) AS mean, stddev_pop(quantity::DOUBLE) AS std, count(quantity) AS n FROM order_lines),
c AS (
  SELECT s.*,
    (SELECT count(*) FROM order_lines WHERE s.std > 0 AND abs(quantity - s.mean) / s.std > 3) AS anomaly_count,
    (SELECT max(abs(quantity - s.mean) / s.std) FROM order_lines WHERE s.std > 0) AS max_abs_z
  FROM s
)
SELECT mean, std, anomaly_count, coalesce(100.0 * anomaly_count / nullif(n, 0), 0) AS anomaly_pct, max_abs_z FROM c
"""

DUPLICATE_PATTERNS_SQL = """
WITH g AS (SELECT customer_id, product_id, count(*) AS group_size FROM order_lines GROUP BY ALL HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY group_size DESC, customer_id, product_id) AS INTEGER) AS rank,
  customer_id, product_id, group_size, (SELECT sum(group_size) FROM g) AS total_duplicate_rows
FROM g WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
ORDER BY group_size DESC, customer_id, product_id LIMIT 5
"""

_CU_COLS = [
    ("cdc_lsn", "bigint"), ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("country", "string"), ("state", "string"), ("phone", "string"),
    ("lifetime_value", "decimal(15,2)"), ("cdc_operation", "string"), ("cdc_timestamp", "timestamp"),
    ("created_at", "timestamp"), ("updated_at", "timestamp"), ("deleted_at", "timestamp"),
]

PROFILE_TABLE_SQL = (
    "WITH t AS (SELECT count(*) AS row_count, row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates))"
    " AS duplicate_rows FROM customer_updates)\n"
    + "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"coalesce(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 0) AS null_pct, "
        f"count(DISTINCT {c}) AS distinct_count, any_value(t.row_count) AS row_count, "
        f"any_value(t.duplicate_rows) AS duplicate_rows FROM customer_updates, t"
        for i, (c, t) in enumerate(_CU_COLS)
    )
)

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean,
  quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, var_samp(v) AS variance,
  CASE WHEN var_samp(v) > 0 THEN skewness(v) END AS skewness, CASE WHEN var_samp(v) > 0 THEN kurtosis(v) END AS kurtosis,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM (SELECT {c}::DOUBLE AS v FROM order_lines)"""
    for c in ORDER_NUMERIC
)

PROFILE_STRINGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT min(length({c})) FROM customer_updates)::INTEGER AS min_length,
  (SELECT max(length({c})) FROM customer_updates)::INTEGER AS max_length,
  (SELECT avg(length({c})) FROM customer_updates) AS mean_length,
  (SELECT {c} FROM customer_updates WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} COLLATE "binary" LIMIT 1)
    AS most_common,
  coalesce((SELECT count(*) FROM customer_updates WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0)
    AS most_common_count"""
    for c in CUSTOMER_TEXT
)

ANOMALY_SCAN_SQL = (
    "WITH long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM order_lines WHERE {c} IS NOT NULL" for c in ORDER_NUMERIC)
    + """), s AS (
  SELECT column_name, avg(v) AS mean, stddev_pop(v) AS std, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
    count(*) AS n FROM long GROUP BY 1
), hits AS (
  SELECT l.column_name, any_value(s.n) AS n,
    count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS iqr,
    count(*) FILTER (WHERE std > 0 AND abs(v - mean) / std > 3) AS zscore
  FROM long l JOIN s USING (column_name) GROUP BY 1
)
SELECT column_name, 'iqr' AS method, iqr AS anomaly_count, 100.0 * iqr / n AS anomaly_pct FROM hits WHERE iqr > 0
UNION ALL
SELECT column_name, 'zscore', zscore, 100.0 * zscore / n FROM hits WHERE zscore > 0
"""
)

CHECK_CONSTRAINTS_SQL = """
SELECT *, violations = 0 AS passed FROM (
SELECT 'customer_id_not_null' AS constraint_name, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_updates
UNION ALL SELECT 'email_max_length_255', count(*) FILTER (WHERE length(email) > 255) FROM customer_updates
UNION ALL SELECT 'country_length_2', count(*) FILTER (WHERE length(country) <> 2) FROM customer_updates
UNION ALL SELECT 'cdc_operation_allowed', count(*) FILTER (WHERE cdc_operation IS NULL OR cdc_operation NOT IN ('I', 'U', 'D'))
  FROM customer_updates
UNION ALL SELECT 'lifetime_value_precision_13_2', count(*) FILTER (WHERE abs(lifetime_value) >= 100000000000) FROM customer_updates
)
"""

QUALITY_DIMENSIONS_SQL = """
SELECT count(*) AS row_count,
  (count(order_id) + count(customer_id) + count(product_id) + count(sale_date) + count(quantity) + count(unit_price)
   + count(discount_amount) + count(tax_amount) + count(created_at)) / (9.0 * nullif(count(*), 0)) AS cell_completeness,
  count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND sale_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amount IS NOT NULL
    AND tax_amount IS NOT NULL AND created_at IS NOT NULL) / nullif(count(*), 0)::DOUBLE AS record_completeness,
  count(*) FILTER (WHERE quantity > 0 AND unit_price > 0 AND discount_amount <= quantity * unit_price)
    / nullif(count(*), 0)::DOUBLE AS accuracy,
  1 - count(*) FILTER (WHERE created_at < sale_date) / nullif(count(*), 0)::DOUBLE AS consistency
FROM order_lines
"""

VALIDATION_RUNS_SQL = """
WITH runs AS (
  SELECT run_id, max(table_name) AS table_name, min(checked_at) AS run_time, max(checked_at) AS last_checked,
    count(*) AS total_checks, count(*) FILTER (WHERE passed) AS passed_checks,
    count(*) - count(*) FILTER (WHERE passed) AS failed_checks, max(row_count) AS row_count,
    100.0 * count(*) FILTER (WHERE passed) / count(*) AS quality_score,
    count(*) FILTER (WHERE passed) = count(*) AS overall_passed
  FROM validation_log GROUP BY run_id
)
"""

QUALITY_SCORE_SQL = VALIDATION_RUNS_SQL + """
SELECT run_id, table_name, run_time, total_checks, passed_checks, failed_checks, row_count, quality_score, overall_passed
FROM runs
"""

QUALITY_METRICS_SQL = VALIDATION_RUNS_SQL + """
SELECT table_name, count(*) FILTER (WHERE overall_passed) AS runs_passed,
  count(*) FILTER (WHERE NOT overall_passed) AS runs_failed, sum(failed_checks) AS failed_checks,
  arg_max(quality_score, (run_time, run_id)) AS latest_score, arg_max(row_count, (run_time, run_id)) AS latest_row_count
FROM runs GROUP BY 1
"""

QUALITY_SUMMARY_SQL = VALIDATION_RUNS_SQL + """
, recent AS (SELECT * FROM runs ORDER BY run_time DESC, run_id DESC LIMIT 100)
SELECT table_name, arg_max(quality_score, (run_time, run_id)) AS latest_score, avg(quality_score) AS avg_score,
  sum(failed_checks) AS total_failures, max(last_checked) AS last_check, count(*) AS runs
FROM recent GROUP BY 1
"""

QUALITY_TREND_SQL = VALIDATION_RUNS_SQL + """
SELECT run_id, table_name, run_time, quality_score AS score,
  CASE WHEN quality_score < 80 THEN 'CRITICAL' WHEN quality_score < 90 THEN 'WARNING'
       WHEN quality_score < 95 THEN 'INFO' ELSE 'PASS' END AS status,
  avg(quality_score) OVER (PARTITION BY table_name ORDER BY run_time
                           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS avg_7d,
  avg(quality_score) OVER (PARTITION BY table_name ORDER BY run_time
                           RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS avg_30d
FROM runs
"""

PROFILE_DISTRIBUTION_SQL = """
WITH v AS (SELECT amount AS v FROM card_transactions WHERE amount IS NOT NULL),
c AS (SELECT v, count(*) AS c FROM v GROUP BY v),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99 FROM v),
m AS (SELECT v AS mode, c AS mode_count FROM c ORDER BY c DESC, v LIMIT 1),
h AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((v.v - s.lo) / ((s.hi - s.lo) / 10)), 9) END AS b, count(*) AS k
  FROM v, s GROUP BY 1
)
SELECT s.n, s.p95, s.p99, m.mode, m.mode_count, s.hi - s.lo AS value_range,
  (SELECT count(*) FROM c) AS distinct_count, (SELECT count(*) FROM c) / s.n::DOUBLE AS cardinality_ratio,
  (SELECT -sum((c / s.n::DOUBLE) * log2(c / s.n::DOUBLE)) FROM c) AS entropy,
  (SELECT list(coalesce(h.k, 0) ORDER BY r.i) FROM range(10) r(i) LEFT JOIN h ON h.b = r.i) AS histogram
FROM s, m
"""

QUALITY_RUN_JOB_SQL = r"""
WITH s AS (
  SELECT count(*) AS n, count(customer_id) AS c1, count(email) AS c2, count(DISTINCT cdc_lsn) AS u,
    count(*) FILTER (WHERE regexp_matches(email, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$')) AS p,
    count(*) FILTER (WHERE lifetime_value IS NULL OR lifetime_value BETWEEN 0 AND 10000000) AS r
  FROM customer_updates
), checks AS (
  SELECT 'schema' AS check_name, CAST(NULL AS VARCHAR) AS column_name, 100.0 AS metric, 100.0 AS threshold,
    0::BIGINT AS failed_count FROM s
  UNION ALL SELECT 'completeness', 'customer_id', round(coalesce(100.0 * c1 / nullif(n, 0), 0), 2), 100.0, n - c1 FROM s
  UNION ALL SELECT 'completeness', 'email', round(coalesce(100.0 * c2 / nullif(n, 0), 0), 2), 95.0, n - c2 FROM s
  UNION ALL SELECT 'uniqueness', 'cdc_lsn', coalesce(100.0 * u / nullif(n, 0), 0), 100.0, n - u FROM s
  UNION ALL SELECT 'pattern', 'email', coalesce(100.0 * p / nullif(n, 0), 0), 100.0, n - p FROM s
  UNION ALL SELECT 'range', 'lifetime_value', coalesce(100.0 * r / nullif(n, 0), 0), 100.0, n - r FROM s
  UNION ALL SELECT 'email_must_not_be_null', NULL, coalesce(100.0 * c2 / nullif(n, 0), 0), 100.0, n - c2 FROM s
)
SELECT *, metric >= threshold AS passed FROM checks
"""

QUALITY_ALERTS_SQL = VALIDATION_RUNS_SQL + """
, failed AS (
  SELECT run_id, list(DISTINCT check_name ORDER BY check_name) AS failed_checks, count(*) AS failed_count
  FROM validation_log WHERE NOT passed GROUP BY run_id
)
SELECT run_id, runs.table_name, runs.run_time, 'critical' AS severity, failed.failed_checks, failed.failed_count,
  runs.quality_score, 'validation of ' || runs.table_name || ' failed' AS message
FROM failed JOIN runs USING (run_id)
"""

SEASONAL_ANOMALIES_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, transaction_timestamp FROM card_transactions),
c AS (SELECT date_trunc('hour', transaction_timestamp) AS hour_start, count(*) AS n FROM t GROUP BY 1),
h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM c),
s AS (SELECT h.hour_start, coalesce(c.n, 0) AS tx_count FROM h LEFT JOIN c USING (hour_start)),
tr AS (
  SELECT *, CASE WHEN count(*) OVER w = 25 THEN avg(tx_count) OVER w END AS trend
  FROM s WINDOW w AS (ORDER BY hour_start ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)
),
se AS (SELECT hour(hour_start) AS hod, avg(tx_count - trend) AS seasonal FROM tr GROUP BY 1),
r AS (SELECT tr.*, se.seasonal, tx_count - trend - se.seasonal AS residual FROM tr JOIN se ON hour(tr.hour_start) = se.hod),
z AS (SELECT avg(residual) AS m, stddev_pop(residual) AS sd FROM r)
SELECT hour_start, tx_count, trend, seasonal, residual,
  coalesce(z.sd > 0 AND abs((residual - z.m) / z.sd) > 3, false) AS is_anomaly
FROM r, z
"""

FORECAST_ANOMALIES_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, merchant_category, transaction_timestamp FROM card_transactions),
c AS (SELECT merchant_category, CAST(transaction_timestamp AS DATE) AS day, count(*) AS n FROM t GROUP BY 1, 2),
k AS (SELECT DISTINCT merchant_category FROM c),
d AS (
  SELECT k.merchant_category, CAST(g.day AS DATE) AS day
  FROM k, (SELECT unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS day) g
),
s AS (
  SELECT d.merchant_category, d.day, coalesce(c.n, 0) AS tx_count FROM d
  LEFT JOIN c ON d.merchant_category IS NOT DISTINCT FROM c.merchant_category AND d.day = c.day
),
l AS (
  SELECT *, lag(tx_count) OVER w AS y1, lag(tx_count, 2) OVER w AS y2
  FROM s WINDOW w AS (PARTITION BY merchant_category ORDER BY day)
),
f AS (
  SELECT *, regr_slope(tx_count - y1, y1 - y2) OVER p AS phi, regr_intercept(tx_count - y1, y1 - y2) OVER p AS c0
  FROM l WINDOW p AS (PARTITION BY merchant_category)
),
e AS (SELECT *, y1 + c0 + phi * (y1 - y2) AS forecast, abs(tx_count - (y1 + c0 + phi * (y1 - y2))) AS error FROM f)
SELECT merchant_category, day, tx_count, forecast, error,
  coalesce(error > 2 * quantile_cont(error, 0.5) OVER (PARTITION BY merchant_category), false) AS is_anomaly
FROM e
"""

DRIFT_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, amount, hour(transaction_timestamp)::DOUBLE AS hour,
    transaction_timestamp < TIMESTAMP '2024-03-16 00:00:00' AS base
  FROM card_transactions
),
q AS (SELECT quantile_cont(amount, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM t WHERE base),
f AS (
  SELECT 'amount' AS feature, amount AS value, len(list_filter(q.cuts, lambda x: amount >= x)) AS bin, base
  FROM t, q WHERE amount IS NOT NULL
  UNION ALL SELECT 'hour', hour, hour::INT, base FROM t
),
tot AS (
  SELECT feature, count(*) FILTER (WHERE base) AS baseline_rows, count(*) FILTER (WHERE NOT base) AS current_rows,
    avg(value) FILTER (WHERE base) AS baseline_mean, avg(value) FILTER (WHERE NOT base) AS current_mean
  FROM f GROUP BY 1
),
grid AS (SELECT 'amount' AS feature, unnest(range(10)) AS bin UNION ALL SELECT 'hour', unnest(range(24))),
b AS (
  SELECT g.feature, g.bin, count(*) FILTER (WHERE f.base) AS nb, count(*) FILTER (WHERE NOT f.base) AS nc
  FROM grid g LEFT JOIN f ON f.feature = g.feature AND f.bin = g.bin GROUP BY 1, 2
),
sh AS (
  SELECT b.feature,
    CASE WHEN coalesce(nb::DOUBLE / nullif(baseline_rows, 0), 0) = 0 THEN 0.0001 ELSE nb::DOUBLE / baseline_rows END AS pb,
    CASE WHEN coalesce(nc::DOUBLE / nullif(current_rows, 0), 0) = 0 THEN 0.0001 ELSE nc::DOUBLE / current_rows END AS pc
  FROM b JOIN tot USING (feature)
)
SELECT tot.feature, sum((pc - pb) * ln(pc / pb)) AS psi, any_value(baseline_mean) AS baseline_mean,
  any_value(current_mean) AS current_mean, any_value(baseline_rows) AS baseline_rows, any_value(current_rows) AS current_rows
FROM sh JOIN tot USING (feature) GROUP BY 1
"""
