"""Fraud jobs over card transactions, merchants and fraud outcomes:
features, labels, rule evaluation, pattern detectors and the scoring job."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import ensemble as en
from lakeforge.operators import fraud as fr
from lakeforge.operators import merchants as mc
from lakeforge.operators import models as ml
from lakeforge.operators.features import FeatureTable
from lakeforge.session import checkpointed, configure, run_dir
from lakeforge.sources import sinks
from lakeforge.sources.tables import read_table, stream_table
from lakeforge.sources.transactions import CARD_TRANSACTION_SCHEMA
from lakeforge.streaming.log import run_available, unseen, write_days

MERCHANT_AS_OF = "2024-03-31 00:00:00"

# The nine prediction fields published for every scored transaction.
PREDICTION_FIELDS = (
    "transaction_id",
    "user_id",
    "merchant_id",
    "amount",
    "rules_triggered",
    "rule_flag",
    "fraud_probability",
    "is_fraud",
    "risk_level",
)
BEHAVIOUR_AS_OF = "2024-04-01 00:00:00"
CHURN_CUT = "2024-03-16 00:00:00"
RELATED_MERCHANTS = 10


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.user_stats(txns)


def merchant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, merchants = _read(spark, tables_dir, "card_transactions", "merchants")
    return fr.merchant_snapshot(txns, merchants, F.lit(MERCHANT_AS_OF).cast("timestamp"))


def behaviour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.behaviour_profile(txns, F.lit(BEHAVIOUR_AS_OF).cast("timestamp"))


def network_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, outcomes = _read(spark, tables_dir, "card_transactions", "fraud_outcomes")
    return fr.network_features(txns, outcomes)


def feature_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Upsert each payment's amount, valid for an hour, into the feature table in
    ``folder``, and look up from there what was known of the card holder at each payment."""
    (txns,) = _read(spark, tables_dir, "card_transactions")
    table = FeatureTable(spark, folder or run_dir(spark, "feature_table"))
    table.upsert(fr.feature_writes(txns))
    return fr.feature_lookup(txns, table.read())


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    feats = fr.scoring_features(fr.history_features(txns))
    return feats.select("transaction_id", *fr.FEATURE_COLUMNS)


def velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.velocity_features(txns)


def entity_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.entity_profiles(txns)


def user_merchant_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.user_merchant_profiles(txns)


def related_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, the ten merchants whose customers overlap most with its own."""
    (txns,) = _read(spark, tables_dir, "card_transactions")
    found = mc.most_similar(txns, "merchant_id", "user_id", RELATED_MERCHANTS)
    return found.withColumnsRenamed(
        {"item_a": "merchant_id", "item_b": "related_merchant_id", "shared": "shared_customers"}
    )


def merchant_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each merchant who stayed away in the second half of the month, and who came new."""
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return mc.churn(txns, "merchant_id", "user_id", F.col(fr.TS) >= F.lit(CHURN_CUT).cast("timestamp"))


def layered_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.layered_decision(checkpointed(fr.unique_transactions(txns)))


def fraud_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.fraud_scenarios(checkpointed(fr.unique_transactions(txns)))


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    (txns,) = _read(spark, tables_dir, "card_transactions")
    return fr.fraud_rings(txns)


def similar_to_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, outcomes = _read(spark, tables_dir, "card_transactions", "fraud_outcomes")
    return fr.similar_to_fraud(txns, outcomes)


def label_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, outcomes = _read(spark, tables_dir, "card_transactions", "fraud_outcomes")
    known = outcomes.join(txns.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return fr.trusted_outcomes(known)


def rule_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the fraud rules against trusted labels, written as a report row."""
    txns, outcomes = _read(spark, tables_dir, "card_transactions", "fraud_outcomes")
    ruled = fr.fraud_rules(fr.history_features(txns)).select("transaction_id", "rule_flag")
    labels = fr.trusted_outcomes(outcomes).select("transaction_id", "label")
    joined = ruled.join(labels, "transaction_id")
    report = fr.confusion(F.col("rule_flag"), F.col("label"), joined)
    out = run_dir(spark, "rule_report")
    report.withColumns({"report_time": F.current_timestamp(), "model_type": F.lit("fraud_rules")}).write.mode(
        "append"
    ).parquet(out)
    return spark.read.parquet(out).drop("report_time", "model_type")


def scoring_model(spark: SparkSession, tables_dir: str) -> tuple[str, PipelineModel]:
    """The deployed logistic model over the six scoring features; fitted on labelled history the first time."""
    txns, outcomes = _read(spark, tables_dir, "card_transactions", "fraud_outcomes")

    def fit() -> PipelineModel:
        history = fr.scoring_features(fr.history_features(txns))
        labels = fr.trusted_outcomes(outcomes).select("transaction_id", "label")
        examples = history.join(labels, "transaction_id").select("label", *fr.FEATURE_COLUMNS)
        # Fitting goes over its examples many times.
        return ml.fit_logistic(checkpointed(examples), list(fr.FEATURE_COLUMNS))

    return en.kept_model(spark, "fraud_scoring", tables_dir, fit)


def score_stream(
    spark: SparkSession, payments: DataFrame, history: DataFrame, version: str, model: PipelineModel, out: str
) -> DataFrame:
    """Score a stream of card payments into the folder ``out``, and return all predictions there.

    Each micro-batch is joined to the 24 hours before it, from the table
    ``history``, of its own card holders and merchants. Rules and model score
    it, and the predictions are written twice, as JSON messages keyed by
    transaction id and as a table. A replayed batch replaces its own output,
    and a payment scored by an earlier batch is left out, so a job that
    starts again in the same folder goes on where the last one ended.
    """

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        dated = fr.unique_transactions(batch).withColumn("event_date", F.date_format(fr.TS, "yyyy-MM-dd"))
        fresh = unseen(spark, dated, f"{out}/predictions", batch_id, "transaction_id").drop("event_date").persist()
        span = fresh.agg(F.min(fr.TS).alias("lo"), F.max(fr.TS).alias("hi")).first()
        if span["lo"] is not None:
            before = F.col(fr.TS).between(F.lit(span["lo"]) - F.expr("INTERVAL 24 HOURS"), F.lit(span["hi"]))
            context = history.filter(before).join(fresh.select("transaction_id"), "transaction_id", "left_anti")
            for key in ("user_id", "merchant_id"):
                context = context.join(fresh.select(key, F.lit(True).alias(f"_{key}")).distinct(), key, "left")
            context = context.filter("_user_id OR _merchant_id").select(*fresh.columns, F.lit(False).alias("_fresh"))
            known = fr.history_features(context.unionByName(fresh.withColumn("_fresh", F.lit(True)))).filter("_fresh")
            _write_predictions(fr.scoring_features(fr.fraud_rules(known)), batch_id)
        fresh.unpersist()

    def _write_predictions(features: DataFrame, batch_id: int) -> None:
        scored = ml.positive_probability(model.transform(features.fillna(0.0, subset=list(fr.FEATURE_COLUMNS))))
        amount, day = F.col("amount").cast("double"), F.date_format(fr.TS, "yyyy-MM-dd")
        predictions = fr.apply_score(scored, F.col("_p")).withColumns({"amount": amount, "event_date": day})
        predictions = fr.enrich_predictions(predictions.select(*PREDICTION_FIELDS, "event_date"), version).persist()
        write_days(predictions, f"{out}/predictions", batch_id)
        messages = sinks.topic_records(predictions, "transaction_id", list(PREDICTION_FIELDS))
        messages.write.mode("overwrite").parquet(f"{out}/topic/batch_id={batch_id}")
        predictions.unpersist()

    run_available(payments.writeStream.foreachBatch(score_batch), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/predictions").select(*PREDICTION_FIELDS)


def fraud_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every card transaction as it streams in, with the deployed model."""
    (history,) = _read(spark, tables_dir, "card_transactions")
    version, model = scoring_model(spark, tables_dir)
    payments = stream_table(spark, tables_dir, "card_transactions", CARD_TRANSACTION_SCHEMA)
    return score_stream(spark, payments, history, version, model, run_dir(spark, "fraud_scoring"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw tables, for the test suite.

UNIQUE_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
labels AS (
  SELECT transaction_id,
    arg_max(is_fraud, (-(CASE outcome_source WHEN 'chargeback' THEN 1 WHEN 'user_confirmation' THEN 2
      WHEN 'case_investigation' THEN 3 ELSE 4 END), reported_at, outcome_id)) AS is_fraud,
    arg_max(outcome_source, (-(CASE outcome_source WHEN 'chargeback' THEN 1 WHEN 'user_confirmation' THEN 2
      WHEN 'case_investigation' THEN 3 ELSE 4 END), reported_at, outcome_id)) AS label_source,
    arg_max(reported_at, (-(CASE outcome_source WHEN 'chargeback' THEN 1 WHEN 'user_confirmation' THEN 2
      WHEN 'case_investigation' THEN 3 ELSE 4 END), reported_at, outcome_id)) AS reported_at,
    min(is_fraud::INT) <> max(is_fraud::INT) AS conflicting
  FROM fraud_outcomes
  WHERE is_fraud IS NOT NULL
    AND outcome_source IN ('chargeback', 'user_confirmation', 'case_investigation', 'pattern_analysis')
  GROUP BY transaction_id
)
"""

USER_STATS_SQL = UNIQUE_TRANSACTIONS_SQL + """
SELECT a.transaction_id, a.user_id, a.transaction_timestamp,
  count(*) AS tx_count_24h, sum(b.amount) AS total_amount_24h, avg(b.amount) AS avg_amount_24h,
  max(b.amount) AS max_amount_24h, min(b.amount) AS min_amount_24h
FROM t a JOIN t b ON a.user_id = b.user_id
  AND b.transaction_timestamp BETWEEN a.transaction_timestamp - INTERVAL 24 HOURS AND a.transaction_timestamp
GROUP BY ALL
"""

MERCHANT_STATS_SQL = UNIQUE_TRANSACTIONS_SQL + """
, w AS (
  SELECT merchant_id, count(*) AS n, avg(amount) AS a FROM t
  WHERE transaction_timestamp >= TIMESTAMP '2024-03-30 00:00:00' AND transaction_timestamp < TIMESTAMP '2024-03-31 00:00:00'
  GROUP BY 1
)
SELECT coalesce(m.merchant_id, w.merchant_id) AS merchant_id, m.merchant_id IS NOT NULL AS known,
  coalesce(w.n, 0)::DOUBLE AS merchant_transaction_count, coalesce(w.a, 0.0) AS merchant_avg_amount
FROM merchants m FULL OUTER JOIN w ON m.merchant_id = w.merchant_id
"""

BEHAVIOUR_PROFILE_SQL = UNIQUE_TRANSACTIONS_SQL + """
SELECT user_id, count(DISTINCT (hour(transaction_timestamp), dayofweek(transaction_timestamp))) AS unique_hours,
  count(DISTINCT coalesce(location, chr(0))) AS unique_locations,
  CASE WHEN count(DISTINCT coalesce(location, chr(0))) = 1 THEN 1.0 ELSE 0.5 END AS transaction_consistency,
  max(hour(transaction_timestamp))::INTEGER AS peak_transaction_hour
FROM t WHERE transaction_timestamp >= TIMESTAMP '2024-03-31 00:00:00' AND transaction_timestamp < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1
"""

NETWORK_FEATURES_SQL = UNIQUE_TRANSACTIONS_SQL + """
, b AS (SELECT t.*, coalesce(labels.is_fraud::INT, 0) AS fraud FROM t LEFT JOIN labels USING (transaction_id)),
pairs AS (SELECT DISTINCT user_id, merchant_id FROM b),
u AS (SELECT user_id, count(*) AS f FROM pairs GROUP BY 1),
m AS (SELECT merchant_id, count(*) AS s FROM pairs GROUP BY 1),
r AS (SELECT merchant_id, sum(fraud) / count(*) AS rate FROM b GROUP BY 1)
SELECT p.user_id, p.merchant_id, u.f AS user_merchant_frequency, m.s AS merchant_customer_base_size,
  r.rate AS merchant_fraud_rate, r.rate * u.f AS network_risk_score
FROM pairs p JOIN u USING (user_id) JOIN m USING (merchant_id) JOIN r USING (merchant_id)
"""

RELATED_MERCHANTS_SQL = """
WITH v AS (SELECT DISTINCT merchant_id, user_id FROM card_transactions),
n AS (SELECT merchant_id, count(*) AS size FROM v GROUP BY 1),
p AS (SELECT a.merchant_id, b.merchant_id AS related_merchant_id, count(*) AS shared_customers
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.merchant_id <> b.merchant_id GROUP BY ALL)
SELECT p.*, shared_customers / (a.size + b.size - shared_customers) AS similarity,
  row_number() OVER (PARTITION BY p.merchant_id ORDER BY shared_customers / (a.size + b.size - shared_customers) DESC, related_merchant_id) AS rank
FROM p JOIN n a ON a.merchant_id = p.merchant_id JOIN n b ON b.merchant_id = related_merchant_id QUALIFY rank <= 10
"""

MERCHANT_CHURN_SQL = """
WITH v AS (SELECT merchant_id, user_id, bool_or(transaction_timestamp < TIMESTAMP '2024-03-16') AS before,
  bool_or(transaction_timestamp >= TIMESTAMP '2024-03-16') AS after FROM card_transactions GROUP BY ALL)
SELECT merchant_id, count(*) FILTER (before) AS earlier_customers, count(*) FILTER (before AND after) AS returning_customers,
  count(*) FILTER (NOT before) AS new_customers,
  1 - count(*) FILTER (before AND after) / nullif(count(*) FILTER (before), 0) AS churn_rate
FROM v GROUP BY 1
"""

TRANSACTION_FEATURES_SQL = UNIQUE_TRANSACTIONS_SQL + """
, uh AS (
  SELECT a.transaction_id, count(b.transaction_id) AS n, avg(b.amount) AS mean
  FROM t a LEFT JOIN t b ON a.user_id = b.user_id
    AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 24 HOURS AND b.transaction_timestamp < a.transaction_timestamp
  GROUP BY 1
), mh AS (
  SELECT a.transaction_id, count(b.transaction_id) AS n, avg(b.amount) AS mean
  FROM t a LEFT JOIN t b ON a.merchant_id = b.merchant_id
    AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 24 HOURS AND b.transaction_timestamp < a.transaction_timestamp
  GROUP BY 1
)
SELECT t.transaction_id, t.amount AS transaction_amount,
  CASE WHEN uh.n = 0 OR mh.n = 0 THEN 0 ELSE uh.n END::DOUBLE AS user_transaction_count,
  CASE WHEN uh.n = 0 OR mh.n = 0 THEN 0 ELSE coalesce(mh.mean, 0) END::DOUBLE AS merchant_avg_amount,
  CASE WHEN uh.n = 0 OR mh.n = 0 OR uh.mean IS NULL OR uh.mean = 0 THEN 0 ELSE t.amount / uh.mean END AS amount_vs_user_avg,
  CASE WHEN uh.n = 0 OR mh.n = 0 THEN 0 ELSE uh.n / 24.0 END AS transaction_velocity,
  CASE WHEN uh.n = 0 OR mh.n = 0 THEN 12 ELSE hour(t.transaction_timestamp) END::DOUBLE AS time_of_day
FROM t JOIN uh USING (transaction_id) JOIN mh USING (transaction_id)
"""

VELOCITY_FEATURES_SQL = UNIQUE_TRANSACTIONS_SQL + """
SELECT a.transaction_id,
  count(*) FILTER (WHERE b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 1 HOUR) AS count_1h,
  count(*) AS count_24h, count(DISTINCT b.merchant_id) AS merchants_24h, sum(b.amount) AS amount_24h,
  count(DISTINCT b.location) AS locations_24h
FROM t a JOIN t b ON a.user_id = b.user_id
  AND b.transaction_timestamp BETWEEN a.transaction_timestamp - INTERVAL 24 HOURS AND a.transaction_timestamp
GROUP BY 1
"""

ENTITY_PROFILES_SQL = UNIQUE_TRANSACTIONS_SQL + """
, loc AS (SELECT user_id, location, count(*) AS c FROM t WHERE location IS NOT NULL GROUP BY ALL),
hr AS (SELECT user_id, hour(transaction_timestamp) AS h, count(*) AS c FROM t GROUP BY ALL)
SELECT user_id, count(*) AS tx_count, avg(amount) AS amount_mean, quantile_cont(amount, 0.5) AS amount_median,
  stddev_pop(amount) AS amount_std, quantile_cont(amount, 0.95) AS amount_p95,
  (SELECT location FROM loc WHERE loc.user_id = t.user_id ORDER BY c DESC, location LIMIT 1) AS main_location,
  (SELECT h FROM hr WHERE hr.user_id = t.user_id ORDER BY c DESC, h LIMIT 1)::INTEGER AS busiest_hour,
  avg(CASE WHEN dayofweek(transaction_timestamp) IN (0, 6) THEN 1.0 ELSE 0.0 END) AS weekend_share,
  avg(CASE WHEN merchant_category IN ('casino', 'gambling', 'adult_content') THEN 1.0 ELSE 0.0 END) AS high_risk_share,
  count(DISTINCT merchant_id) AS merchants
FROM t GROUP BY user_id
"""

USER_MERCHANT_PROFILES_SQL = """
SELECT user_id, merchant_id, count(*) AS transaction_count,
  min(transaction_timestamp)::DATE AS first_transaction_date, avg(amount::DOUBLE) AS avg_amount
FROM (SELECT DISTINCT ON (transaction_id) * FROM card_transactions)
GROUP BY user_id, merchant_id
"""

LABEL_FEEDBACK_SQL = UNIQUE_TRANSACTIONS_SQL + """
SELECT transaction_id, is_fraud::INTEGER AS label, label_source, reported_at, conflicting
FROM labels WHERE transaction_id IN (SELECT transaction_id FROM card_transactions)
"""

LAYERED_DECISION_SQL = UNIQUE_TRANSACTIONS_SQL + """
, s AS (
  SELECT a.transaction_id, sum(b.amount) AS spend FROM t a JOIN t b ON a.user_id = b.user_id
    AND b.transaction_timestamp BETWEEN a.transaction_timestamp - INTERVAL 24 HOURS AND a.transaction_timestamp
  GROUP BY 1
), o AS (
  SELECT transaction_id, merchant_category,
    lag(merchant_category) OVER (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id) AS prev_cat,
    row_number() OVER (PARTITION BY user_id, merchant_id ORDER BY transaction_timestamp, transaction_id) = 1 AS new_merchant,
    hour(transaction_timestamp) NOT BETWEEN 9 AND 17 AS off_peak
  FROM t
), f AS (
  SELECT o.transaction_id, coalesce(s.spend > 10000, false) AS over_10k,
    coalesce(o.merchant_category <> o.prev_cat, false) AS category_change, off_peak, new_merchant
  FROM o JOIN s USING (transaction_id)
)
SELECT *, (over_10k::INT + category_change::INT + off_peak::INT + new_merchant::INT)::INTEGER AS signals,
  CASE WHEN over_10k AND (category_change OR new_merchant) THEN 'decline'
       WHEN over_10k::INT + category_change::INT + off_peak::INT + new_merchant::INT >= 2 THEN 'review'
       ELSE 'approve' END AS decision
FROM f
"""

FRAUD_SCENARIOS_SQL = UNIQUE_TRANSACTIONS_SQL + """
, v AS (SELECT * FROM t WHERE amount IS NOT NULL),
p AS (
  SELECT *, lag(transaction_timestamp) OVER w AS pts, lag(device_type) OVER w AS pdev, lag(location) OVER w AS ploc
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY transaction_timestamp, transaction_id)
), ato AS (
  SELECT transaction_id, user_id, 'account_takeover' AS scenario FROM p
  WHERE amount > 500 AND pts IS NOT NULL AND device_type IS DISTINCT FROM pdev AND location IS DISTINCT FROM ploc
    AND transaction_timestamp - pts <= INTERVAL 1 HOUR
), ct AS (
  SELECT a.transaction_id, a.user_id, 'card_testing' AS scenario FROM v a JOIN v b ON a.user_id = b.user_id
    AND b.transaction_timestamp BETWEEN a.transaction_timestamp - INTERVAL 1 HOUR AND a.transaction_timestamp
    AND (b.transaction_timestamp, b.transaction_id) <= (a.transaction_timestamp, a.transaction_id)
    AND b.amount > 0 AND b.amount < 5
  WHERE a.amount > 500 GROUP BY 1, 2 HAVING count(*) >= 3
), sp AS (
  SELECT a.transaction_id, a.user_id, 'split_payment' AS scenario FROM v a JOIN v b
    ON a.user_id = b.user_id AND a.merchant_id = b.merchant_id
    AND b.transaction_timestamp BETWEEN a.transaction_timestamp - INTERVAL 10 MINUTES AND a.transaction_timestamp
    AND (b.transaction_timestamp, b.transaction_id) <= (a.transaction_timestamp, a.transaction_id)
  GROUP BY 1, 2 HAVING count(*) >= 3 AND sum(b.amount) > 1000
)
SELECT * FROM ato UNION ALL SELECT * FROM ct UNION ALL SELECT * FROM sp
"""

ROC_AUC_SQL = UNIQUE_TRANSACTIONS_SQL + """
, e AS (SELECT t.amount AS score, labels.is_fraud::INT AS y FROM t JOIN labels USING (transaction_id) WHERE t.amount IS NOT NULL),
r AS (SELECT y, avg_rank FROM (SELECT y, avg(rk) OVER (PARTITION BY score) AS avg_rank
        FROM (SELECT score, y, row_number() OVER (ORDER BY score) AS rk FROM e)))
SELECT CASE WHEN sum(y) = 0 OR sum(1 - y) = 0 THEN NULL
  ELSE (sum(avg_rank) FILTER (WHERE y = 1) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc,
  sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives
FROM r
"""

STRATIFIED_SPLIT_SQL = UNIQUE_TRANSACTIONS_SQL + """
, e AS (SELECT DISTINCT transaction_id, is_fraud::INT AS label FROM labels WHERE transaction_id IN (SELECT transaction_id FROM t))
SELECT transaction_id, label,
  CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5(transaction_id), transaction_id)
            <= ceil(0.2 * count(*) OVER (PARTITION BY label)) THEN 'test' ELSE 'train' END AS split
FROM e
"""

RULE_FLAGS_SQL = UNIQUE_TRANSACTIONS_SQL + """
, h AS (
  SELECT a.transaction_id, a.amount, a.merchant_category, a.location, a.transaction_timestamp,
    count(b.transaction_id) AS n, avg(b.amount) AS mean,
    arg_max(b.transaction_timestamp, (b.transaction_timestamp, b.transaction_id)) AS prev_ts,
    arg_max(b.location, (b.transaction_timestamp, b.transaction_id)) AS prev_loc
  FROM t a LEFT JOIN t b ON a.user_id = b.user_id
    AND b.transaction_timestamp >= a.transaction_timestamp - INTERVAL 24 HOURS AND b.transaction_timestamp < a.transaction_timestamp
  GROUP BY 1, 2, 3, 4, 5
), f AS (
  SELECT transaction_id,
    CASE WHEN n = 0 THEN 0
         WHEN amount IS NULL AND mean > 0 THEN 1
         WHEN coalesce(mean > 0 AND amount / mean > 10, false) OR n > 20
           OR merchant_category IN ('casino', 'gambling', 'adult_content')
           OR coalesce(transaction_timestamp - prev_ts < INTERVAL 30 MINUTES AND location IS DISTINCT FROM prev_loc, false)
         THEN 1 ELSE 0 END AS rule_flag
  FROM h
)
"""

RULE_PERFORMANCE_SQL = RULE_FLAGS_SQL + """
, j AS (SELECT f.rule_flag AS p, labels.is_fraud::INT AS y FROM f JOIN labels USING (transaction_id)),
c AS (
  SELECT count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
    count(*) FILTER (WHERE p = 0 AND y = 0) AS tn, count(*) FILTER (WHERE p = 0 AND y = 1) AS fn FROM j
), m AS (
  SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0)::DOUBLE, 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall
  FROM c
)
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m
"""

FEATURE_TABLE_SQL = UNIQUE_TRANSACTIONS_SQL + """
, w AS (
  SELECT a.transaction_id, a.user_id,
    arg_max(b.transaction_id, (b.received_at, b.transaction_id)) AS source_transaction_id
  FROM t a LEFT JOIN t b ON a.user_id = b.user_id AND b.transaction_id <> a.transaction_id
    AND b.received_at <= a.transaction_timestamp AND b.received_at + INTERVAL 3600 SECONDS > a.transaction_timestamp
  GROUP BY 1, 2
)
SELECT w.transaction_id, w.user_id, s.amount AS last_amount, w.source_transaction_id
FROM w LEFT JOIN t s ON s.transaction_id = w.source_transaction_id
"""
