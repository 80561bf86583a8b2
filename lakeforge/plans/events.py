"""Event jobs over the broker records table ``event_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import events as ev
from lakeforge.session import checkpointed, configure, run_dir
from lakeforge.sources.event_messages import ARRIVAL_ORDER, first_arrivals, parse_events, silver_events
from lakeforge.sources.tables import read_table

BASELINE_END = "2024-03-08 00:00:00"


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return parse_events(read_table(spark, tables_dir, "event_messages"))


def unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_arrivals(parsed_messages(spark, tables_dir))


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_events(unique_events(spark, tables_dir))


def dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine unparseable records, records without an event id and
    records with an unreadable time; the good records flow on unchanged."""
    good, bad = ev.split_dead_letters(parsed_messages(spark, tables_dir))
    out = run_dir(spark, "dead_letter")
    bad.write.mode("overwrite").parquet(f"{out}/dead_letter")
    return spark.read.parquet(f"{out}/dead_letter")


def events_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of the unique events, written partitioned by event_date."""
    bronze = ev.bronze_projection(unique_events(spark, tables_dir))
    out = f"{run_dir(spark, 'events_bronze')}/bronze"
    bronze.write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(*bronze.columns)


def trace_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    traced = ev.add_trace_columns(unique_events(spark, tables_dir))
    return traced.select("event_id", "trace_id", "trace_path", "trace_timestamp")


def row_quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_messages(spark, tables_dir).filter(F.col("is_object"))
    flagged = ev.add_quality_flags(parsed)
    return flagged.select("msg_partition", "msg_offset", "event_id", "has_null_values", "record_hash")


def circuit_breaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = ev.circuit_breaker(checkpointed(unique_events(spark, tables_dir).select("event_id", "event_type", "user_id", "ts")), threshold=0.05)
    return kept.select("event_id", "event_type", "error_rate", "circuit_status")


def dedup_latest_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = ev.latest_event_per_user(unique_events(spark, tables_dir))
    return latest.select("user_id", "event_id", "event_type", "ts", "source", "value", "dedup_timestamp")


def tumbling_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.tumbling_counts(silver(spark, tables_dir))


def sliding_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.sliding_counts(silver(spark, tables_dir))


def hourly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.hourly_percentiles(silver(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = ev.sessionize(checkpointed(silver(spark, tables_dir).select("event_id", "user_id", "ts")))
    return sessions.select(
        "event_id", "user_id", "ts", "time_since_last_event", "is_new_session", "session_number", "session_id"
    )


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    act = ev.user_activity(checkpointed(silver(spark, tables_dir).select("event_id", "user_id", "ts", "event_type")))
    return act.select(
        "event_id", "user_id", "ts", "user_event_velocity", "user_event_diversity", "user_session_continuity"
    )


def events_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute gold metrics computed in batch from silver."""
    return ev.gold_windows(ev.user_activity(checkpointed(silver(spark, tables_dir).select(*ev.ACTIVITY_COLUMNS))))


def multi_grain_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.multi_grain_metrics(silver(spark, tables_dir))


def stream_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.stream_health(parsed_messages(spark, tables_dir))


def event_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish clean events as JSON keyed by user to a topic-shaped file sink
    and report the number of messages sent.

    The count is taken from the committed sink files, so it reports what was
    actually delivered, and is appended to the sink's delivery report.
    """
    events = unique_events(spark, tables_dir).filter(F.col("user_id").isNotNull())
    messages = ev.topic_messages(events)
    out = run_dir(spark, "event_topic_sink")
    messages.write.mode("overwrite").parquet(f"{out}/topic")
    sent = spark.read.parquet(f"{out}/topic")
    sent.agg(F.count("*").alias("messages_sent")).withColumn("reported_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{out}/report")
    return sent


def stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = checkpointed(silver(spark, tables_dir).select("event_id", "event_type", "ts", "value"))
    cut = F.lit(BASELINE_END).cast("timestamp")
    limits = ev.sigma_limits(events.filter(F.col("ts") < cut))
    checked = ev.validate_against_limits(events.filter(F.col("ts") >= cut), limits)
    return checked.select("event_id", "event_type", "value", "lower", "upper", "out_of_range")


def late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark events that fall behind a ten-minute watermark in arrival order
    and report how many of them a watermarked stream would drop."""
    events = checkpointed(unique_events(spark, tables_dir).filter(F.col("ts").isNotNull()).select("event_id", "ts", *ARRIVAL_ORDER))
    marked = ev.mark_late(events).select("event_id", "ts", "broker_time", "delay_seconds", "is_late")
    out = run_dir(spark, "late_data")
    marked.write.mode("overwrite").parquet(f"{out}/events")
    result = spark.read.parquet(f"{out}/events")
    result.agg(F.count_if("is_late").alias("dropped_late_rows")).withColumn(
        "reported_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{out}/report")
    return result


# ---------------------------------------------------------------------------
# The same results written as plain SQL (DuckDB dialect) over the raw tables,
# used by the test suite as independent checks of the jobs above.

PARSED_EVENTS_SQL = r"""
WITH raw AS (
  SELECT topic, msg_partition, msg_offset, msg_key, payload, broker_time,
         coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS is_object
  FROM event_messages
), fields AS (
  SELECT *, CASE WHEN is_object THEN payload END AS j FROM raw
), parsed AS (
  SELECT topic, msg_partition, msg_offset, msg_key, payload, broker_time, is_object,
    json_extract_string(j, '$.event_id') AS event_id,
    json_extract_string(j, '$.event_type') AS event_type,
    json_extract_string(j, '$.user_id') AS user_id,
    json_extract_string(j, '$.timestamp') AS timestamp_text,
    json_extract_string(j, '$.source') AS source,
    json_extract_string(j, '$.properties.source') AS prop_source,
    json_extract_string(j, '$.properties.session_id') AS session_id,
    json_extract_string(j, '$.properties.user_agent') AS user_agent,
    json_extract_string(j, '$.properties.ip_address') AS ip_address,
    json_extract_string(j, '$.trace_id') AS payload_trace_id,
    try_cast(json_extract_string(j, '$.value') AS DOUBLE) AS value
  FROM fields
), parsed_ts AS (
  SELECT *, CASE WHEN regexp_matches(timestamp_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$')
                 THEN try_cast(replace(replace(timestamp_text, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts
  FROM parsed
), events AS (
  SELECT * FROM parsed_ts WHERE is_object AND event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, msg_partition, msg_offset, topic) = 1
), silver AS (
  SELECT * FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL
    AND event_type IN ('page_view', 'click', 'purchase', 'login', 'logout', 'search')
)
"""

DEAD_LETTER_SQL = PARSED_EVENTS_SQL + """
SELECT msg_partition, msg_offset, broker_time, payload,
  CASE WHEN NOT is_object THEN 'unparseable'
       WHEN event_id IS NULL THEN 'missing_event_id'
       ELSE 'bad_timestamp' END AS reason
FROM parsed_ts
WHERE NOT is_object OR event_id IS NULL OR ts IS NULL
"""

EVENTS_BRONZE_SQL = PARSED_EVENTS_SQL + """
SELECT event_id, event_type, user_id, ts, prop_source AS source, session_id, ip_address,
  strftime(ts, '%Y-%m-%d') AS event_date, strftime(ts, '%H') AS event_hour
FROM events
"""

TRACE_COLUMNS_SQL = PARSED_EVENTS_SQL + """
SELECT event_id,
  coalesce(payload_trace_id, md5(event_id || '_' || coalesce(timestamp_text, ''))) AS trace_id,
  'ingestion→processing→storage' AS trace_path, now() AS trace_timestamp
FROM events
"""

ROW_QUALITY_FLAGS_SQL = PARSED_EVENTS_SQL + """
SELECT msg_partition, msg_offset, event_id,
  (event_id IS NULL OR event_type IS NULL OR user_id IS NULL OR timestamp_text IS NULL OR source IS NULL
   OR prop_source IS NULL OR session_id IS NULL OR user_agent IS NULL OR ip_address IS NULL
   OR value IS NULL) AS has_null_values
FROM parsed_ts WHERE is_object
"""

CIRCUIT_BREAKER_SQL = PARSED_EVENTS_SQL + """
, rates AS (
  SELECT event_type, avg(CASE WHEN user_id IS NULL OR ts IS NULL THEN 1.0 ELSE 0.0 END) AS error_rate
  FROM events GROUP BY event_type
)
SELECT e.event_id, e.event_type, r.error_rate, 'closed' AS circuit_status
FROM events e JOIN rates r ON e.event_type = r.event_type
WHERE r.error_rate <= 0.05
"""

DEDUP_LATEST_EVENT_SQL = PARSED_EVENTS_SQL + """
SELECT user_id, event_id, event_type, ts, source, value, now() AS dedup_timestamp FROM events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1
"""

TUMBLING_1M_SQL = PARSED_EVENTS_SQL + """
SELECT time_bucket(INTERVAL 1 minute, ts) AS window_start,
  time_bucket(INTERVAL 1 minute, ts) + INTERVAL 1 minute AS window_end, event_type,
  count(*) AS count_1m, count(DISTINCT user_id) AS unique_users_1m, stddev_pop(value) AS volatility_1m
FROM silver GROUP BY ALL
"""

SLIDING_5M_SQL = PARSED_EVENTS_SQL + """
, spread AS (
  SELECT s.*, time_bucket(INTERVAL 1 minute, ts) - k * INTERVAL 1 minute AS window_start
  FROM silver s, range(0, 5) t(k)
)
SELECT window_start, window_start + INTERVAL 5 minute AS window_end, event_type,
  count(*) AS count_5m, min(ts) AS earliest_event, max(ts) AS latest_event
FROM spread GROUP BY ALL
"""

HOURLY_COUNTS_SQL = PARSED_EVENTS_SQL + """
SELECT time_bucket(INTERVAL 1 hour, ts) AS window_start, event_type, prop_source AS source,
  count(*) AS count_1h
FROM silver GROUP BY ALL
"""

SESSION_STEPS_SQL = PARSED_EVENTS_SQL + """
, gaps AS (
  SELECT event_id, user_id, ts,
    (epoch(date_trunc('second', ts)) - epoch(date_trunc('second',
       lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id)))) / 60.0 AS time_since_last_event
  FROM silver
), flags AS (
  SELECT *, CASE WHEN time_since_last_event IS NULL OR time_since_last_event > 30 THEN 1 ELSE 0 END AS is_new_session
  FROM gaps
), numbered AS (
  SELECT *, sum(is_new_session) OVER (PARTITION BY user_id ORDER BY ts, event_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
  FROM flags
)
"""

SESSIONIZE_SQL = SESSION_STEPS_SQL + """
SELECT event_id, user_id, ts, time_since_last_event, is_new_session, session_number,
  user_id || '_' || CAST(session_number AS VARCHAR) AS session_id
FROM numbered
"""

USER_ACTIVITY_SQL = PARSED_EVENTS_SQL + """
SELECT a.event_id, a.user_id, a.ts,
  count(*) AS user_event_velocity,
  count(DISTINCT b.event_type) / count(*) AS user_event_diversity,
  any_value(g.gap) AS user_session_continuity
FROM silver a
JOIN silver b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - INTERVAL 1 hour AND a.ts
JOIN (SELECT event_id, (epoch(date_trunc('second', ts)) - epoch(date_trunc('second',
        lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id)))) / 60.0 AS gap FROM silver) g
  ON g.event_id = a.event_id
GROUP BY a.event_id, a.user_id, a.ts
"""

MULTI_GRAIN_METRICS_SQL = PARSED_EVENTS_SQL + """
SELECT '5m' AS grain, time_bucket(INTERVAL 5 minute, ts) AS bucket_start, event_type, prop_source AS source,
  count(*) AS event_count, count(DISTINCT user_id) AS unique_users, sum(value) AS total_value
FROM silver GROUP BY ALL
UNION ALL
SELECT '1h', date_trunc('hour', ts), event_type, prop_source, count(*), count(DISTINCT user_id), sum(value)
FROM silver GROUP BY ALL
UNION ALL
SELECT '1d', date_trunc('day', ts), event_type, prop_source, count(*), count(DISTINCT user_id), sum(value)
FROM silver GROUP BY ALL
"""

STREAM_HEALTH_SQL = PARSED_EVENTS_SQL + """
, flagged AS (
  SELECT *,
    event_id IS NOT NULL AND row_number() OVER (PARTITION BY event_id
        ORDER BY broker_time, msg_partition, msg_offset, topic) > 1 AS is_repeat
  FROM parsed_ts
), hourly AS (
  SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS records,
    avg(CASE WHEN NOT is_object OR event_id IS NULL OR event_type IS NULL OR user_id IS NULL
             OR timestamp_text IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate,
    avg(CASE WHEN is_repeat THEN 1.0 ELSE 0.0 END) AS duplicate_rate,
    quantile_cont(epoch(broker_time) - epoch(ts), 0.99) AS p99_lag_seconds,
    max(ts) AS latest
  FROM flagged GROUP BY 1
)
SELECT hour_start, records, null_rate, duplicate_rate, p99_lag_seconds,
  epoch(hour_start + INTERVAL 1 hour) - epoch(latest) AS freshness_seconds,
  null_rate < 0.001 AND duplicate_rate < 0.0001
    AND epoch(hour_start + INTERVAL 1 hour) - epoch(latest) < 300 AS healthy
FROM hourly
"""

STREAM_VALIDATION_SQL = PARSED_EVENTS_SQL + """
, limits AS (
  SELECT event_type, avg(value) - 3 * stddev_pop(value) AS lower, avg(value) + 3 * stddev_pop(value) AS upper
  FROM silver WHERE ts < TIMESTAMP '2024-03-08 00:00:00' GROUP BY 1 HAVING count(value) > 0
)
SELECT s.event_id, s.event_type, s.value, l.lower, l.upper, s.value < l.lower OR s.value > l.upper AS out_of_range
FROM silver s JOIN limits l ON s.event_type = l.event_type
WHERE s.ts >= TIMESTAMP '2024-03-08 00:00:00' AND s.value IS NOT NULL
"""

LATE_DATA_SQL = PARSED_EVENTS_SQL + """
, seen AS (
  SELECT event_id, ts, broker_time,
    max(ts) OVER (ORDER BY broker_time, msg_partition, msg_offset, topic
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM events WHERE ts IS NOT NULL
)
SELECT event_id, ts, broker_time, epoch(broker_time) - epoch(ts) AS delay_seconds,
  coalesce(ts < max_before - INTERVAL 10 minute, false) AS is_late
FROM seen
"""

EVENT_TOPIC_SINK_SQL = PARSED_EVENTS_SQL + """
SELECT user_id AS key, event_id FROM events WHERE user_id IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Streaming jobs over the topic


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppress re-delivered events on the live stream, keeping first arrivals
    and holding 24 hours of event time as state."""
    configure(spark)
    from lakeforge.streaming import events as live

    return live.deduplicate_stream(spark, live.message_stream(spark, tables_dir), run_dir(spark, "stream_dedup"))


def stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user gap sessions on the live stream, one row per session."""
    configure(spark)
    from lakeforge.streaming import events as live

    return live.sessions_job(spark, live.message_stream(spark, tables_dir), run_dir(spark, "stream_sessions"))


def event_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous event job; returns the five-minute gold table."""
    configure(spark)
    from lakeforge.streaming import events as live

    return live.event_job(spark, live.message_stream(spark, tables_dir), run_dir(spark, "event_stream"))


EVENTS_GOLD_SQL = PARSED_EVENTS_SQL + """
, act AS (
  SELECT a.event_id, a.user_id, a.ts, a.event_type, a.prop_source AS source, count(*) AS velocity, count(DISTINCT b.event_type) / count(*) AS diversity
  FROM silver a JOIN silver b ON a.user_id = b.user_id AND b.ts BETWEEN a.ts - INTERVAL 1 hour AND a.ts
  GROUP BY ALL
), gaps AS (
  SELECT event_id, (epoch(date_trunc('second', ts)) - epoch(date_trunc('second',
    lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id)))) / 60.0 AS gap FROM silver
)
SELECT time_bucket(INTERVAL 5 minute, ts) AS window_start, time_bucket(INTERVAL 5 minute, ts) + INTERVAL 5 minute AS window_end,
  event_type, source, CASE WHEN hour(ts) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_peak_hour,
  count(*) AS event_count, count(DISTINCT user_id) AS unique_users, sum(velocity) AS total_velocity, avg(diversity) AS avg_diversity,
  quantile_cont(gap, 0.95) AS p95_session_gap
FROM act JOIN gaps USING (event_id) GROUP BY ALL
"""

STREAM_DEDUP_SQL = PARSED_EVENTS_SQL + """
SELECT event_id, user_id, event_type, ts, msg_partition, msg_offset FROM events WHERE ts IS NOT NULL
"""

STREAM_SESSIONS_SQL = SESSION_STEPS_SQL + """
SELECT user_id, min(date_trunc('second', ts)) AS session_start,
  max(date_trunc('second', ts)) + INTERVAL 30 MINUTE AS session_end, count(*) AS event_count
FROM numbered GROUP BY user_id, session_number
"""
