"""Event-stream operators: quarantine, tracing, quality flags, circuit
breaking, deduplication, windows, sessions and per-user activity.

Stateless operators work on batch and streaming DataFrames alike; those that
need an order per user use the bucketed helpers of
:mod:`lakeforge.operators.sequence` so a hot user never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions import row_hash, whole_seconds
from lakeforge.operators.keys import join_lookup
from lakeforge.operators.stats import exact_quantiles
from lakeforge.session import checkpointed
from lakeforge.operators.sequence import (
    HOUR_US,
    time_bucket,
    top_per_key,
    with_previous,
    with_running_sum,
    with_trailing_frame,
)
from lakeforge.sources.event_messages import ARRIVAL_ORDER

TRACE_PATH = "ingestion→processing→storage"

# The ten payload fields a complete event carries.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "user_id",
    "timestamp_text",
    "source",
    "prop_source",
    "session_id",
    "user_agent",
    "ip_address",
    "value_text",
)


# What a user's activity and the gold metrics are computed from.
ACTIVITY_COLUMNS = ("event_id", "user_id", "ts", "event_type", "prop_source")


def dead_letter_reason(parsed: DataFrame) -> Column:
    """Why a parsed record cannot be processed, or NULL when it can."""
    return (
        F.when(~F.col("is_object"), F.lit("unparseable"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
    )


def split_dead_letters(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records unchanged, bad records with their ``reason``)."""
    tagged = parsed.withColumn("reason", dead_letter_reason(parsed))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "broker_time", "payload", "reason"
    )
    return good, bad


def bronze_projection(events: DataFrame) -> DataFrame:
    """The bronze event row: id, type, user and time, the source, session and
    address lifted out of the properties, and text partition keys
    event_date (yyyy-MM-dd) and event_hour (HH)."""
    return events.select(
        "event_id",
        "event_type",
        "user_id",
        "ts",
        F.col("prop_source").alias("source"),
        "session_id",
        "ip_address",
        F.date_format("ts", "yyyy-MM-dd").alias("event_date"),
        F.date_format("ts", "HH").alias("event_hour"),
    )


def add_trace_columns(events: DataFrame, trace_col: str = "trace_id") -> DataFrame:
    """A replay-stable trace id: the payload's own if present, else
    md5(event_id || '_' || timestamp text), plus the processing path and time."""
    derived = F.md5(
        F.concat(F.col("event_id"), F.lit("_"), F.coalesce(F.col("timestamp_text"), F.lit("")))
    )
    existing = F.col("payload_trace_id") if "payload_trace_id" in events.columns else F.lit(None)
    return events.withColumns(
        {
            trace_col: F.coalesce(existing, derived),
            "trace_path": F.lit(TRACE_PATH),
            "trace_timestamp": F.current_timestamp(),
        }
    )


def add_quality_flags(events: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """``has_null_values`` (any field missing) and a NULL-safe ``record_hash``."""
    any_null = F.lit(False)
    for c in fields:
        any_null = any_null | F.col(c).isNull()
    return events.withColumns(
        {
            "has_null_values": any_null,
            "record_hash": row_hash(list(fields)),
            "quality_check_timestamp": F.current_timestamp(),
        }
    )


def default_error(events: DataFrame) -> Column:
    """An event is in error without a user or a readable time."""
    return F.col("user_id").isNull() | F.col("ts").isNull()


def circuit_breaker(
    events: DataFrame,
    threshold: float = 0.05,
    is_error: Column | None = None,
    type_col: str = "event_type",
) -> DataFrame:
    """Drop every event of a type whose error rate is above ``threshold``.

    The per-type rates come from a partial aggregate (one row per type),
    broadcast after a size check so the few types never skew a shuffle.
    Events with a NULL type are dropped.
    """
    err = default_error(events) if is_error is None else is_error
    flagged = events.withColumn("_err", err.cast("int"))
    rates = flagged.groupBy(type_col).agg(F.avg("_err").alias("error_rate"))
    kept = rates.filter(F.col(type_col).isNotNull() & (F.col("error_rate") <= threshold))
    return (
        join_lookup(flagged, kept, type_col, "inner")
        .drop("_err")
        .withColumn("circuit_status", F.lit("closed"))
    )


def latest_event_per_user(events: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Each user's newest event (NULL time ranks lowest; ties to the larger id)."""
    latest = top_per_key(
        events, [user_col], [F.col("ts").desc_nulls_last(), F.col("event_id").desc()]
    )
    return latest.withColumn("dedup_timestamp", F.current_timestamp())


def tumbling_counts(silver: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Per window and type: events, distinct users and population deviation of value."""
    return (
        silver.groupBy(F.window("ts", duration).alias("w"), "event_type")
        .agg(
            F.count("*").alias("count_1m"),
            F.countDistinct("user_id").alias("unique_users_1m"),
            F.stddev_pop("value").alias("volatility_1m"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "count_1m",
            "unique_users_1m",
            "volatility_1m",
        )
    )


def sliding_counts(silver: DataFrame, duration: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Sliding windows per type: events and the earliest and latest event time."""
    return (
        silver.groupBy(F.window("ts", duration, slide).alias("w"), "event_type")
        .agg(
            F.count("*").alias("count_5m"),
            F.min("ts").alias("earliest_event"),
            F.max("ts").alias("latest_event"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "event_type",
            "count_5m",
            "earliest_event",
            "latest_event",
        )
    )


def hourly_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour, type and source: exact count and sketch-based percentiles of value.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    partial sketches across tasks; its rank error is at most n / accuracy.
    """
    pct = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        silver.groupBy(F.window("ts", "1 hour").alias("w"), "event_type", F.col("prop_source").alias("source"))
        .agg(F.count("*").alias("count_1h"), pct.alias("_p"))
        .select(
            F.col("w.start").alias("window_start"),
            "event_type",
            "source",
            "count_1h",
            F.col("_p")[0].alias("p50_1h"),
            F.col("_p")[1].alias("p95_1h"),
            F.col("_p")[2].alias("p99_1h"),
        )
    )


def gap_minutes(ts: str, prev_ts: str) -> Column:
    """Minutes between two times, counted in whole seconds."""
    return (whole_seconds(ts) - whole_seconds(prev_ts)) / F.lit(60.0)


def sessionize(silver: DataFrame, timeout_minutes: int = 30, bucket_us: int = HOUR_US) -> DataFrame:
    """Gap-based sessions per user.

    A session starts at a user's first event or after a gap of more than
    ``timeout_minutes``; sessions are numbered from 1 and ``session_id`` is
    ``<user>_<number>``.
    """
    order = ["ts", "event_id"]
    bucket = time_bucket("ts", bucket_us)
    with_prev = with_previous(silver, ["user_id"], order, ["ts"], bucket)
    gap = gap_minutes("ts", "prev_ts")
    flagged = with_prev.withColumns(
        {
            "time_since_last_event": gap,
            "is_new_session": F.when(
                F.col("prev_ts").isNull() | (gap > F.lit(float(timeout_minutes))), 1
            ).otherwise(0),
        }
    )
    numbered = with_running_sum(
        flagged, ["user_id"], order, "is_new_session", "session_number", bucket
    )
    return numbered.withColumn(
        "session_id", F.concat(F.col("user_id"), F.lit("_"), F.col("session_number").cast("string"))
    ).drop("prev_ts")


def user_activity(silver: DataFrame, frame_us: int = HOUR_US) -> DataFrame:
    """Per event over the user's trailing hour: count, type diversity and the
    minutes since the user's previous event."""
    with_prev = with_previous(silver, ["user_id"], ["ts", "event_id"], ["ts"], time_bucket("ts"))
    framed = with_trailing_frame(
        with_prev,
        ["user_id"],
        "ts",
        frame_us,
        {"user_event_velocity": ("count", F.lit(1)), "_types": ("distinct", F.col("event_type"))},
    )
    return framed.withColumns(
        {
            "user_event_diversity": F.col("_types") / F.col("user_event_velocity"),
            "user_session_continuity": gap_minutes("ts", "prev_ts"),
        }
    ).drop("_types", "prev_ts")


def time_features(events: DataFrame, peak_start: int = 9, peak_end: int = 17) -> DataFrame:
    """Hour of day, day of week (Sunday is 1) and a peak-hour flag."""
    return events.withColumns(
        {
            "hour_of_day": F.hour("ts"),
            "day_of_week": F.dayofweek("ts"),
            "is_peak_hour": F.hour("ts").between(peak_start, peak_end).cast("int"),
        }
    )


def gold_windows(activity: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """Five-minute gold metrics per type, source and peak flag.

    ``activity`` carries each event's trailing-hour velocity and gap
    (:func:`user_activity`); with ``windows`` only those window starts are
    computed. The gap percentile is exact and distributed, so a busy window
    never gathers its gaps in one task.
    """
    featured = time_features(activity).withColumns(
        {
            "window_start": F.timestamp_micros(
                F.floor(F.unix_micros("ts") / F.lit(300_000_000)) * F.lit(300_000_000)
            ),
            "source": F.col("prop_source"),
        }
    )
    if windows is not None:
        featured = featured.join(windows.select("window_start").distinct(), "window_start", "left_semi")
    keys = ["window_start", "event_type", "source", "is_peak_hour"]
    # Counts and percentiles both read these rows; the frames behind them are computed once.
    measures = ("user_id", "user_event_velocity", "user_event_diversity", "user_session_continuity")
    featured = checkpointed(featured.select(*keys, *measures))
    counts = featured.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("user_event_velocity").cast("long").alias("total_velocity"),
        F.avg("user_event_diversity").alias("avg_diversity"),
    )
    gaps = exact_quantiles(featured, "user_session_continuity", {"p95_session_gap": 0.95}, keys).drop("n")
    gaps = gaps.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "p95_session_gap")
    on = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        on = term if on is None else on & term
    joined = counts.join(gaps, on, "left").select(*counts.columns, "p95_session_gap")
    return joined.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        "event_type",
        "source",
        F.col("is_peak_hour").cast("int").alias("is_peak_hour"),
        "event_count",
        "unique_users",
        "total_velocity",
        "avg_diversity",
        "p95_session_gap",
    )


def multi_grain_metrics(silver: DataFrame) -> DataFrame:
    """Five-minute, hourly and daily metrics by type and source in one pass.

    One grouping-sets aggregate expands each event once per grain, so the
    table is scanned and shuffled once for all three grains.
    """
    src = silver.select(
        "event_type",
        F.col("prop_source").alias("source"),
        "user_id",
        "value",
        F.timestamp_micros(
            F.floor(F.unix_micros("ts") / F.lit(300_000_000)) * F.lit(300_000_000)
        ).alias("b5m"),
        F.date_trunc("hour", "ts").alias("b1h"),
        F.date_trunc("day", "ts").alias("b1d"),
    )
    agg = src.groupingSets(
        [["b5m", "event_type", "source"], ["b1h", "event_type", "source"], ["b1d", "event_type", "source"]],
        "b5m",
        "b1h",
        "b1d",
        "event_type",
        "source",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count("*").alias("event_count"),
        F.countDistinct("user_id").alias("unique_users"),
        F.sum("value").alias("total_value"),
    )
    # grouping_id bits follow (b5m, b1h, b1d, event_type, source); a set
    # leaves the two bucket columns it does not group by as 1 bits.
    return agg.select(
        F.when(F.col("_gid") == 12, "5m").when(F.col("_gid") == 20, "1h").otherwise("1d").alias("grain"),
        F.coalesce("b5m", "b1h", "b1d").alias("bucket_start"),
        "event_type",
        "source",
        "event_count",
        "unique_users",
        "total_value",
    )


def stream_health(parsed: DataFrame) -> DataFrame:
    """Hourly health of the raw stream by broker time against fixed limits.

    A record is a repeat when its event_id arrived before (re-deliveries and
    replayed copies alike), so an hour's repeats are its records with an
    event_id minus the event ids whose first arrival falls in that hour.
    Both sides are partial aggregates (one row per hour, one per event id),
    so a hot event id or hour never gathers its records in one task.
    """
    hour = F.date_trunc("hour", "broker_time")
    missing = (
        ~F.col("is_object")
        | F.col("event_id").isNull()
        | F.col("event_type").isNull()
        | F.col("user_id").isNull()
        | F.col("timestamp_text").isNull()
    )
    lag = F.when(
        F.col("ts").isNotNull(),
        (F.unix_micros("broker_time") - F.unix_micros("ts")) / F.lit(1_000_000.0),
    )
    # The payloads are parsed once: the four aggregates below read this
    # narrow, checkpointed projection.
    rows = checkpointed(
        parsed.select(
            hour.alias("hour_start"),
            missing.alias("_is_missing"),
            "event_id",
            "ts",
            "broker_time",
            lag.alias("_lag"),
        )
    )
    hourly = rows.groupBy("hour_start").agg(
        F.count("*").alias("records"),
        F.count_if("_is_missing").alias("_missing"),
        F.count("event_id").alias("_with_id"),
        F.max("ts").alias("_latest"),
    )
    lags = exact_quantiles(rows, "_lag", {"p99_lag_seconds": 0.99}, ["hour_start"]).drop("n")
    hourly = hourly.join(lags, "hour_start", "left")
    firsts = (
        rows.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.min("broker_time").alias("_first"))
        .groupBy(F.date_trunc("hour", "_first").alias("hour_start"))
        .agg(F.count("*").alias("_firsts"))
    )
    joined = hourly.join(firsts, "hour_start", "left")
    freshness = (
        F.unix_micros(F.col("hour_start") + F.expr("INTERVAL 1 HOUR")) - F.unix_micros("_latest")
    ) / F.lit(1_000_000.0)
    null_rate = F.col("_missing") / F.col("records")
    duplicate_rate = (F.col("_with_id") - F.coalesce(F.col("_firsts"), F.lit(0))) / F.col("records")
    return joined.select(
        "hour_start",
        "records",
        null_rate.alias("null_rate"),
        duplicate_rate.alias("duplicate_rate"),
        "p99_lag_seconds",
        freshness.alias("freshness_seconds"),
        ((null_rate < 0.001) & (duplicate_rate < 0.0001) & (freshness < 300)).alias("healthy"),
    )


def topic_messages(events: DataFrame, key_col: str = "user_id") -> DataFrame:
    """Broker messages: key and a JSON value with the event's fields."""
    value = F.to_json(
        F.struct(
            "event_id",
            "event_type",
            "user_id",
            F.col("timestamp_text").alias("timestamp"),
            "source",
            F.struct(
                F.col("prop_source").alias("source"),
                "session_id",
                "user_agent",
                "ip_address",
            ).alias("properties"),
        )
    )
    return events.select(F.col(key_col).alias("key"), value.alias("value"))


def sigma_limits(baseline: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per type: mean ± ``sigmas`` population deviations of value."""
    stats = baseline.groupBy("event_type").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std")
    )
    return stats.filter(F.col("_mean").isNotNull()).select(
        "event_type",
        (F.col("_mean") - sigmas * F.col("_std")).alias("lower"),
        (F.col("_mean") + sigmas * F.col("_std")).alias("upper"),
    )


def validate_against_limits(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Events with a value, checked against their type's limits."""
    checked = join_lookup(events.filter(F.col("value").isNotNull()), limits, "event_type", "inner")
    return checked.withColumn(
        "out_of_range", (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    )


def mark_late(events: DataFrame, delay_us: int = 10 * 60 * 1_000_000, bucket_us: int = 60 * 1_000_000) -> DataFrame:
    """Flag events that fall behind the watermark when read in arrival order.

    The watermark before an event is the largest event time among
    earlier-arriving events minus the allowed delay. The running maximum
    over the global arrival order is computed per broker-time bucket, each
    bucket starting from the maximum of all earlier buckets (a prefix over
    one row per bucket), so no single task sees the whole stream.
    """
    b = F.floor(F.unix_micros("broker_time") / F.lit(bucket_us)).cast("long")
    based = events.withColumn("_b", b).withColumn("_us", F.unix_micros("ts"))
    order = [F.col(c) for c in ARRIVAL_ORDER]
    w_in = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = based.withColumn("_max_before", F.max("_us").over(w_in))
    per_bucket = based.groupBy("_b").agg(F.max("_us").alias("_bmax"))
    w_b = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(w_b).alias("_carry"))
    joined = inner.join(carry, "_b", "left")
    seen = F.greatest("_max_before", "_carry")
    return joined.select(
        *events.columns,
        ((F.unix_micros("broker_time") - F.col("_us")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        F.coalesce(F.col("_us") < seen - F.lit(delay_us), F.lit(False)).alias("is_late"),
    )
