import json

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import events as plans
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    ("dead_letter", plans.DEAD_LETTER_SQL, ()),
    ("events_bronze", plans.EVENTS_BRONZE_SQL, ()),
    ("trace_columns", plans.TRACE_COLUMNS_SQL, ("trace_timestamp",)),
    ("row_quality_flags", plans.ROW_QUALITY_FLAGS_SQL, ("record_hash",)),
    ("circuit_breaker", plans.CIRCUIT_BREAKER_SQL, ()),
    ("dedup_latest_event", plans.DEDUP_LATEST_EVENT_SQL, ("dedup_timestamp",)),
    ("tumbling_1m", plans.TUMBLING_1M_SQL, ()),
    ("sliding_5m", plans.SLIDING_5M_SQL, ()),
    ("sessionize", plans.SESSIONIZE_SQL, ()),
    ("user_activity", plans.USER_ACTIVITY_SQL, ()),
    ("multi_grain_metrics", plans.MULTI_GRAIN_METRICS_SQL, ()),
    ("stream_health", plans.STREAM_HEALTH_SQL, ()),
    ("stream_validation", plans.STREAM_VALIDATION_SQL, ()),
    ("late_data", plans.LATE_DATA_SQL, ()),
    ("stream_dedup", plans.STREAM_DEDUP_SQL, ()),
    ("stream_sessions", plans.STREAM_SESSIONS_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_event_jobs_match_sql(spark, sf_dir, odd_dir, name, sql, ignore):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(plans, name)(spark, tables), tables, sql, ignore=ignore)


def test_hourly_percentiles_rank_bound(spark, sf_dir):
    result = plans.hourly_percentiles(spark, sf_dir)
    assert_same(
        result.select("window_start", "event_type", "source", "count_1h"), sf_dir, plans.HOURLY_COUNTS_SQL
    )
    keys = [F.window("ts", "1 hour").start.alias("start"), "event_type", "prop_source"]
    groups = plans.silver(spark, sf_dir).groupBy(*keys).agg(F.sort_array(F.collect_list("value"))).collect()
    values = {tuple(g)[:3]: g[3] for g in groups}
    for r in result.collect():
        group = values[r.window_start, r.event_type, r.source]
        found = [r.p50_1h, r.p95_1h, r.p99_1h]
        if not group:
            assert found == [None] * 3
            continue
        assert found == sorted(found)
        for q, value in zip((50, 95, 99), found):
            exact, slack = -(-q * len(group) // 100), max(1, len(group) // 100)
            assert value in group[max(0, exact - 1 - slack) : exact + slack]


def test_topic_messages_round_trip(spark, sf_dir):
    rows = plans.event_topic_sink(spark, sf_dir).collect()
    _, expected = duck(sf_dir, plans.EVENT_TOPIC_SINK_SQL)
    assert sorted((r.key, json.loads(r.value)["event_id"]) for r in rows) == sorted(expected)
    assert not any("\\u" in r.value for r in rows)
    assert any(any(ord(ch) > 127 for ch in r.value) for r in rows)
    for r in rows[:200]:
        body = json.loads(r.value)
        assert body["user_id"] == r.key
        assert set(body) <= {"event_id", "event_type", "user_id", "timestamp", "source", "properties"}


def test_record_hash_distinguishes_null_from_text(spark):
    from lakeforge.operators.events import add_quality_flags

    cols = ["event_id", "event_type", "user_id", "timestamp_text", "source", "prop_source",
            "session_id", "user_agent", "ip_address", "value_text"]
    rows = [
        ("e1", None, "u", "t", "s", "p", "x", "a", "i", "1.0"),
        ("e1", "null", "u", "t", "s", "p", "x", "a", "i", "1.0"),
        ("e1", "", "u", "t", "s", "p", "x", "a", "i", "1.0"),
        ("e1", None, "u", "t", "s", "p", "x", "a", "i", "1.0"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    hashes = [r.record_hash for r in add_quality_flags(df).collect()]
    assert hashes[0] == hashes[3]
    assert len({hashes[0], hashes[1], hashes[2]}) == 3


def test_batch_gold_matches_sql(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        assert_same(plans.events_gold(spark, tables), tables, plans.EVENTS_GOLD_SQL, digits=6)


def test_stream_jobs_equal_batch(spark, sf_dir):
    assert_same(plans.event_stream_job(spark, sf_dir), sf_dir, plans.EVENTS_GOLD_SQL, digits=6)
    sessions = plans.stream_sessions(spark, sf_dir)
    expected = (
        plans.sessionize(spark, sf_dir)
        .groupBy("user_id", "session_number")
        .agg(F.min("ts").alias("s"), F.max("ts").alias("e"), F.count("*").alias("n"))
    )
    got = sorted((r.user_id, r.session_start, r.event_count) for r in sessions.collect())
    want = sorted(
        (r.user_id, r.s.replace(microsecond=0), r.n) for r in expected.collect()
    )
    assert got == want
    dedup = plans.stream_dedup(spark, sf_dir)
    firsts = plans.unique_events(spark, sf_dir).filter(F.col("ts").isNotNull())
    assert sorted((r.event_id, r.msg_partition, r.msg_offset) for r in dedup.collect()) == sorted(
        (r.event_id, r.msg_partition, r.msg_offset) for r in firsts.collect()
    )


def test_saved_events_hold_only_the_columns_in_use(spark, small_dir, monkeypatch):
    """Jobs that read events several times save narrow rows: no payload, no user agent."""
    saved = []
    monkeypatch.setattr(plans, "checkpointed", lambda rows: saved.append(rows.columns) or rows)
    for job in (plans.user_activity, plans.events_gold, plans.sessionize, plans.circuit_breaker, plans.stream_validation, plans.late_data):
        job(spark, small_dir)
    assert len(saved) == 6
    assert not {"payload", "user_agent", "session_id"} & {c for columns in saved for c in columns}


def test_gold_metrics_save_their_measures_once(spark, small_dir, monkeypatch):
    """Counts and percentiles read saved rows and don't each compute the trailing frames."""
    saved = []
    monkeypatch.setattr(plans.ev, "checkpointed", lambda rows: saved.append(rows.columns) or rows)
    plans.ev.gold_windows(plans.ev.user_activity(plans.silver(spark, small_dir)))
    assert len(saved) == 1 and "payload" not in saved[0]
