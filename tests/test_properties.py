"""Properties of the core operators on small generated frames."""

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators import lakehouse as lh
from lakeforge.operators import warehouse as wh
from lakeforge.operators.keys import dense_keys
from lakeforge.operators.sequence import with_trailing_frame
from lakeforge.operators.stats import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sorted(rows):
    """Rows in a fixed order, NULLs included."""
    return sorted(rows, key=repr)


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40),
    parts=st.integers(1, 6),
)
def test_quantiles_equal_numpy_for_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    present = [v for v in values if v is not None]
    for limit in (0, 1_000):
        got = exact_quantiles(
            df, "v", {"q1": 0.25, "med": 0.5, "p99": 0.99}, partitions=parts, in_memory_limit=limit
        ).collect()
        if not present:
            assert len(got) == 1 and got[0].med is None
            continue
        row = got[0]
        for name, q in (("q1", 0.25), ("med", 0.5), ("p99", 0.99)):
            assert abs(row[name] - float(np.quantile(present, q))) < 1e-9
        assert row.n == len(present)


@SETTINGS
@given(ids=st.lists(st.text("abcxyz", min_size=1, max_size=4), min_size=1, max_size=30, unique=True))
def test_dense_keys_number_in_order(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.k for r in dense_keys(df, [F.col("id")], "k").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 3)), min_size=0, max_size=12
)


@SETTINGS
@given(target=ROWS, source=ROWS)
def test_merge_is_idempotent_and_keeps_unmatched(spark, target, source):
    t = spark.createDataFrame(target, "k string, v int").dropDuplicates(["k"])
    s = spark.createDataFrame(source, "k string, v int").dropDuplicates(["k"])
    once = lh.merge_by_key(t, s, ["k"])
    twice = lh.merge_by_key(once, s, ["k"])
    assert _sorted(once.collect()) == _sorted(twice.collect())
    source_keys = {r.k for r in s.collect() if r.k is not None}
    kept = [r for r in t.collect() if r.k is None or r.k not in source_keys]
    inserted = [r for r in s.collect() if r.k is not None or r not in t.collect()]
    assert _sorted(once.collect()) == _sorted(kept + inserted)


STATES = st.dictionaries(st.sampled_from(["a", "b", "c", "d", "e"]), st.one_of(st.none(), st.integers(0, 2)), max_size=5)


@SETTINGS
@given(old=STATES, new=STATES)
def test_applying_a_diff_gives_the_new_state(spark, old, new):
    o = spark.createDataFrame(list(old.items()), "k string, v int")
    n = spark.createDataFrame(list(new.items()), "k string, v int")
    state = dict(old)
    for r in lh.diff_states(o, n, "k", ["v"]).collect():
        if r._op == "delete":
            state.pop(r.k)
        else:
            state[r.k] = r.v
    assert state == new


@SETTINGS
@given(
    changes=st.lists(
        st.tuples(st.sampled_from(["c1", "c2", "c3"]), st.sampled_from(["x@a.io", None]), st.sampled_from(["US", "DE"])),
        min_size=1,
        max_size=15,
    )
)
def test_history_has_one_current_row_and_replay_changes_nothing(spark, changes):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (i, c, e, country, None, base + dt.timedelta(hours=i)) for i, (c, e, country) in enumerate(changes)
    ]
    df = spark.createDataFrame(rows, "cdc_lsn long, customer_id string, email string, country string, state string, updated_at timestamp")
    history = wh.scd2_merge(None, df)
    current = history.filter("is_current").groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in current)
    assert {r.customer_id for r in current} == {c for c, _, _ in changes}
    again = wh.scd2_merge(history, df)
    cols = ["customer_id", "email", "country", "state", "effective_date", "end_date", "is_current"]
    assert _sorted(again.select(*cols).collect()) == _sorted(history.select(*cols).collect())


@pytest.mark.parametrize("current", [True, False])
@pytest.mark.parametrize("pieces,short_rows", [(1, 0), (7, 0), (1, 1000)])
def test_trailing_frames_equal_a_scan_of_each_frame(spark, current, pieces, short_rows):
    # Made-up rows: few distinct times, many of them a frame's length apart.
    pick = random.Random(pieces)
    frame = 60
    start = dt.datetime(2024, 1, 1)
    rows = [
        (i, pick.choice(["a", "a", None]), start + dt.timedelta(microseconds=pick.choice([pick.randrange(300), 60 * pick.randrange(5)])),
         pick.choice([None, 1.5, -2.0, 4.0]), pick.choice([None, "x", "y", "z"]))
        for i in range(250)
    ]
    df = spark.createDataFrame(rows, "id int, k string, t timestamp, v double, w string")
    kinds = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v")),
             "kinds": ("distinct", F.col("w")), "last": ("max", F.struct("t", "id"))}
    found = {r.id: r for r in with_trailing_frame(df, ["k"], "t", frame, kinds, current, pieces, short_rows).collect()}
    assert len(found) == len(rows)
    for i, k, t, _, _ in rows:
        low = t - dt.timedelta(microseconds=frame)
        inside = [r for r in rows if r[1] == k and low <= r[2] and (r[2] <= t if current else r[2] < t)]
        values = [r[3] for r in inside if r[3] is not None]
        got = found[i]
        assert got.n == len(inside)
        assert got.kinds == len({r[4] for r in inside} - {None})
        assert (got.s, got.lo, got.hi) == ((sum(values), min(values), max(values)) if values else (None, None, None))
        assert (got["last"] and tuple(got["last"])) == max(((r[2], r[0]) for r in inside), default=None)


def test_previous_and_running_sum_agree_across_plans(spark, sf_dir, odd_dir):
    from lakeforge.operators.sequence import time_bucket, with_previous, with_running_sum
    from lakeforge.sources.tables import read_table

    for tables in (sf_dir, odd_dir):
        txns = read_table(spark, tables, "card_transactions").dropDuplicates(["transaction_id"])
        txns = txns.withColumn("one", F.lit(1))
        order = ["transaction_timestamp", "transaction_id"]
        bucket = time_bucket("transaction_timestamp")
        plans = []
        for hot in (10**9, 0):
            prev = with_previous(txns, ["user_id"], order, ["transaction_id", "location"], bucket, hot_rows=hot)
            run = with_running_sum(prev, ["user_id"], order, "one", "pos", bucket, hot_rows=hot)
            plans.append(
                sorted((r.transaction_id, r.prev_transaction_id, r.prev_location, r.pos) for r in run.collect())
            )
        assert plans[0] == plans[1]
