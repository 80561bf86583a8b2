"""Brute-force checks of the fraud jobs whose results SQL states poorly."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from lakeforge.plans import fraud as plans

HIGH_RISK = {"casino", "gambling", "adult_content"}
PRIORITY = ["chargeback", "user_confirmation", "case_investigation", "pattern_analysis"]


def _txns(tables):
    return pd.read_parquet(os.path.join(tables, "card_transactions.parquet")).drop_duplicates("transaction_id")


def _labels(tables):
    out = pd.read_parquet(os.path.join(tables, "fraud_outcomes.parquet"))
    out = out[out["is_fraud"].notna() & out["outcome_source"].isin(PRIORITY)].copy()
    out["rank"] = out["outcome_source"].map({s: i for i, s in enumerate(PRIORITY)})
    out = out.sort_values(["transaction_id", "rank", "reported_at", "outcome_id"], ascending=[True, True, False, False])
    return out.drop_duplicates("transaction_id").set_index("transaction_id")["is_fraud"].astype(bool)


def test_fraud_rings_match_brute_force(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        t = _txns(tables)
        t = t[t["merchant_category"].isin(HIGH_RISK)]
        parent = {}

        def find(u):
            while parent.setdefault(u, u) != u:
                parent[u] = parent[parent[u]]
                u = parent[u]
            return u

        for _, g in t.groupby("merchant_id"):
            rows = list(zip(g["transaction_timestamp"], g["user_id"]))
            for i, (ti, ui) in enumerate(rows):
                for tj, uj in rows[i + 1:]:
                    if ui != uj and abs((ti - tj).total_seconds()) <= 60:
                        parent[find(ui)] = find(uj)
        comps = {}
        for u in list(parent):
            comps.setdefault(find(u), set()).add(u)
        want = {u: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for u in c}
        got = {r.user_id: (r.ring_id, r.ring_size) for r in plans.fraud_rings(spark, tables).collect()}
        assert got == want


def test_fraud_rings_link_through_chains(spark, tmp_path):
    # Made-up payments: a-b and b-c are 50 s apart, a-c 100 s apart, so all
    # three form one ring; d pays alone and a low-risk merchant links nobody.
    base = pd.Timestamp("2024-03-05 12:00:00", tz="UTC")
    rows = [
        ("t1", "a", "m1", 10.0, "casino", base),
        ("t2", "b", "m1", 10.0, "casino", base + pd.Timedelta(seconds=50)),
        ("t3", "c", "m1", 10.0, "casino", base + pd.Timedelta(seconds=100)),
        ("t4", "d", "m1", 10.0, "casino", base + pd.Timedelta(seconds=400)),
        ("t5", "e", "m2", 10.0, "grocery", base),
        ("t6", "f", "m2", 10.0, "grocery", base + pd.Timedelta(seconds=5)),
    ]
    df = pd.DataFrame(rows, columns=["transaction_id", "user_id", "merchant_id", "amount", "merchant_category",
                                     "transaction_timestamp"])
    df["location"] = "Berlin, DE"
    df["device_type"] = "web"
    df["received_at"] = df["transaction_timestamp"]
    df.to_parquet(tmp_path / "card_transactions.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    got = {r.user_id: (r.ring_id, r.ring_size) for r in plans.fraud_rings(spark, str(tmp_path)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}


def test_similar_to_fraud_equals_all_pairs(spark, sf_dir):
    t = _txns(sf_dir)
    t = t[t["amount"].notna()].copy()
    labels = _labels(sf_dir)
    t["fraud"] = t["transaction_id"].map(labels).eq(True)
    x = np.log1p(t["amount"].abs())
    y = t["transaction_timestamp"].dt.hour.astype(float)
    t["px"] = (x - x.mean()) / x.std(ddof=0)
    t["py"] = (y - y.mean()) / y.std(ddof=0)
    frauds = t[t["fraud"]]
    pos = t.set_index("transaction_id")[["px", "py", "merchant_category"]]
    matched = set()
    for _, c in t[~t["fraud"]].iterrows():
        same = frauds[(frauds["merchant_category"] == c["merchant_category"])
                      | (frauds["merchant_category"].isna() & pd.isna(c["merchant_category"]))]
        d = np.sqrt((same["px"] - c["px"]) ** 2 + (same["py"] - c["py"]) ** 2)
        if (d <= 0.05).any():
            matched.add(c["transaction_id"])
    rows = plans.similar_to_fraud(spark, sf_dir).collect()
    assert len(rows) == len(matched)
    assert {r.transaction_id for r in rows} == matched
    for r in rows:
        a, b = pos.loc[r.transaction_id], pos.loc[r.fraud_transaction_id]
        assert r.transaction_id in matched
        assert math.isclose(r.distance, math.hypot(a.px - b.px, a.py - b.py), abs_tol=1e-9)
        assert r.distance <= 0.05
        assert r.fraud_transaction_id in set(frauds["transaction_id"])


def test_feature_table_matches_brute_force(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        t = _txns(tables)
        want = {}
        for _, g in t.groupby("user_id"):
            writes = list(zip(g["received_at"], g["transaction_id"], g["amount"]))
            for tid, ts in zip(g["transaction_id"], g["transaction_timestamp"]):
                visible = [w for w in writes
                           if w[1] != tid and w[0] <= ts and w[0] + pd.Timedelta(seconds=3600) > ts]
                if visible:
                    best = max(visible, key=lambda w: (w[0], w[1]))
                    want[tid] = (None if pd.isna(best[2]) else float(best[2]), best[1])
                else:
                    want[tid] = (None, None)
        got = {r.transaction_id: (r.last_amount, r.source_transaction_id)
               for r in plans.feature_table(spark, tables).collect()}
        assert got == want


@pytest.mark.parametrize("name", ["fraud_scoring_job"])
def test_scoring_rules_and_levels(spark, sf_dir, name):
    rows = getattr(plans, name)(spark, sf_dir).collect()
    t = _txns(sf_dir)
    assert len(rows) == len(t) and len({r.transaction_id for r in rows}) == len(rows)
    for r in rows:
        assert (r.rule_flag == 0) == (r.rules_triggered == "none")
        assert 0.0 <= r.fraud_probability <= 1.0
        assert r.is_fraud == int(r.fraud_probability > 0.5)
        level = "low" if r.fraud_probability < 0.3 else "medium" if r.fraud_probability < 0.7 else "high"
        assert r.risk_level == level


def test_history_is_what_came_in_the_day_before(spark, odd_dir):
    from lakeforge.operators import fraud as fr
    from lakeforge.sources.tables import read_table

    txns = read_table(spark, odd_dir, "card_transactions")
    day = dt.timedelta(days=1)
    rows = fr.unique_transactions(txns).filter("transaction_timestamp IS NOT NULL").collect()
    found = {r.transaction_id: r for r in fr.history_features(txns).collect()}
    assert len(found) == len(rows)
    for r in rows:
        at = r.transaction_timestamp
        past = [o for o in rows if at - day <= o.transaction_timestamp < at]
        user = [o for o in past if o.user_id == r.user_id]
        merchant = [o for o in past if o.merchant_id == r.merchant_id]
        got = found[r.transaction_id]
        assert (got._uh_count, got._mh_count) == (len(user), len(merchant))
        for mean, group in ((got._uh_avg, user), (got._mh_avg, merchant)):
            amounts = [float(o.amount) for o in group if o.amount is not None]
            assert mean == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
        last = max(user, key=lambda o: (o.transaction_timestamp, o.transaction_id), default=None)
        assert got._prev_ts == (last and last.transaction_timestamp)
        assert got._prev_location == (last and last.location)


def test_two_runs_of_the_feature_table_give_the_result_of_one(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from lakeforge.operators import fraud as fr
    from lakeforge.operators.features import FeatureTable
    from lakeforge.sources.tables import read_table

    first = plans.feature_table(spark, sf_dir, str(tmp_path / "features")).collect()
    again = plans.feature_table(spark, sf_dir, str(tmp_path / "features")).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    txns = read_table(spark, sf_dir, "card_transactions")
    halves = FeatureTable(spark, str(tmp_path / "halves"), buckets=4)
    for part in (F.col("amount") < 30, F.coalesce(F.col("amount") >= 30, F.lit(True))):
        halves.upsert(fr.feature_writes(txns.filter(part)))
    assert sorted(map(str, fr.feature_lookup(txns, halves.read()).collect())) == sorted(map(str, first))
    live = halves.read().filter("expires_at >= '2024-03-30'").count()
    halves.expire("2024-03-30")
    assert halves.read().filter("expires_at >= '2024-03-30'").count() == live <= halves.read().count() <= live + 4
