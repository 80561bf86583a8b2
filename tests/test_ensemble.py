"""The fraud ensemble as one saved model, and the decision to release it. Small trees stand in for the full ones."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql import functions as F

from lakeforge.operators import ensemble as en
from lakeforge.plans import models as plans


@pytest.fixture()
def small_members(monkeypatch):
    members = {f"tree_{n}": DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=n) for n in (1, 2, 3)}
    monkeypatch.setattr(en, "base_learners", lambda: members)


@pytest.fixture(scope="module")
def transactions(spark):
    """Made-up transactions of the last days of March, fraudulent where the amount is high."""
    rng = np.random.default_rng(7)
    rows = []
    for n in range(1500):
        amount = float(rng.lognormal(3, 1))
        at = dt.datetime(2024, 3, 28) + dt.timedelta(minutes=4 * n % 5760)
        label = int(amount > 40) if n % 3 else None
        others = rng.random(4).tolist()
        rows.append((f"t{n}", at, amount, *others, float(at.hour), label, None if label is None else "test" if n % 5 == 0 else "train"))
    columns = ", ".join(f"{c} double" for c in plans.FEATURES)
    df = spark.createDataFrame(rows, f"transaction_id string, transaction_timestamp timestamp, {columns}, label int, split string")
    return df.cache()


def test_loaded_ensemble_scores_as_before_saving(spark, transactions, small_members, tmp_path):
    known = transactions.filter("label IS NOT NULL")
    ensemble = en.fit_ensemble(known, plans.FEATURES)
    store = en.ModelStore(spark, str(tmp_path / "models"))
    assert store.deployed() is None
    version = store.save(ensemble)
    store.decide(version, "deploy", 7)
    loaded = store.load(store.deployed())
    # A NULL feature counts as 0.
    rows = transactions.withColumn("amount", F.when(F.col("transaction_id") != "t5", F.col("amount")))
    before, after = ({r[0]: r[1] for r in m.transform(rows).select("transaction_id", "fraud_probability").collect()} for m in (ensemble, loaded))
    assert before == after and all(0 <= p <= 1 for p in after.values())
    assert store.training_rows(version) == 7
    votes = loaded.transform(rows).select("p_tree_1", "p_tree_2", "p_tree_3", "fraud_probability").first()
    assert votes[3] == pytest.approx(np.mean([v[1] for v in votes[:3]]))
    alone = en.member(loaded, "tree_2").transform(rows).select("p_tree_2").first()
    assert alone[0] == votes[1]


def test_cuts_fill_levels_evenly():
    assert en.level_cuts([1.0] * 5) == []
    assert en.level_cuts([3.0, 1.0, 2.0], levels=3) == [1.5, 2.5]
    frequent = en.level_cuts([0.0] * 500 + [float(n) for n in range(1, 501)], levels=32)
    assert len(frequent) == 31 and frequent[0] == 0.5


def test_members_learn_from_different_rows_by_their_number(spark, monkeypatch):
    """Made-up payments of few different values, each many times."""
    given = spark.range(6000).selectExpr("cast(id % 3 AS double) AS a", "cast(id % 2 AS double) AS b", "cast(id % 3 = 0 AS int) AS label")
    learnt = []

    class Watched(DecisionTreeClassifier):
        def _fit(self, dataset):
            learnt.append(dataset.agg(F.count("*"), F.sum(self.getWeightCol())).first())
            return super()._fit(dataset)

    monkeypatch.setattr(en, "base_learners", lambda: {"tree": Watched(labelCol="label", featuresCol="features")})
    scored = en.fit_ensemble(given, ["a", "b"]).transform(given)
    assert learnt[0][0] <= 6 * en.EQUAL_ROW_PARTS and learnt[0][1] == 6000
    assert scored.filter("abs(fraud_probability - label) > 1e-9").count() == 0


def test_equal_levels_are_explained_once(spark, transactions, monkeypatch):
    """Every test row gets its contributions, though rows that are the same to the model are explained together."""
    booster = GBTClassifier(labelCol="label", featuresCol="features", maxIter=3, maxDepth=3)
    monkeypatch.setattr(en, "base_learners", lambda: {"gbt_1": booster})
    known = transactions.filter("label IS NOT NULL")
    copies = known.unionByName(known.withColumn("transaction_id", F.concat("transaction_id", F.lit("-again"))))
    ensemble = en.fit_ensemble(known, plans.FEATURES)
    monkeypatch.setattr(plans, "_examples", lambda *_: copies)
    monkeypatch.setattr(plans, "deployed_ensemble", lambda *_: ("1", ensemble))
    explained, explain = [], plans.ml.shapley_contributions
    monkeypatch.setattr(plans.ml, "shapley_contributions", lambda rows, *a, **k: explained.append(rows.count()) or explain(rows, *a, **k))
    contributions, test = plans._explained(spark, "")
    assert explained[0] <= test.count() / 2
    sums = contributions.groupBy("transaction_id").agg((F.sum("contribution") + F.max("base_value")).alias("p"))
    scored = ensemble.transform(test).join(sums, "transaction_id")
    assert scored.filter("abs(p - fraud_probability) < 1e-6").count() == test.count()


def figures(**changes):
    return {"holdout_auc": 0.8, "trial_auc": 0.8, "p95_latency_ms": 1.0, "error_rate": 0.0} | changes


def test_release_decisions():
    better = {"holdout_auc": 0.9}
    assert plans.release_decision(figures(), figures()) == "keep"
    assert plans.release_decision(figures(), figures(holdout_auc=None)) == "keep"
    assert plans.release_decision(figures(), figures(**better)) == "deploy"
    assert plans.release_decision(figures(), figures(**better, trial_auc=None, p95_latency_ms=None)) == "deploy"
    assert plans.release_decision(figures(), figures(**better, trial_auc=0.795)) == "deploy"
    for worse in ({"trial_auc": 0.7}, {"p95_latency_ms": 751.0}, {"error_rate": 0.006}):
        assert plans.release_decision(figures(), figures(**better, **worse)) == "roll_back"


def test_next_release_starts_from_the_deployed_model(spark, transactions, small_members, tmp_path, monkeypatch):
    store = en.ModelStore(spark, str(tmp_path / "models"))
    monkeypatch.setattr(plans, "release_decision", lambda production, candidate: "deploy")
    first = {r.model: r for r in plans.release_model(spark, transactions, store).collect()}
    counts = {day: transactions.filter(f"split = 'train' AND transaction_timestamp < '2024-03-{day}'").count() for day in (30, 31)}
    assert (first["production"].training_rows, first["candidate"].training_rows) == (counts[30], counts[31])
    assert sum(r.trial_rows for r in first.values()) == transactions.filter("transaction_timestamp >= '2024-03-31'").count()
    assert all(r.error_rate == 0 and r.p95_latency_ms > 0 and 0.5 < r.holdout_auc <= 1 and r.decision == "deploy" for r in first.values())
    second = {r.model: r for r in plans.release_model(spark, transactions, store).collect()}
    assert second["production"].training_rows == counts[31]
    assert second["production"].holdout_auc == first["candidate"].holdout_auc
