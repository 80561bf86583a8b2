"""Laws of the model jobs: exact metrics, explanations that add up, flags
that follow the score order, and the bookkeeping of online updates."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lakeforge.operators import models as ml
from lakeforge.plans import models as plans


def test_auc_counts_ties_half(spark):
    # Made-up scores: positives 0.9, 0.5; negatives 0.5, 0.1 -> pairs (0.9>0.5),
    # (0.9>0.1), (0.5=0.5 half), (0.5>0.1) -> 3.5 of 4.
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (None, 1)], "s double, y int")
    row = ml.auc(df, "s", "y").first()
    assert row.auc == pytest.approx(3.5 / 4)
    assert (row.positives, row.negatives) == (2, 2)
    empty = ml.auc(df.filter("y = 1"), "s", "y").first()
    assert empty.auc is None


def test_shapley_values_add_up_to_the_prediction(spark):
    rng = np.random.default_rng(3)
    rows = [
        (f"t{i}", *map(float, rng.normal(size=3)), int(rng.random() < 0.4))
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "transaction_id string, a double, b double, c double, label int")
    model = Pipeline(
        stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"), LogisticRegression(maxIter=50)]
    ).fit(df)
    background = [[float(v) for v in r[1:4]] for r in rows[:8]]
    contributions = ml.shapley_contributions(df.limit(20), model, ["a", "b", "c"], background)
    sums = contributions.groupBy("transaction_id").agg(
        F.sum("contribution").alias("s"), F.max("base_value").alias("b"), F.count("*").alias("k")
    )
    preds = ml.positive_probability(model.transform(df.limit(20))).select("transaction_id", "_p")
    for r in sums.join(preds, "transaction_id").collect():
        assert r.k == 3
        assert math.isclose(r.b + r.s, r._p, abs_tol=1e-6)


def test_isolation_forest_flags_follow_scores(spark, small_dir):
    rows = plans.isolation_forest(spark, small_dir).collect()
    flagged = [r.anomaly_score for r in rows if r.is_anomaly]
    kept = [r.anomaly_score for r in rows if not r.is_anomaly]
    assert rows and kept
    if flagged:
        assert max(flagged) < min(kept)
    assert len(flagged) <= 0.25 * len(rows)


def test_anomaly_multivariate_share(spark, sf_dir):
    from lakeforge.plans import quality

    row = quality.anomaly_multivariate(spark, sf_dir).first()
    assert math.floor(0.05 * row.row_count) <= row.anomaly_count <= 0.055 * row.row_count


@pytest.mark.parametrize("reg,l1_ratio", [(0.05, 0.5), (0.01, 0.15), (0.2, 1.0)])
def test_elastic_net_matches_the_library(spark, reg, l1_ratio):
    """Made-up examples whose features are correlated, and one that says nothing."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 4)) @ np.array([[1, 0.8, 0, 0], [0, 0.6, 0, 0], [0, 0, 1, 0.3], [0, 0, 0, 1]])
    y = rng.random(600) < 1 / (1 + np.exp(-(x @ [1.5, -1, 0.3, 0] - 1)))
    rows = spark.createDataFrame([(*map(float, r), int(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, label int").cache()
    columns = ["a", "b", "c", "d"]
    found = plans.update_logistic(rows, columns, np.array([0.5, 0, -3.0, 0, 2.0]), reg, l1_ratio, tolerance=1e-6)
    model = LogisticRegression(regParam=reg, elasticNetParam=l1_ratio, standardization=False, maxIter=500, tol=1e-12)
    expected = model.fit(VectorAssembler(inputCols=columns, outputCol="features").transform(rows))
    assert found == pytest.approx([expected.intercept, *expected.coefficients], abs=1e-4)


def test_online_updates_bookkeeping(spark, small_dir):
    rows = sorted(plans.online_logistic(spark, small_dir).collect(), key=lambda r: r.day)
    seen = 0
    for i, r in enumerate(rows):
        seen += r.day_rows
        assert r.rows_seen == seen
        if i == 0:
            assert r.auc_before is None
        elif r.auc_before is not None:
            assert 0.0 <= r.auc_before <= 1.0


def test_importance_shares_sum_to_one(spark, small_dir):
    rows = plans.importance_over_time(spark, small_dir).collect()
    weeks = {}
    for r in rows:
        weeks.setdefault(r.week_start, []).append(r.share)
        assert r.week_start.weekday() == 0
    for shares in weeks.values():
        assert len(shares) == 6
        assert sum(shares) == pytest.approx(1.0, abs=1e-9) or sum(shares) == 0


def test_early_stopping_bounds(spark, small_dir):
    row = plans.train_early_stopping(spark, small_dir).first()
    assert 1 <= row.rounds <= 100
    assert row.test_auc is None or 0.0 <= row.test_auc <= 1.0


def test_training_report(spark, small_dir):
    rows = plans.model_training_job(spark, small_dir).collect()
    assert sorted(r.model for r in rows) == sorted(
        ["gbt_1", "gbt_2", "gbt_3", "random_forest", "soft_vote", "stacked"]
    )
    for r in rows:
        assert r.auc is None or 0.0 <= r.auc <= 1.0
        assert 0.0 <= r.accuracy <= 1.0
        assert r.test_rows == rows[0].test_rows


def test_each_tree_of_the_forest_has_its_own_sample(spark):
    from lakeforge.operators.iforest import tree_samples

    chosen = tree_samples(spark.range(20_000).withColumnRenamed("id", "x"), ["x"], trees=20, sample_size=64, seed=1)
    per_tree = {}
    for r in chosen.collect():
        per_tree.setdefault(r.tree, set()).add(r.x)
    assert len(per_tree) == 20 and all(len(rows) == 64 for rows in per_tree.values())
    assert len(set.union(*per_tree.values())) > 1_000


def test_members_score_the_training_rows_once(spark, small_dir, tmp_path, monkeypatch):
    """The stacked model learns from saved scores, one row per training transaction (with small members, to be quick)."""
    from pyspark.ml.classification import GBTClassifier

    small = {"gbt_1": GBTClassifier(maxIter=2, maxDepth=2, labelCol="label", featuresCol="features", seed=42)}
    monkeypatch.setattr(plans.en, "base_learners", lambda: small)
    monkeypatch.setattr(plans.ml, "base_learners", lambda: small)
    monkeypatch.setattr(plans, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    plans.model_training_job(spark, small_dir)
    saved = spark.read.parquet(f"{tmp_path}/model_training/out_of_fold")
    training = plans.stratified_split(spark, small_dir).filter("split = 'train'")
    assert saved.count() == saved.select("transaction_id").distinct().count() == training.count() > 0


def test_models_train_after_an_observed_query(spark, small_dir, monkeypatch):
    """Metrics that a session observed before don't keep its models from scoring (with small members, to be quick)."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.sql import Observation

    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 5}
    small = {"random_forest": RandomForestClassifier(numTrees=2, maxDepth=2, labelCol="label", featuresCol="features", seed=42)}
    monkeypatch.setattr(plans.en, "base_learners", lambda: small)
    monkeypatch.setattr(plans.ml, "base_learners", lambda: small)
    assert {r.model for r in plans.model_training_job(spark, small_dir).collect()} == {"random_forest", "soft_vote", "stacked"}
    assert plans.model_comparison(spark, small_dir).count() == 2
