"""Model jobs on labelled card transactions: the stratified split, AUC of a
score, ensemble training and evaluation, early stopping, day-by-day online
updates, an isolation forest, Shapley explanations and champion/challenger
comparison.

The fraud ensemble is trained once and kept in a model store below the shared
folder; jobs that score or explain load it from there."""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators import ensemble as en
from lakeforge.operators import fraud as fr
from lakeforge.operators import iforest
from lakeforge.operators import models as ml
from lakeforge.operators.stats import exact_quantiles, single_row
from lakeforge.session import configure, run_dir
from lakeforge.sources.tables import read_table

FEATURES = list(ml.TRAINING_FEATURES)
BACKGROUND_ROWS = 16

#: The day whose transactions a new model is tried on.
TRIAL_DAY = "2024-03-31"
#: Batches into which the trial day is cut to measure scoring time.
TRIAL_BATCHES = 6
#: Limits beyond which a tried model is rolled back: loss of AUC, milliseconds per transaction, share without a score.
MOST_AUC_LOSS, MOST_LATENCY_MS, MOST_ERRORS = 0.01, 750.0, 0.005


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, tables_dir, "card_transactions"), read_table(spark, tables_dir, "fraud_outcomes")


def _transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct transaction with its six features; ``label`` and ``split`` are NULL without a
    trusted outcome. Saved once per run, so every model reads the same rows."""
    txns, outcomes = _inputs(spark, tables_dir)
    unique = fr.unique_transactions(txns)
    labels = fr.trusted_outcomes(outcomes).select("transaction_id", "label")
    labels = labels.join(unique.select("transaction_id"), "transaction_id", "left_semi")
    split = fr.split_labels(labels).select("transaction_id", "split")
    wanted = unique.select("transaction_id").join(labels, "transaction_id", "left")
    path = f"{run_dir(spark, 'examples')}/examples"
    ml.training_features(wanted, unique).join(split, "transaction_id", "left").write.parquet(path)
    return spark.read.parquet(path)


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled transactions with their six features and split."""
    return _transactions(spark, tables_dir).filter(F.col("label").isNotNull())


def deployed_ensemble(spark: SparkSession, tables_dir: str, examples: DataFrame) -> tuple[str, PipelineModel]:
    """Version and model of the ensemble kept for these tables; trained on ``examples`` if there is none yet."""
    return en.kept_model(
        spark, "fraud_ensemble", tables_dir, lambda: en.fit_ensemble(examples.filter("split = 'train'"), FEATURES)
    )


def _scaled(examples: DataFrame):
    train = examples.filter(F.col("split") == "train")
    test = examples.filter(F.col("split") == "test")
    train_s, (test_s,), stats = ml.standardize(train, [test], FEATURES)
    return ml.assemble(train_s, FEATURES).cache(), ml.assemble(test_s, FEATURES).cache(), stats


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns, outcomes = _inputs(spark, tables_dir)
    labels = fr.trusted_outcomes(outcomes).select("transaction_id", "label")
    labels = labels.join(fr.unique_transactions(txns).select("transaction_id"), "transaction_id", "left_semi")
    return fr.split_labels(labels)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the transaction amount as a fraud score against trusted labels."""
    txns, outcomes = _inputs(spark, tables_dir)
    examples = fr.labelled(txns, outcomes).filter(F.col("amount").isNotNull())
    return ml.auc(examples, "amount", "label")


def model_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the ensemble and report every member, the soft vote and the
    stacked model on the test split.

    The ensemble is saved as one model, the stacked model beside it. That one
    learns from out-of-fold member probabilities: each training row is scored
    by members fitted on the other fold.
    """
    examples = _examples(spark, tables_dir)
    train, test = (examples.filter(F.col("split") == part) for part in ("train", "test"))
    out = run_dir(spark, "model_training")
    fold = F.abs(F.xxhash64("transaction_id")) % 2
    # The ensembles don't depend on each other, so they are fitted side by side.
    with ThreadPoolExecutor(3) as pool:
        parts = [train, *(train.filter(fold != k) for k in (0, 1))]
        ensemble, *other_folds = pool.map(lambda rows: en.fit_ensemble(rows, FEATURES), parts)
    store = en.ModelStore(spark, f"{out}/models")
    version = store.save(ensemble)
    store.decide(version, "deploy")
    names = list(ml.base_learners())

    def member_scores(ensemble: PipelineModel, rows: DataFrame) -> DataFrame:
        scored = ensemble.transform(rows)
        for name in names:
            scored = ml.positive_probability(scored, f"p_{name}", f"p_{name}")
        return scored.select("transaction_id", "label", *(f"p_{n}" for n in names), F.col("fraud_probability").alias("p_soft_vote"))

    unseen = [member_scores(ml.stored(spark, model), train.filter(fold == k)) for k, model in enumerate(other_folds)]
    # Boosting reads its rows again for every tree, so the members score them once before it.
    unseen[0].unionByName(unseen[1]).write.parquet(f"{out}/out_of_fold")
    assembler = VectorAssembler(inputCols=[f"p_{n}" for n in names], outputCol="meta")
    booster = GBTClassifier(maxIter=50, maxDepth=3, labelCol="label", featuresCol="meta", seed=42)
    stacked = PipelineModel([assembler, booster.fit(assembler.transform(spark.read.parquet(f"{out}/out_of_fold")))])
    stacked.save(f"{out}/stacked")

    scored = ml.positive_probability(stacked.transform(member_scores(store.load(version), test)), name="p_stacked")
    scored.select("transaction_id", "label", *(f"p_{n}" for n in [*names, "soft_vote", "stacked"])).write.parquet(f"{out}/scores")
    scored = spark.read.parquet(f"{out}/scores")
    for name in [*names, "soft_vote", "stacked"]:
        report = ml.classification_report(scored, f"p_{name}", "label", name)
        report.withColumns({"report_time": F.current_timestamp(), "model_type": F.lit("fraud_ensemble")}).write.mode("append").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").drop("report_time", "model_type")


def saved_ensemble_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A work list for investigators: the saved ensemble's score of every transaction without a trusted outcome."""
    transactions = _transactions(spark, tables_dir)
    version, ensemble = deployed_ensemble(spark, tables_dir, transactions.filter(F.col("label").isNotNull()))
    scored = ensemble.transform(transactions.filter(F.col("label").isNull()))
    sent = fr.unique_transactions(_inputs(spark, tables_dir)[0]).select("transaction_id", "user_id", "merchant_id", "amount")
    p = F.col("fraud_probability")
    return scored.select("transaction_id", "fraud_probability").join(sent, "transaction_id").select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "fraud_probability",
        (p > 0.5).cast("int").alias("is_fraud"),
        (2 * F.abs(p - 0.5)).alias("confidence"),
        F.when(p < 0.3, "low").when(p < 0.7, "medium").otherwise("high").alias("risk_level"),
        F.lit(version).alias("model_version"),
    )


def _trial(spark: SparkSession, model: PipelineModel, live: DataFrame, out: str) -> dict:
    """Score live transactions in batches of equal time spans, timing each; returns what the decision needs."""
    hours = 24 // TRIAL_BATCHES
    times = []
    for first in range(0, 24, hours):
        batch = live.filter(F.hour(fr.TS).between(first, first + hours - 1))
        began = time.monotonic()
        model.transform(batch).select("transaction_id", "label", "fraud_probability", F.lit(first).alias("batch")).write.mode("append").parquet(out)
        times.append((first, (time.monotonic() - began) * 1000))
    scored = spark.read.parquet(out)
    rows = scored.groupBy("batch").agg(F.count("*").alias("rows"))
    latency = rows.join(F.broadcast(spark.createDataFrame(times, "batch int, ms double")), "batch").select(F.col("rows"), (F.col("ms") / F.col("rows")).alias("ms"))
    found = single_row(scored.agg(F.count("*").alias("trial_rows"), F.avg(F.isnull("fraud_probability").cast("double")).alias("error_rate")))
    return {
        **found.asDict(),
        "trial_auc": single_row(ml.auc(scored, "fraud_probability", "label"))["auc"],
        "p95_latency_ms": latency.agg(F.expr("percentile(ms, 0.95, rows)")).first()[0],
    }


def release_decision(production: dict, candidate: dict) -> str:
    """``keep`` production, ``roll_back`` to it after the trial, or ``deploy`` the candidate.

    A figure that is missing (None) speaks neither for nor against a model.
    """
    old, new = production["holdout_auc"], candidate["holdout_auc"]
    if old is None or new is None or new <= old:
        return "keep"
    old, new = production["trial_auc"], candidate["trial_auc"]
    worse = old is not None and new is not None and old - new > MOST_AUC_LOSS
    slow = candidate["p95_latency_ms"] is not None and candidate["p95_latency_ms"] > MOST_LATENCY_MS
    failing = candidate["error_rate"] is not None and candidate["error_rate"] > MOST_ERRORS
    return "roll_back" if worse or slow or failing else "deploy"


def release_model(spark: SparkSession, transactions: DataFrame, store: en.ModelStore, trial_day: str = TRIAL_DAY) -> DataFrame:
    """Fit a candidate on all examples before ``trial_day``, try it beside the deployed
    model on that day's transactions, and record the decision in ``store``.

    Without a deployed model, production is fitted on the examples up to the
    day before. A line per model tells what the decision rests on.
    """
    day = F.lit(trial_day).cast("timestamp")
    known = transactions.filter(F.col("label").isNotNull() & (F.col(fr.TS) < day))
    train, holdout = (known.filter(F.col("split") == part) for part in ("train", "test"))

    def saved(until: Column) -> tuple[str, int]:
        rows = train.filter(F.col(fr.TS) < until)
        return store.save(en.fit_ensemble(rows, FEATURES)), rows.count()

    deployed = store.deployed()
    ends = {"candidate": day} if deployed else {"production": day - F.expr("INTERVAL 1 DAY"), "candidate": day}
    # Neither model depends on the other, so they are fitted side by side.
    with ThreadPoolExecutor(len(ends)) as pool:
        fitted = dict(zip(ends, pool.map(saved, ends.values())))
    for name, (version, rows) in fitted.items():
        store.decide(version, "deploy" if name == "production" else "try", rows)
    versions = {"production": deployed} | {name: version for name, (version, _) in fitted.items()}
    live = transactions.filter(F.to_date(fr.TS) >= F.to_date(day)).withColumn(
        "_arm", F.when(F.pmod(F.xxhash64("transaction_id", F.lit(11)), F.lit(10)) == 0, "candidate").otherwise("production")
    )
    found = {}
    out = run_dir(spark, "model_trial")
    for name, version in versions.items():
        model = store.load(version)
        area = single_row(ml.auc(model.transform(holdout), "fraud_probability", "label"))["auc"]
        trial = _trial(spark, model, live.filter(F.col("_arm") == name), f"{out}/{name}")
        found[name] = {"training_rows": store.training_rows(version), "holdout_auc": area, **trial}
    decision = release_decision(found["production"], found["candidate"])
    store.decide(versions["candidate"], decision, found["candidate"]["training_rows"])
    columns = {
        "training_rows": "bigint", "holdout_auc": "double", "trial_rows": "bigint", "trial_auc": "double",
        "p95_latency_ms": "double", "error_rate": "double",
    }
    lines = [(name, *(figures[c] for c in columns), decision) for name, figures in found.items()]
    return spark.createDataFrame(lines, f"model string, {', '.join(f'{c} {t}' for c, t in columns.items())}, decision string")


def model_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain the fraud ensemble with the newest day, try it on live traffic, and deploy it or not."""
    store = en.ModelStore(spark, f"{run_dir(spark, 'model_release')}/models")
    return release_model(spark, _transactions(spark, tables_dir), store)


def train_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boost up to 100 trees and keep the count after which ten consecutive
    rounds brought no validation gain; report test AUC of that model."""
    examples = _examples(spark, tables_dir)
    train, test, _ = _scaled(examples)
    held = train.withColumn("_val", (F.abs(F.xxhash64("transaction_id", F.lit(7))) % 5) == 0)
    fit_rows, val_rows = held.filter(~F.col("_val")), held.filter(F.col("_val"))
    params = {"maxDepth": 5, "stepSize": 0.1, "labelCol": "label", "featuresCol": "features", "seed": 42}
    full = GBTClassifier(maxIter=100, **params).fit(fit_rows)
    losses = list(full.evaluateEachIteration(val_rows))
    best, best_round, waited = float("inf"), 1, 0
    for i, loss in enumerate(losses, start=1):
        if loss < best - 1e-12:
            best, best_round, waited = loss, i, 0
        else:
            waited += 1
            if waited >= 10:
                break
    model = full if best_round == len(losses) else GBTClassifier(maxIter=best_round, **params).fit(fit_rows)
    model.write().overwrite().save(f"{run_dir(spark, 'early_stopping')}/model")
    scored = ml.positive_probability(model.transform(test))
    area = ml.auc(scored, "_p", "label")
    return area.select(
        F.lit(best_round).cast("int").alias("rounds"),
        F.col("auc").alias("test_auc"),
        (F.col("positives") + F.col("negatives")).cast("long").alias("test_rows"),
    )


def elastic_net_step(w: np.ndarray, slope: np.ndarray, curvature: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The minimum of the quadratic model around ``w`` plus the penalties
    ``l1 |v| + l2 v^2 / 2``, by coordinate descent; the few coefficients are local."""
    v = w.copy()
    for _ in range(1000):
        before = v.copy()
        for j in range(len(v)):
            rest = slope[j] + curvature[j] @ (v - w) - curvature[j, j] * (v[j] - w[j])
            target = curvature[j, j] * w[j] - rest
            v[j] = np.sign(target) * max(abs(target) - l1[j], 0.0) / max(curvature[j, j] + l2[j], 1e-12)
        if np.max(np.abs(v - before)) < 1e-10:
            break
    return v


def update_logistic(
    rows: DataFrame, features: Sequence[str], w: np.ndarray, reg: float, l1_ratio: float, max_iter: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Elastic-net logistic regression on ``rows`` (features and ``label``), starting from ``w`` (intercept first).

    Each Newton step takes loss, slope and curvature from one distributed
    aggregate, and is halved while it raises the loss. The intercept isn't
    penalised, but for a trace that keeps it finite where only one class occurs.
    """
    k = len(features) + 1
    free = np.arange(k) == 0
    l1 = np.where(free, 0.0, reg * l1_ratio)
    l2 = np.where(free, 1e-6, reg * (1 - l1_ratio))
    xs = [F.lit(1.0), *map(F.col, features)]

    def measured(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # As one array the coefficients aren't part of the generated code, which then serves all steps.
        products = F.zip_with(F.lit(w.tolist()), F.array(*(x.cast("double") for x in xs)), lambda c, x: c * x)
        margin = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        scored = rows.select(*features, "label", margin.alias("_m")).withColumn("_p", 1 / (1 + F.exp(-F.col("_m"))))
        loss = F.avg(F.log1p(F.exp(-F.abs("_m"))) + F.greatest("_m", F.lit(0.0)) - F.col("label") * F.col("_m")).alias("loss")
        spread = F.col("_p") * (1 - F.col("_p"))
        slopes = [F.avg((F.col("_p") - F.col("label")) * x).alias(f"g{a}") for a, x in enumerate(xs)]
        curves = [F.avg(spread * xs[a] * xs[b]).alias(f"h{a}_{b}") for a in range(k) for b in range(a, k)]
        found = {name: value or 0.0 for name, value in single_row(scored.agg(loss, *slopes, *curves)).asDict().items()}
        curvature = np.array([[found[f"h{min(a, b)}_{max(a, b)}"] for b in range(k)] for a in range(k)])
        return found["loss"] + l1 @ np.abs(w) + l2 @ w**2 / 2, np.array([found[f"g{a}"] for a in range(k)]), curvature

    loss, slope, curvature = measured(w)
    for _ in range(max_iter):
        step = elastic_net_step(w, slope, curvature, l1, l2) - w
        while np.max(np.abs(step)) > tolerance * (1 + np.max(np.abs(w))):
            now = measured(w + step)
            if now[0] <= loss:
                break
            step /= 2
        else:
            break
        w, (loss, slope, curvature) = w + step, now
    return w


def online_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update an elastic-net logistic model day by day, starting from the
    coefficients of the day before; each day's examples are first scored by
    the model so far (auc_before). Every day's model is kept with the last day
    it has seen. Features are scaled by the first day's mean and deviation, so
    no model knows later days.
    """
    examples = _examples(spark, tables_dir).withColumn("day", F.to_date(fr.TS))
    days = [r["day"] for r in examples.select("day").distinct().orderBy("day").collect()]
    _, (scaled,), _ = ml.standardize(examples.filter(F.col("day") == F.lit(days[0] if days else None)), [examples], FEATURES)
    by_day = scaled.cache()
    models = [np.zeros(len(FEATURES) + 1)]
    for day in days:
        models.append(update_logistic(by_day.filter(F.col("day") == F.lit(day)), FEATURES, models[-1], reg=1e-4, l1_ratio=0.15))
    kept = [(n, day, w.tolist()) for n, (day, w) in enumerate(zip(days, models[1:]))]
    spark.createDataFrame(kept, "version int, trained_through date, coefficients array<double>").write.mode("overwrite").parquet(
        f"{run_dir(spark, 'online_logistic')}/models"
    )
    prior = spark.createDataFrame([(day, w.tolist()) for day, w in zip(days, models)], "day date, _w array<double>")
    joined = by_day.join(F.broadcast(prior), "day")
    margin = F.col("_w")[0] + sum(F.col("_w")[j + 1] * F.col(c) for j, c in enumerate(FEATURES))
    scored = joined.withColumn("_score", F.when(F.col("day") != F.lit(days[0] if days else None), margin))
    counts = by_day.groupBy("day").agg(F.count("*").alias("day_rows"))
    areas = ml.auc(scored, "_score", "label", ["day"]).select("day", F.col("auc").alias("auc_before"))
    # A row per day.
    cumulative = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.join(areas, "day", "left").select(
        "day", "day_rows", F.sum("day_rows").over(cumulative).alias("rows_seen"), "auc_before"
    )


def isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit an isolation forest on the training split and flag test rows whose
    score falls below the training rows' 5% quantile (lower is more anomalous)."""
    examples = _examples(spark, tables_dir)
    train = examples.filter(F.col("split") == "train")
    test = examples.filter(F.col("split") == "test")
    forest = iforest.fit(train, FEATURES)
    forest_path = f"{run_dir(spark, 'isolation_forest')}/forest"
    forest.write.mode("overwrite").parquet(forest_path)
    forest = spark.read.parquet(forest_path)
    train_scored = iforest.score(train.select(*FEATURES), forest, FEATURES).withColumn("_s", -F.col("anomaly_score"))
    cut = single_row(exact_quantiles(train_scored, "_s", {"cut": 0.05}))["cut"]
    test_scored = iforest.score(test.select("transaction_id", *FEATURES), forest, FEATURES)
    return test_scored.select(
        "transaction_id",
        (-F.col("anomaly_score")).alias("anomaly_score"),
        F.coalesce(-F.col("anomaly_score") < F.lit(cut), F.lit(False)).alias("is_anomaly"),
    )


def _explained(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Shapley contributions of the first boosted member for every test row.

    The model sees only the levels of the features, so rows of equal levels
    have the same contributions, which are computed once.
    """
    examples = _examples(spark, tables_dir)
    train, test = (examples.filter(F.col("split") == part) for part in ("train", "test"))
    _, ensemble = deployed_ensemble(spark, tables_dir, examples)
    scaling, booster = en.member(ensemble, "gbt_1").stages
    chosen = train.orderBy(F.xxhash64("transaction_id", F.lit(42)), "transaction_id").limit(BACKGROUND_ROWS)
    background = [[r[c] for c in FEATURES] for r in scaling.with_levels(chosen).collect()]
    rows = scaling.with_levels(test).select("transaction_id", F.struct(*FEATURES).alias("levels"))
    # Few rows, but each is scored a thousand times.
    different = rows.select("levels").distinct().repartition(4 * spark.sparkContext.defaultParallelism)
    model = PipelineModel([VectorAssembler(inputCols=FEATURES, outputCol="features"), booster])
    contributions = ml.shapley_contributions(
        different.select("levels", "levels.*"), model, FEATURES, background, id_col="levels", prob_col="p_gbt_1"
    )
    path = f"{run_dir(spark, 'explanations')}/contributions"
    rows.join(contributions, "levels").drop("levels").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), test


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test transaction and feature, its Shapley contribution; writes the
    mean absolute contribution per feature as a summary."""
    contributions, _ = _explained(spark, tables_dir)
    summary = contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    summary.write.mode("overwrite").parquet(f"{run_dir(spark, 'explanations')}/summary")
    return contributions


def importance_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of each feature in the total absolute contribution."""
    contributions, test = _explained(spark, tables_dir)
    weeks = test.select("transaction_id", F.to_date(F.date_trunc("week", fr.TS)).alias("week_start"))
    joined = contributions.join(weeks, "transaction_id")
    # A row per week and feature.
    per = joined.groupBy("week_start", "feature").agg(F.sum(F.abs("contribution")).alias("_a"))
    per = per.withColumn("_t", F.sum("_a").over(Window.partitionBy("week_start")))
    out = per.join(weeks.groupBy("week_start").agg(F.count("*").alias("transactions")), "week_start")
    return out.select(
        "week_start",
        "feature",
        F.coalesce(F.try_divide(F.col("_a"), F.col("_t")), F.lit(0.0)).alias("share"),
        F.col("transactions").cast("long").alias("transactions"),
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion (logistic) against challenger (random forest) on a 10/90
    traffic split of the test transactions by hashed id; roll back when the
    challenger's AUC trails the champion's by more than 0.01."""
    examples = _examples(spark, tables_dir)
    train, test, _ = _scaled(examples)
    champion = ml.stored(spark, ml.fit_logistic(train.drop("features"), FEATURES))
    forest = RandomForestClassifier(numTrees=50, maxDepth=8, labelCol="label", featuresCol="features", seed=42)
    challenger = ml.stored(spark, PipelineModel([forest.fit(train)]))
    arm = F.when(F.abs(F.xxhash64("transaction_id", F.lit(11))) % 100 < 10, "challenger").otherwise("champion")
    routed = test.withColumn("arm", arm)
    champ = ml.positive_probability(champion.transform(routed.filter(F.col("arm") == "champion").drop("features")))
    chall = ml.positive_probability(challenger.transform(routed.filter(F.col("arm") == "challenger")))
    cols = ["transaction_id", "label", "arm", "_p"]
    served = champ.select(*cols).unionByName(chall.select(*cols))
    areas = ml.auc(served, "_p", "label", ["arm"])
    conf = served.groupBy("arm").agg(
        F.count("*").alias("rows"),
        F.avg(((F.col("_p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
    )
    per_arm = conf.join(areas.select("arm", "auc"), "arm", "left")
    gap = single_row(
        per_arm.agg(
            F.max(F.when(F.col("arm") == "champion", F.col("auc"))).alias("champion"),
            F.max(F.when(F.col("arm") == "challenger", F.col("auc"))).alias("challenger"),
        )
    )
    rollback = (
        gap["champion"] is not None and gap["challenger"] is not None and gap["champion"] - gap["challenger"] > 0.01
    )
    return per_arm.select(
        "arm",
        F.when(F.col("arm") == "champion", "logistic_regression").otherwise("random_forest").alias("model"),
        F.col("rows").cast("long").alias("rows"),
        "auc",
        "accuracy",
        F.lit(rollback).alias("rollback"),
    )
