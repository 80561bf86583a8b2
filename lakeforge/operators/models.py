"""Model training, scoring and evaluation on Spark ML.

Metrics are exact and distributed: AUC is a rank sum over scores grouped
and range-partitioned (no single-task sort), confusion counts are one
aggregate. Feature scaling uses the training split's mean and population
deviation. Shapley explanations evaluate the model on every coalition of the
six features against a small fixed background set, by expanding each row
with literal arrays (no join) and averaging per coalition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.sequence import DAY_US, with_trailing_sums
from lakeforge.operators.stats import merge_single_rows, single_row
from lakeforge.session import run_dir

TS = "transaction_timestamp"

# The six training inputs, in the order the saved pipeline expects them.
TRAINING_FEATURES = ("amount", "user_count_24h", "user_mean_24h", "amount_vs_mean", "velocity", "hour")


def training_features(labelled: DataFrame, history: DataFrame) -> DataFrame:
    """Per labelled transaction: amount (NULL as 0), count and mean amount of
    the card holder's transactions in the previous 24 hours (not itself),
    amount / that mean (0 without a mean), count / 24 and hour of day.

    ``history`` holds all distinct transactions; ``labelled`` the examples
    (transaction_id, label).
    """
    amount_value = F.col("amount").cast("double")
    framed = with_trailing_sums(
        history,
        ["user_id"],
        TS,
        DAY_US,
        {"_n0": F.lit(1), "_sum": amount_value, "_k": F.when(amount_value.isNotNull(), F.lit(1))},
        include_current=False,
    ).withColumns({"_n": F.coalesce(F.col("_n0"), F.lit(0)), "_mean": F.try_divide(F.col("_sum"), F.col("_k"))})
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    mean = F.col("_mean")
    feats = framed.select(
        "transaction_id",
        "user_id",
        TS,
        amount.alias("amount"),
        F.col("_n").cast("double").alias("user_count_24h"),
        F.coalesce(mean, F.lit(0.0)).alias("user_mean_24h"),
        F.when(mean.isNull() | (mean == 0), F.lit(0.0)).otherwise(amount / mean).alias("amount_vs_mean"),
        (F.col("_n") / 24.0).alias("velocity"),
        F.hour(TS).cast("double").alias("hour"),
    )
    return feats.join(labelled, "transaction_id")


def standardize(train: DataFrame, others: Sequence[DataFrame], features: Sequence[str]):
    """Centre and scale by the training split's mean and population deviation."""
    stats = single_row(
        train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    )

    def apply(df: DataFrame) -> DataFrame:
        cols = {}
        for c in features:
            m, s = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
            cols[c] = (F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.col(c) - F.lit(m)
        return df.withColumns(cols)

    return apply(train), [apply(o) for o in others], stats


def positive_probability(predictions: DataFrame, column: str = "probability", name: str = "_p") -> DataFrame:
    """The positive-class probability as a double column."""
    return predictions.withColumn(name, vector_to_array(F.col(column))[1])


def stored(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """``model`` as it loads after saving, without the summaries of its training.

    A summary holds the session, which can't be sent to executors any more once
    it has observed the metrics of a query.
    """
    path = f"{run_dir(spark, 'fitted_models')}/model"
    model.save(path)
    return PipelineModel.load(path)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str = "label", **params) -> PipelineModel:
    """A saved-able pipeline: assemble the features in order, then logistic regression."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=params.pop("maxIter", 100), **params)
    return Pipeline(stages=[assembler, lr]).fit(train.fillna(0.0, subset=list(features)))


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def base_learners(seed: int = 42) -> dict:
    """The ensemble's members: three boosted-tree models and a random forest."""
    common = {"labelCol": "label", "featuresCol": "features", "seed": seed}
    return {
        "gbt_1": GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.1, **common),
        "gbt_2": GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.1, featureSubsetStrategy="sqrt", **common),
        "gbt_3": GBTClassifier(
            maxIter=100, maxDepth=5, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="0.8", **common
        ),
        "random_forest": RandomForestClassifier(numTrees=100, maxDepth=10, **common),
    }


def soft_vote(columns: Sequence[str], weights: Sequence[float] | None = None) -> Column:
    """Weighted mean of member probabilities (equal weights by default)."""
    weights = list(weights) if weights is not None else [1.0] * len(columns)
    total = sum(weights)
    return sum(F.lit(w / total) * F.col(c) for w, c in zip(weights, columns))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


# ---------------------------------------------------------------------------
# Metrics


def running_before(df: DataFrame, order: str, value: str, name: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: per group, the sum of ``value`` over rows with a smaller
    ``order`` (unique within a group). Range-partitioned: each task sums its
    own range and adds the group's totals of the ranges before it."""
    groups = list(groups)
    spark = df.sparkSession
    from lakeforge.session import shared_dir

    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *groups, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid", *groups).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_in", F.coalesce(F.sum(value).over(w), F.lit(0)))
    keyed = offsets.select(F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_off")
    on = F.col("_pid") == F.col("_o_pid")
    for g in groups:
        on = on & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = inner.join(keyed, on).select(*inner.columns, "_off")
    return joined.withColumn(name, F.col("_in") + F.col("_off")).drop("_pid", "_in", "_off")


def auc(df: DataFrame, score: str, label: str, groups: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve (ties count half), positives and
    negatives, per group when ``groups`` are given."""
    groups = list(groups)
    per_score = (
        df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*groups, F.col(score).cast("double").alias("_s"))
        .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    )
    ranked = running_before(per_score, "_s", "_neg", "_neg_below", groups)
    totals = ranked.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
    )
    return totals.select(
        *groups,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("_wins") / (F.col("positives") * F.col("negatives")))
        .cast("double")
        .alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
    )


def classification_report(df: DataFrame, prob: str, label: str, model: str) -> DataFrame:
    """AUC and thresholded (0.5) accuracy, precision, recall, F1 on one split."""
    from lakeforge.operators.fraud import confusion

    conf = confusion((F.col(prob) > 0.5).cast("int"), F.col(label), df)
    area = auc(df, prob, label).select("auc")
    rows = df.agg(F.count("*").alias("test_rows"))
    return merge_single_rows(conf, area, rows).select(
        F.lit(model).alias("model"), "auc", "accuracy", "precision", "recall", "f1", F.col("test_rows").cast("long")
    )


# ---------------------------------------------------------------------------
# Shapley explanations


def shapley_contributions(
    rows: DataFrame,
    model: PipelineModel,
    features: Sequence[str],
    background: Sequence[Sequence[float]],
    id_col: str = "transaction_id",
    prob_col: str = "probability",
) -> DataFrame:
    """Exact interventional Shapley values of the model's positive probability.

    Each row is expanded to every (coalition, background row) pair through
    two literal arrays; the model scores the hybrids, and one group-by sums
    them by their Shapley weights into per-feature contributions. ``base_value`` is the mean probability
    over the background rows (the empty coalition).
    """
    features = list(features)
    m = len(features)
    masks = list(range(2**m))
    coalitions = F.array(*[F.lit(k) for k in masks])
    bg = F.array(*[F.array(*[F.lit(float(v)) for v in b]) for b in background])
    expanded = rows.select(
        id_col, *[F.col(c).cast("double").alias(c) for c in features], F.explode(coalitions).alias("_mask")
    ).select("*", F.explode(bg).alias("_bg"))
    hybrid = expanded.select(
        id_col,
        "_mask",
        *[
            F.when(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).otherwise(F.col("_bg")[i]).alias(c)
            for i, c in enumerate(features)
        ],
    )
    scored = positive_probability(model.transform(hybrid), prob_col, "_p")
    # A coalition counts for each member and against each other feature, by the Shapley weight of its size.
    def weight(mask: int, i: int) -> float:
        inside, size = mask >> i & 1, mask.bit_count()
        orders = math.factorial(size - inside) * math.factorial(m - size - 1 + inside) / math.factorial(m)
        return (orders if inside else -orders) / len(background)

    totals = scored.groupBy(id_col).agg(
        F.avg(F.when(F.col("_mask") == 0, F.col("_p"))).alias("base_value"),
        *[F.sum(F.col("_p") * F.lit([weight(mask, i) for mask in masks])[F.col("_mask")]).alias(c) for i, c in enumerate(features)],
    )
    contributions = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("contribution")) for c in features])
    return totals.select(id_col, "base_value", F.explode(contributions).alias("_c")).select(
        id_col, "_c.feature", "_c.contribution", "base_value"
    )
