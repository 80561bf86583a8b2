"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting: every tree grows on its own sample of ``sample_size`` rows. A
Bernoulli sample of the table (a few sample sizes per tree) is spread to the
trees with a seeded hash, each tree keeps its first ``sample_size`` rows by
that hash, and ``applyInPandas`` grows one tree per group. The forest is a
small table of nodes (at most ``trees`` x (2 x sample_size - 1) rows), so it
is broadcast to the scoring tasks, which walk every tree for a whole Arrow
batch at once with NumPy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators.stats import exact_quantiles, single_row

NODE_SCHEMA = (
    "tree int, node int, feature int, split double, left int, right int, size long, leaf boolean"
)


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(points: np.ndarray, rng: np.random.Generator, limit: int):
    """Nodes of one isolation tree as tuples (node, feature, split, left, right, size, leaf)."""
    nodes = []
    stack = [(0, np.arange(len(points)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = points[idx]
        if depth >= limit or len(idx) <= 1:
            nodes.append((node, -1, 0.0, -1, -1, len(idx), True))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes.append((node, -1, 0.0, -1, -1, len(idx), True))
            continue
        f = int(rng.choice(candidates))
        split = float(rng.uniform(lo[f], hi[f]))
        left_mask = sub[:, f] < split
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((node, f, split, left, right, len(idx), False))
        stack.append((left, idx[left_mask], depth + 1))
        stack.append((right, idx[~left_mask], depth + 1))
    return nodes


def tree_samples(df: DataFrame, features: Sequence[str], trees: int, sample_size: int, seed: int) -> DataFrame:
    """Up to ``sample_size`` random rows for each tree, drawn for each tree anew."""
    n = single_row(df.agg(F.count("*").alias("n")))["n"]
    # About four times the rows needed, so that hardly any tree gets too few.
    share = int(min(1.0, 4.0 * sample_size / max(n, 1)) * (1 << 62))
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features]).withColumn("_row", F.monotonically_increasing_id())

    def drawn(tree: Column) -> Column:
        return F.pmod(F.xxhash64("_row", tree, F.lit(seed)), F.lit(1 << 62)) < F.lit(share)

    spread = rows.withColumn("tree", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), drawn)))
    w = Window.partitionBy("tree").orderBy(F.xxhash64("_row", "tree", F.lit(seed)))
    return spread.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample_size).drop("_rn")


def fit(
    df: DataFrame,
    features: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Grow the forest; returns its node table (small, bounded by trees x sample size)."""
    features = list(features)
    chosen = tree_samples(df, features, trees, sample_size, seed)
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed + tree)
        points = pdf[features].to_numpy(dtype=float)
        rows = _grow(points, rng, limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "split", "left", "right", "size", "leaf"])
        out.insert(0, "tree", tree)
        return out

    return chosen.select("tree", *features).groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def score(df: DataFrame, forest: DataFrame, features: Sequence[str], sample_size: int = 256) -> DataFrame:
    """Add ``anomaly_score`` in (0, 1]: higher means isolated sooner (more anomalous)."""
    features = list(features)
    nodes = forest.toPandas()
    c_n = average_path(sample_size)
    trees = []
    for _, t in nodes.groupby("tree"):
        t = t.sort_values("node")
        size = int(t["node"].max()) + 1
        feat = np.full(size, -1, dtype=np.int64)
        split = np.zeros(size)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        adj = np.zeros(size)
        idx = t["node"].to_numpy()
        feat[idx] = t["feature"].to_numpy()
        split[idx] = t["split"].to_numpy()
        left[idx] = t["left"].to_numpy()
        right[idx] = t["right"].to_numpy()
        adj[idx] = [average_path(s) if leaf else 0.0 for s, leaf in zip(t["size"], t["leaf"])]
        trees.append((feat, split, left, right, adj))
    out_schema = T.StructType([*df.schema.fields, T.StructField("anomaly_score", T.DoubleType())])

    def walk(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            for feat, split, left, right, adj in trees:
                node = np.zeros(len(pdf), dtype=np.int64)
                depth = np.zeros(len(pdf))
                active = feat[node] >= 0
                while active.any():
                    rows = np.flatnonzero(active)
                    f = feat[node[rows]]
                    go_left = x[rows, f] < split[node[rows]]
                    node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
                    depth[rows] += 1
                    active = feat[node] >= 0
                total += depth + adj[node]
            mean_path = total / max(len(trees), 1)
            pdf = pdf.copy()
            pdf["anomaly_score"] = np.power(2.0, -mean_path / c_n) if c_n > 0 else 0.5
            yield pdf

    return df.mapInPandas(walk, out_schema)


def flag_anomalies(
    df: DataFrame, forest: DataFrame, features: Sequence[str] | None = None, contamination: float = 0.05
) -> DataFrame:
    """Score rows and flag the ``contamination`` share with the highest scores.

    The cut is the exact (1 - contamination) quantile of the scores, so ties
    at the cut may flag slightly more rows.
    """
    feats = list(features) if features else ["amount", "hour"]
    scored = score(df, forest, feats)
    cut_row = single_row(exact_quantiles(scored, "anomaly_score", {"cut": 1.0 - contamination}))
    cut = cut_row["cut"] if cut_row else None
    return scored.withColumn("is_anomaly", F.coalesce(F.col("anomaly_score") >= F.lit(cut), F.lit(False)))


def amount_hour_features(txns: DataFrame) -> DataFrame:
    """Amount (missing amounts read as the mean amount) and hour of day."""
    mean = single_row(txns.agg(F.avg("amount").alias("m")))["m"]
    return txns.select(
        "transaction_id",
        F.coalesce(F.col("amount"), F.lit(mean)).cast("double").alias("amount"),
        F.hour("transaction_timestamp").cast("double").alias("hour"),
    )
