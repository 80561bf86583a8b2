"""Text quality learned by comparing documents in pairs.

The Bradley-Terry model gives each document a worth such that one document
beats another with the logistic probability of the difference. With a worth
that is linear in text features, fitting preference pairs is logistic
regression on feature differences. Every good document is compared with every
bad one: what a document contributes depends on the others only through how
their worths are spread, which a small table holds. The share of good labels then
fixes the quantile of the worth above which a document counts as good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import Block, blocks
from lakeforge.operators.keys import join_lookup
from lakeforge.operators.stats import exact_quantiles, single_row

#: Steps of the descent; each goes over all labelled documents twice.
STEPS = 40
#: Worths at which the spread of the documents is kept; those beyond count as the outermost.
_WORTHS = np.linspace(-30, 30, 1501)

#: Byte groups whose shares are features: ASCII characters one by one, then UTF-8 lead and trailing bytes.
_GROUPS = 128 + 2
_GROUP = np.concatenate([np.arange(128), np.full(64, 128), np.full(64, 129)])
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_COUNTS = ("words", "repeats", "near_repeats", "mixed", "symbols", "long", "capital", "lines", "bytes")


def _counts(block: Block) -> np.ndarray:
    """Additive counts per text of a block: byte groups, then ``_COUNTS``."""
    n, bytes_of = len(block.rows), np.diff(block.bounds)
    text = np.repeat(np.arange(n), bytes_of)
    shares = np.bincount(text * _GROUPS + _GROUP[block.raw], minlength=n * _GROUPS).reshape(n, _GROUPS)
    if not len(block.starts):
        return np.hstack([shares, np.zeros((n, len(_COUNTS)))])
    h, owner = block.hashes, block.owner
    same = np.zeros((2, len(h)), bool)
    same[0, 1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
    same[1, 2:] = (h[2:] == h[:-2]) & (owner[2:] == owner[:-2])
    letters = np.add.reduceat(_LETTER[block.raw], block.starts, dtype=np.int64)
    lower = np.add.reduceat((block.raw == block.data) & _LETTER[block.raw], block.starts, dtype=np.int64)
    of_words = [
        np.ones(len(h)), same[0], same[1], (letters > 0) & (block.lengths - letters > 2), letters == 0,
        block.lengths > 15, (letters > 1) & (lower == 0),
    ]
    counted = [np.bincount(owner, w, minlength=n) for w in of_words]
    return np.column_stack([shares, *counted, shares[:, 10], bytes_of])


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; a text without words gives zeros."""
    counts = np.zeros((len(texts), _GROUPS + len(_COUNTS)))
    for block in blocks(texts):
        np.add.at(counts, block.rows, _counts(block))
    words, size = counts[:, [_GROUPS]], counts[:, [-1]]
    of_bytes = counts[:, :_GROUPS] / np.maximum(size, 1)
    of_words = counts[:, _GROUPS + 1 : -1] / np.maximum(words, 1)
    whole = np.hstack([np.log1p(words), np.log1p(size) - np.log1p(words)])
    shares = np.hstack([of_bytes, of_words])
    return np.hstack([shares, np.sqrt(shares), whole, whole**2]).astype(np.float32) * (words > 0)


@dataclass
class Ranking:
    """Worth = (features - mean) / spread . weights; documents at or above ``cut`` count as good."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def worth(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -5, 5) @ self.weights


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (features, whether good) over all documents; every task sends one vector."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                features = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(batch.num_rows, -1)
                found = measure(features, batch["good"].to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.astype(float)]})

    return np.sum([r["total"] for r in rows.mapInArrow(of_task, "total array<double>").collect()], axis=0)


def _spread(worth: np.ndarray) -> np.ndarray:
    """How many documents lie at each of ``_WORTHS``; one between two of them counts for both in part."""
    place = np.clip((worth - _WORTHS[0]) / (_WORTHS[1] - _WORTHS[0]), 0, len(_WORTHS) - 1.001)
    below = place.astype(int)
    part = place - below
    return np.bincount(below, 1 - part, len(_WORTHS)) + np.bincount(below + 1, part, len(_WORTHS))


def rank(rows: DataFrame, steps: int = STEPS) -> Ranking:
    """Fit worths to all pairs of a good and a bad document among ``rows`` (good, features)."""
    n, *sums = np.split(_total(rows, lambda x, good: np.hstack([len(x), x.sum(0, float), np.square(x, dtype=float).sum(0)])), [1])
    mean, square = np.split(sums[0] / n, 2)
    model = Ranking(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-4, np.zeros(len(mean)))
    # The chance that a document of the column's worth beats one of the row's.
    beats = 0.5 + 0.5 * np.tanh(0.5 * (_WORTHS[None, :] - _WORTHS[:, None]))

    def slope() -> np.ndarray:
        def spreads(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            worth = model.worth(x)
            return np.hstack([_spread(worth[good]), _spread(worth[~good])])

        good, bad = np.split(_total(rows, spreads), 2)
        # How likely a good document loses, and a bad one wins, at each worth.
        loses, wins = beats @ (bad / bad.sum()), (good / good.sum()) @ beats

        def pulls(x: np.ndarray, is_good: np.ndarray) -> np.ndarray:
            worth = model.worth(x)
            pull = np.where(is_good, -np.interp(worth, _WORTHS, loses) / good.sum(), np.interp(worth, _WORTHS, wins) / bad.sum())
            return pull @ np.clip((x - model.mean) / model.spread, -5, 5)

        return _total(rows, pulls) + 1e-4 * model.weights

    least = 2 / len(mean)
    now, step = slope(), least
    for _ in range(steps):
        move = -step * now
        model.weights = model.weights + move
        before, now = now, slope()
        turn = now - before
        # The length that fits the curvature met on the last step.
        step = max(least, move @ turn / max(turn @ turn, 1e-30))
        if np.abs(now).max() < 1e-5:
            break
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text") -> Ranking:
    """Rank all labelled documents and cut at the quantile that the share of good labels sets.

    Without labelled documents of both classes nothing can be ranked: all
    texts then score 1 if the known labels are good, else 0.
    """

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in text_features(texts)], pa.binary())

    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(id).alias("_id"), F.col(label).cast("int").alias("good"))
    # Labels are small beside the texts, which therefore stay where they are while memory allows.
    texts = join_lookup(docs.select(F.col(id).alias("_key"), F.col(text).alias("text")), known, F.col("_key") == F.col("_id"))
    rows = texts.select("good", features("text").alias("features")).persist()
    try:
        classes = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
        if len(classes) < 2:
            size = text_features(pa.array([""])).shape[1]
            return Ranking(np.zeros(size), np.ones(size), np.zeros(size), cut=-30.0 if 1 in classes else 30.0)
        model = rank(rows)

        @F.arrow_udf("double")
        def worth(features: pa.Array) -> pa.Array:
            return pa.array(model.worth(np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(len(features), -1)))

        bad = classes[0] / (classes[0] + classes[1])
        model.cut = single_row(exact_quantiles(rows.select(worth("features").alias("worth")), "worth", {"cut": bad}))["cut"]
        return model
    finally:
        rows.unpersist()


def with_quality(docs: DataFrame, model: Ranking, text: str = "text", name: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Add a score from 0 to 1 that reaches ``threshold`` where the worth reaches
    the model's cut. Texts without words (NULL included) have the worth of zero features."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        above = model.worth(text_features(texts)).astype(float) - model.cut
        return pa.array(1 / (1 + (1 / threshold - 1) * np.exp(-np.clip(above, -30, 30))))

    return docs.withColumn(name, score(F.col(text)))
