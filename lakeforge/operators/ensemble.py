"""A fraud ensemble that is one Spark ML model: feature scaling, the members and
their vote are stages of a pipeline, which saves and loads as a whole."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.models import base_learners
from lakeforge.operators.stats import single_row
from lakeforge.session import checkpointed, shared_dir
from lakeforge.sources.tables import path_exists


#: Levels of a feature that trees tell apart, the learners' default.
LEVELS = 32
#: Values of a feature, evenly spread over the training rows, between which its cuts are chosen.
CUT_VALUES = 10_000


def level_cuts(values: Sequence[float], levels: int = LEVELS) -> list[float]:
    """Cuts between ``values``: all if there are few enough, else those nearest to even shares, as Spark's trees place them."""
    counts = sorted(Counter(values).items())
    if len(counts) <= levels:
        return [(value + following) / 2 for (value, _), (following, _) in zip(counts, counts[1:])]
    cuts: list[float] = []
    share = len(values) / levels
    below = 0
    for (value, count), (following, more) in zip(counts, counts[1:]):
        below += count
        target = share * (len(cuts) + 1)
        if abs(below - target) < abs(below + more - target):
            cuts.append((value + following) / 2)
    return cuts[: levels - 1]


class Standardizer(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Put columns, in order, into a vector of levels: each column less its mean and divided by its
    deviation, then the number of cuts that it reaches. NULL counts as 0."""

    means: Param[list[float]] = Param(Params._dummy(), "means", "mean of each column", TypeConverters.toListFloat)
    deviations: Param[list[float]] = Param(Params._dummy(), "deviations", "deviation of each column", TypeConverters.toListFloat)
    cuts: Param[list[list[float]]] = Param(Params._dummy(), "cuts", "ascending cuts of each scaled column", TypeConverters.toList)

    @classmethod
    def fitted(cls, train: DataFrame, columns: Sequence[str], output: str = "features") -> Standardizer:
        """Means, population deviations and cuts of ``train``; a constant column is only centred."""
        numbers = single_row(train.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop)]))
        means, deviations = ([float(numbers[f"{f}_{c}"] or 0) for c in columns] for f in ("avg", "stddev_pop"))
        scaling = cls()._set(inputCols=list(columns), outputCol=output, means=means, deviations=[d or 1.0 for d in deviations])
        # Of few rows every value counts.
        rows = train.count()
        steps = min(rows, CUT_VALUES)
        quantiles = train.select(scaling._scaled()).approxQuantile(
            list(columns), [(n + 0.5) / steps for n in range(steps)], 0.0 if rows == steps else 0.0005
        )
        return scaling._set(cuts=[level_cuts(values) for values in quantiles])

    def _scaled(self) -> list[Column]:
        columns = zip(self.getInputCols(), self.getOrDefault("means"), self.getOrDefault("deviations"))
        return [((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - m) / d).alias(c) for c, m, d in columns]

    def with_levels(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with the level of each input column in place of its value."""
        columns = self.getInputCols()
        scaled, levels = ([f"_{kind}_{c}" for c in columns] for kind in ("scaled", "level"))
        # A column without cuts has one level, for which any cut will do.
        splits = [[-math.inf, *(cuts or [0.0]), math.inf] for cuts in self.getOrDefault("cuts")]
        bucketizer = Bucketizer(splitsArray=splits, inputCols=scaled, outputCols=levels, handleInvalid="keep")
        found = bucketizer.transform(dataset.withColumns(dict(zip(scaled, self._scaled()))))
        return found.withColumns({c: F.col(level) for c, level in zip(columns, levels)}).drop(*scaled, *levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        leveled = self.with_levels(dataset.withColumn("_given", F.struct(*columns)))
        return leveled.withColumns(
            {self.getOutputCol(): array_to_vector(F.array(*columns)), **{c: F.col("_given")[c] for c in columns}}
        ).drop("_given")


class SoftVote(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The mean of the members' probabilities of class 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        members = self.getInputCols()
        total = sum(vector_to_array(F.col(c))[1] for c in members)
        return dataset.withColumn(self.getOutputCol(), total / len(members))


#: Parts into which equal training rows are put, so members that learn from samples don't take all or none of them.
EQUAL_ROW_PARTS = 8
#: Training rows that a task goes through at each level of a tree; with fewer, starting tasks takes longer than their work.
TASK_ROWS = 50_000


def fit_ensemble(train: DataFrame, features: Sequence[str], label: str = "label") -> PipelineModel:
    """Fit scaling and all members. The model adds ``p_<member>``, a probability
    vector per member, and ``fraud_probability``, their vote.

    To a tree, rows of equal levels are the same. They are counted, and members
    learn from the different ones weighted by their number, which levels off
    where the rows go on growing.
    """
    scaling = Standardizer.fitted(train, features)
    parted = scaling.transform(train).select(label, "features", (F.rand(42) * EQUAL_ROW_PARTS).cast("int").alias("part"))
    # Saved before the members start, so they share rows that are ready.
    counted = checkpointed(parted.groupBy(label, "features", "part").agg(F.count("*").cast("double").alias("rows")))
    tasks = -(-counted.count() // TASK_ROWS) or 1
    scaled = counted.repartition(tasks).persist()
    scaled.count()
    learners = [
        learner.copy({
            learner.labelCol: label, learner.weightCol: "rows", learner.probabilityCol: f"p_{name}",
            learner.rawPredictionCol: f"raw_{name}", learner.predictionCol: f"class_{name}",
        })
        for name, learner in base_learners().items()
    ]
    # Members are independent jobs, so they share the cluster.
    with ThreadPoolExecutor(len(learners)) as pool:
        members = list(pool.map(lambda learner: learner.fit(scaled), learners))
    scaled.unpersist()
    vote = SoftVote()._set(inputCols=[m.getProbabilityCol() for m in members], outputCol="fraud_probability")
    return PipelineModel([scaling, *members, vote])


def member(ensemble: PipelineModel, name: str) -> PipelineModel:
    """One member with the ensemble's scaling before it."""
    scaling, *members, _ = ensemble.stages
    return PipelineModel([scaling, *[m for m in members if m.getProbabilityCol() == f"p_{name}"]])


class ModelStore:
    """Versions of a model in a folder, and the decisions taken on them.

    A version counts from its first decision on, which is recorded after the
    model is saved, so an interrupted save leaves no half version behind.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def save(self, model: PipelineModel) -> str:
        """Save ``model`` whole; returns the name of its version."""
        version = uuid.uuid4().hex
        model.save(f"{self.folder}/versions/{version}")
        return version

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self.folder}/versions/{version}")

    def decide(self, version: str, decision: str, training_rows: int | None = None) -> None:
        """Record a decision on a version with its time and the examples it was fitted on."""
        row = self.spark.createDataFrame([(version, decision, training_rows)], "version string, decision string, training_rows long")
        row.withColumn("decided_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.folder}/decisions")

    def deployed(self) -> str | None:
        """The version that was deployed last."""
        path = f"{self.folder}/decisions"
        if not path_exists(self.spark, path):
            return None
        deployed = self.spark.read.parquet(path).filter("decision = 'deploy'")
        return deployed.agg(F.max_by("version", "decided_at")).first()[0]

    def training_rows(self, version: str) -> int | None:
        """The examples that a version was fitted on."""
        decisions = self.spark.read.parquet(f"{self.folder}/decisions").filter(F.col("version") == version)
        return decisions.agg(F.max("training_rows")).first()[0]


def kept_model(spark: SparkSession, name: str, tables_dir: str, fit: Callable[[], PipelineModel]) -> tuple[str, PipelineModel]:
    """Version and model deployed under ``name`` for a folder of tables; fitted and deployed if there is none yet."""
    folder = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    store = ModelStore(spark, f"{shared_dir(spark)}/lakeforge/{name}/{folder}")
    version = store.deployed()
    if version is None:
        version = store.save(fit())
        store.decide(version, "deploy")
    return version, store.load(version)
