"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most: int, id: str, text: str) -> DataFrame:
    """Rows (id, label, text) of at most ``most`` documents of each class (label 0 and 1), chosen by hash of the id."""
    classes = [
        labels.filter(F.col(label) == c).select(F.col(id).alias("id"), F.lit(c).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most)
        for c in (0, 1)
    ]
    # The sample's size is bounded, so it is sent to the documents and not the reverse.
    chosen = F.broadcast(classes[0].unionByName(classes[1]))
    return docs.select(F.col(id).alias("_id"), F.col(text).alias("text")).join(chosen, F.col("_id") == F.col("id")).drop("_id")
