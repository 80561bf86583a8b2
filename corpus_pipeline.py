"""Prepare a corpus for training: each stage works on what the one before it keeps."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import decontaminate, mixing, simhash, tokens, toxicity
from lakeforge.llm.words import text_session
from lakeforge.session import run_dir
from lakeforge.sources.tables import read_table

#: Toxicity from which a document is rejected.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a network trained on the labels finds harmless."""
    model = toxicity.fit(docs, read_table(text_session(spark), tables_dir, "labels"))
    scored = toxicity.with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model, name="toxicity", threshold=TOXIC)
    return scored.filter(F.col("toxicity") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    text_session(spark)
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(text_session(spark), tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.mix(docs, mixing.cycling_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files; returns where each document's tokens lie."""
    folder = run_dir(text_session(spark), "corpus")
    tokens.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    found = tokens.read_token_files(spark, folder)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.lit(folder).alias("folder"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again by the next."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    folder = run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
