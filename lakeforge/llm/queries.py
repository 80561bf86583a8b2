"""The operators of this package applied to whole tables of a folder.

Every function takes (spark, tables_dir) and returns its full result;
digests stand in for long texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import alignment, chat, decontaminate, divergence, embeddings, lines, mixing, pages, pii, quality, simhash, tokens
from lakeforge.llm.words import text_session
from lakeforge.session import run_dir
from lakeforge.sources.tables import read_table


def _byte_tokenizer() -> str:
    """The file of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _piece_tokenizer() -> str:
    """The file of the sentence-piece tokenizer in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, in hexadecimal, and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(text_session(spark), tables_dir, "documents"), shingle=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the corpus' token files, and their checksum as read back."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    folder = run_dir(spark, "tokens")
    tokens.write_token_files(docs, folder, _byte_tokenizer(), end_id=2)
    read = tokens.read_token_files(spark, folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources weights of 5, 2 and 1 in turn."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    mixed = mixing.mix_sizes(docs, mixing.cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's label is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    held_out = _held_out(5, 0)
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = quality.with_quality(docs, model, name="score", threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the passage that gives them away."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    return decontaminate.benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages it repeats from earlier ones, and where those are."""
    cleaned = lines.drop_repeated_lines(read_table(text_session(spark), tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "originals")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embeddings.linked_vectors(read_table(text_session(spark), tables_dir, "embeddings"), least=0.95)


def _span_digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what has a telling form, and all spans."""
    found = pii.personal_data(read_table(text_session(spark), tables_dir, "documents"))
    seeds = F.filter("spans", lambda s: s["seed"])

    def count(number: int) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(pii.KINDS)]
    digest = F.sha2(_span_digest(seeds).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _span_digest(F.col("spans")).alias("spans"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe each as read back from its tokens."""
    formatted = chat.format_conversations(conversations, _byte_tokenizer())
    return chat.conversation_digests(chat.read_turns(formatted, _byte_tokenizer()))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.with_main_text(read_table(text_session(spark), tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their choice of words, and by which words."""
    return divergence.source_divergence(read_table(text_session(spark), tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = read_table(text_session(spark), tables_dir, "documents")
    return alignment.align_tokenizers(docs, _byte_tokenizer(), _piece_tokenizer())
