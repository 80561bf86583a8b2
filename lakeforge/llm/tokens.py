"""Encode documents into flat token files that training jobs memory-map.

A folder of token files holds, for each shard, ``<name>.bin`` with the token
ids of its documents one after another, as little-endian unsigned integers of
16 bits (32 if the vocabulary needs them), and ``<name>.idx`` with two signed
64-bit integers per document: its id and the offset in the shard at which its
tokens end. The table ``manifest`` lists the shards in document order, each
with its ``base``: the number of tokens in all shards before it. Only listed
files count; an interrupted task may leave others behind.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Stands for a NULL document id in the index.
NO_ID = -(1 << 63)

#: How byte-level vocabularies of this kind part a text before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_GAP = re.compile(r"\s{10000}")


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    stand for themselves, the others are numbered upwards from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level tokenizer's file, run by tiktoken, which is several times as fast.

    Strings of special tokens are plain text here. tiktoken's pattern matcher
    can't pass over very long white space; such texts take the plain way.
    """

    def __init__(self, file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.plain = Tokenizer.from_file(file)
        self.plain.encode_special_tokens = True
        values, vocabulary = _byte_values(), self.plain.get_vocab(with_added_tokens=False)
        special = self.plain.get_added_tokens_decoder()
        self.bytes = [b""] * self.plain.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes[i] = b"" if i in special else bytes(map(values.__getitem__, token))
        merged = [vocabulary["".join(pair)] for pair in json.loads(self.plain.to_str())["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{file} doesn't number its tokens in the order in which they merge")
        ranks = {token: i for i, token in enumerate(self.bytes) if token}
        self.fast = Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if _LONG_GAP.search(text):
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class TextEncoder:
    """Encodes texts into the bytes of integers that hold any id of the vocabulary."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = ByteTokenizer(tokenizer_file)
        self.dtype = np.dtype("<u2" if len(self.tokenizer.bytes) <= 1 << 16 else "<u4")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as bytes of ``dtype``."""
        return [np.array(self.tokenizer.encode(text), self.dtype).tobytes() for text in texts]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder, kept for its next task."""
    return TextEncoder(tokenizer_file)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the tokens of every text, each followed by ``end_id``, in ascending order of ``id``.

    Documents are range-partitioned by id and every task writes the shard of
    its range, one batch of rows at a time, so neither a task nor the driver
    holds a shard. Returns the manifest. A NULL text gives only the end id.
    Ids are integers; a NULL id sorts first and repeated ids stay, ordered by text.
    ``folder`` must be storage that all executors reach.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange(shards, "id")
        .sortWithinPartitions("id", "text")
        .withColumn("part", F.spark_partition_id())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write_shard(batches, text_encoder(tokenizer_file), end_id, folder)

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    written = f"{folder}/shards"
    ranged.mapInArrow(write, "part long, name string, dtype string, documents long, tokens long").write.parquet(written)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    spark.read.parquet(written).withColumn("base", base).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _write_shard(batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Write the rows (id, text, part) as one shard; yields its line of the manifest unless it is empty."""
    end = np.array([end_id], encoder.dtype).tobytes()
    store, path = fs.FileSystem.from_uri(folder)
    name, part, documents, tokens = uuid.uuid4().hex, None, 0, 0
    with store.open_output_stream(f"{path}/{name}.bin") as bin_file, store.open_output_stream(f"{path}/{name}.idx") as idx_file:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch["part"][0].as_py()
            encoded = encoder.encode(batch["text"].to_pylist())
            ends = tokens + np.cumsum([len(e) // encoder.dtype.itemsize + 1 for e in encoded])
            bin_file.write(b"".join([x for e in encoded for x in (e, end)]))
            ids = batch["id"].fill_null(NO_ID).to_numpy()
            idx_file.write(np.stack([ids, ends], axis=1).astype("<i8").tobytes())
            documents, tokens = documents + len(encoded), int(ends[-1])
    if documents:
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "name": [name], "dtype": [encoder.dtype.str], "documents": [documents], "tokens": [tokens]}
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row (id, start, n_tokens, tokens) per document of a folder of token files.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers. Each task maps its shard into
    memory and yields a few megabytes of it at a time.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = _mapped(store, f"{path}/{shard['name']}.bin", shard["dtype"])
            ids, ends = _mapped(store, f"{path}/{shard['name']}.idx", "<i8").reshape(-1, 2).T
            starts = np.concatenate([[0], ends[:-1]])
            piece = np.concatenate([[0], np.cumsum(np.diff(ends // (1 << 20)) > 0)])
            for rows in np.split(np.arange(len(ids)), np.nonzero(np.diff(piece))[0] + 1):
                found = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(starts[rows], ends[rows])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[rows], mask=ids[rows] == NO_ID),
                        pa.array(starts[rows] + shard["base"]),
                        pa.array(ends[rows] - starts[rows]),
                        pa.array(found, pa.binary()),
                    ],
                    ["id", "start", "n_tokens", "tokens"],
                )

    shards = max(1, manifest.count())
    return manifest.repartitionByRange(shards, "part").mapInArrow(
        read, "id long, start long, n_tokens long, tokens binary"
    )


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: mapped into memory if it is on a mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
