"""Align what two tokenizers make of the same texts, and count which tokens meet.

Both tokenizers cut a text's bytes; where a token of each ends at the same
byte, the pair is a link, and links cut the text into groups. How good a
document's links are shows in how often their pairs are linked in the corpus.

Each distinct text is encoded once: texts are brought together by their full
text and their links weighted by the number of copies. Every document then
takes the measures of its text.

Linked tokens end in the same bytes, so one of them is a suffix of the other.
A token has no more suffixes than bytes, which bounds the table of pairs by
the size of the vocabularies, whatever the corpus. That table is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tokens import ByteTokenizer
from lakeforge.session import run_dir

#: Texts that are aligned at once.
BATCH_TEXTS = 50

class Table:
    """Byte strings by number, which are joined as arrays."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([*map(len, strings)])
        self.starts = self.sizes.cumsum() - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The strings of ``numbers`` in a row, and where each ends."""
        sizes = self.sizes[numbers]
        ends = sizes.cumsum()
        places = np.repeat(self.starts[numbers] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.data[places].tobytes(), ends


class Alignment(NamedTuple):
    """Texts' tokens of both kinds, groups and digests; and each text's distinct links: place of the text, ids, and times."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    times: np.ndarray


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and one of sentence pieces (b), and aligns the tokens.

    Both encode a blank and the text; (b) adds that blank itself.
    """

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteTokenizer(byte_file), SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_table, self.b_table = Table(self.a.bytes), Table(b_bytes)
        # Ids as text, each without and with the sign that ends its side of a group.
        self.written = Table([f"{i}{end}".encode() for size, last in ((len(self.a.bytes), "|"), (len(pieces), ";")) for i in range(size) for end in (",", last)])

    def align(self, texts: list[str | None]) -> Alignment:
        """Align each text. One that is empty, or whose bytes the tokens of
        either kind don't give back, has no tokens and an empty digest."""
        wholes = [f" {t}".encode() if t else b"" for t in texts]
        a_ids = [self.a.encode(f" {t}") if t else [] for t in texts]
        b_ids = self.b.encode([t or "" for t in texts], num_threads=1)
        for table, found in ((self.a_table, a_ids), (self.b_table, b_ids)):
            data, ends = table.joined(_flat(found))
            cuts = np.append(0, ends)[np.cumsum([0, *map(len, found)])].tolist()
            for n, whole in enumerate(wholes):
                if data[cuts[n] : cuts[n + 1]] != whole:
                    wholes[n] = b""
        a_ids, b_ids = ([ids if whole else [] for ids, whole in zip(found, wholes)] for found in (a_ids, b_ids))
        return self._aligned(a_ids, b_ids)

    def _aligned(self, a_ids: list[list[int]], b_ids: list[list[int]]) -> Alignment:
        """Align tokens of texts whose bytes are equal in both kinds, all texts as one."""
        a, b = _flat(a_ids), _flat(b_ids)
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = self.a_table.sizes[a].cumsum(), self.b_table.sizes[b].cumsum()
        b_places = np.searchsorted(b_ends, a_ends)
        a_links = np.nonzero(b_ends[b_places] == a_ends)[0] if len(b) else b_places
        b_links = b_places[a_links]

        # Each group's ids of (a), then those of (b): a1,a2|b1;a3|b2,b3;
        codes = np.empty(len(a) + len(b), np.int64)
        a_codes, b_codes = 2 * a, 2 * (b + len(self.a_table.sizes))
        a_codes[a_links] += 1
        b_codes[b_links] += 1
        a_before = np.repeat(np.append(0, b_links + 1)[:-1], np.diff(a_links, prepend=-1))
        b_before = np.repeat(a_links + 1, np.diff(b_links, prepend=-1))
        codes[np.arange(len(a)) + a_before] = a_codes
        codes[np.arange(len(b)) + b_before] = b_codes
        groups, ends = self.written.joined(codes)
        cuts = np.append(0, ends)[np.append(0, (n_a + n_b).cumsum())].tolist()
        digests = [hashlib.sha256(groups[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]

        text = np.repeat(np.arange(len(n_a)), n_a)[a_links]
        links, times = np.unique(text << 48 | a[a_links] << 24 | b[b_links], return_counts=True)
        n_groups = np.bincount(text, minlength=len(n_a))
        return Alignment(n_a, n_b, n_groups, digests, links >> 48, links >> 24 & 0xFFFFFF, links & 0xFFFFFF, times)


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))


@lru_cache(maxsize=1)
def worker_aligner(byte_file: str, piece_file: str) -> Aligner:
    """This worker's aligner, kept for its next task."""
    return Aligner(byte_file, piece_file)


def aligned_texts(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Rows (text_sha256, copies, n_a, n_b, n_groups, groups_sha256, links) from rows (text, copies).

    ``links`` holds each pair of ids (a, b) that the text links, and how often.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_file, piece_file)
        for batch in (whole.slice(n, BATCH_TEXTS) for whole in batches for n in range(0, whole.num_rows, BATCH_TEXTS)):
            found = aligner.align(batch["text"].to_pylist())
            links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (found.a, found.b, found.times)], ["a", "b", "n"])
            offsets = pa.array(np.searchsorted(found.text, np.arange(batch.num_rows + 1)).astype(np.int32))
            columns = [*map(pa.array, (found.n_a, found.n_b, found.n_groups)), pa.array(found.digests, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch["text_sha256"], batch["copies"], *columns, pa.ListArray.from_arrays(offsets, links)],
                ["text_sha256", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    return texts.select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "copies", "text").mapInArrow(
        align,
        "text_sha256 string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string,"
        " links array<struct<a: int, b: int, n: int>>",
    )


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one per row of ``docs``.

    ``count_sum`` adds up, over the document's links, how often the corpus
    links that pair; ``n_best`` counts links whose pair is (one of) the most
    frequent for its id of (b). Texts that are NULL, empty or not given back
    by their tokens have zeros and an empty digest.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "alignment")
    texts = docs.select(F.col(text).alias("text")).filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned_texts(texts, byte_file, piece_file).write.parquet(folder)
    aligned = spark.read.parquet(folder)

    links = aligned.select("text_sha256", "copies", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum(F.col("n") * F.col("copies")).alias("count"))
    most = counts.groupBy(F.col("b").alias("_b")).agg(F.max("count").alias("most"))
    pairs = counts.join(most, F.col("b") == F.col("_b")).select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    scores = links.join(F.broadcast(pairs), ["a", "b"]).groupBy("text_sha256").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    measures = aligned.drop("links", "copies").join(scores, "text_sha256", "left")
    own = docs.select(F.col(id).alias(id), F.sha2(F.col(text).cast("binary"), 256).alias("text_sha256"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return own.join(measures, "text_sha256", "left").select(
        id, *(F.coalesce(n, F.lit(0)).alias(n) for n in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
