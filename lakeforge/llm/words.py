"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lakeforge.session import configure

#: Bytes of text whose words are held in memory at once.
BLOCK_BYTES = 1 << 20

#: Rows that Spark hands to Python at once; its default suits short rows, not whole texts.
BATCH_ROWS = 1_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def text_session(spark: SparkSession) -> SparkSession:
    """Session settings for jobs that hand whole texts to Python."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return configure(spark)


@dataclass
class Block:
    """Consecutive texts, or a piece of a long one.

    ``raw`` holds the bytes and ``data`` the same with A-Z in lower case;
    ``bounds`` where each text begins and the last ends; ``rows`` the number
    of each text's row.
    ``starts``, ``lengths``, ``hashes`` and ``owner`` describe the words:
    position, bytes, a 64-bit hash and the index of the text in ``rows``.
    """

    raw: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Block:
        encoded = [t.encode() for t in texts]
        bounds = np.cumsum([0, *map(len, encoded)])
        return cls(np.frombuffer(b"".join(encoded), np.uint8), bounds, np.arange(len(texts)))

    def __post_init__(self) -> None:
        self.data = _LOWER[self.raw]
        space = _SPACE[self.raw]
        first = ~space
        first[1:] &= space[:-1]
        begins = self.bounds[:-1][self.bounds[:-1] < self.bounds[1:]]
        first[begins] = ~space[begins]
        self.starts = np.nonzero(first)[0]
        self.owner = np.searchsorted(self.bounds, self.starts, "right") - 1
        if not len(self.starts):
            self.lengths, self.hashes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
            return
        self.lengths = np.add.reduceat(~space, self.starts, dtype=np.int64)
        spans = np.diff(self.starts, append=len(self.data), prepend=0)
        place = np.arange(len(self.data)) - np.repeat(np.append(0, self.starts), spans)
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 255]
        terms[space] = 0
        self.hashes = np.add.reduceat(terms, self.starts)
        self.hashes ^= self.hashes >> np.uint64(29)


def blocks(texts: pa.Array, overlap: int = 0) -> Iterator[Block]:
    """All of a string column's text in blocks of bounded size, in order.

    A text longer than a block is cut at white space where it has any;
    each of its pieces repeats the last ``overlap`` bytes of the piece before.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        a, b = int(offsets[row]), int(offsets[end])
        if b - a <= BLOCK_BYTES:
            yield Block(data[a:b], offsets[row : end + 1] - a, np.arange(row, end))
        else:
            while a < b:
                cut = min(b, a + BLOCK_BYTES)
                if cut < b and (gaps := np.nonzero(_SPACE[data[cut - 1000 : cut]])[0]).size:
                    cut += int(gaps[-1]) - 999
                yield Block(data[a:cut], np.array([0, cut - a]), np.array([row]))
                a = cut if cut == b else cut - overlap
        row = end
