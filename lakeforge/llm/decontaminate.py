"""Find benchmark items that leaked into documents.

Documents are read in windows as long as an item. A window and an item whose
SimHash fingerprints lie close together are compared exactly, by the weighted
similarity of their word shingles. Stretches of text with too few shingles
known from any item of that length are passed over. Close fingerprints are looked up in four
tables of 16-bit blocks: of at most ``MAX_BITS`` differing bits one block holds
at most a quarter, so a table that lists each item under every block value
within that distance finds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.words import Block, blocks

#: Differing fingerprint bits up to which a window and an item are compared. Unrelated
#: texts differ in 32 of 64 bits on average. Texts with a similarity of 0.8 differ in
#: about 10, but in up to 16 when they have a dozen shingles only, give or take 3.
MAX_BITS = 23
#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 500
#: Bytes that hold the longest item where a very long text is cut.
OVERLAP_BYTES = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Block, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, also of those that run on into the next text."""
    words = block.hashes
    mixed = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def simhash(rows: np.ndarray) -> np.ndarray:
    """Fingerprint of each row of shingle hashes: the bits set in over half of them."""
    bits = np.unpackbits(np.ascontiguousarray(rows).view(np.uint8).reshape(*rows.shape, 8), axis=2, bitorder="little")
    ones = bits.sum(axis=1, dtype=np.int32)
    return np.packbits(2 * ones > rows.shape[1], axis=1, bitorder="little").view(np.uint64)[:, 0]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: shared over united shingles, repeats counted."""
    kinds, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = [np.bincount(p, minlength=len(kinds)) for p in (place[: len(a)], place[len(a) :])]
    return float(np.minimum(*counts).sum() / np.maximum(*counts).sum())


@dataclass
class ItemIndex:
    """Benchmark items by word count, with their shingles and fingerprint tables."""

    ids: list
    rows: list[np.ndarray]
    prints: np.ndarray
    shingle: int

    def __post_init__(self) -> None:
        self.sizes = np.array([len(r) for r in self.rows])
        self.lengths, self.length_of = np.unique(self.sizes, return_inverse=True)
        pairs = np.unique(np.array([(h, i) for i, r in enumerate(self.rows) for h in r.tolist()], np.uint64), axis=0)
        self.known, self.begins = np.unique(pairs[:, 0], return_index=True)
        self.begins, self.holders = np.append(self.begins, len(pairs)), pairs[:, 1].astype(np.int64)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.known >> np.uint64(44)).astype(np.int64)] = True
        flips = [0] + [sum(1 << b for b in c) for n in range(1, MAX_BITS // 4 + 1) for c in combinations(range(16), n)]
        parts = self.prints.view(np.uint16).reshape(-1, 4)
        self.tables = []
        for part in range(4):
            values = (parts[:, part, None] ^ np.array(flips, np.uint16)).ravel()
            order = np.argsort(values, kind="stable")
            begins = np.searchsorted(values[order], np.arange((1 << 16) + 1))
            self.tables.append((begins, (order // len(flips)).astype(np.uint16)))

    @classmethod
    def of(cls, ids: list, texts: list[str], shingle: int) -> ItemIndex | None:
        """An index of the items with at least ``shingle`` words, or None if there are none."""
        found = []
        for id, text in zip(ids, texts):
            row = shingles(Block.of([text]), shingle)
            if len(row):
                found.append((id, row))
        if not found:
            return None
        prints = np.concatenate([simhash(row[None]) for _, row in found])
        return cls([i for i, _ in found], [r for _, r in found], prints, shingle)

    def near(self, window: int) -> np.ndarray:
        """The items within ``MAX_BITS`` of a fingerprint."""
        lists = []
        for part, (begins, items) in enumerate(self.tables):
            value = int(window) >> (16 * part) & 0xFFFF
            lists.append(items[begins[value] : begins[value + 1]])
        found = np.unique(np.concatenate(lists))
        return found[np.bitwise_count(self.prints[found] ^ window) <= MAX_BITS]

    def hits(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``own`` of shingles known from items, each with every item that has it."""
        at = np.nonzero(self.filter[(own >> np.uint64(44)).astype(np.int64)])[0]
        place = np.minimum(np.searchsorted(self.known, own[at]), len(self.known) - 1)
        same = self.known[place] == own[at]
        at, place = at[same], place[same]
        counts = self.begins[place + 1] - self.begins[place]
        ends = np.cumsum(counts)
        each = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[place] - ends + counts, counts)
        return np.repeat(at, counts), self.holders[each]

    def leaks(self, block: Block, least: float) -> dict[tuple[int, int], tuple[float, int, int]]:
        """For (text, item) with a window of at least ``least`` similarity: the best, its first and last word.

        Such a window holds at least that part of the item's shingles, so
        texts in which fewer are known from items of a length are passed over
        for that length. Moving a window on to the next known shingle loses
        none, so windows start at those, or end with the text. A text shorter
        than the items is one window. Which item a window may hold is up to
        the fingerprint tables.
        """
        own = shingles(block, self.shingle)
        positions, items = self.hits(own)
        kinds = len(self.lengths)
        positions, lengths = np.divmod(np.unique(positions * kinds + self.length_of[items]), kinds)
        texts = block.owner[positions]
        inside = texts == block.owner[positions + self.shingle - 1]
        pairs, counts = np.unique((texts * kinds + lengths)[inside], return_counts=True)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for pair in pairs[counts >= least * self.lengths[pairs % kinds]]:
            text, length = divmod(int(pair), kinds)
            first, end = np.searchsorted(block.owner, [text, text + 1]) - [0, self.shingle - 1]
            size = min(int(self.lengths[length]), int(end - first))
            starts = np.unique(np.minimum(positions[inside & (texts == text) & (lengths == length)], end - size))
            for part in np.split(starts, range(4096, len(starts), 4096)):
                windows = own[part[:, None] + np.arange(size)]
                for start, row, fingerprint in zip(part.tolist(), windows, simhash(windows)):
                    for other in self.near(fingerprint).tolist():
                        if self.length_of[other] != length:
                            continue
                        alike = similarity(row, self.rows[other])
                        if alike >= least and alike > best.get((text, other), (0.0,))[0]:
                            best[text, other] = alike, start, start + size + self.shingle - 2
        return best


def item_indexes(benchmark: DataFrame, item: str, text: str, shingle: int) -> Iterator[ItemIndex]:
    """The benchmark's items in indexes of about ``ITEMS_PER_PASS``, which tasks can hold."""
    items = benchmark.select(F.col(item).alias("id"), F.lower(text).alias("text")).filter("text IS NOT NULL")
    passes = -(-items.count() // ITEMS_PER_PASS)
    for number in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        index = ItemIndex.of([r["id"] for r in rows], [r["text"] for r in rows], shingle)
        if index is not None:
            yield index


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", shingle: int = 5, least: float = 0.8,
) -> DataFrame:
    """Rows (id, item, similarity, passage): each benchmark item found in a document, with its closest passage.

    A passage counts if its word shingles have a weighted similarity of at
    least ``least`` to the item's. Case and the kind of white space don't
    matter; ``passage`` is in lower case.
    Items with fewer words than a shingle say too little and match nothing,
    nor do NULL texts. Repeated rows of either table give one row together.
    A large benchmark is searched for in several passes over the documents.
    """
    kinds = f"doc {docs.schema[id].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, similarity double, passage string"
    texts = docs.select(F.col(id).alias("doc"), F.lower(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(benchmark, item, item_text, shingle):
        found = found.unionByName(texts.mapInArrow(_search(index, least), schema))
    best = F.max_by(F.struct("similarity", "passage"), F.struct("similarity", "passage")).alias("_best")
    return found.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(id), F.col("item").alias("item_id"), "_best.similarity", "_best.passage"
    )


def _search(index: ItemIndex, least: float):
    def search(batches):
        for batch in batches:
            docs, items, alike, passages = [], [], [], []
            for block in blocks(batch["text"], OVERLAP_BYTES):
                for (text, item), (similar, first, last) in index.leaks(block, least).items():
                    docs.append(block.rows[text])
                    items.append(index.ids[item])
                    alike.append(similar)
                    passage = block.raw[block.starts[first] : block.starts[last] + block.lengths[last]]
                    passages.append(passage.tobytes().decode("utf-8", "replace"))
            if docs:
                found = {"doc": batch["doc"].take(pa.array(docs)), "item": items, "similarity": alike, "passage": passages}
                yield pa.RecordBatch.from_pydict(found)

    return search


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    shingle: int = 5, least: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` in whose text ``benchmark_leaks`` finds no item; each row is judged where it is read."""
    for index in item_indexes(benchmark, item, item_text, shingle):
        docs = docs.filter(~_leaked(index, least)(F.lower(text)))
    return docs


def _leaked(index: ItemIndex, least: float):
    @F.arrow_udf("boolean")
    def leaked(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        for block in blocks(texts, OVERLAP_BYTES):
            found[[block.rows[t] for t, _ in index.leaks(block, least)]] = True
        return pa.array(found)

    return leaked
