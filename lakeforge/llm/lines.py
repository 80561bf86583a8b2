"""Delete passages that a document repeats from an earlier one, line by line.

Texts are cut at line breaks and at the ends of sentences, since a line can be
a whole paragraph that repeats a passage only in part. What lies between two
cuts is called a line here.

Documents that overlap find each other through the lines they share. Each
shared line leads to its first holder (the smallest id) alone, so a line that
a million documents share gives a million pairs and not their square. A
document is compared with those partners one after another, beginning with
the one that its rarest shared line leads to: both are aligned with patience
diff, and blocks of lines that follow each other in both are deleted from the
later document if they have enough words. Shared lines outside such a block
stay, like a short phrase that two documents happen to have in common.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpointed, run_dir

#: Words that an aligned block must have to be deleted.
LEAST_WORDS = 5
#: Lines whose first holders are broadcast: those with more than one in so many of all lines. There are fewer than that.
COMMON_LINES = 10_000

# A line break, or blanks after a sentence's end, which a quotation mark or bracket may follow.
_CUTS = re.compile(r"""([\n \t](?:(?<=\n)|(?:(?<=[.!?…][ \t])|(?<=[.!?…]["')\]”’»][ \t]))[ \t]*))""")
_WIDE_END = re.compile("(?<=[。！？])")


def lines_of(text: str) -> tuple[list[str], list[str]]:
    """A text's lines, and the cuts after all but the last."""
    parts = _CUTS.split(text)
    lines, cuts = parts[::2], parts[1::2]
    if not any(end in text for end in "。！？"):
        return lines, cuts
    # Sentences in Chinese or Japanese end without a blank.
    pieces = [_WIDE_END.split(line) for line in lines]
    cuts = [cut for parts, cut in zip(pieces, [*cuts, ""]) for cut in [*[""] * (len(parts) - 1), cut]]
    return [part for parts in pieces for part in parts], cuts[:-1]


class Run(NamedTuple):
    """Equal lines that follow each other: the 128-bit hash of their text, their numbers, and the words of one."""

    mark: bytes
    lines: list[int]
    words: int


def runs_of(lines: list[str]) -> list[Run]:
    """The runs of a text in order, without blank lines. White space at a line's ends doesn't count."""
    runs: list[Run] = []
    last = ""
    for n, line in enumerate(lines):
        line = line.strip()
        if line and line == last:
            runs[-1].lines.append(n)
        elif line:
            runs.append(Run(xxhash.xxh3_128_digest(line), [n], len(line.split())))
            last = line
    return runs


def patience(later: list, earlier: list) -> list[tuple[int, int]]:
    """Index pairs of equal elements, both ascending, as patience diff matches them."""
    matched = []
    parts = [(0, len(later), 0, len(earlier))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and later[a] == earlier[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and later[b - 1] == earlier[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        counts = Counter(later[a:b]), Counter(earlier[c:d])
        place = {x: c + j for j, x in enumerate(earlier[c:d]) if counts[1][x] == 1}
        unique = [(a + i, place[x]) for i, x in enumerate(later[a:b]) if counts[0][x] == 1 and x in place]
        anchors = _longest_ascending(unique)
        if anchors:
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            parts += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:])]
            matched += anchors
    return sorted(matched)


def _longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of ``pairs`` (ascending in the first number) that ascends in the second too."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [n]
    found, n = [], piles[-1] if piles else -1
    while n >= 0:
        found.append(pairs[n])
        n = before[n]
    return found[::-1]


class Shared(NamedTuple):
    """A line that two documents share: its hash, its words, and the places of its runs in either."""

    mark: int
    words: int
    own: list[int]
    their: list[int]


def aligned_blocks(shared: list[Shared], least_words: int = LEAST_WORDS) -> set[int]:
    """The later document's runs that lie in blocks of ``least_words`` words or more, aligned with the earlier one.

    What an alignment leaves is aligned again, which finds blocks that have
    changed places or occur more than once, until nothing is left to align.
    """
    if len(shared) == 1:
        return set(shared[0].own) if shared[0].words >= least_words else set()
    words = {line.mark: line.words for line in shared}
    left = sorted((place, line.mark) for line in shared for place in line.own)
    their = sorted((place, line.mark) for line in shared for place in line.their)
    their_marks = [mark for _, mark in their]
    found: set[int] = set()
    while left:
        marks = [mark for _, mark in left]
        pairs = patience(marks, their_marks)
        if not pairs:
            # Without a line that is unique in both, the first copies are aligned.
            firsts = [list(dict.fromkeys(side)) for side in (marks, their_marks)]
            pairs = [(marks.index(firsts[0][i]), their_marks.index(firsts[1][j])) for i, j in patience(*firsts)]
            pairs = pairs or [(0, their_marks.index(marks[0]))]
        block: list[tuple[int, int]] = []
        last = None
        for i, j in [*pairs, (-1, -1)]:
            here = (left[i][0], their[j][0]) if i >= 0 else None
            if last and here != (last[0] + 1, last[1] + 1):
                if sum(words[mark] for _, mark in block) >= least_words:
                    found.update(place for place, _ in block)
                block = []
            block.append(left[i])
            last = here
        aligned = {i for i, _ in pairs}
        left = [run for i, run in enumerate(left) if i not in aligned]
    return found


def without_repeats(text: str, partners: Iterable[tuple[int, list[Shared]]], least_words: int = LEAST_WORDS) -> tuple[str, list[int]]:
    """``text`` without the blocks it shares with ``partners`` (id and shared lines, taken in order), and the ids of those that had any."""
    deleted: set[int] = set()
    originals = set()
    for original, shared in partners:
        new = aligned_blocks(shared, least_words) - deleted
        if new:
            originals.add(original)
            deleted |= new
    if not deleted:
        return text, []
    lines, cuts = lines_of(text)
    gone = {n for place, run in enumerate(runs_of(lines)) if place in deleted for n in run.lines}
    # Blank lines go with the deleted line before them.
    kept, dropped = [], False
    for n, line in enumerate(lines):
        dropped = n in gone or (dropped and not line.strip())
        if not dropped:
            kept.append(n)
    # Where lines are gone, a line break among their cuts stays.
    between = ["\n" if "\n" in cuts[a:b] else cuts[a] for a, b in zip(kept, kept[1:])]
    return "".join(lines[n] + cut for n, cut in zip(kept, [*between, ""])), sorted(originals)


def line_places(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (mark, rest, doc, words, places): each different line of a document, by the
    halves of its hash, with its words and the places of its runs.

    Rows with a NULL id or text are left out.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Columns are filled directly, as a tuple per line would cost more than its hash.
            marks: list[bytes] = []
            docs: list[int] = []
            words: list[int] = []
            places: list[list[int]] = []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                found: dict[bytes, list[int]] = {}
                for n, (mark, _, count) in enumerate(runs_of(lines_of(text)[0])):
                    if mark in found:
                        found[mark].append(n)
                    else:
                        found[mark] = [n]
                        words.append(count)
                marks += found
                places += found.values()
                docs += [doc] * len(found)
            halves = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
            columns = [pa.array(docs, pa.int64()), pa.array(words, pa.int32()), pa.array(places, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), *columns], ["mark", "rest", "doc", "words", "places"])

    given = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")).dropna()
    return given.mapInArrow(place, "mark long, rest long, doc long, words int, places array<int>")


def partners(lines: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Rows (doc, partners): a document's partners, each with the number of documents that
    hold the rarest line it leads to, its id, and the lines shared with it.

    A partner is the first holder of a line. Those that share fewer than
    ``least_words`` words with the document have no block to offer.
    """
    line = ["mark", "rest"]
    held = lines.groupBy(*line).agg(F.min("doc").alias("original"), F.max("doc").alias("last"), F.count("*").alias("holders"))
    firsts = held.filter("original < last").drop("last")
    their = lines.select(*line, F.col("doc").alias("original"), F.col("places").alias("their"))
    firsts = checkpointed(firsts.join(their, [*line, "original"]))
    total = firsts.agg(F.sum("holders")).first()[0] or 0
    common = F.col("holders") > total / COMMON_LINES
    # Fewer lines than COMMON_LINES can have that many holders each.
    often = lines.join(F.broadcast(firsts.filter(common)), line)
    seldom = lines.join(F.broadcast(firsts.filter(common).select(*line)), line, "left_anti").join(firsts.filter(~common), line)
    shared = F.struct("mark", "words", F.col("places").alias("own"), "their")
    pairs = often.unionByName(seldom).filter("doc > original").groupBy("doc", "original").agg(
        F.min("holders").alias("holders"), F.sum(F.col("words") * F.size("places")).alias("words"), F.collect_list(shared).alias("shared")
    )
    return pairs.filter(F.col("words") >= least_words).groupBy("doc").agg(F.collect_list(F.struct("holders", "original", "shared")).alias("partners"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, and ``originals``: the ids of
    the earlier documents that it repeats them from (NULL if none).

    Ids are integers. A row with a NULL id or text stays as it is. Rows that
    repeat an id are no partners of each other. A column ``originals`` is replaced.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lines")
    line_places(docs, id, text).write.parquet(folder)
    found = partners(spark.read.parquet(folder), least_words).withColumnRenamed("partners", "_partners")

    @F.arrow_udf("text string, originals array<long>")
    def clean(texts: pa.Array, partners: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), _shared_lines(partners)):
            text, originals = without_repeats(text, found, least_words) if text and found else (text, None)
            rows.append({"text": text, "originals": originals or None})
        return pa.array(rows, pa.struct([("text", pa.string()), ("originals", pa.list_(pa.int64()))]))

    rows = docs.select(F.struct("*").alias("_row"), F.col(id).cast("long").alias("_id"))
    cleaned = rows.join(found, F.col("_id") == F.col("doc"), "left").withColumn("_clean", clean(F.col("_row")[text], "_partners"))
    columns = [F.col("_clean.text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "originals"]
    return cleaned.select(*columns, F.col("_clean.originals").alias("originals"))


def _shared_lines(partners: pa.ListArray) -> Iterator[list[tuple[int, list[Shared]]]]:
    """Each row's partners in order (id and shared lines) from the column that :func:`partners` gives; none for NULL."""
    pairs = partners.values
    shared = pairs.field("shared")
    lines = [Shared(*line) for line in zip(*(shared.values.field(name).to_pylist() for name in Shared._fields))]
    cuts = shared.offsets.to_pylist()
    order = list(zip(pairs.field("holders").to_pylist(), pairs.field("original").to_pylist(), cuts, cuts[1:]))
    ends = partners.offsets.to_pylist()
    for first, end in zip(ends, ends[1:]):
        yield [(original, lines[a:b]) for _, original, a, b in sorted(order[first:end])]
