"""Find personal data by its form, and more of it by the company it keeps.

E-mail addresses, IP addresses, card and phone numbers with a telling form are
found by patterns. They are the seeds of a bootstrap: the words before them
are lexical patterns, and a pattern that mostly introduces known identifiers
of one kind makes the others it introduces credible, and these in turn make
further patterns credible. What credible patterns introduce is added.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpointed

KINDS = ("email", "ip", "card", "phone")

#: The confidence and the number of different known identifiers that a pattern needs.
CONFIDENCE, SUPPORT = 0.8, 5
#: Rounds of scoring at least; belief in a pattern may need some to reach CONFIDENCE.
LEAST_ROUNDS = 3
#: Digits that a number needs to be taken for an identifier.
LEAST_DIGITS = 6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The look back keeps a long run of digits from being tried from each of its digits.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER_WORD = re.compile(r"[0-9]\S*+")
_NO_DIGIT = re.compile(r"[^0-9]+")
_OPENING, _CLOSING = "([{<\"'", ")]}>\"'.,;:!?"
# A word of digit groups, some in brackets, and the punctuation around it.
_GROUP = r"(?:\([0-9]++\)|\[[0-9]++\]|[0-9]++)"
_GROUPS = re.compile(rf"([(\[{{<\"'+]*?){_GROUP}(?:[.-]?{_GROUP})*+([)\]}}>\"'.,;:!?]*+)")
# What can stand for the @ of an address, and the rest of the address after it.
_AT = re.compile(r"(?<=[^\s(\[{<\"'@])(?:[@\uff20]|%40|&#64;|\x20?[(\[{<]\x20?at\x20?[)\]}>]\x20?)", re.IGNORECASE)
_REST = re.compile(r"\S++(?:\x20?[(\[{<]\x20?dot\x20?[)\]}>]\x20?\S++)*+", re.IGNORECASE)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, sought from each @ outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        if found := _DOMAIN.match(text, at):
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def seeds(text: str) -> list[tuple[int, int, int]]:
    """(start, number in ``KINDS``, end) of everything that its form gives away, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def introductions(text: str, start: int) -> list[str]:
    """The lexical patterns of what begins at ``start``: the last word before it, and the last two."""
    size, words = 80, []
    # With a third word, the last two are whole.
    while len(words) < 3 and size < 2 * start + 80:
        words = text[max(0, start - size) : start].lower().split()
        size *= 2
    return [" ".join(words[-n:]) for n in (1, 2) if len(words) >= n]


def _word_start(text: str, at: int) -> int:
    while at and not text[at - 1].isspace():
        at -= 1
    return at


def _bare(text: str, start: int, stop: int) -> tuple[int, int]:
    """The span without punctuation at its ends; a bracket whose partner lies inside stays."""
    word = text[start:stop]
    a = start + len(word) - len(word.lstrip(_OPENING))
    b = max(a, stop - (len(word) - len(word.rstrip(_CLOSING))))
    inner = text[a:b]
    if a > start and text[a - 1] in "([" and inner.count(")]"["([".index(text[a - 1])]) > inner.count(text[a - 1]):
        a -= 1
    if b < stop and text[b] in ")]" and inner.count("(["[")]".index(text[b])]) > inner.count(text[b]):
        b += 1
    return a, b


def address_like(text: str) -> Iterator[tuple[int, int]]:
    """Words that an @, or what can stand for it, parts in two, such as ``name(at)host (dot) org``."""
    end = 0
    for m in _AT.finditer(text):
        if m.start() < end or not (rest := _REST.match(text, m.end())):
            continue
        start, stop = _bare(text, max(end, _word_start(text, m.start())), rest.end())
        end = rest.end()
        if start < m.start() and m.end() < stop:
            yield start, stop


def _apart(spans: Iterator[tuple[int, int]], known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ``spans`` that overlap nothing ``known``; both ascend."""
    taken = iter([*known, (sys.maxsize, sys.maxsize)])
    begin, end = next(taken)
    for start, stop in spans:
        while end <= start:
            begin, end = next(taken)
        if stop <= begin:
            yield start, stop


def numbers(text: str, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Words with a digit that overlap nothing ``known``; words of digit groups parted by single spaces are one number."""
    begin, end, open_ended = 0, 0, False
    for start, stop in _apart(((_word_start(text, m.start()), m.end()) for m in _NUMBER_WORD.finditer(text)), known):
        groups = _GROUPS.fullmatch(text, start, stop)
        if not (open_ended and groups and not groups[1] and start == end + 1 and text[end] == " "):
            if end:
                yield _bare(text, begin, end)
            begin = start
        end, open_ended = stop, bool(groups and not groups[2])
    if end:
        yield _bare(text, begin, end)


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What may be an identifier and overlaps nothing ``known``: address-like words, and numbers with many digits."""
    taken = [(a, b) for a, _, b in known]
    addresses = list(_apart(address_like(text), taken))
    yield from addresses
    for start, stop in numbers(text, sorted(taken + addresses)):
        if len(_NO_DIGIT.sub("", text[start:stop])) >= LEAST_DIGITS:
            yield start, stop


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py() or ""
        known = seeds(text)
        spans = known + [(a, None, b) for a, b in candidates(text, known)]
        rows.append([
            {"start": a, "kind": k, "end": b, "value": text[a:b], "patterns": introductions(text, a)} for a, k, b in spans
        ])
    return pa.array(rows, pa.list_(_SPAN))


def credible_patterns(seen: DataFrame) -> DataFrame:
    """Rows (pattern, kind): what introduces identifiers of one kind with confidence.

    ``seen`` has the rows (pattern, value, kind), kind NULL where unknown. A
    pattern's confidence is the mean belief in the different values it
    introduces; belief in an unknown value is that in the best pattern that
    introduces it. Values believed with confidence support a pattern like known
    ones. Each round is a join and two grouped aggregates over the graph of
    patterns and values. Beliefs only rise, and rounds go on until no further
    pattern becomes credible.
    """
    graph = checkpointed(seen.groupBy("pattern", "value").agg(F.min("kind").alias("known")))
    # A pattern with fewer values than that can't gain the support in any round.
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("values"), F.count("known").alias("seeds")).filter(F.col("values") >= SUPPORT)
    edges = checkpointed(graph.join(sizes.withColumnRenamed("pattern", "_p"), F.col("pattern") == F.col("_p")).drop("_p"))
    of_form = edges.filter("known IS NOT NULL").select("pattern", "values", "seeds", F.col("known").alias("kind"), F.lit(1.0).alias("belief"), F.lit(0).alias("found"))
    beliefs = of_form
    credible = F.col("confidence") >= CONFIDENCE
    rounds, before, now = 0, 0, 0
    while rounds < LEAST_ROUNDS or now > before:
        patterns = beliefs.groupBy("pattern", "kind").agg(
            (F.sum("belief") / F.first("values")).alias("confidence"), (F.first("seeds") + F.sum("found")).alias("support")
        )
        patterns = checkpointed(patterns.filter((F.col("confidence") >= CONFIDENCE / 2) & (F.col("support") >= SUPPORT)).drop("support"))
        unknown = edges.filter("known IS NULL")
        named = patterns.withColumnRenamed("pattern", "_p")
        values = unknown.join(named, F.col("pattern") == F.col("_p")).groupBy(F.col("value").alias("_v"), "kind").agg(F.max("confidence").alias("belief"))
        guessed = unknown.join(values, F.col("value") == F.col("_v")).select(
            "pattern", "values", "seeds", "kind", "belief", (F.col("belief") >= CONFIDENCE).cast("int").alias("found")
        )
        beliefs = of_form.unionByName(guessed)
        rounds, before, now = rounds + 1, now, patterns.filter(credible).count()
    return patterns.filter(credible).groupBy("pattern").agg(F.max_by("kind", "confidence").alias("kind"))


def personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (id, spans) per row of ``docs``; a span has start, kind, end and ``seed``.

    Positions count characters from 0, ``kind`` is a number in ``KINDS`` and
    ``seed`` tells form (true) from company (false). Spans come in order of
    start and kind. A NULL text has none. Rows with equal ids, NULL among
    them, are kept apart.
    """
    scan = F.arrow_udf(_scan, "array<struct<start:int,kind:int,end:int,value:string,patterns:array<string>>>")
    scanned = checkpointed(docs.select(F.col(id).alias("id"), scan(F.col(text)).alias("found")).withColumn("row", F.monotonically_increasing_id()))
    span = scanned.select("row", F.explode("found").alias("s")).select("row", "s.*")
    seen = span.withColumn("pattern", F.explode("patterns"))
    patterns = checkpointed(credible_patterns(seen.select("pattern", "value", "kind")))
    added = (
        seen.filter("kind IS NULL").drop("kind")
        .join(patterns.withColumnRenamed("pattern", "_p"), F.col("pattern") == F.col("_p"))
        .groupBy("row", "start", "end").agg(F.min("kind").alias("kind"))
        .groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "kind", "end", F.lit(False).alias("seed"))).alias("added"))
    )
    of_form = F.transform(
        F.filter("found", lambda s: s["kind"].isNotNull()),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(True).alias("seed")),
    )
    spans = F.when(F.col("added").isNull(), of_form).otherwise(F.array_sort(F.concat(of_form, "added")))
    return scanned.join(added, F.col("row") == F.col("_row"), "left").select(F.col("id").alias(id), spans.alias("spans"))
