"""How each source's choice of words departs from the rest of its language.

Every group (a language's source) gives each kept term of the language a price
``p = 1 + floor(10^9 (count + 1) / (N + V))``: its smoothed relative frequency
in billionths, where V terms are kept and occur N times in the group. A term's
divergence from q is ``floor((p - q)^2 / q)``, all in whole numbers.

To compare all sources of a language pairwise, each source's column of prices
is written as one-hot level columns: one indicator per price, with a 1 for
each term at that price. That matrix' transpose times itself holds the joint
table of every two sources: how many terms have price p in one and q in the
other. Tables are added up from products over blocks of terms and priced cell
by cell, so a term's cost doesn't depend on how often it occurs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.keys import join_lookup
from lakeforge.session import checkpointed, run_dir

#: Documents of a language in which a kept term occurs at least.
LEAST_DOCS = 3
#: Terms listed per group at most, a part of the report's definition.
TOP_TERMS = 200
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Terms in a block of the matrix product. Blocks hold terms of like frequency, so they have few levels.
BLOCK_TERMS = 64
#: Sources whose level columns are multiplied at once.
BLOCK_SOURCES = 32

#: Lower-cases A-Z and turns all other ASCII characters but a-z into spaces; terms hold any other character.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: The whole report in SQL, for comparison on small tables.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), uses AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), sizes AS (SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang
), counts AS (SELECT lang, source, term, count(*) AS n FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
  SELECT g.lang, g.source, coalesce(sum(n), 0) AS n FROM (SELECT DISTINCT lang, source FROM docs) g
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source GROUP BY ALL
), prices AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS count,
    1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 1)) // (g.n + s.v)::HUGEINT AS p,
    1 + (1000000000::HUGEINT * (k.total + 1)) // (s.n + s.v)::HUGEINT AS q
  FROM groups g JOIN sizes s USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM prices a JOIN prices b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM prices WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rows (lang, source, term, n, docs): a term's occurrences in a group, and documents
    of the language that hold it, to be added up over its sources.

    NULL counts as ''. Tasks count their documents first and pass on sums, so
    a term has no more rows than tasks and sources, however common it is. They
    are brought together by term, which serves later sums per term as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                terms = text.translate(_TERM_BYTES).split()
                groups[lang, source].update(terms)
                holders[lang].update(set(terms))
            if sum(map(len, groups.values())) > HELD_COUNTS:
                yield from passed_on(groups, holders)
        yield from passed_on(groups, holders)

    def passed_on(groups: dict[tuple, Counter], holders: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        while groups:
            (lang, source), uses = groups.popitem()
            size, docs = len(uses), holders[lang]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, size),
                    pa.repeat(source, size),
                    pa.array(uses, pa.binary()).cast(pa.string()),
                    pa.array(uses.values(), pa.int64()),
                    # The first source to pass on a term takes all of its documents along.
                    pa.array([docs.pop(term, 0) for term in uses], pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))
    partial = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column, size: Column) -> Column:
    """``1 + floor(10^9 (count + 1) / size)``, exact for counts of any size."""
    billionths = F.call_function("div", F.lit(1_000_000_000) * (count + 1), size)
    # Beyond this, the product doesn't fit a long integer.
    exact = F.call_function("div", F.lit(1_000_000_000) * (count + 1).cast("decimal(20,0)"), size.cast("decimal(20,0)"))
    return F.when(count < 9_000_000_000, billionths).otherwise(exact) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def pair_values(prices: DataFrame) -> DataFrame:
    """Rows (lang, a, b, value) from rows (lang, total, prices), one per term: the summed divergence of source number a from b."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            starts = np.nonzero(np.append(True, langs[1:] != langs[:-1]))[0] if len(langs) else []
            for a, b in zip(starts, [*starts[1:], len(langs)]):
                levels = batch["prices"][a:b].flatten().to_numpy().reshape(b - a, -1)
                values = sums.setdefault(langs[a], np.zeros((levels.shape[1],) * 2, np.int64))
                for first in range(0, b - a, BLOCK_TERMS):
                    _add_joint_tables(values, levels[first : first + BLOCK_TERMS])
        for lang, values in sums.items():
            a, b = np.indices(values.shape)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * values.size, "a": a.ravel(), "b": b.ravel(), "value": values.ravel()})

    # Neighbours in this order are about as frequent, so a block of them has few levels.
    ordered = prices.sortWithinPartitions("lang", "total")
    partial = ordered.select("lang", "prices").mapInArrow(multiply, "lang string, a long, b long, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def _one_hot(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator columns for each column's values: the matrix, each indicator's value, and where each column's indicators begin."""
    column = np.arange(levels.shape[1], dtype=np.int64) << 32
    found, place = np.unique(levels + column, return_inverse=True)
    matrix = np.zeros((len(levels), len(found)))
    matrix[np.arange(len(levels))[:, None], place.reshape(levels.shape)] = 1
    return matrix, found & 0xFFFFFFFF, np.searchsorted(found, column)


def _add_joint_tables(values: np.ndarray, levels: np.ndarray) -> None:
    """Add to ``values`` the divergences of these terms' prices (a row per term, a column per source)."""
    parts = range(0, levels.shape[1], BLOCK_SOURCES)
    hot = [_one_hot(levels[:, s : s + BLOCK_SOURCES]) for s in parts]
    for a, (left, p, own) in zip(parts, hot):
        for b, (right, q, other) in zip(parts, hot):
            joint = (left.T @ right).astype(np.int64)
            cells = joint * ((p[:, None] - q) ** 2 // q)
            values[a : a + len(own), b : b + len(other)] += np.add.reduceat(np.add.reduceat(cells, own, 0), other, 1)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Rows (lang, source, part, item, value, rank).

    Part ``pair`` gives each other source of the language with its divergence
    over all kept terms, part ``term`` the terms that the source uses more than
    its language does, down to rank ``TOP_TERMS``. NULL text, language or
    source counts as ''. A language without kept terms has pairs of value 0.
    The numbers of a language's sources lie in one row, as does its result's
    square of them.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "divergence")
    counted = term_counts(docs, lang, source, text).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    counted.filter(F.col("docs") >= LEAST_DOCS).drop("docs").write.parquet(folder)
    kept = spark.read.parquet(folder)

    uses = kept.select("lang", "term", "total", F.explode("counts").alias("source", "n"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_n"))
    occurring = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source")))).distinct()
    groups = checkpointed(
        occurring.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "v", "lang_n")))
    )

    p = price(F.col("n"), F.col("size"))
    q = price(F.col("total"), F.col("lang_size"))
    group_sizes = groups.select("lang", "source", (F.col("n") + F.col("v")).alias("size"), (F.col("lang_n") + F.col("v")).alias("lang_size"))
    priced = join_lookup(uses, group_sizes, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"))
    terms = priced.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))

    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", (F.col("n") + F.col("v")).alias("size")))).alias("sources"))
    prices = F.transform("sources", lambda s: price(F.coalesce(F.col("counts")[s["source"]], F.lit(0)), s["size"]))
    values = pair_values(join_lookup(kept, sources, "lang").select("lang", "total", prices.alias("prices")))
    numbered = sources.select("lang", F.posexplode("sources").alias("a", "own"), "sources").select(
        "lang", "a", F.col("own.source").alias("source"), F.posexplode("sources").alias("b", "other")
    )
    pairs = numbered.filter("a <> b").join(values, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_TERMS)
    )
