"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, label) giving every node of ``edges`` (src, dst) the
    smallest node of its component, whatever the components' size or length.

    Alternates two steps until the edges no longer change: every node hangs
    its larger neighbours on its smallest one, then hangs itself and its
    smaller neighbours on the smallest of those. The graph ends as one star
    per component after a number of rounds that grows with the logarithm of
    the longest path. A step is one grouped minimum (combined before the
    shuffle) and one join back, which adaptive execution splits where a node
    has very many edges. Self-loops and edges with a NULL end are ignored,
    so a node that occurs in no other edge is not returned.
    """
    stars = checkpointed(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
        .distinct()
    )
    seen = _fingerprint(stars)
    while True:
        stars = checkpointed(_hang_smaller(_hang_larger(stars)).distinct())
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("label").alias("node"), "label").distinct()
    return stars.unionByName(roots)


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
    smallest = both.groupBy(F.col("node").alias("_node")).agg(F.least(F.min("label"), F.first("node")).alias("_least"))
    larger = both.filter(F.col("label") > F.col("node"))
    return larger.join(smallest, F.col("node") == F.col("_node")).select(
        F.col("label").alias("node"), F.col("_least").alias("label")
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy(F.col("node").alias("_node")).agg(F.min("label").alias("_least"))
    others = edges.join(smallest, F.col("node") == F.col("_node")).filter(F.col("label") != F.col("_least"))
    return others.select(F.col("label").alias("node"), F.col("_least").alias("label")).unionByName(
        smallest.select(F.col("_node").alias("node"), F.col("_least").alias("label"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash sum, to tell whether a round changed anything."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()
    )
