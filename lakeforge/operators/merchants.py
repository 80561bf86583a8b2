"""How merchants' customers overlap and stay."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.keys import dense_keys
from lakeforge.session import checkpointed

#: Items whose overlaps are counted in one matrix.
BLOCK_ITEMS = 1024
#: Parts into which the members of two blocks are dealt.
MEMBER_PARTS = 16


def shared_members(sets: DataFrame) -> DataFrame:
    """Rows (a, b, shared), a < b: the members that items number a and b share, if any.

    ``sets`` has a row (item, member) per membership, items numbered from 0. A
    member's items are kept as short lists, one per block of items, and two
    blocks' lists are counted into one matrix. A member of every item thus
    costs a few lists and not a row for each two items.
    """
    lists = sets.groupBy("member", F.floor(F.col("item") / BLOCK_ITEMS).alias("block")).agg(
        F.collect_set((F.col("item") % BLOCK_ITEMS).cast("int")).alias("items")
    )
    lists = checkpointed(lists)
    other = lists.select("member", F.col("block").alias("block_b"), F.col("items").alias("items_b"))
    pairs = lists.withColumnsRenamed({"block": "block_a", "items": "items_a"}).join(other, "member").filter("block_a <= block_b")
    blocks = ["block_a", "block_b"]
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("member"), F.lit(MEMBER_PARTS)))
    dealt = dealt.repartition(*blocks, "part").sortWithinPartitions(*blocks).select(*blocks, "items_a", "items_b")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, np.zeros((BLOCK_ITEMS, BLOCK_ITEMS), np.int64)

        def counted() -> pa.RecordBatch:
            a, b = np.nonzero(counts)
            shared = counts[a, b]
            counts[:] = 0
            first_a, first_b = (BLOCK_ITEMS * block for block in at)
            return pa.RecordBatch.from_arrays([pa.array(a + first_a), pa.array(b + first_b), pa.array(shared)], ["a", "b", "shared"])

        for batch in batches:
            columns = (batch["block_a"].to_pylist(), batch["block_b"].to_pylist(), batch["items_a"], batch["items_b"])
            for block_a, block_b, a, b in zip(*columns):
                if at not in (None, (block_a, block_b)):
                    yield counted()
                at = block_a, block_b
                counts[np.ix_(a.values.to_numpy(), b.values.to_numpy())] += 1
        if at:
            yield counted()

    partial = dealt.mapInArrow(count, "a long, b long, shared long").filter("a < b")
    return partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def most_similar(visits: DataFrame, item: str, member: str, top: int) -> DataFrame:
    """Per item, the ``top`` others whose members overlap most with its own, by the
    share of common members among the members of either; ties in order of the item.

    Repeated and NULL memberships don't count.
    """
    distinct = visits.select(item, member).dropna().distinct()
    sizes = checkpointed(dense_keys(distinct.groupBy(item).agg(F.count("*").alias("size")), [F.col(item)], "number", start=0))
    sets = distinct.join(sizes, item).select(F.col("number").alias("item"), F.col(member).alias("member"))
    shared = shared_members(sets)
    both = shared.unionByName(shared.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    a, b = (sizes.select(F.col("number").alias(side), F.col(item).alias(f"item_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    ranked = both.join(a, "a").join(b, "b").withColumn("similarity", similarity)
    rank = F.row_number().over(Window.partitionBy("item_a").orderBy(F.desc("similarity"), "item_b"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_a", "rank", "item_b", "shared", "similarity")


def churn(visits: DataFrame, item: str, member: str, later: Column) -> DataFrame:
    """Per item: members of the earlier period, how many returned ``later``, who came new, and the share that stayed away."""
    periods = visits.groupBy(item, member).agg(F.bool_or(~later).alias("_before"), F.bool_or(later).alias("_after"))
    counts = periods.groupBy(item).agg(
        F.count_if("_before").alias("earlier_customers"),
        F.count_if(F.col("_before") & F.col("_after")).alias("returning_customers"),
        F.count_if(~F.col("_before")).alias("new_customers"),
    )
    return counts.withColumn("churn_rate", 1 - F.try_divide("returning_customers", "earlier_customers"))
