"""Mix the documents of several sources to target shares of the words.

Everything here is a DataFrame expression. Documents get a random but
repeatable key; sorting each source by it and adding up sizes tells where the
source's budget ends. The sums are taken in two steps, first over buckets of
neighbouring keys and then inside the one bucket per source in which the
budget ends, so that a source holding most of the corpus is never sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.keys import join_lookup
from lakeforge.session import checkpointed

#: Buckets of hash keys per source (2 ** BUCKET_BITS); a bucket is what one task sorts.
BUCKET_BITS = 12


def _of_source() -> Column:
    return F.col("source").eqNullSafe(F.col("_source"))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to the rows (source, source_size) of ``sizes``.

    Targets share the sum of all sizes in proportion to ``weights`` (source,
    weight). None exceeds ``max_epochs`` times its source's size; what is cut
    off there goes to the other sources by weight, until all fit. Sorted by
    how soon they reach their limit, the sources that do are a prefix, so
    running sums over one row per source give the final shares at once.
    """
    limit = F.col("source_size") * max_epochs
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    joined = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    shared = joined.withColumn("_level", left / F.sum("weight").over(after))
    fits = F.col("weight") * F.col("_level") < limit
    level = F.max(F.when(fits, F.col("_level"))).over(Window.partitionBy())
    target = F.least(limit.cast("double"), F.coalesce(F.col("weight") * level, limit.cast("double")))
    return shared.select("source", "source_size", "weight", target.alias("target"))


def sort_key(id: str | Column, seed: int = 0) -> Column:
    """A repeatable random number by which a source's documents are taken in turn."""
    return F.xxhash64(F.lit(seed), id)


def mix_plan(sized: DataFrame, weights: DataFrame, max_epochs: int = 3) -> DataFrame:
    """One row per source: its size, target and which keys are taken once more than ``epochs`` times.

    ``sized`` has a row (source, size, key) per document. Taken are the keys
    below ``start``, those up to ``cut``, and ``closing``.
    """
    bucket = F.shiftright("key", 64 - BUCKET_BITS)
    buckets = checkpointed(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = checkpointed(
        source_targets(sizes, weights, max_epochs)
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    by_bucket = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = checkpointed(
        join_lookup(buckets.withColumn("_upto", F.sum("size").over(by_bucket)), budgets, _of_source())
        .filter((F.col("_upto") - F.col("size") < F.col("rest")) & (F.col("_upto") >= F.col("rest")))
        .select("_source", "bucket", (F.col("rest") - F.col("_upto") + F.col("size")).alias("left"))
    )
    by_key = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.max(F.when(F.col("_upto") <= F.col("left"), F.struct("key", "_upto")))
    cuts = (
        join_lookup(sized.withColumn("_bucket", bucket), last, _of_source() & (F.col("_bucket") == F.col("bucket")))
        .withColumn("_upto", F.sum("size").over(by_key))
        .groupBy("_source", "left", F.shiftleft("bucket", 64 - BUCKET_BITS).alias("start")).agg(taken.alias("taken"))
        .select("_source", "start", F.col("taken.key").alias("cut"), (F.col("left") - F.coalesce("taken._upto", F.lit(0))).alias("gap"))
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        join_lookup(sized, checkpointed(cuts), _of_source())
        .filter((F.col("key") >= F.col("start")) & (F.col("cut").isNull() | (F.col("key") > F.col("cut"))) & (miss < F.col("gap")))
        .groupBy("_source").agg(F.min_by("key", F.struct(miss, "key")).alias("closing"))
    )
    plan = budgets
    for found in (cuts, closing):
        plan = plan.join(found.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return checkpointed(plan.select("_source", "source_size", "target", "epochs", "start", "cut", "closing"))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and ``key``."""
    once_more = [F.coalesce(c, F.lit(False)) for c in (F.col("key") < F.col("start"), F.col("key") <= F.col("cut"), F.col("key") == F.col("closing"))]
    copies = F.col("epochs") + F.when(once_more[0] | once_more[1] | once_more[2], 1).otherwise(0)
    return join_lookup(rows, plan, _of_source()).select(*rows.columns, "source_size", "target", copies.alias("copies"))


def _sized(docs: DataFrame, id: str, source: str, text: str, seed: int) -> DataFrame:
    return checkpointed(docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), sort_key(F.col(id), seed).alias("key")
    ))


def mix_sizes(docs: DataFrame, weights: DataFrame, id: str = "doc_id", source: str = "source",
              text: str = "text", max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """One row (id, source, size, source_size, target, copies) per row of ``docs``.

    ``copies`` says how often the mix takes the document. A source with a
    target of 2.4 times its size is taken whole twice, and then documents in
    the order of their random keys as long as they fit the budget. Of the
    others, the one whose size comes closest to what is left closes the gap.
    Keys depend on the id and ``seed`` alone, so reruns agree; rows with one
    id (NULL included) are taken together. Texts that are NULL or blank have
    size 0 and are taken with their neighbours. Sources missing in
    ``weights`` are left out.
    """
    sized = _sized(docs, id, source, text, seed)
    return with_copies(sized, mix_plan(sized, weights, max_epochs)).drop("key").withColumnRenamed("id", id)


def mix(docs: DataFrame, weights: DataFrame, id: str = "doc_id", source: str = "source",
        text: str = "text", max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them (see ``mix_sizes``).

    The plan is a row per source, so texts stay where they are.
    """
    plan = mix_plan(_sized(docs, id, source, text, seed), weights, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), sort_key(F.col(id), seed).alias("key"))
    taken = with_copies(rows, plan).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("row.*")


def cycling_weights(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources of ``docs``, in code point order with NULL last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(w) for w in weights])
    return docs.select(F.col(source).alias("source")).distinct().select(
        "source", F.get(values, place % len(weights)).alias("weight")
    )
