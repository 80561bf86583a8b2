"""A feature table in hash buckets: written values with a time to live, upserted bucket by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.sequence import top_per_key
from lakeforge.session import checkpointed
from lakeforge.sources.tables import path_exists

FEATURE_SCHEMA = (
    "entity_id string, feature_name string, value double, computed_at timestamp, expires_at timestamp, source_transaction_id string"
)
#: A value is written once per source; a later write of it replaces the earlier one.
KEY = ("entity_id", "feature_name", "source_transaction_id")


class FeatureTable:
    """Written feature values in a folder, partitioned by a hash of the entity.

    Values stay after they expire, so that features can be looked up as of any
    time, until :meth:`expire` removes them.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], f"{FEATURE_SCHEMA}, bucket int")
        return self.spark.read.schema(f"{FEATURE_SCHEMA}, bucket int").parquet(self.folder)

    def upsert(self, writes: DataFrame) -> None:
        """Add ``writes``, replacing values of the same key; only their entities' buckets are rewritten."""
        placed = writes.withColumn("bucket", F.pmod(F.xxhash64("entity_id"), F.lit(self.buckets)).cast("int"))
        touched = [r["bucket"] for r in placed.select("bucket").distinct().collect()]
        both = self.read().filter(F.col("bucket").isin(touched)).unionByName(placed)
        self._replace(top_per_key(both, KEY, [F.desc("computed_at"), F.desc("expires_at")]))

    def expire(self, before: str) -> None:
        """Remove values that expired before a time; buckets that hold none stay as they are."""
        old = F.col("expires_at") < F.lit(before).cast("timestamp")
        touched = [r["bucket"] for r in self.read().filter(old).select("bucket").distinct().collect()]
        # A bucket without any value left keeps its last one, as an empty partition isn't written.
        kept = self.read().filter(F.col("bucket").isin(touched))
        last = top_per_key(kept, ["bucket"], [F.desc("expires_at"), F.desc("source_transaction_id")])
        self._replace(kept.filter(~old).unionByName(last.filter(old)))

    def _replace(self, rows: DataFrame) -> None:
        # The rows come from the partitions that they replace.
        settled = checkpointed(rows).repartition("bucket")
        settled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.folder)
