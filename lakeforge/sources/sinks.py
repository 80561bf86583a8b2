"""Streaming sinks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def console_sink(stream: DataFrame, name: str, output_mode: str = "append") -> StreamingQuery:
    """Print every micro-batch untruncated (for inspection, not production)."""
    return (
        stream.writeStream.format("console")
        .queryName(name)
        .outputMode(output_mode)
        .option("truncate", False)
        .start()
    )


def memory_sink(stream: DataFrame, name: str, output_mode: str = "append") -> StreamingQuery:
    """Collect micro-batches into an in-memory table named ``name`` (tests)."""
    return stream.writeStream.format("memory").queryName(name).outputMode(output_mode).start()


def parquet_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink is exactly-once with its checkpoint."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.start(path)


def topic_records(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, value) records for a message topic: the value is the fields as JSON."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))
