"""Read the raw Parquet tables a job consumes from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Bytes of files that a stream reads in one micro-batch.
BATCH_BYTES = 256 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; projections and filters applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | str, bytes_per_batch: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream of its files with a fixed schema.

    A table stored as a folder is followed as new files land in it; a table
    stored as one file is matched by a pattern, which the file source
    accepts where it rejects a plain file path. A micro-batch takes files up to
    a total size, so many small files don't make many micro-batches.
    """
    path = table_path(tables_dir, name)
    source = path if is_dir(spark, path) else path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header; with no schema the column types are inferred
    (one extra pass over the data), so production jobs should pass one.
    Further reader options (formats, separators) pass through."""
    reader = spark.read.option("header", True).options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
