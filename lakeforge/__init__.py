"""lakeforge: Spark-native building blocks and jobs for event streams,
dimensional warehousing, layered lakehouse tables, data quality and fraud
detection.

Operators are plain functions from DataFrames to a DataFrame (usable with
``DataFrame.transform``); jobs in :mod:`lakeforge.plans` compose them over a
folder of Parquet tables.
"""

__version__ = "0.1.0"
