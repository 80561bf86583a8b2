"""Jobs over a folder of raw Parquet tables.

Each public function takes ``(spark, tables_dir)`` and returns the job's
result as a DataFrame; jobs with sinks write them below the session's shared
folder (``spark.checkpoint.dir``) before returning.
"""
