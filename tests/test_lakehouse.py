import pytest
from pyspark.sql import functions as F

from lakeforge.plans import lakehouse as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    ("medallion_job", plans.MEDALLION_JOB_SQL, ()),
    ("upsert", plans.UPSERT_SQL, ()),
    ("recent_gold_view", plans.RECENT_GOLD_VIEW_SQL, ()),
    ("change_feed", plans.CHANGE_FEED_SQL, ()),
    ("restore_version", plans.RESTORE_VERSION_SQL, ()),
    ("change_history", plans.CHANGE_HISTORY_SQL, ()),
    ("table_as_of", plans.TABLE_AS_OF_SQL, ()),
    ("history_retention", plans.HISTORY_RETENTION_SQL, ()),
    ("retention_tiers", plans.RETENTION_TIERS_SQL, ()),
    ("zorder_rewrite", plans.ZORDER_REWRITE_SQL, ()),
    ("compact_files", plans.COMPACT_FILES_SQL, ()),
    ("cluster_rewrite", plans.CLUSTER_REWRITE_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_lakehouse_jobs_match_sql(spark, sf_dir, odd_dir, name, sql, ignore):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(plans, name)(spark, tables), tables, sql, ignore=ignore, digits=6)


def _files(df):
    return sorted({r.f for r in df.select(F.col("_metadata.file_path").alias("f")).collect()})


def test_rewrites_lay_out_files(spark, sf_dir):
    import pyarrow.parquet as pq

    compacted = plans.compact_files(spark, sf_dir)
    assert len(_files(compacted)) == 1
    clustered = plans.cluster_rewrite(spark, sf_dir)
    files = _files(clustered)
    assert 1 <= len(files) <= 4
    for f in files:
        rows = pq.read_table(f.replace("file:", "")).select(["customer_id", "sale_date"]).to_pylist()
        keys = [((r["customer_id"] is not None), r["customer_id"] or "", r["sale_date"]) for r in rows]
        assert keys == sorted(keys)


def test_medallion_rerun_changes_nothing(spark, sf_dir, tmp_path):
    from lakeforge.sources.tables import read_table

    landing = read_table(spark, sf_dir, "landing_events")
    root = str(tmp_path / "layers")
    first = sorted(map(repr, plans.run_medallion(spark, landing, root, "t1").collect()))
    second = sorted(map(repr, plans.run_medallion(spark, landing, root, "t1").collect()))
    assert first == second


def test_medallion_second_run_drops_unfit_events_and_accepts_new_columns(spark, tmp_path):
    # Made-up extracts: in the second, e1 lost its user and a column is new.
    columns = "load_id long, event_id string, user_id string, event_type string, event_timestamp string, revenue string, user_country string"
    first = [(1, "e1", "u1", "buy", "2024-01-01", "2", "DE"), (1, "e2", "u2", "buy", "2024-01-01", "3", "DE")]
    second = [(2, "e1", None, "buy", "2024-01-01", "2", "DE", "web"), (2, "e3", "u3", "buy", "2024-01-01", "5", "DE", "app")]
    root = str(tmp_path / "layers")
    plans.run_medallion(spark, spark.createDataFrame(first, columns), root, "twice")
    later = spark.createDataFrame(second, columns + ", channel string")
    gold = plans.run_medallion(spark, later, root, "twice").collect()
    assert [(r.record_count, r.total_revenue) for r in gold] == [(2, 8.0)]
    silver = {r.event_id: r.channel for r in spark.table("silver_events_twice").collect()}
    assert silver == {"e2": None, "e3": "app"}
    assert spark.table("bronze_events_twice").filter("channel IS NOT NULL").count() == 2
    # The first extract again: its older version of e1 stays out.
    plans.run_medallion(spark, spark.createDataFrame(first, columns), root, "twice")
    assert {r.event_id for r in spark.table("silver_events_twice").collect()} == {"e2", "e3"}


def test_file_and_table_statistics(spark, sf_dir):
    import os

    import duckdb

    path = os.path.join(sf_dir, "card_transactions.parquet")
    want = duckdb.sql(
        f"SELECT count(*), min(amount), max(amount), count(*) - count(amount), min(transaction_timestamp), "
        f"max(transaction_timestamp), count(DISTINCT CAST(transaction_timestamp AS DATE)) FROM read_parquet('{path}')"
    ).fetchall()[0]
    (files,) = plans.file_statistics(spark, sf_dir).collect()
    assert files.file_path.endswith("card_transactions.parquet")
    assert (files.row_count, files.min_amount, files.max_amount, files.null_amount) == want[:4]
    assert files.min_time.replace(tzinfo=None) == want[4].replace(tzinfo=None)
    assert files.max_time.replace(tzinfo=None) == want[5].replace(tzinfo=None)
    (table,) = plans.table_statistics(spark, sf_dir).collect()
    size = os.path.getsize(path)
    assert (table.size_bytes, table.file_count, table.median_file_bytes) == (size, 1, size)
    assert (table.row_count, table.distinct_dates) == (want[0], want[6])
