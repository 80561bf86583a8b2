import pytest

from lakeforge.plans import warehouse as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    ("warehouse_daily_load", plans.WAREHOUSE_DAILY_LOAD_SQL, ()),
    ("warehouse_model_rebuild", plans.WAREHOUSE_MODEL_REBUILD_SQL, ("sales_key",)),
    ("dim_date", plans.DIM_DATE_SQL, ("created_at",)),
    ("surrogate_keys", plans.SURROGATE_KEYS_SQL, ()),
    ("scd2_merge", plans.SCD2_MERGE_SQL, ()),
    ("cdc_apply", plans.CDC_APPLY_SQL, ()),
    ("scd1_merge", plans.SCD1_MERGE_SQL, ()),
    ("conformed_dimension", plans.CONFORMED_DIMENSION_SQL, ("created_at",)),
    ("sales_by_customer", plans.SALES_BY_CUSTOMER_SQL, ()),
    ("slowest_queries", plans.SLOWEST_QUERIES_SQL, ()),
    ("segment_category_sales", plans.SEGMENT_CATEGORY_SALES_SQL, ()),
    ("top_customers", plans.TOP_CUSTOMERS_SQL, ()),
    ("periodic_facts", plans.PERIODIC_FACTS_SQL, ()),
    ("load_audit", plans.LOAD_AUDIT_SQL, ("source", "target", "rule")),
]


@pytest.mark.parametrize("name,sql,ignore", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_warehouse_jobs_match_sql(spark, sf_dir, odd_dir, name, sql, ignore):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(plans, name)(spark, tables), tables, sql, ignore=ignore, digits=6)


def test_surrogate_keys_continue_across_runs(spark, sf_dir):
    from pyspark.sql import functions as F

    from lakeforge.operators.keys import continue_keys, dense_keys
    from lakeforge.sources.tables import read_table

    changes = read_table(spark, sf_dir, "customer_updates")
    split = changes.approxQuantile("cdc_lsn", [0.5], 0.0)[0]
    order = [F.col("first_lsn"), F.col("customer_id")]
    first = changes.filter(F.col("cdc_lsn") <= split).groupBy("customer_id").agg(F.min("cdc_lsn").alias("first_lsn"))
    keyed = dense_keys(first, order, "customer_key")
    everything = changes.groupBy("customer_id").agg(F.min("cdc_lsn").alias("first_lsn"))
    added = continue_keys(everything, keyed, "customer_id", "customer_key", order)
    two_runs = {r.customer_id: r.customer_key for r in keyed.unionByName(added).collect()}
    one_run = {r.customer_id: r.customer_key for r in plans.surrogate_keys(spark, sf_dir).collect()}
    assert two_runs == one_run
    rerun = continue_keys(everything, keyed.unionByName(added), "customer_id", "customer_key", order)
    assert rerun.count() == 0


def test_daily_load_keeps_product_keys_and_changes_nothing_when_rerun(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    from lakeforge.sources.tables import read_table

    changes, lines, products = (read_table(spark, odd_dir, t) for t in ("customer_updates", "order_lines", "product_catalog"))
    top = products.agg(F.min("product_id")).first()[0]
    load = plans.DailyLoad(spark, str(tmp_path / "warehouse"))

    def tables():
        names = ("dim_customer", "dim_product", "fact_sales", "agg_daily_sales", "load_gate")
        return {n: sorted(map(repr, load.read(n).collect())) for n in names}

    load.run(changes, lines, products.filter(F.col("product_id") != top))
    load.run(changes, lines, products)
    fact, dim = load.read("fact_sales"), load.read("dim_product")
    keyed = fact.filter("product_key IS NOT NULL").select("product_id", "product_key").distinct()
    assert keyed.count() > 0
    assert keyed.exceptAll(dim.select("product_id", "product_key").distinct()).count() == 0
    assert load.read("load_gate").count() == 1
    before = tables()
    load.run(changes, lines, products)
    assert tables() == before


def test_a_later_load_adds_up_its_own_months_only(spark, sf_dir, tmp_path):
    """Two loads, one per half of the sales, give the tables of one load; the second leaves the first one's months alone."""
    import os

    from pyspark.sql import functions as F

    from lakeforge.sources.tables import read_table

    changes, lines, products = (read_table(spark, sf_dir, t) for t in ("customer_updates", "order_lines", "product_catalog"))
    late = F.col("sale_date") >= "2023-10-01"
    parts, whole = plans.DailyLoad(spark, str(tmp_path / "parts")), plans.DailyLoad(spark, str(tmp_path / "whole"))
    parts.run(changes, lines.filter(~late), products)

    def files(table):
        return {os.path.join(d, f) for d, _, names in os.walk(parts.path(table)) for f in names if f.endswith(".parquet")}

    tables = ("fact_sales", "agg_daily_sales", "agg_customer_months")
    before = {table: files(table) for table in tables}
    parts.run(changes, lines.filter(late), products)
    whole.run(changes, lines, products)
    for table in tables:
        assert before[table] and before[table] <= files(table)
    for table in ("agg_daily_sales", "agg_sales_by_customer"):
        assert sorted(map(str, parts.read(table).collect())) == sorted(map(str, whole.read(table).collect()))


def test_second_runs_append(spark, sf_dir, tmp_path):
    from lakeforge.plans import lakehouse, quality

    for job in (plans.load_audit, quality.quality_score, quality.quality_alerts, lakehouse.change_feed, lakehouse.restore_version):
        once = job(spark, sf_dir, str(tmp_path / job.__name__)).count()
        assert job(spark, sf_dir, str(tmp_path / job.__name__)).count() == 2 * once > 0
