"""Sales linked to customer history, and jobs that skip files, against SQL and hand-written rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.asof import as_of_join
from lakeforge.plans import fraud, history, lakehouse, warehouse
from tests.oracle import assert_same, duck


def at(hour):
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(4)
    # Customer 'big' holds most sales; some sales lie before all versions, some have no customer or time.
    versions = [(f"c{rng.randint(0, 6)}", at(rng.randint(0, 300)), n, f"v{n}") for n in range(60)] + [("big", at(9 * n), 100 + n, f"b{n}") for n in range(20)]
    sales = [(n, rng.choice(["big", "big", "big", None, "nobody", "c1", "c2", "c6"]), at(rng.randint(-50, 400))) for n in range(500)]
    sales += [(501, "big", None), (502, "big", at(9)), (502, "big", at(9))]
    facts = spark.createDataFrame(sales, "id int, customer string, sold timestamp")
    known = spark.createDataFrame([*versions, (None, at(0), 999, "x")], "customer string, since timestamp, lsn int, version string")
    found = as_of_join(facts, known, "customer", "sold", "since", "lsn", "version").collect()

    def expected(customer, sold):
        own = [v for v in versions if v[0] == customer]
        valid = [v for v in own if sold and v[1] <= sold]
        return (max(valid, key=lambda v: v[2]) if valid else min(own, key=lambda v: v[2]))[3] if own else None

    assert sorted((r.id, r.version or "") for r in found) == sorted((i, expected(c, t) or "") for i, c, t in sales)


def test_history_warehouse(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        assert_same(history.warehouse_history_job(spark, tables), tables, history.WAREHOUSE_HISTORY_SQL)


def test_later_loads_continue_keys_and_keep_other_months(spark, sf_dir, tmp_path):
    changes, lines, products = (spark.read.parquet(f"{sf_dir}/{n}.parquet") for n in ("customer_updates", "order_lines", "product_catalog"))
    warehouse = history.HistoryWarehouse(spark, str(tmp_path / "warehouse"))
    early = F.col("updated_at") < F.lit("2023-09-01").cast("timestamp")
    first_sales = F.col("sale_date") < F.lit("2023-09-01").cast("timestamp")
    warehouse.load(changes.filter(early), lines.filter(first_sales), products)
    before = {r.cdc_lsn: r.customer_key for r in warehouse.table("dim_customer").collect()}
    sales = warehouse.table("fact_sales").count()
    warehouse.load(changes, lines.filter(~first_sales), products)
    after = {r.cdc_lsn: r.customer_key for r in warehouse.table("dim_customer").collect()}
    assert before.items() <= after.items() and len(set(after.values())) == len(after)
    assert min(after[n] for n in after.keys() - before.keys()) == max(before.values()) + 1
    assert warehouse.table("fact_sales").count() == lines.select("order_id").distinct().count() > sales > 0


@pytest.mark.parametrize("name", ["related_merchants", "merchant_churn"])
def test_merchant_jobs(spark, sf_dir, odd_dir, name):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(fraud, name)(spark, tables), tables, getattr(fraud, f"{name.upper()}_SQL"))


def test_a_member_of_every_set_and_blocks_of_items(spark, monkeypatch):
    from lakeforge.operators import merchants

    monkeypatch.setattr(merchants, "BLOCK_ITEMS", 4)
    rng = random.Random(8)
    visits = {(f"m{n:02}", "everywhere") for n in range(30)} | {(f"m{rng.randint(0, 29):02}", f"u{rng.randint(0, 40)}") for _ in range(300)}
    rows = [*visits, ("m01", None), (None, "u1"), ("m01", "everywhere")]
    found = merchants.most_similar(spark.createDataFrame(rows, "m string, u string"), "m", "u", 5).collect()
    members = {}
    for m, u in visits:
        members.setdefault(m, set()).add(u)
    expected = []
    for m, own in members.items():
        others = sorted((-len(own & u) / len(own | u), o, len(own & u)) for o, u in members.items() if o != m and own & u)
        expected += [(m, n, o, shared, -s) for n, (s, o, shared) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_query_patterns(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        assert_same(warehouse.query_patterns(spark, tables), tables, warehouse.QUERY_PATTERNS_SQL)


def test_query_pattern_of_single_queries(spark):
    from lakeforge.operators.warehouse import query_pattern

    # Made-up queries.
    queries = {
        "SELECT  a1, 12\n FROM t_2 WHERE x IN (1, 2,3) AND y = 'it 5'\n": "select a1, ? from t_2 where x in (?) and y = ?",
        "\tselect 3.5x, 7 -- 8 rows": "select ?.5x, ? -- ? rows",
        "a IN ('b', 'c' , 4)": "a in (? , ?)",
    }
    rows = spark.createDataFrame([(q,) for q in queries], "q string").select("q", query_pattern(F.col("q")).alias("p"))
    assert {r.q: r.p for r in rows.collect()} == queries


def test_files_read_before_and_after_the_rewrite(spark, sf_dir, odd_dir):
    for tables in (sf_dir, odd_dir):
        found = {(r.merchant_id, r.day): r for r in lakehouse.zorder_skipping(spark, tables).collect()}
        _, rows = duck(tables, "SELECT merchant_id, transaction_timestamp::DATE, count(*) FROM card_transactions GROUP BY ALL")
        assert {key: r.matching_rows for key, r in found.items()} == {(m, d): n for m, d, n in rows}
        assert all(1 <= min(r.files_before, r.files_after) and max(r.files_before, r.files_after) <= lakehouse.SKIPPING_FILES for r in found.values())
        assert sum(r.files_after for r in found.values()) < sum(r.files_before for r in found.values())


def test_files_that_may_match(spark):
    from lakeforge.operators.lakehouse import files_to_read

    day = dt.date(2024, 3, 1)
    files = [("a", "f", day, day), ("g", "k", day, day + dt.timedelta(3)), ("c", "h", day + dt.timedelta(1), day + dt.timedelta(2))]
    index = spark.createDataFrame(files, "lo string, hi string, first_day date, last_day date")
    filters = spark.createDataFrame([("g", day), ("g", day + dt.timedelta(2)), ("z", day)], "v string, d date")
    assert sorted(r.n for r in files_to_read(index, filters, "v", "d", "n").collect()) == [1, 2]
