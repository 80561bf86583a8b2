"""The divergence report against SQL over the same rows."""

import pytest

from lakeforge.llm import divergence
from lakeforge.llm.queries import source_divergence
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_equals_sql(spark, tables, sf_dir, odd_dir):
    folder = {"sf0.01": sf_dir, "odd": odd_dir}[tables]
    assert_same(source_divergence(spark, folder), folder, divergence.SOURCE_DIVERGENCE_SQL)


def test_small_groups_and_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 2)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 3)
    texts = ["Red red blue", "blue RED Été été", "red-blue_blue9green", "green green red", None, "", "blue été été"]
    rows = [(n % 5, text, lang, source) for n, (lang, source) in enumerate([("a", "x"), ("a", "y"), ("a", None), (None, "x")] * 3) for text in texts]
    # 'b' keeps no term, and 'c' has a single source.
    rows += [(90, "alone", "b", "x"), (91, None, "b", "y"), (92, "one one", "c", "x"), (93, "one", "c", "x"), (94, "one", "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.coalesce(1).write.parquet(f"{tmp_path}/parts")
    (part,) = (tmp_path / "parts").glob("part-*.parquet")
    part.rename(tmp_path / "documents.parquet")
    clashing = docs.selectExpr("*", "1 AS n", "2 AS term", "3 AS total", "4 AS p")
    found = divergence.source_divergence(clashing)
    assert_same(found, str(tmp_path), divergence.SOURCE_DIVERGENCE_SQL)
    assert sorted((r.lang, r.value) for r in found.filter("part = 'pair' AND lang = 'b'").collect()) == [("b", 0), ("b", 0)]


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
