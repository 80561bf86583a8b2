"""Round trips of the readers and of the silver cleaning step."""

import os

from pyspark.sql import functions as F

from lakeforge.operators.lakehouse import silver_rows
from lakeforge.sources.event_messages import parse_events
from lakeforge.sources.tables import read_csv, read_table
from lakeforge.sources.transactions import parse_transactions


def test_transactions_round_trip_through_json(spark, sf_dir):
    txns = read_table(spark, sf_dir, "card_transactions")
    cols = ["transaction_id", "user_id", "merchant_id", "amount", "merchant_category", "location", "device_type"]
    messages = txns.select(
        F.to_json(
            F.struct(*cols, F.date_format("transaction_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"))
        ).alias("value")
    )
    back = parse_transactions(messages)
    want = txns.select(*cols, "transaction_timestamp")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_malformed_transaction_gives_nulls(spark):
    # Made-up message values for the test: one cut short, one with a bad time.
    rows = [('{"transaction_id": "t1", "amount": 1',), ('{"transaction_id": "t2", "amount": "x", "timestamp": "soon"}',)]
    out = parse_transactions(spark.createDataFrame(rows, "value string")).collect()
    assert out[0].transaction_id is None
    assert out[1].transaction_id == "t2" and out[1].amount is None and out[1].transaction_timestamp is None


def test_csv_round_trip(spark, sf_dir, tmp_path):
    products = read_table(spark, sf_dir, "product_catalog")
    path = str(tmp_path / "products_csv")
    stamp = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    products.write.option("header", True).option("timestampFormat", stamp).csv(path)
    back = read_csv(spark, path, products.schema, timestampFormat=stamp)
    assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0
    inferred = read_csv(spark, path)
    assert inferred.count() == products.count()


def test_silver_rows_keep_undefined_numbers_and_drop_missing_ones(spark):
    # Made-up rows: a missing key, an undefined number, text that is no number.
    rows = [("e1", 1.5, "3.7"), (None, 1.0, "1"), ("e3", float("nan"), "N/A"), ("e4", None, "1")]
    df = spark.createDataFrame(rows, "event_id string, weight double, revenue string")
    typed = {"amount": F.col("revenue").try_cast("double")}
    out = silver_rows(df, ["event_id", "weight"], typed, {"twice": F.col("amount") * 2}).orderBy("event_id").collect()
    assert [(r.event_id, r.amount, r.twice) for r in out] == [("e1", 3.7, 7.4), ("e3", None, None)]
    assert all(r.processing_time is not None for r in out)


def test_only_whole_json_objects_are_events(spark):
    # Made-up payloads: the first four are JSON objects, the others are not.
    good = [
        '{"event_id": "a", "properties": "n/a", "value": "abc"}',
        '{"event_id": "b", "properties": []}',
        ' {"event_id": "c", "value": 2.5, "properties": {"source": "web"}} ',
        "{}",
    ]
    bad = ["{'event_id': 'd'}", '{"event_id": "e"} more', '{"event_id": "f"}, {}', '{"event_id": "g"}]', "[]", "1", "", "null", None,
           '{"event_id": "h"', '[{"event_id": "i"}]', '{"value": NaN}', '{"event_id": "j"}}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "n int, payload string")
    rows = parse_events(df).orderBy("n").collect()
    assert [r.is_object for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r.event_id for r in rows[:4]] == ["a", "b", "c", None]
    assert (rows[0].value, rows[0].value_text) == (None, "abc")
    assert (rows[2].value, rows[2].prop_source) == (2.5, "web")
    assert all(r.event_id is None for r in rows[4:])


def test_stream_sinks(spark, tmp_path):
    """A stream appended to files by date, continued after more rows land, and printed."""
    from lakeforge.sources import sinks

    def land(*days):
        rows = spark.createDataFrame([(d, n) for n, d in enumerate(days)], "day string, n int")
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        return spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/in")

    for days in (("2024-03-01", "2024-03-02"), ("2024-03-02",)):
        query = sinks.parquet_sink(land(*days), f"{tmp_path}/out", f"{tmp_path}/checkpoint", "day")
        query.processAllAvailable()
        query.stop()
    assert sorted(str(r.day) for r in spark.read.parquet(f"{tmp_path}/out").collect()) == ["2024-03-01", "2024-03-02", "2024-03-02"]
    assert (tmp_path / "out" / "day=2024-03-01").is_dir()
    printed = sinks.console_sink(land("2024-03-03"), "printed")
    printed.processAllAvailable()
    assert sum(p["numInputRows"] for p in printed.recentProgress) == 4
    printed.stop()


def test_lineage_columns(spark):
    from lakeforge.operators.lakehouse import with_lineage

    row = with_lineage(spark.range(1), "bronze", "silver").first()
    assert (row.id, row.lineage_source, row.lineage_target) == (0, "bronze", "silver") and row.lineage_timestamp


def test_size_of_a_table_is_that_of_its_files(spark, tmp_path):
    import os

    from lakeforge.operators.lakehouse import table_bytes

    spark.range(1000).repartition(3).write.parquet(f"{tmp_path}/table")
    parts = [os.path.join(tmp_path, "table", f) for f in os.listdir(tmp_path / "table") if f.endswith(".parquet")]
    assert table_bytes(spark, f"{tmp_path}/table") == sum(map(os.path.getsize, parts))
    assert table_bytes(spark, parts[0]) == os.path.getsize(parts[0])


def test_payloads_are_parsed_once(spark, sf_dir):
    """A filter on parsed fields doesn't repeat the parsing: a payload is read as an object and as parts."""
    from lakeforge.sources.event_messages import parse_events, silver_events
    from lakeforge.sources.tables import read_table

    events = silver_events(parse_events(read_table(spark, sf_dir, "event_messages")))
    plan = events.select("event_id", "ts")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2, plan
