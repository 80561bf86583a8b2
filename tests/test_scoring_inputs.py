"""Scoring inputs and text patterns against values written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.functions import parse_utc_timestamp
from lakeforge.operators import fraud
from lakeforge.operators.lakehouse import parse_landing_timestamp, parse_plain_decimal


def test_missing_amounts(spark):
    start = dt.datetime(2024, 3, 5, 10)
    # Made-up payments: who, where, hours after the start, amount.
    rows = [
        ("first", "u", "m", 0, None), ("second", "u", "m", 1, 30.0), ("third", "u", "m", 2, None), ("fourth", "u", "m", 3, 60.0),
        ("zero", "v", "m", 4, 0.0), ("after zero", "v", "m", 5, None), ("new place", "u", "n", 6, None), ("late", "u", "m", 40, None),
    ]
    txns = spark.createDataFrame(
        [(t, u, m, a, "retail", "Oslo, NO", start + dt.timedelta(hours=h)) for t, u, m, h, a in rows],
        "transaction_id string, user_id string, merchant_id string, amount double, merchant_category string, location string, transaction_timestamp timestamp",
    )
    found = fraud.scoring_features(fraud.history_features(txns)).select("transaction_id", *fraud.FEATURE_COLUMNS)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "first": (None, 0, 0, 0, 0, 12),
        "second": (30, 1, 0, 0, 1 / 24, 11),
        "third": (None, 2, 30, None, 2 / 24, 12),
        "fourth": (60, 3, 30, 2, 3 / 24, 13),
        "zero": (0, 0, 0, 0, 0, 12),
        "after zero": (None, 1, 30, 0, 1 / 24, 15),
        "new place": (None, 0, 0, 0, 0, 12),
        "late": (None, 0, 0, 0, 0, 12),
    }


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.range(1).select(
        parse_utc_timestamp(F.lit("2024-03-01T10:00:00Z\n")).alias("a"),
        parse_landing_timestamp(F.lit("2024-03-01\n")).alias("b"),
        parse_plain_decimal(F.lit("12.5\n")).alias("c"),
        parse_plain_decimal(F.lit("12.5")).alias("d"),
    ).first()
    assert tuple(row) == (None, None, None, 12.5)
