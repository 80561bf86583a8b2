"""Parse card transactions as the scoring topic delivers them.

Each message value is one flat JSON object with the eight transaction
fields; the timestamp arrives as ISO text. Parsing is one ``from_json`` with
a fixed schema, for batch reads and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions import parse_utc_timestamp

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# Card payments as a table or stream of files holds them.
CARD_TRANSACTION_SCHEMA = (
    "transaction_id string, user_id string, merchant_id string, amount double, merchant_category string, "
    "location string, device_type string, transaction_timestamp timestamp, received_at timestamp"
)


def parse_transactions(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed transactions from JSON message values; a malformed value gives NULL fields."""
    data = F.from_json(F.col(value).cast("string"), TRANSACTION_SCHEMA)
    parsed = messages.select(data.alias("_t"))
    return parsed.select(
        "_t.transaction_id",
        "_t.user_id",
        "_t.merchant_id",
        F.col("_t.amount").try_cast("double").alias("amount"),
        "_t.merchant_category",
        "_t.location",
        "_t.device_type",
        parse_utc_timestamp(F.col("_t.timestamp")).alias("transaction_timestamp"),
    )
