"""Parse user-event records as a message broker delivers them.

Each record carries a JSON payload ``{event_id, event_type, user_id,
timestamp, properties{source, session_id, user_agent, ip_address}, source,
value}``. The payload schema is fixed, so parsing stays inside the JVM, for
batch reads and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions import parse_utc_timestamp
from lakeforge.operators.sequence import top_per_key

CORRUPT = "_corrupt_record"
# Payloads are standard JSON: no single quotes, no NaN.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PROPERTIES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip_address", T.StringType()),
    ]
)

# Every field is read as text: a number where text is expected (or properties
# that are no object) must not make the whole record unreadable. ``value`` is
# cast to a double and ``properties`` parsed afterwards.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# The event types the silver layer accepts, compared exactly.
SILVER_EVENT_TYPES = ("page_view", "click", "purchase", "login", "logout", "search")

RECORD_COLUMNS = ("topic", "msg_partition", "msg_offset", "msg_key", "broker_time")
ARRIVAL_ORDER = ("broker_time", "msg_partition", "msg_offset", "topic")


def _json_parts(payload: Column) -> Column:
    """The text's JSON values and, as the last, a mark taken from the text itself.

    ``from_json`` ignores what follows a value. In an array before the mark,
    anything more is an error, another element or an array that ends early, so
    only a single value gives two parts of which the second is the mark.
    """
    return F.from_json(F.concat(F.lit("["), payload, F.lit(","), _mark(payload), F.lit("]")), "array<string>", STRICT)


def _mark(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_events(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Flatten each record's payload next to its broker columns.

    Adds ``is_object`` (the payload is a JSON object), the payload fields,
    ``timestamp_text`` (as sent), ``ts`` (that text read as UTC, else NULL),
    ``value`` as a double, ``value_text`` (as sent) and the ``properties`` fields as
    ``prop_source``, ``session_id``, ``user_agent``, ``ip_address``.
    A record that is not a JSON object keeps NULL fields.
    """
    d = F.from_json(
        F.col(payload),
        PAYLOAD_SCHEMA,
        {**STRICT, "columnNameOfCorruptRecord": CORRUPT},
    )
    keep = [c for c in messages.columns]
    # As an array's only element the parsed text is made once per record: filters on its
    # fields would otherwise be moved before it, with a copy of the parsing for every field.
    once = F.explode(F.array(F.struct(d.alias("d"), _json_parts(F.col(payload)).alias("parts"), _mark(F.col(payload)).alias("mark"))))
    whole = F.coalesce((F.size("_once.parts") == 2) & (F.get("_once.parts", F.lit(1)) == F.col("_once.mark")), F.lit(False))
    parsed = messages.select(*keep, once.alias("_once")).select(
        *keep, F.col("_once.d").alias("_d"), whole.alias("_whole"), F.from_json("_once.d.properties", PROPERTIES_SCHEMA, STRICT).alias("_p")
    )
    is_object = F.col("_whole") & F.col("_d").isNotNull() & F.col(f"_d.{CORRUPT}").isNull()

    def field(name: str, of: str = "_d"):
        return F.when(is_object, F.col(f"{of}.{name}"))

    return parsed.select(
        *keep,
        is_object.alias("is_object"),
        field("event_id").alias("event_id"),
        field("event_type").alias("event_type"),
        field("user_id").alias("user_id"),
        field("timestamp").alias("timestamp_text"),
        parse_utc_timestamp(field("timestamp")).alias("ts"),
        field("source").alias("source"),
        field("source", "_p").alias("prop_source"),
        field("session_id", "_p").alias("session_id"),
        field("user_agent", "_p").alias("user_agent"),
        field("ip_address", "_p").alias("ip_address"),
        field("value").try_cast("double").alias("value"),
        field("value").alias("value_text"),
        field("trace_id").alias("payload_trace_id"),
    )


def first_arrivals(parsed: DataFrame) -> DataFrame:
    """One row per event_id: its earliest record in arrival order.

    Records that are not JSON objects or carry no event_id are left out.
    Re-deliveries and replayed files collapse onto the first copy.
    """
    events = parsed.filter(F.col("is_object") & F.col("event_id").isNotNull())
    return top_per_key(events, ["event_id"], [F.col(c).asc() for c in ARRIVAL_ORDER])


def silver_events(events: DataFrame, event_types=SILVER_EVENT_TYPES) -> DataFrame:
    """Events fit for analysis: a user, a readable time and a known type."""
    return events.filter(
        F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("event_type").isin(list(event_types))
    )
