"""Star-schema operators: staging, dimensions, keys, history and facts.

Facts are joined to dimensions with ordinary equi-joins; the optimizer (and
adaptive execution, from measured sizes) chooses broadcast or shuffle joins.
Aggregates are computed on the fact before joining dimension attributes
where the result allows it, so a hot customer is combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions import row_hash
from lakeforge.operators.sequence import top_per_key, value_bucket, with_previous

# Segment thresholds on lifetime value (strictly above each bound).
VIP_ABOVE = 100_000
PREMIUM_ABOVE = 50_000

CUSTOMER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "country",
    "state",
    "phone",
    "lifetime_value",
)


# Declared columns of the star schema's tables (audit times are filled on load).
DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("lifetime_value", T.DecimalType(15, 2)),
        T.StructField("segment", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("cost", T.DecimalType(10, 2)),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
FACT_SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), False),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("discount_amount", T.DecimalType(10, 2)),
        T.StructField("total_amount", T.DecimalType(21, 2)),
        T.StructField("net_amount", T.DecimalType(22, 2)),
        T.StructField("loaded_on", T.DateType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def segment(value: Column) -> Column:
    """VIP above 100,000, PREMIUM above 50,000, else (NULL too) STANDARD."""
    return (
        F.when(value > VIP_ABOVE, F.lit("VIP"))
        .when(value > PREMIUM_ABOVE, F.lit("PREMIUM"))
        .otherwise(F.lit("STANDARD"))
    )


def stamp_cdc(df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Give rows without a CDC operation the insert code and the load time."""
    now = F.current_timestamp() if as_of is None else as_of
    out = df
    if "cdc_operation" not in out.columns:
        out = out.withColumn("cdc_operation", F.lit(None).cast("string"))
    if "cdc_timestamp" not in out.columns:
        out = out.withColumn("cdc_timestamp", F.lit(None).cast("timestamp"))
    missing = F.col("cdc_operation").isNull()
    return out.withColumns(
        {
            "cdc_timestamp": F.when(missing, now).otherwise(F.col("cdc_timestamp")),
            "cdc_operation": F.when(missing, F.lit("I")).otherwise(F.col("cdc_operation")),
        }
    )


def unique_orders(order_lines: DataFrame) -> DataFrame:
    """One row per order_id; repeated deliveries of an order line are identical."""
    return order_lines.dropDuplicates(["order_id"])


def latest_change(changes: DataFrame, key: str = "customer_id", order: str = "cdc_lsn") -> DataFrame:
    """Each key's change with the largest sequence number."""
    return top_per_key(changes, [key], [F.col(order).desc()])


def state_before(changes: DataFrame, cutoff: Column, key: str = "customer_id") -> DataFrame:
    """Each key's latest change committed before ``cutoff`` (NULL times never qualify)."""
    return latest_change(changes.filter(F.col("cdc_timestamp") < cutoff), key)


def live_state(changes: DataFrame, cutoff: Column | None = None, key: str = "customer_id") -> DataFrame:
    """The table as of ``cutoff`` (every change when None): deleted keys drop out."""
    qualifying = changes if cutoff is None else changes.filter(F.col("cdc_timestamp") < cutoff)
    latest = latest_change(qualifying, key)
    return latest.filter(~F.coalesce(F.col("cdc_operation") == "D", F.lit(False)))


def sales_amounts(orders: DataFrame, discount_default: Column | None = None) -> DataFrame:
    """``total_amount`` = quantity x unit price; ``net_amount`` = total - discount.

    With ``discount_default`` a missing discount reads as that value;
    otherwise a missing discount leaves the net amount NULL.
    """
    discount = F.col("discount_amount")
    if discount_default is not None:
        discount = F.coalesce(discount, discount_default)
    total = F.col("quantity") * F.col("unit_price")
    return orders.withColumns({"total_amount": total, "net_amount": total - discount})


def date_key(ts: Column) -> Column:
    return F.date_format(F.to_date(ts), "yyyyMMdd").cast("int")


def date_dimension(dates: DataFrame, date_col: str = "date_value") -> DataFrame:
    """Every day from the earliest to the latest date of ``date_col``.

    One aggregate gives the bounds; the days between them are generated from
    that single row (a calendar, bounded by the span of the history).
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_value"))
    return days.select(
        F.date_format("date_value", "yyyyMMdd").cast("int").alias("date_key"),
        "date_value",
        F.year("date_value").alias("year"),
        F.quarter("date_value").alias("quarter"),
        F.month("date_value").alias("month"),
        F.dayofmonth("date_value").alias("day"),
        F.weekofyear("date_value").alias("week"),
        F.date_format("date_value", "EEEE").alias("day_of_week"),
        F.dayofweek("date_value").isin(1, 7).alias("is_weekend"),
        F.current_timestamp().alias("created_at"),
    )


def time_of_day_dimension(spark) -> DataFrame:
    """One row per second of the day: key HHmmss, hour, minute, second and day part."""
    seconds = spark.range(86_400).select(F.col("id").cast("int").alias("s"))
    hour, minute, second = F.floor(F.col("s") / 3600), F.floor(F.col("s") / 60) % 60, F.col("s") % 60
    return seconds.select(
        (hour * 10_000 + minute * 100 + second).cast("int").alias("time_key"),
        hour.cast("int").alias("hour"),
        minute.cast("int").alias("minute"),
        second.cast("int").alias("second"),
        F.when(hour < 6, "night").when(hour < 12, "morning").when(hour < 18, "afternoon").otherwise("evening").alias(
            "day_part"
        ),
    )


def customer_dimension(latest: DataFrame) -> DataFrame:
    """Dimension attributes of each customer's latest change, with its segment."""
    return latest.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "country",
        "state",
        "lifetime_value",
        segment(F.col("lifetime_value")).alias("segment"),
        "created_at",
        "updated_at",
    )


def scd2_history(
    changes: DataFrame,
    key: str = "customer_id",
    tracked: Sequence[str] = ("email", "country", "state"),
    order: str = "cdc_lsn",
    effective: str = "updated_at",
    lsn_bucket: int = 1 << 20,
) -> DataFrame:
    """Type-2 history: a new version whenever a tracked column changes.

    Changes are applied per key in ``order``; a change equal to the current
    version (NULL-safely) adds nothing. Each version carries
    ``effective_date``, ``end_date`` (the next version's start) and
    ``is_current``, plus ``opened_by`` (the change that opened it).
    """
    tracked = list(tracked)
    base = changes.select(key, order, effective, *tracked)
    prev = with_previous(base, [key], [order], tracked + [order], value_bucket(order, lsn_bucket))
    changed = F.col(f"prev_{order}").isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = prev.filter(changed).select(
        key, *tracked, F.col(effective).alias("effective_date"), F.col(order).alias("opened_by")
    )
    w = Window.partitionBy(key).orderBy("opened_by")
    return starts.withColumns(
        {
            "end_date": F.lead("effective_date").over(w),
            "is_current": F.lead("opened_by").over(w).isNull(),
        }
    )


def scd2_merge(
    history: DataFrame | None,
    changes: DataFrame,
    key: str = "customer_id",
    tracked: Sequence[str] = ("email", "country", "state"),
    order: str = "cdc_lsn",
    effective: str = "updated_at",
) -> DataFrame:
    """Apply a batch of changes to an existing type-2 history.

    Closed versions stay as they are. The current version of each key is
    replayed ahead of the new changes, and changes at or before the change
    that opened it are ignored, so replaying old changes alters nothing.
    """
    tracked = list(tracked)
    if history is None:
        return scd2_history(changes, key, tracked, order, effective)
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current"))
    newer = changes.join(
        current.select(key, F.col("opened_by").alias("_seen")), key, "left"
    ).filter(F.col("_seen").isNull() | (F.col(order) > F.col("_seen"))).drop("_seen")
    seeds = current.select(
        key, F.col("opened_by").alias(order), F.col("effective_date").alias(effective), *tracked
    )
    replay = seeds.unionByName(newer.select(key, order, effective, *tracked))
    rebuilt = scd2_history(replay, key, tracked, order, effective)
    return closed.unionByName(rebuilt)


def content_hash(cols: Sequence[str]) -> Column:
    return row_hash(list(cols))


def customer_totals(fact: DataFrame, *by: str) -> DataFrame:
    """Sales, net amounts and last purchase per customer (and ``by``), in a form that can be added up."""
    return fact.groupBy("customer_id", *by).agg(
        F.count("order_id").alias("sales"),
        F.sum("net_amount").cast("decimal(32,2)").alias("net"),
        F.count("net_amount").alias("nets"),
        F.max("created_at").alias("last_purchase_date"),
    )


def sales_by_customer(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with sales: sales count, total and mean net amount, last purchase.

    ``totals`` has one or more rows of :func:`customer_totals` per customer.
    Only one row per customer meets the dimension in the inner join.
    """
    per_customer = totals.groupBy("customer_id").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("net").cast("decimal(32,2)").alias("total_revenue"),
        F.try_divide(F.sum("net").cast("double"), F.sum("nets").cast("double")).alias("avg_order_value"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )
    names = customers.select("customer_id", "first_name", "last_name")
    return per_customer.join(names, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "total_sales",
        "total_revenue",
        "avg_order_value",
        "last_purchase_date",
    )


def daily_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per sale date: fact rows, distinct known customers, revenue and mean order value.

    Facts are first reduced to one row per (date, customer); only those rows
    are joined to the customer dimension to tell known customers apart.
    """
    per_day_customer = fact.groupBy(F.to_date("sale_date").alias("date_value"), "customer_id").agg(
        F.count("*").alias("_rows"),
        F.sum("net_amount").alias("_net"),
        F.count("net_amount").alias("_nets"),
    )
    known = customers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    tagged = per_day_customer.join(known, "customer_id", "left")
    daily = tagged.groupBy("date_value").agg(
        F.sum("_rows").alias("total_sales"),
        F.count(F.when(F.col("_known") & F.col("customer_id").isNotNull(), True)).alias("unique_customers"),
        F.sum("_net").alias("_net"),
        F.sum("_nets").alias("_nets"),
    )
    return daily.select(
        "date_value",
        F.year("date_value").alias("year"),
        F.quarter("date_value").alias("quarter"),
        F.month("date_value").alias("month"),
        F.col("total_sales").cast("long").alias("total_sales"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        F.col("_net").cast("decimal(32,2)").alias("total_revenue"),
        F.try_divide(F.col("_net").cast("double"), F.col("_nets").cast("double")).alias("avg_order_value"),
    )


def load_gate(fact: DataFrame, load_date: Column) -> DataFrame:
    """PASS when at least one fact row loaded on ``load_date`` has both keys
    and a positive net amount, else FAIL."""
    good = (
        (F.col("loaded_on") == load_date)
        & F.col("customer_key").isNotNull()
        & F.col("product_key").isNotNull()
        & (F.col("net_amount") > 0)
    )
    return fact.agg(F.count_if(good).alias("passing_rows")).select(
        load_date.alias("check_date"),
        F.when(F.col("passing_rows") > 0, "PASS").otherwise("FAIL").alias("status"),
        "passing_rows",
    )


def rebuilt_fact(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The sales fact rebuilt from staging with keys derived from natural ids.

    Missing discount and tax read as 0; ``sales_key`` is the MD5 of the order id.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    found_c = customers.select("customer_id", F.lit(True).alias("customer_found"))
    found_p = products.select("product_id", F.lit(True).alias("product_found"))
    joined = orders.join(found_c, "customer_id", "left").join(found_p, "product_id", "left")
    discount = F.coalesce(F.col("discount_amount"), zero)
    total = F.col("quantity") * F.col("unit_price")
    return joined.select(
        F.md5("order_id").alias("sales_key"),
        "order_id",
        "customer_id",
        "product_id",
        F.coalesce("customer_found", F.lit(False)).alias("customer_found"),
        F.coalesce("product_found", F.lit(False)).alias("product_found"),
        date_key(F.col("sale_date")).alias("date_key"),
        "quantity",
        "unit_price",
        discount.alias("discount_amount"),
        F.coalesce(F.col("tax_amount"), zero).alias("tax_amount"),
        total.alias("total_amount"),
        (total - discount).alias("net_amount"),
        "sale_date",
        "created_at",
    )


def segmented_customers(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct customers segmented by their total net sales."""
    totals = fact.groupBy("customer_id").agg(F.sum("net_amount").alias("total_net_sales"))
    return (
        customers.select(
            F.md5("customer_id").alias("customer_key"),
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "country",
            "state",
        )
        .join(totals, "customer_id", "left")
        .withColumn("segment", segment(F.col("total_net_sales")))
        .dropDuplicates(["customer_id"])
    )


def derived_product_dimension(products: DataFrame) -> DataFrame:
    """Distinct products with a key derived from the product id."""
    return products.select(
        F.md5("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "price",
        "cost",
        "active",
    ).dropDuplicates(["product_id"])


def scd1_merge(dim: DataFrame, staging: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite rows whose content hash changed; insert new keys; keep the rest.

    ``action`` is inserted, updated, unchanged or kept (dimension only).
    """
    cols = list(columns)
    d = dim.select(key, *cols, content_hash(cols).alias("_h"))
    s = staging.select(key, *cols, content_hash(cols).alias("_h"))
    joined = d.alias("d").join(s.alias("s"), F.col(f"d.{key}") == F.col(f"s.{key}"), "full_outer")
    in_s = F.col(f"s.{key}").isNotNull()
    in_d = F.col(f"d.{key}").isNotNull()
    action = (
        F.when(in_s & ~in_d, "inserted")
        .when(in_s & (F.col("d._h") != F.col("s._h")), "updated")
        .when(in_s, "unchanged")
        .otherwise("kept")
    )
    return joined.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"d.{key}")).alias(key),
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in cols],
        action.alias("action"),
    )


def conformed_dimension(products: DataFrame) -> DataFrame:
    """Active products numbered from 1 in product_id order, with audit columns."""
    from lakeforge.operators.keys import dense_keys

    active = products.filter(F.col("active") == F.lit(True)).select(
        "product_id", "product_name", "category", "subcategory", "price"
    )
    keyed = dense_keys(active, [F.col("product_id")], "product_key")
    return keyed.select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "price",
        F.current_timestamp().alias("created_at"),
        F.lit(None).cast("timestamp").alias("deprecated_at"),
    )


def ranked_top(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` runs as a per-partition top-n followed by a merge
    of at most n rows per partition; only those n rows are then numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def query_pattern(text: Column) -> Column:
    """A query's text without its values: literals, numbers and lists of them become ``?``,
    white space shrinks to single spaces, and letters become lower case."""
    for pattern, by in (
        (r"'[^']*'", "?"),
        (r"(?<![A-Za-z0-9_])[0-9]+(?![A-Za-z0-9_])", "?"),
        (r"[ \t\r\n]+", " "),
        (r"^ | \z", ""),
        (r"\?(?:, ?\?)+", "?"),
    ):
        text = F.regexp_replace(text, pattern, by)
    return F.lower(text)


def slowest_queries(log: DataFrame, as_of: Column, days: int = 7, n: int = 100) -> DataFrame:
    """The ``n`` longest-running queries that started in the ``days`` before ``as_of``."""
    recent = log.filter(
        (F.col("start_time") >= as_of - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("start_time") < as_of)
        & F.col("execution_time").isNotNull()
    )
    ranked = ranked_top(recent, [F.col("execution_time").desc(), F.col("query_id").asc()], n)
    return ranked.select(
        "rank",
        "query_id",
        "user_name",
        "query_text",
        "execution_time",
        "queue_time",
        "compilation_time",
        "rows_produced",
        "rows_scanned",
        "start_time",
    )


def segment_category_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, orders and mean order value by sale date, segment and category."""
    joined = fact.join(customers, "customer_id", "inner").join(products, "product_id", "inner")
    agg = joined.groupBy(F.to_date("sale_date").alias("sale_date"), "segment", "category").agg(
        F.sum("net_amount").cast("decimal(32,2)").alias("total_revenue"),
        F.count("order_id").alias("order_count"),
    )
    return agg.withColumn(
        "avg_order_value", F.try_divide(F.col("total_revenue").cast("double"), F.col("order_count").cast("double"))
    )


def top_customers(fact: DataFrame, n: int = 100) -> DataFrame:
    """Customers with the highest lifetime net sales, ranked."""
    per_customer = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("net_amount").cast("decimal(32,2)").alias("lifetime_value"),
            F.count_distinct(F.to_date("sale_date")).alias("purchase_days"),
            F.max("sale_date").alias("last_purchase"),
        )
        .filter(F.col("lifetime_value").isNotNull())
    )
    ranked = ranked_top(per_customer, [F.col("lifetime_value").desc(), F.col("customer_id").asc()], n)
    return ranked.select("rank", "customer_id", "lifetime_value", "purchase_days", "last_purchase")


def monthly_customer_snapshot(fact: DataFrame) -> DataFrame:
    """One row per customer and month with orders: orders, units and net sales."""
    return fact.groupBy("customer_id", F.trunc(F.to_date("sale_date"), "month").alias("month_start")).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("net_amount").cast("decimal(32,2)").alias("net_amount"),
    )


def audited_step(spark: SparkSession, folder: str, line: dict[str, str], rows: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> dict:
    """Write ``apply(rows)`` as the step's target below ``folder``; returns the step's
    line of the audit, with row counts taken while the rows passed through."""
    given, kept = Observation(), Observation()
    count = F.count(F.lit(1)).alias("rows")
    apply(rows.observe(given, count)).observe(kept, count).write.parquet(f"{folder}/{line['target']}")
    rows_in, rows_out = given.get["rows"], kept.get["rows"]
    return {**line, "rows_in": rows_in, "rows_out": rows_out, "rows_rejected": rows_in - rows_out}


def load_audit(spark: SparkSession, folder: str, changes: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stage and load customers and sales into ``folder``; a line per step with its rows in, out and rejected."""

    def step(rows: DataFrame, apply: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
        found.append(audited_step(spark, folder, dict(zip(("step", "source", "target", "rule"), names)), rows, apply))
        return spark.read.parquet(f"{folder}/{names[2]}")

    found: list[dict] = []
    staged = step(changes, DataFrame.distinct, "stage_customers", "customer_updates", "stg_customers", "drop repeated change rows")
    customers = step(staged, latest_change, "load_customer_dim", "stg_customers", "dim_customer", "latest change per customer_id")
    sales = step(lines, DataFrame.distinct, "stage_sales", "order_lines", "stg_sales", "drop repeated order lines")

    def known(rows: DataFrame) -> DataFrame:
        return rows.join(customers, "customer_id", "left_semi").join(products, "product_id", "left_semi")

    step(sales, known, "load_sales_fact", "stg_sales", "fact_sales", "customer and product must exist")
    return spark.createDataFrame(found, "step string, source string, target string, rule string, rows_in long, rows_out long, rows_rejected long")


class CdcTarget:
    """A customer table maintained from a change feed with a high-water mark.

    Each run reads only changes above the stored mark, folds them into the
    table (I and U overwrite the values, D keeps the last values and marks
    the row deleted), versions tracked-column changes in the type-2 history
    and stores the new mark. Every run writes a new version folder, so a
    failed run never leaves a half-written table behind.
    """

    VALUES = ("email", "country", "state", "lifetime_value")

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def current(self):
        """(version, high-water mark) of the latest committed run, or (0, None)."""
        marks = f"{self.root}/marks"
        if not self._exists(marks):
            return 0, None
        row = self.spark.read.parquet(marks).orderBy(F.col("version").desc()).first()
        return row["version"], row["high_water"]

    def table(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/customers/v={version}")

    def fold(self, changes: DataFrame) -> DataFrame:
        """Per customer: the state after a batch of changes."""
        op = F.coalesce(F.col("cdc_operation"), F.lit("I"))
        values = F.struct(*self.VALUES)
        return changes.groupBy("customer_id").agg(
            F.max_by(F.struct(op.alias("op"), F.col("deleted_at")), F.col("cdc_lsn")).alias("_last"),
            F.max_by(values, F.when(op != "D", F.col("cdc_lsn"))).alias("_live"),
            F.count("*").alias("_n"),
            F.max("cdc_lsn").alias("_lsn"),
        )

    def apply(self, changes: DataFrame) -> DataFrame:
        version, mark = self.current()
        batch = changes.distinct()
        if mark is not None:
            batch = batch.filter(F.col("cdc_lsn") > F.lit(mark))
        folded = self.fold(batch)
        n = folded.alias("n")
        if version:
            old = self.table(version).alias("o")
            joined = old.join(n, F.col("o.customer_id") == F.col("n.customer_id"), "full_outer")
            key = F.coalesce(F.col("o.customer_id"), F.col("n.customer_id"))
            old_n, old_lsn = F.col("o.changes_applied"), F.col("o.last_lsn")
            old_deleted, old_deleted_at = F.col("o.is_deleted"), F.col("o.deleted_at")
        else:
            joined = n
            key = F.col("n.customer_id")
            old_n, old_lsn = F.lit(0), F.lit(None).cast("long")
            old_deleted, old_deleted_at = F.lit(False), F.lit(None).cast("timestamp")

        def old_value(c: str) -> Column:
            return F.col(f"o.{c}") if version else F.lit(None)

        has_new = F.col("n._lsn").isNotNull()
        deleted_now = F.col("n._last.op") == "D"
        live = F.col("n._live").isNotNull()
        state = joined.select(
            key.alias("customer_id"),
            *[
                F.when(has_new & live, F.col(f"n._live.{c}")).otherwise(old_value(c)).alias(c)
                for c in self.VALUES
            ],
            F.when(has_new, deleted_now).otherwise(old_deleted).alias("is_deleted"),
            F.when(has_new, F.when(deleted_now, F.col("n._last.deleted_at")))
            .otherwise(old_deleted_at)
            .alias("deleted_at"),
            (F.coalesce(old_n, F.lit(0)) + F.coalesce(F.col("n._n"), F.lit(0))).cast("long").alias("changes_applied"),
            F.greatest(old_lsn, F.col("n._lsn")).alias("last_lsn"),
        )
        new_version = version + 1
        state.write.mode("overwrite").parquet(f"{self.root}/customers/v={new_version}")
        history_path = f"{self.root}/history/v={new_version}"
        history = self.spark.read.parquet(f"{self.root}/history/v={version}") if version else None
        live_changes = batch.filter(F.coalesce(F.col("cdc_operation"), F.lit("I")) != "D")
        scd2_merge(history, live_changes).write.mode("overwrite").parquet(history_path)
        result = self.table(new_version)
        new_mark = result.agg(F.max("last_lsn")).first()[0]
        self.spark.createDataFrame(
            [(new_version, new_mark)], "version int, high_water long"
        ).write.mode("append").parquet(f"{self.root}/marks")
        return result
