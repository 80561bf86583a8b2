"""The star schema with customer history: every sale points to the version of
its customer that was valid when the sale took place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.operators import warehouse as wh
from lakeforge.operators.asof import as_of_join
from lakeforge.operators.keys import continue_keys, dense_keys
from lakeforge.session import configure, run_dir
from lakeforge.sources.tables import path_exists, read_table

#: A customer's versions: the customer dimension's columns with the span in which each version holds.
CUSTOMER_VERSION_SCHEMA = T.StructType(
    [
        *wh.DIM_CUSTOMER_SCHEMA.fields,
        T.StructField("cdc_lsn", T.LongType(), False),
        T.StructField("effective_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("is_current", T.BooleanType(), False),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        *wh.FACT_SALES_SCHEMA.fields,
        T.StructField("customer_id", T.StringType()),
        T.StructField("sale_date", T.TimestampType()),
        T.StructField("month_start", T.DateType()),
    ]
)


def customer_versions(changes: DataFrame) -> DataFrame:
    """One row per change that isn't a delete, valid until the customer's next change by sequence number."""
    kept = changes.distinct().filter(~F.coalesce(F.col("cdc_operation") == "D", F.lit(False)))
    following = F.lead("updated_at").over(Window.partitionBy("customer_id").orderBy("cdc_lsn"))
    return kept.withColumns(
        {
            "segment": wh.segment(F.col("lifetime_value")),
            "effective_date": F.col("updated_at"),
            "end_date": following,
            "is_current": F.lead("cdc_lsn").over(Window.partitionBy("customer_id").orderBy("cdc_lsn")).isNull(),
        }
    )


class HistoryWarehouse:
    """Date, customer, product and sales tables in one folder.

    Keys are integers that stay with what they name: a later load numbers new
    customer versions and products from the highest key on. Sales are
    partitioned by month, and a load replaces only the months it brings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _keyed(self, rows: DataFrame, natural: str, key: str) -> DataFrame:
        """``rows`` with the key of their natural key; new ones are numbered and remembered."""
        path = f"{self.folder}/keys/{key}"
        ids = rows.select(natural).distinct()
        if path_exists(self.spark, path):
            fresh = continue_keys(ids, self.spark.read.parquet(path), natural, key, [F.col(natural)])
        else:
            fresh = dense_keys(ids, [F.col(natural)], key)
        fresh.write.mode("append").parquet(path)
        return rows.join(self.spark.read.parquet(path), natural)

    def _write(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        wh.conform(rows, schema).write.mode("overwrite").parquet(f"{self.folder}/{name}")

    def load(self, changes: DataFrame, lines: DataFrame, products: DataFrame) -> None:
        """Load the whole change feed and catalogue, and the sales of whole months."""
        self._write("dim_customer", self._keyed(customer_versions(changes), "cdc_lsn", "customer_key"), CUSTOMER_VERSION_SCHEMA)
        self._write("dim_product", self._keyed(products, "product_id", "product_key"), wh.DIM_PRODUCT_SCHEMA)
        orders = wh.sales_amounts(wh.unique_orders(lines))
        linked = as_of_join(
            orders, self.table("dim_customer"), "customer_id", "sale_date", "updated_at", "cdc_lsn", "customer_key"
        )
        sales = linked.join(self.table("dim_product").select("product_id", "product_key"), "product_id", "left").withColumns(
            {
                "date_key": wh.date_key(F.col("sale_date")),
                "month_start": F.trunc("sale_date", "month"),
                "loaded_on": F.current_date(),
            }
        )
        by_month = wh.conform(sales, SALES_SCHEMA).write.mode("overwrite").partitionBy("month_start")
        by_month.option("partitionOverwriteMode", "dynamic").parquet(f"{self.folder}/fact_sales")
        dates = self.table("fact_sales").select(F.to_date("sale_date").alias("date_value"))
        wh.date_dimension(dates).write.mode("overwrite").parquet(f"{self.folder}/dim_date")

    def monthly_segments(self) -> DataFrame:
        """Orders, customers and revenue per month and the segment that customers belonged to then."""
        segments = self.table("dim_customer").select("customer_key", "segment")
        return (
            self.table("fact_sales")
            .join(segments, "customer_key", "left")
            .groupBy("month_start", "segment")
            .agg(
                F.count("*").alias("order_count"),
                F.count_distinct("customer_id").alias("unique_customers"),
                F.sum("net_amount").cast("decimal(32,2)").alias("total_revenue"),
            )
        )


def warehouse_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema with customer history and report monthly revenue by the segment held at each sale."""
    warehouse = HistoryWarehouse(spark, run_dir(spark, "history_warehouse"))
    warehouse.load(*(read_table(spark, tables_dir, n) for n in ("customer_updates", "order_lines", "product_catalog")))
    return warehouse.monthly_segments()


WAREHOUSE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_updates WHERE cdc_operation IS DISTINCT FROM 'D'),
o AS (SELECT DISTINCT * FROM order_lines),
linked AS (
  SELECT o.order_id, any_value(o.customer_id) AS customer_id, any_value(date_trunc('month', o.sale_date)::DATE) AS month_start,
    any_value(o.quantity * o.unit_price - o.discount_amount) AS net_amount,
    coalesce(max(v.cdc_lsn) FILTER (WHERE v.updated_at <= o.sale_date), min(v.cdc_lsn)) AS cdc_lsn
  FROM o LEFT JOIN v ON v.customer_id = o.customer_id GROUP BY o.order_id
)
SELECT month_start, CASE WHEN v.cdc_lsn IS NULL THEN NULL WHEN lifetime_value > 100000 THEN 'VIP'
    WHEN lifetime_value > 50000 THEN 'PREMIUM' ELSE 'STANDARD' END AS segment,
  count(*) AS order_count, count(DISTINCT l.customer_id) AS unique_customers, sum(net_amount)::DECIMAL(32,2) AS total_revenue
FROM linked l LEFT JOIN v USING (cdc_lsn) GROUP BY ALL
"""
