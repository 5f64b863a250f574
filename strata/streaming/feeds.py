"""Structured Streaming jobs over delivered feed lines.

Lines (``file_name, line_no, line``) arrive as Parquet files in a landing folder and are read
with ``readStream``.  Each micro-batch is applied by ``foreachBatch`` with exactly-once
effect, because every stored row keeps the file and line that it came from:

* a line that the table has already is left out, whether Spark repeats a batch after a restart,
  a file is delivered twice, or another stream brought the line.  Only the partitions of the
  batch's own files are read for that, so a batch costs no more when the table has grown;
* copies inside one batch are merged by ``(file_name, line_no)`` when lines are parsed;
* progress lives in the checkpoint folder, so a stopped stream resumes where it stopped.

Counts are taken from the stored lines when read, so they do not depend on the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions import fold_key
from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize
from strata.plans import silver
from strata.plans.merges import delivered_rows, merge_customer_rows
from strata.session import load_time
from strata.sources import feeds
from strata.sources.warehouse import Warehouse, stamp_load_time

STREAM_SILVER_SALES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        *schemas.SILVER["crm_sales_details"].fields,
    ]
)
STREAM_FACT = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        *schemas.GOLD["fact_sales"].fields,
    ]
)
DAY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("sales_amount", T.IntegerType(), True),
    ]
)

# A line is late when its order date is more than this many days before its extract day.
LATE_AFTER_DAYS = 30


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files under ``landing`` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def parsed_batch(batch: DataFrame, spec: feeds.FeedSpec) -> DataFrame:
    """A batch's lines of one feed, parsed once for all its outputs."""
    return materialize(feeds.parse_feed(batch, spec))


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_once: bool = True,
):
    """Start ``process`` as a ``foreachBatch`` sink with its progress in ``checkpoint``.

    With ``trigger_once`` the query consumes everything available and stops
    (``availableNow``); otherwise it keeps running and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# ----------------------------------------------------------------------- sales to silver
def sales_to_silver_batch(warehouse: Warehouse, layer: str = "silver", table: str = "stream_sales") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that cleanses arriving sales lines into ``table``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_batch(batch, feeds.SALES)
        warehouse.append_lines(feeds.rejected_rows(parsed), layer, f"{table}_rejects")
        rows = feeds.accepted_rows(parsed, feeds.SALES).select("file_name", "line_no", *silver.silver_sales_columns())
        warehouse.append_lines(stamp_load_time(rows, load_time()), layer, table, schema=STREAM_SILVER_SALES)

    return process


def stream_sales_to_silver(
    spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cleanse arriving sales files into silver rows; returns the table after the stream."""
    run_stream(
        read_feed_stream(spark, landing, max_files_per_trigger),
        sales_to_silver_batch(warehouse),
        checkpoint,
    )
    return warehouse.read("silver", "stream_sales", STREAM_SILVER_SALES)


# ----------------------------------------------------------------------- fact rows
def fact_batch(
    warehouse: Warehouse, dim_products: DataFrame, dim_customers: DataFrame,
    layer: str = "gold", table: str = "stream_fact_sales",
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that keys arriving sales lines against stored dimensions."""
    prod = dim_products.select(fold_key("product_number").alias("__prod_key"), "product_key")
    cust = dim_customers.select(F.col("customer_id").alias("__cust_key"), "customer_key")

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = feeds.accepted_rows(parsed_batch(batch, feeds.SALES), feeds.SALES)
        cleansed = accepted.select("file_name", "line_no", *silver.silver_sales_columns())
        joined = (
            cleansed.join(broadcast_if_small(prod), fold_key("sls_prd_key") == F.col("__prod_key"), "left")
            .join(broadcast_if_small(cust), F.col("sls_cust_id") == F.col("__cust_key"), "left")
        )
        keyed = joined.select(
            "file_name",
            "line_no",
            F.col("sls_ord_num").alias("order_number"),
            "product_key",
            "customer_key",
            F.col("sls_order_dt").alias("order_date"),
            F.col("sls_ship_dt").alias("shipping_date"),
            F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"),
            F.col("sls_quantity").alias("quantity"),
            F.col("sls_price").alias("price"),
        )
        warehouse.append_lines(keyed, layer, table, schema=STREAM_FACT)

    return process


def stream_fact_sales(
    spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
    dim_products: DataFrame, dim_customers: DataFrame, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Turn arriving sales lines into fact rows against fixed, stored dimensions."""
    run_stream(
        read_feed_stream(spark, landing, max_files_per_trigger),
        fact_batch(warehouse, dim_products, dim_customers),
        checkpoint,
    )
    return warehouse.read("gold", "stream_fact_sales", STREAM_FACT)


# ----------------------------------------------------------------------- lines per day
def lines_per_day_batch(
    warehouse: Warehouse, layer: str = "gold", table: str = "stream_order_lines_per_day",
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function keeping what the daily counts need of each line; late lines go aside."""

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted = feeds.accepted_rows(parsed_batch(batch, feeds.SALES), feeds.SALES)
        cleansed = accepted.select(
            "file_name", "line_no", *silver.silver_sales_columns(),
            feeds.extract_day(F.col("file_name")).alias("__extract_day"),
        )
        late = F.coalesce(
            F.col("sls_order_dt") < F.date_sub(F.col("__extract_day"), LATE_AFTER_DAYS), F.lit(False)
        )
        warehouse.append_lines(cleansed.where(late).drop("__extract_day"), layer, f"{table}_late", STREAM_SILVER_SALES)
        counted = cleansed.where(~late).select(
            "file_name", "line_no", F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount")
        )
        warehouse.append_lines(counted, layer, table, schema=DAY_LINES)

    return process


def count_days(lines: DataFrame) -> DataFrame:
    """Lines and their amount per order date."""
    amount = F.sum(F.col("sales_amount").cast("bigint")).alias("sales_amount")
    return lines.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), amount)


def stream_order_lines_per_day(
    spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count arriving sales lines and repaired amounts per order date, setting late lines aside."""
    run_stream(read_feed_stream(spark, landing, max_files_per_trigger), lines_per_day_batch(warehouse), checkpoint)
    return count_days(warehouse.read("gold", "stream_order_lines_per_day", DAY_LINES))


def stream_late_lines(
    spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The lines that :func:`stream_order_lines_per_day` sets aside as too late to count."""
    run_stream(read_feed_stream(spark, landing, max_files_per_trigger), lines_per_day_batch(warehouse), checkpoint)
    return warehouse.read("gold", "stream_order_lines_per_day_late", STREAM_SILVER_SALES).drop("dwh_create_date")


# ----------------------------------------------------------------------- customer upserts
def customer_changes_batch(warehouse: Warehouse) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function merging arriving customer lines into silver customers.

    Merging a line again changes nothing, so a repeated batch or file does no harm.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_customer_rows(warehouse, delivered_rows(warehouse, batch, feeds.CUSTOMERS))

    return process


def stream_customer_changes(
    spark: SparkSession, warehouse: Warehouse, landing: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert arriving customer files into silver customers; returns the table afterwards."""
    run_stream(read_feed_stream(spark, landing, max_files_per_trigger), customer_changes_batch(warehouse), checkpoint)
    return warehouse.read("silver", "crm_cust_info", schemas.SILVER["crm_cust_info"])

