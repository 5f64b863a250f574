"""Incremental loads: applying delivered feed files to stored bronze and silver tables.

All of them are safe to rerun, also after a stop at any point.  Appends keep the file and line
number of every row and leave out lines that the table has.  Merges write only the partitions
that a delivery touches: the order months of sales lines, the blocks of customer ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import fold_key
from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize
from strata.operators.windows import latest_per_key
from strata.plans import loads, silver
from strata.session import load_time
from strata.sources import feeds
from strata.sources.warehouse import Warehouse, stamp_load_time


def delivered_rows(warehouse: Warehouse, feed_lines: DataFrame, spec: feeds.FeedSpec) -> DataFrame:
    """Accepted lines of a feed, each parsed once; rejected ones are added to its quarantine."""
    parsed = materialize(feeds.parse_feed(feed_lines, spec))
    warehouse.append_lines(feeds.rejected_rows(parsed), "bronze", f"{spec.table}_rejects")
    return feeds.accepted_rows(parsed, spec)


def append_new_lines(warehouse: Warehouse, feed_lines: DataFrame, spec: feeds.FeedSpec) -> DataFrame:
    """Append the accepted lines that a bronze table doesn't have yet; returns the table."""
    table = schemas.BRONZE[spec.table]
    warehouse.append_lines(delivered_rows(warehouse, feed_lines, spec), "bronze", spec.table, schema=table)
    return warehouse.read("bronze", spec.table, table)


def incremental_sales_append(spark: SparkSession, warehouse: Warehouse, feed_lines: DataFrame) -> DataFrame:
    """Append each delivered sales line to bronze sales once; returns the bronze table after it."""
    return append_new_lines(warehouse, feed_lines, feeds.SALES)


def merge_parts(
    warehouse: Warehouse, table: str, key: Column, delivered: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> set[str]:
    """Rewrite the partitions of a silver table that hold a delivered key or receive a row.

    ``merge`` takes the stored rows of these partitions and the delivered keys, both with the key
    in ``__key``, and returns their new content.  Partitions are months or blocks of ids, so their
    names are few.  Returns the names.
    """
    part, rule = next(iter(schemas.hidden_columns("silver", table).items()))
    keys = broadcast_if_small(delivered.select(key.alias("__key")).distinct())
    stored = warehouse.stored("silver", table).withColumn("__key", key)
    touched = stored.join(keys, "__key", "left_semi").select(part).union(delivered.select(F.expr(rule)))
    parts = sorted(row[0] for row in touched.distinct().collect())
    if parts:
        rows = merge(stored.where(F.col(part).isin(parts)), keys).withColumn(part, F.expr(rule))
        warehouse.replace_parts(rows, parts, "silver", table)
    return set(parts)


def merge_customer_rows(warehouse: Warehouse, accepted: DataFrame, loaded_at: dt.datetime | None = None) -> None:
    """Upsert accepted customer lines into silver customers.

    Per customer id the row with the latest create date wins (NULL lowest), exactly as in
    the silver rule.  On a full tie the stored row is kept, so merging the same files again
    changes nothing.
    """
    columns = schemas.SILVER["crm_cust_info"].fieldNames()
    business = [c for c in columns if c not in ("cst_id", "cst_create_date", schemas.LOAD_STAMP)]
    delivered = materialize(stamp_load_time(silver.silver_customers(accepted), loaded_at or load_time()))

    def merge(stored: DataFrame, _: DataFrame) -> DataFrame:
        both = stored.select(*columns, F.lit(1).alias("__stored")).unionByName(delivered.withColumn("__stored", F.lit(0)))
        return latest_per_key(both, ["cst_id"], ["cst_create_date"], tie_break=["__stored", *business]).select(*columns)

    merge_parts(warehouse, "crm_cust_info", F.col("cst_id"), delivered, merge)


def merge_customer_changes(
    warehouse: Warehouse, feed_lines: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Upsert delivered customer records into silver customers; returns the merged table."""
    merge_customer_rows(warehouse, delivered_rows(warehouse, feed_lines, feeds.CUSTOMERS), loaded_at)
    return warehouse.read("silver", "crm_cust_info", schemas.SILVER["crm_cust_info"])


def merge_product_versions(
    spark: SparkSession,
    warehouse: Warehouse,
    feed_lines: DataFrame,
    as_of: dt.datetime,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Add delivered product versions and rebuild the version end dates; returns silver products.

    New product lines are appended to bronze products once, then silver products are rebuilt
    from bronze so that every key's ranges are derived from all its versions: a delivered
    version closes the previously open one, and a new key arrives open.  Product versions are a
    small table, so the rebuild costs one shuffle of that table only.
    """
    loads.store_silver(warehouse, "crm_prd_info", append_new_lines(warehouse, feed_lines, feeds.PRODUCTS), as_of, loaded_at)
    return warehouse.read("silver", "crm_prd_info", schemas.SILVER["crm_prd_info"])


def latest_sales(accepted: DataFrame) -> DataFrame:
    """Per folded (order, product) key, the accepted line that arrived last.

    Arrival order is the extract day in the file name, then the file name, then the line
    number.  The choice is a grouped ``max``, combined map-side, so hot keys never gather
    in one task.
    """
    keyed = accepted.select(
        fold_key("sls_ord_num").alias("__ord"),
        fold_key("sls_prd_key").alias("__prd"),
        feeds.extract_day(F.col("file_name")).alias("__day"),
        "file_name",
        "line_no",
        *feeds.SALES.columns,
    )
    return latest_per_key(keyed, ["__ord", "__prd"], ["__day", "file_name", "line_no"], tie_break=[])


def latest_delivered_sales(feed_lines: DataFrame) -> DataFrame:
    """Per folded (order, product) key, the accepted delivered line that arrived last."""
    return latest_sales(feeds.ingest_feed(feed_lines, feeds.SALES)[0])


def merge_sales_corrections(
    warehouse: Warehouse, feed_lines: DataFrame, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Upsert delivered sales lines into silver sales by folded (order, product) key.

    Stored rows whose key a delivered line has are replaced by the cleansing of the last
    delivered line for that key; others are kept, repeats included.  Merging the same files
    again gives the same table.
    """
    upsert_sales(warehouse, feed_lines, loaded_at)
    return warehouse.read("silver", "crm_sales_details", schemas.SILVER["crm_sales_details"])


def upsert_sales(warehouse: Warehouse, feed_lines: DataFrame, loaded_at: dt.datetime | None = None) -> set[str]:
    """The merge of :func:`merge_sales_corrections`; returns the order months that it wrote anew."""
    latest = materialize(latest_sales(delivered_rows(warehouse, feed_lines, feeds.SALES)))
    delivered = stamp_load_time(latest.select(*silver.silver_sales_columns()), loaded_at or load_time())
    # A struct equals another one with the same NULL field, so lines without a product number match.
    key = F.struct(fold_key("sls_ord_num").alias("order"), fold_key("sls_prd_key").alias("product"))

    def merge(stored: DataFrame, keys: DataFrame) -> DataFrame:
        return stored.join(keys, "__key", "left_anti").select(*delivered.columns).unionByName(delivered)

    return merge_parts(warehouse, "crm_sales_details", key, delivered, merge)


def update_from_deliveries(
    spark: SparkSession, warehouse: Warehouse, crm_lines: DataFrame, erp_lines: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Bring stored silver and gold up to date with delivered CRM and ERP files.

    Needs silver customers and sales and bronze products from before.  CRM files are merged; the
    ERP tables, which are small extracts, are replaced.  Gold is built from the result and shown
    once all of it is stored.  Each step gives the same tables when repeated, so a run that
    stopped anywhere is completed by running it again.  Returns the published sales, as
    :func:`described_sales` shows them.
    """
    merge_customer_rows(warehouse, delivered_rows(warehouse, crm_lines, feeds.CUSTOMERS))
    merge_product_versions(spark, warehouse, crm_lines, as_of)
    upsert_sales(warehouse, crm_lines)
    for spec in feeds.ERP_FEEDS:
        table = schemas.BRONZE[spec.table]
        warehouse.replace(delivered_rows(warehouse, erp_lines, spec), "bronze", spec.table, schema=table)
        loads.store_silver(warehouse, spec.table, warehouse.read("bronze", spec.table, table), as_of)
    loads.publish_gold(spark, warehouse)
    return described_sales(*(warehouse.read("gold", name, schemas.GOLD[name]) for name in ("fact_sales", "dim_customers", "dim_products")))


def described_sales(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with the customer and product that its keys stand for, NULL where it has none."""
    customers = customers.select("customer_key", "customer_id", "country")
    products = products.select("product_key", "product_number", "category")
    return (
        fact.join(broadcast_if_small(products), "product_key", "left")
        .join(broadcast_if_small(customers), "customer_key", "left")
        .select("order_number", "order_date", "customer_id", "country", "product_number", "category", "quantity", "price", "sales_amount")
    )


def sales_restatement(warehouse: Warehouse, feed_lines: DataFrame) -> DataFrame:
    """Merge delivered sales lines and report how the figures of each order month change.

    One row per month with lines before or after, undated lines forming a NULL month:
    ``order_month, lines_before, lines_after, sales_before, sales_after, touched``.  A touched
    month held or received a delivered line; only these months are written anew.
    """

    def months(when: str) -> DataFrame:
        sales = F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0))
        return warehouse.stored("silver", "crm_sales_details").groupBy("order_month").agg(
            F.count(F.lit(1)).alias(f"lines_{when}"), sales.alias(f"sales_{when}"))

    before = materialize(months("before"))
    touched = upsert_sales(warehouse, feed_lines)
    figures = before.join(months("after"), "order_month", "full").fillna(0)
    return figures.select(
        F.try_to_date(F.concat("order_month", F.lit("-01")), "yyyy-MM-dd").alias("order_month"),
        "lines_before", "lines_after", "sales_before", "sales_after", F.col("order_month").isin(list(touched)).alias("touched"))
