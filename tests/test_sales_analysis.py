"""Retention, basket and margin reports, and join fan-out, on rows made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import checks, reports
from tests.conftest import data_dir

SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_sales int, sls_quantity int"
PRODUCTS = "cat_id string, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_retention(spark):
    sales = spark.createDataFrame([
        ("1", "A", 1, day("2024-01-31"), 5, 1), ("1", "A", 1, day("2024-01-31"), 5, 1), ("2", "A", 1, day("2024-03-01"), None, 1),
        ("3", "A", 2, day("2024-01-02"), 7, 1), ("4", "A", 3, day("2024-02-02"), 1, 1), ("5", "A", 9, day("2023-02-02"), 1, 1),
        ("6", "A", 2, None, 50, 1), ("7", "A", None, day("2023-02-02"), 1, 1)], SALES)
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,)], "cst_id bigint")
    january, february = day("2024-01-01"), day("2024-02-01")
    assert rows(reports.customer_retention_by_cohort(sales, customers)) == [
        (january, 0, 2, 2, 1.0, 17), (january, 2, 2, 1, 0.5, None), (february, 0, 1, 1, 1.0, 1)]
    assert rows(reports.customer_retention_by_cohort(sales.limit(0), customers)) == []


def test_bought_together(spark):
    sales = spark.createDataFrame([
        (order, product, 1, None, 1, 1) for order, product in
        [("so1", "a"), ("SO1 ", "B"), ("so1", "A "), ("so2", "A"), ("so2", "b"), ("so3", "b"), ("so4", "c"), ("so4", "x"), (None, "a"), ("so5", None)]], SALES)
    products = spark.createDataFrame([("K", p, 1, None, None) for p in ("A", "b", "B", "c", None)], PRODUCTS)
    assert rows(reports.products_bought_together(sales, products)) == [("A", "B", 2, 2, 3, 2 * 4 / 6)]


def test_margin(spark):
    products = spark.createDataFrame([
        ("K1", "a", 2, day("2024-01-01"), day("2024-05-31")), ("K1", "a", 3, day("2024-06-01"), None), ("K2", "A", 10, day("2024-06-02"), None)], PRODUCTS)
    sales = spark.createDataFrame([
        ("1", "a", 1, day("2024-05-31"), 10, 2), ("1", "A ", 1, day("2024-05-31"), 10, None), ("2", "a", 1, day("2024-06-01"), None, 1),
        ("3", "a", 1, day("2024-06-02"), 20, 1), ("4", "a", 1, None, 5, 1), ("5", "z", 1, day("2023-01-01"), 5, 1)], SALES)
    assert rows(reports.sales_margin_by_product_year(sales, products)) == sorted([
        ("K1", "A", 2024, 4, 40, 4 + 3 + 3, 6 + 17), ("K2", "A", 2024, 1, 20, 10, 10),
        (None, "A", None, 1, 5, None, None), (None, "Z", 2023, 1, 5, None, None)], key=str)


def test_fanout_of_a_hot_id_is_counted_without_its_pairs(spark):
    customers = spark.createDataFrame([(1, "c1", "n/a"), (2, "c2", "Male"), (3, None, "n/a")], "cst_id bigint, cst_key string, cst_gndr string")
    hot = spark.range(100_000).select(F.lit("C1 ").alias("cid"), F.lit("Female").alias("gen"))
    erp = hot.unionByName(spark.createDataFrame([("c2", "Male"), (None, "Male")], "cid string, gen string"))
    assert rows(checks.check_customer_join_fanout(customers, erp, erp)) == [(1, 10_000_000_000)]
    assert rows(checks.audit_gender_sources(customers, erp)) == sorted(
        [("n/a", None, "n/a"), ("n/a", "Female", "Female"), ("Male", "Male", "Male")], key=str)


def test_late_lines_complete_the_daily_counts(spark):
    source = os.path.join(data_dir(), "sf0.001")
    late = jobs.stream_late_lines(spark, source)
    counted = jobs.stream_order_lines_per_day(spark, source).agg(F.sum("lines")).first()[0]
    assert late.columns[:2] == ["file_name", "line_no"] and len(late.columns) == 11
    assert late.count() > 0
    assert late.count() + counted == jobs.stream_sales_to_silver(spark, source).count()
    extracted = F.to_date(F.regexp_extract("file_name", r"sales_details_(\d{8})", 1), "yyyyMMdd")
    assert late.where(F.datediff(extracted, "sls_order_dt") <= 30).isEmpty()
