"""Approximate jobs against exact brute-force answers, within their stated error."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.operators.aggregates import heavy_hitters
from strata.plans import reports
from strata.plans.layers import Layers
from tests.conftest import data_dir


def _layers(spark):
    return Layers(spark, os.path.join(data_dir(), "sf0.01"))


def test_distinct_customers_within_five_percent(spark):
    fact = _layers(spark).fact_sales
    est = {r.product_key: r.customers_estimate for r in reports.approx_distinct_customers_by_product(fact).collect()}
    exact = {
        r.product_key: r.n
        for r in fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key").agg(F.countDistinct("customer_key").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (n == 0 and est[k] == 0) or abs(est[k] - n) <= 0.05 * n


def test_distinct_customers_keep_few_sketches_in_memory(spark):
    """A sketch in the columns of a hash aggregate takes 13 KB for each product, all at the same time."""
    fact = spark.createDataFrame([(p, c) for p in range(300) for c in range(p % 5)] + [(300, None)], "product_key bigint, customer_key bigint")
    found = reports.approx_distinct_customers_by_product(fact)
    assert " HashAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.product_key: r.customers_estimate for r in found.collect()} == {300: 0} | {p: p % 5 for p in range(300) if p % 5}


def test_quantiles_within_one_percent_of_rank(spark):
    L = _layers(spark)
    got = reports.approx_sales_amount_quantiles(L.fact_sales, L.dim_products).collect()
    prod = L.dim_products.select(F.col("product_key").alias("pk"), "category")
    amounts = (
        L.fact_sales.join(prod, F.col("product_key") == F.col("pk"), "left")
        .where(F.col("sales_amount").isNotNull())
        .groupBy("category").agg(F.sort_array(F.collect_list("sales_amount")).alias("v"))
        .collect()
    )
    by_cat = {r.category: r.v for r in amounts}
    assert {r.category for r in got} == set(by_cat)
    for r in got:
        values = by_cat[r.category]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_on_skewed_rows(spark):
    # Made-up keys for the test: key 0 holds a third of all rows, 1 and 2 hold 1.2%, the rest are rare.
    rows = [(0,)] * 3000 + [(1,)] * 108 + [(2,)] * 108 + [(k,) for k in range(3, 5787)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "k long").repartition(7)
    got = {r.k: r.n for r in heavy_hitters(df, "k", 0.01, "n").collect()}
    assert got == {0: 3000, 1: 108, 2: 108}


def test_heavy_customers_report(spark):
    sales = _layers(spark).bronze("crm_sales_details")
    got = {r.sls_cust_id: r.lines_estimate for r in reports.approx_heavy_customers(sales).collect()}
    counts = sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").count().collect()
    n = sum(r["count"] for r in counts)
    must = {r.sls_cust_id for r in counts if r["count"] >= 0.01 * n}
    may = {r.sls_cust_id for r in counts if r["count"] >= 0.009 * n}
    exact = {r.sls_cust_id: r["count"] for r in counts}
    assert must <= set(got) <= may
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
