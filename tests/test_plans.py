"""Physical-plan properties and the DataFrame-level cleansing operators."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from strata.operators import cleanse as C
from strata.plans import gold, silver
from strata.plans.layers import Layers
from tests.conftest import data_dir

AS_OF = dt.datetime(2027, 1, 8)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _layers(spark):
    return Layers(spark, os.path.join(data_dir(), "sf0.001"), AS_OF)


def test_map_only_silver_jobs_have_no_exchange(spark):
    L = _layers(spark)
    for name in ("crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert "Exchange" not in _plan(L.silver(name)), name


def test_no_python_in_silver_and_gold_plans(spark):
    L = _layers(spark)
    plans = [_plan(L.silver(n)) for n in ("crm_cust_info", "crm_prd_info", "crm_sales_details")]
    plans += [_plan(L.dim_customers), _plan(L.dim_products), _plan(L.fact_sales)]
    for p in plans:
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_dimension_numbering_never_sends_rows_to_one_task(spark):
    L = _layers(spark)
    df = L.dim_customers
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    # The only single-partition exchange carries the per-partition row counts.
    for block in re.split(r"\n\(\d+\) ", text):
        if "SinglePartition" in block and block.startswith("Exchange"):
            assert re.search(r"Input \[2\]: \[__part#\d+L?, __n#\d+L?\]", block), block


def test_fact_joins_broadcast_the_dimension_projections(spark):
    plan = _plan(_layers(spark).fact_sales)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_parquet_scans_prune_columns(spark):
    L = _layers(spark)
    df = L.bronze("crm_sales_details").select("sls_cust_id").where(F.col("sls_cust_id") > 0)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sls_cust_id:bigint>" in text
    assert "GreaterThan(sls_cust_id,0)" in text


def test_cleansing_operators(spark):
    df = spark.createDataFrame(
        [(1, " a ", "m", "NASx-1", None, 0, 20240102, dt.datetime(2024, 1, 2, 5, 6), dt.date(2030, 1, 1)),
         (None, "b", "Q", "y-2", 5, 3, 0, None, dt.date(2000, 1, 1))],
        "id int, name string, code string, cid string, cost int, qty int, d int, ts timestamp_ntz, bd date",
    )
    assert C.drop_null_keys(df, ["id"]).count() == 1
    assert [r.name for r in C.trim_columns(df, ["name"]).collect()] == ["a", "b"]
    assert [r.code for r in C.decode_codes(df, "code", {"M": "Married"}).collect()] == ["Married", "n/a"]
    assert [r.cid for r in C.strip_key_prefix(df, "cid", "NAS").collect()] == ["x-1", "y-2"]
    assert [r.cid for r in C.strip_key_chars(df, "cid", "-").collect()] == ["NASx1", "y2"]
    assert [r.cost for r in C.fill_nulls(df, {"cost": 0}).collect()] == [0, 5]
    assert [r.qty for r in C.sentinel_to_null(df, "qty", 0).collect()] == [None, 3]
    assert [r.d for r in C.parse_int_dates(df, ["d"]).collect()] == [dt.date(2024, 1, 2), None]
    assert [r.ts for r in C.truncate_to_date(df, ["ts"]).collect()] == [dt.date(2024, 1, 2), None]
    assert [r.bd for r in C.null_future_dates(df, "bd", AS_OF).collect()] == [None, dt.date(2000, 1, 1)]
    assert C.rename_project(df, {"id": "key", "name": "label"}).columns == ["key", "label"]
    assert C.current_versions(df, "cost").count() == 1
    assert C.filter_values(df, "name", ["B "]).count() == 1
    keyed = C.split_composite_key(spark.createDataFrame([("AB-CD-XY-1",)], "k string"), "k", "cat")
    assert keyed.columns == ["cat", "k"] and tuple(keyed.first()) == ("AB_CD", "XY-1")
    sales = spark.createDataFrame([(30, 2, -10)], "a int, q int, p int")
    assert tuple(C.repair_measures(sales, "a", "q", "p").first()) == (20, 2, 15)
    pref = spark.createDataFrame([("n/a", "Female"), ("Male", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r.g for r in C.prefer_source(pref, "g", ["crm", "erp"]).collect()] == ["Female", "Male", "n/a"]
    standard = spark.createDataFrame([(" usa ",), ("",)], "c string")
    assert [r.c for r in C.standardize_values(standard, "c", silver.COUNTRY).collect()] == ["United States", "n/a"]
    unified = spark.createDataFrame([("male",), ("x",)], "g string")
    assert [r.g for r in C.unify_values(unified, "g", silver.ERP_GENDER).collect()] == ["Male", "n/a"]


def test_fact_keeps_orphans_and_multiplies_duplicates(spark):
    sales = spark.createDataFrame(
        [("SO1", "K1", 1), ("SO2", "UNKNOWN", 99), ("SO3", "k1 ", 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long",
    ).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        *[F.lit(None).cast(t).alias(c) for c, t in [("sls_order_dt", "date"), ("sls_ship_dt", "date"), ("sls_due_dt", "date"), ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int")]],
    )
    products = spark.createDataFrame([(1, "K1"), (2, "K1")], "product_key long, product_number string")
    customers = spark.createDataFrame([(10, 1)], "customer_key long, customer_id long")
    got = sorted((r.order_number, r.product_key, r.customer_key) for r in gold.fact_sales(sales, products, customers).collect())
    assert got == [("SO1", 1, 10), ("SO1", 2, 10), ("SO2", None, None), ("SO3", 1, 10), ("SO3", 2, 10)]


def test_repartitioning_the_inputs_changes_nothing(spark):
    from collections import Counter

    L = _layers(spark)

    def star(parts):
        b = {n: L.bronze(n).repartition(parts) for n in (
            "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")}
        s = {n: silver.build_silver(n, df, AS_OF) for n, df in b.items()}
        dc = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
        dp = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
        fact = gold.fact_sales(s["crm_sales_details"], dp, dc)
        return Counter(tuple(r) for r in fact.collect()), Counter(tuple(r) for r in dc.collect())

    assert star(1) == star(7)
