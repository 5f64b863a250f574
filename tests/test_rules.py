"""Edge cases of the cleansing rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions import fold_key, has_edge_spaces, int_to_date, repaired_amount, repaired_price
from strata.operators import quality as Q
from strata.operators.joins import keys_not_in
from strata.operators.windows import assign_surrogate_keys, latest_per_key
from strata.plans import silver
from strata.schemas import BRONZE

D = dt.date


def test_sales_repairs(spark):
    # (amount, qty, price) -> (amount out, price out)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, -10), (20, 10)),
        ((30, 2, -10), (20, 15)),
        ((20, 2, 0), (0, 10)),
        ((None, 2, -10), (20, None)),
        ((-25, 2, None), (None, -12)),
        ((20, 0, None), (20, None)),
        ((20, 0, 10), (0, 10)),
        ((20, None, 10), (20, 10)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "a int, q int, p int")
    got = df.select(repaired_amount("a", "q", "p").alias("a2"), repaired_price("a", "q", "p").alias("p2")).collect()
    assert [(r.a2, r.p2) for r in got] == [e for _, e in cases]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (202402290,), (None,), (20230229,), (-2024013,), (20241301,)], "d int")
    got = [r.x for r in df.select(int_to_date("d").alias("x")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None, None, None]


def test_int_dates_strict_raises(spark):
    df = spark.createDataFrame([(20230229,)], "d int")
    with pytest.raises(Exception):
        df.select(int_to_date("d", strict=True)).collect()


def test_codes_and_standardization(spark):
    marital = spark.createDataFrame([(" s",), ("m ",), ("X",), ("",), (None,)], "c string")
    assert [r.x for r in marital.select(silver.decode_code("c", silver.MARITAL_STATUS).alias("x")).collect()] == [
        "Single", "Married", "n/a", "n/a", "n/a"]
    gen = spark.createDataFrame([(" female",), ("M ",), ("unknown",), (None,)], "c string")
    assert [r.x for r in gen.select(silver.unify_synonyms("c", silver.ERP_GENDER).alias("x")).collect()] == [
        "Female", "Male", "n/a", "n/a"]
    cntry = spark.createDataFrame([("DE",), (" us",), ("France ",), ("  ",), (None,), ("germany",)], "c string")
    assert [r.x for r in cntry.select(silver.standardize_value("c", silver.COUNTRY).alias("x")).collect()] == [
        "Germany", "United States", "France", "n/a", "n/a", "germany"]


def test_key_split_and_prefix(spark):
    df = spark.createDataFrame([("AB-CD-XY-100",), ("AB-CD",), (None,)], "k string")
    from strata.operators.cleanse import split_key_parts, strip_prefix

    cat, rest = split_key_parts(F.col("k"))
    assert [(r.c, r.r) for r in df.select(cat.alias("c"), rest.alias("r")).collect()] == [
        ("AB_CD", "XY-100"), ("AB_CD", ""), (None, None)]
    ids = spark.createDataFrame([("NASCU1",), ("CU1",), ("XNAS1",), ("NASNAS1",), ("nasCU2",), (" NAS3",)], "c string")
    assert [r.x for r in ids.select(strip_prefix(F.col("c"), "NAS").alias("x")).collect()] == [
        "CU1", "CU1", "XNAS1", "NAS1", "CU2", " NAS3"]


def test_future_birthdates(spark):
    as_of = dt.datetime(2027, 1, 8)
    df = spark.createDataFrame([("NASCU1", D(2027, 1, 8), "F"), ("CU2", D(2027, 1, 9), "m"), ("CU3", D(1910, 1, 1), None)], BRONZE["erp_cust_az12"])
    got = silver.silver_demographics(df, as_of).collect()
    assert [(r.cid, r.bdate, r.gen) for r in got] == [
        ("CU1", D(2027, 1, 8), "Female"), ("CU2", None, "Male"), ("CU3", D(1910, 1, 1), "n/a")]


def test_latest_customer_row(spark):
    rows = [
        (1, "K1", " Ann ", "Lee", "S", "F", D(2024, 1, 1)),
        (1, "K1", "Bea", "Lee ", "m", "f", D(2024, 2, 1)),
        (1, "K1", "Cid", "Lee", "M", "M", None),
        (None, "TMP1", "X", "Y", "S", "F", D(2030, 1, 1)),
        (2, "K2", "Dee", None, None, None, None),
        (2, "K2", "Dee", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"])
    got = {r.cst_id: r for r in silver.silver_customers(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1].cst_firstname, got[1].cst_lastname, got[1].cst_marital_status, got[1].cst_gndr,
            got[1].cst_create_date) == ("Bea", "Lee", "Married", "Female", D(2024, 2, 1))
    assert got[2].cst_marital_status == "n/a" and got[2].cst_lastname is None


def test_latest_per_key_is_one_aggregate_without_window(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), "a"), (1, None, "b")], "k int, d date, v string")
    plan = latest_per_key(df, ["k"], ["d"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_product_versions(spark):
    ts = dt.datetime
    rows = [
        (10, "AA-AA-K1", "Boot", None, "m ", ts(2023, 3, 1), ts(2020, 1, 1)),
        (11, "AA-AA-K1", "Boot", 5, "T", ts(2024, 3, 1), None),
        (21, "BB-BB-K2", "Hat", 1, None, ts(2024, 1, 1, 13, 30), None),
        (20, "BB-BB-K2", "Hat", 1, "x", ts(2024, 1, 1), None),
        (30, "bb-bb-K2 ", "Hat", 1, "s", ts(2025, 1, 1), None),
        (40, "CC-CC-K1", "Cap", -1, "R", ts(2022, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    got = {r.prd_id: r for r in silver.silver_products(df).collect()}
    assert got[10].prd_end_dt == D(2024, 2, 29) and got[11].prd_end_dt is None
    assert got[10].prd_cost == 0 and got[40].prd_cost == -1
    assert got[10].prd_line == "Mountain" and got[21].prd_line == "n/a" and got[30].prd_line == "Other Sales"
    # Same raw key (folded): ordered by raw start then id; the later same-day start ends the
    # earlier one the day before, and the last version stays open.
    assert got[20].prd_end_dt == D(2023, 12, 31)
    assert got[21].prd_end_dt == D(2024, 12, 31)
    assert got[30].prd_end_dt is None
    assert got[40].prd_end_dt is None and got[40].cat_id == "CC_CC" and got[40].prd_key == "K1"


def test_not_in_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent_plain = spark.createDataFrame([(1,)], "p int")
    parent_null = spark.createDataFrame([(1,), (None,)], "p int")
    parent_empty = spark.createDataFrame([], "p int")
    run = lambda parent: sorted(
        (r.k for r in keys_not_in(child, F.col("k"), parent, F.col("p")).collect()), key=lambda x: (x is None, x)
    )
    assert run(parent_plain) == [2]
    assert run(parent_null) == []
    assert run(parent_empty) == [1, 2, None]


def test_primary_key_and_whitespace_checks(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    got = {(r.k, r.duplicate) for r in Q.check_primary_key(keys, "k").collect()}
    assert got == {(1, 2), (None, 0)}
    text = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("a\t",)], "s string")
    assert [r.s for r in Q.check_whitespace(text, ["s"]).collect()] == [" a", "a "]
    assert [r.s for r in Q.check_whitespace(text, ["s"], side="leading").collect()] == [" a"]


def test_fold_key(spark):
    df = spark.createDataFrame([("ab  ",), (" ab",), (None,)], "s string")
    assert [r.x for r in df.select(fold_key("s").alias("x")).collect()] == ["AB", " AB", None]
    assert [r.x for r in df.select(has_edge_spaces("s").alias("x")).collect()] == [True, True, False]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_are_dense_and_ordered(spark, parts):
    import random

    rnd = random.Random(parts)
    rows = [(rnd.randint(0, 50), rnd.choice(["a", "b", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "x int, y string").repartition(parts)
    keyed = assign_surrogate_keys(df, [F.col("x").asc_nulls_first(), F.col("y").asc_nulls_first()], "k")
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, 501))
    xs = [(r.x, "" if r.y is None else r.y) for r in got]
    assert xs == sorted(xs)


def test_split_version_ranges_equal_window(spark):
    ts = dt.datetime
    # Made-up versions: one key holds most rows, so the split path ranks it across tasks.
    rows = [(i, "AA-AA-HOT", "Hot", i, "M", ts(2020, 1, 1) + dt.timedelta(days=i // 3), None) for i in range(300)]
    rows += [(1000 + i, f"BB-BB-K{i % 7}", "Cold", 1, "R", ts(2021, 1, 1) + dt.timedelta(days=i), None) for i in range(40)]
    rows += [(2000, "aa-aa-hot ", "Hot", 9, None, ts(2019, 6, 1), None)]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"]).repartition(5)
    window = {(r.prd_id, r.prd_nm): r.prd_end_dt for r in silver.silver_products(df).collect()}
    split = {(r.prd_id, r.prd_nm): r.prd_end_dt for r in silver.silver_products(df, max_group_rows=10).collect()}
    assert window == split
    assert window[(2000, "Hot")] == D(2019, 12, 31)


def test_large_dimension_join_splits_a_hot_key(spark):
    from strata.operators.joins import resolve_dimension_keys

    # Made-up facts: customer 7 holds a third of all lines, 99 has no dimension row.
    cust = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, 99).otherwise(F.col("id") % 40)
    fact = spark.range(0, 60_000, 1, 6).select(F.col("id").alias("line"), cust.cast("long").alias("cust"))
    dim = spark.createDataFrame([(c, 1000 + c) for c in range(40)] + [(7, 2007)], "cid long, ckey long")
    plain = Counter(tuple(r) for r in fact.join(dim, fact.cust == dim.cid, "left").select("line", "ckey").collect())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = resolve_dimension_keys(fact, [(dim, F.col("cust"), F.col("cid"))], max_rows=0)
        found = joined.select("line", "ckey")
        assert Counter(tuple(r) for r in found.collect()) == plain
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_not_in_does_not_shuffle_child_when_orphans_are_few(spark):
    child = spark.createDataFrame([(i % 30,) for i in range(2000)] + [(None,)], "k int")
    parent = spark.createDataFrame([(i,) for i in range(25)], "p int")
    out = keys_not_in(child, F.col("k"), parent, F.col("p"))
    assert sorted(r.k for r in out.collect()) == sorted([i % 30 for i in range(2000) if i % 30 >= 25])
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_int_dates_agree_with_pattern_parser(spark):
    import random

    rnd = random.Random(5)
    values = [rnd.randint(-99_999_999, 199_999_999) for _ in range(3000)]
    values += [rnd.randint(1000, 9999) * 10000 + rnd.randint(0, 14) * 100 + rnd.randint(0, 32) for _ in range(5000)]
    values += [20000229, 19000229, 21000229, 20240229, 10000101, 99991231, 99999999, 10000000]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    text = F.col("d").cast("string")
    by_pattern = F.when((F.col("d") > 0) & (F.length(text) == 8), F.try_to_date(text, "yyyyMMdd"))
    rows = df.select(int_to_date("d").alias("a"), by_pattern.alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_hot_satellite_key_left_join_equals_plain_join(spark):
    from strata.operators.joins import enrich_entity

    # Made-up rows: satellite key 5 repeats on a third of the satellite; 7 has no satellite row.
    master = spark.createDataFrame([(k, f"m{k}") for k in range(10)] + [(None, "mnull")], "mk int, mv string")
    sat = spark.createDataFrame([(5, f"s{i}") for i in range(300)] + [(k, f"t{k}") for k in range(10) if k != 7] * 60, "sk int, sv string").repartition(4)
    plain = Counter(tuple(r) for r in master.join(sat, master.mk == sat.sk, "left").collect())
    split = enrich_entity(master, [(sat, "mk", "sk")], max_rows=0)
    assert Counter(tuple(r) for r in split.collect()) == plain
    assert "__hot" in split._jdf.queryExecution().optimizedPlan().toString()
