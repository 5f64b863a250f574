"""Quality checks and audits over hand-worked rows, made up so that each rule has a case on either side."""

from __future__ import annotations

import datetime as dt

from strata import schemas
from strata.plans import checks

JAN = dt.date(2026, 1, 1)


def table(spark, name, layer, *rows):
    """Rows of a declared table from dicts of the columns that matter."""
    schema = getattr(schemas, layer)[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sales(spark, *rows):
    names = ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    return table(spark, "crm_sales_details", "BRONZE", *[{"sls_ord_num": f"o{n}"} | dict(zip(names, r)) for n, r in enumerate(rows)])


def test_repeated_and_missing_ids(spark):
    customers = table(spark, "crm_cust_info", "BRONZE", *[{"cst_id": i} for i in (1, 2, 2, None, 3, 3, 3)])
    assert found(checks.check_customer_ids(customers)) == [(2, 2), (3, 3), (None, 0)]
    locations = table(spark, "erp_loc_a101", "BRONZE", *[{"cid": i} for i in ("a", "A ", " a", "b")])
    assert found(checks.check_location_ids(locations)) == [("A", 2)]


def test_surrounding_spaces(spark):
    customers = table(spark, "crm_cust_info", "BRONZE", {"cst_firstname": " Ann"}, {"cst_lastname": "Li "}, {"cst_gndr": "F"},
                      {"cst_key": " key"}, {"cst_marital_status": "\tS"})
    assert checks.check_customer_whitespace(customers).count() == 2
    categories = table(spark, "erp_px_cat_g1v2", "BRONZE", {"id": "a", "cat": "x "}, {"id": "b", "cat": "x"})
    assert [r.id for r in checks.check_category_whitespace(categories).collect()] == ["a"]


def test_integer_order_dates(spark):
    dates = (20260105, 0, -5, 2026010, 202601055, 19991231, 20000101, 20500101, 20500102, None)
    rows = sales(spark, *[(d,) for d in dates])
    flagged = [r.sls_order_dt for r in checks.check_order_date_values(rows).collect()]
    assert sorted(flagged, key=repr) == sorted([None, -5, 2026010, 202601055, 19991231, 20500102], key=repr)
    assert sorted(r.sls_order_dt for r in checks.check_nonpositive_order_dates(rows).collect()) == [-5, 0]


def test_orders_after_shipping_or_due_date(spark):
    rows = sales(spark, (20260105, 20260106, 20260107), (20260105, 20260104, None), (20260105, 20260105, 20260105),
                 (20260105, None, 20260101), (20261399, 20260101, None))
    flagged = {r.sls_ord_num: r.order_date for r in checks.check_sales_date_order(rows).collect()}
    assert flagged == {"o1": dt.date(2026, 1, 5), "o3": dt.date(2026, 1, 5), "o4": None}


def test_measures_that_do_not_fit(spark):
    triples = [(6, 2, 3), (6, 2, 4), (6, 2, 4), (None, 1, 1), (1, None, 1), (1, 1, None), (-2, 1, -2), (0, 0, 5), (5, 1, -5)]
    rows = sales(spark, *[(None, None, None, *t) for t in triples])
    wrong = checks.check_sales_measures(rows).collect()
    assert {(r.sls_sales, r.sls_quantity, r.sls_price) for r in wrong} == set(triples[1:]) and len(wrong) == 7
    assert wrong[0].sls_sales is None


def test_costs_ranges_and_birth_dates(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    products = table(spark, "crm_prd_info", "BRONZE", {"prd_id": 1, "prd_cost": 0, "prd_start_dt": at(2), "prd_end_dt": at(1)},
                     {"prd_id": 2, "prd_cost": -1, "prd_start_dt": at(2), "prd_end_dt": at(2)}, {"prd_id": 3, "prd_start_dt": at(2)})
    assert [r.prd_id for r in checks.check_product_costs(products).orderBy("prd_id").collect()] == [2, 3]
    assert [r.prd_id for r in checks.check_product_validity_ranges(products).collect()] == [1]
    births = [dt.date(1924, 12, 31), dt.date(1925, 1, 1), JAN, dt.date(2026, 1, 2), dt.date(2026, 1, 2), None]
    people = table(spark, "erp_cust_az12", "BRONZE", *[{"bdate": b} for b in births])
    assert found(checks.check_birthdate_bounds(people, at(1))) == [(births[0],), (births[3],)]


def test_customers_without_a_number_hide_no_orphan(spark):
    customers = table(spark, "crm_cust_info", "SILVER", {"cst_key": "AW1"}, {"cst_key": None}, {"cst_key": " AW3"})
    people = table(spark, "erp_cust_az12", "BRONZE", *[{"cid": c, "gen": "F"} for c in ("NASaw1 ", "AW2", "nasAW2", "AW3")])
    assert found(checks.check_demographic_refs(people, customers)) == [("AW2", None, "F"), ("AW2", None, "F"), ("AW3", None, "F")]
    places = table(spark, "erp_loc_a101", "BRONZE", *[{"cid": c, "cntry": "DE"} for c in ("A-W-1", "AW-2", " AW-3")])
    assert found(checks.check_location_refs(places, customers)) == [("AW2", "DE")]


def test_codes_beside_their_labels(spark):
    customers = table(spark, "crm_cust_info", "BRONZE", {"cst_id": 1, "cst_marital_status": " s", "cst_gndr": "M"}, {"cst_id": 2, "cst_gndr": "X"})
    labels = {r.cst_id: tuple(r) for r in checks.audit_customer_codes(customers).collect()}
    assert {"Single", "Male"} < set(labels[1]) and labels[2].count("n/a") == 2
    people = table(spark, "erp_cust_az12", "BRONZE", *[{"gen": g} for g in ("female", "F ", "F ", "M", "", None)])
    assert set(found(checks.audit_erp_gender_values(people))) == {("female", "Female"), ("F ", "Female"), ("M", "Male"), ("", "n/a"), (None, "n/a")}
    products = table(spark, "crm_prd_info", "BRONZE", {"prd_id": 1, "prd_line": "R "}, {"prd_id": 2, "prd_line": "z"})
    assert found(checks.audit_product_lines(products)) == [(1, "R ", "Road"), (2, "z", "n/a")]


def test_repairs_too_large_for_silver(spark):
    top = 2**31 - 1
    rows = sales(spark, *[(None, None, None, *t) for t in [(6, 2, 3), (None, 2, top), (0, 2, -4), (5, None, None), (-(2**31), -1, 0), (None, None, None)]])
    repairs = {r.sls_ord_num: tuple(r)[-3:] for r in checks.audit_sales_repairs(rows).collect()}
    assert repairs == {"o1": (2 * top, top, True), "o2": (8, 0, False), "o4": (0, 2**31, True)}
