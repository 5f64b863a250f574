"""Loading delivered CSV files, and bringing a stored warehouse up to date with deliveries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from strata import schemas
from strata.plans import loads, merges
from strata.plans.layers import Layers
from strata.sources import feeds
from strata.sources.tables import read_feed_lines
from strata.sources.warehouse import Warehouse, stamp_load_time
from tests.conftest import data_dir

AS_OF = dt.datetime(2027, 1, 8)

# Made-up deliveries: CR line ends, blank lines, quotes, padding, a missing field, an upper-case header, a trailer.
FILES = {
    "cust_info_20270101_s00.csv": 'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\r\n'
                                  '1,AW1, Ann ,"Li",S,,2026-01-02\r\n\r\n2,AW2,Bo,Ek,M,M\r\nx,AW3,,,,,\r\n3,AW3,,,,,',
    "cust_info_20270102_s00.csv": "CST_ID,CST_KEY,CST_FIRSTNAME,CST_LASTNAME,CST_MARITAL_STATUS,CST_GNDR,CST_CREATE_DATE\n",
    "prd_info_20270101_s00.csv": "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n7,CO-RF-FR-1,Frame,12,R,2026-01-01,\n",
    "sales_details_20270101_s00.csv": "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
                                      "SO1,FR-1,1,20260105,20260106,20260107,24,2,12\n   \n",
    "cust_az12_20270101_s00.csv": "CID,BDATE,GEN\nNASAW1,1980-01-02,Male\n",
    "loc_a101_20270101_s00.csv": "CID,CNTRY\nA-W1,DE\n",
    "px_cat_g1v2_20270101_s00.csv": "ID,CAT,SUBCAT,MAINTENANCE\nCO_RF,Components,Road Frames,Yes\n-- end --\n",
    "notes.csv": "not a feed\n",
}


@pytest.fixture
def folder(scratch):
    os.makedirs(f"{scratch}/files")
    for name, text in FILES.items():
        with open(f"{scratch}/files/{name}", "w", newline="") as file:
            file.write(text)
    return f"{scratch}/files"


def rows(df):
    return Counter(tuple(r) for r in df.drop("dwh_create_date").collect())


def test_files_to_gold_and_a_failure_in_each_layer(spark, scratch, folder, monkeypatch):
    w = Warehouse(spark, f"{scratch}/wh")
    report = loads.reload_from_files(spark, w, folder, AS_OF, keep_days=0).drop("seconds").collect()
    assert [(r.layer, r.rows, r.rejected) for r in report] == [
        *[("bronze", n, m) for n, m in ((2, 3), (1, 0), (1, 1), (1, 0), (1, 0), (1, 1))],
        *[("silver", n, None) for n in (2, 1, 1, 1, 1, 1)], *[("gold", n, None) for n in (2, 1, 1)]]
    assert all(r.status == "ok" and r.error is None for r in report)
    assert loads.reload_from_files(spark, w, folder, AS_OF, keep_days=0).drop("seconds").collect() == report
    tables = [(r.layer, r.table_name) for r in report]
    assert {(r.rows, r.stored_rows) for r in w.storage(tables).collect()} == {(1, 1), (2, 2)}

    before, save = {t: rows(w.read(*t)) for t in tables}, Warehouse.save
    for layer, table in (("bronze", "erp_loc_a101"), ("silver", "crm_prd_info"), ("gold", "fact_sales")):
        def stop(self, df, *target, **options):
            if target[:2] == (layer, table):
                raise OSError("no space left")
            return save(self, df, *target, **options)

        monkeypatch.setattr(Warehouse, "save", stop)
        with pytest.raises(loads.LoadError) as error:
            loads.reload_from_files(spark, w, folder, AS_OF, keep_days=0)
        last = error.value.report.collect()[-1]
        assert (last.layer, last.table_name, last.status) == (layer, table, "failed") and "no space" in last.error
        assert {t: rows(w.read(*t)) for t in tables} == before


def seeded(spark, root, source):
    w, layers = Warehouse(spark, root), Layers(spark, source, AS_OF)
    w.replace(layers.bronze("crm_prd_info"), "bronze", "crm_prd_info", schema=schemas.BRONZE["crm_prd_info"])
    for name in ("crm_cust_info", "crm_sales_details"):
        w.replace(stamp_load_time(layers.silver(name), AS_OF), "silver", name, schema=schemas.SILVER[name])
    return w


def test_update_completes_after_a_stop_at_any_write(spark, scratch, monkeypatch):
    source = os.path.join(data_dir(), "sf0.001")
    lines = [read_feed_lines(spark, source, t) for t in ("feed_lines", "erp_feed_lines")]
    run = lambda w: rows(merges.update_from_deliveries(spark, w, *lines, AS_OF))
    insert, writes = Warehouse._insert, []
    monkeypatch.setattr(Warehouse, "_insert", lambda self, *a, **b: writes.append(1) or insert(self, *a, **b))
    expected = run(seeded(spark, f"{scratch}/whole", source))
    total = len(writes) - 3
    w = seeded(spark, f"{scratch}/stopped", source)
    for stop_at in (2, 5, total - 1):
        writes.clear()

        def stop(self, *a, **b):
            writes.append(1)
            if len(writes) == stop_at:
                raise OSError("stopped")
            return insert(self, *a, **b)

        monkeypatch.setattr(Warehouse, "_insert", stop)
        with pytest.raises((OSError, loads.GoldBuildError)):
            run(w)
    monkeypatch.undo()
    assert run(w) == run(w) == expected
    fact = w.read("gold", "fact_sales")
    assert sum(expected.values()) == fact.count() > lines[0].where("file_name LIKE 'sales%'").count() / 2


def test_restated_months(spark, scratch):
    source = os.path.join(data_dir(), "sf0.001")
    w, lines = seeded(spark, f"{scratch}/wh", source), read_feed_lines(spark, source)
    before = rows(w.read("silver", "crm_sales_details"))
    months = {r.order_month: r for r in merges.sales_restatement(w, lines).collect()}
    after = rows(w.read("silver", "crm_sales_details"))

    def figures(content, month):
        mine = [(r, n) for r, n in content.items() if (r[3] and r[3].replace(day=1)) == month]
        return sum(n for _, n in mine), sum((r[6] or 0) * n for r, n in mine)

    accepted, _ = feeds.ingest_feed(lines, feeds.SALES)
    keys = {(r.sls_ord_num.upper().rstrip(" "), r.sls_prd_key.upper().rstrip(" ")) for r in accepted.collect()}
    held = {r[3] and r[3].replace(day=1) for r in [*before, *after] if (r[0].upper().rstrip(" "), r[1].upper().rstrip(" ")) in keys}
    assert set(months) == {r[3] and r[3].replace(day=1) for r in [*before, *after]}
    for month, r in months.items():
        assert ((r.lines_before, r.sales_before), (r.lines_after, r.sales_after)) == (figures(before, month), figures(after, month))
        assert r.touched == (month in held)
