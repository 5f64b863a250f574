"""Load, merge and stream properties: reruns, failures, restarts and exactly-once appends."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import loads, merges, silver
from strata.plans.layers import Layers
from strata.sources import feeds
from strata.sources.tables import read_feed_lines
from strata.sources.warehouse import Warehouse
from strata.streaming import feeds as streams
from tests.conftest import data_dir

AS_OF = dt.datetime(2027, 1, 8)


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_dir(), "sf0.001")


def rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_refresh_twice_gives_same_tables(spark, scratch, small):
    w = Warehouse(spark, scratch)
    layers = Layers(spark, small, AS_OF)
    first = loads.refresh_warehouse(spark, w, layers.bronze, AS_OF).drop("seconds").collect()
    dims1 = rows(spark.table("gold.dim_customers")), rows(spark.table("gold.dim_products"))
    fact1 = rows(spark.table("gold.fact_sales"))
    second = loads.refresh_warehouse(spark, w, layers.bronze, AS_OF).drop("seconds").collect()
    assert first == second
    assert [r.status for r in first] == ["ok"] * 9
    assert (rows(spark.table("gold.dim_customers")), rows(spark.table("gold.dim_products"))) == dims1
    assert rows(spark.table("gold.fact_sales")) == fact1
    # Reading a published relation twice gives the same surrogate keys.
    assert rows(spark.table("gold.fact_sales")) == fact1


def test_failed_silver_table_keeps_previous_content(spark, scratch, small):
    w = Warehouse(spark, scratch)
    layers = Layers(spark, small, AS_OF)
    loads.load_silver(spark, w, layers.bronze, AS_OF)
    before = rows(w.read("silver", "crm_sales_details"))

    def broken(name):
        if name == "crm_sales_details":
            # A made-up failure of the source for this test.
            raise OSError("source unavailable")
        return layers.bronze(name)

    with pytest.raises(loads.LoadError) as err:
        loads.refresh_warehouse(spark, w, broken, AS_OF)
    report = err.value.report.collect()
    assert [r.table_name for r in report] == ["crm_cust_info", "crm_prd_info", "crm_sales_details"]
    assert report[-1].status == "failed" and "source unavailable" in report[-1].error
    assert rows(w.read("silver", "crm_sales_details")) == before


def test_interrupted_write_is_invisible(spark, scratch, small):
    w = Warehouse(spark, scratch)
    layers = Layers(spark, small, AS_OF)
    w.replace(layers.bronze("erp_px_cat_g1v2"), "bronze", "erp_px_cat_g1v2")
    good = rows(w.read("bronze", "erp_px_cat_g1v2"))
    # Saved rows whose load stopped before they were shown, as after a crash.
    w.save(layers.bronze("erp_px_cat_g1v2").limit(3), "bronze", "erp_px_cat_g1v2")
    assert rows(w.read("bronze", "erp_px_cat_g1v2")) == good


def test_load_bronze_stops_at_first_failed_feed(spark, scratch, small):
    w = Warehouse(spark, scratch)
    lines = read_feed_lines(spark, small)
    ok = loads.load_bronze(spark, w, lines, max_errors=10).collect()
    assert [r.status for r in ok] == ["ok", "ok", "ok"]
    kept = rows(w.read("bronze", "crm_cust_info"))
    failed = loads.load_bronze(spark, w, lines, max_errors=-1).collect()
    assert len(failed) == 1 and failed[0].status == "failed" and failed[0].rows == 0
    assert rows(w.read("bronze", "crm_cust_info")) == kept


def test_incremental_append_is_exactly_once(spark, scratch, small):
    w = Warehouse(spark, scratch)
    layers = Layers(spark, small, AS_OF)
    base = layers.bronze("crm_sales_details")
    w.replace(base, "bronze", "crm_sales_details", schema=schemas.BRONZE["crm_sales_details"])
    lines = read_feed_lines(spark, small)
    first = rows(merges.incremental_sales_append(spark, w, lines), drop=())
    again = rows(merges.incremental_sales_append(spark, w, lines), drop=())
    assert first == again
    accepted, _ = feeds.ingest_feed(lines, feeds.SALES)
    expected = rows(base, drop=()) + rows(accepted.drop("file_name", "line_no"), drop=())
    assert first == expected


def test_merges_equal_rebuild_and_rerun_is_noop(spark, scratch, small):
    w = Warehouse(spark, scratch)
    layers = Layers(spark, small, AS_OF)
    lines = read_feed_lines(spark, small)
    w.replace(layers.silver("crm_cust_info").withColumn("dwh_create_date", F.lit(None)), "silver", "crm_cust_info",
              schema=schemas.SILVER["crm_cust_info"])
    merged = rows(merges.merge_customer_changes(w, lines))
    accepted, _ = feeds.ingest_feed(lines, feeds.CUSTOMERS)
    rebuilt = silver.silver_customers(layers.bronze("crm_cust_info").unionByName(accepted.drop("file_name", "line_no")))
    # Ties in create date are open; compare ids and dates exactly, and all columns elsewhere.
    assert {k[0]: k[6] for k in merged} == {r.cst_id: r.cst_create_date for r in rebuilt.collect()}
    assert rows(merges.merge_customer_changes(w, lines)) == merged

    w.replace(layers.bronze("crm_prd_info"), "bronze", "crm_prd_info", schema=schemas.BRONZE["crm_prd_info"])
    products = rows(merges.merge_product_versions(spark, w, lines, AS_OF))
    acc_p, _ = feeds.ingest_feed(lines, feeds.PRODUCTS)
    expect_p = rows(silver.silver_products(layers.bronze("crm_prd_info").unionByName(acc_p.drop("file_name", "line_no"))))
    assert products == expect_p
    assert rows(merges.merge_product_versions(spark, w, lines, AS_OF)) == products

    w.replace(layers.silver("crm_sales_details").withColumn("dwh_create_date", F.lit(None)), "silver",
              "crm_sales_details", schema=schemas.SILVER["crm_sales_details"])
    sales = rows(merges.merge_sales_corrections(w, lines))
    assert rows(merges.merge_sales_corrections(w, lines)) == sales
    latest = merges.latest_delivered_sales(lines)
    assert sum(sales.values()) >= latest.count()


def _land(lines_pdf: pd.DataFrame, folder: str, start: int, stop: int) -> None:
    """Write deliveries [start, stop) as one Parquet file each, in arrival order."""
    run = (lines_pdf["file_name"] != lines_pdf["file_name"].shift()).cumsum()
    for i, (_, part) in enumerate(lines_pdf.groupby(run, sort=True)):
        if start <= i < stop:
            part.to_parquet(os.path.join(folder, f"feed_lines-{i:05d}.parquet"), index=False)


def _deliveries(lines_pdf: pd.DataFrame) -> int:
    return int((lines_pdf["file_name"] != lines_pdf["file_name"].shift()).sum())


def test_stream_restart_matches_single_run(spark, scratch, small):
    pdf = pd.read_parquet(os.path.join(small, "feed_lines.parquet"))
    n = _deliveries(pdf)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    w = Warehouse(spark, os.path.join(scratch, "wh"))
    progress = os.path.join(scratch, "progress")
    _land(pdf, landing, 0, n // 2)
    streams.stream_sales_to_silver(spark, w, f"{landing}/*.parquet", progress, max_files_per_trigger=2)
    _land(pdf, landing, n // 2, n)
    got = streams.stream_sales_to_silver(spark, w, f"{landing}/*.parquet", progress, max_files_per_trigger=3)
    accepted, _ = feeds.ingest_feed(read_feed_lines(spark, small), feeds.SALES)
    expected = accepted.select("file_name", "line_no", *silver.silver_sales_columns())
    assert rows(got) == rows(expected)
    # Re-running a batch that was already committed (as after a crash before Spark recorded
    # it) adds nothing.
    before = rows(w.read("silver", "stream_sales"))
    streams.sales_to_silver_batch(w)(read_feed_lines(spark, small), 0)
    assert rows(w.read("silver", "stream_sales")) == before


def test_file_split_over_batches_and_streams_loses_no_line(spark, scratch, small):
    """Halves of each file arrive in turn, the second on a new checkpoint with some lines again."""
    w, whole = Warehouse(spark, f"{scratch}/wh"), Warehouse(spark, f"{scratch}/whole")
    lines = read_feed_lines(spark, small)
    lines.where("line_no % 2 = 0").coalesce(1).write.parquet(f"{scratch}/even")
    lines.where("line_no % 2 = 1 OR line_no < 9").coalesce(1).write.parquet(f"{scratch}/odd")
    for half in ("even", "odd"):
        streams.stream_sales_to_silver(spark, w, f"{scratch}/{half}", f"{scratch}/progress-{half}")
    streams.sales_to_silver_batch(whole)(lines, 0)
    for table in ("stream_sales", "stream_sales_rejects"):
        found, expected = (x.read("silver", table).select("file_name", "line_no") for x in (w, whole))
        assert rows(found) == rows(expected)
    assert whole.read("silver", "stream_sales").count() > 0


def test_interrupted_batch_writes_late_lines_once(spark, scratch, small, monkeypatch):
    w, lines, append = Warehouse(spark, f"{scratch}/wh"), read_feed_lines(spark, small), Warehouse.append

    def stop_at_main_table(self, df, layer, table, *args, **kwargs):
        if not table.endswith("_late"):
            raise OSError("stopped")
        return append(self, df, layer, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "append", stop_at_main_table)
    with pytest.raises(OSError):
        streams.lines_per_day_batch(w)(lines, 0)
    late = w.read("gold", "stream_order_lines_per_day_late").count()
    monkeypatch.undo()
    streams.lines_per_day_batch(w)(lines, 0)
    assert w.read("gold", "stream_order_lines_per_day_late").count() == late > 0


def test_append_after_load_bronze_adds_nothing(spark, scratch, small):
    w, lines = Warehouse(spark, f"{scratch}/wh"), read_feed_lines(spark, small)
    loads.load_bronze(spark, w, lines, max_errors=10**9)
    before = {t: w.read("bronze", t).count() for t in ("crm_sales_details", "crm_sales_details_rejects")}
    merges.incremental_sales_append(spark, w, lines)
    assert before == {t: w.read("bronze", t).count() for t in before}


def test_stream_per_day_does_not_depend_on_batching(spark, scratch, small):
    pdf = pd.read_parquet(os.path.join(small, "feed_lines.parquet"))
    n = _deliveries(pdf)
    results = []
    for per_trigger in (1, 100):
        base = os.path.join(scratch, f"run{per_trigger}")
        landing = os.path.join(base, "landing")
        os.makedirs(landing)
        _land(pdf, landing, 0, n)
        w = Warehouse(spark, os.path.join(base, "wh"))
        got = streams.stream_order_lines_per_day(
            spark, w, f"{landing}/*.parquet", os.path.join(base, "progress"), max_files_per_trigger=per_trigger
        )
        results.append(rows(got))
    assert results[0] == results[1]
