"""Jobs without reference SQL, checked against brute-force versions built from other jobs."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

from strata import jobs
from strata.plans import checks
from strata.sources import feeds
from strata.sources.tables import read_feed_lines
from strata.sources.warehouse import Warehouse
from strata.streaming import feeds as streams
from tests.conftest import data_dir


def _src():
    return os.path.join(data_dir(), "sf0.01")


def _rows(df, drop=("dwh_create_date",)):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_bronze_report_counts_each_check_job(spark):
    src = _src()
    report = {r.check_name: r.offending for r in jobs.bronze_quality_report(spark, src).collect()}
    assert len(report) == 23
    for name, offending in report.items():
        assert getattr(jobs, name)(spark, src).count() == offending, name


def test_silver_report_after_cleansing(spark):
    src = _src()
    report = {r.check_name: r.offending for r in jobs.silver_quality_report(spark, src).collect()}
    assert len(report) == 14
    assert report["check_customer_ids"] == 0
    assert report["check_customer_whitespace"] == 0
    silver_products = jobs.silver_products(spark, src)
    assert report["check_product_costs"] == checks.check_product_costs(silver_products).count()


def test_feed_lines_are_accepted_or_rejected_exactly_once(spark):
    src = _src()
    rejects = jobs.feed_rejects(spark, src)
    accepted = (
        jobs.ingest_customer_feed(spark, src).select("file_name", "line_no")
        .unionByName(jobs.ingest_product_feed(spark, src).select("file_name", "line_no"))
        .unionByName(jobs.ingest_sales_feed(spark, src).select("file_name", "line_no"))
    )
    seen = Counter(tuple(r) for r in accepted.unionByName(rejects.select("file_name", "line_no")).collect())
    pdf = pd.read_parquet(os.path.join(src, "feed_lines.parquet"))
    data = pdf[(pdf.line_no > 1) & pdf.file_name.str.match(r"^(cust_info_|prd_info_|sales_details_)")]
    expected = set(zip(data.file_name, data.line_no))
    assert set(seen) == expected and all(v == 1 for v in seen.values())
    assert all(r.reason for r in rejects.collect())


def test_append_silver_sales_doubles_the_silver_rows(spark):
    src = _src()
    appended = _rows(jobs.append_silver_sales(spark, src))
    once = _rows(jobs.silver_sales(spark, src))
    assert appended == Counter({k: 2 * v for k, v in once.items()})


def test_load_reports_count_the_written_rows(spark):
    src = _src()
    report = {r.table_name: r for r in jobs.refresh_warehouse(spark, src).collect()}
    assert report["crm_cust_info"].rows == jobs.silver_customers(spark, src).count()
    assert report["crm_sales_details"].rows == jobs.silver_sales(spark, src).count()
    assert report["dim_customers"].rows == jobs.dim_customers(spark, src).count()
    assert report["fact_sales"].rows == jobs.fact_sales(spark, src).count()
    assert all(r.status == "ok" and r.error is None for r in report.values())
    bronze = {r.table_name: r for r in jobs.load_bronze(spark, src).collect()}
    lines = read_feed_lines(spark, src)
    for spec in feeds.FEEDS:
        acc, rej = feeds.ingest_feed(lines, spec)
        row = bronze[spec.table]
        assert row.rejected == rej.count()
        # More than ten rejected lines (the default limit) fail the feed and load nothing.
        if rej.count() > 10:
            assert (row.status, row.rows) == ("failed", 0)
        else:
            assert (row.status, row.rows) == ("ok", acc.count())


def test_streamed_customer_changes_equal_the_batch_merge(spark, scratch):
    src = _src()
    w = Warehouse(spark, os.path.join(scratch, "wh"))
    from strata.jobs import _seed_silver
    from strata.plans.layers import Layers

    _seed_silver(w, Layers(spark, src), "crm_cust_info")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pdf = pd.read_parquet(os.path.join(src, "feed_lines.parquet"))
    run = (pdf["file_name"] != pdf["file_name"].shift()).cumsum()
    for i, (_, part) in enumerate(pdf.groupby(run, sort=True)):
        part.to_parquet(os.path.join(landing, f"feed_lines-{i:05d}.parquet"), index=False)
    streamed = streams.stream_customer_changes(
        spark, w, f"{landing}/*.parquet", os.path.join(scratch, "progress"), max_files_per_trigger=4
    )
    batch = jobs.merge_customer_changes(spark, src)
    assert {r.cst_id: r.cst_create_date for r in streamed.collect()} == {
        r.cst_id: r.cst_create_date for r in batch.collect()
    }
