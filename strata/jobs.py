"""Entry points: one function per job, each taking a SparkSession and a source folder.

The source folder holds the extracts as Parquet tables named after the source tables
(``crm_cust_info.parquet``, ...) and the delivered CSV lines (``feed_lines.parquet``).  Jobs
that store tables write them to a warehouse in the cluster's shared folder
(``spark.checkpoint.dir``); one call is one run, so each call uses a warehouse of its own
(see :func:`run_warehouse`).  The business clock is the session's ``strata.asOf`` setting or
the current time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.plans import checks, loads, merges, reports
from strata.plans.layers import Layers
from strata.session import load_time, resolve_as_of, shared_dir
from strata.sources import feeds
from strata.sources.tables import read_feed_lines
from strata.sources.warehouse import Warehouse, stamp_load_time


def run_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A fresh warehouse for one run of a job, in the shared folder."""
    stamp = dt.datetime.now().strftime("%Y%m%d%H%M%S")
    return Warehouse(spark, f"{shared_dir(spark)}/strata-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}")


def _layers(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def _seed_bronze(w: Warehouse, layers: Layers, *names: str) -> None:
    for name in names:
        w.replace(layers.bronze(name), "bronze", name, schema=schemas.BRONZE[name])


def _seed_silver(w: Warehouse, layers: Layers, *names: str) -> None:
    loaded_at = load_time()
    for name in names:
        df = stamp_load_time(layers.silver(name), loaded_at)
        w.replace(df, "silver", name, schema=schemas.SILVER[name])


# ----------------------------------------------------------------------- silver tables
def _store_silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    w = run_warehouse(spark, f"silver-{name}")
    _seed_silver(w, _layers(spark, source_dir), name)
    return w.read("silver", name, schemas.SILVER[name])


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver customers: one current, cleansed row per customer id."""
    return _store_silver(spark, source_dir, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver products: split keys, filled cost, decoded line, rebuilt ranges."""
    return _store_silver(spark, source_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver sales: parsed dates, repaired amount and price."""
    return _store_silver(spark, source_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver demographics: id prefix stripped, future birth dates nulled."""
    return _store_silver(spark, source_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver locations: dashes removed, countries standardized."""
    return _store_silver(spark, source_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver categories: the lookup copied unchanged."""
    return _store_silver(spark, source_dir, "erp_px_cat_g1v2")


def append_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert cleansed sales into an empty silver sales table twice, without truncating."""
    w = run_warehouse(spark, "append-silver-sales")
    bronze = _layers(spark, source_dir).bronze("crm_sales_details")
    loads.append_silver_sales(w, bronze)
    loads.append_silver_sales(w, bronze)
    return w.read("silver", "crm_sales_details", schemas.SILVER["crm_sales_details"])


# ----------------------------------------------------------------------- gold
def _published_dimension(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Store a dimension and publish it as ``gold.<name>``."""
    run_warehouse(spark, name).replace(rows, "gold", name, schema=schemas.GOLD[name])
    return spark.table(f"gold.{name}")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, numbered with dense surrogate keys."""
    return _published_dimension(spark, "dim_customers", _layers(spark, source_dir).dim_customers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of current versions, numbered with dense surrogate keys."""
    return _published_dimension(spark, "dim_products", _layers(spark, source_dir).dim_products)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, stored and published together with its dimensions."""
    w = run_warehouse(spark, "fact-sales")
    loads.load_silver(spark, w, _layers(spark, source_dir).bronze, resolve_as_of(spark))
    loads.publish_gold(spark, w)
    return spark.table("gold.fact_sales")


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both dimensions, publish the three gold relations and report their rows."""
    w = run_warehouse(spark, "publish-gold")
    loads.load_silver(spark, w, _layers(spark, source_dir).bronze, resolve_as_of(spark))
    return loads.publish_gold(spark, w)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the bronze extracts; one report row per table."""
    w = run_warehouse(spark, "load-silver")
    return loads.load_silver(spark, w, _layers(spark, source_dir).bronze, resolve_as_of(spark))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver, then store and publish gold; one report row per table."""
    w = run_warehouse(spark, "refresh")
    return loads.refresh_warehouse(spark, w, _layers(spark, source_dir).bronze, resolve_as_of(spark))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the bronze CRM tables from the delivered files; one report row per feed."""
    w = run_warehouse(spark, "load-bronze")
    return loads.load_bronze(spark, w, read_feed_lines(spark, source_dir))


# ----------------------------------------------------------------------- star reports
def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, quantity and amount per customer country and order year."""
    L = _layers(spark, source_dir)
    return reports.sales_by_country_year(L.fact_sales, L.dim_customers)


def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and amount per product category, subcategory and order month."""
    L = _layers(spark, source_dir)
    return reports.sales_by_category_month(L.fact_sales, L.dim_products)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct orders, lines, amount, first and last order dates."""
    return reports.customer_order_summary(_layers(spark, source_dir).fact_sales)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the highest sales amount in each category."""
    L = _layers(spark, source_dir)
    return reports.top_products_by_category(L.fact_sales, L.dim_products, k=5)


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, lines and amount per customer age band at order time and order year."""
    L = _layers(spark, source_dir)
    return reports.sales_by_age_band(L.fact_sales, L.dim_customers)


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who order again, per month of the first order and months since then."""
    L = _layers(spark, source_dir)
    return reports.customer_retention_by_cohort(L.silver("crm_sales_details"), L.silver("crm_cust_info"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    L = _layers(spark, source_dir)
    return reports.products_bought_together(L.silver("crm_sales_details"), L.silver("crm_prd_info"))


def sales_margin_by_product_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per product and year, at the cost valid on the order date."""
    L = _layers(spark, source_dir)
    return reports.sales_margin_by_product_year(L.silver("crm_sales_details"), L.silver("crm_prd_info"))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per record-creation month and country."""
    return reports.new_customers_by_month(_layers(spark, source_dir).dim_customers)


def shipping_lag_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, mean days to ship and negative lags per order month, from silver sales."""
    return reports.shipping_lag_by_month(_layers(spark, source_dir).silver("crm_sales_details"))


def approx_distinct_customers_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++, 1% error)."""
    return reports.approx_distinct_customers_by_product(_layers(spark, source_dir).fact_sales)


def approx_sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per category."""
    L = _layers(spark, source_dir)
    return reports.approx_sales_amount_quantiles(L.fact_sales, L.dim_products)


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers placing at least 1% of all sales lines, with their line counts."""
    return reports.approx_heavy_customers(_layers(spark, source_dir).bronze("crm_sales_details"))


# ----------------------------------------------------------------------- quality checks
def check_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that repeat or are missing in the CRM extract."""
    return checks.check_customer_ids(_layers(spark, source_dir).bronze("crm_cust_info"))


def check_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that repeat or are missing in the CRM extract."""
    return checks.check_product_ids(_layers(spark, source_dir).bronze("crm_prd_info"))


def check_demographic_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic ids (folded) that repeat or are missing."""
    return checks.check_demographic_ids(_layers(spark, source_dir).bronze("erp_cust_az12"))


def check_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location ids (folded) that repeat or are missing."""
    return checks.check_location_ids(_layers(spark, source_dir).bronze("erp_loc_a101"))


def check_category_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category ids (folded) that repeat or are missing in the lookup."""
    return checks.check_category_ids(_layers(spark, source_dir).bronze("erp_px_cat_g1v2"))


def check_customer_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose names or codes carry surrounding spaces."""
    return checks.check_customer_whitespace(_layers(spark, source_dir).bronze("crm_cust_info"))


def check_product_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows whose name carries surrounding spaces."""
    return checks.check_product_name_whitespace(_layers(spark, source_dir).bronze("crm_prd_info"))


def check_order_number_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose order number carries surrounding spaces."""
    return checks.check_order_number_whitespace(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_erp_id_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic and location rows whose id carries surrounding spaces."""
    L = _layers(spark, source_dir)
    return checks.check_erp_id_whitespace(L.bronze("erp_cust_az12"), L.bronze("erp_loc_a101"))


def check_category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows with surrounding spaces in any column."""
    return checks.check_category_whitespace(_layers(spark, source_dir).bronze("erp_px_cat_g1v2"))


def check_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose cost is negative or missing."""
    return checks.check_product_costs(_layers(spark, source_dir).bronze("crm_prd_info"))


def check_product_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose source end date lies before their start."""
    return checks.check_product_validity_ranges(_layers(spark, source_dir).bronze("crm_prd_info"))


def check_order_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose integer order date is implausible."""
    return checks.check_order_date_values(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_nonpositive_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose integer order date is zero or negative."""
    return checks.check_nonpositive_order_dates(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines ordered after their ship or due date."""
    return checks.check_sales_date_order(_layers(spark, source_dir).bronze("crm_sales_details"))


def check_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount, quantity and price triples that are inconsistent or not positive."""
    return checks.check_sales_measures(_layers(spark, source_dir).bronze("crm_sales_details"))


def audit_sales_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that cleansing repairs; those too large for silver are also set aside."""
    w = run_warehouse(spark, "sales-repairs")
    repairs = checks.audit_sales_repairs(_layers(spark, source_dir).bronze("crm_sales_details"))
    w.replace(repairs.where("too_large"), "silver", "crm_sales_details_too_large")
    return repairs


def check_birthdate_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ERP birth dates before 1925 or after the run's clock."""
    L = _layers(spark, source_dir)
    return checks.check_birthdate_bounds(L.bronze("erp_cust_az12"), L.as_of)


def check_sales_customer_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose customer id is NOT IN the cleansed customers."""
    L = _layers(spark, source_dir)
    return checks.check_sales_customer_refs(L.bronze("crm_sales_details"), L.silver("crm_cust_info"))


def check_sales_product_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose product number is NOT IN any cleansed product version."""
    L = _layers(spark, source_dir)
    return checks.check_sales_product_refs(L.bronze("crm_sales_details"), L.silver("crm_prd_info"))


def check_demographic_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographic rows whose cleaned id matches no cleansed customer number."""
    L = _layers(spark, source_dir)
    return checks.check_demographic_refs(L.bronze("erp_cust_az12"), L.silver("crm_cust_info"))


def check_location_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP location rows whose cleaned id matches no cleansed customer number."""
    L = _layers(spark, source_dir)
    return checks.check_location_refs(L.bronze("erp_loc_a101"), L.silver("crm_cust_info"))


def check_customer_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids with more than one row after joining both ERP tables."""
    L = _layers(spark, source_dir)
    return checks.check_customer_join_fanout(
        L.silver("crm_cust_info"), L.silver("erp_cust_az12"), L.silver("erp_loc_a101")
    )


def check_product_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current product numbers with more than one row after joining the lookup."""
    L = _layers(spark, source_dir)
    return checks.check_product_join_fanout(L.silver("crm_prd_info"), L.silver("erp_px_cat_g1v2"))


def audit_gender_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct CRM, ERP and resolved gender combinations."""
    L = _layers(spark, source_dir)
    return checks.audit_gender_sources(L.silver("crm_cust_info"), L.silver("erp_cust_az12"))


def audit_customer_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's raw marital status and gender beside their silver labels."""
    return checks.audit_customer_codes(_layers(spark, source_dir).bronze("crm_cust_info"))


def audit_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product row's raw line code beside its silver label."""
    return checks.audit_product_lines(_layers(spark, source_dir).bronze("crm_prd_info"))


def audit_erp_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw ERP gender beside its unified label."""
    return checks.audit_erp_gender_values(_layers(spark, source_dir).bronze("erp_cust_az12"))


def audit_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw ERP country beside its standardized name."""
    return checks.audit_country_values(_layers(spark, source_dir).bronze("erp_loc_a101"))


def profile_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stored values of the coded columns."""
    L = _layers(spark, source_dir)
    return checks.profile_code_domains(
        L.bronze("crm_cust_info"), L.bronze("crm_prd_info"), L.bronze("erp_px_cat_g1v2")
    )


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of every product key with more than one row, beside rebuilt end dates."""
    return checks.product_history(_layers(spark, source_dir).bronze("crm_prd_info"))


def bronze_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of every check over the raw tables, stored as a table stamped with the run time."""
    L = _layers(spark, source_dir)

    def parents(name: str) -> DataFrame:
        # Cleansed customers and products are the parents of several checks: built once.
        return L.silver_once(name) if name in ("crm_cust_info", "crm_prd_info") else L.silver(name)

    report = checks.bronze_quality_report(spark, L.bronze, parents, L.as_of)
    w = run_warehouse(spark, "bronze-quality")
    w.replace(stamp_load_time(report, load_time(), "checked_at"), "bronze", "quality_report")
    return w.read("bronze", "quality_report").select("check_name", "offending")


def silver_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings of the checks that apply to cleansed data, over the silver tables."""
    L = _layers(spark, source_dir)

    def tables(name: str) -> DataFrame:
        # Cleansed customers and products feed several checks each: built once.
        return L.silver_once(name) if name in ("crm_cust_info", "crm_prd_info") else L.silver(name)

    return checks.silver_quality_report(spark, tables, L.as_of)


def gold_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violations of the star: dense keys, open versions, orphan and fan-out lines."""
    L = _layers(spark, source_dir)
    return checks.gold_integrity_report(
        L.dim_customers, L.dim_products, L.fact_sales, L.bronze("crm_prd_info"), L.silver("crm_sales_details")
    )


# ----------------------------------------------------------------------- delivered feeds
def _ingested(spark: SparkSession, source_dir: str, spec: feeds.FeedSpec) -> DataFrame:
    """Accepted lines of one feed; its rejected lines are stored as ``bronze.<table>_rejects``."""
    return merges.delivered_rows(run_warehouse(spark, f"ingest-{spec.table}"), read_feed_lines(spark, source_dir), spec)


def ingest_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted delivered sales lines as typed bronze rows."""
    return _ingested(spark, source_dir, feeds.SALES)


def ingest_customer_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted delivered customer lines as typed bronze rows."""
    return _ingested(spark, source_dir, feeds.CUSTOMERS)


def ingest_product_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted delivered product lines as typed bronze rows."""
    return _ingested(spark, source_dir, feeds.PRODUCTS)


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of all CRM feeds, stored as a table."""
    w = run_warehouse(spark, "feed-rejects")
    w.replace(feeds.feed_rejects(read_feed_lines(spark, source_dir)), "bronze", "feed_rejects")
    return w.read("bronze", "feed_rejects")


def incremental_sales_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze sales after appending every delivered sales file exactly once."""
    w = run_warehouse(spark, "incremental-sales")
    _seed_bronze(w, _layers(spark, source_dir), "crm_sales_details")
    return merges.incremental_sales_append(spark, w, read_feed_lines(spark, source_dir))


def merge_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers after upserting the delivered customer records."""
    w = run_warehouse(spark, "merge-customers")
    _seed_silver(w, _layers(spark, source_dir), "crm_cust_info")
    return merges.merge_customer_changes(w, read_feed_lines(spark, source_dir))


def merge_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products after adding the delivered versions and rebuilding end dates."""
    w = run_warehouse(spark, "merge-products")
    L = _layers(spark, source_dir)
    _seed_bronze(w, L, "crm_prd_info")
    return merges.merge_product_versions(spark, w, read_feed_lines(spark, source_dir), L.as_of)


def merge_sales_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales after upserting the delivered lines by order and product."""
    w = run_warehouse(spark, "merge-sales")
    _seed_silver(w, _layers(spark, source_dir), "crm_sales_details")
    return merges.merge_sales_corrections(w, read_feed_lines(spark, source_dir))


def sales_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How delivered corrections and late lines change the stored sales of each order month."""
    w = run_warehouse(spark, "restate-sales")
    _seed_silver(w, _layers(spark, source_dir), "crm_sales_details")
    return merges.sales_restatement(w, read_feed_lines(spark, source_dir))


def update_warehouse_from_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all delivered CRM and ERP files, publish gold anew and return the published sales."""
    w = run_warehouse(spark, "update")
    L = _layers(spark, source_dir)
    _seed_bronze(w, L, "crm_prd_info")
    _seed_silver(w, L, "crm_cust_info", "crm_sales_details")
    erp_lines = read_feed_lines(spark, source_dir, "erp_feed_lines")
    return merges.update_from_deliveries(spark, w, read_feed_lines(spark, source_dir), erp_lines, L.as_of)


# ----------------------------------------------------------------------- streams
def _landing(source_dir: str) -> str:
    """Landing pattern of delivered line files: every ``feed_lines*.parquet`` in the folder."""
    return f"{source_dir.rstrip('/')}/feed_lines*.parquet"


def stream_sales_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse delivered sales files as a stream into silver rows (exactly once per file)."""
    from strata.streaming import feeds as streams

    w = run_warehouse(spark, "stream-sales")
    return streams.stream_sales_to_silver(spark, w, _landing(source_dir), f"{w.root}/_progress")


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key streamed sales lines against dimensions built once from the snapshot and stored."""
    from strata.streaming import feeds as streams

    w = run_warehouse(spark, "stream-fact")
    loads.load_silver(spark, w, _layers(spark, source_dir).bronze, resolve_as_of(spark))
    loads.publish_gold(spark, w)
    return streams.stream_fact_sales(
        spark, w, _landing(source_dir), f"{w.root}/_progress",
        w.read("gold", "dim_products", schemas.GOLD["dim_products"]),
        w.read("gold", "dim_customers", schemas.GOLD["dim_customers"]),
    )


def stream_order_lines_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed sales lines and repaired amounts per order date; late lines set aside."""
    from strata.streaming import feeds as streams

    w = run_warehouse(spark, "stream-per-day")
    return streams.stream_order_lines_per_day(spark, w, _landing(source_dir), f"{w.root}/_progress")


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed sales lines that came too late for the daily counts, for review."""
    from strata.streaming import feeds as streams

    w = run_warehouse(spark, "stream-late")
    return streams.stream_late_lines(spark, w, _landing(source_dir), f"{w.root}/_progress")


def stream_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert streamed customer files into silver customers, newest record per id."""
    from strata.streaming import feeds as streams

    w = run_warehouse(spark, "stream-customers")
    _seed_silver(w, _layers(spark, source_dir), "crm_cust_info")
    return streams.stream_customer_changes(spark, w, _landing(source_dir), f"{w.root}/_progress")
