"""Layer loads: bronze from delivered feeds, silver from bronze, gold from silver.

Each load rebuilds its tables in a fixed order, times each one and stops at the first
failure.  A failed table keeps its previous content (see ``strata.sources.warehouse``).
The loads return a small report with one row per table; ``refresh_warehouse`` raises
:class:`LoadError` carrying that report when a step fails.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.materialize import materialize
from strata.plans import gold, silver
from strata.session import load_time
from strata.sources import csv_feeds, feeds
from strata.sources.warehouse import Warehouse, stamp_load_time

GOLD_RELATIONS = ("dim_customers", "dim_products", "fact_sales")


class LoadError(RuntimeError):
    """A load step failed; ``report`` holds the rows of every attempted table."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def _error_text(exc: BaseException) -> str:
    text = f"{type(exc).__name__}: {exc}"
    return text.splitlines()[0][:500] if text else type(exc).__name__


class FeedRejectLimit(RuntimeError):
    pass


class GoldBuildError(RuntimeError):
    """A gold relation could not be built; ``relation`` names it."""

    def __init__(self, relation: str, cause: Exception) -> None:
        super().__init__(f"{relation}: {cause}")
        self.relation = relation


def load_bronze(
    spark: SparkSession,
    warehouse: Warehouse,
    feed_lines: DataFrame,
    max_errors: int = 10,
) -> DataFrame:
    """Reload the bronze CRM tables from delivered files: customers, products, then sales.

    Each feed replaces its table with the accepted lines of all its files.  A feed with more
    than ``max_errors`` rejected lines fails: its table keeps the previous content and the
    later feeds are not attempted.  Rejected lines of every attempted feed replace its
    quarantine table ``bronze.<table>_rejects``.  Both tables keep the file and number of each
    line, so that a later append does not load these again.
    """
    report = []
    for spec in feeds.FEEDS:
        start, n_rejected = time.monotonic(), 0
        try:
            parsed = materialize(feeds.parse_feed(feed_lines, spec))
            n_rejected = warehouse.replace(feeds.rejected_rows(parsed), "bronze", f"{spec.table}_rejects")
            if n_rejected > max_errors:
                raise FeedRejectLimit(
                    f"{n_rejected} rejected lines exceed the limit of {max_errors}"
                )
            rows = warehouse.replace(
                feeds.accepted_rows(parsed, spec), "bronze", spec.table, schema=schemas.BRONZE[spec.table]
            )
            report.append(("bronze", spec.table, rows, n_rejected, time.monotonic() - start, "ok", None))
        except Exception as exc:  # the report carries the failure; later feeds are skipped
            report.append(
                ("bronze", spec.table, 0, int(n_rejected), time.monotonic() - start, "failed", _error_text(exc))
            )
            break
    return spark.createDataFrame(report, schemas.BRONZE_LOAD_REPORT)


def store_silver(
    warehouse: Warehouse, name: str, bronze: DataFrame, as_of: dt.datetime, loaded_at: dt.datetime | None = None
) -> int:
    """Cleanse one bronze table and replace its silver table; returns the rows."""
    df = stamp_load_time(silver.build_silver(name, bronze, as_of), loaded_at or load_time())
    return warehouse.replace(df, "silver", name, schema=schemas.SILVER[name])


def load_silver(
    spark: SparkSession,
    warehouse: Warehouse,
    bronze_of: Callable[[str], DataFrame],
    as_of: dt.datetime,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the six silver tables in order, all stamped with one load time."""
    loaded_at = loaded_at or load_time()
    report = []
    for name in schemas.SILVER_ORDER:
        start = time.monotonic()
        try:
            rows = store_silver(warehouse, name, bronze_of(name), as_of, loaded_at)
            report.append(("silver", name, rows, time.monotonic() - start, "ok", None))
        except Exception as exc:  # the report carries the failure; later tables are skipped
            report.append(("silver", name, 0, time.monotonic() - start, "failed", _error_text(exc)))
            break
    return spark.createDataFrame(report, schemas.LOAD_REPORT)


def publish_gold(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Store both dimensions and the fact from the stored silver tables, then publish all three.

    The dimensions are numbered once and the fact is built from their stored rows, so the
    three always agree.  They are shown only after all are stored: a failed build raises
    :class:`GoldBuildError` and leaves every relation as it was.
    Returns ``(relation, rows)``.
    """

    def silver_tables(*names: str) -> list[DataFrame]:
        return [warehouse.read("silver", n, schemas.SILVER[n]) for n in names]

    saved: dict[str, tuple[str, int]] = {}
    builds = {
        "dim_customers": lambda: gold.dim_customers(*silver_tables("crm_cust_info", "erp_cust_az12", "erp_loc_a101")),
        "dim_products": lambda: gold.dim_products(*silver_tables("crm_prd_info", "erp_px_cat_g1v2")),
        "fact_sales": lambda: gold.fact_sales(
            *silver_tables("crm_sales_details"), *(spark.table(saved[n][0]) for n in ("dim_products", "dim_customers"))
        ),
    }
    for name in GOLD_RELATIONS:
        try:
            saved[name] = warehouse.save(builds[name](), "gold", name, schema=schemas.GOLD[name])
        except Exception as exc:
            raise GoldBuildError(name, exc) from exc
    for name in GOLD_RELATIONS:
        warehouse.show("gold", name, saved[name][0], schemas.GOLD[name].fieldNames())
    return spark.createDataFrame([(r, saved[r][1]) for r in GOLD_RELATIONS], "relation string, rows bigint")


def refresh_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    bronze_of: Callable[[str], DataFrame],
    as_of: dt.datetime,
) -> DataFrame:
    """Rebuild silver from bronze, then store and publish gold; one report row per table.

    A failed silver table skips gold and raises :class:`LoadError` with the report; every
    table keeps its last successful content.  A rerun rebuilds the same content.
    """
    report = load_silver(spark, warehouse, bronze_of, as_of)
    failed = report.where(F.col("status") != "ok").limit(1).collect()
    if failed:
        raise LoadError(f"silver load failed at {failed[0]['table_name']}: {failed[0]['error']}", report)
    start = time.monotonic()
    try:
        counts = {r["relation"]: r["rows"] for r in publish_gold(spark, warehouse).collect()}
    except Exception as exc:
        gold_rows = spark.createDataFrame(
            [("gold", getattr(exc, "relation", GOLD_RELATIONS[0]), 0, time.monotonic() - start, "failed", _error_text(exc))],
            schemas.LOAD_REPORT,
        )
        raise LoadError(f"gold publish failed: {exc}", report.unionByName(gold_rows)) from exc
    seconds = (time.monotonic() - start) / len(GOLD_RELATIONS)
    gold_rows = spark.createDataFrame(
        [("gold", r, int(counts[r]), seconds, "ok", None) for r in GOLD_RELATIONS], schemas.LOAD_REPORT
    )
    return report.unionByName(gold_rows)


def append_silver_sales(
    warehouse: Warehouse, bronze_sales: DataFrame, loaded_at: dt.datetime | None = None
) -> int:
    """Insert cleansed sales rows into silver sales without clearing it; returns rows added.

    Rows are conformed to the table's declared column order and types before the insert, so
    a rerun adds the same rows again (this is the alternate load's documented behaviour).
    """
    loaded_at = loaded_at or load_time()
    df = stamp_load_time(silver.silver_sales(bronze_sales), loaded_at)
    return warehouse.append(df, "silver", "crm_sales_details", schema=schemas.SILVER["crm_sales_details"])


def refresh_from_files(
    spark: SparkSession,
    warehouse: Warehouse,
    feed_lines: DataFrame,
    erp_dir: str,
    as_of: dt.datetime,
    max_errors: int = 10,
) -> DataFrame:
    """The whole chain from delivered files: bronze, then silver, then gold.

    Loads the CRM feeds from their delivered lines and the ERP feeds from the CSV files in
    ``erp_dir`` into bronze, then rebuilds silver from the stored bronze tables and publishes
    gold.  A failed bronze feed stops the chain with :class:`LoadError` carrying the report;
    every table keeps its last successful content.
    """
    report = load_bronze(spark, warehouse, feed_lines, max_errors).drop("rejected")
    erp = csv_feeds.load_erp_feeds(spark, warehouse, erp_dir, max_errors).drop("rejected")
    report = report.unionByName(erp)
    failed = report.where(F.col("status") != "ok").limit(1).collect()
    if failed or report.count() < 6:
        name = failed[0]["table_name"] if failed else "bronze"
        raise LoadError(f"bronze load failed at {name}", report)

    def bronze_of(name: str) -> DataFrame:
        return warehouse.read("bronze", name, schemas.BRONZE[name])

    try:
        rest = refresh_warehouse(spark, warehouse, bronze_of, as_of)
    except LoadError as exc:
        raise LoadError(str(exc), report.unionByName(exc.report)) from exc
    return report.unionByName(rest)


def reload_from_files(
    spark: SparkSession, warehouse: Warehouse, folder: str, as_of: dt.datetime, keep_days: float = 7
) -> DataFrame:
    """The whole chain from the CSV files in ``folder``: six bronze tables, six silver ones, gold.

    Any number of lines may be rejected; they are quarantined and counted in the report.  A table
    that fails ends the run with :class:`LoadError`: later tables and layers are not attempted,
    and every table keeps its last successful content.  After a complete run, contents that were
    replaced more than ``keep_days`` ago are freed.
    """
    report, failure = [], None
    for spec in (*feeds.FEEDS, *feeds.ERP_FEEDS):
        start = time.monotonic()
        try:
            totals = csv_feeds.load_feed_files(warehouse, folder, spec).agg(F.sum("rows"), F.sum("rejected")).first()
            report.append(("bronze", spec.table, totals[0] or 0, totals[1] or 0, time.monotonic() - start, "ok", None))
        except Exception as exc:  # the report carries the failure; later tables are skipped
            failure = exc
            report.append(("bronze", spec.table, 0, 0, time.monotonic() - start, "failed", _error_text(exc)))
            break
    bronze = spark.createDataFrame(report, schemas.BRONZE_LOAD_REPORT)
    if failure is not None:
        raise LoadError(f"bronze load failed at {spec.table}: {failure}", bronze) from failure
    try:
        rest = refresh_warehouse(spark, warehouse, lambda name: warehouse.read("bronze", name, schemas.BRONZE[name]), as_of)
    except LoadError as exc:
        raise LoadError(str(exc), bronze.unionByName(exc.report, allowMissingColumns=True)) from exc
    warehouse.free_replaced(keep_days)
    return bronze.unionByName(rest, allowMissingColumns=True)
