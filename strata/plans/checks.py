"""Data-quality checks of the raw extracts and of the cleansed tables, and their reports.

Every check returns its offending rows.  The reports count them: row-level checks on the
same table are evaluated together as ``count_if`` columns of one aggregate, so a report
scans each table once for all of its row checks; only grouped, distinct, reference and
fan-out checks run as plans of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold_key, int_to_date
from strata.functions.measures import repaired_amount, repaired_price
from strata.operators import quality as Q
from strata.plans import silver as S

BIRTHDATE_LO = dt.date(1925, 1, 1)
ORDER_DATE_LO = 20000101
ORDER_DATE_HI = 20500101

CUSTOMER_TEXT = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
CATEGORY_COLS = ["id", "cat", "subcat", "maintenance"]
SALES_COLS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]


# --------------------------------------------------------------------------- id checks
def check_customer_ids(customers: DataFrame) -> DataFrame:
    return Q.check_primary_key(customers, "cst_id")


def check_product_ids(products: DataFrame) -> DataFrame:
    return Q.check_primary_key(products, "prd_id")


def check_demographic_ids(demographics: DataFrame) -> DataFrame:
    return Q.check_primary_key(demographics, "cid", fold=True)


def check_location_ids(locations: DataFrame) -> DataFrame:
    return Q.check_primary_key(locations, "cid", fold=True)


def check_category_ids(categories: DataFrame) -> DataFrame:
    return Q.check_primary_key(categories, "id", fold=True)


# --------------------------------------------------------------------------- white space
def check_customer_whitespace(customers: DataFrame) -> DataFrame:
    return Q.check_whitespace(customers, CUSTOMER_TEXT)


def check_product_name_whitespace(products: DataFrame) -> DataFrame:
    return Q.check_whitespace(products, ["prd_nm"]).select("prd_id", "prd_key", "prd_nm")


def check_order_number_whitespace(sales: DataFrame) -> DataFrame:
    return Q.check_whitespace(sales, ["sls_ord_num"]).select(*SALES_COLS)


def check_erp_id_whitespace(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    demo = Q.check_whitespace(demographics, ["cid"]).select(
        F.lit("erp_cust_az12").alias("source"), "cid"
    )
    loc = Q.check_whitespace(locations, ["cid"]).select(F.lit("erp_loc_a101").alias("source"), "cid")
    return demo.unionByName(loc)


def check_category_whitespace(categories: DataFrame) -> DataFrame:
    return Q.check_whitespace(categories, CATEGORY_COLS).select(*CATEGORY_COLS)


# --------------------------------------------------------------------------- ranges and values
def check_product_costs(products: DataFrame) -> DataFrame:
    return Q.check_non_negative(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_product_validity_ranges(products: DataFrame) -> DataFrame:
    return Q.check_validity_range(products, "prd_start_dt", "prd_end_dt").select(
        "prd_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt"
    )


def order_date_values_predicate() -> Column:
    return Q.int_date_predicate("sls_order_dt", ORDER_DATE_LO, ORDER_DATE_HI)


def check_order_date_values(sales: DataFrame) -> DataFrame:
    return sales.where(order_date_values_predicate()).select(
        F.nullif(F.col("sls_order_dt"), F.lit(0)).alias("sls_order_dt"), "sls_ship_dt", "sls_due_dt"
    )


def check_nonpositive_order_dates(sales: DataFrame) -> DataFrame:
    return Q.check_int_dates(sales, "sls_order_dt", narrow=True).select(
        "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def date_order_predicate() -> Column:
    return Q.date_sequence_predicate("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.where(date_order_predicate()).select(
        "sls_ord_num",
        "sls_prd_key",
        int_to_date("sls_order_dt").alias("order_date"),
        int_to_date("sls_ship_dt").alias("ship_date"),
        int_to_date("sls_due_dt").alias("due_date"),
    )


def check_sales_measures(sales: DataFrame) -> DataFrame:
    return Q.check_measures(sales, "sls_sales", "sls_quantity", "sls_price")


def check_birthdate_bounds(demographics: DataFrame, as_of: dt.datetime) -> DataFrame:
    return Q.check_date_bounds(demographics, "bdate", BIRTHDATE_LO, as_of)


def audit_sales_repairs(sales: DataFrame) -> DataFrame:
    """Sales lines whose amount or price cleansing changes, raw beside repaired.

    Repairs are worked out in 64 bits; ``too_large`` marks those that the silver columns cannot
    hold, which is why silver shows NULL there.
    """
    measures = ("sls_sales", "sls_quantity", "sls_price")
    repairs = {"repaired_sales": repaired_amount(*measures, kind="bigint"), "repaired_price": repaired_price(*measures, kind="bigint")}
    fits = [F.coalesce(F.col(c).between(-(2**31), 2**31 - 1), F.lit(True)) for c in repairs]
    changed = ~F.col("repaired_sales").eqNullSafe(F.col("sls_sales")) | ~F.col("repaired_price").eqNullSafe(F.col("sls_price"))
    return sales.select("sls_ord_num", "sls_prd_key", *measures).withColumns(repairs).where(changed).withColumn("too_large", ~(fits[0] & fits[1]))


# --------------------------------------------------------------------------- references
def check_sales_customer_refs(sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Raw sales lines whose customer id is NOT IN the cleansed customer ids."""
    return Q.check_foreign_key(
        sales.select(*SALES_COLS), F.col("sls_cust_id"), silver_customers, F.col("cst_id")
    )


def check_sales_product_refs(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Raw sales lines whose product number is NOT IN any cleansed product version."""
    return Q.check_foreign_key(
        sales.select(*SALES_COLS), fold_key("sls_prd_key"), silver_products, fold_key("prd_key")
    )


def check_demographic_refs(demographics: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """ERP demographic rows whose cleaned id is no cleansed customer's number; customers without one hide nothing."""
    child = demographics.select(S.clean_demographic_id(F.col("cid")).alias("cid"), "bdate", "gen")
    return Q.check_foreign_key(child, fold_key("cid"), silver_customers.where("cst_key IS NOT NULL"), fold_key("cst_key"))


def check_location_refs(locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """ERP location rows whose cleaned id is no cleansed customer's number; customers without one hide nothing."""
    child = locations.select(S.clean_location_id(F.col("cid")).alias("cid"), "cntry")
    return Q.check_foreign_key(child, fold_key("cid"), silver_customers.where("cst_key IS NOT NULL"), fold_key("cst_key"))


# --------------------------------------------------------------------------- join fan-out
def check_customer_join_fanout(
    silver_customers: DataFrame, silver_demographics: DataFrame, silver_locations: DataFrame
) -> DataFrame:
    """Customer ids with several rows once both ERP tables are joined as the dimension joins them."""
    satellites = [(erp.select("cid"), fold_key("cst_key"), fold_key("cid")) for erp in (silver_demographics, silver_locations)]
    return Q.check_join_fanout(silver_customers.select("cst_id", "cst_key"), "cst_id", satellites)


def check_product_join_fanout(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    current = silver_products.where(F.col("prd_end_dt").isNull()).select(fold_key("prd_key").alias("prd_key"), "cat_id")
    return Q.check_join_fanout(current, "prd_key", [(silver_categories.select("id"), fold_key("cat_id"), fold_key("id"))])


# --------------------------------------------------------------------------- audits, profiles
def audit_gender_sources(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender, resolved gender) combinations, sorted, NULLs first."""
    demo = silver_demographics.select(fold_key("cid").alias("__demo_key"), "gen").distinct()
    joined = silver_customers.join(demo, fold_key("cst_key") == F.col("__demo_key"), "left")
    resolved = F.when(F.col("cst_gndr") != F.lit(S.UNKNOWN), F.col("cst_gndr")).otherwise(
        F.coalesce(F.col("gen"), F.lit(S.UNKNOWN))
    )
    return Q.audit_source_conflicts(
        joined.select("cst_gndr", "gen", resolved.alias("new_gen")), ["cst_gndr", "gen", "new_gen"]
    )


def audit_customer_codes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "cst_id",
        "cst_marital_status",
        S.decode_code("cst_marital_status", S.MARITAL_STATUS, S.UNKNOWN).alias("marital_status"),
        "cst_gndr",
        S.decode_code("cst_gndr", S.GENDER, S.UNKNOWN).alias("gender"),
    )


def audit_product_lines(products: DataFrame) -> DataFrame:
    return products.select(
        "prd_id", "prd_line", S.decode_code("prd_line", S.PRODUCT_LINE, S.UNKNOWN).alias("product_line")
    )


def audit_erp_gender_values(demographics: DataFrame) -> DataFrame:
    return Q.audit_mapping(
        demographics, ["gen"], {"gen_clean": S.unify_synonyms("gen", S.ERP_GENDER, S.UNKNOWN)}
    )


def audit_country_values(locations: DataFrame) -> DataFrame:
    return Q.audit_mapping(
        locations, ["cntry"], {"cntry_clean": S.standardize_value("cntry", S.COUNTRY, S.UNKNOWN)}
    )


def profile_code_domains(
    customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Distinct stored values of the coded columns, one scan per table."""
    return (
        Q.profile_domain(customers, ["cst_marital_status", "cst_gndr"])
        .unionByName(Q.profile_domain(products, ["prd_line"]))
        .unionByName(Q.profile_domain(categories, ["maintenance"]))
    )


def product_history(products: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw versions of chosen product keys beside their rebuilt end dates.

    Without ``keys``, the chosen keys are the raw key values stored on more than one row;
    rows match a chosen key compared upper-cased with trailing spaces ignored.  The keys are
    found by a grouped count and applied with a semi-join, never collected.
    """
    with_end = S.with_product_end_dates(products, "prd_end_dt_test").select(
        "prd_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt", "prd_end_dt_test"
    )
    if keys is not None:
        folded = [k.upper().rstrip(" ") for k in keys]
        return with_end.where(fold_key("prd_key").isin(folded))
    multi = (
        products.groupBy("prd_key")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(fold_key("prd_key").alias("__k"))
        .distinct()
    )
    return with_end.join(multi, fold_key("prd_key") == F.col("__k"), "left_semi")


# --------------------------------------------------------------------------- reports
@dataclass(frozen=True)
class RowCheck:
    """A check that flags single rows of one table: counted with ``count_if``."""

    name: str
    table: str
    predicate: Callable[[], Column]


@dataclass(frozen=True)
class PlanCheck:
    """A check with its own plan (grouping, distinct values, joins)."""

    name: str
    run: Callable[[Callable[[str], DataFrame]], DataFrame]


def _bronze_checks(as_of: dt.datetime, silver_of: Callable[[str], DataFrame]) -> list:
    return [
        PlanCheck("check_customer_ids", lambda t: check_customer_ids(t("crm_cust_info"))),
        PlanCheck("check_product_ids", lambda t: check_product_ids(t("crm_prd_info"))),
        PlanCheck("check_demographic_ids", lambda t: check_demographic_ids(t("erp_cust_az12"))),
        PlanCheck("check_location_ids", lambda t: check_location_ids(t("erp_loc_a101"))),
        PlanCheck("check_category_ids", lambda t: check_category_ids(t("erp_px_cat_g1v2"))),
        RowCheck("check_customer_whitespace", "crm_cust_info", lambda: Q.whitespace_predicate(CUSTOMER_TEXT)),
        RowCheck("check_product_name_whitespace", "crm_prd_info", lambda: Q.whitespace_predicate(["prd_nm"])),
        RowCheck("check_order_number_whitespace", "crm_sales_details", lambda: Q.whitespace_predicate(["sls_ord_num"])),
        PlanCheck("check_erp_id_whitespace", lambda t: check_erp_id_whitespace(t("erp_cust_az12"), t("erp_loc_a101"))),
        RowCheck("check_category_whitespace", "erp_px_cat_g1v2", lambda: Q.whitespace_predicate(CATEGORY_COLS)),
        RowCheck("check_product_costs", "crm_prd_info", lambda: Q.non_negative_predicate("prd_cost")),
        RowCheck("check_product_validity_ranges", "crm_prd_info", lambda: Q.validity_predicate("prd_start_dt", "prd_end_dt")),
        RowCheck("check_order_date_values", "crm_sales_details", order_date_values_predicate),
        RowCheck("check_nonpositive_order_dates", "crm_sales_details", lambda: Q.int_date_predicate("sls_order_dt", narrow=True)),
        RowCheck("check_sales_date_order", "crm_sales_details", date_order_predicate),
        PlanCheck("check_sales_measures", lambda t: check_sales_measures(t("crm_sales_details"))),
        PlanCheck("check_birthdate_bounds", lambda t: check_birthdate_bounds(t("erp_cust_az12"), as_of)),
        PlanCheck("check_sales_customer_refs", lambda t: check_sales_customer_refs(t("crm_sales_details"), silver_of("crm_cust_info"))),
        PlanCheck("check_sales_product_refs", lambda t: check_sales_product_refs(t("crm_sales_details"), silver_of("crm_prd_info"))),
        PlanCheck("check_demographic_refs", lambda t: check_demographic_refs(t("erp_cust_az12"), silver_of("crm_cust_info"))),
        PlanCheck("check_location_refs", lambda t: check_location_refs(t("erp_loc_a101"), silver_of("crm_cust_info"))),
        PlanCheck(
            "check_customer_join_fanout",
            lambda t: check_customer_join_fanout(
                silver_of("crm_cust_info"), silver_of("erp_cust_az12"), silver_of("erp_loc_a101")
            ),
        ),
        PlanCheck(
            "check_product_join_fanout",
            lambda t: check_product_join_fanout(silver_of("crm_prd_info"), silver_of("erp_px_cat_g1v2")),
        ),
    ]


def _silver_checks(as_of: dt.datetime) -> list:
    return [
        PlanCheck("check_customer_ids", lambda t: check_customer_ids(t("crm_cust_info"))),
        PlanCheck("check_product_ids", lambda t: check_product_ids(t("crm_prd_info"))),
        PlanCheck("check_demographic_ids", lambda t: check_demographic_ids(t("erp_cust_az12"))),
        PlanCheck("check_location_ids", lambda t: check_location_ids(t("erp_loc_a101"))),
        PlanCheck("check_category_ids", lambda t: check_category_ids(t("erp_px_cat_g1v2"))),
        RowCheck("check_customer_whitespace", "crm_cust_info", lambda: Q.whitespace_predicate(CUSTOMER_TEXT)),
        RowCheck("check_product_name_whitespace", "crm_prd_info", lambda: Q.whitespace_predicate(["prd_nm"])),
        RowCheck("check_order_number_whitespace", "crm_sales_details", lambda: Q.whitespace_predicate(["sls_ord_num"])),
        PlanCheck("check_erp_id_whitespace", lambda t: check_erp_id_whitespace(t("erp_cust_az12"), t("erp_loc_a101"))),
        RowCheck("check_category_whitespace", "erp_px_cat_g1v2", lambda: Q.whitespace_predicate(CATEGORY_COLS)),
        RowCheck("check_product_costs", "crm_prd_info", lambda: Q.non_negative_predicate("prd_cost")),
        RowCheck("check_product_validity_ranges", "crm_prd_info", lambda: Q.validity_predicate("prd_start_dt", "prd_end_dt")),
        PlanCheck("check_sales_measures", lambda t: check_sales_measures(t("crm_sales_details"))),
        PlanCheck("check_birthdate_bounds", lambda t: check_birthdate_bounds(t("erp_cust_az12"), as_of)),
    ]


def run_report(
    spark: SparkSession, checks: list, table_of: Callable[[str], DataFrame]
) -> DataFrame:
    """Count the findings of every check: ``(check_name, offending)``, in check order.

    Row checks of one table share a single aggregate; each other check is counted by its own
    plan.  The result is a handful of rows and is assembled by ``union``, never collected.
    """
    by_table: dict[str, list[RowCheck]] = {}
    for c in checks:
        if isinstance(c, RowCheck):
            by_table.setdefault(c.table, []).append(c)
    parts: list[DataFrame] = []
    for table, row_checks in by_table.items():
        agg = table_of(table).agg(
            *[F.count_if(c.predicate()).alias(c.name) for c in row_checks]
        )
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).cast("bigint").alias("offending")) for c in row_checks])
            ).alias("r")
        ).select("r.check_name", "r.offending")
        parts.append(stacked)
    for c in checks:
        if isinstance(c, PlanCheck):
            parts.append(
                c.run(table_of).agg(F.count(F.lit(1)).cast("bigint").alias("offending")).select(
                    F.lit(c.name).alias("check_name"), "offending"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c.name: i for i, c in enumerate(checks)}
    rank = F.lit(None)
    for name, i in order.items():
        rank = F.when(F.col("check_name") == name, F.lit(i)).otherwise(rank)
    return out.orderBy(rank).select("check_name", "offending")


def bronze_quality_report(
    spark: SparkSession,
    bronze_of: Callable[[str], DataFrame],
    silver_of: Callable[[str], DataFrame],
    as_of: dt.datetime,
) -> DataFrame:
    """Findings of all 23 checks over the raw tables (reference checks use cleansed parents)."""
    return run_report(spark, _bronze_checks(as_of, silver_of), bronze_of)


def silver_quality_report(
    spark: SparkSession, silver_of: Callable[[str], DataFrame], as_of: dt.datetime
) -> DataFrame:
    """Findings of the 14 checks that apply to cleansed tables, over the silver tables."""
    return run_report(spark, _silver_checks(as_of), silver_of)


def gold_integrity_report(
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact: DataFrame,
    bronze_products: DataFrame,
    silver_sales: DataFrame,
) -> DataFrame:
    """Violations per rule of the published star, one row per rule.

    Dense-key rules compare the row count with the distinct keys inside ``1..N``; they use
    two aggregates and a scalar subquery for N, never a sort or a single-partition window.
    """

    def dense(dim: DataFrame, key: str) -> DataFrame:
        n = dim.agg(F.count(F.lit(1)).alias("n"))
        in_range = dim.select(key).distinct().where(
            (F.col(key) >= 1) & (F.col(key) <= n.scalar())
        ).agg(F.count(F.lit(1)).alias("k"))
        return n.select((F.col("n") - in_range.scalar()).alias("violations"))

    open_versions = (
        S.with_product_end_dates(bronze_products, "__end")
        .select(fold_key("prd_key").alias("__k"), "__end")
        .groupBy("__k")
        .agg(F.count_if(F.col("__end").isNull()).alias("__open"))
        .agg(F.count_if(F.col("__open") != 1).alias("violations"))
    )
    fact_counts = fact.agg(
        F.count_if(F.col("product_key").isNull()).alias("no_product"),
        F.count_if(F.col("customer_key").isNull()).alias("no_customer"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    extra = fact_counts.select((F.col("fact_rows") - silver_sales.agg(F.count(F.lit(1))).scalar()).alias("violations"))
    parts = [
        ("customer_key_dense", dense(dim_customers, "customer_key")),
        ("product_key_dense", dense(dim_products, "product_key")),
        ("open_versions", open_versions),
        ("fact_without_product", fact_counts.select(F.col("no_product").alias("violations"))),
        ("fact_without_customer", fact_counts.select(F.col("no_customer").alias("violations"))),
        ("fact_extra_rows", extra),
    ]
    out = None
    for rule, df in parts:
        row = df.select(F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out
