"""Silver table jobs: one cleansing plan per bronze table.

Each function takes the bronze DataFrame and returns the silver columns (before the load
stamp).  Only the customer job changes the row count; products need one shuffle for their
version ranges, and the four others are map-only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    decode_code,
    fold_key,
    int_to_date,
    repaired_amount,
    repaired_price,
    standardize_value,
    unify_synonyms,
)
from strata.operators.cleanse import drop_null_keys, split_key_parts, strip_prefix
from strata.operators.windows import derive_end_dates, latest_per_key
from strata.session import ts_literal

# Code labels of the CRM source system.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Spellings of the ERP source system, grouped by the label they receive.
ERP_GENDER = {"Female": ("F", "FEMALE"), "Male": ("M", "MALE")}
COUNTRY = {"Germany": ("DE",), "United States": ("US", "USA")}

# ERP customer ids may carry this prefix; CRM keys never do.
ERP_ID_PREFIX = "NAS"

UNKNOWN = "n/a"


def silver_customers(bronze: DataFrame) -> DataFrame:
    """One current row per customer id, names trimmed and codes decoded.

    Rows without an id are dropped; the row with the latest create date wins (a NULL date
    ranks lowest), with ties broken by the remaining columns so that every column comes from
    one source row.
    """
    latest = latest_per_key(drop_null_keys(bronze, ["cst_id"]), ["cst_id"], ["cst_create_date"])
    return latest.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS, UNKNOWN).alias("cst_marital_status"),
        decode_code("cst_gndr", GENDER, UNKNOWN).alias("cst_gndr"),
        "cst_create_date",
    )


def product_version_order() -> list[F.Column]:
    """Order of the versions of one raw product key: raw start, then id (then the rest)."""
    return [
        F.col("prd_start_dt").asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("prd_nm").asc_nulls_first(),
        F.col("prd_cost").asc_nulls_first(),
        F.col("prd_line").asc_nulls_first(),
        F.col("prd_end_dt").asc_nulls_first(),
    ]


def with_product_end_dates(bronze: DataFrame, out_col: str = "__end", max_group_rows: int | None = None) -> DataFrame:
    """Raw product versions with their rebuilt end date in ``out_col``.

    Versions are the rows sharing the raw, unsplit key (folded); each ends the day before
    the next one starts and the last stays open.
    """
    kwargs = {} if max_group_rows is None else {"max_group_rows": max_group_rows}
    return derive_end_dates(bronze, fold_key("prd_key"), product_version_order(), "prd_start_dt", out_col, **kwargs)


def silver_products(bronze: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Product versions with split keys, filled cost, decoded line and rebuilt ranges.

    The end dates are derived on the raw key before it is split, since versions are
    grouped by the raw key.
    """
    ended = with_product_end_dates(bronze, "__end", max_group_rows)
    cat_id, number = split_key_parts(F.col("prd_key"))
    return ended.select(
        "prd_id",
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE, UNKNOWN).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("__end").alias("prd_end_dt"),
    )


def silver_sales_columns() -> list[F.Column]:
    """The silver sales projection over raw sales columns (shared by batch and stream jobs)."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price; no shuffle."""
    return bronze.select(*silver_sales_columns())


def clean_demographic_id(c: F.Column) -> F.Column:
    return strip_prefix(c, ERP_ID_PREFIX)


def clean_location_id(c: F.Column) -> F.Column:
    return F.translate(c, "-", "")


def silver_demographics(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ERP demographics: id prefix stripped, future birth dates nulled, gender unified."""
    return bronze.select(
        clean_demographic_id(F.col("cid")).alias("cid"),
        F.when(F.col("bdate").cast("timestamp_ntz") <= ts_literal(as_of), F.col("bdate")).alias("bdate"),
        unify_synonyms("gen", ERP_GENDER, UNKNOWN).alias("gen"),
    )


def silver_locations(bronze: DataFrame) -> DataFrame:
    """ERP locations: dashes removed from ids, country names standardized."""
    return bronze.select(
        clean_location_id(F.col("cid")).alias("cid"),
        standardize_value("cntry", COUNTRY, UNKNOWN).alias("cntry"),
    )


def silver_categories(bronze: DataFrame) -> DataFrame:
    """The category lookup, copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance")


def build_silver(name: str, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The silver plan of one bronze table by name."""
    if name == "crm_cust_info":
        return silver_customers(bronze)
    if name == "crm_prd_info":
        return silver_products(bronze)
    if name == "crm_sales_details":
        return silver_sales(bronze)
    if name == "erp_cust_az12":
        return silver_demographics(bronze, as_of)
    if name == "erp_loc_a101":
        return silver_locations(bronze)
    if name == "erp_px_cat_g1v2":
        return silver_categories(bronze)
    raise KeyError(name)
