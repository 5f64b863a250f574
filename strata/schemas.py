"""Declared schemas of every table, by layer.

The schema of each table is fixed: it is enforced when a table is written
(``strata.sources.tables.conform_table``) and never inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOAD_STAMP = "dwh_create_date"

BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D),
    ),
    "crm_prd_info": _struct(
        ("prd_id", L), ("prd_key", S), ("prd_nm", S), ("prd_cost", I), ("prd_line", S),
        ("prd_start_dt", TS), ("prd_end_dt", TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", I),
        ("sls_ship_dt", I), ("sls_due_dt", I), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S)),
    "erp_px_cat_g1v2": _struct(("id", S), ("cat", S), ("subcat", S), ("maintenance", S)),
}

SILVER = {
    "crm_cust_info": _struct(
        ("cst_id", L), ("cst_key", S), ("cst_firstname", S), ("cst_lastname", S),
        ("cst_marital_status", S), ("cst_gndr", S), ("cst_create_date", D), (LOAD_STAMP, TS),
    ),
    "crm_prd_info": _struct(
        ("prd_id", L), ("cat_id", S), ("prd_key", S), ("prd_nm", S), ("prd_cost", I),
        ("prd_line", S), ("prd_start_dt", D), ("prd_end_dt", D), (LOAD_STAMP, TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", S), ("sls_prd_key", S), ("sls_cust_id", L), ("sls_order_dt", D),
        ("sls_ship_dt", D), ("sls_due_dt", D), ("sls_sales", I), ("sls_quantity", I),
        ("sls_price", I), (LOAD_STAMP, TS),
    ),
    "erp_cust_az12": _struct(("cid", S), ("bdate", D), ("gen", S), (LOAD_STAMP, TS)),
    "erp_loc_a101": _struct(("cid", S), ("cntry", S), (LOAD_STAMP, TS)),
    "erp_px_cat_g1v2": _struct(
        ("id", S), ("cat", S), ("subcat", S), ("maintenance", S), (LOAD_STAMP, TS),
    ),
}

GOLD = {
    "dim_customers": _struct(
        ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
        ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
        ("birthdate", D), ("create_date", D),
    ),
    "dim_products": _struct(
        ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
        ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
        ("product_cost", I), ("product_line", S), ("start_date", D),
    ),
    "fact_sales": _struct(
        ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
        ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", I),
        ("price", I),
    ),
}

FEED_LINES = _struct(("file_name", S), ("line_no", I), ("line", S))

# Order in which the silver load rebuilds its tables.
SILVER_ORDER = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
)

LOAD_REPORT = _struct(
    ("layer", S), ("table_name", S), ("rows", L), ("seconds", DBL), ("status", S), ("error", S),
)
BRONZE_LOAD_REPORT = _struct(
    ("layer", S), ("table_name", S), ("rows", L), ("rejected", L), ("seconds", DBL),
    ("status", S), ("error", S),
)


def hidden_columns(layer: str, table: str) -> dict[str, str | None]:
    """Columns that a table stores beside those it shows; it is partitioned by the first.

    The value is the SQL that derives the column, or None where the loaded rows bring it. Bronze
    CRM tables keep the file and line that each row came from. Merges then find the order months
    or the blocks of customer ids that they have to write anew.
    """
    if layer == "bronze" and table in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        return {"file_name": None, "line_no": None}
    if (layer, table) == ("silver", "crm_sales_details"):
        return {"order_month": "coalesce(date_format(sls_order_dt, 'yyyy-MM'), 'none')"}
    if (layer, table) == ("silver", "crm_cust_info"):
        return {"id_block": "cast(cst_id div 1000000 AS string)"}
    return {}
