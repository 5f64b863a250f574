"""Gold star schema: the customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import fold_key
from strata.operators.joins import enrich_entity, lookup_attributes, resolve_dimension_keys
from strata.operators.windows import assign_surrogate_keys

UNKNOWN = "n/a"


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, country and resolved gender.

    Both ERP tables are left-joined on the folded customer number, so a customer with
    several ERP rows appears once per combination and one without any keeps NULLs.  The
    CRM gender wins unless it is unknown; then the ERP gender is used when a row matched.
    ``customer_key`` numbers all rows densely in ``customer_id`` order.
    """
    demo = demographics.select(fold_key("cid").alias("__demo_key"), "bdate", "gen")
    loc = locations.select(fold_key("cid").alias("__loc_key"), "cntry")
    joined = enrich_entity(
        customers,
        [
            (demo, fold_key("cst_key"), F.col("__demo_key")),
            (loc, fold_key("cst_key"), F.col("__loc_key")),
        ],
    )
    gender = F.when(F.col("cst_gndr") != F.lit(UNKNOWN), F.col("cst_gndr")).otherwise(
        F.coalesce(F.col("gen"), F.lit(UNKNOWN))
    )
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = ["customer_id", "customer_number", "country", "birthdate", "gender"]
    return assign_surrogate_keys(
        rows, [F.col(c).asc_nulls_first() for c in order], "customer_key"
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes.

    Only open versions (no derived end date) are kept.  The category lookup is joined on the
    folded category id and broadcast after a size check; a repeated lookup id doubles its
    products and an unknown id leaves the category columns NULL.  ``product_key`` numbers
    rows densely by start date, then product number in binary order.
    """
    current = products.where(F.col("prd_end_dt").isNull())
    lookup = categories.select(fold_key("id").alias("__cat_key"), "cat", "subcat", "maintenance")
    joined = lookup_attributes(current, lookup, fold_key("cat_id"), F.col("__cat_key"))
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = ["start_date", "product_number", "product_id", "category", "subcategory", "maintenance"]
    return assign_surrogate_keys(
        rows, [F.col(c).asc_nulls_first() for c in order], "product_key"
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver sales line with product and customer surrogate keys.

    Sales match the current product version by folded product number and the customer by
    id; unmatched lines keep their row with a NULL key and several matches multiply it.
    Only two-column projections of the dimensions take part in the joins.
    """
    prod = products.select(fold_key("product_number").alias("__prod_key"), "product_key")
    cust = customers.select(F.col("customer_id").alias("__cust_key"), "customer_key")
    joined = resolve_dimension_keys(
        sales,
        [
            (prod, fold_key("sls_prd_key"), F.col("__prod_key")),
            (cust, F.col("sls_cust_id"), F.col("__cust_key")),
        ],
    )
    return fact_columns(joined)


def fact_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )

