"""Analytic reports over the star schema and cleansed sales, including approximate ones.

Aggregations are combined map-side before their shuffle.  Dimension attributes are joined
to the fact through the dimensions' surrogate keys; a dimension within the broadcast limit
is broadcast after a size check, a larger one joins by shuffle with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold_key, month_start
from strata.operators.aggregates import heavy_hitters
from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize

# Binary logarithm of the registers in a full distinct-count sketch: the relative standard
# deviation is below 1%, which keeps every estimate well within a 5% relative error.
DISTINCT_LOG_SIZE = 14
# Accuracy of percentile estimates: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _sum_or_null(c: str):
    return F.sum(F.col(c).cast("bigint"))


def sales_by_country_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Orders, lines, quantity and amount per customer country and order year."""
    cust = broadcast_if_small(dim_customers.select(F.col("customer_key").alias("__ck"), "country"))
    joined = fact.join(cust, fact["customer_key"] == F.col("__ck"), "left")
    return joined.groupBy(
        F.col("country"), F.year("order_date").cast("int").alias("order_year")
    ).agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum_or_null("quantity").alias("quantity"),
        _sum_or_null("sales_amount").alias("sales_amount"),
    )


def sales_by_category_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines and amount per category, subcategory and order month."""
    prod = broadcast_if_small(
        dim_products.select(F.col("product_key").alias("__pk"), "category", "subcategory")
    )
    joined = fact.join(prod, fact["product_key"] == F.col("__pk"), "left")
    return joined.groupBy(
        "category", "subcategory", month_start("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_or_null("sales_amount").alias("sales_amount"),
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, amount, first and last order dates.

    The distinct count is planned by Spark as a two-level aggregate keyed first by
    ``(customer, order)``, so even a customer with a large share of all lines is spread over
    many tasks.
    """
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum_or_null("sales_amount").alias("sales_amount"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest sales amount in each category.

    Amounts are totalled per product first (one row per product), so the ranking window
    sees one row per product, never the sales lines.
    """
    totals = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum(F.coalesce(F.col("sales_amount").cast("bigint"), F.lit(0))).alias("total_amount"))
    )
    prod = broadcast_if_small(
        dim_products.select(F.col("product_key").alias("__pk"), "category", "product_number")
    )
    ranked = totals.join(prod, totals["product_key"] == F.col("__pk"), "left").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category").orderBy(F.desc("total_amount"), F.asc("product_key"))
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "category", "product_key", "product_number", "total_amount", F.col("rank").cast("int")
    )


def new_customers_by_month(dim_customers: DataFrame) -> DataFrame:
    """Distinct customers per creation month and country."""
    return dim_customers.groupBy(
        month_start("create_date").alias("create_month"), "country"
    ).agg(F.countDistinct("customer_id").alias("customers"))


def shipping_lag_by_month(silver_sales: DataFrame) -> DataFrame:
    """Lines, mean shipping lag in days and negative lags per order month."""
    lag = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
        .select(month_start("sls_order_dt").alias("order_month"), lag.alias("lag"))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg("lag").cast("double").alias("avg_lag_days"),
            F.count_if(F.col("lag") < 0).alias("negative_lags"),
        )
    )


def approx_distinct_customers_by_product(fact: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct customers per product, from mergeable HyperLogLog sketches.

    A sketch grows with the customers it has seen, and few are open at a time, so a task's memory
    does not depend on the number of products.
    """
    sketch = F.hll_sketch_agg("customer_key", F.lit(log_size))
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate"))
    )


def approx_sales_amount_quantiles(
    fact: DataFrame, dim_products: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line amounts per category."""
    prod = broadcast_if_small(dim_products.select(F.col("product_key").alias("__pk"), "category"))
    joined = fact.join(prod, fact["product_key"] == F.col("__pk"), "left").where(
        F.col("sales_amount").isNotNull()
    )
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "category",
            "n",
            F.col("__q")[0].cast("int").alias("p50"),
            F.col("__q")[1].cast("int").alias("p90"),
            F.col("__q")[2].cast("int").alias("p99"),
        )
    )


def approx_heavy_customers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers placing at least ``min_share`` of all sales lines, with line counts."""
    return heavy_hitters(sales, "sls_cust_id", min_share, "lines_estimate").select(
        "sls_cust_id", F.col("lines_estimate").cast("bigint")
    )


# Upper age bounds (exclusive) and labels of the customer age bands; older customers fall in
# the last band, and a missing or negative age is 'unknown'.
AGE_BANDS = ((25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))
OLDEST_BAND = "65 and over"


def age_on(birthdate: F.Column, day: F.Column) -> F.Column:
    """Completed years between ``birthdate`` and ``day`` (NULL when either is NULL)."""
    before_birthday = (F.month(day) < F.month(birthdate)) | (
        (F.month(day) == F.month(birthdate)) & (F.dayofmonth(day) < F.dayofmonth(birthdate))
    )
    return F.year(day) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: F.Column) -> F.Column:
    out = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BAND))


def sales_by_age_band(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Customers, lines and amount per customer age band (age at the order date) and order year."""
    cust = broadcast_if_small(dim_customers.select(F.col("customer_key").alias("__ck"), "birthdate"))
    joined = fact.join(cust, fact["customer_key"] == F.col("__ck"), "left")
    return joined.groupBy(
        age_band(age_on(F.col("birthdate"), F.col("order_date"))).alias("age_band"),
        F.year("order_date").cast("int").alias("order_year"),
    ).agg(
        F.countDistinct("customer_key").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        _sum_or_null("sales_amount").alias("sales_amount"),
    )


def customer_retention_by_cohort(silver_sales: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """How many customers order again, by the month of their first order and months since then.

    Lines are totalled per customer and month first, so the window over a customer sees one
    row per month, whatever the number of lines.  Lines without an order date or of unknown
    customers are left out.
    """
    known = silver_customers.select(F.col("cst_id").alias("sls_cust_id")).distinct()
    months = (
        silver_sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("order_month"))
        .agg(_sum_or_null("sls_sales").alias("sales_amount"))
        .join(known, "sls_cust_id", "left_semi")
        .withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("sls_cust_id")))
    )
    since = F.months_between("order_month", "cohort_month").cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales_amount").alias("sales_amount")
    )
    # Every customer of a cohort orders in its first month, and no later month has more.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "sales_amount",
    )


def products_bought_together(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (lift).

    Only products with a known version count, once per order.  Pairs form within an order, so
    their number grows with the orders, not with the square of a popular product's lines.
    """
    known = silver_products.select(fold_key("prd_key").alias("product")).distinct()
    baskets = materialize(
        silver_sales.where(F.col("sls_ord_num").isNotNull())
        .select(fold_key("sls_ord_num").alias("order_number"), fold_key("sls_prd_key").alias("product"))
        .distinct()
        .join(known, "product", "left_semi")
    )
    totals = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    n_orders = baskets.agg(F.countDistinct("order_number").alias("n"))
    first = baskets.select("order_number", F.col("product").alias("product_a"))
    second = baskets.select("order_number", F.col("product").alias("product_b"))
    pairs = (
        first.join(second, "order_number")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    lift = F.col("orders").cast("double") * n_orders.scalar() / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(totals.toDF("product_a", "orders_a"), "product_a")
        .join(totals.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
    )


def sales_margin_by_product_year(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product and order year, at the cost valid on the order date.

    Lines are totalled per product and day before they meet the versions, so a popular product
    brings one row per day to the join.  A line that several versions match counts for each;
    one that none matches keeps a NULL category and cost.
    """
    both = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = silver_sales.groupBy(fold_key("sls_prd_key").alias("product_number"), "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_or_null("sls_sales").alias("amount"),
        _sum_or_null("sls_quantity").alias("units"),
        F.sum(F.when(both, F.col("sls_sales").cast("bigint"))).alias("costed_amount"),
        F.sum(F.when(both, F.col("sls_quantity").cast("bigint"))).alias("costed_units"),
    )
    versions = silver_products.select(
        fold_key("prd_key").alias("__number"), fold_key("cat_id").alias("category_id"), "prd_cost",
        "prd_start_dt", "prd_end_dt",
    )
    valid = (
        (F.col("product_number") == F.col("__number"))
        & (F.col("sls_order_dt") >= F.col("prd_start_dt"))
        & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    )
    return (
        days.join(versions, valid, "left")
        .groupBy("category_id", "product_number", F.year("sls_order_dt").cast("int").alias("order_year"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("amount").alias("sales_amount"),
            F.sum(F.col("prd_cost") * F.col("units")).alias("cost_amount"),
            F.sum(F.col("costed_amount") - F.col("prd_cost") * F.col("costed_units")).alias("margin"),
        )
    )
