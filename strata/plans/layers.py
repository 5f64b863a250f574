"""Lazy access to the three layers of a snapshot held in a source folder.

``Layers`` reads each bronze extract once per plan, derives the silver tables from it and
builds the star schema.  Nothing is written here: the dimensions are numbered with a
checkpoint in the shared folder so that their surrogate keys are fixed for every later use
in the same run.  Stored, published tables are produced by ``strata.plans.loads``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators.materialize import materialize
from strata.plans import gold, silver
from strata.sources.tables import read_source
from strata.session import resolve_as_of


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = resolve_as_of(spark, as_of)
        self._fixed: dict[str, DataFrame] = {}

    def bronze(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def silver(self, name: str) -> DataFrame:
        return silver.build_silver(name, self.bronze(name), self.as_of)

    def silver_once(self, name: str) -> DataFrame:
        """The silver table computed a single time per ``Layers`` and fixed in the shared folder.

        For plans that read the same silver table several times (the quality reports use
        cleansed customers as the parent of four checks), so its shuffle runs once.
        """
        if name not in self._fixed:
            self._fixed[name] = materialize(self.silver(name))
        return self._fixed[name]

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver("crm_sales_details"), self.dim_products, self.dim_customers)
