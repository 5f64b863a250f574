"""strata: a PySpark engine that turns raw CRM and ERP extracts into an analytics-ready star schema.

Layers follow the medallion pattern:

* bronze -- feeds loaded as delivered, with declared types (``strata.sources``);
* silver -- cleansed, deduplicated and conformed tables (``strata.plans.silver``);
* gold   -- a star schema of two dimensions and one fact (``strata.plans.gold``).

Every transformation is a DataFrame operation built from Spark's own functions, so the
same code runs on a laptop or on a cluster.  ``strata.jobs`` holds one entry point per job,
each taking a SparkSession and the folder that holds the source tables.
"""

__version__ = "0.1.0"
