"""Reading source tables with their declared schemas (scan, conform)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas


def conform_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring rows to a table's declared column order and types.

    Columns the input lacks become typed NULLs; extra columns are dropped.  Casts are
    ANSI casts, so a value that does not fit its declared type fails the job rather than
    being silently changed.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one extract ``<source_dir>/<name>.parquet`` conformed to its bronze schema.

    Parquet scans prune columns and push filters down, so later selects and filters
    reach the file reader.
    """
    schema = schemas.BRONZE.get(name)
    df = spark.read.parquet(table_path(source_dir, name))
    return conform_table(df, schema) if schema is not None else df


def read_feed_lines(spark: SparkSession, source_dir: str, table: str = "feed_lines") -> DataFrame:
    """Delivered CSV files as text lines: ``file_name, line_no, line``.

    CRM files are in ``feed_lines``, ERP files in ``erp_feed_lines``.
    """
    return conform_table(spark.read.parquet(table_path(source_dir, table)), schemas.FEED_LINES)


def table_scan(spark: SparkSession, table: str, cols: list[str] | None = None) -> DataFrame:
    """Read a published layer table or view by name, optionally pruned to ``cols``."""
    df = spark.table(table)
    return df.select(*cols) if cols else df
