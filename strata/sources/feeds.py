"""Parsing delivered CSV feed files into typed bronze rows, with a quarantine of bad lines.

Feed files arrive as text lines (``file_name, line_no, line``).  Parsing is a projection per
line around one de-duplicating aggregate: the trailing CR is removed, the line is split at
every comma (quotes are ordinary characters), and each field is validated against its
declared type with built-in expressions.  A line that fails any rule is not dropped silently: it is routed to
the quarantine with a readable reason.  Nothing here infers a schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas

MAX_FIELD_CHARS = 50


@dataclass(frozen=True)
class FeedSpec:
    """A delivered feed: file-name prefix, bronze table, and its fields in file order."""

    prefix: str
    table: str
    # (column, kind) where kind is "string", "int", "bigint", "date" or "date_ts"
    # (a yyyy-mm-dd date stored as a midnight timestamp).
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]


CUSTOMERS = FeedSpec(
    "cust_info_",
    "crm_cust_info",
    (
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
        ("cst_lastname", "string"), ("cst_marital_status", "string"), ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ),
)
PRODUCTS = FeedSpec(
    "prd_info_",
    "crm_prd_info",
    (
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"), ("prd_cost", "int"),
        ("prd_line", "string"), ("prd_start_dt", "date_ts"), ("prd_end_dt", "date_ts"),
    ),
)
SALES = FeedSpec(
    "sales_details_",
    "crm_sales_details",
    (
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
        ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"),
    ),
)
FEEDS = (CUSTOMERS, PRODUCTS, SALES)

# Feeds of the ERP system: demographics, locations and product categories.
DEMOGRAPHICS = FeedSpec("cust_az12_", "erp_cust_az12", (("cid", "string"), ("bdate", "date"), ("gen", "string")))
LOCATIONS = FeedSpec("loc_a101_", "erp_loc_a101", (("cid", "string"), ("cntry", "string")))
CATEGORIES = FeedSpec(
    "px_cat_g1v2_", "erp_px_cat_g1v2", (("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"))
)
ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS, CATEGORIES)

_INT_TEXT = r"^-?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _field_ok(text: Column, kind: str) -> Column:
    empty = text == F.lit("")
    if kind in ("int", "bigint"):
        return empty | (text.rlike(_INT_TEXT) & text.try_cast(kind).isNotNull())
    if kind in ("date", "date_ts"):
        return empty | (text.rlike(_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
    return F.lit(True)


def _field_value(text: Column, kind: str) -> Column:
    value = F.when(text != F.lit(""), text)
    if kind in ("int", "bigint"):
        return value.try_cast(kind)
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if kind == "date_ts":
        return F.try_to_date(value, "yyyy-MM-dd").cast("timestamp_ntz")
    return value


def parse_feed(feed_lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parse the data lines of one feed into typed fields plus a reject reason.

    Takes delivered lines of any feeds; keeps the files of ``spec`` and skips line 1 (the
    header).  A file delivered twice counts once: copies of a ``(file_name, line_no)`` are
    merged by a grouped aggregate.  Output: ``file_name, line_no, line``, the feed's typed
    columns, and ``reason`` (NULL for an accepted line).

    The line is split into fields once, before that aggregate, and the fields leave it as an
    aggregate result.  The reject rules then read the materialized fields: a filter on
    ``reason`` cannot be pushed below the aggregate, so the split is never recomputed inside
    it.  Everything else is map-only.
    """
    text = without_cr(F.col("line"))
    split = (
        feed_lines.where(F.col("file_name").startswith(spec.prefix) & (F.col("line_no") > 1))
        .select("file_name", "line_no", "line", (text == F.lit("")).alias("__blank"), F.split(text, ",", -1).alias("__parts"))
        .groupBy("file_name", "line_no")
        .agg(
            F.first("line").alias("line"),
            F.first("__blank").alias("__blank"),
            F.first("__parts").alias("__parts"),
        )
    )
    return _typed(split, spec)


def parse_files(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parse lines read from the CSV files of one feed (``file_name, line``), headers left out.

    As :func:`parse_feed`, but map-only, because a file holds each of its lines once; ``line_no`` is
    NULL.  The generated row keeps the split from being computed again for each rule.
    """
    text = without_cr(F.col("line"))
    once = F.inline(F.array(F.struct((text == F.lit("")).alias("__blank"), F.split(text, ",", -1).alias("__parts"))))
    return _typed(lines.select("file_name", F.lit(None).cast("int").alias("line_no"), "line", once), spec)


def without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _typed(split: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed fields and the reject reason of split lines."""
    n = len(spec.fields)
    field = [F.col("__parts").getItem(i) for i in range(n)]
    too_long = F.exists(F.col("__parts"), lambda x: F.length(x) > MAX_FIELD_CHARS)
    reason = (
        F.when(F.col("__blank"), F.lit("blank line"))
        .when(
            F.size("__parts") != n,
            F.format_string(f"expected {n} fields, found %d", F.size("__parts")),
        )
        .when(too_long, F.lit(f"field longer than {MAX_FIELD_CHARS} characters"))
    )
    for (name, kind), f in zip(spec.fields, field):
        if kind != "string":
            reason = reason.when(~_field_ok(f, kind), F.lit(f"invalid {kind.split('_')[0]} in {name}"))
    valid = F.size("__parts") == n
    typed = [
        F.when(valid, _field_value(f, kind)).alias(name) for (name, kind), f in zip(spec.fields, field)
    ]
    return split.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def accepted_rows(parsed: DataFrame, spec: FeedSpec, keep_source: bool = True) -> DataFrame:
    """Accepted lines as typed bronze rows (with ``file_name, line_no`` unless dropped)."""
    bronze = schemas.BRONZE[spec.table]
    cols = [F.col(c).cast(bronze[c].dataType).alias(c) for c in spec.columns]
    lead = ["file_name", "line_no"] if keep_source else []
    return parsed.where(F.col("reason").isNull()).select(*lead, *cols)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with their stored text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def ingest_feed(feed_lines: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame]:
    """Accepted typed rows and rejected lines of one feed."""
    parsed = parse_feed(feed_lines, spec)
    return accepted_rows(parsed, spec), rejected_rows(parsed)


def feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Rejected data lines of all CRM feeds, as one quarantine."""
    out = None
    for spec in FEEDS:
        rej = rejected_rows(parse_feed(feed_lines, spec))
        out = rej if out is None else out.unionByName(rej)
    return out


def extract_day(file_name: Column) -> Column:
    """The extract day spelled by the eight digits after the feed name in a file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"_([0-9]{8})_", 1), "yyyyMMdd")
