"""Randomized checks of core operators against plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.joins import keys_not_in
from strata.operators.windows import latest_per_key

KEYS = st.one_of(st.none(), st.integers(0, 4))
DATES = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5)))
ROWS = st.lists(st.tuples(KEYS, DATES, st.sampled_from(["a", "b", "c"])), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, v string")
    got = {r.k: (r.d, r.v) for r in latest_per_key(df, ["k"], ["d"]).collect()}
    expected = {}
    for k, d, v in rows:
        # NULL dates rank below every date; ties are broken by the larger value.
        rank = (d is not None, d or dt.date.min, v)
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, (d, v))
    assert got == {k: best for k, (_, best) in expected.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(child=st.lists(KEYS, max_size=20), parent=st.lists(KEYS, max_size=6))
def test_not_in_matches_sql_semantics(spark, child, parent):
    c = spark.createDataFrame([(k,) for k in child], "k int")
    p = spark.createDataFrame([(k,) for k in parent], "p int")
    got = sorted(r.k for r in keys_not_in(c, F.col("k"), p, F.col("p")).collect() if r.k is not None)
    got_nulls = sum(1 for r in keys_not_in(c, F.col("k"), p, F.col("p")).collect() if r.k is None)
    if not parent:
        expected = [k for k in child if k is not None]
        expected_nulls = sum(1 for k in child if k is None)
    elif None in parent:
        expected, expected_nulls = [], 0
    else:
        expected = [k for k in child if k is not None and k not in parent]
        expected_nulls = 0
    assert got == sorted(expected) and got_nulls == expected_nulls


# Made-up field values for the test, including malformed ones.
FIELDS = st.sampled_from(
    ["", "12", "-3", "0", "2147483647", "2147483648", "-2147483649", "9223372036854775808",
     "1.5", "x", "\"7\"", " 4", "SO1", "PK-1", "A" * 51, "2027-01-05"]
)


def _accepts(line: str) -> bool:
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return False
    parts = text.split(",")
    if len(parts) != 9 or any(len(p) > 50 for p in parts):
        return False
    limits = [2**63] + [2**31] * 6
    for p, lim in zip(parts[2:], limits):
        if p == "":
            continue
        body = p[1:] if p.startswith("-") else p
        if not body.isdigit() or not body.isascii() or not (-lim <= int(p) < lim):
            return False
    return True


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(
    st.tuples(st.lists(FIELDS, min_size=7, max_size=10), st.booleans()), min_size=1, max_size=30))
def test_sales_feed_parser_matches_rules(spark, lines):
    from strata.sources import feeds

    texts = [",".join(f) + ("\r" if cr else "") for f, cr in lines]
    rows = [("sales_details_20270101_s00.csv", 1, "HEADER")] + [
        ("sales_details_20270101_s00.csv", i + 2, t) for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    accepted, rejected = feeds.ingest_feed(df, feeds.SALES)
    got = {r.line_no for r in accepted.collect()}
    expected = {i + 2 for i, t in enumerate(texts) if _accepts(t)}
    assert got == expected
    assert {r.line_no for r in rejected.collect()} == {i + 2 for i in range(len(texts))} - expected
