"""The table store: replaced contents, appended lines, and merges that stop half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata import schemas
from strata.sources.warehouse import Warehouse


def values(df, column="v"):
    return sorted(r[column] for r in df.collect())


def test_replace_append_and_published_name(spark, scratch):
    w = Warehouse(spark, f"{scratch}/wh")
    assert not w.exists("silver", "t")
    w.append(spark.createDataFrame([(1,)], "v int"), "silver", "t")
    w.append(spark.createDataFrame([(2,)], "v int"), "silver", "t")
    assert values(w.read("silver", "t")) == [1, 2]
    w.replace(spark.createDataFrame([(10,), (11,)], "v int"), "silver", "t")
    w.append(spark.createDataFrame([(12,)], "v int"), "silver", "t")
    assert values(w.read("silver", "t")) == values(spark.table("silver.t")) == [10, 11, 12]
    # Another object for the same root finds the same tables.
    assert values(Warehouse(spark, f"{scratch}/wh/").read("silver", "t")) == [10, 11, 12]


def test_abandoned_load_shows_nothing(spark, scratch):
    w = Warehouse(spark, f"{scratch}/wh")
    w.replace(spark.createDataFrame([(1,)], "v int"), "silver", "t")

    def refuse(metrics):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        w.replace(spark.createDataFrame([(2,)], "v int"), "silver", "t", accept=refuse)
    assert values(w.read("silver", "t")) == [1]


def test_free_replaced_keeps_what_is_read(spark, scratch):
    w = Warehouse(spark, f"{scratch}/wh")
    for v in (1, 2, 3):
        w.replace(spark.createDataFrame([(v,)], "v int"), "silver", "t")
        w.replace(spark.createDataFrame([(v,)], "v int"), "silver", "u")
    files = lambda: sum(any(f.endswith(".parquet") for f in names) for _, _, names in os.walk(w.root))
    assert files() == 6
    assert w.free_replaced(keep_days=1) == [] and files() == 6
    assert len(w.free_replaced(keep_days=1, now=dt.datetime.now() + dt.timedelta(days=2))) == 4
    assert files() == 2 and w.free_replaced(keep_days=0) == []
    assert values(w.read("silver", "t")) == values(spark.table("silver.u")) == [3]


def test_lines_are_appended_once(spark, scratch):
    w = Warehouse(spark, f"{scratch}/wh")
    lines = lambda *rows: spark.createDataFrame(rows, "file_name string, line_no int, v int")
    w.append_lines(lines(("a'b.csv", 2, 1), ("a'b.csv", 3, 2)), "silver", "lines")
    w.append_lines(lines(("a'b.csv", 3, 2), ("a'b.csv", 4, 3), ("c.csv", 2, 4)), "silver", "lines")
    w.append_lines(lines(), "silver", "lines")
    assert values(w.read("silver", "lines")) == [1, 2, 3, 4]
    assert w.read("silver", "lines").columns == ["file_name", "line_no", "v"]
    # Files of an append that stopped before the catalog knew their partition count as loaded.
    left = lines(("d.csv", 2, 5)).drop("file_name")
    left.write.parquet(f"{w.root}/{w.current('silver', 'lines').split('.')[1]}/file_name=d.csv")
    w.append_lines(lines(("d.csv", 2, 5), ("d.csv", 3, 6)), "silver", "lines")
    assert values(w.read("silver", "lines")) == [1, 2, 3, 4, 5, 6]


def part_files(w, table):
    folder = f"{w.root}/{w.current('silver', table).split('.')[1]}"
    return {(os.path.basename(d), f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def sales(spark, *rows):
    """Silver sales lines of made-up orders: (order number, order date)."""
    table = schemas.SILVER["crm_sales_details"]
    return spark.createDataFrame([(o, None, None, d, *[None] * 6) for o, d in rows], table)


def test_replaced_parts_leave_the_others_alone(spark, scratch, monkeypatch):
    w, table = Warehouse(spark, f"{scratch}/wh"), "crm_sales_details"
    may, june, july = (dt.date(2026, m, 5) for m in (5, 6, 7))
    w.replace(sales(spark, ("a", may), ("b", june), ("c", None), ("d", july)), "silver", table, schema=schemas.SILVER[table])
    before = part_files(w, table)
    stored = w.stored("silver", table)
    moved = stored.where("order_month = '2026-07'").unionByName(
        sales(spark, ("b", july)).selectExpr("*", "'2026-07' AS order_month"))

    # The first try stops once the new rows are saved; the next reader of stored rows moves them in.
    monkeypatch.setattr(Warehouse, "finish_parts", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        w.replace_parts(moved, ["2026-06", "2026-07"], "silver", table)
    monkeypatch.undo()
    assert values(w.read("silver", table), "sls_ord_num") == ["a", "b", "c", "d"] and part_files(w, table) == before
    w.stored("silver", table)
    assert {(r.sls_ord_num, r.sls_order_dt) for r in w.read("silver", table).collect()} == {("a", may), ("b", july), ("c", None), ("d", july)}
    after = part_files(w, table)
    kept = {f for f in before if f[0] in ("order_month=2026-05", "order_month=none")}
    assert len(kept) == 2 and kept <= after and not any(f[0] == "order_month=2026-06" for f in after)
    assert w.free_replaced(keep_days=0) == []


def test_sales_are_stored_by_month_without_moving_them(spark, scratch):
    w, table = Warehouse(spark, f"{scratch}/wh"), "crm_sales_details"
    rows = sales(spark, *((str(n), dt.date(2026, 1 + n % 5, 5)) for n in range(40))).coalesce(2)
    context = spark.sparkContext
    context.setJobGroup("store-sales", "storing made-up sales")
    try:
        w.replace(rows, "silver", table, schema=schemas.SILVER[table])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("store-sales")]
    assert stages and set(stages) == {1}
    assert len({folder for folder, _ in part_files(w, table)}) == 5 and w.read("silver", table).count() == 40
