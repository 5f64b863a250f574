"""Ranking and numbering operators: latest row per key, version ranges, dense surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the newest row for each key; a NULL in ``order_by`` ranks below every value.

    Implemented as a grouped ``max`` over a struct ``(order_by..., tie_break..., row)``
    instead of a ranking window: the aggregate is combined map-side before the shuffle, so a
    key holding a large share of all rows is reduced to one row per task before it moves,
    and no task ever receives a whole hot group.  Ties in ``order_by`` are broken by
    ``tie_break`` (default: the remaining columns in schema order), so all columns come from
    one input row.
    """
    keys = list(keys)
    order_by = list(order_by)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order_by]
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)],
        *[F.col(c).alias(f"__t{i}") for i, c in enumerate(tie_break)],
        F.struct(*payload).alias("__row"),
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in payload]).select(
        df.columns
    )


# Largest version group a single task may rank with a window; larger groups are split.
MAX_WINDOW_GROUP_ROWS = 1_000_000


def next_value_in_group(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    value: Column,
    out_col: str,
    max_group_rows: int = MAX_WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the next row in the same group, NULL for the last row.

    The largest group is measured first (a grouped count, combined map-side).  When every
    group fits one task, a ``lead`` window partitioned by the group does the work in one
    shuffle.  Otherwise no group may gather in one task: rows get a dense global rank in
    (group, order) order from :func:`assign_surrogate_keys`, which range-partitions even a
    single huge group over many tasks, and each row is joined to the row ranked one after
    it -- an equi-join on a unique key, so it is evenly spread -- keeping that row's value
    only when it belongs to the same group.
    """
    largest = (
        df.groupBy(group_key.alias("__g")).agg(F.count(F.lit(1)).alias("__n")).agg(F.max("__n")).first()[0]
    )
    if largest is None or largest <= max_group_rows:
        w = Window.partitionBy(group_key).orderBy(*order_by)
        return df.withColumn(out_col, F.lead(value).over(w))
    cols = df.columns
    ranked = assign_surrogate_keys(
        df.select(*cols, group_key.alias("__g"), value.alias("__v")),
        [F.col("__g").asc_nulls_first(), *order_by],
        "__rank",
    )
    nxt = ranked.select(
        (F.col("__rank") - 1).alias("__prev_rank"), F.col("__g").alias("__next_g"), F.col("__v").alias("__next_v")
    )
    joined = ranked.join(nxt, F.col("__rank") == F.col("__prev_rank"), "left")
    same = F.col("__g").eqNullSafe(F.col("__next_g"))
    return joined.select(*cols, F.when(same, F.col("__next_v")).alias(out_col))


def derive_end_dates(
    df: DataFrame,
    partition_key: Column,
    order_by: Sequence[Column],
    start: str,
    out_col: str,
    max_group_rows: int = MAX_WINDOW_GROUP_ROWS,
) -> DataFrame:
    """Rebuild version ranges: a version ends the day before the next version's start date.

    Versions are the rows sharing ``partition_key``, ordered by ``order_by``; the last
    version gets NULL.  Any end date in the source is ignored.
    """
    with_next = next_value_in_group(df, partition_key, order_by, F.col(start), "__next_start", max_group_rows)
    return with_next.withColumn(out_col, F.date_sub(F.col("__next_start").cast("date"), 1)).drop("__next_start")


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key_col: str,
) -> DataFrame:
    """Number rows 1..N without gaps in a global order, with no single-partition step.

    1. Sort globally: Spark range-partitions on the sort key (sampled boundaries), so every
       task sorts one slice of the key space.
    2. Tag each row with its partition and position using ``monotonically_increasing_id``
       (partition id in the upper bits, position in the lower 33 bits), in the sorted order.
    3. Checkpoint that result to the shared checkpoint folder, so the partition layout is
       fixed and cannot change if a stage is recomputed after an executor loss.
    4. Count rows per partition once (one row per partition, so the summary is bounded by
       the partition count), turn the counts into running offsets, and broadcast them as a
       small local table; the key is offset + position + 1.  Later uses of the result only
       read the checkpoint files.

    The key is returned as the first column.
    """
    cols = df.columns
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .select(
            *cols,
            F.shiftright(F.col("__mid"), 33).alias("__part"),
            F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("__pos"),
        )
    )
    # Computed once and fixed in the shared folder, so the partition layout cannot change.
    tagged = materialize(sorted_rows)
    # One row per partition, so the summary is bounded by the partition count, not the data.
    counts = sorted(
        (r["__part"], r["__n"])
        for r in tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect()
    )
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    table = df.sparkSession.createDataFrame(offsets, "__part long, __offset long")
    return tagged.join(F.broadcast(table), "__part").select(
        (F.col("__offset") + F.col("__pos") + 1).cast("bigint").alias(key_col), *cols
    )
