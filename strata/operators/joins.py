"""Join operators.

All joins are single-key equi-joins on folded string keys or integer ids.  A side is
broadcast only when its row count has been checked against a limit; otherwise the join is
left to Spark's shuffle join, where adaptive execution splits skewed partitions at run time
and may still switch to a broadcast once it has measured the real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

# Largest row count a dimension or lookup may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the side's size.

    Counting stops at ``max_rows + 1`` rows, so the check never scans more than that.  A
    side above the limit is returned unchanged and joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich_entity(
    master: DataFrame,
    satellites: Sequence[tuple[DataFrame, Column | str, Column | str]],
    max_rows: int = BROADCAST_ROW_LIMIT,
    hot_share: float = 0.01,
) -> DataFrame:
    """Left-join several sources onto a master on conformed keys.

    ``satellites`` holds ``(df, master_key, satellite_key)`` triples; keys are columns or
    expressions.  Unmatched attributes are NULL; duplicate satellite keys multiply rows.
    A satellite within ``max_rows`` is broadcast after a size check, so the master streams
    through unshuffled.  A larger one goes through :func:`hot_key_left_join`, which keeps a
    satellite key repeated on a large share of its rows out of any single task.
    """
    out = master
    for sat, mkey, skey in satellites:
        mk = F.col(mkey) if isinstance(mkey, str) else mkey
        sk = F.col(skey) if isinstance(skey, str) else skey
        small = broadcast_if_small(sat, max_rows)
        if small is not sat:
            out = out.join(small, mk == sk, "left")
        else:
            out = hot_key_left_join(out, sat, mk, sk, hot_share, max_rows)
    return out


def hot_key_left_join(
    master: DataFrame,
    satellite: DataFrame,
    master_key: Column,
    sat_key: Column,
    hot_share: float = 0.01,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``master LEFT JOIN satellite`` that stays balanced when a satellite key is hot.

    In a left join the satellite is the side adaptive execution cannot split.  The
    satellite's keys holding at least ``hot_share`` of its rows are found exactly (a bounded
    set); rows with other keys join by the ordinary shuffle join, while for hot keys the
    satellite rows stream and meet a broadcast of the few master rows that carry those keys.
    Every hot key has satellite rows, so that inner join equals the left join there, and the
    union equals the plain left join.
    """
    from strata.operators.aggregates import heavy_hitters

    hot = heavy_hitters(satellite.select(sat_key.alias("__sk")), "__sk", hot_share, "__n").select(
        F.col("__sk").alias("__hot")
    )
    hot = materialize(hot)
    if hot.isEmpty():
        return master.join(satellite, master_key == sat_key, "left")
    hot_b = F.broadcast(hot)
    keyed_master = master.withColumn("__mk", master_key)
    keyed_sat = satellite.withColumn("__skey", sat_key)
    cold_master = keyed_master.join(hot_b, F.col("__mk") == F.col("__hot"), "left_anti")
    hot_master = keyed_master.join(hot_b, F.col("__mk") == F.col("__hot"), "left_semi")
    cold_sat = keyed_sat.join(hot_b, F.col("__skey") == F.col("__hot"), "left_anti")
    hot_sat = keyed_sat.join(hot_b, F.col("__skey") == F.col("__hot"), "left_semi")
    cold = cold_master.join(cold_sat, F.col("__mk") == F.col("__skey"), "left")
    hot_rows = hot_sat.join(broadcast_if_small(hot_master, max_rows), F.col("__skey") == F.col("__mk"), "inner")
    cols = [*master.columns, *satellite.columns]
    return cold.select(*cols).unionByName(hot_rows.select(*cols))


def lookup_attributes(
    df: DataFrame,
    lookup: DataFrame,
    left_on: Column,
    right_on: Column,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join a small reference table, broadcast when its checked size allows."""
    return df.join(broadcast_if_small(lookup, max_rows), left_on == right_on, "left")


def resolve_dimension_keys(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, Column, Column]],
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Swap natural keys for surrogate keys by left-joining two-column dimension projections.

    ``dims`` holds ``(projection, fact_key, dim_key)``.  Orphan facts keep their row with a
    NULL surrogate key.  A projection within ``max_rows`` is broadcast, so the fact is never
    shuffled for it.  A larger one joins by shuffle; the fact is the left side, which adaptive
    execution splits where a key is hot.
    """
    for proj, fact_key, dim_key in dims:
        fact = fact.join(broadcast_if_small(proj, max_rows), fact_key == dim_key, "left")
    return fact


def parent_summary(parent: DataFrame, key: Column) -> tuple[bool, bool]:
    """Whether a parent key column is empty and whether it holds a NULL (one small action)."""
    row = parent.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(key.isNull()).alias("nulls")
    ).first()
    return row["n"] == 0, row["nulls"] > 0


def keys_not_in(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Child rows whose key is ``NOT IN`` the parent keys, with SQL's NULL rules.

    A NULL parent key empties the result; a NULL child key is reported only when the parent
    is empty.  The parent is summarised once (empty? any NULL?).  Then only distinct keys
    move: the child's distinct keys (reduced map-side, so hot keys collapse before the
    shuffle) are anti-joined with the parent's, and the orphan keys -- usually few, and
    broadcast only after a size check -- select the child rows with a semi-join, so the
    child table itself is not shuffled when the orphans fit a broadcast.
    """
    empty, has_null = parent_summary(parent, parent_key)
    if has_null and not empty:
        return child.where(F.lit(False))
    if empty:
        return child
    keyed = child.withColumn("__child_key", child_key)
    child_keys = keyed.select("__child_key").where(F.col("__child_key").isNotNull()).distinct()
    parent_keys = parent.select(parent_key.alias("__parent_key")).distinct()
    orphans = materialize(
        child_keys.join(parent_keys, F.col("__child_key") == F.col("__parent_key"), "left_anti")
    )
    return keyed.join(broadcast_if_small(orphans, max_rows), "__child_key", "left_semi").drop("__child_key")
