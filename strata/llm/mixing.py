"""Mixing sources to target weights, with exact quotas for every output shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.staging import WHITE, WORD, staged

BLOCKS = 256  # at least, for each source


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; 0 for null."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{WHITE}+", "")
    return F.length(F.regexp_replace(bare, f"{WORD}+{WHITE}*", "x")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source (columns source, source_size; one row per source).

    The sources take ``weights`` in turn, by code point with null last, and share
    ``share`` times all words by weight. A target stops at ``most`` times its source's size and
    the excess goes to the others by weight, which is a common level per unit of weight: a
    source is full if filling all to its own level doesn't use up the words.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    by_level = everything.orderBy("level")
    words = F.lit(share) * F.sum("source_size").over(everything)
    full = F.col("lower_full") + F.col("level") * (F.col("all_weight") - F.col("lower_weight")) <= F.col("words")
    left = F.col("words") - F.coalesce(F.sum(F.when(full, F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~full, F.col("weight"))).over(everything)
    return (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", F.col("most") / F.col("weight")).withColumn("words", words)
            .withColumn("all_weight", F.sum("weight").over(everything))
            .withColumn("lower_full", F.sum("most").over(by_level)).withColumn("lower_weight", F.sum("weight").over(by_level))
            .withColumn("target", F.when(full, F.col("most")).otherwise(F.col("weight") * left / open_weight))
            .select("source", "source_size", "target"))


def split_among_shards(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal block draws to ``2**levels`` shards down a binary tree.

    Each node sends exactly half of its draws, chosen at random without replacement, to its
    left child. The counts by source that a child gets are thus multivariate hypergeometric,
    and every shard holds the same number of draws, give or take one.
    """
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64("source", "block", "turn", F.lit(seed + level)),
                                                "source", "block", "turn"))
        right = (rank * 2 > F.count("*").over(node) + F.col("shard") % 2).cast("int")
        draws = draws.withColumn("shard", F.col("shard") * 2 + right)
    return draws


def mix(docs: DataFrame, **options) -> DataFrame:
    """Decide how often each document enters the mix, and in which output shards.

    Adds a column ``mix`` to ``docs``, a struct of size (words), source_size, target (words of
    the source in the mix), taken (words, repeats counted) and shards (one per copy). Each
    source is cut into blocks by a hash of doc_id, as many as the root of its rows and 256 at
    least, so that neither the blocks nor the documents of one get too many. Whole passes over a source come first, then
    blocks in random order up to the target; the last block is cut between two documents, so
    a source misses its target by half a document at most. Reruns agree.

    Null sources form one source. Null and empty texts have size 0 and add no words. A table
    without words takes nothing, and an empty table gives an empty result. Rows that repeat
    a doc_id are drawn each on their own. A column of ``docs`` named ``mix`` is replaced.
    The options are those of ``planned``.
    """
    return planned(docs, **options).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix"], "mix")


def planned(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
            shard_levels: int = 4, seed: int = 0) -> DataFrame:
    """Each document as a struct ``row`` beside its ``mix``, which ``mix`` describes.

    ``shard_levels`` makes two to that power shards; another ``seed`` draws another mix.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    same_block = lambda a, b: same_source(a, b) & (F.col(f"{a}.block") == F.col(f"{b}.block"))
    cuts = F.greatest(F.lit(BLOCKS), F.ceil(F.sqrt(F.count("*")))).alias("cuts")
    sources = staged(docs.select(F.col("source")).groupBy("source").agg(cuts), "sources")
    place = F.struct(F.xxhash64("doc_id", F.lit(seed + 2)).alias("hash"), F.coalesce("doc_id", F.lit(-1)).alias("doc_id"))
    rows = (docs.select(own, F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), word_count(F.col("text")).alias("size")).alias("r")
            .join(sources.alias("s"), same_source("r", "s"))
            .select("row", "r.source", "size", place.alias("place"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), "cuts").alias("block")))
    blocks = staged(rows.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    order = Window.partitionBy("source").orderBy(F.xxhash64("block", F.lit(seed + 1)), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-12))).otherwise(0)
    plan = (blocks.alias("b").join(targets.alias("t"), same_source("b", "t")).select("b.*", "source_size", "target")
            .withColumn("passes", passes.cast("int"))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumn("room", F.col("rest") - F.sum("words").over(order) + F.col("words")))
    turns = F.col("passes") + (F.col("room") > 0).cast("int")
    plan = staged(plan.withColumn("turns", turns), "plan")
    draws = plan.where("turns > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("turns"))).alias("turn"))
    dealt = (split_among_shards(draws, shard_levels, seed).groupBy("source", "block")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "shard"))).getField("shard").alias("all_shards")))

    # Only the block in which a source reaches its target is put in order, to find its last document.
    cut = plan.where("room > 0 AND room < words").select("source", "block", "room")
    inside = Window.partitionBy("source", "block").orderBy("place")
    lasts = (rows.alias("r").join(cut.alias("c"), same_block("r", "c")).select("r.source", "r.block", "place", "size", "room")
             .withColumn("before", F.sum("size").over(inside) - F.col("size") / 2)
             .groupBy("source", "block").agg(F.max(F.when(F.col("before") < F.col("room"), F.col("place"))).alias("last")))
    plan = staged(plan.alias("p").join(dealt.alias("d"), same_block("p", "d"), "left")
                  .join(lasts.alias("l"), same_block("p", "l"), "left").select("p.*", "all_shards", "last"), "shards")

    whole = F.col("room") >= F.col("words")
    again = (F.col("room") > 0) & (whole | F.coalesce(F.col("place") <= F.col("last"), F.lit(False)))
    return (rows.alias("r").join(plan.alias("p"), same_block("r", "p"))
            .withColumn("copies", F.col("passes") + again.cast("int"))
            .select("row", F.struct(
                "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                (F.col("copies") * F.col("size")).alias("taken"),
                F.slice(F.coalesce("all_shards", F.array().cast("array<int>")), F.lit(1), F.col("copies")).alias("shards"),
            ).alias("mix")))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as ``mix`` takes it, in shards shuffled locally."""
    drawn = planned(docs, **options).select("row", F.explode("mix.shards").alias("shard"))
    place = F.xxhash64("row.doc_id", "shard")
    return (drawn.repartition("shard", F.pmod(place, F.lit(64))).sortWithinPartitions("shard", place)
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
