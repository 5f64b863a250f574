"""Exact duplicates, found by a stream that keeps one state entry per text for ever."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import WHITE, fresh_path, sifted, staged

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{WHITE}+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_seen(spark: SparkSession, arrivals: str, schema, state: str, landed: str) -> DataFrame:
    """Run a stream over the records in ``arrivals``; return the state entry of each digest.

    The stream's keyed state lies in RocksDB on disk, with its snapshots in ``state``, and
    never expires. An entry holds the smallest doc_id, the file of that document, and the
    number of documents so far. Called again after new records have come, with the same
    folders, it reads only these and continues from the stored state. A micro-batch that runs
    twice overwrites its own output.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB", "8")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (session.readStream.schema(schema).parquet(arrivals).groupBy("digest")
               .agg(F.min(F.struct("doc_id", "locator")).alias("first"), F.count("*").alias("group_size")))

    def land(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/batch={number}")

    (entries.writeStream.outputMode("update").option("checkpointLocation", state)
     .foreachBatch(land).trigger(availableNow=True).start().awaitTermination())
    newest = F.max_by(F.struct("first", "group_size"), "batch").alias("entry")
    return (spark.read.parquet(landed).groupBy("digest").agg(newest)
            .select("digest", F.col("entry.first.doc_id").alias("keep_id"),
                    F.col("entry.first.locator").alias("keep_file"),
                    F.col("entry.group_size").alias("group_size")))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose normalised texts are equal; the smallest doc_id of a group stays.

    Returns one row per row of ``docs``: doc_id, digest, keep_id, keep_file, group_size, kept.
    Texts that share a digest are compared in full, so a weak ``digest`` costs time but never
    merges different texts. Null and empty texts form one group. Rows that repeat a doc_id
    count as documents of their own and share their fate; a null doc_id stays only where its
    whole group has none. Extra columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    content = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    content = content.withColumn("digest", digest(F.col("content")))
    file_name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    records = docs.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), file_name.alias("locator"))
    arrivals = fresh_path(spark, "arrivals")
    records.write.parquet(arrivals)
    records = spark.read.schema(records.schema).parquet(arrivals)
    groups = first_seen(spark, arrivals, records.schema, fresh_path(spark, "seen"), _landing(spark))

    repeated = staged(groups.where("group_size > 1"), "repeated")
    result = records.select("doc_id", "digest").join(repeated, "digest", "left")
    hits = sifted(content, "digest", repeated)
    texts = hits.groupBy("digest", "content").agg(F.min("doc_id").alias("own_keep"), F.count("*").alias("own_size"))
    collisions = texts.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    if not collisions.isEmpty():
        apart = (hits.join(collisions, "digest", "left_semi").join(texts, ["digest", "content"])
                 .select("digest", "doc_id", "own_keep", "own_size").distinct())
        result = (result.alias("r").join(apart.alias("a"), (F.col("r.digest") == F.col("a.digest"))
                                         & F.col("r.doc_id").eqNullSafe(F.col("a.doc_id")), "left")
                  .select("r.doc_id", "r.digest", F.coalesce("own_keep", "keep_id").alias("keep_id"),
                          F.when(F.col("own_keep").isNull(), F.col("keep_file")).alias("keep_file"),
                          F.coalesce("own_size", "group_size").alias("group_size")))
    keep = F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "digest", keep.alias("keep_id"), "keep_file",
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"))


def _landing(spark: SparkSession) -> str:
    """A folder with an empty first batch, so that a stream without rows still leaves a table."""
    path = fresh_path(spark, "entries")
    spark.range(0).selectExpr("'' AS digest", "struct(id AS doc_id, '' AS locator) AS first", "id AS group_size"
                              ).write.parquet(f"{path}/batch=-1")
    return path
