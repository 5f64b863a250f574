"""Turn raw documents into a tokenised training mix, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the
source tables. All but the last return documents with unchanged columns. The result of each is
written to shared storage and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from strata.llm.queries import table
from strata.llm.staging import sifted, staged, without

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the network, trained on the source's labels, gives under 0.7."""
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with equal normalised texts, also where its rows share a doc_id or have none."""
    found = exact_dedup.exact_duplicates(docs).where("group_size > 1")
    copies = staged(found.select("doc_id", "digest", "kept"), "copies")
    rest = without(docs, "doc_id", copies.where("NOT kept").select("doc_id"))
    again = staged(copies.groupBy(F.col("digest").alias("_digest")).agg(F.count_if(F.col("kept") | F.col("doc_id").isNull()).alias("n"))
                   .where("n > 1").select("_digest"), "repeated-rows")
    if again.isEmpty():
        return rest
    rest = rest.withColumn("_digest", exact_dedup.sha256(exact_dedup.normalised(F.col("text"))))
    first = F.min_by(F.struct(*docs.columns), F.coalesce("doc_id", F.lit(2 ** 63 - 1)))
    single = sifted(rest, "_digest", again).join(again, "_digest", "left_semi").groupBy("_digest").agg(first.alias("row"))
    return without(rest, "_digest", again).select(*docs.columns).unionByName(single.select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles."""
    found = near_dedup.near_duplicates(docs)
    return without(docs, "doc_id", staged(found.where("NOT kept").select("doc_id"), "near-copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The corpus by source weights; a document comes as often as the mix takes it."""
    return mixing.draw_mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each drawn document, and the text that they decode to."""
    return byte_bpe.encode_and_decode(docs).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
