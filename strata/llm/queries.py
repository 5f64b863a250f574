"""Each corpus operator applied to the tables of a source folder."""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_bpe, centroids, chat, exact_dedup, mixing, near_dedup, outliers, pii,
                        site_quality, toxicity)
from strata.llm.staging import staged
from strata.llm.token_alignment import align_tokens, score_links


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of each group stays."""
    found = exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def statistical_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether they are usual for its language and source."""
    return outliers.reject_outliers(table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return byte_bpe.encode_and_decode(table(spark, source_dir, "documents")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix(table(spark, source_dir, "documents")).select(
        "doc_id", *[f"mix.{c}" for c in ("size", "source_size", "target", "taken", "shards")])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and the text that carries loss."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for frame in frames:
            rows = []
            for conv_id, text, spans in frame.itertuples(index=False):
                turns = chat.read_back(text)
                loss = "".join(chat.unescaped(text[s["start"]:s["end"]]) for s in spans)
                rows.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), digest(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, as counts per kind and as spans."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    proven = F.filter("spans", lambda s: s["proven"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["proven"] & (s["kind"] == kind))).cast("long")
    return pii.find_personal_data(table(spark, source_dir, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.PATTERN_KINDS],
        F.sha2(joined(proven).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"), size=3, percent=85)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs = table(spark, source_dir, "documents")
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, with the evidence of its source and of its language there."""
    return site_quality.site_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are."""
    aligned = align_tokens(table(spark, source_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return score_links(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and how tight the clusters are."""
    vectors = centroids.whole_vectors(table(spark, source_dir, "embeddings"), "vec_id", "embedding", size=64, scale=256)
    found, means = centroids.cluster(vectors, k=40, rounds=5, seed=2)
    found = staged(found, "clusters")
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda mean: hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest()
    clusters = spark.createDataFrame([(n, sums[n], sum(sums.values()), digest(means[n].tolist())) for n in sums],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
