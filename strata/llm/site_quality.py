"""Document quality, with the evidence of the site that a document comes from."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import WHITE, staged

FEATURES = ("length", "spelling", "symbols", "marks", "capitals", "variety")


def features(text: Column) -> dict[str, Column]:
    """What well-formed prose differs in from lists, shouting, filler and symbol noise."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", ""), f"{WHITE}+")
    letters = F.length(F.regexp_replace(text, f"{WHITE}+", "")) + F.lit(1)
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / letters
    return {
        "length": F.log1p(F.size(words)), "spelling": F.log(letters / F.size(words)),
        "symbols": F.sqrt(share(r"[^#*$%&|<>]+")), "marks": F.sqrt(share(r"[^!?.,;:]+")),
        "capitals": F.sqrt(share(r"[^A-ZÀ-Þ]+")),
        # Distinct words grow about as this power of all words in prose of any length.
        "variety": F.size(F.array_distinct(words)) / F.pow(F.size(words), F.lit(0.9)),
    }


def fit(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression on the features, their squares and a constant; and the share of 1."""
    x, share = expanded(rows), float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(share / (1 - share))
    for _ in range(30 if len(labels) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1]) * 0.1
        weights += np.clip(np.linalg.solve(slope, x.T @ (labels - p) - 0.1 * weights), -5, 5)
    return weights, share


def expanded(rows: np.ndarray) -> np.ndarray:
    rows = rows.reshape(-1, len(FEATURES))
    return np.hstack([rows, rows ** 2, np.ones((len(rows), 1))])


def shrunk(rows: DataFrame, level: Sequence[str], parent: Column) -> DataFrame:
    """Add ``rate``: the share of good documents in each row's group without the row itself.

    A group's mean is pulled to ``parent`` as if that many further documents had it as the
    groups' own spread suggests (the beta-binomial estimate by moments). Only mergeable sums
    per group are joined back, so a group of any size needs no task of its own.
    """
    groups = staged(rows.groupBy(*level).agg(F.count("*").alias("n"), F.sum("p").alias("total"),
                                              F.sum(F.col("p") * (1 - F.col("p"))).alias("noise")), "groups")
    mean = F.sum("total") / F.sum("n")
    spread = groups.where("n > 1").agg(
        mean.alias("mean"), (F.sum(F.col("total") * F.col("total") / F.col("n")) / F.sum("n")).alias("square"),
        (F.count("*") / F.sum("n")).alias("rarity")).first()
    mean = spread["mean"] if spread["mean"] is not None else 0.5
    between = (spread["square"] or 0.0) - mean ** 2 - mean * (1 - mean) * (spread["rarity"] or 0.0)
    strength = float(np.clip(mean * (1 - mean) / max(between, 1e-6), 2, 1000))
    same = F.lit(True)
    for c in level:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}"))
    joined = rows.withColumn("parent", parent).alias("r").join(groups.alias("g"), same).select("r.*", "n", "total")
    rate = (F.col("total") - F.col("p") + F.lit(strength) * F.col("parent")) / (F.col("n") - 1 + strength)
    return joined.withColumn("rate", F.greatest(F.lit(0.001), F.least(F.lit(0.999), rate))).drop("n", "total", "parent")


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 sample: int = 4000, least: float = 0.5) -> DataFrame:
    """Quality of each document: doc_id, evidence (from its text alone), site_rate, score, kept.

    A logistic regression on text features is fitted on at most ``sample`` labelled documents
    of either label (``labels``: doc_id, quality), those whose ids hash lowest. Its verdicts
    are averaged per ``host`` and per ``path`` within it, sparse ones shrunk towards the level
    above and that towards all documents. The site's rate replaces the global share as prior
    of the document's own evidence. ``score`` is the resulting probability, and documents of
    ``least`` or more are kept.

    Null hosts and paths are groups too. Null and empty texts count as texts without words.
    Repeated rows are scored each; extra columns are ignored.
    """
    stats = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                        *[c.cast("double").alias(name) for name, c in features(F.col("text")).items()])
    stats = staged(stats, "features")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    picked = [known.where(F.col("quality") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for x in (0, 1)]
    total = known.agg(F.avg("quality")).first()[0]
    rows = stats.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").orderBy("doc_id").toPandas()
    weights, share = fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))
    prior = float(np.clip(total if total is not None else share, 0.01, 0.99))
    logit = F.lit(float(weights[-1] - np.log(share / (1 - share))))
    for n, name in enumerate(FEATURES):
        logit += F.col(name) * float(weights[n]) + F.col(name) * F.col(name) * float(weights[n + len(FEATURES)])
    chance = lambda x: F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), x))))
    odds = lambda p: F.log(p / (F.lit(1.0) - p))
    scored = stats.select("doc_id", "host", "path", logit.alias("evidence"))
    scored = scored.withColumn("p", chance(F.col("evidence") + F.lit(float(np.log(prior / (1 - prior))))))
    hosts = shrunk(scored, ["host"], F.lit(prior))
    paths = shrunk(hosts.withColumnRenamed("rate", "host_rate"), ["host", "path"], F.col("host_rate"))
    score = chance(F.col("evidence") + odds(F.col("rate")))
    return paths.select("doc_id", "evidence", F.col("rate").alias("site_rate"), score.alias("score"), (score >= least).alias("kept"))
