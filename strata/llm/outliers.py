"""Quality rules by robust outlier detection, in built-in functions only."""

from __future__ import annotations

from math import exp, factorial, log, log1p, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import WHITE, WORD, staged

CUTOFF = 23.5
# Transformed statistics and the least spread each may have in the verdict, so that groups of
# nearly equal documents don't reject what differs a little. Where a group's texts don't differ at
# all, one statistic alone rejects a text with words of twice the usual length, one symbol in ten
# words, half of its lines copied, or half of its words repeated.
STATISTICS = {name: most / sqrt(CUTOFF) for name, most in {
    "length": log(2), "symbols": log1p(20 * 0.1), "lines": sqrt(0.5), "repeats": sqrt(0.5)}.items()}
GROUP = ["lang", "source"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document; see ``reject_outliers`` for the columns.

    Three-word windows are compared by 64-bit hashes inside one row: most texts need only a
    sort of the hashes, and the positions are sorted along only where a window repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", "")
    words = F.when(F.length(bare) > 0, F.split(bare, f"{WHITE}+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(
        "doc_id", *GROUP, words.alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, f"{WHITE}+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    rows = rows.select(
        "doc_id", *GROUP, "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(
            F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2))))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    beside = F.zip_with(
        F.zip_with("placed", F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))), lambda a, b: F.struct(
            a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("next"))),
        F.concat(F.array(F.lit(False)), F.zip_with("placed", F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
                                                   lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))),
        lambda a, before: F.when(a["next"] | before, a["i"]))
    rows = rows.withColumn("starts", F.sort_array(F.array_compact(beside))).drop("placed")
    # Each window covers three words, or fewer where the next one begins earlier.
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                   lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.when(a.isNotNull(), F.lit(3)), F.lit(0))),
        F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts")


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(F.lit(20) * F.col("n_symbols") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def consistency(core: float) -> float:
    """How much larger the covariance of four normal statistics is than that of their ``core`` share nearest the middle.

    The squared distance follows a chi-squared law of four degrees of freedom; its core holds as much
    of the variance as the law of six degrees puts below the same edge.
    """
    share = lambda half, terms: 1 - exp(-half) * sum(half**n / factorial(n) for n in range(terms))
    low, high = 0.0, 100.0
    for _ in range(60):
        half = (low + high) / 2
        low, high = (half, high) if share(half, 2) < core else (low, half)
    return core / share(low, 3)


def _estimate(rows: DataFrame, floors: dict[str, float], scale: float) -> DataFrame:
    """Mean and Cholesky factor of the ``scale``-fold covariance per group, from mergeable sums."""
    names = list(STATISTICS)
    pairs = [(a, b) for n, a in enumerate(names) for b in names[:n + 1]]
    sums = rows.groupBy(*GROUP).agg(
        *[F.avg(a).alias(f"mean_{a}") for a in names], *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs])
    done = sums
    for n, a in enumerate(names):
        for m, b in enumerate(names[:n + 1]):
            inner = sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[:m]), F.lit(0.0))
            value = scale * F.col(f"cov_{a}_{b}") - inner
            value = F.sqrt(F.greatest(value, F.lit(0.0)) + floors[a] ** 2) if a == b else value / F.col(f"l_{b}_{b}")
            done = done.withColumn(f"l_{a}_{b}", value)
    return done.select(*GROUP, *[f"mean_{a}" for a in names], *[f"l_{a}_{b}" for a, b in pairs])


def _distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row to its group's estimate."""
    names, same = list(STATISTICS), F.lit(True)
    for c in GROUP:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}"))
    joined = rows.alias("r").join(estimate.alias("e"), same, "left").select(
        "r.*", *[c for c in estimate.columns if c not in GROUP])
    for n, a in enumerate(names):
        inner = sum((F.col(f"l_{a}_{c}") * F.col(f"z_{c}") for c in names[:n]), F.lit(0.0))
        joined = joined.withColumn(f"z_{a}", (F.col(a) - F.col(f"mean_{a}") - inner) / F.col(f"l_{a}_{a}"))
    squares = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0))
    return joined.withColumn("distance", squares).select(*rows.columns, "distance")


def reject_outliers(docs: DataFrame, steps: int = 3, core: float = 0.75, cutoff: float = CUTOFF) -> DataFrame:
    """Reject documents whose statistics lie far from the core of their language and source.

    Returns per row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept. Documents under 50 words, or with more than
    half of their words in repeated three-word windows, fail the base rules. Of the others,
    each group gives a minimum-covariance-determinant estimate: from its median, ``steps``
    times the ``core`` share nearest to the estimate gives the next one. A squared distance
    over ``cutoff`` (one clean document in 10,000 for four normal statistics) is rejected.

    All group figures are mergeable sums, so a source with a third of all rows needs no task of
    its own. Null languages and sources are groups too. Null and empty texts have no words and
    fail. Repeated rows are judged each; extra columns are ignored.
    """
    rows = text_statistics(docs)
    failed = (F.col("n_words") < 50) | (F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))
    rows = staged(rows.withColumn("base_failed", failed).withColumns(_vector()), "statistics")
    passed = rows.where(~F.col("base_failed")).select(*GROUP, *STATISTICS)
    middle = passed.groupBy(*GROUP).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mean_{a}") for a in STATISTICS])
    names = list(STATISTICS)
    for n, a in enumerate(names):
        for b in names[:n + 1]:
            middle = middle.withColumn(f"l_{a}_{b}", F.lit(STATISTICS[a] if a == b else 0.0))
    estimate = staged(middle, "estimate")
    for _ in range(steps):
        near = _distances(passed, estimate)
        edge = staged(near.groupBy(*GROUP).agg(F.percentile_approx("distance", core, 1000).alias("edge")), "edge")
        same = F.lit(True)
        for c in GROUP:
            same &= F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}"))
        nearest = near.alias("n").join(edge.alias("e"), same).where("distance <= edge").select("n.*")
        estimate = staged(_estimate(nearest, STATISTICS, consistency(core)), "estimate")
    verdict = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)
    return _distances(rows, estimate).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", verdict.alias("kept"))
