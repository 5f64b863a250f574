"""Text statistics against plain Python, and the verdict on planted outliers."""

import random
import re
from collections import Counter

import numpy as np

from strata.llm.outliers import consistency, reject_outliers

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_planted_outliers_go_and_others_stay(spark):
    """Made-up prose of random syllables; every 40th text has a symbol after each word."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("aeioubcdt", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 300))]
        rows.append((i, "".join(w + (" ### " if i % 40 == 0 else " ") for w in words), "en", "s"))
    found = reject_outliers(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 400, 40))


def test_moderate_noise_goes_from_clean_sources(spark):
    """Made-up prose; some texts have 0.4 to 0.8 symbols per word, some a menu after each line."""
    rng = random.Random(2)
    rows, noisy = [], set(range(0, 400, 20))
    for i in range(400):
        words = ["".join(rng.choices("aeioubcdt", k=rng.randint(2, 9))) for _ in range(200)]
        if i % 40 == 0:
            for n in rng.sample(range(200), rng.randint(80, 160)):
                words[n] += "#"
        after = "\nhome\nmenu\n" if i % 40 == 20 else "\n"
        rows.append((i, after.join(" ".join(words[n:n + 10]) for n in range(0, 200, 10)), "en", "s"))
    found = reject_outliers(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == noisy


def test_core_of_normal_statistics_tells_their_whole_spread():
    x = np.random.default_rng(3).standard_normal((400_000, 4))
    for core in (0.5, 0.75, 0.9):
        near = x[np.argsort((x * x).sum(1))[:int(core * len(x))]]
        assert abs(consistency(core) * near.var() - 1) < 0.01
