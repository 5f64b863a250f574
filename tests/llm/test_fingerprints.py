"""Fingerprints against sets of all shingles."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from strata.llm.fingerprints import (LEAST, LIMIT, character_shingles, contained, containment, fingerprints,
                                     merge_sketches, read, sketch, written)


def shingles(text):
    return {text[n:n + 8] for n in range(max(1, len(text) - 7))} if text else set()


def random_text(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnop🙂é", k=rng.randint(2, 9))) for _ in range(words))


def test_one_hash_per_different_shingle():
    rng = random.Random(1)
    for text in ["", "a", "seven..", "eight...", "nine.....", "aaaaaaaaaaaaaaaaaaaa", "ab" * 9, random_text(rng, 3000)]:
        assert len(np.unique(character_shingles(text))) == len(shingles(text))
    assert character_shingles("abc")[0] != character_shingles("abcd")[0]


def test_short_texts_are_compared_exactly():
    rng = random.Random(2)
    for _ in range(200):
        a = random_text(rng, rng.randint(1, 6))
        b = a[:rng.randint(1, len(a))] + random_text(rng, rng.randint(1, 3))
        x, y = shingles(a), shingles(b)
        if max(len(x), len(y)) <= LEAST:
            assert contained(sketch(a), sketch(b)) == len(x & y) / min(len(x), len(y))


def test_share_of_a_short_text_in_a_long_one():
    rng = random.Random(3)
    long = random_text(rng, 40_000)
    for share in (0.0, 0.3, 0.7, 1.0):
        part = long[5000:5000 + int(60_000 * share)] + random_text(rng, int(10_000 * (1 - share)))
        x, y = shingles(part), shingles(long)
        assert abs(contained(sketch(part), sketch(long)) - len(x & y) / len(x)) < 0.05


def test_parts_merge_into_the_whole():
    rng = random.Random(4)
    a, b = random_text(rng, 9000), random_text(rng, 5000)
    whole = np.union1d(character_shingles(a), character_shingles(b))
    merged = merge_sketches(sketch(a), sketch(b))
    assert merged[0] == LIMIT and (merged[1:] == whole[whole <= LIMIT]).all()
    assert (read(written(merged)) == merged).all()


def test_a_batch_of_texts_is_not_copied():
    long = random_text(random.Random(6), 8000)
    texts = [f"{n} {long}" for n in range(300)]
    batch, expected = pa.array(texts), [written(sketch(text)) for text in texts]
    tracemalloc.start()
    found = fingerprints(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == expected and peak < batch.nbytes


def test_comparison_needs_no_python_workers(spark):
    rng = random.Random(5)
    long = random_text(rng, 3000)
    texts = ["", "a", long, long[:900], long[5000:] + random_text(rng, 50), random_text(rng, 40)]
    prints = spark.createDataFrame([(written(sketch(x)), written(sketch(y)), contained(sketch(x), sketch(y))) for x in texts for y in texts],
                                   "a string, b string, share double")
    found = prints.select("share", containment("a", "b").alias("found"))
    assert "EvalPython" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(row.found == row.share for row in found.collect())
