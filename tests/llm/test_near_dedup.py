"""Near-duplicate groups against comparing all pairs."""

import random

import numpy as np
import pytest

from strata.llm.components import connected_components
from strata.llm.near_dedup import HASHES, REGION, near_duplicates, parities, regions


def shingle_set(text, size):
    text = (text or "").translate({n: n + 32 for n in range(65, 91)} | dict.fromkeys(range(9, 14), " "))
    words = [w for w in text.split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [(r.doc_id, shingle_set(r.text, size)) for r in rows]
    low = {i: i for i, _ in sets}
    changed = True
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return sorted((i, len(s), low[i], low[i] == i) for i, s in sets)


def test_chains_and_families(spark):
    """Made-up texts: a chain in which only neighbours are alike, and a family around one text."""
    rng = random.Random(4)
    chain, rows = [rng.randint(0, 10**6) for _ in range(200)], []
    for i in range(40):
        rows.append((i, " ".join(map(str, chain))))
        chain = chain[6:] + [rng.randint(0, 10**6) for _ in range(6)]
    base = [rng.randint(0, 10**6) for _ in range(150)]
    for i in range(700):
        text = base.copy()
        text[rng.randrange(150)] = i
        rows.append((100 + i, " ".join(map(str, text))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert {r.component_id for r in found if r.doc_id < 40} == {0}
    assert {r.component_id for r in found if r.doc_id >= 100} == {100}


def test_longer_text_beside_a_large_family(spark):
    """Made-up texts: three families of 700 variants, and one text each that goes on where the family ends."""
    rng = random.Random(5)
    words, rows = lambda n: [rng.randint(0, 10**6) for _ in range(n)], []
    for family in range(0, 3000, 1000):
        base = words(600)
        rows += [(family, " ".join(map(str, base))), (family + 999, " ".join(map(str, base + words(90))))]
        for i in range(1, 700):
            text = base.copy()
            text[rng.randrange(600)] = f"v{i}"
            rows.append((family + i, " ".join(map(str, text))))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 1000 * 1000] == []


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 9000):
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for other in (0, 3, size // 5, size):
            x, y = common, np.concatenate([common[other:], rng.integers(0, 1 << 63, other, dtype=np.uint64)])
            bits = np.frombuffer(parities(x), np.uint64) ^ np.frombuffer(parities(y), np.uint64)
            assert int(np.bitwise_count(bits).sum()) <= len(np.setxor1d(x, y))


def test_crowded_region_is_compared_with_those_outside_its_largest_part():
    size = 4 * REGION
    signs, parts = np.zeros((size, HASHES), np.uint8), np.zeros(size, int)
    parts[[5, 1000]] = 1, 2
    [(start, end, rows)] = regions(signs, parts, REGION ** 2)
    assert (start, end, rows.tolist()) == (0, size, [5, 1000])
    covered = {(a, b) for a, b, _ in regions(signs, np.arange(size), REGION ** 2)}
    assert len(covered) > 1 and min(covered)[0] == 0 and max(b for _, b in covered) == size


def test_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
