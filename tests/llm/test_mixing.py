"""Targets against repeated resharing, and what a mix takes."""

from collections import Counter

import pytest

from strata.llm.mixing import draw_mix, mix


def reshared(sizes):
    """Share 150 % of all words by weight; hand on what exceeds twice a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        share = {s: rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2 * sizes[s]
            rest -= full[s]


def test_shards_get_equal_numbers_of_blocks(spark):
    rows = [(i, "w " * 10, "en", f"s{i % 2}") for i in range(4000)]
    found = mix(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    shards = Counter(s for r in found for s in r.mix.shards)
    assert len(shards) == 16 and max(shards.values()) < 1.5 * min(shards.values())
