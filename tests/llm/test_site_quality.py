"""Accuracy on stored labels, and how sites move the score."""

import os

from strata.llm import queries
from strata.llm.site_quality import site_quality


def test_accuracy_on_labels_that_were_not_learnt(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.table(spark, source_dir, "labels")
    learnt, other = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rows = site_quality(queries.table(spark, source_dir, "documents"), learnt).join(other, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_a_bad_site_lowers_the_score_of_the_same_text(spark):
    """Made up: one host has mostly noise, the other prose; both have one text in common."""
    good, bad = "The river rises early in the spring and floods the lower fields.", "BUY!! NOW!! $$$ ### | | |"
    rows = [(i, f"{good} {i}", "a", "x") for i in range(60)] + [(100 + i, f"{bad} {i}", "b", "x") for i in range(60)]
    rows += [(200, good, "a", "x"), (201, good, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in rows[:120]], "doc_id bigint, quality bigint")
    found = {r.doc_id: r for r in site_quality(docs, labels).collect()}
    assert found[200].site_rate > 0.8 > 0.2 > found[201].site_rate and found[200].score > found[201].score
