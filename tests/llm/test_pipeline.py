"""The whole chain on stored and on odd documents."""

import os

import corpus_pipeline


def test_run_returns_tokens(spark):
    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert found.columns == ["doc_id", "n_tokens", "token_ids", "text"] and found.count() > 0


def test_rows_that_share_a_doc_id_or_have_none_stay_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (None, "other"), (None, "other"), (None, "third"), (5, "third"), (6, "last")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in found) == ["last", "one text", "other", "third"]
