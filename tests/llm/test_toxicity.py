"""The network's gradients, its windows, and its accuracy on held-out documents."""

import os

import numpy as np

from strata.llm import queries, toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = toxicity.ToxicityModel(np.zeros(1), np.zeros(1), toxicity.start_weights(rng))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    inputs = rng.standard_normal((40, toxicity.INPUTS))
    places, valid, _ = toxicity.windows(np.array([20, 19]))
    labels = np.array([1.0, 0.0])

    def loss():
        p = toxicity.sigmoid(model.forward(inputs, places, valid).astype(float))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, grad in model.gradients(inputs, places, valid, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before, values = model.weights[name][at], []
        for step in (0.01, -0.01):
            model.weights[name][at] = before + step
            values.append(loss())
        model.weights[name][at] = before
        assert np.isclose((values[0] - values[1]) / 0.02, grad[at], rtol=0.03, atol=1e-5), name


def test_windows_cover_every_word():
    counts = np.array([0, 1, 32, 33, 100, 0])
    places, valid, text = toxicity.windows(counts)
    assert set(places[valid]) == set(range(counts.sum())) and set(text) == {1, 2, 3, 4}


def test_held_out_accuracy(spark):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.table(spark, source_dir, "labels")
    rows = queries.toxic_documents(spark, source_dir).join(labels, "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows) and hits >= 0.85 * sum(r.predicted for r in rows)
